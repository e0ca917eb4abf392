"""Run the whole workflow from the command line.

    spark-submit --py-files content_triage.zip content_triage/__main__.py \\
        --csv deliveries/articles/ --sources deliveries/image_sources.parquet \\
        --taxonomy deliveries/taxonomy.parquet --root s3a://bucket/triage

or ``python -m content_triage ...`` with a local Spark. Images are listed
from the watched folders named in the sources table; the category ratio
report is printed and all tables are stored under ``--root``.
"""

from __future__ import annotations

import argparse
import logging
import sys

from pyspark.sql import SparkSession


def parse_args(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="content_triage", description=__doc__.split("\n\n")[0])
    parser.add_argument("--csv", required=True, help="folder or file of headed CSV article deliveries")
    parser.add_argument("--sources", required=True, help="Parquet table of watched folders (folder, location, rank, kind)")
    parser.add_argument("--taxonomy", required=True, help="JSON file of the taxonomy, or Parquet table of its versions (version, document)")
    parser.add_argument("--root", required=True, help="folder that holds the stored tables")
    parser.add_argument("--ocr", choices=["embedded", "tesseract"], default="embedded", help="read the text layer of PNG files, or run Tesseract on any image")
    return parser.parse_args(argv)


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    from content_triage.operators.ocr import EmbeddedTextRecogniser, TesseractRecogniser
    from content_triage.plans import jobs
    from content_triage.sources.files import list_folders
    from content_triage.sources.json import read_taxonomy_file

    args = parse_args(sys.argv[1:] if argv is None else argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    spark = spark or SparkSession.builder.appName("content-triage").getOrCreate()
    sources = spark.read.parquet(args.sources)
    locations = [r.location for r in sources.select("location").distinct().collect()]
    listing = list_folders(spark, locations)
    taxonomy = read_taxonomy_file(spark, args.taxonomy) if args.taxonomy.endswith(".json") else spark.read.parquet(args.taxonomy)
    recogniser = TesseractRecogniser() if args.ocr == "tesseract" else EmbeddedTextRecogniser()
    ratio = jobs.run_workflow(spark, args.csv, listing, sources, taxonomy, args.root, recogniser=recogniser)
    ratio.show(truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
