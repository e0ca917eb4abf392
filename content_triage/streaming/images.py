"""Image listings as a stream.

The stream reads listing records (path, modified, length, imagebytes) as
they land, either from Spark's ``binaryFile`` source over the watched folders
(:func:`content_triage.sources.files.stream_folders`) or from listing files
written by a folder watcher. In the second case each subfolder of the landing
folder is one delivery, and later deliveries have greater names: the lowest-ranked
folder wins a name within a delivery, however its files are spread over
micro-batches, and a later delivery replaces what an earlier one brought. Listings
without deliveries count as one for each micro-batch. The image set of a batch
is upserted into the images table, and with rules the upserted images are
read, labelled and upserted into the results (a replaced image is labelled
again from its new bytes) or routed to the errors table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampType

from content_triage.operators.merge import upsert
from content_triage.operators.ocr import extract_text
from content_triage.plans import jobs
from content_triage.schemas import IMAGE_ERRORS, IMAGE_RESULTS, IMAGE_SOURCE, LISTING
from content_triage.sources.files import eligible_files, image_set
from content_triage.sources.tables import overwrite_table, read_table, table_exists
from content_triage.streaming import counts


#: Where the stored file of each name came from.
LANDED = StructType([StructField("filename", StringType()), StructField("delivery", StringType()), StructField("rank", IntegerType()), StructField("modified", TimestampType())])


def read_listing_stream(spark: SparkSession, landing: str) -> DataFrame:
    """Listing records with the ``delivery`` that they landed in."""
    records = spark.readStream.schema(LISTING).parquet(landing)
    return records.select("*", F.element_at(F.split("_metadata.file_path", "/"), -2).alias("delivery"))


def files_in_force(batch: DataFrame, sources: DataFrame, landed: DataFrame) -> DataFrame:
    """The files of the latest delivery of each name in ``batch``, without those that lose
    to a file ``landed`` before."""
    files = eligible_files(batch, sources)
    files = files.join(files.groupBy("filename").agg(F.max("delivery").alias("delivery")), ["filename", "delivery"])
    new, old = files.alias("new"), landed.alias("old")
    better = "old.delivery > new.delivery or old.delivery = new.delivery and (old.rank < new.rank or old.rank = new.rank and old.modified > new.modified)"
    return new.join(old, (F.col("new.filename") == F.col("old.filename")) & F.expr(better), "left_anti")


def _upsert_table(spark: SparkSession, table: str, rows: DataFrame, schema, key: str = "filename") -> None:
    values = [f.name for f in schema.fields if f.name != key]
    if table_exists(spark, table):
        overwrite_table(upsert(read_table(spark, table, schema), rows, key, values), table)
    else:
        overwrite_table(rows.select(*schema.fieldNames()), table)


def _remove_keys(spark: SparkSession, table: str, keys: DataFrame, schema) -> None:
    if table_exists(spark, table):
        kept = read_table(spark, table, schema).join(keys, "filename", "left_anti")
        overwrite_table(kept, table)


def ingest_images_stream(
    spark: SparkSession,
    listing: DataFrame,
    sources: DataFrame,
    table: str,
    checkpoint: str,
    rules=None,
    results_table: str | None = None,
    errors_table: str | None = None,
    counts_table: str | None = None,
    recogniser=None,
):
    """Start a stream upserting each listing's image set into ``table``."""
    folders = sources.collect()
    ranked = rules

    landed_table = f"{table.rstrip('/')}_landed"

    def apply(batch: DataFrame, batch_id: int) -> None:
        watched = spark.createDataFrame(folders, sources.schema)
        landed = None
        if "delivery" in batch.columns:
            before = read_table(spark, landed_table, LANDED) if table_exists(spark, landed_table) else spark.createDataFrame([], LANDED)
            batch = files_in_force(batch, watched, before)
            first = F.min_by(F.struct("rank", "modified"), F.struct("rank", -F.unix_micros("modified")))
            landed = batch.groupBy("filename", "delivery").agg(first.alias("own")).select("filename", "delivery", "own.*")
        incoming = image_set(batch, watched).persist()
        try:
            jobs.ingest_images(batch, watched, table)
            if landed is not None:
                _upsert_table(spark, landed_table, landed, LANDED)
            if ranked is None or results_table is None:
                return
            text = extract_text(incoming, recogniser).persist()
            try:
                labelled = jobs.label_images(text, ranked)
                failed = jobs.image_errors(text)
                if counts_table is not None:
                    previous = (
                        read_table(spark, results_table, IMAGE_RESULTS).join(incoming.select("filename"), "filename", "left_semi")
                        if table_exists(spark, results_table)
                        else spark.createDataFrame([], IMAGE_RESULTS)
                    )
                    deltas = previous.select(F.lit(IMAGE_SOURCE).alias("source"), "category", F.lit(-1).alias("delta")).unionByName(
                        labelled.select(F.lit(IMAGE_SOURCE).alias("source"), "category", F.lit(1).alias("delta"))
                    )
                    counts.apply_deltas(spark, counts_table, deltas, batch_id)
                _upsert_table(spark, results_table, labelled, IMAGE_RESULTS)
                if errors_table is not None:
                    _upsert_table(spark, errors_table, failed, IMAGE_ERRORS)
                    _remove_keys(spark, errors_table, labelled.select("filename"), IMAGE_ERRORS)
                _remove_keys(spark, results_table, failed.select("filename"), IMAGE_RESULTS)
            finally:
                text.unpersist()
        finally:
            incoming.unpersist()

    return (
        listing.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
