"""The command-line workflow over made-up files on disk."""

from __future__ import annotations

import json

from content_triage.__main__ import main
from content_triage.functions.png import make_png
from content_triage.sources.tables import read_table


def test_workflow_from_files(spark, tmp_path):
    inbox = tmp_path / "inbox" / "scans"
    inbox.mkdir(parents=True)
    # Made-up scans and articles for the test.
    (inbox / "a.png").write_bytes(make_png(2, 2, {"ocr": "a loser wrote this"}))
    (inbox / "b.png").write_bytes(make_png(2, 2, {"ocr": "nothing here"}))
    (inbox / "c.png").write_bytes(b"broken")
    csv = tmp_path / "articles.csv"
    csv.write_text('"title","text","subject","date"\n"loser news","b","s","May 1, 2017"\n"calm","b","s","May 2, 2017"\n', encoding="utf-8")
    location = inbox.as_uri().replace("file:///", "file:/")
    spark.createDataFrame([("scans", location, 1, "scan")], "folder string, location string, rank int, kind string").write.parquet(
        str(tmp_path / "sources.parquet")
    )
    doc = {"threat_categories": [{"category": "Abuse", "keywords": ["loser"]}]}
    spark.createDataFrame([(1, json.dumps(doc))], "version long, document string").write.parquet(str(tmp_path / "taxonomy.parquet"))
    root = str(tmp_path / "tables")
    assert main(["--csv", str(csv), "--sources", str(tmp_path / "sources.parquet"), "--taxonomy", str(tmp_path / "taxonomy.parquet"),
                 "--root", root], spark) == 0
    ratio = {(r.source, r.category): (r.total_benign_count, r.category_count, r.category_ratio)
             for r in read_table(spark, f"{root}/reports/category_ratio").collect()}
    assert ratio == {("Text", "Abuse"): (1, 1, "100.0%"), ("Images", "Abuse"): (1, 1, "100.0%")}
    assert [r.filename for r in read_table(spark, f"{root}/image_errors").collect()] == ["c.png"]
