"""Label changes between taxonomy versions, Spark's image source, schemas by
position and SQL over the result views."""

from __future__ import annotations

import datetime as dt
import json

from content_triage.functions.png import make_png
from content_triage.plans import dataset, reports
from content_triage.schemas import ARTICLES
from content_triage.sources.csv import apply_schema
from content_triage.sources.files import read_image_metadata


def write_folder(spark, folder):
    # Made-up deliveries: two usable taxonomy versions around a broken one.
    v1 = {"threat_categories": [{"category": "Old", "keywords": ["alpha"]}]}
    v2 = {"threat_categories": [{"category": "Bad", "keywords": [""]}]}
    v3 = {"threat_categories": [{"category": "New", "keywords": ["beta"]}, {"category": "Kept", "keywords": ["alpha"]}]}
    when = dt.datetime(2020, 1, 1)
    spark.createDataFrame(
        [(1, when, json.dumps(v1)), (2, when, json.dumps(v2)), (3, when, json.dumps(v3))],
        "version long, published timestamp, document string",
    ).write.parquet(f"{folder}/taxonomy.parquet")
    spark.createDataFrame(
        [("alpha news", "b", "s", "d"), ("beta news", "b", "s", "d"), ("plain", "b", "s", "d"), (None, "b", "s", "d")],
        ARTICLES,
    ).write.parquet(f"{folder}/articles.parquet")
    spark.createDataFrame([("in", "file:/in", 1, "scan")], "folder string, location string, rank int, kind string").write.parquet(
        f"{folder}/image_sources.parquet"
    )
    files = [("file:/in/a.png", make_png(1, 1, {"ocr": "beta"})), ("file:/in/b.png", make_png(1, 1, {"ocr": "alpha"})), ("file:/in/c.png", b"bad")]
    spark.createDataFrame(
        [(p, when, len(b), b) for p, b in files], "path string, modified timestamp, length long, imagebytes binary"
    ).write.parquet(f"{folder}/image_files.parquet")


def test_label_changes_between_usable_versions(spark, tmp_path):
    folder = str(tmp_path / "deliveries")
    write_folder(spark, folder)
    got = sorted((r.source, r.item, r.old_category, r.new_category) for r in dataset.label_changes(spark, folder).collect())
    assert got == [
        ("Images", "a.png", "Unknown", "New"),
        ("Images", "b.png", "Old", "Kept"),
        ("Text", "alpha news", "Old", "Kept"),
        ("Text", "beta news", "Unknown", "New"),
    ]


def test_spark_image_source_reads_png_headers(spark, tmp_path):
    (tmp_path / "a.png").write_bytes(make_png(5, 3))
    (tmp_path / "b.png").write_bytes(b"not an image")
    rows = {r.origin.rsplit("/", 1)[-1]: (r.height, r.width, r.n_channels, r.mode) for r in read_image_metadata(spark, str(tmp_path)).collect()}
    assert rows["a.png"] == (3, 5, 1, 0)
    assert rows["b.png"] == (-1, -1, -1, -1)


def test_schema_is_imposed_by_position(spark):
    df = spark.createDataFrame([("t", "x", None, "d")], "A string, B string, C string, D string")
    out = apply_schema(df, ARTICLES)
    assert out.columns == ["title", "text", "subject", "date"] and out.first().subject is None


def test_reports_can_be_queried_in_sql(spark):
    text = spark.createDataFrame([("x", "A", "h1", None), ("y", "Unknown", "h2", None)], "title string, category string, row_hash string, date string")
    images = spark.createDataFrame([("f.png", "A", None)], "filename string, category string, modified timestamp")
    reports.register_views(text, images)
    rows = spark.sql("SELECT source, count(*) AS n FROM labelled_items GROUP BY source ORDER BY source").collect()
    assert [(r.source, r.n) for r in rows] == [("Images", 1), ("Text", 2)]
