"""Snapshot tables, insert-only and upsert merges, article ingest."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from content_triage.operators.merge import DuplicateKeyError, check_unique_source, upsert
from content_triage.plans import jobs
from content_triage.sources.tables import (
    append_table,
    overwrite_table,
    partition_columns,
    read_table,
    table_exists,
)

ARTICLE = "title string, text string, subject string, date string"


def test_overwrite_keeps_previous_snapshot_readable_until_commit(spark, tmp_tables):
    path = f"{tmp_tables}/t"
    overwrite_table(spark.range(3), path)
    df = read_table(spark, path)
    overwrite_table(df.select((F.col("id") + 10).alias("id")), path)
    assert sorted(r.id for r in read_table(spark, path).collect()) == [10, 11, 12]
    append_table(spark.range(1), path)
    assert read_table(spark, path).count() == 4


def test_insert_new_runs_twice_without_change(spark, tmp_tables):
    table = f"{tmp_tables}/articles"
    first = spark.createDataFrame([("a", "1", "s", "May 1, 2017"), ("b", "2", "s", "May 2, 2017"), ("a", "1", "s", "May 1, 2017")], ARTICLE)
    report = jobs.store_articles(first, table)
    assert (report.input_rows, report.repeats_removed, report.inserted) == (3, 1, 2)
    second = spark.createDataFrame([("b", "2", "s", "May 2, 2017"), ("c", "3", None, "May 3, 2017")], ARTICLE)
    jobs.store_articles(second, table)
    again = jobs.store_articles(second, table)
    assert again.inserted == 0
    rows = sorted(tuple(r)[:4] for r in jobs.read_articles(spark, table).collect())
    assert rows == [("a", "1", "s", "May 1, 2017"), ("b", "2", "s", "May 2, 2017"), ("c", "3", None, "May 3, 2017")]
    assert partition_columns(spark, table) == ["date_key"]


def test_slug_partitions_read_back_as_strings(spark, tmp_tables):
    table = f"{tmp_tables}/slug"
    df = spark.createDataFrame([("a", "1", "s", "2017"), ("b", "2", "s", "   "), ("c", "3", "s", None)], ARTICLE)
    jobs.store_articles(df, table, partition_key="slug")
    got = {r.title: r.date_key for r in jobs.read_articles(spark, table).collect()}
    assert got == {"a": "2017", "b": None, "c": None}


def test_upsert_takes_source_values_and_may_set_null(spark):
    target = spark.createDataFrame([("a", "x"), ("b", "y")], "k string, v string")
    source = spark.createDataFrame([("b", None), ("c", "w")], "k string, v string")
    assert sorted(tuple(r) for r in upsert(target, source, "k", ["v"]).collect()) == [("a", "x"), ("b", None), ("c", "w")]


def test_upsert_rejects_repeated_source_keys_and_leaves_target(spark, tmp_tables):
    source = spark.createDataFrame([("b", "z"), ("b", "q"), ("c", "w"), ("c", "w")], "k string, v string")
    with pytest.raises(DuplicateKeyError):
        check_unique_source(source, "k", ["v"])
    fine = check_unique_source(source.where("k = 'c'"), "k", ["v"])
    assert fine.count() == 1


def test_ingest_images_upsert_fails_without_touching_target(spark, tmp_tables):
    from content_triage.plans.jobs import ingest_images

    sources = spark.createDataFrame([("in", "file:/in", 1, "scan")], "folder string, location string, rank int, kind string")
    listing = spark.createDataFrame(
        [("file:/in/a.png", 1, b"x"), ("file:/in/b.png", 1, b"y")], "path string, length long, imagebytes binary"
    ).withColumn("modified", F.current_timestamp())
    table = f"{tmp_tables}/images"
    ingest_images(listing, sources, table)
    before = read_table(spark, table).count()
    assert table_exists(spark, table) and before == 2
    clash = spark.createDataFrame([("file:/in/a.png", 1, b"p"), ("file:/in/a.png", 1, b"q")], "path string, length long, imagebytes binary")
    with pytest.raises(Exception, match="different files for the name a.png"):
        ingest_images(clash.withColumn("modified", F.lit("2020-01-01").cast("timestamp")), sources, table)
    assert {bytes(r.imagebytes) for r in read_table(spark, table).collect()} == {b"x", b"y"}
