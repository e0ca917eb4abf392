"""Refreshing stored tables touches only what a delivery changes."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from content_triage.operators import merge
from content_triage.plans import jobs
from content_triage.schemas import ARTICLES, IMAGE_SOURCES, LISTING
from content_triage.sources.tables import current_snapshot, partition_folders, read_table

FIRST = dt.datetime(2020, 1, 1)


@pytest.fixture()
def sources(spark):
    return spark.createDataFrame([("a", "file:/in/a", 1, "scan")], IMAGE_SOURCES)


def listing(spark, files, day=FIRST):
    return spark.createDataFrame([(f"file:/in/a/{name}", day, len(data), data) for name, data in files.items()], LISTING)


def contents(spark, table):
    return {r.filename: bytes(r.imagebytes) for r in read_table(spark, table).collect()}


def test_an_upsert_rewrites_only_buckets_of_changed_images(spark, tmp_tables, sources):
    table = f"{tmp_tables}/images"
    images = {f"{i}.png": b"old %d" % i for i in range(60)}
    jobs.ingest_images(listing(spark, images), sources, table, buckets=8)
    before = set(partition_folders(spark, table))
    assert len(before) == 8

    later = {"7.png": b"changed", "8.png": images["8.png"], "new.png": b"new"}
    moment = {"8.png": FIRST}
    delivery = listing(spark, later, FIRST + dt.timedelta(days=1)).where("path not like '%8.png'")
    jobs.ingest_images(delivery.union(listing(spark, {"8.png": later["8.png"]}, moment["8.png"])), sources, table)
    assert contents(spark, table) == images | later
    assert len(before - set(partition_folders(spark, table))) == 1

    snapshot = current_snapshot(spark, table)
    jobs.ingest_images(delivery, sources, table)
    assert current_snapshot(spark, table) == snapshot
    assert contents(spark, table) == images | later


def test_a_failed_upsert_leaves_the_images_readable(spark, tmp_tables, sources, monkeypatch):
    table = f"{tmp_tables}/images"
    jobs.ingest_images(listing(spark, {"a": b"1", "b": b"2"}), sources, table)

    def stop(rows, *args):
        rows.select(F.raise_error(F.lit("disk full"))).collect()

    monkeypatch.setattr(jobs, "replace_partitions", stop)
    with pytest.raises(Exception, match="disk full"):
        jobs.ingest_images(listing(spark, {"a": b"3"}), sources, table)
    assert contents(spark, table) == {"a": b"1", "b": b"2"}


def articles(spark, *titles):
    return spark.createDataFrame([(t, "text", "s", "May 1, 2017") for t in titles], ARTICLES)


@pytest.mark.parametrize("broadcast", [merge.BROADCAST_KEYS, 1])
def test_deliveries_of_any_size_insert_the_same_rows(spark, tmp_tables, monkeypatch, broadcast):
    monkeypatch.setattr(merge, "BROADCAST_KEYS", broadcast)
    table = f"{tmp_tables}/articles"
    jobs.store_articles(articles(spark, "a", "b"), table)
    report = jobs.store_articles(articles(spark, "b", "c", "c", "d"), table)
    assert (report.input_rows, report.repeats_removed, report.inserted) == (4, 1, 2)
    assert sorted(r.title for r in report.new.collect()) == ["c", "d"]
    assert sorted(r.title for r in jobs.read_articles(spark, table).collect()) == ["a", "b", "c", "d"]
    nothing = jobs.store_articles(articles(spark), table)
    assert (nothing.input_rows, nothing.inserted) == (0, 0)


def test_a_first_delivery_is_listed_only_when_asked_for(spark, tmp_tables, monkeypatch):
    read, listed = jobs.read_articles, []
    monkeypatch.setattr(jobs, "read_articles", lambda *args: listed.append(args) or read(*args))
    report = jobs.store_articles(articles(spark, "a", "b"), f"{tmp_tables}/articles")
    assert not listed
    assert sorted(r.title for r in report.new.collect()) == ["a", "b"]


def test_only_stored_keys_that_may_match_are_shuffled(spark, tmp_tables):
    table = f"{tmp_tables}/articles"
    jobs.store_articles(articles(spark, *[f"t{i}" for i in range(50)]), table)
    delivery = jobs.prepare_articles(articles(spark, "t1", "new")).checkpoint()
    known = merge.known_rows(jobs.read_articles(spark, table).select("row_hash"), delivery, "row_hash")
    assert known.count() == 1
    plan = known._jdf.queryExecution().executedPlan().toString()
    stored = plan[: plan.index("BroadcastExchange")]
    assert "BroadcastHashJoin" in stored and "Exchange hashpartitioning" not in plan


def test_a_date_too_long_for_a_folder_is_named(spark, tmp_tables):
    table = f"{tmp_tables}/articles"
    rows = spark.createDataFrame([("a", "b", "c", "x" * 300)], ARTICLES)
    with pytest.raises(Exception, match="too long to name a partition: xxx"):
        jobs.store_articles(rows, table, partition_key="slug")
    assert current_snapshot(spark, table) is None
