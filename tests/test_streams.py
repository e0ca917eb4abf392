"""Streams over real folders and CSV files, with a restart between deliveries."""

from __future__ import annotations

import datetime as dt
import json

from content_triage.functions.png import make_png
from content_triage.operators import taxonomy
from content_triage.operators.classify import rule_list
from content_triage.plans import jobs
from content_triage.schemas import IMAGE_SOURCES, LISTING
from content_triage.sources.files import stream_folders
from content_triage.sources.tables import read_table
from content_triage.streaming.images import ingest_images_stream, read_listing_stream
from content_triage.streaming.text import ingest_text_stream


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_folder_stream_picks_up_new_files_once(spark, tmp_path):
    inbox = tmp_path / "inbox"
    (inbox / "a" / "archive").mkdir(parents=True)
    (inbox / "b").mkdir()
    def location(name):
        return (inbox / name).as_uri().replace("file:///", "file:/")

    sources = spark.createDataFrame([("a", location("a"), 1, "scan"), ("b", location("b"), 2, "scan")], IMAGE_SOURCES)
    table, checkpoint = str(tmp_path / "images"), str(tmp_path / "checkpoint")
    ranked = [(1, "loser", "Abuse")]

    (inbox / "a" / "x.png").write_bytes(make_png(1, 1, {"ocr": "a loser"}))
    (inbox / "a" / "archive" / "old.png").write_bytes(make_png(1, 1))
    (inbox / "b" / "x.png").write_bytes(make_png(1, 1, {"ocr": "fine"}))
    run(ingest_images_stream(spark, stream_folders(spark, str(inbox)), sources, table, checkpoint, ranked,
                             str(tmp_path / "results"), str(tmp_path / "errors")))
    (inbox / "b" / "y.png").write_bytes(b"broken")
    run(ingest_images_stream(spark, stream_folders(spark, str(inbox)), sources, table, checkpoint, ranked,
                             str(tmp_path / "results"), str(tmp_path / "errors")))

    stored = {r.filename: r.folder for r in read_table(spark, table).collect()}
    assert stored == {"x.png": "a", "y.png": "b"}
    results = {r.filename: r.category for r in read_table(spark, str(tmp_path / "results")).collect()}
    assert results == {"x.png": "Abuse"}
    assert [r.filename for r in read_table(spark, str(tmp_path / "errors")).collect()] == ["y.png"]


def test_folder_rank_holds_for_a_whole_delivery(spark, tmp_path):
    sources = spark.createDataFrame([("a", "file:/in/a", 1, "scan"), ("b", "file:/in/b", 2, "scan")], IMAGE_SOURCES)
    landing, table = str(tmp_path / "landing"), str(tmp_path / "images")

    def land(delivery, *files):
        rows = [(f"file:/in/{path}", dt.datetime(2020, 1, 1), len(data), data) for path, data in files]
        spark.createDataFrame(rows, LISTING).coalesce(1).write.mode("append").parquet(f"{landing}/{delivery}")

    def stored():
        listing = read_listing_stream(spark, f"{landing}/*")
        run(ingest_images_stream(spark, listing, sources, table, str(tmp_path / "checkpoint")))
        return {r.filename: bytes(r.imagebytes) for r in read_table(spark, table).collect()}

    land("delivery-1", ("a/x", b"a1"), ("b/y", b"b1"))
    assert stored() == {"x": b"a1", "y": b"b1"}
    land("delivery-1", ("b/x", b"b1"), ("a/y", b"a1"))
    assert stored() == {"x": b"a1", "y": b"a1"}
    land("delivery-2", ("b/x", b"b2"))
    land("delivery-3", ("b/y", b"b3"))
    land("delivery-2", ("a/y", b"a2"))
    assert stored() == {"x": b"b2", "y": b"b3"}
    assert stored() == {"x": b"b2", "y": b"b3"}


def test_csv_stream_restarts_without_loss_or_repeats(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    header = '"title","text","subject","date"\n'
    (landing / "one.csv").write_text(header + '"a loser","b","s","May 1, 2017"\n"a loser","b","s","May 1, 2017"\n', encoding="utf-8")
    table, checkpoint, results = str(tmp_path / "articles"), str(tmp_path / "cp"), str(tmp_path / "results")
    doc = {"threat_categories": [{"category": "Abuse", "keywords": ["loser"]}]}
    _, rules = taxonomy.rules_of_current(spark.createDataFrame([(1, json.dumps(doc))], "version long, document string"))
    ranked = rule_list(rules)
    run(ingest_text_stream(spark, str(landing), table, checkpoint, ranked, results))
    (landing / "two.csv").write_text(header + '"a loser","b","s","May 1, 2017"\n"calm",,"s","May 2, 2017"\n', encoding="utf-8")
    run(ingest_text_stream(spark, str(landing), table, checkpoint, ranked, results))
    run(ingest_text_stream(spark, str(landing), table, checkpoint, ranked, results))
    stored = sorted(r.title for r in jobs.read_articles(spark, table).collect())
    assert stored == ["a loser", "calm"]
    labelled = sorted((r.title, r.category) for r in read_table(spark, results).collect())
    assert labelled == [("a loser", "Abuse"), ("calm", "Unknown")]
