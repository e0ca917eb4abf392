"""Image listings, the PNG reader and the distributed text extraction."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from content_triage.functions.png import PngError, make_png, read_png
from content_triage.operators import ocr
from content_triage.plans import jobs
from content_triage.sources.files import image_set, list_folders

SOURCES = "folder string, location string, rank int, kind string"
LISTING = "path string, modified timestamp, length long, imagebytes binary"


def listing_row(path, data, day=1):
    return (path, dt.datetime(2020, 1, day), len(data), data)


def test_png_reader_accepts_complete_files_only():
    good = make_png(4, 3, {"ocr": "héllo\nworld"})
    assert read_png(good).text["ocr"] == "héllo\nworld"
    assert (read_png(good).width, read_png(good).height) == (4, 3)
    for bad in (b"", b"random bytes", good[:-5], good[:23] + bytes([good[23] ^ 0xFF]) + good[24:], good + b"x"):
        with pytest.raises(PngError):
            read_png(bad)


def test_image_set_rules(spark):
    sources = spark.createDataFrame([("a", "file:/in/a", 1, "scan"), ("b", "file:/in/b", 2, "scan")], SOURCES)
    rows = [
        listing_row("file:/in/b/same.png", b"from-b"),
        listing_row("file:/in/a/same.png", b"from-a"),
        listing_row("file:/in/a/sub/deep.png", b"deep"),
        listing_row("file:/in/a/.hidden", b"h"),
        listing_row("file:/in/a/_under", b"u"),
        listing_row("file:/in/a/empty.png", b""),
        listing_row("file:/in/b/b c+d%.png", b"odd", 1),
        listing_row("file:/in/b/b c+d%.png", b"odd-newer", 2),
        listing_row("file:/in/b/b c+d%.png", b"odd-newer", 2),
        listing_row("file:/in/c/other.png", b"unwatched"),
    ]
    got = {r.filename: (r.imagebytes, r.folder) for r in image_set(spark.createDataFrame(rows, LISTING), sources).collect()}
    assert got == {"same.png": (b"from-a", "a"), "b c+d%.png": (b"odd-newer", "b")}


def test_extraction_keeps_errors_per_file(spark):
    images = spark.createDataFrame(
        [("ok.png", make_png(2, 2, {"ocr": "loser"})), ("blank.png", make_png(2, 2)), ("bad.png", b"\x89PNG broken")],
        "filename string, imagebytes binary",
    )
    got = {r.filename: (r.text, r.error is None) for r in ocr.extract_text(images).collect()}
    assert got == {"ok.png": ("loser", True), "blank.png": ("", True), "bad.png": (None, False)}
    meta = {r.filename: tuple(r)[1:] for r in ocr.image_metadata(images).collect()}
    assert meta == {"ok.png": (2, 2, 1, 0), "blank.png": (2, 2, 1, 0), "bad.png": (-1, -1, -1, -1)}


class BrokenRecogniser:
    def __call__(self):
        raise RuntimeError("engine missing")


def test_recogniser_that_cannot_start_fails_the_job(spark):
    images = spark.createDataFrame([("ok.png", make_png(1, 1))], "filename string, imagebytes binary")
    with pytest.raises(Exception, match="engine missing"):
        ocr.extract_text(images, BrokenRecogniser()).collect()


def test_folders_listed_with_binary_file_source(spark, tmp_path):
    inbox = tmp_path / "inbox"
    (inbox / "a" / "archive").mkdir(parents=True)
    (inbox / "a" / "one.png").write_bytes(make_png(1, 1, {"ocr": "x"}))
    (inbox / "a" / "archive" / "old.png").write_bytes(make_png(1, 1))
    (inbox / "a" / ".hidden.png").write_bytes(b"h")
    location = (inbox / "a").as_uri().replace("file:///", "file:/")
    sources = spark.createDataFrame([("a", location, 1, "scan")], SOURCES)
    listing = list_folders(spark, [location])
    names = sorted(r.filename for r in image_set(listing, sources).collect())
    assert names == ["one.png"]


def test_resume_labels_only_unfinished_images(spark, tmp_path):
    sources = spark.createDataFrame([("a", "file:/in/a", 1, "scan")], SOURCES)
    rows = [listing_row(f"file:/in/a/{n}.png", make_png(1, 1, {"ocr": t})) for n, t in [("p", "loser"), ("q", "fine"), ("r", "loser")]]
    rows.append(listing_row("file:/in/a/s.png", b"junk"))
    table = str(tmp_path / "images")
    jobs.ingest_images(spark.createDataFrame(rows, LISTING), sources, table)
    ranked = [(1, "loser", "Abuse")]
    results = str(tmp_path / "results")
    from content_triage.sources.tables import overwrite_table

    overwrite_table(spark.createDataFrame([("p.png", "Abuse", None)], "filename string, category string, modified timestamp"), results)
    out = jobs.resume_enrich_images(spark, table, ranked, results, str(tmp_path / "errors"))
    assert sorted((r.filename, r.category) for r in out.collect()) == [("p.png", "Abuse"), ("q.png", "Unknown"), ("r.png", "Abuse")]
    again = jobs.resume_enrich_images(spark, table, ranked, results, str(tmp_path / "errors"))
    assert again.count() == 3


def test_top_n_is_exact(spark):
    names = [f"{c}{i:03d}.png" for c in "bac" for i in range(40)]
    images = spark.createDataFrame([(n, b"x") for n in names], "filename string, imagebytes binary").repartition(5)
    for n in (1, 37, 80, 119, 120, 500):
        got = sorted(r.filename for r in jobs.first_images(images, n).collect())
        assert got == sorted(names)[:n]


def test_errors_are_grouped_by_folder_and_kind(spark, tmp_path):
    from content_triage.plans import dataset

    when = dt.datetime(2020, 1, 1)
    good = make_png(1, 1)
    files = [("file:/in/a/ok.png", good), ("file:/in/a/cut.png", good[:-6]), ("file:/in/a/junk.png", b"junk"),
             ("file:/in/b/junk2.png", b"more junk"), ("file:/in/b/cut2.png", good[:30])]
    folder = tmp_path / "deliveries"
    spark.createDataFrame([(p, when, len(b), b) for p, b in files], LISTING).write.parquet(str(folder / "image_files.parquet"))
    spark.createDataFrame([("a", "file:/in/a", 1, "scan"), ("b", "file:/in/b", 2, "scan")], SOURCES).write.parquet(
        str(folder / "image_sources.parquet")
    )
    got = sorted(tuple(r) for r in dataset.errors_by_folder(spark, str(folder)).collect())
    assert got == [("a", "not a PNG signature", 1), ("a", "truncated", 1), ("b", "not a PNG signature", 1), ("b", "truncated", 1)]


class TaggingRecogniser:
    """Returns the embedded text prefixed by a run tag, to see which run read a file."""

    def __init__(self, tag):
        self.tag = tag

    def __call__(self):
        tag = self.tag
        return lambda data: f"{tag}:{read_png(data).text.get('ocr', '')}"


def test_refresh_reads_only_new_or_changed_images(spark, tmp_path):
    sources = spark.createDataFrame([("a", "file:/in/a", 1, "scan")], SOURCES)
    first = [listing_row("file:/in/a/p.png", make_png(1, 1, {"ocr": "one"})), listing_row("file:/in/a/q.png", make_png(1, 1, {"ocr": "two"}))]
    table, text = str(tmp_path / "images"), str(tmp_path / "text")
    jobs.ingest_images(spark.createDataFrame(first, LISTING), sources, table)
    jobs.refresh_image_text(spark, table, text, TaggingRecogniser("r1"))
    second = [listing_row("file:/in/a/q.png", make_png(1, 1, {"ocr": "new"}), 2), listing_row("file:/in/a/s.png", make_png(1, 1, {"ocr": "three"}))]
    jobs.ingest_images(spark.createDataFrame(second, LISTING), sources, table)
    jobs.refresh_image_text(spark, table, text, TaggingRecogniser("r2"))
    out = jobs.refresh_image_text(spark, table, text, TaggingRecogniser("r3"))
    assert {r.filename: r.text for r in out.collect()} == {"p.png": "r1:one", "q.png": "r2:new", "s.png": "r2:three"}


def test_refresh_retries_images_that_the_recogniser_failed_on(spark, tmp_path):
    def failing():
        def recognise(data):
            raise TimeoutError("busy")

        return recognise

    table, text = str(tmp_path / "images"), str(tmp_path / "text")
    sources = spark.createDataFrame([("a", "file:/in/a", 1, "scan")], SOURCES)
    listing = [listing_row("file:/in/a/x.png", make_png(1, 1, {"ocr": "read"})), listing_row("file:/in/a/bad.png", b"broken")]
    jobs.ingest_images(spark.createDataFrame(listing, LISTING), sources, table)
    assert jobs.refresh_image_text(spark, table, text, failing).where("error like 'recogniser failed: TimeoutError%'").count() == 2
    out = {r.filename: (r.text, r.error is None) for r in jobs.refresh_image_text(spark, table, text).collect()}
    assert out == {"x.png": ("read", True), "bad.png": (None, False)}


def test_text_results_relabel_only_when_rules_change(spark, tmp_path):
    schema = "title string, text string, subject string, date string"
    table, results = str(tmp_path / "articles"), str(tmp_path / "results")
    jobs.store_articles(spark.createDataFrame([("a loser", "x", "s", "d")], schema), table)
    jobs.refresh_text_results(spark, table, [(1, "loser", "Abuse")], results)
    jobs.store_articles(spark.createDataFrame([("calm", "x", "s", "d")], schema), table)
    same = jobs.refresh_text_results(spark, table, [(1, "loser", "Abuse")], results)
    assert sorted((r.title, r.category) for r in same.collect()) == [("a loser", "Abuse"), ("calm", "Unknown")]
    changed = jobs.refresh_text_results(spark, table, [(1, "calm", "Quiet")], results)
    assert sorted((r.title, r.category) for r in changed.collect()) == [("a loser", "Unknown"), ("calm", "Quiet")]


def test_top_n_of_many_names_is_exact(spark):
    images = spark.range(400_000).select(F.sha2(F.col("id").cast("string"), 256).alias("filename"), F.lit(b"x").alias("imagebytes")).repartition(16)
    names = sorted(r.filename for r in images.select("filename").collect())
    for n in (77_777, 150_000):
        assert sorted(r.filename for r in jobs.first_images(images, n).select("filename").collect()) == names[:n]


def test_recognisers_get_images_of_any_format(spark):
    class Lengths:
        def __call__(self):
            return lambda data: f"{len(data)} bytes"

    images = spark.createDataFrame([("a.jpeg", b"\xff\xd8\xff"), ("b.tiff", b"II*\x00")], "filename string, imagebytes binary")
    assert {r.filename: r.text for r in ocr.extract_text(images, Lengths()).collect()} == {"a.jpeg": "3 bytes", "b.tiff": "4 bytes"}


def test_rules_are_stored_without_python_workers(spark):
    rules = jobs._rules_table(spark, [(1, "a", "b"), (2, "c", "d")])
    assert [tuple(r) for r in rules.collect()] == [(1, "a", "b"), (2, "c", "d")]
    assert "ExistingRDD" not in rules._jdf.queryExecution().executedPlan().toString()
    assert jobs._rules_table(spark, []).count() == 0
