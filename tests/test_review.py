"""What a delivery would change, the trend of flagged items, and the review queue."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from content_triage.operators.excerpts import flagged_passages
from content_triage.operators.merge import reconcile
from content_triage.plans import dataset, reports


def test_reconcile_tells_repeats_corrections_and_new_rows(spark):
    schema = "h string, title string, subject string, date string"
    stored = spark.createDataFrame([("1", "a", None, "d"), ("2", "a", None, "d"), ("3", "b", "s", "d"), ("4", " ", "s", "d"), ("5", None, "s", "d")], schema)
    delivery = spark.createDataFrame(
        [("1", "a", None, "d"), ("6", "a", None, "d"), ("6", "a", None, "d"), ("7", "A", None, "d"), ("8", " ", "s", "d"), ("9", None, "s", "d")], schema
    )
    found = sorted(tuple(r) for r in reconcile(delivery, stored, "h", ["title", "subject", "date"]).collect())
    assert found == [("1", 1, "repeat", 0), ("6", 2, "correction", 2), ("7", 1, "new", 0), ("8", 1, "new", 0), ("9", 1, "new", 0)]
    assert reconcile(delivery.limit(0), stored, "h", ["title", "subject", "date"]).count() == 0


def test_reconciled_copies_add_up(spark, data_dir):
    for folder in ("sf0.01", "odd"):
        root = str(data_dir / folder)
        key = lambda r: "||".join(v for v in (r.title, r.text, r.subject, r.date) if v is not None)
        stored = {key(r) for r in spark.read.parquet(f"{root}/articles.parquet").collect()}
        delivered = Counter(key(r) for r in spark.read.parquet(f"{root}/article_updates.parquet").collect())
        rows = dataset.reconcile_delivery(spark, root).collect()
        assert sum(r.copies for r in rows) == sum(delivered.values()) and len(rows) == len(delivered)
        assert sum(r.status == "repeat" for r in rows) == len(stored & set(delivered))


def test_trend_averages_the_days_before(spark):
    day = lambda n: dt.datetime(2020, 3, 1, 12, tzinfo=dt.UTC) + dt.timedelta(days=n)
    rows = [("Text", "x", "A", day(0))] * 14 + [("Text", "x", "A", day(1)), ("Text", "x", "A", day(28)), ("Text", "x", "A", day(29)), ("Text", "x", "A", None), ("Text", "x", "Unknown", day(1))]
    items = spark.createDataFrame(rows, "source string, item string, category string, time timestamp")
    found = [(r.num_count, r.baseline, r.ratio) for r in reports.category_trend(items).orderBy("day").collect()]
    assert found == [(14, 0.0, None), (1, 0.5, 2.0), (1, 15 / 28, 28 / 15), (1, 2 / 28, 14.0)]


def test_passages_keep_the_original_characters(spark):
    # Made-up titles; the dotted capital I has two characters in lower case.
    texts = ["\u0130" * 50 + " a LOSER\nwins " + "z" * 60, "loser", "\u0130loser\u0130", "xx" * 30 + "Loser loser", "\U0001f600" * 41 + "LoSer", "none", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = {r.t: r for r in flagged_passages(df, "t", [(1, "winner", "W"), (2, "loser", "L"), (3, "lose", "M")]).collect()}
    assert set(rows) == set(texts[:5])
    for text, row in rows.items():
        at = text.upper().index("LOSER") if "\u0130" not in text else text.replace("\u0130", "I").upper().index("LOSER")
        assert (row.category, row.keyword, row.excerpt) == ("L", "loser", text[max(0, at - 40) : at + 45])


def test_queue_holds_every_flagged_item(spark, data_dir):
    for folder in ("sf0.01", "odd"):
        root = str(data_dir / folder)
        queue = dataset.review_queue(spark, root).collect()
        assert queue and all(r.keyword in r.excerpt.lower() for r in queue)
        flagged = Counter(r.category for r in dataset.labelled_items(spark, root).where("category != 'Unknown'").select("category").collect())
        assert Counter(r.category for r in queue) == flagged
