"""Fingerprints, partition keys, dates and labels."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from content_triage.functions.dates import day_start_utc, parse_article_date, pseudo_day, utc_day
from content_triage.functions.fingerprint import row_fingerprint, row_fingerprint_null_safe, slug_partition_key
from content_triage.functions.formatting import percent_label


def one(spark, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema)


def test_fingerprint_skips_nulls_so_positions_collide(spark):
    df = spark.createDataFrame([("a", None, "b"), ("a", "b", None)], "x string, y string, z string")
    hashes = [r.h for r in df.select(row_fingerprint(["x", "y", "z"]).alias("h")).collect()]
    assert hashes == ["23360994fdaa608ee91c88e2901c2e83d5322dc145fafebe06e4d9036d5d1e28"] * 2
    safe = {r.h for r in df.select(row_fingerprint_null_safe(["x", "y", "z"]).alias("h")).collect()}
    assert len(safe) == 2


def json_model(values):
    def esc(s):
        out = []
        for ch in s:
            code = ord(ch)
            if ch in '"\\':
                out.append("\\" + ch)
            elif ch in "\n\r\t\b\f":
                out.append({"\n": "\\n", "\r": "\\r", "\t": "\\t", "\b": "\\b", "\f": "\\f"}[ch])
            elif code < 0x20:
                out.append(f"\\u{code:04X}")
            else:
                out.append(ch)
        return "".join(out)

    parts = [f'"{k}":"{esc(v)}"' for k, v in values.items() if v is not None]
    return hashlib.sha256(("{" + ",".join(parts) + "}").encode()).hexdigest()


def test_null_safe_fingerprint_escapes_like_compact_json(spark):
    # Made-up values exercising every escape class.
    row = {"title": 'q"b\\s\n\r\t\b\f\x01\x1fé中', "text": None, "subject": "", "date": "x"}
    df = spark.createDataFrame([tuple(row.values())], "title string, text string, subject string, date string")
    got = df.select(row_fingerprint_null_safe(list(row)).alias("h")).first().h
    assert got == json_model(row)


@pytest.mark.parametrize(
    "value,slug",
    [(" December 31, 2017 ", "december_31__2017"), ("   ", ""), ("Été-1_x", "_t_-1_x"), ("\tA", "_a")],
)
def test_slug(spark, value, slug):
    assert one(spark, value).select(slug_partition_key(F.col("v")).alias("s")).first().s == slug


@pytest.mark.parametrize(
    "value,day",
    [
        ("October 12, 2018", dt.date(2018, 10, 12)),
        (" oct 5, 2017 ", dt.date(2017, 10, 5)),
        ("22-JAN-15", dt.date(2015, 1, 22)),
        ("February 30, 2017", None),
        ("https://example.invalid/x", None),
        ("", None),
        (None, None),
    ],
)
def test_article_dates(spark, value, day):
    row = one(spark, value).select(
        parse_article_date(F.col("v")).alias("d"), utc_day(day_start_utc(parse_article_date(F.col("v")))).alias("back")
    ).first()
    assert row.d == day and row.back == day


@pytest.mark.parametrize(
    "part,whole,label",
    [(2, 3, "66.67%"), (3, 2, "150.0%"), (1, 8, "12.5%"), (2, 120, "1.67%"), (201, 20000, "1.01%"),
     (1, 0, None), (5, None, None), (10_000_000, 1, "1000000000.0%"), (1, 3, "33.33%"), (0, 4, "0.0%"), (100, 2_000_001, "0.0%")],
)
def test_percent_label(spark, part, whole, label):
    df = spark.createDataFrame([(part, whole)], "a long, b long")
    assert df.select(percent_label(F.col("a"), F.col("b")).alias("l")).first().l == label


def test_pseudo_day_wraps(spark):
    df = spark.createDataFrame([("a",), ("x" * 364,), ("x" * 365,), (None,)], "v string")
    assert [r.d for r in df.select(pseudo_day(F.col("v")).alias("d")).collect()] == [1, 0, 1, None]
