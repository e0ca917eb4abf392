"""Report semantics over small made-up result rows."""

from __future__ import annotations

import datetime as dt

from content_triage.plans import reports


def items(spark, rows):
    return spark.createDataFrame(rows, "source string, item string, category string, time timestamp")


def collect(df):
    return sorted(tuple(r) for r in df.collect())


def test_ratio_counts_distinct_flagged_over_benign_rows(spark):
    rows = [("Text", t, "A", None) for t in ("t", "t", "u")] + [("Text", t, "Unknown", None) for t in ("v", "v", "w")]
    assert collect(reports.category_ratio(items(spark, rows))) == [("Text", "A", 3, 2, "66.67%")]


def test_ratio_may_exceed_100_and_is_null_without_benign_rows(spark):
    rows = [("Text", t, "A", None) for t in ("a", "b", "c")] + [("Text", t, "Unknown", None) for t in ("x", "y")]
    rows += [("Images", "f", "B", None), ("Images", None, "B", None)]
    assert collect(reports.category_ratio(items(spark, rows))) == [
        ("Images", "B", 0, 1, None),
        ("Text", "A", 2, 3, "150.0%"),
    ]


def test_ratio_only_benign_gives_no_rows(spark):
    assert reports.category_ratio(items(spark, [("Text", "x", "Unknown", None)])).count() == 0


def test_daily_counts_wrap_and_null_items(spark):
    rows = [("Text", "a", "A", None), ("Text", "x" * 364, "A", None), ("Text", "y" * 365, "A", None), ("Text", None, "A", None)]
    out = reports.daily_counts(items(spark, rows)).collect()
    assert sorted((r.day, r.num_count) for r in out if r.day is not None) == [(0, 1), (1, 2)]
    assert [(r.day, r.num_count) for r in out if r.day is None] == [(None, 0)]
    assert [r.num_count for r in out] == sorted([r.num_count for r in out], reverse=True)


def test_latest_is_binary_greatest(spark):
    rows = [("Images", n, "A", None) for n in ("9", "Zebra", "apple", "Émile")] + [("Images", None, "B", None)]
    assert collect(reports.latest_per_category(items(spark, rows))) == [("Images", "A", "Émile"), ("Images", "B", None)]


def test_latest_by_time_breaks_ties_by_item(spark):
    t1, t2 = dt.datetime(2020, 1, 1, 12), dt.datetime(2020, 1, 2, 12)
    rows = [("Images", "b", "A", t2), ("Images", "a", "A", t2), ("Images", "z", "A", t1), ("Images", "q", "B", None)]
    out = {r.category: (r.last_file_received, r.last_time) for r in reports.latest_per_category_by_time(items(spark, rows)).collect()}
    assert out == {"A": ("b", t2), "B": (None, None)}


def test_top_k_is_a_prefix_of_daily_counts(spark):
    rows = [("Text", "x" * (i % 7 + 1), "A", None) for i in range(50)]
    df = items(spark, rows)
    top = [r.num_count for r in reports.top_k(df, 3).collect()]
    full = [r.num_count for r in reports.daily_counts(df).collect()]
    assert top == full[:3]


def test_approx_ratio_close_to_exact(spark):
    rows = [("Text", f"i{i}", "A", None) for i in range(5000)] + [("Text", "b", "Unknown", None)] * 10
    df = items(spark, rows)
    exact = reports.category_ratio(df).first().category_count
    approx = reports.category_ratio_approx(df).first().category_count
    assert abs(approx - exact) <= 0.05 * exact


def test_counts_by_date_use_utc_days(spark):
    late_evening_utc = dt.datetime(2020, 1, 1, 23, 30, tzinfo=dt.timezone.utc)
    rows = [("Images", "a", "A", late_evening_utc), ("Images", "b", "A", None)]
    out = {tuple(r) for r in reports.daily_counts_by_date(items(spark, rows)).collect()}
    assert out == {("Images", "A", dt.date(2020, 1, 1), 1), ("Images", "A", None, 1)}


def test_sql_reports_equal_dataframe_reports(spark):
    from content_triage.plans.reports_sql import report_sql

    text = spark.createDataFrame(
        [(t, c, f"h{i}", None) for i, (t, c) in enumerate([("x", "A"), ("x", "A"), ("yy", "B"), ("z", "Unknown"), (None, "A"), ("w" * 365, "Unknown")])],
        "title string, category string, row_hash string, date string",
    )
    images = spark.createDataFrame([("f.png", "A", None), ("g.png", "Unknown", None)], "filename string, category string, modified timestamp")
    items = reports.register_views(text, images)
    for name, frame in [("category_ratio", reports.category_ratio(items)), ("daily_counts", reports.daily_counts(items)),
                        ("latest_per_category", reports.latest_per_category(items))]:
        assert sorted(map(tuple, report_sql(spark, name).collect()), key=str) == sorted(map(tuple, frame.collect()), key=str), name
