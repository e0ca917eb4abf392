"""Reports over labelled items of both sources.

Every report takes the long table (source, item, category, time) made by
:func:`labelled_items` from the text results (item = title) and the image
results (item = filename), and groups by ``source`` so each report is one
plan instead of one per source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from content_triage.functions.dates import day_start_utc, parse_article_date, pseudo_day, utc_day
from content_triage.functions.formatting import percent_label
from content_triage.schemas import BENIGN, IMAGE_SOURCE, TEXT_SOURCE

# Relative standard deviation of the approximate distinct count.
APPROX_DISTINCT_RSD = 0.01


def labelled_items(text_results: DataFrame | None, image_results: DataFrame | None) -> DataFrame:
    """Union of both result tables as (source, item, category, time).

    An article's time is midnight UTC of its parsed ``date``; an image's is
    its file modification time.
    """
    parts = []
    if text_results is not None:
        time = (
            day_start_utc(parse_article_date(F.col("date")))
            if "date" in text_results.columns
            else F.lit(None).cast("timestamp")
        )
        parts.append(
            text_results.select(
                F.lit(TEXT_SOURCE).alias("source"),
                F.col("title").alias("item"),
                F.col("category"),
                time.alias("time"),
            )
        )
    if image_results is not None:
        time = F.col("modified") if "modified" in image_results.columns else F.lit(None).cast("timestamp")
        parts.append(
            image_results.select(
                F.lit(IMAGE_SOURCE).alias("source"),
                F.col("filename").alias("item"),
                F.col("category"),
                time.alias("time"),
            )
        )
    if not parts:
        raise ValueError("no results given")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def register_views(text_results: DataFrame, image_results: DataFrame) -> DataFrame:
    """Name the result tables and their long form as temporary views
    (``text_results``, ``image_results``, ``labelled_items``) for SQL."""
    text_results.createOrReplaceTempView("text_results")
    image_results.createOrReplaceTempView("image_results")
    items = labelled_items(text_results, image_results)
    items.createOrReplaceTempView("labelled_items")
    return items


# Benign items are only counted as rows, so their names needn't be told apart.
FLAGGED_ITEM = f"CASE WHEN category != '{BENIGN}' THEN item END"


def _ratio(items: DataFrame, distinct_items) -> DataFrame:
    per_category = items.groupBy("source", "category").agg(
        F.count(F.lit(1)).alias("rows"), distinct_items.alias("category_count")
    )
    benign = F.sum(F.when(F.col("category") == BENIGN, F.col("rows"))).over(Window.partitionBy("source"))
    return (
        per_category.withColumn("total_benign_count", F.coalesce(benign, F.lit(0)).cast("long"))
        .where(F.col("category") != BENIGN)
        .select(
            "source",
            "category",
            "total_benign_count",
            F.col("category_count").cast("long").alias("category_count"),
            percent_label(F.col("category_count"), F.col("total_benign_count")).alias("category_ratio"),
        )
    )


def category_ratio(items: DataFrame) -> DataFrame:
    """Per source and flagged category: distinct items as a percentage of that
    source's benign *rows* (so it may exceed 100%).

    One aggregation per (source, category) yields both the row count and the
    distinct-item count; the benign total is then a window over that small
    aggregate, so no second pass over the items is needed.
    """
    return _ratio(items, F.count_distinct(F.expr(FLAGGED_ITEM)))


def category_ratio_approx(items: DataFrame, rsd: float = APPROX_DISTINCT_RSD) -> DataFrame:
    """:func:`category_ratio` with HyperLogLog++ distinct counts (fixed memory per group)."""
    return _ratio(items, F.approx_count_distinct(F.expr(FLAGGED_ITEM), rsd))


def daily_counts(items: DataFrame) -> DataFrame:
    """Items per source, category and pseudo-day (item length modulo 364),
    largest first; NULL items form a day-NULL group with count 0."""
    return (
        items.groupBy("source", "category", pseudo_day(F.col("item")).alias("day"))
        .agg(F.count("item").alias("num_count"))
        .orderBy(F.desc("num_count"), "source", "category", "day")
    )


def top_k(items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` largest groups of :func:`daily_counts` (a top-k, not a sort)."""
    return daily_counts(items).limit(k)


def latest_per_category(items: DataFrame) -> DataFrame:
    """Per source and category, the greatest item in binary (code point) order."""
    return items.groupBy("source", "category").agg(F.max("item").alias("last_file_received"))


def category_counts(items: DataFrame) -> DataFrame:
    """Result rows per source and category, repeats counted."""
    return items.groupBy("source", "category").agg(F.count(F.lit(1)).alias("items"))


def daily_counts_by_date(items: DataFrame) -> DataFrame:
    """Items per source, category and UTC calendar day of the item's time."""
    return items.groupBy("source", "category", utc_day(F.col("time")).alias("day")).agg(
        F.count("item").alias("num_count")
    )


def category_trend(items: DataFrame, days: int = 28) -> DataFrame:
    """Flagged items of each day beside their average over the ``days`` before.

    (source, category, day, num_count, baseline, ratio). Days without items count
    as 0 in the average; ``ratio`` is NULL when the average is 0.
    """
    counts = daily_counts_by_date(items.where(F.col("category") != BENIGN).where(F.col("time").isNotNull()))
    before = Window.partitionBy("source", "category").orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    baseline = F.coalesce(F.sum("num_count").over(before), F.lit(0)) / F.lit(float(days))
    return counts.withColumn("baseline", baseline).withColumn("ratio", F.when(F.col("baseline") > 0, F.col("num_count") / F.col("baseline")))


def latest_per_category_by_time(items: DataFrame) -> DataFrame:
    """Per source and category, the item with the latest time (ties: greatest item)."""
    latest = F.max(
        F.when(F.col("time").isNotNull() & F.col("item").isNotNull(), F.struct("time", "item"))
    )
    return items.groupBy("source", "category").agg(latest.alias("m")).select(
        "source",
        "category",
        F.col("m.item").alias("last_file_received"),
        F.col("m.time").alias("last_time"),
    )
