"""The three reports as Spark SQL over the ``labelled_items`` view.

Register the view with :func:`content_triage.plans.reports.register_views`,
then run ``spark.sql(CATEGORY_RATIO_SQL)`` and so on. The results equal the
DataFrame versions in :mod:`content_triage.plans.reports`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Distinct flagged items as a percentage of the source's benign rows,
# rounded half up in integer hundredths and written in shortest form.
CATEGORY_RATIO_SQL = """
WITH per_category AS (
    SELECT source, category, count(*) AS rows, count(DISTINCT item) AS category_count
    FROM labelled_items
    GROUP BY source, category
), totals AS (
    SELECT *, CAST(coalesce(sum(CASE WHEN category = 'Unknown' THEN rows END) OVER (PARTITION BY source), 0) AS BIGINT)
              AS total_benign_count
    FROM per_category
), hundredths AS (
    SELECT *, CASE WHEN total_benign_count > 0
                   THEN (category_count * 20000 + total_benign_count) DIV (2 * total_benign_count) END AS h
    FROM totals
    WHERE category != 'Unknown'
)
SELECT source, category, total_benign_count, CAST(category_count AS BIGINT) AS category_count,
       CASE WHEN h IS NOT NULL THEN concat(
           CAST(h DIV 100 AS STRING), '.',
           CASE WHEN h % 10 = 0 THEN CAST((h % 100) DIV 10 AS STRING) ELSE lpad(CAST(h % 100 AS STRING), 2, '0') END,
           '%') END AS category_ratio
FROM hundredths
"""

# Items per source, category and pseudo-day (item length modulo 364), largest first.
DAILY_COUNTS_SQL = """
SELECT source, category, CAST(char_length(item) % 364 AS INT) AS day, count(item) AS num_count
FROM labelled_items
GROUP BY source, category, CAST(char_length(item) % 364 AS INT)
ORDER BY num_count DESC, source, category, day
"""

# The greatest item per source and category, in binary order.
LATEST_PER_CATEGORY_SQL = """
SELECT source, category, max(item) AS last_file_received
FROM labelled_items
GROUP BY source, category
"""

REPORTS_SQL = {
    "category_ratio": CATEGORY_RATIO_SQL,
    "daily_counts": DAILY_COUNTS_SQL,
    "latest_per_category": LATEST_PER_CATEGORY_SQL,
}


def report_sql(spark: SparkSession, name: str) -> DataFrame:
    """Run one report's SQL over the registered ``labelled_items`` view."""
    return spark.sql(REPORTS_SQL[name])
