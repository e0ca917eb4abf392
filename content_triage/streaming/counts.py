"""Running item counts per source and category, kept as a small table.

Each micro-batch contributes deltas: +1 for a new result row, and for a
relabelled item -1 under its old category and +1 under the new one. The
counts table stores the id of the last batch it includes, so a batch that
is replayed after a restart is applied once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from content_triage.sources.tables import overwrite_table, read_table, table_exists

COUNTS = "source string, category string, items long, last_batch long"


def read_counts(spark: SparkSession, table: str) -> DataFrame:
    if not table_exists(spark, table):
        return spark.createDataFrame([], COUNTS)
    return read_table(spark, table)


def applied_through(spark: SparkSession, table: str) -> int:
    if not table_exists(spark, table):
        return -1
    row = read_table(spark, table).agg(F.max("last_batch").alias("b")).first()
    return -1 if row.b is None else int(row.b)


def apply_deltas(spark: SparkSession, table: str, deltas: DataFrame, batch_id: int) -> None:
    """Add (source, category, delta) rows to the counts, once per batch id."""
    if applied_through(spark, table) >= batch_id:
        return
    summed = deltas.groupBy("source", "category").agg(F.sum("delta").alias("delta"))
    current = read_counts(spark, table).select("source", "category", "items")
    merged = (
        current.join(summed, ["source", "category"], "full_outer")
        .select(
            "source",
            "category",
            (F.coalesce("items", F.lit(0)) + F.coalesce("delta", F.lit(0))).cast("long").alias("items"),
            F.lit(batch_id).cast("long").alias("last_batch"),
        )
        .where(F.col("items") != 0)
    )
    # A row without a category records the batch even when every count is 0.
    stamp = spark.createDataFrame([(None, None, 0, batch_id)], COUNTS)
    overwrite_table(merged.unionByName(stamp), table)


def current_counts(spark: SparkSession, *tables: str) -> DataFrame:
    out = None
    for t in tables:
        part = read_counts(spark, t).where(F.col("source").isNotNull()).select("source", "category", "items")
        out = part if out is None else out.unionByName(part)
    return out
