"""Fingerprinting, de-duplication and column profiles of article deliveries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from content_triage.functions.fingerprint import row_fingerprint, row_fingerprint_null_safe
from content_triage.schemas import ARTICLE_COLUMNS


def with_fingerprint(df: DataFrame, columns: Sequence[str] = ARTICLE_COLUMNS, name: str = "row_hash") -> DataFrame:
    return df.select(*columns, row_fingerprint(list(columns)).alias(name))


def dedupe_by_key(df: DataFrame, key: str = "row_hash") -> DataFrame:
    """One (arbitrary) row per key; partial aggregation collapses repeats map-side."""
    return df.dropDuplicates([key])


def duplicate_groups(df: DataFrame, columns: Sequence[str] = ARTICLE_COLUMNS) -> DataFrame:
    """(row_hash, copies, distinct_rows) for fingerprints on more than one row.

    ``distinct_rows`` above 1 shows rows that collide only because the
    fingerprint skips NULLs. Counted in two aggregation steps, so a hot
    fingerprint is combined map-side rather than gathered in one task.
    """
    hashed = with_fingerprint(df, columns)
    per_value = hashed.groupBy("row_hash", *columns).agg(F.count(F.lit(1)).alias("n"))
    groups = per_value.groupBy("row_hash").agg(
        F.sum("n").cast("long").alias("copies"), F.count(F.lit(1)).cast("long").alias("distinct_rows")
    )
    return groups.where(F.col("copies") > 1)


def null_safe_fingerprints(df: DataFrame, columns: Sequence[str] = ARTICLE_COLUMNS) -> DataFrame:
    """Each distinct row once, with ``row_hash_safe`` (see ``row_fingerprint_null_safe``)."""
    return df.select(*columns).distinct().select(
        *columns, row_fingerprint_null_safe(list(columns)).alias("row_hash_safe")
    )


def null_blank_profile(df: DataFrame, columns: Sequence[str] = ARTICLE_COLUMNS) -> DataFrame:
    """(column_name, rows, nulls, blanks) for each column, in one pass.

    A blank is a non-NULL value that is empty after removing leading and
    trailing spaces (U+0020 only).
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in columns:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"n_{c}"))
        aggs.append(F.count_if(F.trim(F.col(c), F.lit(" ")) == "").alias(f"b_{c}"))
    counts = df.agg(*aggs)
    per_column = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col("rows").alias("rows"),
                F.col(f"n_{c}").alias("nulls"),
                F.col(f"b_{c}").alias("blanks"),
            )
            for c in columns
        ]
    )
    return counts.select(F.explode(per_column).alias("p")).select("p.*")


def value_profile(df: DataFrame, column: str) -> DataFrame:
    """(value, rows, value_length) for every distinct value; NULL is one value."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias("rows")).select(
        column, "rows", F.length(F.col(column)).cast("int").alias("value_length")
    )
