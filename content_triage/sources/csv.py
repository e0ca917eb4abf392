"""Article deliveries as CSV files.

The dialect: a header line, fields quoted with ``"`` and inner quotes doubled,
quoted fields may span lines, an empty *unquoted* field is NULL and ``""`` is
the empty string. Columns are taken by position with a declared schema, so
the header's spelling does not matter. A record with too many or too few fields
fails the job that reads it, unless the caller passes another ``mode``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from content_triage.schemas import ARTICLES

# Spark gives an unquoted empty field the reader's nullValue and a quoted
# empty field the empty string; a nullValue that cannot occur in text keeps
# the two apart (with the default, both would read as NULL).
_UNQUOTED_EMPTY = "\u0000\u0001NULL\u0001\u0000"


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType = ARTICLES,
    **options: str,
) -> DataFrame:
    """Read headed CSV files at ``path`` with ``schema`` imposed by position."""
    settings = {
        "header": "true",
        "multiLine": "true",
        "quote": '"',
        "escape": '"',
        "nullValue": _UNQUOTED_EMPTY,
        "enforceSchema": "true",
        "mode": "FAILFAST",
    }
    settings.update({k: str(v) for k, v in options.items()})
    return spark.read.schema(schema).options(**settings).csv(path)


def read_articles_csv(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """One row per CSV record: title, text, subject, date, all strings."""
    return read_csv(spark, path, ARTICLES, **options)


def _records(spark: SparkSession, path: str, columns: int) -> DataFrame:
    """The records of CSV files that don't have exactly ``columns`` fields. ``record`` holds
    their text and ``fields`` their number, NULL if a quote stays open."""
    names = [*ARTICLES.fieldNames(), "extra"][:columns]
    schema = StructType([StructField(c, StringType()) for c in [*names, "record"]])
    quotes = F.length("record") - F.length(F.replace("record", F.lit('"')))
    unquoted = F.regexp_replace("record", '"[^"]*"', "")
    fields = F.when(quotes % 2 == 0, F.length(unquoted) - F.length(F.replace(unquoted, F.lit(","))) + 1)
    rows = read_csv(spark, path, schema, mode="PERMISSIVE", columnNameOfCorruptRecord="record")
    # Spark refuses to read nothing but the broken records, hence the title.
    rows = rows.where(F.coalesce("record", "title").isNotNull() & F.col("record").isNotNull())
    return rows.select(*names, "record", F.col("_metadata.file_path").alias("file"), fields.cast("int").alias("fields"))


def read_articles_with_rejects(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """The good records of a delivery, and the broken ones (file, record, fields).

    A good record has four fields and closes every quote. A broken one comes with its
    exact text and its number of fields, NULL where a quote stays open.
    """
    # Spark only tells the text of records whose length it doesn't expect. Expecting five
    # fields gives that of all with four, whose last quote may be open.
    right = _records(spark, path, 5)
    good = right.where("fields = 4").select(*ARTICLES.fieldNames())
    wrong = _records(spark, path, 4).select("file", "record", "fields")
    # With four fields, an open quote swallows the rest of the file after the third comma.
    unquoted = F.regexp_replace("record", '"[^"]*"', "")
    before = F.substring_index(unquoted, '"', 1)
    open_last = right.where(F.col("fields").isNull() & (F.length(before) - F.length(F.replace(before, F.lit(","))) == 3))
    return good, wrong.unionByName(open_last.select("file", "record", "fields"))


def read_articles_stream(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """The same dialect as a file stream: each new CSV file in ``path`` is read once."""
    settings = {
        "header": "true",
        "multiLine": "true",
        "quote": '"',
        "escape": '"',
        "nullValue": _UNQUOTED_EMPTY,
        "enforceSchema": "true",
        "mode": "FAILFAST",
    }
    settings.update({k: str(v) for k, v in options.items()})
    return spark.readStream.schema(ARTICLES).options(**settings).csv(path)


def apply_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Impose ``schema`` by column position: rename, then cast each column."""
    if len(df.columns) != len(schema.fields):
        raise ValueError(f"{len(df.columns)} columns cannot take a schema of {len(schema.fields)}")
    return df.toDF(*schema.fieldNames()).to(schema)
