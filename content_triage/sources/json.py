"""Keyword taxonomies as JSON documents.

A taxonomy is one (usually pretty-printed, multi-line) JSON object holding an
ordered list ``threat_categories`` of ``{"category", "keywords"}`` entries;
other top-level fields are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from content_triage.schemas import TAXONOMY_DOCUMENT


def read_taxonomy_file(spark: SparkSession, path: str) -> DataFrame:
    """The JSON file at ``path`` as the only version of a taxonomy: (version, document)."""
    return spark.read.text(path, wholetext=True).select(F.lit(1).cast("long").alias("version"), F.col("value").alias("document"))


def parse_taxonomy(document: Column) -> Column:
    """The typed taxonomy struct of a JSON string column (NULL when unparsable)."""
    return F.when(F.try_parse_json(document).isNotNull(), F.from_json(document, TAXONOMY_DOCUMENT))


def is_unparsable(document: Column) -> Column:
    return document.isNull() | F.try_parse_json(document).isNull()
