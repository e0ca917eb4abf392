"""Bounded, repeatable samples of rows to train on, and folds that are held out."""

from __future__ import annotations

import zlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(folds: int) -> Column:
    """A document's fold, by the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def fold_of(doc_id: int, folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % folds


def sample(rows: DataFrame, most: int, salt: int = 0) -> DataFrame:
    """At most ``most`` rows, chosen by a hash of their doc_id."""
    return rows.where("doc_id is not null").orderBy(F.xxhash64("doc_id", F.lit(salt)), "doc_id").limit(most)
