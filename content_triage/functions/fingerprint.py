"""Row fingerprints and partition keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator placed between the values of a row before hashing.
FINGERPRINT_SEPARATOR = "||"


def row_fingerprint(columns: Sequence[str | Column]) -> Column:
    """Lower-case hex SHA-256 of the non-NULL values joined with ``||``.

    NULLs are skipped and the separator is not escaped, so rows that differ
    only in where a NULL sits share a fingerprint; see
    :func:`row_fingerprint_null_safe` for a collision-free variant.
    """
    return F.sha2(F.concat_ws(FINGERPRINT_SEPARATOR, *columns), 256)


def row_fingerprint_null_safe(columns: Sequence[str]) -> Column:
    """Lower-case hex SHA-256 of the row as a compact JSON object.

    The object names each non-NULL column, in order, so the position of a
    NULL changes the hash.
    """
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in columns]), {"ignoreNullFields": "true"}), 256)


def hash_partition_key(value: Column) -> Column:
    """A fixed-length partition value for free text; NULL stays NULL."""
    return F.sha2(value, 256)


def slug_partition_key(value: Column) -> Column:
    """A readable, path-safe partition value.

    Leading and trailing spaces are removed, every character outside
    ``A-Z a-z 0-9 _ -`` becomes ``_`` and the result is lower-cased.
    """
    return F.lower(F.regexp_replace(F.trim(value, F.lit(" ")), r"[^A-Za-z0-9_-]", "_"))
