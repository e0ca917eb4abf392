"""Merging new rows into stored tables without a transactional table format.

``insert_new`` is an anti-join on the key followed by an append;
``upsert`` is a full outer join written as a new snapshot, so the target is
untouched until the new contents are complete.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: Keys of a delivery that may be broadcast. Their hashes take about 50 bytes each.
BROADCAST_KEYS = 2_000_000


class DuplicateKeyError(ValueError):
    """The source holds one key with different values."""


def new_rows(source: DataFrame, target_keys: DataFrame, key: str) -> DataFrame:
    """Source rows whose key is not among ``target_keys`` (NULL keys never match)."""
    return source.join(target_keys.select(key).where(F.col(key).isNotNull()), key, "left_anti")


def known_rows(stored: DataFrame, delivery: DataFrame, key: str) -> DataFrame:
    """The rows of ``stored`` whose key may be in ``delivery``, which is counted first.

    Hashes of a delivery's keys are sent to where the stored rows are read, so only
    rows that may match go on to a shuffle. All rows do if the delivery is too large.
    """
    if delivery.count() > BROADCAST_KEYS:
        return stored
    hashes = F.broadcast(delivery.select(F.xxhash64(key).alias("key_hash")))
    return stored.join(hashes, F.xxhash64(stored[key]) == F.col("key_hash"), "left_semi")


def check_unique_source(source: DataFrame, key: str, value_cols: Sequence[str]) -> DataFrame:
    """``source`` with exact repeats removed; raise if a key still repeats.

    Values are compared by a 64-bit hash per row, so the check is one
    aggregation with map-side combining and carries no payload.
    """
    digest = F.xxhash64(*[F.col(c) for c in value_cols])
    clashes = (
        source.select(key, digest.alias("d"))
        .groupBy(key)
        .agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
        .where(F.col("lo") != F.col("hi"))
        .limit(5)
        .collect()
    )
    if clashes:
        raise DuplicateKeyError(
            f"source holds different rows for {key} = " + ", ".join(repr(r[key]) for r in clashes)
        )
    return source.dropDuplicates([key])


def reconcile(delivery: DataFrame, stored: DataFrame, key: str, identity: Sequence[str]) -> DataFrame:
    """What storing ``delivery`` would mean: (key, copies, status, corrects).

    A row is a ``repeat`` if its key is stored, a ``correction`` if stored rows have
    its ``identity`` columns (``corrects`` counts them), and else ``new``. NULLs equal each
    other, but a row whose first identity column is NULL or blank has no identity.
    """
    first, *others = identity
    rows = delivery.groupBy(key).agg(F.count("*").alias("copies"), F.min(F.struct(*identity)).alias("own")).select(key, "copies", "own.*")
    known = stored.select(key).distinct().withColumn("known", F.lit(True))
    alike = stored.where(F.trim(first) != "").groupBy(*identity).agg(F.count("*").alias("alike"))
    alike = alike.select("alike", *[F.col(c).alias(f"stored_{c}") for c in identity])
    same = F.col(first) == F.col(f"stored_{first}")
    for c in others:
        same = same & F.col(c).eqNullSafe(F.col(f"stored_{c}"))
    status = F.when(F.col("known"), "repeat").when(F.col("alike") > 0, "correction").otherwise("new")
    found = rows.join(known, key, "left").join(alike, same, "left").withColumn("status", status)
    return found.select(key, "copies", "status", F.when(F.col("status") == "correction", F.col("alike")).otherwise(0).alias("corrects"))


def upsert(target: DataFrame, source: DataFrame, key: str, value_cols: Sequence[str]) -> DataFrame:
    """Rows of target and source by key; a key in the source takes the source's values.

    Rows of the target are only checked against the source's keys, so a small
    delivery doesn't shuffle what is stored.
    """
    kept = target.join(source.select(key), key, "left_anti")
    return kept.select(key, *value_cols).unionByName(source.select(key, *value_cols))
