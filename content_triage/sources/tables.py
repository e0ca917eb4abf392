"""Stored tables as numbered Parquet snapshots.

A table is a folder holding ``snapshot-000001``, ``snapshot-000002``, ...;
readers use the highest snapshot that carries the ``_COMMITTED`` marker.

* ``overwrite`` writes the next snapshot and commits it when the write has
  succeeded, so a failed run leaves the previous contents readable and a job
  may overwrite a table that its own plan reads.
* ``append`` adds files to the current snapshot (creating the first one when
  the table is absent), which is what incremental loads need.
* ``replace_partitions`` writes only some partitions anew. The next snapshot then
  lists, in a file ``_KEPT``, the partition folders of earlier snapshots that still count.

Old snapshots are kept; nothing here deletes data. One writer per table at
a time is assumed.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

SNAPSHOT_PREFIX = "snapshot-"
COMMIT_MARKER = "_COMMITTED"
KEPT_FOLDERS = "_KEPT"
_SNAPSHOT = re.compile(r"^snapshot-(\d{6,})$")


def _filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def _committed_snapshots(spark: SparkSession, path: str) -> list[int]:
    fs, root = _filesystem(spark, path)
    if not fs.exists(root):
        return []
    numbers = []
    for status in fs.listStatus(root):
        if not status.isDirectory():
            continue
        match = _SNAPSHOT.match(status.getPath().getName())
        if match and fs.exists(
            spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), COMMIT_MARKER)
        ):
            numbers.append(int(match.group(1)))
    return sorted(numbers)


def _snapshot_path(path: str, number: int) -> str:
    return f"{path.rstrip('/')}/{SNAPSHOT_PREFIX}{number:06d}"


def current_snapshot(spark: SparkSession, path: str) -> str | None:
    numbers = _committed_snapshots(spark, path)
    return _snapshot_path(path, numbers[-1]) if numbers else None


def table_exists(spark: SparkSession, path: str) -> bool:
    return current_snapshot(spark, path) is not None


def _commit(spark: SparkSession, snapshot: str) -> None:
    fs, folder = _filesystem(spark, snapshot)
    if not fs.exists(folder):
        fs.mkdirs(folder)
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, COMMIT_MARKER)
    fs.create(marker, True).close()


def _kept(spark: SparkSession, snapshot: str) -> list[str]:
    """Folders of earlier snapshots that belong to ``snapshot``, as snapshot/partition."""
    fs, listed = _filesystem(spark, f"{snapshot}/{KEPT_FOLDERS}")
    if not fs.exists(listed):
        return []
    # Spark's own readers skip names that start with an underscore.
    stream = fs.open(listed)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8").split("\n")
    finally:
        stream.close()


def partition_folders(spark: SparkSession, path: str) -> list[str]:
    """The folders that hold the table's rows, as snapshot/partition. A partition that was
    added to lies in several."""
    snapshot = current_snapshot(spark, path)
    if snapshot is None:
        return []
    fs, folder = _filesystem(spark, snapshot)
    names = [(status.getPath().getName(), status.isDirectory()) for status in fs.listStatus(folder)]
    if any(not is_folder and name[0] not in "_." for name, is_folder in names):
        raise ValueError(f"the table at {path} is not partitioned")
    own = [f"{folder.getName()}/{name}" for name, is_folder in names if is_folder and "=" in name]
    return own + _kept(spark, snapshot)


def read_folders(spark: SparkSession, path: str, folders: Sequence[str], schema: StructType | None, more: Sequence[Column] = ()) -> DataFrame:
    """The rows of some partition folders of a table, with columns such as ``_metadata`` if wanted."""
    by_snapshot: dict[str, list[str]] = {}
    for folder in folders:
        by_snapshot.setdefault(folder.split("/")[0], []).append(f"{path.rstrip('/')}/{folder}")
    parts = []
    for snapshot, own in by_snapshot.items():
        reader = spark.read if schema is None else spark.read.schema(schema)
        rows = reader.option("basePath", f"{path.rstrip('/')}/{snapshot}").parquet(*own)
        parts.append(rows.select(*(rows.columns if schema is None else schema.fieldNames()), *more))
    return reduce(DataFrame.unionByName, parts)


def read_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """The committed contents of a table. Give ``schema`` to read a table that
    may hold no data files (an empty partitioned write leaves none)."""
    snapshot = current_snapshot(spark, path)
    if snapshot is None:
        raise FileNotFoundError(f"no committed table at {path}")
    kept = _kept(spark, snapshot)
    older = read_folders(spark, path, kept, schema) if kept else None
    schema = schema or (older.schema if older else None)
    rows = (spark.read.schema(schema) if schema else spark.read).parquet(snapshot)
    rows = rows.select(*schema.fieldNames()) if schema else rows
    return rows.unionByName(older) if older else rows


def _write_snapshot(df: DataFrame, path: str, partition_by: Sequence[str], kept: Sequence[str] = ()) -> str:
    spark = df.sparkSession
    numbers = _committed_snapshots(spark, path)
    fs, _ = _filesystem(spark, path)
    number = (numbers[-1] if numbers else 0) + 1
    while fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(_snapshot_path(path, number))):
        number += 1
    snapshot = _snapshot_path(path, number)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(snapshot)
    if kept:
        out = fs.create(_filesystem(spark, f"{snapshot}/{KEPT_FOLDERS}")[1], True)
        out.write("\n".join(kept).encode())
        out.close()
    _commit(spark, snapshot)
    return snapshot


def overwrite_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as the next snapshot and commit it; returns the snapshot folder."""
    return _write_snapshot(df, path, partition_by)


def replace_partitions(df: DataFrame, path: str, partition_by: str, replaced: Collection[str]) -> str:
    """Put ``df`` in place of the partitions named in ``replaced`` (such as ``day=1``).

    All other partitions keep their files, and rows of ``df`` for them are added. The
    change takes effect in one step, when everything is written.
    """
    kept = [folder for folder in partition_folders(df.sparkSession, path) if folder.split("/")[1] not in replaced]
    return _write_snapshot(df, path, [partition_by], kept)


def append_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    """Add the rows of ``df`` to the table, creating it when absent."""
    spark = df.sparkSession
    snapshot = current_snapshot(spark, path)
    if snapshot is None:
        return overwrite_table(df, path, partition_by)
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(snapshot)
    return snapshot


def partition_columns(spark: SparkSession, path: str) -> list[str]:
    """Partition columns of a stored table, in order, as Spark's catalog sees them."""
    snapshot = current_snapshot(spark, path)
    if snapshot is None:
        raise FileNotFoundError(f"no committed table at {path}")
    name = "partition_probe_" + re.sub(r"[^0-9a-zA-Z]", "_", snapshot)[-40:]
    spark.catalog.createTable(name, path=snapshot, source="parquet")
    try:
        return [c.name for c in spark.catalog.listColumns(name) if c.isPartition]
    finally:
        spark.sql(f"DROP TABLE IF EXISTS `{name}`")
