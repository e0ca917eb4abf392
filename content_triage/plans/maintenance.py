"""Upkeep of stored tables: merging small files and deleting what has expired.

Both write new snapshots that take effect in one step. A run that stops midway
leaves each table as it was before or after, and the next run finishes the rest.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from content_triage.functions.dates import day_start_utc, parse_article_date
from content_triage.plans.jobs import Workflow
from content_triage.schemas import BUCKETED_IMAGES, IMAGE_ERRORS, IMAGE_RESULTS, IMAGE_TEXT, STORED_ARTICLES, TEXT_RESULTS
from content_triage.sources.tables import overwrite_table, partition_folders, read_folders, read_table, replace_partitions, table_exists

#: The size that data files should have.
TARGET_BYTES = 128 << 20


def data_files(spark: SparkSession, table: str) -> DataFrame:
    """(partition, files, bytes) for each partition folder name of a stored table. The files
    are listed by Spark and not opened."""
    folders = [f"{table.rstrip('/')}/{folder}" for folder in partition_folders(spark, table)]
    if not folders:
        return spark.createDataFrame([], "partition string, files long, bytes long")
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folders)
    partition = F.element_at(F.split("path", "/"), -2).alias("partition")
    return listed.groupBy(partition).agg(F.count("*").alias("files"), F.sum("length").alias("bytes"))


def compact_table(spark: SparkSession, table: str, schema, partition_by: str, target_bytes: int = TARGET_BYTES) -> list[str]:
    """Merge the small files of a partitioned table, and return the partitions rewritten.

    A partition below ``target_bytes`` becomes one file, a larger one files of about that
    size. Partitions that are so already keep their files, so a second run does nothing.
    """
    parts = F.ceil(F.col("bytes") / target_bytes)
    crowded = data_files(spark, table).select("partition", parts.cast("int").alias("parts"), "files")
    crowded = crowded.where("files > if(parts <= 1, 1, 2 * parts)").select("partition", "parts").collect()
    if not crowded:
        return []
    names = {r.partition for r in crowded}
    folders = [folder for folder in partition_folders(spark, table) if folder.split("/")[1] in names]
    own = F.element_at(F.split("_metadata.file_path", "/"), -2).alias("partition")
    rows = read_folders(spark, table, folders, schema, [own])
    # One row for each partition that is rewritten.
    rows = rows.join(F.broadcast(spark.createDataFrame(crowded, "partition string, parts int")), "partition")
    spread = F.pmod(F.xxhash64(*schema.fieldNames()), "parts")
    rows = rows.repartition("partition", spread).select(*schema.fieldNames())
    replace_partitions(rows, table, partition_by, names)
    return sorted(names)


def compact_articles(spark: SparkSession, table: str, target_bytes: int = TARGET_BYTES) -> list[str]:
    return compact_table(spark, table, STORED_ARTICLES, "date_key", target_bytes)


def _delete(spark: SparkSession, table: str, schema, expired: Column, partition_by: str) -> None:
    """Delete rows from the partitions that hold ``expired`` ones; others keep their files."""
    folders = partition_folders(spark, table)
    own = F.element_at(F.split("_metadata.file_path", "/"), -2).alias("partition")
    touched = read_folders(spark, table, folders, schema, [own]).where(expired).select("partition").distinct()
    names = {r.partition for r in touched.collect()}
    if names:
        rows = read_folders(spark, table, [folder for folder in folders if folder.split("/")[1] in names], schema)
        replace_partitions(rows.where(~expired).hint("rebalance", partition_by), table, partition_by, names)


def _delete_small(spark: SparkSession, table: str, schema, kept: Column | None = None, known: DataFrame | None = None) -> None:
    if table_exists(spark, table):
        rows = read_table(spark, table, schema)
        rows = rows.where(kept) if kept is not None else rows.join(known, "filename", "left_semi")
        overwrite_table(rows.select(*schema.fieldNames()), table)


def purge_expired(spark: SparkSession, root: str, keep_from: dt.date) -> None:
    """Delete the articles and images of a workflow's tables that are older than midnight UTC
    of ``keep_from``, with their texts, errors and labels.

    An article's time is the day of its date, an image's is when its file was modified.
    Items without a time stay. Each table is judged by the times that it holds
    itself, so a run that was stopped can be repeated.
    """
    w = Workflow(root)
    start = F.timestamp_seconds(F.lit((keep_from - dt.date(1970, 1, 1)).days * 86_400))
    old_article = F.coalesce(day_start_utc(parse_article_date(F.col("date"))) < start, F.lit(False))
    old_image = F.coalesce(F.col("modified") < start, F.lit(False))
    _delete(spark, w.articles, STORED_ARTICLES, old_article, "date_key")
    _delete_small(spark, w.text_results, TEXT_RESULTS, ~old_article)
    _delete(spark, w.images, BUCKETED_IMAGES, old_image, "bucket")
    _delete_small(spark, w.image_text, IMAGE_TEXT, ~old_image)
    _delete_small(spark, w.image_results, IMAGE_RESULTS, ~old_image)
    # Errors bear no time, but every one belongs to a stored image.
    _delete_small(spark, w.image_errors, IMAGE_ERRORS, known=read_table(spark, w.images, BUCKETED_IMAGES).select("filename"))


def remaining_items(spark: SparkSession, root: str) -> DataFrame:
    """(source, item_id, category) of every stored article and image, the category NULL
    for unreadable images."""
    w = Workflow(root)
    text = read_table(spark, w.articles, STORED_ARTICLES).select("row_hash").join(read_table(spark, w.text_results, TEXT_RESULTS), "row_hash", "left")
    images = read_table(spark, w.images, BUCKETED_IMAGES).select("filename").join(read_table(spark, w.image_results, IMAGE_RESULTS), "filename", "left")
    return text.select(F.lit("Text").alias("source"), F.col("row_hash").alias("item_id"), "category").unionByName(images.select(F.lit("Images").alias("source"), F.col("filename").alias("item_id"), "category"))
