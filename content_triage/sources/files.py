"""Watched image folders.

A *listing* has one row per file: ``path`` (full URI), ``modified``,
``length`` and ``imagebytes``. :func:`list_folders` makes one with Spark's
``binaryFile`` source; a listing saved as a table works the same way.

:func:`image_set` applies the ingest rules to a listing: only files directly
inside a watched folder, non-empty, not hidden (``.``) or underscored
(``_``); the base name is kept exactly; the lowest-ranked folder wins a name,
and within one path the latest modification wins.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F



# The fixed schema of Spark's binaryFile source (streams must state it).
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def list_folders(spark: SparkSession, locations: Iterable[str]) -> DataFrame:
    """A listing of every file under ``locations`` (recursively; :func:`image_set`
    keeps only the files directly inside a watched folder)."""
    paths = [loc.rstrip("/") for loc in locations]
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(paths)
    )
    return files.select(
        F.col("path"),
        F.col("modificationTime").alias("modified"),
        F.col("length"),
        F.col("content").alias("imagebytes"),
    )


def stream_folders(spark: SparkSession, root: str, **options: str) -> DataFrame:
    """The files landing anywhere under ``root`` as a stream, in listing form."""
    files = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", "true")
        .options(**options)
        .load(root.rstrip("/"))
    )
    return files.select(
        F.col("path"),
        F.col("modificationTime").alias("modified"),
        F.col("length"),
        F.col("content").alias("imagebytes"),
    )


def base_name(path):
    return F.substring_index(path, "/", -1)


def parent_folder(path):
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def eligible_files(listing: DataFrame, sources: DataFrame) -> DataFrame:
    """Listing rows that sit directly inside a watched folder and pass the name
    rules, with ``filename``, ``folder`` and ``rank`` attached. A ``delivery`` column is kept."""
    folders = sources.select(
        F.regexp_replace(F.col("location"), "/+$", "").alias("parent"),
        F.col("folder"),
        F.col("rank").cast("int").alias("rank"),
    )
    named = listing.select(
        "path",
        "modified",
        "length",
        "imagebytes",
        base_name(F.col("path")).alias("filename"),
        parent_folder(F.col("path")).alias("parent"),
        *[c for c in listing.columns if c == "delivery"],
    ).where(
        (F.col("length") > 0)
        & (F.col("filename") != "")
        & ~F.col("filename").startswith(".")
        & ~F.col("filename").startswith("_")
    )
    return named.join(folders, "parent").drop("parent")


def image_set(listing: DataFrame, sources: DataFrame, reject_conflicts: bool = False) -> DataFrame:
    """One row per file name: filename, imagebytes, folder, modified, digest.

    The winner of a name is the file of the lowest-ranked folder; among rows
    of one path the latest ``modified`` (then the longer, then by content
    hash, so the choice is repeatable). Exact repeats collapse naturally.
    Chosen with ``min_by`` so that a name held by many rows is reduced
    map-side instead of being gathered in one task.

    With ``reject_conflicts`` the job fails if two files of equal rank and time
    hold different bytes for one name, since neither is the right one.
    """
    files = eligible_files(listing, sources)
    order = F.struct(
        F.col("rank"),
        (-F.unix_micros("modified")).alias("newest"),
        (-F.col("length")).alias("longest"),
        F.xxhash64("imagebytes").alias("content"),
    )
    winner = F.struct("imagebytes", "folder", "modified", F.xxhash64("imagebytes").alias("digest"))
    if reject_conflicts:
        # The same choice twice, but for the last resort, the content: if the two
        # differ, nothing but the content decided.
        least, most = (F.struct("rank", (-F.unix_micros("modified")).alias("newest"), x.alias("content")) for x in (F.xxhash64("imagebytes"), F.bitwise_not(F.xxhash64("imagebytes"))))
        chosen = files.groupBy("filename").agg(F.min_by(winner, least).alias("w"), F.min_by(F.xxhash64("imagebytes"), most).alias("other"))
        problem = F.raise_error(F.concat(F.lit("different files for the name "), "filename")).cast("binary")
        imagebytes = F.when(F.col("w.digest") != F.col("other"), problem).otherwise(F.col("w.imagebytes"))
        return chosen.select("filename", imagebytes.alias("imagebytes"), "w.folder", "w.modified", "w.digest")
    return (
        files.groupBy("filename")
        .agg(F.min_by(winner, order).alias("w"))
        .select("filename", "w.imagebytes", "w.folder", "w.modified", "w.digest")
    )


def trace_files(listing: DataFrame, sources: DataFrame, stored: DataFrame) -> DataFrame:
    """What storing ``listing`` would do with each of its files: (path, status, winner).

    ``status`` is the first that applies: ``outside`` the watched folders; ``ignored``, hidden
    or underscored; ``empty``; ``shadowed`` by the file ``winner`` of the same name in a
    folder of lower rank; ``new``; ``unchanged``; or ``replaced``. ``stored`` has the
    digest of each stored ``filename``.
    """
    folders = sources.select(F.regexp_replace("location", "/+$", "").alias("parent"), F.col("rank").cast("int").alias("rank"))
    filled = F.when(F.col("length") > 0, F.xxhash64("imagebytes"))
    # max_by skips rows without a time to order by.
    files = listing.groupBy("path").agg(F.max_by(filled, F.when(F.col("length") > 0, F.struct("modified", F.xxhash64("imagebytes")))).alias("digest"))
    files = files.withColumns({"filename": base_name(F.col("path")), "parent": parent_folder(F.col("path"))}).join(folders, "parent", "left")
    hidden = F.col("filename").startswith(".") | F.col("filename").startswith("_") | (F.col("filename") == "")
    fault = F.when(F.col("rank").isNull(), "outside").when(hidden, "ignored").when(F.col("digest").isNull(), "empty")
    files = files.withColumn("fault", fault)
    first = files.where("fault is null").groupBy("filename").agg(F.min(F.struct("rank", "path")).alias("first"))
    known = stored.select("filename", F.col("digest").alias("stored"))
    files = files.join(first, "filename", "left").join(known, "filename", "left")
    shadowed = F.col("fault").isNull() & (F.col("first.rank") < F.col("rank"))
    status = F.coalesce("fault", F.when(shadowed, "shadowed").when(F.col("stored").isNull(), "new").when(F.col("stored") == F.col("digest"), "unchanged").otherwise("replaced"))
    return files.select("path", status.alias("status"), F.when(shadowed, F.col("first.path")).alias("winner"))


def read_image_metadata(spark: SparkSession, path: str) -> DataFrame:
    """Decode image files at ``path`` with Spark's ``image`` source:
    (origin, height, width, n_channels, mode); files that cannot be decoded
    keep their row with -1 dimensions."""
    images = spark.read.format("image").option("dropInvalid", "false").load(path)
    return images.select(
        F.col("image.origin").alias("origin"),
        F.col("image.height").alias("height"),
        F.col("image.width").alias("width"),
        F.col("image.nChannels").alias("n_channels"),
        F.col("image.mode").alias("mode"),
    )
