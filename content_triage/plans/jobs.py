"""The workflow's jobs: each reads its inputs, does its work on the executors
and stores its output table (see :mod:`content_triage.sources.tables`).

Stages and the tables they exchange::

    taxonomy JSON --load_taxonomy--> taxonomy table, rules table
    CSV delivery  --ingest_text----> articles table (partitioned by date_key)
    file listing  --ingest_images--> images table (one row per file name)
    images table  --extract_image_text--> image text table (text or error)
    articles + rules --enrich_text-----> text results
    image text + rules --enrich_images-> image results, image errors
    both results  --write_reports--> daily counts, latest per category, ratio
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import cached_property

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from content_triage.functions.fingerprint import hash_partition_key, slug_partition_key
from content_triage.operators.classify import classify, rule_list
from content_triage.operators.dedupe import dedupe_by_key, with_fingerprint
from content_triage.operators.merge import known_rows, new_rows
from content_triage.operators.ocr import RECOGNISER_FAILED, EmbeddedTextRecogniser, extract_text, recogniser_label
from content_triage.operators.taxonomy import rules_of_current
from content_triage.plans import reports
from content_triage.schemas import (
    ARTICLE_COLUMNS,
    BUCKETED_IMAGES,
    IMAGE_ERRORS,
    IMAGE_RESULTS,
    IMAGE_SOURCE,
    IMAGE_TEXT,
    IMAGES,
    RULES,
    STORED_ARTICLES,
    TEXT_RESULTS,
    TEXT_SOURCE,
)
from content_triage.sources.csv import read_articles_csv, read_articles_with_rejects
from content_triage.sources.files import image_set, list_folders
from content_triage.sources.json import read_taxonomy_file
from content_triage.workspace import checkpoint_root, work_dir
from content_triage.sources.tables import (
    append_table,
    overwrite_table,
    partition_folders,
    read_table,
    replace_partitions,
    table_exists,
)

PARTITION_KEYS = {"hash": hash_partition_key, "slug": slug_partition_key}

#: File systems take names of 255 bytes, of which the column's name takes some.
LONGEST_PARTITION = 240

log = logging.getLogger(__name__)


# ---------------------------------------------------------------- taxonomy


def load_taxonomy(taxonomy: DataFrame, taxonomy_table: str, rules_table: str) -> DataFrame:
    """Store the highest taxonomy version and its ranked rules.

    ``taxonomy`` holds (version, document) rows with JSON documents. A
    document with a NULL, empty or blank keyword is rejected before anything
    is written. Returns the stored rules (priority, keyword, category).
    """
    spark = taxonomy.sparkSession
    parsed, rules = rules_of_current(taxonomy)
    overwrite_table(parsed.select(F.col("version").cast("long"), "threat_categories"), taxonomy_table)
    overwrite_table(rules, rules_table)
    return read_table(spark, rules_table, RULES)


# ---------------------------------------------------------------- articles


@dataclass
class IngestReport:
    """Outcome of one article delivery."""

    table: str
    input_rows: int
    repeats_removed: int
    inserted: int
    find_new: Callable[[], DataFrame] = field(repr=False)

    @cached_property
    def new(self) -> DataFrame:
        """The rows that were inserted. After a first delivery that is the stored table, which
        takes long to list, so it is only read when asked for."""
        return self.find_new()


def prepare_articles(articles: DataFrame, partition_key: str = "hash") -> DataFrame:
    """Fingerprinted, de-duplicated articles with their ``date_key``."""
    key = PARTITION_KEYS[partition_key]
    return dedupe_by_key(with_fingerprint(articles.select(*ARTICLE_COLUMNS))).withColumn(
        "date_key", key(F.col("date"))
    )


def store_articles(articles: DataFrame, table: str, partition_key: str = "hash") -> IngestReport:
    """Fingerprint, de-duplicate and store articles, partitioned by ``date_key``.

    The first run creates the table; later runs insert only fingerprints not
    stored yet (whole rows; stored rows never change), so re-running a
    delivery changes nothing. Rows are spread by ``date_key`` with a
    rebalance, which lets adaptive execution split a day that holds a large
    share of the rows across several writers. A date whose readable slug is too
    long for a folder name fails the delivery before anything is stored.
    """
    spark = articles.sparkSession
    seen, unique = Observation("delivered"), Observation("unique")
    delivered = articles.select(*ARTICLE_COLUMNS).observe(seen, F.count(F.lit(1)).alias("rows"))
    rows = dedupe_by_key(with_fingerprint(delivered)).observe(unique, F.count(F.lit(1)).alias("rows"))
    date_key = PARTITION_KEYS[partition_key](F.col("date"))
    problem = F.raise_error(F.concat(F.lit("too long to name a partition: "), "date")).cast("string")
    rows = rows.withColumn("date_key", F.when(F.length(date_key) > LONGEST_PARTITION, problem).otherwise(date_key))
    if table_exists(spark, table):
        # The delivery is compared with the stored keys and then stored; the
        # checkpoint reads it once.
        checkpoint_root(spark)
        rows = rows.checkpoint()
        known = known_rows(read_articles(spark, table).select("row_hash"), rows, "row_hash").distinct().checkpoint()
        new = new_rows(rows, known, "row_hash").select(*STORED_ARTICLES.fieldNames())
        before = rows.join(known, "row_hash", "left_semi").count()
        if before < _observed(unique):
            append_table(new.hint("rebalance", "date_key"), table, ["date_key"])
        find_new = lambda: new
    else:
        before = 0
        overwrite_table(rows.select(*STORED_ARTICLES.fieldNames()).hint("rebalance", "date_key"), table, ["date_key"])
        find_new = lambda: read_articles(spark, table)
    report = IngestReport(table, _observed(seen), _observed(seen) - _observed(unique), _observed(unique) - before, find_new)
    log.info(
        "articles into %s: %d delivered, %d removed as repeats, %d inserted",
        table, report.input_rows, report.repeats_removed, report.inserted,
    )
    return report


def _observed(rows: Observation) -> int:
    """The number of rows seen; a plan that Spark found to be empty reports none."""
    try:
        return int(rows.get["rows"])
    except Py4JJavaError as exc:
        if "assertion failed" not in str(exc):
            raise
        return 0


def ingest_text(spark: SparkSession, csv_path: str, table: str, partition_key: str = "hash") -> IngestReport:
    """Read a CSV delivery (declared string schema, multi-line quoted fields,
    doubled quotes) and store it with :func:`store_articles`."""
    return store_articles(read_articles_csv(spark, csv_path), table, partition_key)


def ingest_text_with_rejects(spark: SparkSession, csv_path: str, table: str, rejects_table: str) -> IngestReport:
    """Store the good records of a CSV delivery, and add its broken ones (file, record, fields)
    to a table for repair. Files whose broken records are there already add none."""
    good, bad = read_articles_with_rejects(spark, csv_path)
    report = store_articles(good, table)
    if table_exists(spark, rejects_table):
        bad = bad.join(read_table(spark, rejects_table).select("file").distinct(), "file", "left_anti")
    append_table(bad, rejects_table)
    return report


def read_articles(spark: SparkSession, table: str) -> DataFrame:
    """The stored articles; partition values always read back as strings."""
    return read_table(spark, table, STORED_ARTICLES)


# ---------------------------------------------------------------- images


def ingest_images(listing: DataFrame, sources: DataFrame, table: str, mode: str = "upsert", buckets: int = 64) -> DataFrame:
    """Load the image set of a listing into the images table.

    ``mode='upsert'`` (default) creates the table or merges by file name: new
    names are added and names in the listing take its bytes. ``mode='append'`` adds
    the rows without merging.

    The table is divided into ``buckets`` by a hash of the file name, a number that
    stays as the table was created. An upsert rewrites only buckets where a stored
    image changes. Others keep their files, and new images are added to them. It
    takes effect in one step, so a failure leaves the old contents readable.
    """
    spark = listing.sparkSession
    incoming = image_set(listing, sources, reject_conflicts=mode == "upsert").select(*IMAGES.fieldNames())
    if mode not in ("append", "upsert"):
        raise ValueError(f"unknown mode {mode!r}")
    stored = partition_folders(spark, table)
    if stored:
        buckets = int(stored[0].rsplit("-", 1)[1])
    bucket = F.concat_ws("-of-", F.pmod(F.xxhash64("filename"), F.lit(buckets)), F.lit(buckets))
    if stored and mode == "upsert":
        _upsert_images(incoming.withColumn("bucket", bucket), table)
    elif table_exists(spark, table):
        append_table(incoming.withColumn("bucket", bucket).hint("rebalance", "bucket"), table, ["bucket"])
    else:
        overwrite_table(incoming.withColumn("bucket", bucket).hint("rebalance", "bucket"), table, ["bucket"])
    return read_table(spark, table, IMAGES)


def ingest_folders(spark: SparkSession, sources: DataFrame, table: str) -> DataFrame:
    """List the watched folders and load their image files with :func:`ingest_images`."""
    return ingest_images(list_folders(spark, [r.location for r in sources.select("location").collect()]), sources, table)


def _upsert_images(incoming: DataFrame, table: str) -> None:
    spark = incoming.sparkSession
    # Read once for the comparison and again for the write.
    checkpoint_root(spark)
    incoming = incoming.checkpoint()
    stored = read_table(spark, table, BUCKETED_IMAGES)
    values = ["folder", "modified", "digest"]
    known = known_rows(stored.select("filename", *values), incoming, "filename").groupBy("filename", *values).agg(F.count(F.lit(1)).alias("copies"))
    same = known.groupBy("filename").agg(F.count(F.lit(1)).alias("versions"), F.sum("copies").alias("copies"), F.first(F.struct(*values)).alias("old"))
    as_stored = F.expr("versions = 1 and copies = 1") & F.col("old").eqNullSafe(F.struct(*values))
    status = F.when(F.col("versions").isNull(), "new").when(as_stored, "same").otherwise("changed")
    status = incoming.drop("imagebytes").join(same, "filename", "left").select("filename", "bucket", status.alias("status")).where("status != 'same'").checkpoint()
    changes = status.agg(F.count(F.lit(1)).alias("n"), F.collect_set(F.when(F.col("status") == "changed", F.col("bucket"))).alias("buckets")).first()
    if not changes.n:
        return
    kept = stored.where(F.col("bucket").isin(changes.buckets)).join(status.where("status = 'changed'"), "filename", "left_anti")
    rows = kept.unionByName(incoming.join(status.select("filename"), "filename", "left_semi"))
    replace_partitions(rows.hint("rebalance", "bucket"), table, "bucket", {f"bucket={b}" for b in changes.buckets})


def collect_new_files(listing: DataFrame, sources: DataFrame, stored: DataFrame) -> DataFrame:
    """(filename, folder, imagebytes) of names in the listing's image set that
    are not stored yet; stored names are skipped even if their bytes changed."""
    incoming = image_set(listing, sources)
    return new_rows(incoming, stored.select("filename"), "filename").select("filename", "folder", "imagebytes")


def extract_image_text(
    spark: SparkSession,
    images_table: str,
    text_table: str,
    recogniser=None,
    limit: int | None = None,
) -> DataFrame:
    """Read the text of every stored image (or of the ``limit`` smallest file
    names) once and store (filename, text, error, modified)."""
    images = read_table(spark, images_table, IMAGES)
    if limit is not None:
        images = first_images(images, limit)
    overwrite_table(extract_text(images, recogniser), text_table)
    return read_table(spark, text_table, IMAGE_TEXT)


def refresh_image_text(spark: SparkSession, images_table: str, text_table: str, recogniser=None) -> DataFrame:
    """Bring the image text table up to date with the images table.

    Only images that are new, or whose bytes changed (another digest), are
    read, and so are those that the recogniser failed on before or that another
    recogniser, or another version of it, read. The text of other
    unchanged images is kept, and the text of replaced or removed images is
    dropped. The table is rewritten as one snapshot.
    """
    if not table_exists(spark, text_table):
        return extract_image_text(spark, images_table, text_table, recogniser)
    images = read_table(spark, images_table, IMAGES)
    current = images.select("filename", "digest", "modified")
    failed = F.coalesce(F.col("error").startswith(RECOGNISER_FAILED), F.lit(False))
    reader = recogniser_label(recogniser or EmbeddedTextRecogniser())
    stored = read_table(spark, text_table, IMAGE_TEXT).where(~failed & F.col("recogniser").eqNullSafe(F.lit(reader)))
    kept = stored.drop("modified").join(current, ["filename", "digest"])
    todo = images.join(stored.select("filename", "digest"), ["filename", "digest"], "left_anti")
    fresh = extract_text(todo, recogniser)
    overwrite_table(kept.select(*IMAGE_TEXT.fieldNames()).unionByName(fresh.select(*IMAGE_TEXT.fieldNames())), text_table)
    return read_table(spark, text_table, IMAGE_TEXT)


def refresh_text_results(
    spark: SparkSession,
    articles_table: str,
    ranked: list[tuple[int, str, str]],
    results_table: str,
    added: IngestReport | None = None,
) -> DataFrame:
    """Bring the text results up to date with the stored articles.

    The rules that produced the results are stored beside them. With the
    same rules, only stored rows without a result are labelled and appended
    (stored rows never change); with other rules every row is labelled again
    in one overwrite. ``added`` tells what the last delivery inserted: if nothing
    else lacks a result, the stored articles aren't searched for it.
    """
    rules_used = f"{results_table.rstrip('/')}_rules"
    same = (
        table_exists(spark, results_table)
        and table_exists(spark, rules_used)
        and sorted(tuple(r) for r in read_table(spark, rules_used, RULES).collect()) == sorted(ranked)
    )
    if same:
        articles = read_articles(spark, articles_table)
        labelled = read_table(spark, results_table, TEXT_RESULTS)
        # Both counts come from the files' footers.
        if added is not None and labelled.count() + added.inserted == articles.count():
            unlabelled = added.new
        else:
            unlabelled = new_rows(articles, labelled, "row_hash")
        append_table(label_articles(unlabelled, ranked), results_table)
        return read_table(spark, results_table, TEXT_RESULTS)
    # No taxonomy has a blank keyword: a run that stops here is done again.
    overwrite_table(_rules_table(spark, [(0, "", "")]), rules_used)
    results = enrich_text(spark, articles_table, ranked, results_table)
    overwrite_table(_rules_table(spark, ranked), rules_used)
    return results


def _rules_table(spark: SparkSession, ranked: list[tuple[int, str, str]]) -> DataFrame:
    # Spark reads an Arrow table itself, but starts a Python worker on every core for a list.
    return spark.createDataFrame(pa.table({name: [rule[i] for rule in ranked] for i, name in enumerate(RULES.fieldNames())}), RULES)


def first_images(images: DataFrame, n: int) -> DataFrame:
    """The ``n`` images with the smallest file names in binary order.

    Only the names go through the ordering; the bytes are joined back, so no
    payload is sorted. The names are range-partitioned and written once, and
    only the number of names in each range reaches the Spark driver.
    """
    return images.join(_smallest_names(images.select("filename"), n), "filename", "left_semi")


def _smallest_names(names: DataFrame, n: int) -> DataFrame:
    spark = names.sparkSession
    # Written, because the ranges would be drawn anew for each job.
    path = work_dir(spark, "names")
    names.repartitionByRange("filename").withColumn("part", F.spark_partition_id()).write.parquet(path)
    ranged = spark.read.schema("filename string, part int").parquet(path)
    sizes = sorted((r.part, r.rows) for r in ranged.groupBy("part").agg(F.count(F.lit(1)).alias("rows")).collect())
    whole, needed, boundary = [], n, None
    for part, rows in sizes:
        if needed <= 0:
            break
        if rows <= needed:
            whole.append(part)
            needed -= rows
        else:
            boundary = part
            break
    kept = ranged.where(F.col("part").isin(whole)).select("filename")
    if boundary is not None and needed > 0:
        from pyspark.sql.window import Window

        edge = (
            ranged.where(F.col("part") == boundary)
            .withColumn("i", F.row_number().over(Window.partitionBy("part").orderBy("filename")))
            .where(F.col("i") <= needed)
            .select("filename")
        )
        kept = kept.unionByName(edge)
    return kept


# ---------------------------------------------------------------- labels


def label_articles(articles: DataFrame, rules, text_col: str = "title", method: str = "expression") -> DataFrame:
    """(title, category, row_hash, date) with the category of ``text_col``."""
    labelled = classify(articles.select("title", "text", "row_hash", "date"), text_col, rules, method)
    return labelled.select(*TEXT_RESULTS.fieldNames())


def enrich_text(
    spark: SparkSession,
    articles_table: str,
    rules,
    results_table: str,
    text_col: str = "title",
    method: str = "expression",
) -> DataFrame:
    """Label every stored article and overwrite the text results in one write.

    Only ``title``/``text_col``, ``row_hash`` and ``date`` are read from the
    stored table (column pruning reaches the Parquet scan).
    """
    ranked = rules if isinstance(rules, list) else rule_list(rules)
    articles = read_articles(spark, articles_table)
    overwrite_table(label_articles(articles, ranked, text_col, method), results_table)
    return read_table(spark, results_table, TEXT_RESULTS)


def label_images(image_text: DataFrame, rules, method: str = "expression") -> DataFrame:
    """(filename, category, modified) for every readable image."""
    readable = image_text.where(F.col("error").isNull())
    if "modified" not in readable.columns:
        readable = readable.withColumn("modified", F.lit(None).cast("timestamp"))
    return classify(readable, "text", rules, method).select(*IMAGE_RESULTS.fieldNames())


def image_errors(image_text: DataFrame) -> DataFrame:
    return image_text.where(F.col("error").isNotNull()).select(*IMAGE_ERRORS.fieldNames())


def enrich_images(
    spark: SparkSession,
    text_table: str,
    rules,
    results_table: str,
    errors_table: str,
    method: str = "expression",
) -> DataFrame:
    """Label every readable image by its stored text (one overwrite) and write
    the unreadable ones to the errors table."""
    ranked = rules if isinstance(rules, list) else rule_list(rules)
    image_text = read_table(spark, text_table, IMAGE_TEXT)
    overwrite_table(label_images(image_text, ranked, method), results_table)
    overwrite_table(image_errors(image_text), errors_table)
    return read_table(spark, results_table, IMAGE_RESULTS)


def resume_enrich_images(
    spark: SparkSession,
    images_table: str,
    rules,
    results_table: str,
    errors_table: str,
    recogniser=None,
    method: str = "expression",
) -> DataFrame:
    """Finish a stopped labelling run.

    Only stored images with neither a result nor an error row are read and
    labelled; their rows are appended, so rows written before keep their
    values and no file name is labelled twice.
    """
    ranked = rules if isinstance(rules, list) else rule_list(rules)
    images = read_table(spark, images_table, IMAGES)
    for done in (results_table, errors_table):
        if table_exists(spark, done):
            images = new_rows(images, read_table(spark, done).select("filename"), "filename")
    # Results and errors are two writes; the text is read once and kept in
    # the shared checkpoint folder for both.
    checkpoint_root(spark)
    text = extract_text(images, recogniser).checkpoint(eager=True)
    append_table(label_images(text, ranked, method), results_table)
    append_table(image_errors(text), errors_table)
    return read_table(spark, results_table, IMAGE_RESULTS)


def switch_recogniser(
    spark: SparkSession,
    images_table: str,
    text_table: str,
    rules,
    results_table: str,
    errors_table: str,
    recogniser,
) -> DataFrame:
    """Read all stored images with another recogniser and label them by the new texts.

    Returns (filename, old_category, category) for every stored image, NULL where it
    is unreadable. Texts, errors and labels are each replaced in one write. Images
    that this recogniser has read already aren't read again, so a stopped run can be
    repeated and a second one changes nothing.
    """
    # The snapshot before this run stays as it is.
    old = read_table(spark, results_table, IMAGE_RESULTS).select("filename", F.col("category").alias("old_category"))
    refresh_image_text(spark, images_table, text_table, recogniser)
    new = enrich_images(spark, text_table, rules, results_table, errors_table).select("filename", "category")
    names = read_table(spark, images_table, IMAGES).select("filename")
    return names.join(old, "filename", "left").join(new, "filename", "left")


# ---------------------------------------------------------------- reports


def write_reports(spark: SparkSession, text_results: str, image_results: str, folder: str) -> dict[str, str]:
    """Store the three reports under ``folder``; returns their table paths."""
    items = reports.labelled_items(
        read_table(spark, text_results, TEXT_RESULTS), read_table(spark, image_results, IMAGE_RESULTS)
    )
    paths = {
        "category_ratio": f"{folder}/category_ratio",
        "daily_counts": f"{folder}/daily_counts",
        "latest_per_category": f"{folder}/latest_per_category",
    }
    plans = {
        "category_ratio": reports.category_ratio(items),
        "daily_counts": reports.daily_counts(items),
        "latest_per_category": reports.latest_per_category(items),
    }
    # Three small independent jobs: submitted together, any failure raises.
    with ThreadPoolExecutor(max_workers=len(plans)) as pool:
        for done in [pool.submit(overwrite_table, df, paths[name]) for name, df in plans.items()]:
            done.result()
    return paths


@dataclass
class Workflow:
    """Table paths of one workflow, all under ``root``."""

    root: str

    def __getattr__(self, name: str) -> str:
        if name.startswith("_"):
            raise AttributeError(name)
        return f"{self.root.rstrip('/')}/{name}"


def run_workflow(
    spark: SparkSession,
    csv_path: str,
    listing: DataFrame,
    sources: DataFrame,
    taxonomy: DataFrame,
    root: str,
    recogniser=None,
) -> DataFrame:
    """Every stage from raw deliveries to the reports; returns the category ratio.

    Running it again with later deliveries refreshes the stored tables
    (insert-only for articles, upsert for images) and brings the results up
    to date: only new or changed images are read, and articles are labelled
    again only when the rules changed (otherwise only new rows are). All
    three reports are rewritten; a repeat with the same deliveries changes
    nothing.
    """
    w = Workflow(root)
    rules = load_taxonomy(taxonomy, w.taxonomy, w.rules)
    ranked = rule_list(rules)

    def text_branch() -> None:
        added = ingest_text(spark, csv_path, w.articles)
        refresh_text_results(spark, w.articles, ranked, w.text_results, added)

    def image_branch() -> None:
        ingest_images(listing, sources, w.images)
        refresh_image_text(spark, w.images, w.image_text, recogniser)
        enrich_images(spark, w.image_text, ranked, w.image_results, w.image_errors)

    # The two sources share nothing until the reports, so their jobs are
    # submitted from two threads and run side by side; any failure raises.
    with ThreadPoolExecutor(max_workers=2) as pool:
        for branch in [pool.submit(text_branch), pool.submit(image_branch)]:
            branch.result()
    paths = write_reports(spark, w.text_results, w.image_results, w.reports)
    return read_table(spark, paths["category_ratio"])


def run_from_files(spark: SparkSession, taxonomy_path: str, csv_path: str, sources: DataFrame, root: str, recogniser=None) -> DataFrame:
    """The whole workflow over a taxonomy JSON file, CSV files and the watched folders.

    Returns every labelled item (source, item_id, item, category): an article's id is its
    fingerprint and its item the title; an image is known by its file name.
    """
    listing = list_folders(spark, [r.location for r in sources.select("location").collect()])
    run_workflow(spark, csv_path, listing, sources, read_taxonomy_file(spark, taxonomy_path), root, recogniser)
    w = Workflow(root)
    text = read_table(spark, w.text_results, TEXT_RESULTS).select(F.lit(TEXT_SOURCE).alias("source"), F.col("row_hash").alias("item_id"), F.col("title").alias("item"), "category")
    images = read_table(spark, w.image_results, IMAGE_RESULTS).select(F.lit(IMAGE_SOURCE).alias("source"), F.col("filename").alias("item_id"), F.col("filename").alias("item"), "category")
    return text.unionByName(images)
