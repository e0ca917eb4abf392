"""Queries over a folder of delivery tables.

The folder holds one Parquet table per input: ``articles`` and
``article_updates`` (CSV deliveries already parsed into rows), ``image_files``
and ``image_arrivals`` (listings of the watched folders, with bytes),
``image_sources`` (the watched folders) and ``taxonomy`` (versions of the
keyword taxonomy). Each function takes the session and the folder and returns
a DataFrame; tables a job must store go to a fresh folder under the session's
checkpoint directory.

Reports are planned lazily over the whole chain (fingerprint, de-duplicate,
label, read image text), so one Spark job computes each of them; the jobs
that the workflow stores are in :mod:`content_triage.plans.jobs`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from content_triage.operators import classify as classifying
from content_triage.operators import candidates, dedupe, excerpts, merge, ocr, scans, taxonomy, typeface
from content_triage.operators.classify import rule_list
from content_triage.operators.watchlist import find_names
from content_triage.plans import jobs, maintenance, reports
from content_triage.schemas import IMAGE_ERRORS, IMAGE_SOURCE, IMAGE_SOURCES, LISTING, RULES, TEXT_RESULTS, TEXT_SOURCE
from content_triage.sources import files
from content_triage.sources.tables import overwrite_table, read_table
from content_triage.workspace import work_dir


class Deliveries:
    """The tables of one delivery folder."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{name}.parquet")

    def articles(self) -> DataFrame:
        return self.table("articles")

    def article_updates(self) -> DataFrame:
        return self.table("article_updates")

    def listing(self, name: str = "image_files") -> DataFrame:
        return self.table(name).select(*[F.col(f.name).cast(f.dataType) for f in LISTING.fields])

    def sources(self) -> DataFrame:
        return self.table("image_sources").select(*[F.col(f.name).cast(f.dataType) for f in IMAGE_SOURCES.fields])

    def taxonomy(self) -> DataFrame:
        return self.table("taxonomy")


def _rules(d: Deliveries) -> list[tuple[int, str, str]]:
    _, rules = taxonomy.rules_of_current(d.taxonomy())
    return rule_list(rules)


def _stored_articles(d: Deliveries, name: str = "articles", partition_key: str = "hash") -> DataFrame:
    table = work_dir(d.spark, name)
    jobs.store_articles(d.articles(), table, partition_key)
    return jobs.read_articles(d.spark, table)


def _first_delivery_rows(d: Deliveries) -> DataFrame:
    """The rows a first ingest of ``articles`` stores (one per fingerprint),
    planned directly instead of being read back from the partitioned table."""
    return jobs.prepare_articles(d.articles())


def _stored_images(d: Deliveries) -> str:
    table = work_dir(d.spark, "images")
    jobs.ingest_images(d.listing("image_files"), d.sources(), table)
    return table


def _text_results(d: Deliveries, ranked) -> DataFrame:
    return jobs.label_articles(jobs.prepare_articles(d.articles()), ranked)


def _image_text(d: Deliveries) -> DataFrame:
    return ocr.extract_text(files.image_set(d.listing("image_files"), d.sources()))


def _image_results(d: Deliveries, ranked) -> DataFrame:
    return jobs.label_images(_image_text(d), ranked)


def labelled_items(spark: SparkSession, root: str) -> DataFrame:
    """(source, item, category, time) of every labelled article and image."""
    d = Deliveries(spark, root)
    ranked = _rules(d)
    return reports.labelled_items(_text_results(d, ranked), _image_results(d, ranked))


# ---------------------------------------------------------------- taxonomy


def load_taxonomy(spark: SparkSession, root: str) -> DataFrame:
    """Store the current taxonomy and return its ranked, de-duplicated rules."""
    d = Deliveries(spark, root)
    base = work_dir(spark, "taxonomy")
    return jobs.load_taxonomy(d.taxonomy(), f"{base}/taxonomy", f"{base}/rules")


def taxonomy_problems(spark: SparkSession, root: str) -> DataFrame:
    """Every faulty keyword entry of every taxonomy version."""
    return taxonomy.taxonomy_problems(Deliveries(spark, root).taxonomy())


def unreachable_rules(spark: SparkSession, root: str) -> DataFrame:
    """Rules that a higher-ranked keyword inside their own keyword shadows."""
    d = Deliveries(spark, root)
    _, rules = taxonomy.rules_of_current(d.taxonomy())
    return taxonomy.unreachable_rules(rules)


def label_changes(spark: SparkSession, root: str) -> DataFrame:
    """Items whose label differs between the previous usable taxonomy version
    and the current one: (source, item_key, item, old_category, new_category).

    Both rule sets label the same stored rows in one pass each; only rows
    whose labels differ are kept, so a taxonomy update can be reviewed
    before it goes live.
    """
    d = Deliveries(spark, root)
    previous = taxonomy.previous_valid_version(d.taxonomy())
    current = _rules(d)
    old = rule_list(taxonomy.rules_of_version(d.taxonomy(), previous)) if previous is not None else []
    articles = _first_delivery_rows(d).select("title", "row_hash")
    text = classifying.classify(
        classifying.classify(articles, "title", old, output="old_category"), "title", current, output="new_category"
    ).select(
        F.lit("Text").alias("source"), F.col("row_hash").alias("item_key"), F.col("title").alias("item"),
        "old_category", "new_category",
    )
    readable = _image_text(d).where(F.col("error").isNull())
    images = classifying.classify(
        classifying.classify(readable, "text", old, output="old_category"), "text", current, output="new_category"
    ).select(
        F.lit("Images").alias("source"), F.col("filename").alias("item_key"), F.col("filename").alias("item"),
        "old_category", "new_category",
    )
    both = text.unionByName(images)
    return both.where(F.col("old_category") != F.col("new_category"))


# ---------------------------------------------------------------- text


def enrich_text(spark: SparkSession, root: str) -> DataFrame:
    """Label every row a first ingest of ``articles`` stores by its title and
    store the results in one write."""
    return _enrich_text(spark, root, "title")


def enrich_text_body(spark: SparkSession, root: str) -> DataFrame:
    """As :func:`enrich_text`, labelling by the article body."""
    return _enrich_text(spark, root, "text")


def _enrich_text(spark: SparkSession, root: str, text_col: str) -> DataFrame:
    d = Deliveries(spark, root)
    ranked = _rules(d)
    table = work_dir(spark, "text_results")
    overwrite_table(jobs.label_articles(_first_delivery_rows(d), ranked, text_col), table)
    return read_table(spark, table, TEXT_RESULTS).select("title", "category", "row_hash")


def keyword_matches(spark: SparkSession, root: str) -> DataFrame:
    """Every (stored article, rule) pair whose keyword occurs in the title."""
    d = Deliveries(spark, root)
    ranked = _rules(d)
    stored = _first_delivery_rows(d)
    return classifying.keyword_matches(stored, "title", ranked, keep=("row_hash",))


def keyword_hit_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per rule: stored articles whose title and readable images whose text contain it."""
    d = Deliveries(spark, root)
    ranked = _rules(d)
    stored = _first_delivery_rows(d)
    readable = _image_text(d).where(F.col("error").isNull())
    rules = spark.createDataFrame(ranked, RULES)
    text_hits = classifying.keyword_hits(stored, "title", ranked, "text_hits")
    image_hits = classifying.keyword_hits(readable, "text", ranked, "image_hits")
    return (
        rules.join(text_hits, "priority", "left")
        .join(image_hits, "priority", "left")
        .select(
            "priority",
            "keyword",
            "category",
            F.coalesce("text_hits", F.lit(0)).cast("long").alias("text_hits"),
            F.coalesce("image_hits", F.lit(0)).cast("long").alias("image_hits"),
        )
    )


def ingest_text_rerun(spark: SparkSession, root: str) -> DataFrame:
    """Store ``articles``, then insert the unseen rows of ``article_updates``."""
    d = Deliveries(spark, root)
    table = work_dir(spark, "articles")
    jobs.store_articles(d.articles(), table)
    jobs.store_articles(d.article_updates(), table)
    return jobs.read_articles(spark, table)


def compact_articles(spark: SparkSession, root: str) -> DataFrame:
    """Merge the small files of the articles stored from both deliveries; returns each
    partition's (date_key, articles, files)."""
    d = Deliveries(spark, root)
    table = work_dir(spark, "articles")
    jobs.store_articles(d.articles(), table)
    jobs.store_articles(d.article_updates(), table)
    maintenance.compact_articles(spark, table)
    rows = jobs.read_articles(spark, table).groupBy("date_key").agg(F.count("*").alias("articles"))
    name = F.concat(F.lit("date_key="), F.coalesce("date_key", F.lit("__HIVE_DEFAULT_PARTITION__")))
    return rows.join(maintenance.data_files(spark, table), F.col("partition") == name).select("date_key", "articles", "files")


def _word_counts(labelled: DataFrame) -> DataFrame:
    table = work_dir(labelled.sparkSession, "word_counts")
    overwrite_table(candidates.word_counts(labelled), table)
    return read_table(labelled.sparkSession, table)


def keyword_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Words that are commoner in the bodies of a category's articles than in benign ones."""
    d = Deliveries(spark, root)
    ranked = _rules(d)
    labelled = classifying.classify(_first_delivery_rows(d).select("title", "text"), "title", ranked)
    return candidates.keyword_candidates(_word_counts(labelled), ranked)


def suggest_labels(spark: SparkSession, root: str) -> DataFrame:
    """Benign articles that read like those of a flagged category but hold none of its keywords."""
    d = Deliveries(spark, root)
    ranked = _rules(d)
    labelled = classifying.classify(_first_delivery_rows(d).select("row_hash", "title", "text"), "title", ranked)
    return candidates.suggest_labels(labelled, _word_counts(labelled), ranked)


def purge_expired(spark: SparkSession, root: str, keep_from: dt.date = dt.date(2019, 7, 1)) -> DataFrame:
    """Store and label the first deliveries, delete what is older than ``keep_from``, and return
    what remains (source, item_id, category)."""
    d = Deliveries(spark, root)
    ranked = _rules(d)
    base = work_dir(spark, "workflow")
    w = jobs.Workflow(base)
    jobs.store_articles(d.articles(), w.articles)
    jobs.enrich_text(spark, w.articles, ranked, w.text_results)
    jobs.ingest_images(d.listing(), d.sources(), w.images)
    jobs.extract_image_text(spark, w.images, w.image_text)
    jobs.enrich_images(spark, w.image_text, ranked, w.image_results, w.image_errors)
    maintenance.purge_expired(spark, base, keep_from)
    return maintenance.remaining_items(spark, base)


def ingest_text_by_slug(spark: SparkSession, root: str) -> DataFrame:
    """Store ``articles`` partitioned by a readable date slug."""
    d = Deliveries(spark, root)
    return _stored_articles(d, partition_key="slug")


def reconcile_delivery(spark: SparkSession, root: str) -> DataFrame:
    """Whether each article of ``article_updates`` repeats or corrects a stored one,
    or is new. Nothing is stored."""
    d = Deliveries(spark, root)
    delivery = dedupe.with_fingerprint(d.article_updates())
    return merge.reconcile(delivery, _first_delivery_rows(d), "row_hash", ["title", "subject", "date"])


def describe_partitions(spark: SparkSession, root: str) -> DataFrame:
    """The partition columns of the stored article table."""
    from content_triage.sources.tables import partition_columns

    d = Deliveries(spark, root)
    table = work_dir(spark, "articles")
    jobs.store_articles(d.articles(), table)
    names = partition_columns(spark, table)
    return spark.createDataFrame([(n,) for n in names], "col_name string")


def null_blank_profile(spark: SparkSession, root: str) -> DataFrame:
    """NULL and blank counts of each article column."""
    return dedupe.null_blank_profile(Deliveries(spark, root).articles())


def date_profile(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct ``date`` value with its row count and length."""
    return dedupe.value_profile(Deliveries(spark, root).articles(), "date")


def slug_partition_key(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct non-NULL ``date`` with its path-safe slug."""
    from content_triage.functions.fingerprint import slug_partition_key as slug

    dates = Deliveries(spark, root).articles().select("date").where(F.col("date").isNotNull()).distinct()
    return dates.select("date", slug(F.col("date")).alias("date_slug"))


def row_fingerprint_null_safe(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct article row with a fingerprint that tells NULL positions apart."""
    return dedupe.null_safe_fingerprints(Deliveries(spark, root).articles())


def duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints found on more than one delivered row."""
    return dedupe.duplicate_groups(Deliveries(spark, root).articles())


# ---------------------------------------------------------------- images


def ingest_images(spark: SparkSession, root: str) -> DataFrame:
    """Load ``image_files`` into the images table (one row per name)."""
    d = Deliveries(spark, root)
    return read_table(spark, _stored_images(d)).select("filename", "imagebytes")


def ingest_images_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Load ``image_files``, then upsert the image set of ``image_arrivals``."""
    d = Deliveries(spark, root)
    table = _stored_images(d)
    return jobs.ingest_images(d.listing("image_arrivals"), d.sources(), table).select("filename", "imagebytes")


def ingest_images_append(spark: SparkSession, root: str) -> DataFrame:
    """Append the image sets of both listings without merging."""
    d = Deliveries(spark, root)
    table = work_dir(spark, "images")
    jobs.ingest_images(d.listing("image_files"), d.sources(), table, mode="append")
    out = jobs.ingest_images(d.listing("image_arrivals"), d.sources(), table, mode="append")
    return out.select("filename", "imagebytes")


def collect_new_files(spark: SparkSession, root: str) -> DataFrame:
    """Names of ``image_arrivals`` that the images table does not hold yet."""
    d = Deliveries(spark, root)
    stored = read_table(spark, _stored_images(d))
    return jobs.collect_new_files(d.listing("image_arrivals"), d.sources(), stored)


def trace_files(spark: SparkSession, root: str) -> DataFrame:
    """What becomes of each file of ``image_arrivals``, and why. Nothing of it is stored."""
    d = Deliveries(spark, root)
    return files.trace_files(d.listing("image_arrivals"), d.sources(), files.image_set(d.listing(), d.sources()))


def screen_items(spark: SparkSession, root: str, names: DataFrame) -> DataFrame:
    """(source, item_id, name) for each of ``names`` (name) in the body of an article or the
    text of an image."""
    d = Deliveries(spark, root)
    texts = {TEXT_SOURCE: _first_delivery_rows(d).select(F.col("row_hash").alias("item"), "text"), IMAGE_SOURCE: _image_text(d).select(F.col("filename").alias("item"), "text")}
    parts = [items.select(F.struct(F.lit(source).alias("source"), F.col("item").alias("item_id")).alias("item"), "text") for source, items in texts.items()]
    return find_names(parts[0].unionByName(parts[1]), names).select("item.*", "name")


def extract_image_text(spark: SparkSession, root: str) -> DataFrame:
    """Store the text (or the error) of every stored image."""
    d = Deliveries(spark, root)
    images = _stored_images(d)
    text = jobs.extract_image_text(spark, images, work_dir(spark, "image_text"))
    return text.select("filename", "text", "error")


def enrich_images(spark: SparkSession, root: str) -> DataFrame:
    """Label every readable stored image; unreadable ones go to the errors table."""
    d = Deliveries(spark, root)
    ranked = _rules(d)
    images = _stored_images(d)
    text = work_dir(spark, "image_text")
    jobs.extract_image_text(spark, images, text)
    results = jobs.enrich_images(
        spark, text, ranked, work_dir(spark, "image_results"), work_dir(spark, "image_errors")
    )
    return results.select("filename", "category")


def image_errors(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine the stored images that cannot be read: store and return
    (filename, error)."""
    d = Deliveries(spark, root)
    images = read_table(spark, _stored_images(d))
    table = work_dir(spark, "image_errors")
    overwrite_table(jobs.image_errors(ocr.extract_text(images)), table)
    return read_table(spark, table, IMAGE_ERRORS).select("filename", "error")


def errors_by_folder(spark: SparkSession, root: str) -> DataFrame:
    """Unreadable images per watched folder and kind of failure
    (folder, reason, images), to find a scanner or upload path that
    produces broken files. The kind is the part of the message before its
    detail."""
    d = Deliveries(spark, root)
    images = files.image_set(d.listing("image_files"), d.sources())
    failed = ocr.extract_text(images, keep=("folder",)).where(F.col("error").isNotNull())
    reason = F.substring_index(F.regexp_replace(F.col("error"), "^unreadable image: ", ""), ":", 1)
    return failed.groupBy("folder", reason.alias("reason")).agg(F.count(F.lit(1)).alias("images"))


def enrich_images_limited(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """Label the ``n`` stored images with the smallest file names."""
    d = Deliveries(spark, root)
    ranked = _rules(d)
    images = jobs.first_images(read_table(spark, _stored_images(d)), n)
    return jobs.label_images(ocr.extract_text(images), ranked).select("filename", "category")


def scan_image_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Height, width, channels and pixel type of every stored image."""
    d = Deliveries(spark, root)
    return ocr.image_metadata(read_table(spark, _stored_images(d)))


# ---------------------------------------------------------------- reports


def category_ratio(spark: SparkSession, root: str) -> DataFrame:
    return reports.category_ratio(labelled_items(spark, root))


def category_ratio_approx(spark: SparkSession, root: str) -> DataFrame:
    return reports.category_ratio_approx(labelled_items(spark, root))


def daily_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.daily_counts(labelled_items(spark, root))


def top_k(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    return reports.top_k(labelled_items(spark, root), k)


def latest_per_category(spark: SparkSession, root: str) -> DataFrame:
    return reports.latest_per_category(labelled_items(spark, root))


def category_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.category_counts(labelled_items(spark, root))


def daily_counts_by_date(spark: SparkSession, root: str) -> DataFrame:
    return reports.daily_counts_by_date(labelled_items(spark, root))


def category_trend(spark: SparkSession, root: str) -> DataFrame:
    return reports.category_trend(labelled_items(spark, root))


def review_queue(spark: SparkSession, root: str) -> DataFrame:
    """Every flagged article and image (source, item_id, category, keyword, excerpt),
    with the keyword that decided and the passage around it."""
    d = Deliveries(spark, root)
    ranked = _rules(d)
    readable = _image_text(d).where(F.col("error").isNull())
    parts = [
        excerpts.flagged_passages(items, text, ranked).select(F.lit(source).alias("source"), F.col(key).alias("item_id"), "category", "keyword", "excerpt")
        for source, items, text, key in (("Text", _first_delivery_rows(d).select("title", "row_hash"), "title", "row_hash"), ("Images", readable, "text", "filename"))
    ]
    return parts[0].unionByName(parts[1])


def latest_per_category_by_time(spark: SparkSession, root: str) -> DataFrame:
    return reports.latest_per_category_by_time(labelled_items(spark, root))


def read_scans(spark: SparkSession, root: str, recogniser=scans.stored_page_texts) -> DataFrame:
    """Store the text of every page of the scanned documents, or why a document is unreadable."""
    table = work_dir(spark, "page_text")
    overwrite_table(scans.read_pages(Deliveries(spark, root).table("scanned_documents"), recogniser), table)
    return read_table(spark, table)


def recognise_scans(spark: SparkSession, root: str, recogniser=None) -> DataFrame:
    """Read every page of the scanned documents from its pixels and store (path, page, text,
    error, recogniser). Any recogniser of images will do. By default the typeface is
    learnt from the pages that carry their text, and read with that."""
    files = Deliveries(spark, root).table("scanned_documents")
    table = work_dir(spark, "recognised")
    overwrite_table(scans.recognise_pages(files, recogniser or typeface.learn_typeface(files)), table)
    return read_table(spark, table)


def triage_scans(spark: SparkSession, root: str, recogniser=scans.stored_page_texts) -> DataFrame:
    """Label every readable scanned document and name the page that decided; store the
    labels, and the unreadable documents in a table of their own."""
    ranked = _rules(Deliveries(spark, root))
    pages = read_scans(spark, root, recogniser)
    overwrite_table(pages.where("error is not null").select("path", "error"), work_dir(spark, "scan_errors"))
    table = work_dir(spark, "scan_labels")
    overwrite_table(scans.label_documents(pages, ranked), table)
    return read_table(spark, table)
