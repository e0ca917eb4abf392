"""Article deliveries as a stream of CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from content_triage.operators.merge import known_rows, new_rows
from content_triage.plans import jobs
from content_triage.schemas import TEXT_RESULTS, TEXT_SOURCE
from content_triage.sources.csv import read_articles_stream
from content_triage.sources.tables import append_table, read_table, table_exists
from content_triage.streaming import counts


def label_new_rows(spark: SparkSession, added: jobs.IngestReport, batch: DataFrame, ranked, results_table: str) -> DataFrame:
    """The rows that a batch added, labelled.

    A replayed batch may have been stored without its results. Only then are the
    stored articles searched: for the batch's fingerprints that have no result.
    """
    if not table_exists(spark, results_table):
        return jobs.label_articles(jobs.read_articles(spark, added.table), ranked)
    keys = jobs.prepare_articles(batch).select("row_hash")
    done = known_rows(read_table(spark, results_table, TEXT_RESULTS).select("row_hash"), keys, "row_hash")
    missing = new_rows(new_rows(keys, done, "row_hash"), added.new, "row_hash")
    rows = added.new
    if not missing.isEmpty():
        rows = rows.unionByName(known_rows(jobs.read_articles(spark, added.table), missing, "row_hash").join(missing, "row_hash", "left_semi"))
    return jobs.label_articles(new_rows(rows, done, "row_hash"), ranked)


def ingest_text_stream(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    rules=None,
    results_table: str | None = None,
    counts_table: str | None = None,
    **options: str,
):
    """Start a stream storing every new CSV file under ``landing`` into ``table``.

    With ``rules`` and ``results_table`` each new stored row is labelled and
    appended to the text results; with ``counts_table`` running counts per
    category are kept as well. Returns the started ``StreamingQuery``; the
    default trigger processes what has landed and stops.
    """
    ranked = rules

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            added = jobs.store_articles(batch, table)
            if ranked is not None and results_table is not None:
                labelled = label_new_rows(spark, added, batch, ranked, results_table).persist()
                try:
                    if counts_table is not None:
                        deltas = labelled.select(
                            F.lit(TEXT_SOURCE).alias("source"), "category", F.lit(1).alias("delta")
                        )
                        counts.apply_deltas(spark, counts_table, deltas, batch_id)
                    append_table(labelled, results_table)
                finally:
                    labelled.unpersist()
        finally:
            batch.unpersist()

    stream = read_articles_stream(spark, landing, **options)
    return (
        stream.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
