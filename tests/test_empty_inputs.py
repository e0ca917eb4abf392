"""Every job accepts empty input and stores an empty, typed table."""

from __future__ import annotations

from content_triage.plans import jobs, reports
from content_triage.schemas import ARTICLES, IMAGE_SOURCES, LISTING, TEXT_RESULTS
from content_triage.sources.tables import read_table


def test_empty_deliveries_give_empty_typed_tables(spark, tmp_tables):
    articles = spark.createDataFrame([], ARTICLES)
    report = jobs.store_articles(articles, f"{tmp_tables}/articles")
    assert (report.input_rows, report.inserted) == (0, 0)
    stored = jobs.read_articles(spark, f"{tmp_tables}/articles")
    assert stored.count() == 0 and "date_key" in stored.columns

    text = jobs.enrich_text(spark, f"{tmp_tables}/articles", [(1, "x", "X")], f"{tmp_tables}/text_results")
    assert text.count() == 0 and text.schema == TEXT_RESULTS

    listing = spark.createDataFrame([], LISTING)
    sources = spark.createDataFrame([("a", "file:/a", 1, "scan")], IMAGE_SOURCES)
    images = jobs.ingest_images(listing, sources, f"{tmp_tables}/images")
    assert images.count() == 0
    jobs.extract_image_text(spark, f"{tmp_tables}/images", f"{tmp_tables}/image_text")
    results = jobs.enrich_images(
        spark, f"{tmp_tables}/image_text", [(1, "x", "X")], f"{tmp_tables}/image_results", f"{tmp_tables}/image_errors"
    )
    assert results.count() == 0 and read_table(spark, f"{tmp_tables}/image_errors").count() == 0

    items = reports.labelled_items(text, results)
    assert reports.category_ratio(items).count() == 0
    assert reports.daily_counts(items).count() == 0
    assert reports.latest_per_category(items).count() == 0
