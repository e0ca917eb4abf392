"""Properties of the physical plans that matter at scale."""

from __future__ import annotations

from content_triage.operators import ocr
from content_triage.plans import dataset, jobs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_reads_each_image_once_and_never_pairs_rows(spark, data_dir):
    plan = plan_of(dataset.category_ratio(spark, str(data_dir / "sf0.001")))
    assert plan.count("ArrowEvalPython") == 1
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_title_labels_never_read_the_body(spark, tmp_tables):
    articles = spark.createDataFrame(
        [("a title", "a long body", "s", "May 1, 2017")], "title string, text string, subject string, date string"
    )
    table = f"{tmp_tables}/articles"
    jobs.store_articles(articles, table)
    labelled = jobs.label_articles(jobs.read_articles(spark, table), [(1, "title", "T")])
    scan = [line for line in plan_of(labelled.select("title", "category", "row_hash")).splitlines() if "FileScan" in line]
    assert scan and all("text#" not in line.split("ReadSchema")[0].split("[", 1)[1].split("]")[0] for line in scan)


def test_winner_per_name_is_aggregated_partially(spark, data_dir):
    from content_triage.sources.files import image_set

    d = dataset.Deliveries(spark, str(data_dir / "sf0.001"))
    plan = plan_of(image_set(d.listing(), d.sources()))
    assert "partial_min_by" in plan


def test_extraction_ships_only_the_bytes_to_python(spark):
    images = spark.createDataFrame([("a.png", b"x", "folder")], "filename string, imagebytes binary, folder string")
    plan = plan_of(ocr.extract_text(images))
    python_line = next(line for line in plan.splitlines() if "ArrowEvalPython" in line)
    assert "imagebytes" in python_line and "filename" not in python_line.split("]")[0]
