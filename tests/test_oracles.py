"""Dataset queries against DuckDB SQL that states their result."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pytest

from content_triage.plans import dataset
from tests.helpers import assert_same_rows

SQL = Path(dataset.__file__).parent / "sql"
TABLES = ("articles", "article_updates", "image_files", "image_arrivals", "image_sources", "taxonomy")

CASES = [
    (dataset.load_taxonomy, "current_rules.sql"),
    (dataset.ingest_text_rerun, "stored_articles_after_updates.sql"),
    (dataset.ingest_text_by_slug, "stored_articles_by_slug.sql"),
    (dataset.describe_partitions, "partition_columns.sql"),
    (dataset.null_blank_profile, "column_null_blank_profile.sql"),
    (dataset.date_profile, "date_value_profile.sql"),
    (dataset.slug_partition_key, "date_slugs.sql"),
    (dataset.duplicate_groups, "duplicate_fingerprints.sql"),
    (dataset.enrich_text_body, "body_labels.sql"),
    (dataset.ingest_images_append, "appended_images.sql"),
]


def duck(folder: Path) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder / (t + '.parquet')}')")
    return con


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql_file", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_oracle(spark, data_dir, scale, query, sql_file):
    folder = data_dir / scale
    actual = query(spark, str(folder))
    expected = duck(folder).execute((SQL / sql_file).read_text()).fetchall()
    cols = actual.columns
    rows = [tuple(r[c] for c in cols) for r in actual.collect()]
    assert_same_rows(rows, expected, f"{query.__name__} at {scale}")
