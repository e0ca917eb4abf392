"""Properties over generated deliveries: ingest is idempotent and labels do
not depend on how rows are partitioned."""

from __future__ import annotations

import uuid

from hypothesis import given, settings
from hypothesis import strategies as st

from content_triage.operators.classify import classify
from content_triage.plans import jobs
from content_triage.schemas import ARTICLES

value = st.one_of(st.none(), st.sampled_from(["", " ", "a", "loser", "Oct 1, 2018", "x,y", 'q"q', "l\nm", "é"]))
row = st.tuples(value, value, value, value)


def ordered(rows):
    return sorted(rows, key=lambda r: tuple((v is None, v or "") for v in r))


@settings(max_examples=6, deadline=None)
@given(st.lists(row, max_size=12), st.lists(row, max_size=12))
def test_ingest_twice_changes_nothing(spark, tmp_path_factory, first, second):
    table = str(tmp_path_factory.mktemp("ingest") / uuid.uuid4().hex)
    jobs.store_articles(spark.createDataFrame(first, ARTICLES), table)
    jobs.store_articles(spark.createDataFrame(second, ARTICLES), table)
    once = ordered(tuple(r) for r in jobs.read_articles(spark, table).collect())
    again = jobs.store_articles(spark.createDataFrame(second, ARTICLES), table)
    assert again.inserted == 0
    assert ordered(tuple(r) for r in jobs.read_articles(spark, table).collect()) == once
    expected = {h for h in (r[4] for r in once)}
    assert len(expected) == len(once)


@settings(max_examples=6, deadline=None)
@given(st.lists(row, min_size=1, max_size=30), st.integers(min_value=1, max_value=7))
def test_labels_do_not_depend_on_partitioning(spark, rows, parts):
    ranked = [(1, "loser", "A"), (2, "a", "B"), (3, "é", "C")]
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "id int, " + ARTICLES.simpleString()[7:-1])
    base = {r.id: r.category for r in classify(df, "title", ranked).collect()}
    spread = {r.id: r.category for r in classify(df.repartition(parts), "title", ranked).collect()}
    assert base == spread
