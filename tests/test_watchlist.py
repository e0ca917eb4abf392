"""Very many names against a search for each one."""

import random

import pytest

from content_triage.operators import watchlist
from content_triage.operators.classify import classify
from content_triage.operators.watchlist import find_names


def invented(seed, n, letters="abcdeä "):
    pick = random.Random(seed)
    return ["".join(pick.choices(letters, k=pick.randint(1, 12))) for _ in range(n)]


@pytest.mark.parametrize("most,chunk", [(500_000, 4 << 20), (900, 50)])
def test_matches_equal_a_search_for_each_name(spark, monkeypatch, most, chunk):
    monkeypatch.setattr(watchlist, "NAMES", most)
    monkeypatch.setattr(watchlist, "CHUNK", chunk)
    names = sorted(set(invented(1, 3000)))
    texts = ["".join(invented(i, 20, "abcdeäÄE ")) for i in range(60)] + ["", None, names[0], names[5].upper(), "\U0001f600" + names[9]]
    items = spark.createDataFrame(list(enumerate(texts)), "item int, text string").repartition(3)
    found = find_names(items, spark.createDataFrame([(n,) for n in [*names, names[3], "", None]], "name string"))
    assert {tuple(r) for r in found.collect()} == {(i, n) for i, text in enumerate(texts) for n in names if text and n in text.lower()}
    assert found.count() == found.distinct().count()


def test_names_that_begin_alike_give_no_further_candidates(spark):
    names = ["northern " + "lights " * n + "x" for n in range(1, 60)]
    items = spark.createDataFrame([(1, "northern " + "lights " * 80), (2, "a" + names[6])], "item int, text string")
    found = watchlist._candidates(items, spark.createDataFrame([(n,) for n in names], "name string"))
    assert [tuple(r) for r in found.collect()] == [(2, names[6])]


def test_fifty_thousand_rules_never_pair_rows(spark):
    ranked = [(i, name, f"c{i % 5}") for i, name in enumerate(sorted(set(invented(7, 70_000, "abcdefghijkl "))), 1) if name.strip()]
    assert len(ranked) > 50_000
    texts = [(" ".join(invented(i, 6, "abcdefghijklm")),) for i in range(40)] + [("zzz",), (None,)]
    labelled = classify(spark.createDataFrame(texts, "text string"), "text", ranked, method="join")
    plan = labelled._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan
    for row in labelled.collect():
        assert row.category == next((c for _, name, c in ranked if row.text and name in row.text), "Unknown")


def test_no_names(spark):
    items = spark.createDataFrame([(1, "a")], "item int, text string")
    assert find_names(items, spark.createDataFrame([], "name string")).count() == 0
