"""Taxonomy validation, rule derivation and shadowed rules."""

from __future__ import annotations

import json

import pytest

from content_triage.operators import taxonomy
from content_triage.plans import jobs
from content_triage.sources.tables import read_table, table_exists


def frame(spark, docs):
    return spark.createDataFrame(list(docs), "version long, document string")


def test_problems_cover_null_empty_blank_and_unparsable(spark):
    bad = {"threat_categories": [{"category": "A", "keywords": ["ok", "", "  ", None]}, {"category": "B", "keywords": []}]}
    good = {"threat_categories": [{"category": "A", "keywords": ["x", "x"]}]}
    rows = taxonomy.taxonomy_problems(frame(spark, [(1, json.dumps(good)), (2, json.dumps(bad)), (3, "{not json")])).collect()
    got = sorted((r.version, r.category, r.position, r.problem) for r in rows)
    assert got == [(2, "A", 2, "empty"), (2, "A", 3, "blank"), (2, "A", 4, "null"), (3, None, None, "unparsable")]


def test_load_rejects_faulty_current_version_and_stores_nothing(spark, tmp_tables):
    bad = {"threat_categories": [{"category": "A", "keywords": ["ok", " "]}]}
    with pytest.raises(taxonomy.TaxonomyError):
        jobs.load_taxonomy(frame(spark, [(1, json.dumps(bad))]), f"{tmp_tables}/t", f"{tmp_tables}/r")
    assert not table_exists(spark, f"{tmp_tables}/t")
    assert not table_exists(spark, f"{tmp_tables}/r")


def test_load_uses_highest_version_and_ignores_extra_fields(spark, tmp_tables):
    old = {"threat_categories": [{"category": "Old", "keywords": ["a"]}]}
    new = {"owner": "desk", "threat_categories": [{"category": "New", "keywords": ["B", "c"]}, {"category": "Empty", "keywords": []}]}
    rules = jobs.load_taxonomy(frame(spark, [(1, json.dumps(old)), (2, json.dumps(new, indent=4))]), f"{tmp_tables}/t", f"{tmp_tables}/r")
    assert sorted(tuple(r) for r in rules.collect()) == [(1, "b", "New"), (2, "c", "New")]
    stored = read_table(spark, f"{tmp_tables}/t").collect()
    assert stored[0].version == 2


def brute_force_unreachable(rules):
    out = []
    for p, k, c in rules:
        hits = [(q, s) for q, s, _ in rules if q < p and s in k]
        if hits:
            out.append((p, k, c, min(hits)[1]))
    return sorted(out)


def test_unreachable_rules_match_brute_force(spark):
    ranked = [(1, "ab", "X"), (2, "b", "Y"), (3, "abc", "Y"), (4, "zbz", "Z"), (5, "q", "Z"), (6, "xqx b", "X")]
    rules = spark.createDataFrame(ranked, "priority int, keyword string, category string")
    got = sorted(tuple(r) for r in taxonomy.unreachable_rules(rules).collect())
    assert got == brute_force_unreachable(ranked)


def test_taxonomy_from_a_json_file(spark, tmp_path):
    from content_triage.operators.taxonomy import rules_of_current
    from content_triage.sources.json import read_taxonomy_file

    document = '{\n "threat_categories": [\n  {"category": "Fraud",\n   "keywords": ["scam", "phish"]}\n ]\n}'
    (tmp_path / "taxonomy.json").write_text(document)
    table = spark.createDataFrame([(1, document)], "version long, document string")
    rules = lambda taxonomy: sorted(map(tuple, rules_of_current(taxonomy)[1].collect()))
    assert rules(read_taxonomy_file(spark, str(tmp_path / "taxonomy.json"))) == rules(table) != []
