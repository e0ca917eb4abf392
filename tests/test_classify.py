"""Classifier semantics: first match in a ranked list of case-insensitive substrings."""

from __future__ import annotations

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from content_triage.operators import taxonomy
from content_triage.operators.classify import classify, keyword_matches, rule_list

# A small taxonomy made up for the tests: a keyword listed twice ('eriner'),
# one shadowed by a higher-ranked keyword ('thanea' contains 'anea'), upper
# case, a phrase and an accented keyword.
SAMPLE_TAXONOMY = {
    "threat_categories": [
        {"category": "Abuse", "keywords": ["loser", "worthless"]},
        {"category": "Alpha", "keywords": ["thanedble", "IED", "eriner"]},
        {"category": "Beta", "keywords": ["anea", "of the"]},
        {"category": "Gamma", "keywords": ["thanea", "Eriner", "keit"]},
        {"category": "Delta", "keywords": ["RÉ", "attion"]},
    ]
}

EXPECTED_RULES = [
    (1, "loser", "Abuse"),
    (2, "worthless", "Abuse"),
    (3, "thanedble", "Alpha"),
    (4, "ied", "Alpha"),
    (5, "eriner", "Gamma"),
    (6, "anea", "Beta"),
    (7, "of the", "Beta"),
    (8, "thanea", "Gamma"),
    (9, "keit", "Gamma"),
    (10, "ré", "Delta"),
    (11, "attion", "Delta"),
]

GOLDEN = [
    ("A LOSER", "Abuse"),
    ("request denied", "Alpha"),
    ("keit, then loser", "Abuse"),
    ("eriner", "Gamma"),
    ("anea eriner", "Gamma"),
    ("thanea", "Beta"),
    ("RÉSUMÉ", "Delta"),
    ("resume", "Unknown"),
    ("of\nthe", "Unknown"),
    ("", "Unknown"),
    (None, "Unknown"),
]


@pytest.fixture(scope="module")
def rules(spark):
    tax = spark.createDataFrame([(1, json.dumps(SAMPLE_TAXONOMY, indent=2))], "version long, document string")
    _, resolved = taxonomy.rules_of_current(tax)
    return rule_list(resolved)


def python_label(text, rules):
    if text is None:
        return "Unknown"
    lowered = text.lower()
    for _, keyword, category in sorted(rules):
        if keyword in lowered:
            return category
    return "Unknown"


def test_rules_resolve_first_place_last_category(rules):
    assert rules == EXPECTED_RULES


@pytest.mark.parametrize("method", ["expression", "automaton", "join"])
def test_golden_labels(spark, rules, method):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(GOLDEN)], "id int, t string")
    got = {r.id: r.category for r in classify(df, "t", rules, method).collect()}
    assert [got[i] for i in range(len(GOLDEN))] == [c for _, c in GOLDEN]


alphabet = st.sampled_from(list("aeinrtdlosé É\nIO") + ["of the", "loser", "eriner", "ré"])


@settings(max_examples=25, deadline=None)
@given(st.lists(st.lists(alphabet, max_size=12).map("".join), min_size=1, max_size=30))
def test_methods_agree_with_python_model(spark, rules, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "id int, t string")
    expected = {i: python_label(t, rules) for i, t in enumerate(texts)}
    for method in ("expression", "automaton", "join"):
        got = {r.id: r.category for r in classify(df, "t", rules, method).collect()}
        assert got == expected, method


def test_keyword_matches_lists_every_rule_once(spark, rules):
    df = spark.createDataFrame([("k1", "anea thanea anea"), ("k2", None), ("k3", "nothing")], "key string, t string")
    got = sorted((r.key, r.priority) for r in keyword_matches(df, "t", rules, keep=("key",)).collect())
    assert got == [("k1", 6), ("k1", 8)]


def test_expression_plan_stays_in_the_jvm(spark, rules):
    df = spark.createDataFrame([("x",)], "t string")
    plan = classify(df, "t", rules)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_hit_counts(spark, rules):
    from content_triage.operators import classify as classifying

    texts = ["anea thanea", "A LOSER", None, "of the of the", "ré ré", ""]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    expected = {p: sum(1 for t in texts if t is not None and k in t.lower()) for p, k, _ in rules}
    found = {r.priority: r.hits for r in classifying.keyword_hits(df, "t", rules, "hits").collect()}
    assert {p: found.get(p, 0) for p in expected} == expected


def test_many_rules_keep_the_chosen_method(spark):
    rules = [(n, f"word{n}x", f"c{n}") for n in range(3000)]
    df = spark.createDataFrame([("a word2999x",), ("word1x word7x",), ("none",)], "t string")
    assert [r.category for r in classify(df, "t", rules, "join").orderBy("t").collect()] == ["c2999", "Unknown", "c1"]
