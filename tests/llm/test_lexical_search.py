"""Ranked search against scores taken term by term."""

import math
import random
import re
from collections import Counter

import pytest

from content_triage.llm import lexical_search
from tests.llm.conftest import invented

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(documents, items, most):
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in documents]
    lengths = [sum(c.values()) for _, c in counts]
    holding, total = sum(n > 0 for n in lengths), sum(lengths)
    held_by = Counter(term for _, c in counts for term in c)
    rows = []
    for item_id, text in items.items():
        scores = []
        for (doc_id, c), n in zip(counts, lengths, strict=True):
            score = 0
            for term in set(terms(text)) & set(c):
                weight = math.floor(1000 * math.log((2 * holding + 2) / (2 * held_by[term] + 1)))
                score += weight * (10**9 * c[term] // (1000 * c[term] + 20 * (50 + 50 * n * holding // total)))
            if score and doc_id is not None:
                scores.append((-score, doc_id))
        rows += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:most], 1)]
    return sorted(rows)


@pytest.fixture(scope="module")
def documents():
    pick, vocabulary = random.Random(5), [*invented(6, 60), "Ünï", "漢字", "x1", "A-b", "it's"]
    texts = [" ".join(pick.choices(vocabulary, k=pick.choice([1, 5, 40, 400]))) for _ in range(300)]
    rows = [(i, text) for i, text in enumerate(texts)]
    # Ties: the same texts again under other ids, and whole rows twice.
    return rows + [(1000 - i, text) for i, text in rows[:80]] + rows[:5] + [(500, None), (501, ""), (502, "-- !"), (None, texts[0])]


@pytest.fixture(scope="module")
def items():
    words = invented(6, 60)
    return {"a": " ".join(words[:20]), "b": words[3].upper() + " ünï,漢字", "c": "nowhere", "d": " ".join(words), "e": words[7]}


@pytest.mark.parametrize("tile,cells", [(1024, 8 << 20), (7, 8 << 20), (64, 30)])
def test_ranks_equal_brute_force(spark, documents, items, monkeypatch, tile, cells):
    monkeypatch.setattr(lexical_search, "TILE", tile)
    monkeypatch.setattr(lexical_search, "PART_CELLS", cells)
    texts = spark.createDataFrame([(i, text, 1, "x") for i, text in documents], "doc_id long, text string, score int, item_id string").repartition(6)
    asked = spark.createDataFrame([*items.items(), ("b", items["b"]), (None, items["a"]), ("f", None)], "item_id string, text string")
    rows = lexical_search.rank_documents(texts, asked, most=10).collect()
    assert sorted(map(tuple, rows)) == brute_force(documents, items, 10)


def test_empty_tables(spark, no_documents, items):
    asked = spark.createDataFrame([(1, "a")], "item_id int, text string")
    assert lexical_search.rank_documents(no_documents, asked).count() == 0
    assert lexical_search.rank_documents(no_documents, asked.limit(0)).schema["item_id"].dataType.simpleString() == "int"
