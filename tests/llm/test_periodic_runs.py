"""Runs of repeating words against a brute-force search."""

import random

import numpy as np
import pytest

from content_triage.llm.periodic_runs import find_runs, periodic_runs, repeating_stretches


def brute_force(words, shortest=2):
    runs = []
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            stop = start
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            length = stop - start + period
            held = words[start : start + length]
            if length >= max(shortest, 2 * period) and not any(held[p:] == held[:-p] for p in range(1, period)):
                runs.append((start, length, period))
            start = max(stop, start + 1)
    return sorted(runs, key=lambda run: (run[0], run[2]))


def invented(seed):
    pick = random.Random(seed)
    words = [pick.randrange(pick.choice([1, 2, 3, 9])) for _ in range(pick.randrange(70))]
    if len(words) > 3 and seed % 2:
        start, period = pick.randrange(len(words)), pick.randrange(1, len(words) // 2)
        words[start:] = [words[start + i % period] if start + i % period < len(words) else 0 for i in range(len(words) - start)]
    return words


@pytest.mark.parametrize("seeds", [range(0, 400), range(400, 800)])
def test_every_run_is_found(seeds):
    for seed in seeds:
        words = invented(seed)
        assert find_runs(words) == brute_force(words)


def test_stretches_hold_every_run():
    texts = [invented(seed) for seed in range(600)]
    hashes = np.array([word + 1 for words in texts for word in words], np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    owner = np.repeat(np.arange(len(texts)), [len(x) for x in texts])
    starts = np.cumsum([0] + [len(x) for x in texts])
    stretches = repeating_stretches(hashes, owner, 12)
    assert sum(b - a for a, b in stretches) < len(hashes)
    for i, words in enumerate(texts):
        for start, length, _ in brute_force(words, 12):
            at = int(starts[i]) + start
            assert any(a <= at and at + length <= b for a, b in stretches)


def test_documents(spark):
    long = [f"w{i % 7_000}" for i in range(30_000)]
    texts = [" ".join("ab"[x % 2] for x in invented(seed)) for seed in range(40)]
    texts += ["a b c " * 5 + "x", "a b c " * 5 + "x", "Ä ä " * 6, "  a\tb\n" * 4, "", " \n", None, " ".join(long), "a " * 11]
    rows = [(i if i else None, text, "clash", i) for i, text in enumerate(texts)]
    found = periodic_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string, n_words long").repartition(5)).collect()
    assert len(found) == len(texts)
    for row in found:
        words = (texts[row.doc_id or 0] or "").encode().split()
        runs = brute_force(words, 12) if len(words) < 1000 else [(0, 30_000, 7_000)]
        assert [tuple(r) for r in row.runs] == runs
        left_out = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.text.encode() == b" ".join(w for i, w in enumerate(words) if i not in left_out)
        assert row.n_words == len(words)


def test_no_documents(no_documents):
    assert periodic_runs(no_documents).count() == 0
