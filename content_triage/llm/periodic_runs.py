"""Runs of repeating words: stretches such as ``a b c a b c a b``.

A run is a longest possible stretch whose words equal those one period earlier,
and it holds its period at least twice. Runs are found with a suffix automaton of
the words. The ends of all words read so far mark the path from each state to
the root of the suffix links with the last place where that state occurred; the next
word recolours one such path, as the access operation of a link-cut tree does.
A segment that last occurred d words earlier and is at least d words long is a
square, two equal neighbours of d words, which then grows into its run.

The automaton is complete before the first path is coloured, so the tree never
changes: each heavy path keeps its segments on a stack instead of in a splay tree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from content_triage.llm.text import WordHashes, as_bytes, hash_runs, mix, of_worker, offsets, slices

RUNS = "array<struct<start: long, length: long, period: long>>"


def suffix_automaton(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """The longest length and the suffix link of each state, and the state of each prefix."""
    lengths, links, prefixes, state = [0], [-1], [], 0
    follow: list[dict[int, int]] = [{}]
    for word in words:
        new = len(lengths)
        lengths.append(lengths[state] + 1)
        links.append(0)
        follow.append({})
        prefixes.append(new)
        while state >= 0 and word not in follow[state]:
            follow[state][word] = new
            state = links[state]
        if state >= 0:
            known = follow[state][word]
            if lengths[known] > lengths[state] + 1:
                shorter = len(lengths)
                lengths.append(lengths[state] + 1)
                links.append(links[known])
                follow.append(follow[known].copy())
                links[known] = shorter
                while state >= 0 and follow[state].get(word) == known:
                    follow[state][word] = shorter
                    state = links[state]
                known = shorter
            links[new] = known
        state = new
    return lengths, links, prefixes


def heavy_paths(lengths: list[int], links: list[int]) -> list[int]:
    """The top state of each state's heavy path. Any way to the root meets at most
    log2(states) of these paths."""
    order = np.argsort(lengths, kind="stable").tolist()[1:]
    sizes, heavy = [1] * len(links), [0] * len(links)
    for state in reversed(order):
        above = links[state]
        sizes[above] += sizes[state]
        if not heavy[above] or sizes[state] > sizes[heavy[above]]:
            heavy[above] = state
    tops = list(range(len(links)))
    for state in order:
        if heavy[links[state]] == state:
            tops[state] = tops[links[state]]
    return tops


def find_runs(words: list[int]) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run in ``words``, by start and period."""
    lengths, links, prefixes = suffix_automaton(words)
    tops = heavy_paths(lengths, links)
    # Segments (longest length, last end) of each path; those nearest to the root last.
    segments: list[list[tuple[int, int]]] = [[] for _ in links]
    runs, ends = [], {}
    for end, state in enumerate(prefixes):
        while state > 0:
            path, length = segments[tops[state]], lengths[state]
            left = []
            while path and path[-1][0] <= length:
                left.append(path.pop())
            if path and (not left or left[-1][0] < length):
                left.append((length, path[-1][1]))
            path.append((length, end))
            for common, before in left:
                period = end - before
                if period <= common and ends.get(period, 0) <= end:
                    stop = end + 1
                    while stop < len(words) and words[stop] == words[stop - period]:
                        stop += 1
                    ends[period] = stop
                    start = before - common + 1
                    runs.append((start, stop - start, period))
            state = links[tops[state]]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def repeating_stretches(hashes: np.ndarray, texts: np.ndarray, shortest: int) -> list[tuple[int, int]]:
    """(start, stop) of the stretches of ``hashes`` that may hold runs of ``shortest`` words.

    ``texts`` numbers the text of each word. At least half of a run's words repeat
    one period later, so neighbouring words that repeat nowhere near are in no run.
    Every run lies within one stretch. Stretches are narrowed for as long as that
    leaves out a good part of their words.
    """
    size = (shortest + 1) // 2
    if len(hashes) < size:
        return []
    grams = hash_runs(hashes, size)
    at = np.flatnonzero(texts[: len(grams)] == texts[size - 1 :])
    group = texts[at].astype(np.uint64)
    while True:
        keys = mix(grams[at] ^ mix(group + np.uint64(1)))
        order = np.argsort(keys)
        same = keys[order][1:] == keys[order][:-1]
        again = np.zeros(len(at), bool)
        again[order[1:][same]] = again[order[:-1][same]] = True
        kept, owner = at[again], group[again]
        if not len(kept):
            return []
        # Where a run's period is half its length, up to size - 1 neighbours repeat nothing.
        new = np.concatenate([[True], (np.diff(kept) > size) | (owner[1:] != owner[:-1])])
        narrowed = len(kept) < 0.95 * len(at)
        at, group = kept, np.cumsum(new).astype(np.uint64)
        if not narrowed:
            first = np.flatnonzero(new)
            last = np.append(first[1:], len(at)) - 1
            return [(a, b) for a, b in zip(at[first].tolist(), (at[last] + size).tolist(), strict=True) if b - a >= shortest]


def periodic_runs(documents: DataFrame, shortest: int = 12) -> DataFrame:
    """(doc_id, n_words, runs, text) for each row of ``documents`` (doc_id, text).

    ``runs`` lists (start, length, period) of every run of ``shortest`` words or more,
    by start and period; words are cut at white space, compared unchanged and
    numbered from 0. ``text`` has only the first period of each run: it leaves out
    every word that any run holds after its first period, and joins the others by
    one space. Null and empty texts have no words and an empty ``text``. Each row
    stands for itself, so repeated rows and null ids change nothing, and other
    columns are ignored. A text is searched whole, in one task; its repeating
    stretches take about 1 KB of memory a word.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 8 << 20):
            words = [text.split() for text in as_bytes(batch["text"])]
            counts = np.array([len(x) for x in words], np.int64)
            starts = np.cumsum(counts) - counts
            known = of_worker("words", WordHashes)
            hashes = np.concatenate([known.of(x) for x in words]) if words else np.empty(0, np.uint64)
            found: list[list[tuple[int, int, int]]] = [[] for _ in words]
            texts = np.repeat(np.arange(len(words)), counts)
            for start, stop in repeating_stretches(hashes, texts, shortest):
                text = texts[start]
                numbers = np.unique(hashes[start:stop], return_inverse=True)[1].tolist()
                place = start - int(starts[text])
                found[text] += [(place + at, length, period) for at, length, period in find_runs(numbers) if length >= shortest]
            kept = []
            for text, runs in zip(words, found, strict=True):
                if runs:
                    at, length, period = np.array(runs).T
                    held = np.zeros(len(text) + 1, np.int64)
                    np.add.at(held, at + period, 1)
                    np.add.at(held, at + length, -1)
                    text = [text[i] for i in np.flatnonzero(np.cumsum(held)[:-1] == 0)]
                kept.append(b" ".join(text))
            flat = np.array([run for runs in found for run in runs], np.int64).reshape(-1, 3)
            structs = pa.StructArray.from_arrays([pa.array(flat[:, i]) for i in range(3)], ["start", "length", "period"])
            runs = pa.ListArray.from_arrays(pa.array(offsets([len(x) for x in found])), structs)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(counts), runs, pa.array(kept, pa.binary()).cast(pa.string())], names=["doc_id", "n_words", "runs", "text"])

    return documents.select("doc_id", "text").mapInArrow(find, f"doc_id long, n_words long, runs {RUNS}, text string")
