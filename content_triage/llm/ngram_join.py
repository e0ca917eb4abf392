"""Near-duplicate documents by the Jaccard similarity of their word shingles.

A self-join on adaptive prefixes: shingles are ordered from rare to common,
and two similar documents must share some of the first ones. A document whose
first shingles are common lists more of them, and then more must be shared
before the texts are compared. Every such pair is verified exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from content_triage.llm.components import link_sets, meeting
from content_triage.llm.storage import free_names, in_one_table, stored
from content_triage.llm.text import WordHashes, as_bytes, hash_runs, mix, of_worker, offsets, slices

#: Counters of the sketch that estimates how common a shingle is.
COUNTERS = 1 << 20
#: Most shared shingles that the choice of a prefix may ask for.
MOST_NEEDED = 15
BLOCK = 1 << 12

COMPARED = "a long, b long, both long, a_size long, b_size long, rest array<long>"


def shingles(text: bytes, words_in_one: int) -> np.ndarray:
    """Distinct hashes of the shingles of a text, sorted. Fewer words make one."""
    hashes = of_worker("words", WordHashes).of(text.lower().split())
    return np.unique(hash_runs(hashes, min(words_in_one, len(hashes)))) if len(hashes) else hashes


def _digest(found: np.ndarray) -> int:
    """One signed 64-bit number for a set of shingles."""
    if not len(found):
        return 0
    both = np.add.reduce(mix(found)) ^ np.bitwise_xor.reduce(found * np.uint64(len(found) * 2 + 1))
    return int(mix(np.array([both]))[0].astype(np.int64))


def describe_sets(documents: DataFrame, words_in_one: int) -> DataFrame:
    """For each document (doc_id, version, item, size), where ``version`` stands for its
    text; and for each task the counters of its shingles, in blocks (block, counters)."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(COUNTERS, np.int64)
        schema = pa.schema([("doc_id", pa.int64()), ("version", pa.int64()), ("item", pa.int64()), ("size", pa.int32()), ("block", pa.int32()), ("counters", pa.binary())])
        for batch in slices(batches):
            rows = []
            for doc_id, version, text in zip(batch["doc_id"].to_pylist(), batch["version"].to_pylist(), as_bytes(batch["text"]), strict=True):
                found = shingles(text, words_in_one)
                np.add.at(counters, found % COUNTERS, 1)
                rows.append((doc_id, version, _digest(found), len(found), None, None))
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row, strict=True)) for row in rows], schema)
        if counters.any():
            for block in range(COUNTERS // BLOCK):
                yield pa.RecordBatch.from_pylist([{"block": block, "counters": counters[block * BLOCK :][:BLOCK].tobytes()}], schema)

    return documents.select("doc_id", F.xxhash64("text").alias("version"), "text").mapInArrow(describe, "doc_id long, version long, item long, size int, block int, counters binary")


def add_counters(blocks: DataFrame) -> np.ndarray:
    """The sum of all tasks' counters; added on the executors, and always 8 MB."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, data in zip(batch["block"].to_pylist(), batch["counters"].to_pylist(), strict=True):
                sums[block] = sums.get(block, 0) + np.frombuffer(data, np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([x.tobytes() for x in sums.values()], pa.binary())], names=["block", "counters"])

    total = np.zeros((COUNTERS // BLOCK, BLOCK), np.int64)
    for row in blocks.select("block", "counters").repartition("block").mapInArrow(add, "block int, counters binary").collect():
        total[row.block] += np.frombuffer(row.counters, np.int64)
    return total.ravel()


def required(size: int, percent: int) -> int:
    """Shingles that a set of ``size`` shares at least with any similar one."""
    return -(-size * percent // 100)


def prefix_length(common: np.ndarray, percent: int) -> tuple[int, int]:
    """Shingles to list of a set, and how many of them similar sets must share.
    ``common`` estimates how many sets hold each, in ascending order."""
    size = len(common)
    shared = required(size, percent)
    needs = np.arange(1, min(MOST_NEEDED, shared) + 1)
    # Each need makes the prefix longer by one, but of all documents met only
    # those met that often are compared, at a cost that grows with their size.
    meetings = np.cumsum(common)[size - shared + needs - 1]
    need = int(needs[np.argmin(meetings * (1 + size / needs))])
    return size - shared + need, need


def prefixes(documents: DataFrame, counters: np.ndarray, words_in_one: int, percent: int) -> DataFrame:
    """(bucket, item, rank): the shingles that each set lists. ``rank`` holds the place
    among the set's shingles, then its size, then its need."""
    sent = documents.sparkSession.sparkContext.broadcast(counters)

    def list_prefix(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = sent.value
        usual = int(counts.mean())
        for batch in slices(batches, 8 << 20):
            buckets, items, ranks = [], [], []
            for text in as_bytes(batch["text"]):
                found = shingles(text, words_in_one)
                if not len(found):
                    continue
                common = counts[found % COUNTERS]
                order = np.lexsort((found, common))
                length, need = prefix_length(np.maximum(common[order] - usual, 0) + 1, percent)
                buckets.append(found[order[:length]].view(np.int64))
                items.append(np.full(length, _digest(found)))
                ranks.append(np.arange(length) << 37 | len(found) << 6 | need)
            if buckets:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (buckets, items, ranks)], names=["bucket", "item", "rank"])

    return documents.select("text").mapInArrow(list_prefix, "bucket long, item long, rank long")


def in_reach(percent: int) -> str:
    """Whether a shared shingle counts for a pair. Similar sets share at least
    ``overlap`` shingles, so the first ones that they share come early in both."""
    x_size, y_size = (f"(shiftright({side}_rank, 6) & 2147483647)" for side in "xy")
    overlap = f"ceil({percent} * ({x_size} + {y_size}) / {100 + percent}.0)"
    need = "least(x_rank & 63, y_rank & 63)"
    early = " and ".join(f"shiftright({side}_rank, 37) < {size} - {overlap} + {need}" for side, size in (("x", x_size), ("y", y_size)))
    return f"100 * least({x_size}, {y_size}) >= {percent} * greatest({x_size}, {y_size}) and {early}"


def enough_shared(meetings: DataFrame) -> DataFrame:
    """Pairs that share as many early shingles as both need at least."""
    need = F.min(F.expr("least(x_rank & 63, y_rank & 63)"))
    return meetings.groupBy("a", "b").agg(F.count("*").alias("shared"), need.alias("need")).where("shared >= need").select("a", "b")


def near_duplicates(documents: DataFrame, words_in_one: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row of ``documents`` (doc_id, text).

    Two documents link when their sets of shingles (A-Z in lower case, words cut
    at white space) have a Jaccard similarity of ``percent`` or more; the
    component is the smallest doc_id that links lead to. A text of fewer words
    than a shingle is one shingle. Texts without words, or null, link with
    nothing. Rows that share a doc_id are compared each by its own text. Rows
    without a doc_id get no component of their own. Other columns are ignored.
    """
    return _components(documents, words_in_one, percent).drop("version")


def _components(documents: DataFrame, words_in_one: int, percent: int) -> DataFrame:
    """``near_duplicates`` with the ``version`` of each row's text."""
    return in_one_table(lambda: _find_components(documents, words_in_one, percent), "components")


def _find_components(documents: DataFrame, words_in_one: int, percent: int) -> DataFrame:
    described = stored(describe_sets(documents, words_in_one), "sets")
    sets = described.where("size is not null").select("doc_id", "version", "item", "size")
    counters = add_counters(described.where("block is not null"))
    one_of_each = sets.where("size > 0").groupBy("item").agg(F.min("doc_id").alias("doc_id"))

    def compared(pairs: DataFrame) -> DataFrame:
        pairs = stored(pairs, "pairs")
        asked = pairs.select(F.explode(F.array("a", "b")).alias("item")).distinct().join(one_of_each, "item")
        texts = stored(documents.select("doc_id", "text").join(asked, "doc_id"), "texts")
        a, b = (texts.select(F.col("item").alias(x), F.col("text").alias(f"{x}_text")) for x in "ab")
        return pairs.join(b, "b").join(a, "a").mapInArrow(lambda batches: _compare(batches, words_in_one), COMPARED)

    groups = link_sets(meeting(prefixes(documents, counters, words_in_one, percent)), compared, percent, enough_shared, in_reach(percent))
    placed = sets.where("size > 0").join(groups, "item", "left").select("doc_id", "version", "size", F.coalesce("component", "item").alias("component"))
    smallest = placed.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    alone = sets.where("size = 0").select("doc_id", "version", F.col("size").cast("long").alias("n_shingles"), F.col("doc_id").alias("component_id"))
    return placed.join(smallest, "component").select("doc_id", "version", F.col("size").cast("long").alias("n_shingles"), "component_id").union(alone)


def _compare(batches: Iterator[pa.RecordBatch], words_in_one: int) -> Iterator[pa.RecordBatch]:
    """Sizes of both sets and of what they share, and the shingles of a that b lacks."""
    for batch in slices(batches):
        rows, rests, known = [], [], (None, None)
        for a, b, a_text, b_text in zip(batch["a"].to_pylist(), batch["b"].to_pylist(), as_bytes(batch["a_text"]), as_bytes(batch["b_text"]), strict=True):
            x = shingles(a_text, words_in_one)
            if known[0] != (b, b_text):
                known = (b, b_text), shingles(b_text, words_in_one)
            y = known[1]
            if _digest(x) == a and _digest(y) == b:
                rest = np.setdiff1d(x, y, assume_unique=True)
                both = len(x) - len(rest)
                rows.append((a, b, both, len(x), len(y)))
                # Only sets that share half of their shingles are described any closer.
                rests.append(rest.view(np.int64) if 2 * both >= max(len(x), len(y)) else rest[:0].view(np.int64))
        if rows:
            columns = [pa.array(x, pa.int64()) for x in zip(*rows, strict=True)]
            lists = pa.ListArray.from_arrays(pa.array(offsets([len(x) for x in rests])), pa.array(np.concatenate(rests)))
            yield pa.RecordBatch.from_arrays([*columns, lists], names=["a", "b", "both", "a_size", "b_size", "rest"])


def keep_one_of_each(documents: DataFrame, words_in_one: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``documents`` whose doc_id is the smallest of its near-duplicates;
    rows without a doc_id all stay. Rows that share a doc_id are judged each by its own text."""
    found = _components(documents, words_in_one, percent)
    own, version = free_names(documents, "_id", "_version")
    dropped = found.where("doc_id != component_id").select(F.col("doc_id").alias(own), F.col("version").alias(version)).distinct()
    return documents.join(dropped, (F.col("doc_id") == F.col(own)) & (F.xxhash64("text") == F.col(version)), "left_anti")
