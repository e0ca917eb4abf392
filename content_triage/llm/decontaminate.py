"""Words of documents that repeat passages of benchmark items.

A set join with prefix filters: each passage of ``window`` words is a set of
short shingles, ordered from rare to common in the documents. A document that
holds the passage holds its rarest shingle, so only that one is looked up.
Where it occurs, the place tells where the passage would start and end; if
that fits into the document, the whole passage is compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from content_triage.llm.storage import free_names, stored
from content_triage.llm.text import WordHashes, as_bytes, hash_runs, of_worker, slices

#: Bytes of benchmark text that are sent to the workers at once; each such part
#: is one pass over the documents.
PART_BYTES = 16 << 20
SHINGLE = 3

_A_TO_Z = bytes(range(65, 91))
#: Letters, digits and all that isn't ASCII make words; A-Z become a-z.
TO_WORDS = bytes(b + 32 if b in _A_TO_Z else b if chr(b).isalnum() or b > 127 else 32 for b in range(256))


def word_hashes(text: bytes) -> np.ndarray:
    return of_worker("words", WordHashes).of(text.translate(TO_WORDS).split())


class Passages:
    """The distinct passages of some items, by their hash, and the items of each."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        owners: dict[tuple[int, int], set[str]] = {}
        shingles: dict[tuple[int, int], np.ndarray] = {}
        for item_id, text in items:
            words = WordHashes().of((text or "").encode().translate(TO_WORDS).split())
            length = min(window, len(words))
            if not length:
                continue
            size = min(SHINGLE, length)
            runs = hash_runs(words, size)
            for start, key in enumerate(hash_runs(words, length).tolist()):
                owners.setdefault((length, key), set()).add(str(item_id))
                shingles[length, key] = runs[start : start + length - size + 1]
        self.keys = list(owners)
        self.items = [sorted(x for x in owners[key]) for key in self.keys]
        self.shingles = [shingles[key] for key in self.keys]
        self.sizes = {min(SHINGLE, length) for length, _ in self.keys}
        self.distinct = np.unique(np.concatenate([*self.shingles, np.empty(0, np.uint64)]))

    def rarest(self, counts: np.ndarray) -> dict[int, dict[int, set[tuple[int, int]]]]:
        """By shingle size and shingle: the (place in the passage, passage length) at
        which it is the one to look up."""
        found: dict[int, dict[int, set[tuple[int, int]]]] = {size: {} for size in self.sizes}
        for (length, _), own in zip(self.keys, self.shingles, strict=True):
            at = int(np.lexsort((own, counts[np.searchsorted(self.distinct, own)]))[0])
            found[min(SHINGLE, length)].setdefault(int(own[at]), set()).add((at, length))
        return found


def count_shingles(documents: DataFrame, passages: Passages) -> np.ndarray:
    """How often each of the passages' shingles occurs in all documents."""
    distinct, sizes = passages.distinct, passages.sizes

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(distinct) + 1, np.int64)
        for batch in slices(batches):
            for text in as_bytes(batch["text"]):
                words = word_hashes(text)
                for size in sizes:
                    runs = hash_runs(words, size)
                    at = np.minimum(np.searchsorted(distinct, runs), len(distinct) - 1)
                    np.add.at(counts, at[distinct[at] == runs], 1)
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts[at])], names=["at", "n"])

    counts = np.zeros(len(distinct), np.int64)
    for row in documents.select("text").mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).collect():
        counts[row["at"]] = row["n"]
    return counts


def _parts(benchmark: DataFrame) -> Iterator[list[tuple[str, str]]]:
    part, size = [], 0
    for row in benchmark.select(F.col("item_id").cast("string"), "text").where("item_id is not null").toLocalIterator():
        part.append(tuple(row))
        size += len(row.text or "")
        if size >= PART_BYTES:
            yield part
            part, size = [], 0
    yield part


def find_leaks(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """(doc_id, version, n_words, spans, items) for each row of ``documents`` (doc_id, text).

    ``spans`` (start, stop) are the words inside any passage of ``benchmark``
    (item_id, text), ``items`` the ids whose passages occur. A passage is
    ``window`` consecutive words of an item, or all of a shorter one. Null and
    empty texts have no words and match nothing; items without an id are
    ignored, and so are other columns. ``version`` is a hash of the text.
    """
    rows = documents.select("doc_id", "text", F.expr("cast(0 as long)").alias("n_words"), F.expr("cast(array() as array<struct<start:int,stop:int>>)").alias("spans"), F.expr("cast(array() as array<string>)").alias("items"))
    schema, first = rows.schema, True
    for part in _parts(benchmark):
        passages = Passages(part, window)
        rarest = passages.rarest(count_shingles(documents, passages)) if passages.keys else {}
        rows = (rows if first else stored(rows, "leaks")).mapInArrow(_marker(passages, rarest), schema)
        first = False
    return rows.select("doc_id", F.xxhash64("text").alias("version"), "n_words", "spans", "items")


def _marker(passages: Passages, rarest: dict):
    items = dict(zip(passages.keys, passages.items, strict=True))
    tables = {size: np.array(sorted(found), np.uint64) for size, found in rarest.items()}

    def hits(words: np.ndarray) -> Iterator[tuple[int, int, list[str]]]:
        for size, table in tables.items():
            runs = hash_runs(words, size)
            at = np.minimum(np.searchsorted(table, runs), len(table) - 1)
            for place in np.flatnonzero(table[at] == runs).tolist():
                for before, length in rarest[size][int(runs[place])]:
                    start = place - before
                    if start >= 0 and start + length <= len(words) and (found := items.get((length, int(hash_runs(words[start : start + length], length)[0])))):
                        yield start, start + length, found

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            out = {"n_words": [], "spans": [], "items": []}
            for text, spans, known in zip(as_bytes(batch["text"]), batch["spans"].to_pylist(), batch["items"].to_pylist(), strict=True):
                words = word_hashes(text)
                found = list(hits(words))
                merged: list[dict[str, int]] = []
                for start, stop in sorted([(x["start"], x["stop"]) for x in spans] + [x[:2] for x in found]):
                    if merged and start <= merged[-1]["stop"]:
                        merged[-1]["stop"] = max(merged[-1]["stop"], stop)
                    else:
                        merged.append({"start": start, "stop": stop})
                out["n_words"].append(len(words))
                out["spans"].append(merged)
                out["items"].append(sorted({*known, *(item for x in found for item in x[2])}))
            arrays = [pa.array(values, batch.schema.field(name).type) for name, values in out.items()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text"], *arrays], names=["doc_id", "text", *out])

    return mark


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The rows of ``documents`` that hold no passage of ``benchmark``. Null and empty texts stay."""
    own, version = free_names(documents, "_id", "_version")
    leaks = find_leaks(documents, benchmark, window).where("size(spans) > 0").select(F.col("doc_id").alias(own), F.col("version").alias(version))
    return documents.join(leaks, documents["doc_id"].eqNullSafe(F.col(own)) & (F.xxhash64(documents["text"]) == F.col(version)), "left_anti")
