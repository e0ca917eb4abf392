"""Removal of passages that an earlier document holds already.

A passage is a run of ``window`` words. Looking up every run would move the
corpus many times over, so only shorter runs at some positions are hashed
first: those whose position, modulo a period, lies in a difference cover. For
any two positions there is a shift below the period that brings both into the
cover, so two equal passages share at least one hashed run at the same place.
Only around runs that occur twice are whole passages looked up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from content_triage.llm.storage import stored
from content_triage.llm.text import WordHashes, as_bytes, hash_runs, of_worker, slices

#: Every difference modulo 31 is one between two of these.
PERIOD, COVER = 31, (0, 1, 3, 8, 12, 18)


def _hashes(text: bytes) -> np.ndarray:
    return of_worker("words", WordHashes).of(text.split())


def anchors(documents: DataFrame, window: int) -> DataFrame:
    """(anchor, doc_id, version, place): the hashed runs at the cover's positions."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 16 << 20):
            runs, places = [], []
            for text in as_bytes(batch["text"]):
                found = hash_runs(_hashes(text), window - PERIOD + 1)
                at = np.flatnonzero(np.isin(np.arange(PERIOD), COVER)[np.arange(len(found)) % PERIOD])
                runs.append(found[at])
                places.append(at.astype(np.int32))
            rows = np.repeat(np.arange(batch.num_rows), [len(x) for x in places])
            ids = batch.select(["doc_id", "version"]).take(pa.array(rows))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(runs).view(np.int64)), *ids.columns, pa.array(np.concatenate(places))], names=["anchor", "doc_id", "version", "place"])

    return documents.mapInArrow(find, "anchor long, doc_id long, version long, place int")


def passages(marked: DataFrame, window: int) -> DataFrame:
    """(passage, doc_id, version, place): every run of ``window`` words around the
    anchors in ``places``."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 4 << 20):
            runs, starts = [], []
            for text, places in zip(as_bytes(batch["text"]), batch["places"], strict=True):
                found = hash_runs(_hashes(text), window)
                near = np.zeros(len(found) + 1, np.int64)
                at = places.values.to_numpy()
                np.add.at(near, np.clip(at - PERIOD + 1, 0, len(found)), 1)
                np.add.at(near, np.minimum(at + 1, len(found)), -1)
                start = np.flatnonzero(np.cumsum(near)[:-1] > 0)
                runs.append(found[start])
                starts.append(start.astype(np.int32))
            rows = np.repeat(np.arange(batch.num_rows), [len(x) for x in starts])
            ids = batch.select(["doc_id", "version"]).take(pa.array(rows))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(runs).view(np.int64)), *ids.columns, pa.array(np.concatenate(starts))], names=["passage", "doc_id", "version", "place"])

    return marked.select("doc_id", "version", "text", "places").mapInArrow(find, "passage long, doc_id long, version long, place int")


def shared(runs: DataFrame, key: str) -> DataFrame:
    """Hashes that occur in more than one document, with the smallest that has each."""
    return runs.groupBy(key).agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first != last").select(key, "first")


def by_document(runs: DataFrame) -> DataFrame:
    return runs.groupBy("doc_id", "version").agg(F.collect_list("place").alias("places"))


def remove_repeats(documents: DataFrame, window: int = 50) -> DataFrame:
    """(doc_id, text, n_words, n_removed) for each row of ``documents`` (doc_id, text).

    Removes every word covered by ``window`` consecutive words that also follow
    each other in a document with a smaller doc_id. Words are cut at white space
    and compared unchanged; the kept ones are joined by one space. Documents are
    judged as they came, not by what is left of others. Null and empty texts have
    no words. Rows that share a doc_id don't count as earlier than each other,
    rows without one are never changed, and other columns are ignored.
    """
    texts = documents.select("doc_id", F.xxhash64("text").alias("version"), "text")
    found = anchors(texts, window)
    near = by_document(found.join(shared(found, "anchor").select("anchor"), "anchor"))
    runs = stored(passages(texts.join(near, ["doc_id", "version"]), window), "passages")
    again = by_document(runs.join(shared(runs, "passage"), "passage").where("doc_id > first"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 8 << 20):
            texts, counts, removed = [], [], []
            for text, places in zip(as_bytes(batch["text"]), batch["places"], strict=True):
                words = text.split()
                if places.is_valid:
                    ends = np.zeros(len(words) + 1, np.int64)
                    at = np.unique(places.values.to_numpy())
                    ends[at] += 1
                    ends[at + window] -= 1
                    kept = [words[i] for i in np.flatnonzero(np.cumsum(ends)[:-1] == 0)]
                else:
                    kept = words
                texts.append(b" ".join(kept))
                counts.append(len(words))
                removed.append(len(words) - len(kept))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(texts, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())], names=["doc_id", "text", "n_words", "n_removed"])

    return texts.join(again, ["doc_id", "version"], "left").select("doc_id", "text", "places").mapInArrow(cut, "doc_id long, text string, n_words long, n_removed long")
