"""The documents that fit each of many items best, by the terms that they share.

Rare terms weigh more, further occurrences of a term add less and less, and long
documents count for less. All scores are whole numbers, so their order is exact.

Most items share terms with most documents, so no index is walked. Instead the
items' vocabulary is numbered, and the scores of a tile of documents are a dense
matrix product: what each term is worth in each document, times the weight of
each term in each item. Products are taken in double precision over so few terms
that no sum reaches 2^53, below which doubles hold every whole number.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from content_triage.llm.decontaminate import TO_WORDS
from content_triage.llm.text import as_bytes, slices

#: Documents, and terms, of one matrix product.
TILE = 1024
#: Terms times items of one part of the items. Their matrix takes 8 bytes for each;
#: every part is one pass over the documents.
PART_CELLS = 8 << 20
#: A term is worth less than this in any document.
MOST_WORTH = 1_000_000


class Items:
    """Some items and the terms that they hold, all numbered."""

    def __init__(self) -> None:
        self.ids: list[str] = []
        self.terms: dict[bytes, int] = {}
        self.held: list[np.ndarray] = []

    def add(self, item_id: str, text: str) -> None:
        words = sorted(set(text.encode().translate(TO_WORDS).split()))
        self.ids.append(item_id)
        self.held.append(np.array([self.terms.setdefault(word, len(self.terms)) for word in words], np.int64))

    def matrix(self, weights: np.ndarray) -> np.ndarray:
        """The weight of each term (row) in each item (column)."""
        cells = np.zeros((len(self.terms), len(self.ids)))
        for item, terms in enumerate(self.held):
            cells[terms, item] = weights[terms]
        return cells


def in_parts(items: DataFrame) -> Iterator[Items]:
    """``items`` (item_id, text) in parts that the Spark driver and each task can hold."""
    part = Items()
    texts = items.where("item_id is not null").groupBy("item_id").agg(F.array_join(F.collect_set("text"), " ").alias("text"))
    for row in texts.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        part.add(*row)
        if len(part.ids) * len(part.terms) >= PART_CELLS:
            yield part
            part = Items()
    if part.ids:
        yield part


def _term_counts(batch: pa.RecordBatch, terms: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The number of terms in each text; and each text, known term and how often it occurs there."""
    texts = [text.translate(TO_WORDS).split() for text in as_bytes(batch["text"])]
    lengths = np.array([len(x) for x in texts], np.int64)
    known = np.concatenate([np.fromiter(map(terms.get, x, repeat(-1)), np.int64, len(x)) for x in texts])
    rows = np.repeat(np.arange(len(texts)), lengths)[known >= 0]
    cells, times = np.unique(rows * len(terms) + known[known >= 0], return_counts=True)
    return lengths, cells // max(1, len(terms)), cells % max(1, len(terms)), times


def count_documents(documents: DataFrame, terms: dict[bytes, int]) -> tuple[int, int, np.ndarray]:
    """How many documents hold any term, how many terms they hold, and how many hold each of ``terms``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(terms) + 2, np.int64)
        for batch in slices(batches, 8 << 20):
            lengths, _, held, _ = _term_counts(batch, terms)
            counts[:-2] += np.bincount(held, minlength=len(terms))
            counts[-2:] += np.count_nonzero(lengths), lengths.sum()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(counts))), pa.array(counts)], names=["at", "n"])

    counts = np.zeros(len(terms) + 2, np.int64)
    for row in documents.select("text").mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).collect():
        counts[row["at"]] = row["n"]
    return int(counts[-2]), int(counts[-1]), counts[:-2]


def best(items: np.ndarray, scores: np.ndarray, doc_ids: np.ndarray, most: int) -> np.ndarray:
    """Where each item's ``most`` highest scores stand; of equal ones, the smallest doc_ids."""
    order = np.lexsort((doc_ids, -scores, items))
    ordered = items[order]
    return order[np.arange(len(order)) - np.searchsorted(ordered, ordered) < most]


def _search(documents: DataFrame, part: Items, most: int) -> DataFrame:
    """(item, score, doc_id): at least the ``most`` best documents for each item of ``part``."""
    holding, total, held_by = count_documents(documents, part.terms)
    weights = np.array([math.floor(1000 * math.log((2 * holding + 2) / (2 * n + 1))) for n in held_by.tolist()], np.int64)
    exact = int(2**53 // (MOST_WORTH * max(1, int(weights.max(initial=1)))))
    tile = min(TILE, exact)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matrix = part.matrix(weights)
        found = np.empty((3, 0), np.int64)
        least = np.ones(len(part.ids), np.int64)
        for batch in slices(batches, 8 << 20):
            lengths, rows, terms, times = _term_counts(batch, part.terms)
            doc_ids = batch["doc_id"].to_numpy(zero_copy_only=False)
            damping = np.array([50 + 50 * n * holding // total for n in lengths.tolist()], np.int64) if total else lengths
            worth = 1_000_000_000 * times // (1000 * times + 20 * damping[rows])
            for start in range(0, len(lengths), TILE):
                stop = min(start + TILE, len(lengths))
                own = slice(*np.searchsorted(rows, [start, stop]))
                scores = np.zeros((stop - start, len(part.ids)), np.int64)
                # Only terms that the tile's documents hold take part.
                present, column = np.unique(terms[own], return_inverse=True)
                for at in range(0, len(present), tile):
                    here = (column >= at) & (column < at + tile)
                    impact = np.zeros((stop - start, min(tile, len(present) - at)))
                    impact[rows[own][here] - start, column[here] - at] = worth[own][here]
                    scores += (impact @ matrix[present[at : at + tile]]).astype(np.int64)
                row, item = np.nonzero(scores >= least)
                found = np.hstack([found, [item, scores[row, item], doc_ids[start + row]]])
                found = found[:, best(*found, most)]
                full = np.flatnonzero(np.bincount(found[0], minlength=len(least)) == most)
                last = np.searchsorted(found[0], full, "right") - 1
                least[full] = found[1][last]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], names=["item", "score", "doc_id"])

    return documents.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text").mapInArrow(search, "item long, score long, doc_id long")


def rank_documents(documents: DataFrame, items: DataFrame, most: int = 50) -> DataFrame:
    """(item_id, rank, doc_id, score): for each of ``items`` (item_id, text) the ``most``
    highest-scoring of all ``documents`` (doc_id, text), from rank 1.

    Terms are letters, digits and all that isn't ASCII; only A-Z are compared in lower
    case. Documents that share no term of any weight with an item aren't ranked for
    it. Of equal scores the smaller doc_id comes first. Null and empty texts hold no
    terms. Items without an id are ignored; rows that share one are one item.
    Documents without a doc_id count in the weights, but aren't ranked. Repeated
    documents are ranked once for each row. Other columns are ignored.
    """
    rows = documents.sparkSession.createDataFrame([], "item_id string, score long, doc_id long")
    for part in in_parts(items.select("item_id", "text")):
        ids = F.array(*[F.lit(x) for x in part.ids])
        rows = rows.union(_search(documents, part, most).select(F.get(ids, F.col("item").cast("int")), "score", "doc_id"))
    # First the best of each share of an item's candidates, which many tasks found.
    for by in (["item_id", F.pmod(F.xxhash64("doc_id"), F.lit(64))], ["item_id"]):
        ranked = F.row_number().over(Window.partitionBy(*by).orderBy(F.desc("score"), "doc_id"))
        rows = rows.select("item_id", ranked.alias("rank"), "doc_id", "score").where(F.col("rank") <= most)
    return rows.withColumn("item_id", F.col("item_id").cast(items.schema["item_id"].dataType))
