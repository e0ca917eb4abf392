"""Toxicity by non-negative positive-unlabelled learning.

Only confirmed toxic texts carry a label; all others may be either. The risk
of calling unlabelled text harmless is corrected by the share of toxic text
that it is known to hold, and may not fall below zero, which would reward
overfitting. The classifier is linear over words and beginnings of words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from content_triage.llm.samples import fold, sample
from content_triage.llm.storage import stored
from content_triage.llm.text import WordHashes, as_bytes, of_worker, slices

#: Letters at the start of a word that count as a feature, since endings vary.
STEM = 4
EDGES = b"\"'()[]{}<>.,;:!?*#%$&|-_/\\"


def features(text: bytes) -> np.ndarray:
    """Distinct hashes of the words of a text and of their beginnings."""
    words = {word.strip(EDGES) for word in set(text.lower().split())}
    stems = {b"^" + word.decode("utf-8", "replace")[:STEM].encode() for word in words if len(word) > STEM}
    return of_worker("words", WordHashes).of(sorted(words | stems))


class Model:
    """Weights of the features that tell toxic text apart, and a bias."""

    def __init__(self, known: np.ndarray, weights: np.ndarray, bias: float):
        self.known, self.weights, self.bias = known, weights, bias

    def score(self, text: bytes) -> float:
        found = features(text)
        at = np.minimum(np.searchsorted(self.known, found), max(0, len(self.known) - 1))
        total = self.bias + (self.weights[at][self.known[at] == found].sum() if len(self.known) else 0.0)
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def telling_features(names: np.ndarray, toxic: np.ndarray, unlabelled: np.ndarray, n_toxic: int, n_unlabelled: int, most: int = 4096) -> np.ndarray:
    """Those of ``names`` that mark toxic texts, sorted. ``toxic`` and ``unlabelled`` count the
    texts that hold each, out of ``n_toxic`` and ``n_unlabelled``."""
    share, usual = toxic / n_toxic, unlabelled / n_unlabelled
    # How far a feature's share among toxic texts lies above its share among all.
    surplus = (share - usual) / np.sqrt((usual + 1 / n_unlabelled) / n_toxic)
    telling = np.flatnonzero((toxic > 2) & (surplus > 4))
    return np.sort(names[telling[np.argsort(-surplus[telling], kind="stable")[:most]]])


def train(known: np.ndarray, toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, steps: int = 300) -> Model:
    """Minimise the non-negative risk over sets of features. Each text is given by the
    places in ``known`` of the features that it holds. ``prior`` is the share of toxic
    texts among the unlabelled ones."""
    prior = min(max(prior, 1e-3), 0.999)
    if not len(known):
        return Model(known, np.empty(0), float(np.log(prior / (1 - prior))))

    def matrix(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        return np.repeat(np.arange(len(texts)), [len(x) for x in texts]), np.concatenate(texts)

    sides = [(len(texts), *matrix(texts)) for texts in (toxic, unlabelled)]
    weights, bias = np.zeros(len(known)), 0.0
    moment, square = np.zeros(len(known) + 1), np.zeros(len(known) + 1)
    for step in range(1, steps + 1):
        p, u = (1 / (1 + np.exp(-np.clip(bias + np.bincount(rows, weights[at], n), -30, 30))) for n, rows, at in sides)
        # Logistic losses: -log p for toxic texts, -log(1 - p) for harmless ones.
        harmless = -np.log(1 - u + 1e-12).mean() - prior * -np.log(1 - p + 1e-12).mean()
        if harmless >= 0:
            slopes = (prior * (p - 1) - prior * p) / len(p), u / len(u)
        else:  # step back from where the corrected risk is impossible
            slopes = prior * p / len(p), -u / len(u)
        gradient = sum(np.bincount(at, slope[rows], len(known)) for slope, (_, rows, at) in zip(slopes, sides, strict=True))
        gradient = np.append(gradient + 1e-4 * weights, sum(slope.sum() for slope in slopes))
        moment, square = 0.9 * moment + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        move = 0.1 * (moment / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
    return Model(known, weights, float(bias))


def learn(documents: DataFrame, labels: DataFrame, folds: int = 5, held_out: int = 0, most_toxic: int = 4000, most_unlabelled: int = 12000, most_features: int = 4096) -> Model:
    """Train on at most ``most_toxic`` confirmed toxic documents and ``most_unlabelled``
    others, whatever their label, outside the held-out fold."""
    open_labels = labels.where(fold(folds) != held_out).where("toxic is not null").select("doc_id", "toxic")
    prior = open_labels.agg(F.avg("toxic")).first()[0] or 0.0
    chosen = sample(open_labels.where("toxic = 1").select("doc_id").distinct(), most_toxic).withColumn("confirmed", F.lit(True))
    others = sample(documents.select("doc_id").where(fold(folds) != held_out).distinct(), most_unlabelled, salt=1).withColumn("confirmed", F.lit(False))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [features(text).view(np.int64) for text in as_bytes(batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["confirmed"], pa.array(found, pa.list_(pa.int64()))], names=["confirmed", "features"])

    # The sampled ids are few, whatever the number of documents.
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen.union(others)), "doc_id").select("confirmed", "text")
    texts = stored(texts.mapInArrow(extract, "confirmed boolean, features array<long>"), "features")
    sizes = texts.agg(F.count_if("confirmed").alias("toxic"), F.count_if(~F.col("confirmed")).alias("unlabelled")).first()
    if not sizes.toxic or not sizes.unlabelled:
        return train(np.empty(0, np.uint64), [], [], prior)

    # The driver only gets features that several toxic texts hold, and of each text those that tell.
    counts = texts.select("confirmed", F.explode("features").alias("h")).groupBy("h").agg(F.count_if("confirmed").alias("toxic"), F.count_if(~F.col("confirmed")).alias("unlabelled"))
    counts = counts.where("toxic > 2").toArrow()
    names = counts["h"].to_numpy().view(np.uint64)
    order = np.argsort(names)
    known = telling_features(names[order], counts["toxic"].to_numpy()[order], counts["unlabelled"].to_numpy()[order], sizes.toxic, sizes.unlabelled, most_features)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.flatnonzero(np.isin(known, x.values.to_numpy().view(np.uint64))).astype(np.int32).tobytes() for x in batch["features"]]
            yield pa.RecordBatch.from_arrays([batch["confirmed"], pa.array(found, pa.binary())], names=["confirmed", "places"])

    rows = texts.mapInArrow(place, "confirmed boolean, places binary").collect()
    toxic, unlabelled = ([np.frombuffer(row.places, np.int32) for row in rows if row.confirmed == side] for side in (True, False))
    return train(known, toxic, unlabelled, prior)


def score_toxicity(documents: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score) for each row of ``documents`` (doc_id, text): how likely its whole
    text is toxic. Null and empty texts get the score of a text without any
    telling word; other columns are ignored."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array([model.score(text) for text in as_bytes(batch["text"])], pa.float64())], names=["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def drop_toxic(documents: DataFrame, model: Model, limit: float = 0.5) -> DataFrame:
    """The rows of ``documents`` with a score below ``limit``."""
    columns = documents.columns

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield batch.filter(pa.array([model.score(text) < limit for text in as_bytes(batch["text"])], pa.bool_()))

    return documents.mapInArrow(keep, documents.schema).select(*columns)
