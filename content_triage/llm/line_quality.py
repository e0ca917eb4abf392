"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. How likely each is depends on its own features, on
those of the lines beside it, and on their labels. A document's quality is the
share of good lines, weighted by length, from the forward-backward marginals.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from content_triage.llm.samples import fold, sample
from content_triage.llm.text import as_bytes, slices

UPPER, LOWER, DIGITS = bytes(range(65, 91)), bytes(range(97, 123)), bytes(range(48, 58))
SENTENCE = b" .,;:'\"-()\t\r"
BEYOND = bytes(range(128, 256))


def line_features(line: bytes) -> tuple[float, ...]:
    """What a line looks like, each from 0 to about 1."""
    words, size = line.split(), len(line)
    upper, lower, digits = (size - len(line.translate(None, kind)) for kind in (UPPER, LOWER, DIGITS))
    marks = len(line.translate(None, UPPER + LOWER + DIGITS + SENTENCE + BEYOND))
    again = sum(a == b for a, b in pairwise(words))
    n = max(1, len(words))
    return (
        upper / max(1, upper + lower),
        min(1.0, 4 * marks / size),
        float(marks > 0),
        digits / size,
        again / n,
        1 - len(set(words)) / n,
        min(2.0, size / n / 10),
        math.log1p(n) / 5,
        float(line.rstrip()[-1:] in b".!?"),
        1.0,
    )


N_FEATURES = 10


def describe(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Features of each line that isn't blank, with its neighbours' beside them, and
    the lines' lengths."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    own = np.zeros((len(lines) + 2, N_FEATURES))
    if lines:
        own[1:-1] = [line_features(line) for line in lines]
    return np.hstack([own[1:-1], own[:-2], own[2:]]), np.array([len(line) for line in lines], float)


def _log_add(a: float, b: float) -> float:
    high, low = (a, b) if a > b else (b, a)
    return high + math.log1p(math.exp(low - high))


def marginals(odds: np.ndarray, stay: float) -> tuple[np.ndarray, np.ndarray]:
    """The probability that each line is good, and that it and the next are alike.
    ``odds``: log odds of each line by itself; ``stay``: log weight of equal labels."""
    pass_on = lambda x: _log_add(x + stay, 0.0) - _log_add(x, stay)
    forward, message = [], 0.0
    values = odds.tolist()
    for own in values:
        message = own + (pass_on(message) if forward else 0.0)
        forward.append(message)
    backward = [0.0] * len(values)
    for i in range(len(values) - 2, -1, -1):
        backward[i] = pass_on(values[i + 1] + backward[i + 1])
    f, b = np.array(forward), np.array(backward)
    good = 1 / (1 + np.exp(-np.clip(f + b, -500, 500)))
    x, y = f[:-1], (odds + b)[1:]
    same = np.logaddexp(x + y, 0) + stay
    return good, 1 / (1 + np.exp(np.clip(np.logaddexp(x, y) - same, -500, 500)))


class LineField:
    def __init__(self, weights: np.ndarray, stay: float = 0.0, slope: float = 1.0, bias: float = 0.0, empty: float = 0.5):
        self.weights, self.stay, self.slope, self.bias, self.empty = weights, stay, slope, bias, empty

    def good_share(self, lines: np.ndarray, lengths: np.ndarray) -> float:
        good, _ = marginals(lines @ self.weights, self.stay)
        return float(good @ lengths / lengths.sum())

    def score(self, text: bytes) -> float:
        lines, lengths = describe(text)
        if not len(lengths):
            return self.empty
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, self.slope * self.good_share(lines, lengths) + self.bias))))


def train(texts: list[tuple[np.ndarray, np.ndarray]], labels: list[int], steps: int = 150) -> LineField:
    """Maximise the likelihood of all lines having their document's label, then fit the
    score of a document to its share of good lines."""
    rows = [(x, lengths, y) for (x, lengths), y in zip(texts, labels, strict=True) if len(lengths)]
    share = (sum(labels) + 1) / (len(labels) + 2)
    field = LineField(np.zeros(3 * N_FEATURES), empty=share)
    if len({y for _, _, y in rows}) < 2:
        field.slope, field.bias = 0.0, math.log(share / (1 - share))
        return field
    moment = square = np.zeros(3 * N_FEATURES + 1)
    for step in range(1, steps + 1):
        gradient = np.zeros(3 * N_FEATURES + 1)
        for x, lengths, y in rows:
            good, same = marginals(x @ field.weights, field.stay)
            gradient[:-1] += (good - y) @ x / len(lengths)
            gradient[-1] += (same - 1).sum() / len(lengths)
        gradient = gradient / len(rows) + 1e-3 * np.append(field.weights, field.stay)
        moment, square = 0.9 * moment + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        move = 0.2 * (moment / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        field.weights, field.stay = field.weights - move[:-1], field.stay - move[-1]
    good = np.array([field.good_share(x, lengths) for x, lengths, _ in rows])
    wanted = np.array([y for _, _, y in rows])
    # Newton's steps for the two parameters, held back a little.
    both = np.stack([good, np.ones(len(good))])
    at = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(at @ both, -30, 30)))
        at = at - np.linalg.solve((both * (p * (1 - p))) @ both.T + 1e-2 * np.eye(2), both @ (p - wanted) + 1e-2 * at)
    field.slope, field.bias = map(float, at)
    return field


def learn(documents: DataFrame, labels: DataFrame, folds: int = 3, held_out: int = 1, most: int = 2000) -> LineField:
    """Train on at most ``most`` labelled documents outside the held-out fold."""
    chosen = sample(labels.where("quality is not null").where(fold(folds) != held_out).select("doc_id", "quality"), most)
    # The sampled labels are few, whatever the number of documents.
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [describe(text) for text in as_bytes(batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["quality"], *(pa.array([x[i].tobytes() for x in found], pa.binary()) for i in (0, 1))], names=["quality", "lines", "lengths"])

    rows = texts.select("quality", "text").mapInArrow(extract, "quality int, lines binary, lengths binary").collect()
    return train([(np.frombuffer(r.lines).reshape(-1, 3 * N_FEATURES), np.frombuffer(r.lengths)) for r in rows], [r.quality for r in rows])


def score_quality(documents: DataFrame, model: LineField) -> DataFrame:
    """(doc_id, score) for each row of ``documents`` (doc_id, text): how likely its whole
    text is good. Null, empty and blank texts get the share of good documents in
    training; other columns are ignored."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array([model.score(text) for text in as_bytes(batch["text"])], pa.float64())], names=["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")
