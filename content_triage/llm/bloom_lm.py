"""Language-model scores from a log-frequency Bloom filter.

The filter holds, for every pair of neighbouring words, its count on a
logarithmic scale: a pair of level n is entered n times, with the numbers 1 to
n. Asking for 1, 2, ... until one is missing gives the level back. The filter
is built in parts of bounded size, and each part is sent to the workers for
one pass over the texts.

Counts of single words are exact. The most frequent words are sent to the
workers; the others, which most documents hold few of, are joined. The parts of
a score that need them wait for that.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from content_triage.llm.storage import Versions, discard, stored
from content_triage.llm.text import WordHashes, as_bytes, hash_runs, mix, of_worker, slices

#: Bytes of the filter that are sent to the workers at once.
PART_BYTES = 128 << 20
#: Bits for each entry. It sets those of one mask in each of two 64-bit words, so that
#: a question reads two places. About 1 in 50,000 answers is a wrong hit.
BITS = 32
MASKS = np.bitwise_or.reduce(np.uint64(1) << np.random.default_rng(0).integers(0, 64, (1 << 16, 8), np.uint64), axis=1)
#: The first bits of a hash name its bucket. Hashes are counted by bucket, and a part
#: of the filter has a segment for each.
BUCKET_BITS = 12
BUCKETS = 1 << BUCKET_BITS
#: Words whose exact counts are sent to the workers.
FREQUENT = 500_000
#: Weight of the pairs in the interpolated probability.
PAIR_WEIGHT = 0.6
#: Stands for the end of a text.
END = WordHashes()[b" end"]


class FewWords(WordHashes):
    """Leaves room for the filter and for counting."""

    most = 100_000


def tokens(text: bytes) -> np.ndarray:
    """Hashes of the words of a text (A-Z in lower case), and of its end."""
    return np.append(of_worker("few words", FewWords).of(text.lower().split()), np.uint64(END))


def pairs(words: np.ndarray) -> np.ndarray:
    """One hash for each word with the word before it, or with the start."""
    return hash_runs(np.append(np.uint64(END), words), 2)


def bucket(h: np.ndarray) -> np.ndarray:
    return (h >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def count(texts: DataFrame) -> DataFrame:
    """(kind, bucket, h, n): the exact count of every word (kind 1) and pair (kind 2)."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 2 << 20):
            words = [tokens(text) for text in as_bytes(batch["text"])]
            if words:
                for kind, found in ((1, words), (2, [pairs(x) for x in words])):
                    h, n = np.unique(np.concatenate(found), return_counts=True)
                    buckets, starts = np.unique(bucket(h), return_index=True)
                    ends = np.append(starts, len(h)).astype(np.int32)
                    lists = [pa.ListArray.from_arrays(ends, values) for values in (h.view(np.int64), n.astype(np.int32))]
                    rows = pa.RecordBatch.from_arrays([pa.array(np.full(len(buckets), kind, np.int32)), pa.array(buckets.astype(np.int32)), *lists], names=["kind", "bucket", "hs", "ns"])
                    yield from slices(iter([rows]), 1 << 20)

    # Few rows are the same in two batches, so hashes travel as arrays, and are only
    # unpacked and added up where their bucket lies.
    packed = texts.select("text").mapInArrow(add, "kind int, bucket int, hs array<long>, ns array<int>").repartition("kind", "bucket")
    counted = packed.select("kind", "bucket", F.inline(F.arrays_zip("hs", "ns")).alias("h", "n"))
    return counted.groupBy("kind", "bucket", "h").agg(F.sum("n").alias("n"))


def levels(counts: np.ndarray) -> np.ndarray:
    """1 for a count of 1, 2 for 2 or 3, 3 for 4 to 7, and so on."""
    return np.frexp(counts)[1]


class LogFilter:
    """One part of the filter: ``words`` (buckets x 64-bit words)."""

    def __init__(self, words: np.ndarray):
        self.words = words

    @staticmethod
    def places(h: np.ndarray, level: int, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The two words of a segment that hold a level of each hash, and the bits to set there."""
        x = h + np.uint64(level * 0x9E3779B97F4A7C15 % (1 << 64))
        for _ in range(2):
            x = mix(x)
            yield ((x >> np.uint64(32)) * np.uint64(size)) >> np.uint64(32), MASKS[x & np.uint64(0xFFFF)]

    def enter(self, h: np.ndarray, level: np.ndarray) -> None:
        """Add hashes, each with the levels from 1 to its own."""
        size = self.words.shape[1]
        for n in range(1, int(level.max(initial=0)) + 1):
            own = h[level >= n]
            for at, mask in self.places(own, n, size):
                np.bitwise_or.at(self.words.reshape(-1), bucket(own) * size + at.astype(np.int64), mask)

    def ask(self, h: np.ndarray) -> np.ndarray:
        """The level of each hash, 0 for those that the filter doesn't hold."""
        level, size = np.zeros(len(h), np.uint8), self.words.shape[1]
        left, n = np.arange(len(h)), 0
        while len(left):
            n += 1
            asked, first = h[left], None
            for at, mask in self.places(asked, n, size):
                # Only what the first word holds is looked up in the second.
                now = slice(None) if first is None else first
                hits = self.words[bucket(asked[now]), at[now]] & mask[now] == mask[now]
                first = np.flatnonzero(hits) if first is None else first[hits]
            left = left[first]
            level[left] = n
        return level

    def wrong_hits(self) -> float:
        """The share of unknown pairs that the filter takes for known ones, measured."""
        return float(np.mean(self.ask(np.random.default_rng(1).integers(0, 1 << 64, 1 << 22, np.uint64)) > 0))


def build_filters(counts: DataFrame) -> Iterator[tuple[int, int, LogFilter]]:
    """(part, parts, filter) for all pairs in ``counts`` (h, n), one part after another."""
    entries = counts.agg(F.sum(F.floor(F.log2("n")) + 1)).first()[0] or 0
    parts = max(1, -(-entries * BITS // 8 // PART_BYTES))
    # Small segments would fill unevenly.
    size = max(64, math.ceil(entries * BITS / 64 / parts / BUCKETS))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Memory is only taken for the buckets that this task meets.
        found, met = LogFilter(np.zeros((BUCKETS, size), np.uint64)), np.zeros(BUCKETS, bool)
        for batch in batches:
            h = batch["h"].to_numpy().view(np.uint64)
            found.enter(h, levels(batch["n"].to_numpy()))
            met[bucket(h)] = True
        for segment in np.flatnonzero(met).tolist():
            yield pa.RecordBatch.from_arrays([pa.array([segment], pa.int32()), pa.array([found.words[segment].tobytes()], pa.binary())], names=["segment", "words"])

    for part in range(parts):
        own = counts.where(F.expr(f"pmod(pmod(h, {parts}) + {(1 << 64) % parts} * int(h < 0), {parts})") == part).select("h", "n")
        words = np.zeros((BUCKETS, size), np.uint64)
        # A bucket was counted by one task, so all tasks together return little more than one part.
        for batch in own.mapInArrow(build, "segment int, words binary").toArrow().to_batches():
            for segment, found in zip(batch["segment"].to_pylist(), batch["words"], strict=True):
                words[segment] |= np.frombuffer(found.as_buffer(), np.uint64)
        yield part, parts, LogFilter(words)


def score_texts(documents: DataFrame, training: DataFrame) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) for each row of
    ``documents`` (doc_id, text), from a model of all ``training`` texts (text).

    Both scores are log10 probabilities of the whole text and its end.
    ``base_score`` knows single words only, with 0.5 added to every count;
    ``score`` mixes that with how often the word follows the one before it, and the
    probabilities of all words that may follow one add up to 1 at most, but for the
    chance of wrong hits. Null
    and empty texts are an end alone. Repeated rows are scored each; other columns
    are ignored.
    """
    spark = documents.sparkSession
    counts = stored(count(training), "counts")
    words = stored(counts.where("kind = 1").select("h", "n"), "words")
    totals = words.agg(F.sum("n").alias("tokens"), F.count("*").alias("distinct")).first()
    n_tokens, log_total = totals.tokens or 0, math.log10((totals.tokens or 0) + 0.5 * (totals.distinct + 1))

    # The least count that leaves no more than FREQUENT words. There are far fewer
    # different counts than words.
    least, so_far = 1 << 62, 0
    for row in words.groupBy("n").count().orderBy(F.desc("n")).toLocalIterator():
        so_far += row["count"]
        if so_far > FREQUENT:
            break
        least = row.n
    frequent = words.where(F.col("n") >= least).toArrow().sort_by("h")
    table = spark.sparkContext.broadcast((frequent["h"].to_numpy(), frequent["n"].to_numpy()))

    def look_up(h: np.ndarray) -> np.ndarray:
        """Exact counts, 0 for words that aren't frequent."""
        known, n = table.value
        if not len(known):
            return np.zeros(len(h), np.int64)
        at = np.minimum(np.searchsorted(known, h.view(np.int64)), len(known) - 1)
        return np.where(known[at] == h.view(np.int64), n[at], 0)

    def ask(part: int, parts: int, sent):
        def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, 2 << 20):
                found = [pairs(tokens(text)) for text in as_bytes(batch["text"])]
                h, ends = np.concatenate(found), np.cumsum([len(x) for x in found])
                level = np.frombuffer(b"".join(batch["levels"].to_pylist()), np.uint8).copy() if part else np.zeros(len(h), np.uint8)
                own = np.flatnonzero(h % np.uint64(parts) == part)
                level[own] = sent.value.ask(h[own])
                out = [x.tobytes() for x in np.split(level, ends[:-1])]
                yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text"], pa.array(out, pa.binary())], names=["doc_id", "text", "levels"])

        return fill

    rows = documents.select("doc_id", "text", F.lit(None).cast("binary").alias("levels"))
    schema, wrong, versions = rows.schema, 0.0, Versions(spark, "levels")
    for part, parts, found in build_filters(counts.where("kind = 2")):
        # What all wrong hits after one word add up to, if each is worth a count of 1.
        wrong += found.wrong_hits() / parts * (totals.distinct or 0)
        rows = (versions.stored(rows) if part else rows).mapInArrow(ask(part, parts, spark.sparkContext.broadcast(found)), schema)
    discard(counts)

    start = np.array([END], np.uint64)

    def likely(n: np.ndarray, before: np.ndarray, level: np.ndarray) -> np.ndarray:
        """log10 probabilities of words counted ``n`` times, each after one counted ``before`` times."""
        # The least count of a level. All that follows a word then adds up to its own count at
        # most, and what wrong hits add is made up for.
        together = np.where(level > 0, np.minimum(2.0 ** (level.astype(float) - 1), before), 0)
        weight = np.where(before > 0, PAIR_WEIGHT, 0)
        return np.log10((1 - weight) * (n + 0.5) / 10**log_total + weight * together / np.maximum(before + wrong, 1))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in slices(batches, 2 << 20):
            out = {"n_tokens": [], "n_known": [], "base": [], "score": [], "rare": [], "n": [], "before": [], "level": []}
            for text, level in zip(as_bytes(batch["text"]), batch["levels"].to_pylist(), strict=True):
                h = np.concatenate([start, tokens(text)])
                n = look_up(h)
                # A word that isn't frequent has its place in ``rare`` as a negative number.
                rare, place = np.unique(h[n == 0], return_inverse=True)
                n[n == 0] = -1 - place
                n, before, level = n[1:], n[:-1], np.frombuffer(level, np.uint8)
                known, ready = n[n > 0], (n > 0) & (before > 0)
                out["n_tokens"].append(len(n))
                out["n_known"].append(len(known))
                out["base"].append(float(np.log10(known + 0.5).sum()))
                out["score"].append(float(likely(n[ready], before[ready], level[ready]).sum()))
                out["rare"].append(rare.view(np.int64))
                for name, values in (("n", n), ("before", before), ("level", level.astype(np.int64))):
                    out[name].append(values[~ready])
            kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), *[pa.list_(pa.int64())] * 4]
            numbers = pa.array(np.arange(row, row + batch.num_rows))
            row += batch.num_rows
            yield pa.RecordBatch.from_arrays([numbers, batch["doc_id"], *(pa.array(x, kind) for x, kind in zip(out.values(), kinds, strict=True))], names=["row", "doc_id", *out])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sizes = batch["counts"].value_lengths().to_numpy()
            counts, first = batch["counts"].flatten().to_numpy(), np.cumsum(sizes) - sizes
            of_row = np.repeat(np.arange(batch.num_rows), batch["n"].value_lengths().to_numpy())
            n, before, level = (batch[name].flatten().to_numpy().copy() for name in ("n", "before", "level"))
            rare = n < 0
            for values in (n, before):
                joined = values < 0
                values[joined] = counts[first[of_row[joined]] - 1 - values[joined]]
            add = lambda name, rows, values, total=batch: total[name].to_numpy() + np.bincount(rows, values, total.num_rows)
            n_known = add("n_known", of_row[rare], n[rare] > 0).astype(np.int64)
            base = add("base", of_row[rare], np.log10(n[rare] + 0.5)) - batch["n_tokens"].to_numpy() * log_total
            found = [n_known, np.full(batch.num_rows, n_tokens, np.int64), base, add("score", of_row, likely(n, before, level))]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_tokens"], *map(pa.array, found)], names=["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    lists = ", ".join(f"{name} array<long>" for name in ("rare", "n", "before", "level"))
    scored = stored(rows.mapInArrow(score, f"row long, doc_id long, n_tokens long, n_known long, base double, score double, {lists}"), "scores")
    asked = scored.select("row", F.posexplode("rare").alias("place", "h")).join(words.withColumnRenamed("n", "count"), "h", "left")
    counted = asked.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("place", F.coalesce("count", F.lit(0)).alias("count")))).alias("counts"))
    joined = scored.drop("rare").join(counted.select("row", F.col("counts.count").alias("counts")), "row", "left")
    joined = joined.withColumn("counts", F.coalesce("counts", F.expr("cast(array() as array<long>)")))
    return joined.mapInArrow(finish, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")
