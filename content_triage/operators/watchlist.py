"""Finding which of very many names occur in texts.

Pairing every text with every name is out of the question for tens of thousands
of names. Instead each name is known by its first bytes, its length and a hash. Tasks
pick the passages of their texts that agree in all three, and only those
passages meet the names, in an equality join.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Names start with this many bytes, or fewer, in the index.
ANCHOR = 8
#: Names indexed at once, at about 60 bytes each in every task; each such part is
#: one pass over the texts.
NAMES = 500_000
#: Bytes of text that are searched at once, at about 80 bytes of memory each.
CHUNK = 1 << 20
#: Hashes are sums of bytes times powers of this odd number, modulo 2 ** 64.
BASE = 0xD6E8FEB86659FD93


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.full(n, base, np.uint64))


class PassageHashes:
    """Hashes of any passages of up to ``most`` bytes of text, after one pass over it."""

    def __init__(self, most: int) -> None:
        self.powers, self.inverses = _powers(BASE, most), _powers(pow(BASE, -1, 1 << 64), most)

    def read(self, letters: np.ndarray) -> None:
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(letters * self.powers[: len(letters)])])

    def of(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return (self.sums[starts + lengths] - self.sums[starts]) * self.inverses[starts]


class Numbers:
    """Finds known numbers among very many."""

    def __init__(self, known: np.ndarray) -> None:
        self.known = np.unique(known)
        self.table = np.zeros(1 << 22, bool)
        self.table[self._slots(self.known)] = True

    @staticmethod
    def _slots(values: np.ndarray) -> np.ndarray:
        return values * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(42)

    def find(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The places of known ones in ``values``, and which they are."""
        # A small table rules out most places before the search.
        places = np.flatnonzero(self.table[self._slots(values)])
        found = np.minimum(np.searchsorted(self.known, values[places]), len(self.known) - 1)
        same = self.known[found] == values[places]
        return places[same], found[same]


class Beginnings:
    """The first bytes of names, as numbers, how long the names are that start so, and
    the hashes of all names."""

    def __init__(self, first: np.ndarray, lengths: np.ndarray, hashes: np.ndarray) -> None:
        self.hashes, self.longest = Numbers(hashes), int(lengths.max(initial=0))
        self.by_size = {}
        for size in np.unique(np.minimum(lengths, ANCHOR)).tolist():
            own = np.minimum(lengths, ANCHOR) == size
            order = np.lexsort((lengths[own], first[own]))
            starts, long = first[own][order], lengths[own][order]
            new = np.append(True, (starts[1:] != starts[:-1]) | (long[1:] != long[:-1]))
            _, at, counts = np.unique(starts[new], return_index=True, return_counts=True)
            self.by_size[size] = Numbers(starts), long[new], at, counts
        self.passage_hashes = PassageHashes(CHUNK + self.longest)

    def passages(self, data: bytes, ends: np.ndarray) -> Iterator[tuple[int, bytes]]:
        """(text, passage) for each passage of ``data`` that is a name, but for rare others of
        the same hash. ``ends`` tells where each text in it ends."""
        for start in range(0, len(data), CHUNK):
            letters = np.frombuffer(data[start : start + CHUNK + self.longest], np.uint8).astype(np.uint64)
            self.passage_hashes.read(letters)
            for size, (known, all_lengths, at, counts) in self.by_size.items():
                windows = np.zeros(max(0, min(CHUNK, len(letters) - size + 1)), np.uint64)
                for i in range(size):
                    windows |= letters[i : i + len(windows)] << np.uint64(8 * i)
                places, found = known.find(windows)
                texts = np.searchsorted(ends, start + places, "right")
                # One length for each place at a time, so that memory doesn't grow with their number.
                for n in range(counts[found].max(initial=0)):
                    more = counts[found] > n
                    places, found, texts = places[more], found[more], texts[more]
                    lengths = all_lengths[at[found] + n]
                    inside = np.flatnonzero(start + places + lengths <= ends[texts])
                    hits = inside[self.hashes.find(self.passage_hashes.of(places[inside], lengths[inside]))[0]]
                    for text, place, length in zip(texts[hits].tolist(), (start + places[hits]).tolist(), lengths[hits].tolist(), strict=True):
                        yield text, data[place : place + length]


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(first, length, hash) of each name."""
    for batch in _chunks(batches):
        names = batch["name"].cast(pa.large_binary()).to_pylist()
        lengths = np.array([len(name) for name in names], np.int64)
        hashes = PassageHashes(int(lengths.sum()))
        hashes.read(np.frombuffer(b"".join(names), np.uint8).astype(np.uint64))
        first = np.array([int.from_bytes(name[:ANCHOR], "little") for name in names], np.uint64)
        yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in (first, lengths, hashes.of(np.cumsum(lengths) - lengths, lengths))], names=["first", "length", "hash"])


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = max(1, int(batch.num_rows * CHUNK / max(1, batch.nbytes)))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def _candidates(items: DataFrame, names: DataFrame) -> DataFrame:
    """(item, name) for each passage of ``items`` (item, text) that has the first
    bytes, the length and the hash of one of ``names`` (name)."""
    index = names.mapInArrow(_index, "first long, length long, hash long").toArrow()
    first, lengths, hashes = (index[column].to_numpy() for column in ("first", "length", "hash"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        beginnings = Beginnings(first.view(np.uint64), lengths, hashes.view(np.uint64))
        for batch in _chunks(batches):
            texts = [text or b"" for text in batch["text"].cast(pa.large_binary()).to_pylist()]
            found = list(set(beginnings.passages(b"".join(texts), np.cumsum([len(x) for x in texts]))))
            whole = []
            for text, passage in found:
                try:
                    whole.append((text, passage.decode()))
                except UnicodeDecodeError:
                    continue  # Ends within a letter, as no name does.
            rows = pa.array([text for text, _ in whole], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["item"].take(rows), pa.array([name for _, name in whole], pa.string())], names=["item", "name"])

    return items.mapInArrow(search, f"item {items.schema['item'].dataType.simpleString()}, name string")


def find_names(items: DataFrame, names: DataFrame) -> DataFrame:
    """(item, name) for each of ``names`` (name) that occurs in a text of ``items`` (item, text).

    Texts are compared in lower case, so names should be in lower case. A name may
    begin and end inside longer words. Each pair of a row and a name appears
    once, however often the name occurs. NULL and empty names and texts match nothing.
    """
    items = items.select("item", F.lower("text").alias("text"))
    names = names.select("name").where("name != ''").distinct()
    parts = -(-names.count() // NAMES)
    if not parts:
        return items.select("item", F.lit("").alias("name")).limit(0)
    shares = [names.where(F.pmod(F.xxhash64("name"), F.lit(parts)) == part) for part in range(parts)]
    return reduce(DataFrame.unionByName, [_candidates(items, share).join(share, "name").select("item", "name") for share in shares])


cloudpickle.register_pickle_by_value(__import__(__name__, fromlist=["_"]))
