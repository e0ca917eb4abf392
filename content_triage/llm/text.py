"""Words of whole texts and their hashes, for functions over Arrow batches.

Texts are handled as UTF-8 bytes. ``bytes.split`` cuts exactly at space and
U+0009 to U+000D, and ``bytes.lower`` changes exactly A-Z.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Hashable, Iterator
from types import ModuleType

import numpy as np
import pyarrow as pa
import xxhash

#: Distinct words that one Python worker remembers.
REMEMBERED_WORDS = 600_000

_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def of_worker(key: Hashable, make: Callable):
    """What ``make`` returns, made once in each Python worker and kept there from
    task to task, until another key is asked for: a worker outlives the step that
    filled its memory. Functions sent to workers bring fresh globals with every task."""
    kept = sys.modules.setdefault("content_triage_worker", ModuleType("content_triage_worker"))
    if getattr(kept, "key", None) != key:
        kept.value = None
        kept.key, kept.value = key, make()
    return kept.value


class WordHashes(dict):
    """64-bit hashes of words, each computed once while it is remembered."""

    most = REMEMBERED_WORDS

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.most:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def hash_runs(hashes: np.ndarray, n: int) -> np.ndarray:
    """One 64-bit hash for every run of ``n`` neighbouring words (none if there
    are fewer). Runs are doubled, so the cost grows with the logarithm of n."""
    if len(hashes) < n:
        return np.empty(0, np.uint64)
    runs, length = hashes, 1
    for bit in bin(n)[3:]:
        runs = runs[:-length] * np.uint64(pow(_BASE, length, 1 << 64)) + runs[length:]
        length *= 2
        if bit == "1":
            runs = runs[:-1] * np.uint64(_BASE) + hashes[length:]
            length += 1
    return mix(runs)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any of them may choose a bucket."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def as_bytes(column: pa.ChunkedArray | pa.Array) -> list[bytes]:
    """UTF-8 bytes of a string column; null is empty."""
    return [value or b"" for value in column.cast(pa.large_binary()).to_pylist()]


def slices(batches: Iterator[pa.RecordBatch], size: int = 32 << 20) -> Iterator[pa.RecordBatch]:
    """Batches cut so that each holds about ``size`` bytes, or one row."""
    for batch in batches:
        rows = max(1, int(batch.num_rows * size / max(1, batch.nbytes)))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def offsets(counts: list[int]) -> np.ndarray:
    """Arrow list offsets for rows of the given lengths."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)]).astype(np.int32)
