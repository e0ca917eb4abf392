"""Best-fit packing of tokenised documents into sequences of one length.

Any number of pieces has at most ``capacity`` distinct lengths, so the packing
is planned on how many pieces there are of each. First Martello and Toth's
reduction fixes sets of up to three lengths that dominate every other way to
use their longest member; then best fit places what is left. Spark cuts,
numbers and places the pieces; only the counts by length reach its driver.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from content_triage.llm.storage import stored
from content_triage.llm.text import as_bytes, offsets, slices
from content_triage.llm.tokens import END_ID, encoder

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, nth int"


def dominant_set(longest: int, lengths: list[int], left: dict[int, int], capacity: int) -> tuple[int, ...] | None:
    """The set that holds ``longest`` and dominates all others that do, if one of
    up to three lengths provably does. ``lengths``: those with pieces left, sorted."""
    room = capacity - longest
    free = lambda size: left[size] - (size == longest)
    fitting = bisect_right(lengths, room)
    while fitting and not free(lengths[fitting - 1]):
        fitting -= 1
    if not fitting:
        return (longest,)
    best = lengths[fitting - 1]
    smallest: list[int] = []
    for size in lengths[:4]:
        smallest += [size] * min(3, free(size))
    if best == room or sum(smallest[:2]) > room or len(smallest) < 2:
        return longest, best
    if len(smallest) > 2 and sum(smallest[:3]) <= room:
        return None
    # At most two lengths fit beside the longest. The largest one and the largest
    # that still fits dominate, unless two lengths above the latter fit together.
    at = bisect_right(lengths, room - best)
    while at and free(lengths[at - 1]) <= (lengths[at - 1] == best):
        at -= 1
    if at and (at == len(lengths) or 2 * lengths[at] > room):
        return longest, best, lengths[at - 1]
    return None


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Sequences for ``counts`` pieces of each length, as (pieces of each length in
    one sequence, number of such sequences)."""
    left, lengths, plan = dict(counts), sorted(k for k, n in counts.items() if n), []
    fixed = True
    while fixed:
        fixed = False
        for longest in lengths[::-1]:
            while left[longest] and (chosen := dominant_set(longest, lengths, left, capacity)):
                in_one = {size: chosen.count(size) for size in chosen}
                times = min(left[size] // n for size, n in in_one.items())
                for size, n in in_one.items():
                    left[size] -= n * times
                    if not left[size]:
                        lengths.pop(bisect_left(lengths, size))
                plan.append((in_one, times))
                fixed = True

    # Best fit: equal sequences are kept together, by the room they have left.
    open_: dict[int, list[tuple[dict[int, int], int]]] = defaultdict(list)
    rooms: list[int] = []

    def put(in_one: dict[int, int], times: int, room: int) -> None:
        if times:
            if not open_[room]:
                insort(rooms, room)
            open_[room].append((in_one, times))

    for size in lengths[::-1]:
        todo = left[size]
        while todo:
            at = bisect_left(rooms, size)
            room = rooms[at] if at < len(rooms) else capacity
            in_one, times = open_[room].pop() if at < len(rooms) else ({}, todo)
            if at < len(rooms) and not open_[room]:
                rooms.pop(at)
            each = room // size
            full = min(times, todo // each)
            put(in_one | {size: each}, full, room - each * size)
            todo -= full * each
            if full < times:
                some = min(todo, each)
                if some:
                    put(in_one | {size: some}, 1, room - some * size)
                    todo -= some
                if in_one:
                    put(in_one, times - full - (some > 0), room)
    return plan + [x for group in open_.values() for x in group]


def placements(plan: list[tuple[dict[int, int], int]]) -> dict[str, np.ndarray]:
    """The plan by length: the nth piece of a length, counted from ``first``, goes to
    sequence ``sequence + (nth - first) // in_one`` at ``offset`` and following."""
    rows, used, sequence = [], defaultdict(int), 0
    for in_one, times in plan:
        offset = 0
        for size, n in in_one.items():
            rows.append((size, used[size], n, sequence, offset))
            used[size] += n * times
            offset += n * size
        sequence += times
    table = np.array(sorted(rows), np.int64).reshape(-1, 5)
    return dict(zip(("length", "first", "in_one", "sequence", "offset"), table.T, strict=True))


def cut_documents(documents: DataFrame, tokenizer_json: str, capacity: int, end_id: int = END_ID, with_ids: bool = False) -> DataFrame:
    """Token pieces of at most ``capacity`` ids. ``nth`` numbers the pieces of one
    length within the task ``part``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, part, seen = encoder(tokenizer_json, end_id), TaskContext.get().partitionId(), defaultdict(int)
        for batch in slices(batches, 8 << 20):
            rows, data = [], []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), as_bytes(batch["text"]), strict=True):
                ids = ids_of(text)
                for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[start : start + 4 * capacity]
                    length = len(own) // 4
                    rows.append((doc_id, piece, start // 4, length, zlib.crc32(own), part, seen[length]))
                    seen[length] += 1
                    if with_ids:
                        data.append(own)
            columns = [pa.array(values, kind) for values, kind in zip(zip(*rows, strict=True), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32()), strict=True)]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "part", "nth"]
            if with_ids:
                ids = pa.Array.from_buffers(pa.int32(), sum(map(len, data)) // 4, [None, pa.py_buffer(b"".join(data))])
                columns.append(pa.ListArray.from_arrays(pa.array(offsets([len(x) // 4 for x in data])), ids))
                names.append("tokens")
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return documents.select("doc_id", "text").mapInArrow(cut, PIECES + ", tokens array<int>" * with_ids)


def pack_documents(documents: DataFrame, tokenizer_json: str, capacity: int = 4096, end_id: int = END_ID, with_ids: bool = False) -> DataFrame:
    """Pack every whole text of ``documents`` (doc_id, text) into few sequences.

    Returns (doc_id, piece, start, length, ids_crc32, sequence_id, offset) for each
    piece, and its ids as ``tokens`` if asked for. Only documents of more than
    ``capacity`` ids are cut. A null or empty text is the end id alone; repeated
    rows are packed each; other columns are ignored.
    """
    pieces = stored(cut_documents(documents, tokenizer_json, capacity, end_id, with_ids), "pieces")
    by_part = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = by_part.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    counts = {row.length: row.n for row in by_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    table = placements(plan_sequences(counts, capacity))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = table["length"] << 48 | table["first"]
        for batch in batches:
            length, nth = (batch[x].to_numpy() for x in ("length", "nth"))
            at = np.searchsorted(keys, length << 48 | nth, "right") - 1
            since, in_one = nth - table["first"][at], table["in_one"][at]
            own = {"sequence_id": table["sequence"][at] + since // in_one, "offset": table["offset"][at] + since % in_one * length}
            kept = [name for name in batch.schema.names if name != "nth"]
            yield pa.RecordBatch.from_arrays([batch[x] for x in kept] + [pa.array(x) for x in own.values()], names=[*kept, *own])

    columns = ["doc_id", "piece", "start", "length", "ids_crc32", *["tokens"] * with_ids]
    numbered = pieces.join(firsts, ["length", "part"]).select(*columns, (F.col("first") + F.col("nth")).alias("nth"))
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", tokens array<int>" * with_ids + ", sequence_id long, offset long"
    return numbered.mapInArrow(place, schema)
