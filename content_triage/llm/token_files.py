"""Token ids as Parquet list columns, for selective reads.

Rows are in ascending document order over all files. Ids are dictionary- or
delta-encoded; row groups and pages have set sizes, and Parquet's page indexes
let a reader that filters on the document id skip pages of ids, or read the
metadata columns alone.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from content_triage.llm.text import as_bytes, offsets, slices
from content_triage.llm.tokens import END_ID, encoder

WRITTEN = "doc_id long, part int, start_in_part long, n_tokens long, tokens array<int>"


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_json: str,
    end_id: int = END_ID,
    metadata: tuple[str, ...] = (),
    encoding: str = "dictionary",
    row_group_bytes: int = 64 << 20,
    page_bytes: int = 256 << 10,
) -> None:
    """Write the ids of every whole text of ``documents`` (doc_id, text), each closed
    by ``end_id``, to the new folder ``path``.

    ``metadata`` names further columns to keep beside the ids, in one struct of
    that name; other columns are ignored. ``encoding`` is ``dictionary`` or
    ``delta``. A null or empty text holds the end id alone. Rows without a
    doc_id come first; rows that share one follow each other.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, part, start = encoder(tokenizer_json, end_id), TaskContext.get().partitionId(), 0
        for batch in slices(batches, 8 << 20):
            found = [ids_of(text) for text in as_bytes(batch["text"])]
            counts = np.array([len(x) // 4 for x in found], np.int64)
            starts = start + np.cumsum(counts) - counts
            start += int(counts.sum())
            ids = pa.Array.from_buffers(pa.int32(), int(counts.sum()), [None, pa.py_buffer(b"".join(found))])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.full(len(found), part, np.int32)), pa.array(starts), pa.array(counts), pa.ListArray.from_arrays(pa.array(offsets(counts)), ids)]
                + ([batch["metadata"]] if metadata else []),
                names=["doc_id", "part", "start_in_part", "n_tokens", "tokens", *(["metadata"] if metadata else [])],
            )

    kept = documents.select("doc_id", "text", *([F.struct(*metadata).alias("metadata")] if metadata else []))
    schema = WRITTEN + (f", metadata {kept.schema['metadata'].dataType.simpleString()}" if metadata else "")
    (
        kept.repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(encode, schema)
        .write.option("parquet.enable.dictionary", str(encoding == "dictionary").lower())
        .option("parquet.writer.version", "PARQUET_1_0" if encoding == "dictionary" else "PARQUET_2_0")
        .option("parquet.block.size", row_group_bytes)
        .option("parquet.page.size", page_bytes)
        .parquet(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, tokens[, metadata]); ``start`` counts the ids of all
    documents before. Columns that are not asked for are not read."""
    files = spark.read.parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        files.groupBy("part")
        .agg(F.sum("n_tokens").alias("n"))
        .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start"))
    )
    return files.join(parts, "part").select(
        "doc_id", (F.col("part_start") + F.col("start_in_part")).alias("start"), "n_tokens", "tokens", *(["metadata"] if "metadata" in files.columns else [])
    )


def ids_crc32(tokens: pa.ListArray) -> pa.Array:
    """CRC-32 of each row's ids as little-endian unsigned 32-bit integers."""
    ids, ends = tokens.flatten().to_numpy(zero_copy_only=False).astype("<u4", copy=False), np.cumsum(np.asarray(tokens.value_lengths()))
    data = memoryview(ids.tobytes())
    return pa.array([zlib.crc32(data[4 * a : 4 * b]) for a, b in zip([0, *ends[:-1]], ends, strict=True)], pa.int64())


def checksums(token_rows: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of rows read with ``read_token_files``."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["start"], batch["n_tokens"], ids_crc32(batch["tokens"])], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return token_rows.select("doc_id", "start", "n_tokens", "tokens").mapInArrow(check, "doc_id long, start long, n_tokens long, ids_crc32 long")
