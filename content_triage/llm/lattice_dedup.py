"""Near-duplicate embeddings by lattice hashing.

Each table projects the unit vectors at random and decodes them to points of
the lattice E8, the densest packing of eight dimensions. Vectors that share a
lattice point are candidates; a vector also visits the neighbouring point that
is nearest to it. The cosine of every candidate pair is verified in double precision.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from content_triage.llm.components import link_buckets
from content_triage.llm.storage import stored
from content_triage.llm.text import mix

TABLES = 8
#: Lattice points that make one bucket together.
POINTS = 2
#: Length of a unit vector after the projection. Vectors of cosine 0.93 are then
#: 0.56 apart, less than the 0.71 that every lattice point has to itself.
SCALE = 1.5


def nearest_d8(x: np.ndarray) -> np.ndarray:
    """The nearest integer points with an even sum."""
    near = np.rint(x)
    worst = np.argmax(np.abs(x - near), axis=1)
    odd = np.flatnonzero(near.sum(axis=1) % 2)
    off = x[odd, worst[odd]] - near[odd, worst[odd]]
    near[odd, worst[odd]] += np.where(off >= 0, 1, -1)
    return near


def nearest_e8(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest points of the lattice, and the nearest ones of its other half."""
    whole, half = nearest_d8(x), nearest_d8(x - 0.5) + 0.5
    first = (((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1))[:, None]
    return np.where(first, whole, half), np.where(first, half, whole)


def buckets(unit: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Hashes of label, table and lattice points: for each table the own bucket and
    those with one point replaced by its neighbour."""
    found = []
    for table in range(TABLES):
        random = np.random.default_rng([table, unit.shape[1]])
        projected = unit @ random.normal(0, SCALE / math.sqrt(8), (unit.shape[1], 8 * POINTS)) + random.uniform(0, 2, 8 * POINTS)
        both = [nearest_e8(projected[:, 8 * p : 8 * p + 8]) for p in range(POINTS)]
        for moved in range(-1, POINTS):
            h = mix(labels.astype(np.int64).view(np.uint64) * np.uint64(TABLES) + np.uint64(table))
            for p, choice in enumerate(both):
                for value in (2 * choice[p == moved]).astype(np.int64).view(np.uint64).T:
                    h = mix(h * np.uint64(31) + value)
            found.append(h.view(np.int64))
    return np.stack(found, axis=1)


def describe_vectors(embeddings: DataFrame) -> DataFrame:
    """(vec_id, item, unit, buckets). Equal vectors of one label are one ``item``; it is
    null for vectors that can't link."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("vec_id", pa.int64()), ("item", pa.int64()), ("unit", pa.list_(pa.float64())), ("buckets", pa.list_(pa.int64()))])
        for batch in batches:
            ids, labels = batch["vec_id"].to_pylist(), batch["label"].to_pylist()
            vectors = [None if v is None or None in v or label is None else np.array(v, np.float64) for v, label in zip(batch["embedding"].to_pylist(), labels, strict=True)]
            good = [i for i, v in enumerate(vectors) if v is not None and len(v) and np.isfinite(v).all() and v.any()]
            rows = [{"vec_id": vec_id} for vec_id in ids]
            for size in {len(vectors[i]) for i in good}:
                own = [i for i in good if len(vectors[i]) == size]
                x = np.stack([vectors[i] for i in own])
                x /= np.abs(x).max(axis=1, keepdims=True)
                x /= np.linalg.norm(x, axis=1, keepdims=True)
                for i, unit, found in zip(own, x, buckets(x, np.array([labels[i] for i in own])), strict=True):
                    item = xxhash.xxh3_64_intdigest(vectors[i].tobytes(), labels[i] & 0xFFFFFFFF)
                    rows[i] |= {"item": item - (1 << 63), "unit": unit, "buckets": found}
            yield pa.RecordBatch.from_pylist(rows, schema)

    return embeddings.select("vec_id", F.col("label").cast("long").alias("label"), "embedding").mapInArrow(describe, "vec_id long, item long, unit array<double>, buckets array<long>")


def cosines(pairs: DataFrame) -> DataFrame:
    """``pairs`` (..., x, y) of unit vectors with their ``cosine`` instead."""
    names = [c for c in pairs.columns if c not in ("x", "y")]

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [float(x.values.to_numpy() @ y.values.to_numpy()) if len(x) == len(y) else -1.0 for x, y in zip(batch["x"], batch["y"], strict=True)]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in names), pa.array(found, pa.float64())], names=[*names, "cosine"])

    return pairs.mapInArrow(multiply, ", ".join(f"{c} {pairs.schema[c].dataType.simpleString()}" for c in names) + ", cosine double")


def similar_vectors(embeddings: DataFrame, cosine: float = 0.93) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for each row of ``embeddings`` (vec_id,
    embedding, label).

    Two rows link when their labels are equal and their vectors have ``cosine`` or
    more. ``component_id`` is the smallest vec_id that links lead to, and the row
    that has it is ``kept``. Vectors that are null, empty, zero or hold null or
    non-finite values link with nothing, nor do rows without a label. Rows that
    repeat a vector link with each other. Other columns are ignored.
    """
    described = stored(describe_vectors(embeddings), "vectors")
    good = described.where("item is not null")
    vectors = stored(good.groupBy("item").agg(F.first("unit").alias("unit"), F.count("*").alias("copies")), "distinct")
    members = good.select(F.explode("buckets").alias("bucket"), "item", F.col("item").alias("rank")).distinct()

    def linked(pairs: DataFrame) -> DataFrame:
        x, y = (vectors.select(F.col("item").alias(side), F.col("unit").alias(unit)) for side, unit in (("a", "x"), ("b", "y")))
        return cosines(pairs.join(x, "a").join(y, "b")).where(F.col("cosine") >= cosine).select("a", "b")

    groups = stored(link_buckets(members, linked), "groups")
    counted = count_links(vectors.join(groups, "item"), cosine)
    found = good.select("vec_id", "item").join(vectors.select("item", "copies"), "item").join(counted, "item", "left")
    found = found.select("vec_id", F.coalesce("component", "item").alias("component"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    smallest = found.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    alone = described.where("item is null").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return found.join(smallest, "component").select("vec_id", "n_links", "component_id").union(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def count_links(vectors: DataFrame, cosine: float) -> DataFrame:
    """(item, component, links): rows that each of ``vectors`` (item, unit, copies,
    component) links with, besides copies of its own.

    Angles obey the triangle inequality, so two members whose angles to the
    centre of their group add up to no more than the limit are linked for sure.
    Only for members further out are others compared.
    """
    limit = math.acos(cosine)
    parts = vectors.select("component", F.posexplode("unit").alias("at", "value")).groupBy("component", "at").agg(F.sum("value").alias("value"))
    centres = parts.groupBy("component").agg(F.transform(F.array_sort(F.collect_list(F.struct("at", "value"))), lambda x: x["value"]).alias("y"))
    norm = F.sqrt(F.aggregate("y", F.lit(0.0), lambda total, v: total + v * v))
    to_centre = cosines(vectors.select("item", "component", "copies", F.col("unit").alias("x")).join(centres.withColumn("norm", norm), "component"))
    # Rounding may not make a pair certain that isn't.
    placed = stored(to_centre.select("item", "component", "copies", (F.acos(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("cosine") / F.col("norm")))) + 1e-6).alias("angle")), "angles")
    groups = placed.groupBy("component").agg(F.sum("copies").alias("rows"), F.max("angle").alias("widest"))
    known = placed.join(groups, "component")
    sure = known.where(F.col("angle") + F.col("widest") <= limit).select("item", "component", (F.col("rows") - F.col("copies")).alias("links"))
    outer = known.where(~(F.col("angle") + F.col("widest") <= limit)).select("item", "component")
    others = placed.select("component", F.col("item").alias("other"), F.col("copies").alias("other_copies"))
    x, y = (vectors.select(F.col("item").alias(side), F.col("unit").alias(unit)) for side, unit in (("item", "x"), ("other", "y")))
    pairs = outer.join(others, "component").where("item != other").join(x, "item").join(y, "other")
    checked = cosines(pairs).groupBy("item", "component").agg(F.sum(F.when(F.col("cosine") >= cosine, F.col("other_copies")).otherwise(0)).alias("links"))
    return sure.union(checked)
