"""k-means over whole-number vectors in blocks along a Hilbert curve.

Components become whole numbers, floor(1024 x). Vectors are ordered along a
Hilbert curve through ``AXES`` fixed directions and stored in blocks of
``BLOCK`` with the smallest and largest value of each component. The least and
greatest distance from a centroid to that box tell which centroids can be
nearest to any vector of the block; only those are compared, exactly. A block
that one centroid can reach is added up without looking at its vectors again.

A round sends each task the centroids and gets back sums by cluster, so its
result has the size of the centroids, whatever the number of vectors.

Vectors of another length, null ones and those with null or non-finite
components take no part. Equal vectors and repeated rows count each by itself.
Components beyond 2**27 in size are cut there, so that distances fit 64 bits.
Fewer vectors than centroids give as many centroids as vectors; none, an empty
result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patternlab import workspace
from patternlab.llm.near_vectors import usable

SCALE = 1024
LARGEST = 1 << 27
AXES = 10
BITS = 6  # for each axis; both together stay below 64
BLOCK = 512
_BLOCK_SCHEMA = "ids array<long>, vectors array<int>, low array<int>, high array<int>, total array<long>"


class Clustering(NamedTuple):
    assigned: DataFrame
    """``key, cluster, distance``: the nearest centroid of each vector, and the squared distance to it."""
    centroids: list[list[int]]


def hilbert_position(places: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of each row of coordinates below ``2**bits``.

    By Skilling's transform: exchange or turn the lower bits of the axes, one
    bit level after another, then undo the Gray code.
    """
    x = [np.array(axis, np.int64) for axis in places.T]
    for level in range(bits - 1, 0, -1):
        lower = (1 << level) - 1
        for k in range(len(x)):
            turned = (x[k] >> level) & 1 == 1
            swapped = np.where(turned, 0, (x[0] ^ x[k]) & lower)
            x[0] = np.where(turned, x[0] ^ lower, x[0] ^ swapped)
            if k:
                x[k] ^= swapped
    for k in range(1, len(x)):
        x[k] ^= x[k - 1]
    flips = np.zeros(len(places), np.int64)
    for level in range(bits - 1, 0, -1):
        flips ^= np.where((x[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    position = np.zeros(len(places), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in x:
            position = (position << 1) | (((axis ^ flips) >> level) & 1)
    return position


@lru_cache(4)
def _axes(size: int) -> np.ndarray:
    return np.random.default_rng([12, size]).standard_normal((size, AXES))


def _along_curve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``id, vector, curve`` for rows ``id, vector``, with vectors of whole numbers."""
    for batch in batches:
        if not len(batch):
            continue
        floats = batch.column(1).flatten().to_numpy().reshape(len(batch), -1).astype(np.float64)
        whole = np.clip(np.floor(floats * SCALE), -LARGEST, LARGEST)
        lengths = np.maximum(np.linalg.norm(whole, axis=1, keepdims=True), 1)
        spread = whole @ _axes(whole.shape[1]) / lengths  # about standard normal
        places = np.clip((spread + 3) * (1 << BITS) / 6, 0, (1 << BITS) - 1).astype(np.int64)
        yield pa.record_batch({"id": batch.column(0), "vector": _lists(whole.astype(np.int32)), "curve": hilbert_position(places, BITS)})


def _lists(rows: np.ndarray) -> pa.Array:
    ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(ends, np.ascontiguousarray(rows).ravel())


def _in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each ``BLOCK`` rows ``id, vector`` in a row, as one row of ``_BLOCK_SCHEMA``."""
    held, count = [], 0

    def block(rows: pa.Table) -> pa.RecordBatch:
        vectors = rows.column(1).combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
        whole = {"vectors": vectors.reshape(1, -1), "low": vectors.min(axis=0)[None], "high": vectors.max(axis=0)[None], "total": vectors.sum(axis=0, dtype=np.int64)[None]}
        return pa.record_batch({"ids": _lists(rows.column(0).to_numpy()[None])} | {name: _lists(values) for name, values in whole.items()})

    for batch in batches:
        while len(batch):
            held.append(batch.slice(0, BLOCK - count))
            count, batch = count + len(held[-1]), batch.slice(len(held[-1]))
            if count == BLOCK:
                yield block(pa.Table.from_batches(held))
                held, count = [], 0
    if held:
        yield block(pa.Table.from_batches(held))


def candidates(centroids: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Which centroids can be nearest to a vector between ``low`` and ``high``."""
    least = np.maximum(np.maximum(low - centroids, centroids - high), 0)
    greatest = np.maximum(np.abs(centroids - low), np.abs(centroids - high))
    return np.flatnonzero((least**2).sum(axis=1) <= (greatest**2).sum(axis=1).min())


def _blocks_of(batch: pa.RecordBatch) -> Iterator[dict[str, np.ndarray]]:
    for row in range(len(batch)):
        own = {name: batch.column(name)[row].values.to_numpy().astype(np.int64) for name in batch.schema.names}
        own["vectors"] = own["vectors"].reshape(-1, len(own["low"]))
        yield own


def _nearest(vectors: np.ndarray, centroids: np.ndarray, near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distances = np.stack([((vectors - centroids[c]) ** 2).sum(axis=1) for c in near])
    best = distances.argmin(axis=0)
    return near[best], distances[best, np.arange(len(vectors))]


def _sums(centroids: np.ndarray):
    """``cluster, place, total`` of a task's vectors: sums by component, and their number in the last place."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
        for batch in batches:
            for own in _blocks_of(batch):
                vectors, near = own["vectors"], candidates(centroids, own["low"], own["high"])
                if len(near) == 1:
                    sums[near[0]] += np.append(own["total"], len(vectors))
                    continue
                cluster, _ = _nearest(vectors, centroids, near)
                for c in near:
                    mine = vectors[cluster == c]
                    sums[c] += np.append(mine.sum(axis=0), len(mine))
        cluster, place = np.indices(sums.shape).reshape(2, -1)
        yield pa.record_batch({"cluster": cluster, "place": place, "total": sums.ravel()})

    return run


def _assigned(centroids: np.ndarray):
    """``id, cluster, distance`` of every vector."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own in _blocks_of(batch):
                cluster, distance = _nearest(own["vectors"], centroids, candidates(centroids, own["low"], own["high"]))
                yield pa.record_batch({"id": own["ids"], "cluster": cluster.astype(np.int32), "distance": distance})

    return run


def store_blocks(rows: DataFrame) -> DataFrame:
    """Rows ``id, vector`` of one length as a stored table of blocks along the curve."""
    placed = rows.mapInArrow(_along_curve, "id long, vector array<int>, curve long")
    ordered = placed.repartitionByRange("curve", "id").sortWithinPartitions("curve", "id")
    return workspace.write_table(ordered.select("id", "vector").mapInArrow(_in_blocks, _BLOCK_SCHEMA), "vector_blocks")


def cluster_vectors(
    rows: DataFrame, key: str = "vec_id", vector: str = "embedding", length: int = 64, k: int = 8, rounds: int = 10, seed: int = 3
) -> Clustering:
    """Assign every vector to the nearest of ``k`` centroids after ``rounds`` rounds of k-means.

    The first centroids are the vectors whose ``seed:id`` has the smallest
    SHA-256. A centroid moves to the mean of its vectors, rounded down; an empty
    one stays. Ties go to the centroid of the smaller number.
    """
    own = rows.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"))
    own = own.where(usable(F.col("vector")) & (F.size("vector") == length))
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = [r["vector"] for r in own.orderBy(drawn, "vector").limit(k).collect()]
    blocks = store_blocks(own)
    whole = np.floor(np.array(first, np.float64).reshape(-1, length) * SCALE)
    centroids = np.clip(whole, -LARGEST, LARGEST).astype(np.int64)
    for _ in range(rounds if first else 0):
        parts = blocks.mapInArrow(_sums(centroids), "cluster long, place long, total long")
        total = F.sum(F.col("total").cast("decimal(20,0)"))
        sums = {(r["cluster"], r["place"]): int(r["total"]) for r in parts.groupBy("cluster", "place").agg(total.alias("total")).collect()}
        for c in range(len(centroids)):
            if n := sums[c, length]:
                centroids[c] = [sums[c, place] // n for place in range(length)]
    found = workspace.write_table(blocks.mapInArrow(_assigned(centroids), "id long, cluster int, distance long"), "vector_clusters")
    return Clustering(found.withColumnRenamed("id", key), centroids.tolist())
