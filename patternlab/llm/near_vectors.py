"""Link vectors of one label that point almost the same way.

Normalised vectors are hashed by random projections cut into steps of ``WIDTH``
(p-stable hashing for Euclidean distance): ``PROJECTIONS`` steps name a bucket,
in each of ``TABLES`` tables. Vectors that share a bucket are compared exactly,
by cosine in double precision. Equal vectors are compared once.

A pair at exactly the threshold is missed with a probability of 6 in 10,000,
one at 0.98 practically never; of unrelated pairs, 1.4% are compared. Vectors that are null, empty, zero
or hold null or non-finite components, and those without a label, have no
links; neither have vectors of different lengths.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patternlab import workspace
from patternlab.llm.arrays import mix64
from patternlab.llm.groups import cells, components, in_cells, smallest_linked

COSINE = 0.93
WIDTH = 2.5
PROJECTIONS = 14
TABLES = 40
BLOCK = 1000


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


@lru_cache(4)
def _projections(size: int) -> tuple[np.ndarray, np.ndarray]:
    random = np.random.default_rng([11, size])
    return random.standard_normal((size, TABLES * PROJECTIONS)), random.uniform(0, WIDTH, TABLES * PROJECTIONS)


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    wide = vectors.astype(np.float64)
    wide /= np.abs(wide).max(axis=1, keepdims=True)
    return wide / np.linalg.norm(wide, axis=1, keepdims=True)


def buckets(units: np.ndarray, tables: int = TABLES) -> np.ndarray:
    """A column of bucket hashes for each of the first ``tables``."""
    directions, shift = (x[..., : tables * PROJECTIONS] for x in _projections(units.shape[1]))
    steps = np.floor((units @ directions + shift) / WIDTH).astype(np.int64).view(np.uint64).reshape(len(units), tables, PROJECTIONS)
    name = np.broadcast_to(np.arange(tables, dtype=np.uint64), (len(units), tables))
    for k in range(PROJECTIONS):
        name = mix64(name * np.uint64(0x9E3779B97F4A7C15) + steps[:, :, k])
    return name.view(np.int64)


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``id, label, length, buckets`` for rows ``id, label, vector``."""
    for batch in batches:
        lengths = batch.column("vector").value_lengths().to_numpy()
        for size in np.unique(lengths):
            own = batch.filter(pa.array(lengths == size))
            vectors = own.column("vector").flatten().to_numpy().reshape(len(own), size)
            names = pa.FixedSizeListArray.from_arrays(pa.array(buckets(unit_vectors(vectors)).ravel()), TABLES).cast(pa.list_(pa.int64()))
            yield pa.record_batch({"id": own.column("id"), "label": own.column("label"), "length": np.full(len(own), size, np.int32), "buckets": names})


def _compare(threshold: float):
    def compared(cell: pa.Table) -> dict:
        """Links found first in this cell's table, summed by vector, and the smallest vector they lead to."""
        ids, side, copies, table = (cell.column(c).to_numpy() for c in ("id", "side", "copies", "table"))
        vectors = cell.column("vector").combine_chunks()
        units = unit_vectors(vectors.flatten().to_numpy().reshape(len(ids), -1))
        linked = units @ units.T >= threshold
        np.fill_diagonal(linked, False)
        if side[0] >= 0:
            linked &= side[:, None] != side
        a, b = np.nonzero(linked)
        low = smallest_linked(ids, a, b)
        if len(a):
            ends, place = np.unique(a, return_inverse=True)  # each link stands in both directions
            other = np.searchsorted(ends, b)
            for earlier in buckets(units[ends], int(table[0])).T:
                new = earlier[place] != earlier[other]
                place, other = place[new], other[new]
            a, b = ends[place], ends[other]
        return {"id": ids, "links": np.bincount(a, copies[b], len(ids)).astype(np.int64), "low": low}

    return compared


def near_vectors(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label", threshold: float = COSINE) -> DataFrame:
    """``key, n_links, component_id, kept`` for every row.

    ``n_links`` counts the other vectors linked directly, equal ones included;
    ``component_id`` is the smallest id reachable over links; ``kept`` marks it.
    """
    own = rows.select(F.col(key).alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector"))
    good = own.where(usable(F.col("vector")) & F.exists("vector", lambda x: x != 0) & F.col("label").isNotNull())
    classes = workspace.write_table(
        good.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")), "distinct_vectors"
    )
    kind = dict(classes.dtypes)
    hashed = classes.select("id", "label", "vector").mapInArrow(
        _hashed, f"id {kind['id']}, label {kind['label']}, length int, buckets array<long>"
    )
    spread = hashed.select("id", "label", "length", F.posexplode("buckets").alias("table", "bucket"))
    met = cells(spread, ["label", "length", "table", "bucket"], "id", BLOCK).join(classes.select("id", "copies", "vector"), "id")
    found = workspace.write_table(
        in_cells(met, ["id", "copies", "table", "vector"], _compare(threshold), "id long, links long, low long"), "vector_links"
    )
    linked = found.groupBy("id").agg(F.sum("links").alias("links"))
    joined = components(found.select(F.col("id").alias("a"), F.col("low").alias("b"))).withColumnRenamed("id", "of")
    by_class = classes.join(linked, "id", "left").join(joined, F.col("id") == F.col("of"), "left").select(
        F.col("label").alias("_label"), F.col("vector").alias("_vector"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component_id"),
    )
    same = (F.col("label") == F.col("_label")) & (F.col("vector") == F.col("_vector"))
    return own.join(by_class, same, "left").select(
        F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "id").alias("component_id")
    ).withColumn("kept", F.col(key) == F.col("component_id"))
