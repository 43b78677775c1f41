"""K-means of many entities over a short, fixed list of features.

Rounds, ties and stopping are those of ``clustering.kmeans``. Here the entities
(plants) grow with the data while their features (territories) do not, so the
cluster means are a small table of hits that travels with the tasks. A round
passes over the entities without joining or shuffling them, and its plan is the
same every time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from patternlab import workspace
from patternlab.operators.clustering import KMeansResult, empty_result, report_run, trace_frame


@dataclass(frozen=True)
class Means:
    """Cluster means as whole numbers: coordinate f of a mean is hits[f] / members."""

    clusters: list[int]
    members: list[int]
    hits: list[list[int]]

    def distances(self, held: np.ndarray) -> np.ndarray:
        """Squared distances of 0/1 rows to every mean."""
        squares = np.array([sum(h * h for h in own) / (m * m) for own, m in zip(self.hits, self.members)])
        found = held.sum(axis=1)[:, None] - 2 * (held @ np.array(self.hits, float).T) / np.array(self.members, float) + squares
        return np.maximum(found, 0.0)

    def nearest(self, held: np.ndarray, distances: np.ndarray) -> np.ndarray:
        """Place of each row's nearest mean, ties to the first; what doubles can't order is compared as fractions."""
        best, least = distances.argmin(axis=1), distances.min(axis=1, keepdims=True)
        close = (distances - least <= 1e-9 * np.maximum(least, 1)).sum(axis=1) > 1
        if close.any() and max(self.members) > 1:
            rows, back = np.unique(held[close], axis=0, return_inverse=True)
            best[close] = np.array([self._nearest_exactly(np.flatnonzero(row)) for row in rows])[back.ravel()]
        return best

    def _nearest_exactly(self, features: np.ndarray) -> int:
        def distance(k: int) -> Fraction:
            m, own = self.members[k], self.hits[k]
            return Fraction(m * m * len(features) - 2 * m * sum(own[f] for f in features) + sum(h * h for h in own), m * m)

        return min(range(len(self.members)), key=distance)


def _held(features: pa.ListArray, width: int) -> np.ndarray:
    """0/1 rows from lists of feature numbers."""
    out = np.zeros((len(features), width))
    out[np.repeat(np.arange(len(features)), features.value_lengths()), features.flatten()] = 1
    return out


def _assigned(width: int, means: Means, before: Means | None) -> Callable:
    """Adds each entity's nearest cluster, its distance and the cluster of the round before."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = _held(batch.column("held"), width)
            distances = means.distances(held)
            place = means.nearest(held, distances)
            prev = np.array(before.clusters)[before.nearest(held, before.distances(held))] if before else [None] * len(held)
            yield pa.record_batch({
                "entity": batch.column("entity"), "held": batch.column("held"),
                "cluster": pa.array(np.array(means.clusters)[place], pa.int32()),
                "distance": distances[np.arange(len(held)), place], "prev": pa.array(prev, pa.int32()),
            })

    return run


def _own_distances(width: int, used: Means, final: Means) -> Callable:
    """Each entity's cluster by the means ``used``, with its distance to that cluster's final mean."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = _held(batch.column("held"), width)
            cluster = np.array(used.clusters)[used.nearest(held, used.distances(held))]
            place = np.searchsorted(final.clusters, cluster)
            yield pa.record_batch({
                "entity": batch.column("entity"), "cluster": pa.array(cluster, pa.int32()),
                "distance": final.distances(held)[np.arange(len(held)), place],
            })

    return run


def _totals(rows: DataFrame) -> DataFrame:
    """Hits by cluster and feature; members, cost and changes add up over a cluster's rows."""
    changed = F.col("prev").isNull() | (F.col("prev") != F.col("cluster"))
    each = rows.select("cluster", "distance", changed.alias("moved"), F.posexplode_outer("held").alias("at", "feature"))
    first = F.coalesce(F.col("at") == 0, F.lit(True))
    return each.groupBy("cluster", "feature").agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_if(first).alias("members"),
        F.coalesce(F.sum(F.when(first, F.col("distance"))), F.lit(0.0)).alias("cost"),
        F.count_if(first & F.col("moved")).alias("changed"),
    )


def _means(totals: list[Row], width: int) -> Means:
    clusters = sorted({r["cluster"] for r in totals})
    place = {c: k for k, c in enumerate(clusters)}
    members, hits = [0] * len(clusters), [[0] * width for _ in clusters]
    for r in totals:
        members[place[r["cluster"]]] += r["members"]
        if r["feature"] is not None:
            hits[place[r["cluster"]]][r["feature"]] = r["hits"]
    return Means(clusters, members, hits)


def kmeans(entities: DataFrame, features: list[str], seeds: DataFrame, run_dir: str, max_iter: int = 100) -> KMeansResult:
    """Cluster ``entity, feats`` by which of ``features`` they hold, from ``seeds`` (``cluster, entity``).

    Each round's assignment and totals are written under ``run_dir/round=<r>``;
    a rerun with the same ``run_dir`` continues after the last written round.
    Other features, repeats and nulls in ``feats`` are ignored.
    """
    spark, width = entities.sparkSession, len(features)
    numbers = F.array_compact(F.array(*[F.when(F.array_contains("feats", f), F.lit(k)) for k, f in enumerate(features)]))
    rows = workspace.write_table(entities.select("entity", numbers.cast("array<int>").alias("held")), "kmeans_rows")
    starts = seeds.join(rows, "entity").groupBy("cluster").agg(F.min("held").alias("held")).orderBy("cluster").collect()
    if not starts:
        return empty_result(spark, rows, "entity")
    means = Means([r["cluster"] for r in starts], [1] * len(starts), [[int(f in r["held"]) for f in range(width)] for r in starts])

    kind = rows.schema["entity"].dataType.simpleString()
    saved = f"entity {kind}, cluster int, distance double, prev int"
    before, stats, paths = None, [], []
    while True:
        unit = f"{run_dir}/round={len(paths)}"
        found = rows.mapInArrow(_assigned(width, means, before), f"entity {kind}, held array<int>, cluster int, distance double, prev int")
        paths.append(workspace.write_unit(found.drop("held"), unit))
        totals = _totals(found)
        totals = spark.read.schema(totals.schema).parquet(workspace.write_unit(totals, f"{unit}/totals")).collect()
        before, means = means, _means(totals, width)
        changed = sum(r["changed"] for r in totals)
        stats.append((len(stats), sum(r["cost"] for r in totals), changed, len(means.clusters)))
        converged = len(paths) > 1 and changed == 0
        if converged or len(paths) > max_iter:
            break
    if converged:
        final = spark.read.schema(saved).parquet(paths[-1]).select("entity", "cluster", "distance")
    else:
        final = rows.mapInArrow(_own_distances(width, before, means), f"entity {kind}, cluster int, distance double")
    trace = trace_frame(spark, stats)
    report_run(spark, run_dir, len(paths) - 1, converged, trace)
    return KMeansResult(final, len(paths) - 1, converged, trace, paths)
