"""Exact top-k search by inner product, pruned by segment statistics.

Components are turned into whole numbers, floor(1024 x). A vector is cut into
1, 4 and 16 segments; means and deviations of two vectors' segments bound their
Euclidean distance from below, and with their lengths the inner product from
above. A candidate is dropped at the first level whose bound is under the
query's k-th best score so far; the exact product is taken of what remains.

Queries form blocks and candidates groups. Each block meets each group in one
task, which holds the queries and lets the candidates pass by.

Vectors that are null, empty or hold null or non-finite components take no
part. Only vectors of one length are compared. Ties go to the smaller id. Scores
beyond 64 bits are cut to the largest or smallest number that fits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patternlab.llm.near_vectors import usable

BEST = 10
SCALE = 1024
LEVELS = (1, 4, 16)
QUERY_BLOCK = 1000
CANDIDATE_GROUP = 1 << 18
LEAST_GROUPS = 16
_EXACT = float(1 << 53)
_LONG = (1 << 63) - 1


def segment_features(whole: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations by segment, weighted so that the product of two rows bounds that of the vectors."""
    cuts = np.unique(np.linspace(0, whole.shape[1], segments + 1).astype(int)[:-1])
    lengths = np.diff([*cuts, whole.shape[1]])
    means = np.add.reduceat(whole, cuts, axis=1) / lengths
    spread = np.add.reduceat((whole - np.repeat(means, lengths, axis=1)) ** 2, cuts, axis=1)
    return np.hstack((means * np.sqrt(lengths), np.sqrt(spread)))


def whole_products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Exact inner products; in Python's whole numbers where doubles could round."""
    if np.abs(vectors).max(initial=0) * np.abs(query).max() * len(query) < _EXACT:
        return (vectors @ query).astype(np.int64)
    q = [int(x) for x in query]
    sums = (sum(int(x) * y for x, y in zip(v, q)) for v in vectors)
    return np.array([max(-_LONG - 1, min(_LONG, s)) for s in sums], np.int64)


class _Search:
    """The best scores of a block of queries while candidates pass by."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, best: int):
        self.ids, self.vectors, self.best = ids, vectors, best
        self.features = [segment_features(vectors, s) for s in LEVELS]
        self.found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in ids]

    def see(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        features = [segment_features(vectors, s) for s in LEVELS]
        slack = 1e-9 * np.linalg.norm(vectors, axis=1).max()
        for k, query in enumerate(self.vectors):
            scores, places = self.found[k]
            left = np.flatnonzero(ids != self.ids[k])
            if len(scores) == self.best:
                least = scores[-1] - 0.5 - slack * np.linalg.norm(query)
                for own, theirs in zip(self.features, features):
                    left = left[theirs[left] @ own[k] >= least]
            scores = np.concatenate((scores, whole_products(vectors[left], query)))
            places = np.concatenate((places, ids[left]))
            order = np.lexsort((places, ~scores))[: self.best]
            self.found[k] = scores[order], places[order]

    def result(self) -> pa.RecordBatch:
        counts = [len(s) for s, _ in self.found]
        return pa.record_batch({
            "query_id": np.repeat(self.ids, counts), "vec_id": np.concatenate([p for _, p in self.found]), "score": np.concatenate([s for s, _ in self.found]),
        })


def _searched(best: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows ``cell, candidate, id, vector`` in that order."""
        search, held, cell = None, [], None
        for batch in batches:
            cells, candidate, ids = (batch.column(c).to_numpy(zero_copy_only=False) for c in range(3))
            cuts = np.flatnonzero((np.diff(cells) != 0) | (np.diff(candidate.astype(int)) != 0)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(ids)]):
                if a == b:
                    continue
                vectors = batch.column(3).slice(a, b - a).flatten().to_numpy().reshape(b - a, -1)
                whole = np.floor(vectors.astype(np.float64) * SCALE)
                if cells[a] != cell:
                    if search:
                        yield search.result()
                    search, held, cell = None, [], cells[a]
                if not candidate[a]:
                    held.append((ids[a:b], whole))
                elif held or search:
                    if not search:
                        search, held = _Search(*map(np.concatenate, zip(*held)), best), []
                    search.see(ids[a:b], whole)
        if search:
            yield search.result()

    return run


def nearest(rows: DataFrame, is_query: Column, key: str = "vec_id", vector: str = "embedding", best: int = BEST) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query the ``best`` other rows by inner product."""
    own = rows.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"), is_query.alias("query")).where(usable(F.col("vector")))
    queries, candidates = own.agg(F.count_if("query"), F.count(F.lit(1))).first()
    blocks, groups = -(-queries // QUERY_BLOCK) or 1, max(LEAST_GROUPS, -(-candidates // CANDIDATE_GROUP))
    block = F.pmod(F.xxhash64("id"), F.lit(blocks))
    group = F.pmod(F.xxhash64("id"), F.lit(groups))

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    asked = own.where("query").select(F.lit(False).alias("candidate"), "id", "vector", block.alias("block"), every(groups).alias("group"))
    passing = own.select(F.lit(True).alias("candidate"), "id", "vector", group.alias("group"), every(blocks).alias("block"))
    met = asked.unionByName(passing).select(F.xxhash64("block", "group", F.size("vector")).alias("cell"), "candidate", "id", "vector")
    met = met.repartition("cell").sortWithinPartitions("cell", "candidate")
    found = met.mapInArrow(_searched(best), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= best).select("query_id", "rank", "vec_id", "score")
