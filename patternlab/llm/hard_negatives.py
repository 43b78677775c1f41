"""Hard negatives: rows of another label that score almost as high as a positive.

Scores are inner products of whole numbers, floor(256 x). All candidates of a
group get one more component that brings them to the same length, so that the
inner product with a query follows from an angle alone. A cover tree over them
has a centre and a covering radius for each node; both bound the scores of all
vectors below it. For each window of scores, a search follows the nodes with the
greatest bound first, skips those wholly outside the window or of unfit label,
and takes the exact scores of the leaves it reaches, until no node can hold a
better one.

Candidates are dealt into groups by a hash of their id. Each group is in one
task, which builds its tree once while all anchors pass by. Positives are
searched first, then the negatives in the windows that they set. A first look
at one group in ``SAMPLE`` raises each window's lower end to the score of the
last negative found there, so that the other groups return few rows.

Vectors that are null, empty or hold null or non-finite components take no
part, neither do rows without a label. Only vectors of one length are compared.
Equal vectors compete like others; ties go to the smaller id. Anchors without a
positive, or with none whose window is filled, have no rows. Scores beyond 64
bits are cut to the largest or smallest number that fits.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patternlab import workspace
from patternlab.llm.near_vectors import usable
from patternlab.llm.nearest import whole_products

SCALE = 256
POSITIVES = 5
NEGATIVES = 10
WINDOW = (30, 90)  # per cent of the positive's score
GROUP = 1 << 16
LEAST_GROUPS = 16
SAMPLE = 16
LEAF = 32
_SHRINK = 0.7
_LONG = (1 << 63) - 1


class CoverTree:
    """Whole-number vectors in nested balls; nodes are numbered from the root, 0, downwards.

    ``rows[start[n]:stop[n]]`` are the vectors below node ``n``. All of them lie
    within its ``angle`` of its centre, seen from the origin of the longer vectors.
    """

    def __init__(self, vectors: np.ndarray, labels: np.ndarray):
        lengths = (vectors**2).sum(axis=1)
        self.size = max(1.0, float(np.sqrt(lengths.max())))
        self.units = np.column_stack((vectors, np.sqrt(np.maximum(self.size**2 - lengths, 0)))) / self.size
        self.rows = np.arange(len(vectors))
        self.children: list[range] = []
        centre, angle, self.start, self.stop = [], [], [], []
        waiting = [(0, len(vectors), 0)]
        for start, stop, first in waiting:  # grows while it is read, so children follow each other
            own = self.units[self.rows[start:stop]]
            away = np.sqrt(np.maximum(2 - 2 * own @ self.units[first], 0))
            centre.append(first)
            angle.append(2 * np.arcsin(min(1.0, away.max() / 2)))
            self.start.append(start)
            self.stop.append(stop)
            parts = self._split(start, stop, _SHRINK * away.max()) if stop - start > LEAF else []
            self.children.append(range(len(waiting), len(waiting) + len(parts)))
            waiting += parts
        self.centres, self.angles = self.units[centre], np.array(angle)
        held = [labels[self.rows[a:b]] for a, b in zip(self.start, self.stop)]
        self.labels = [(int(own.min()), int(own.max())) for own in held]

    def _split(self, start: int, stop: int, radius: float) -> list[tuple[int, int, int]]:
        """Deal a node's vectors to centres more than ``radius`` apart, or less if one covers all; nothing if that takes too many."""
        while radius > 1e-6:
            left, dealt = self.rows[start:stop], []
            while len(left):
                if len(dealt) > (stop - start) // LEAF:
                    return []
                near = self.units[left] @ self.units[left[0]] >= 1 - radius**2 / 2
                near[0] = True
                dealt.append(left[near])
                left = left[~near]
            if len(dealt) > 1:
                self.rows[start:stop] = np.concatenate(dealt)
                ends = start + np.cumsum([len(own) for own in dealt])
                return [(int(end) - len(own), int(end), int(own[0])) for own, end in zip(dealt, ends)]
            radius *= _SHRINK
        return []

    def bounds(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and the greatest score that a vector below each node can have."""
        length = float(np.linalg.norm(query))
        between = np.arccos(np.clip(self.centres[:, :-1] @ query / (length or 1.0), -1, 1))
        slack = 0.01 + 1e-6 * length * self.size
        low = np.cos(np.minimum(between + self.angles, np.pi))
        high = np.cos(np.maximum(between - self.angles, 0))
        return length * self.size * low - slack, length * self.size * high + slack


class Group:
    """A group's candidates and their tree, searched by one anchor after another."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.tree = CoverTree(vectors, labels)
        order = self.tree.rows
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]

    def best(self, anchor: int, label: int, query: np.ndarray, windows: list[tuple[int, int]], same: bool, n: int):
        """For each window the ``n`` best scores and their ids, of other rows with the same label or of another one."""
        tree = self.tree
        least, greatest = (b.tolist() for b in tree.bounds(query))
        known: dict[int, tuple[np.ndarray, np.ndarray]] = {}

        def leaf(node: int) -> tuple[np.ndarray, np.ndarray]:
            if node not in known:
                own = slice(tree.start[node], tree.stop[node])
                fit = (self.labels[own] == label) == same
                fit &= self.ids[own] != anchor
                known[node] = whole_products(self.vectors[own][fit], query), self.ids[own][fit]
            return known[node]

        def fits(node: int, low: int, high: int) -> bool:
            first, last = tree.labels[node]
            of_label = first <= label <= last if same else not first == label == last
            return of_label and greatest[node] >= low and least[node] <= high

        for low, high in windows:
            scores, ids = np.zeros(0, np.int64), np.zeros(0, np.int64)
            agenda = [(-greatest[0], 0)] if fits(0, low, high) else []
            while agenda:
                bound, node = heapq.heappop(agenda)
                if len(scores) == n and -bound < scores[-1]:
                    break
                if tree.children[node]:
                    for child in tree.children[node]:
                        if fits(child, low, high):
                            heapq.heappush(agenda, (-greatest[child], child))
                    continue
                more, theirs = leaf(node)
                inside = (more >= low) & (more <= high)
                scores, ids = np.concatenate((scores, more[inside])), np.concatenate((ids, theirs[inside]))
                order = np.lexsort((ids, ~scores))[:n]
                scores, ids = scores[order], ids[order]
            yield scores, ids


def _whole(vectors: pa.Array) -> np.ndarray:
    return np.floor(vectors.flatten().to_numpy().reshape(len(vectors), -1).astype(np.float64) * SCALE)


def _searched(same: bool, n: int):
    """``anchor_id, window, vec_id, score`` from rows ``cell, asked, id, label, vector, windows``, each cell's candidates first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, held, group = None, [], None
        for batch in batches:
            cells, asked = (batch.column(c).to_numpy(zero_copy_only=False) for c in (0, 1))
            cuts = np.flatnonzero((np.diff(cells) != 0) | (np.diff(asked.astype(int)) != 0)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(cells)]):
                if a == b:
                    continue
                own = batch.slice(a, b - a)
                ids, labels, vectors = own.column("id").to_numpy(), own.column("label").to_numpy(), _whole(own.column("vector"))
                if cells[a] != cell:
                    cell, held, group = cells[a], [], None
                if not asked[a]:
                    held.append((ids, labels, vectors))
                    continue
                if held:
                    group, held = Group(*map(np.concatenate, zip(*held))), []
                if group:
                    yield from _passing(group, ids, labels, vectors, own.column("windows").to_pylist(), same, n)

    return run


def _passing(group: Group, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, windows: list, same: bool, n: int) -> Iterator[pa.RecordBatch]:
    found = []
    for anchor, label, query, own in zip(ids.tolist(), labels.tolist(), vectors, windows):
        best = group.best(anchor, label, query, [(w["low"], w["high"]) for w in own], same, n)
        for w, (scores, others) in zip(own, best):
            found.append((np.full(len(others), anchor), np.full(len(others), w["window"]), others, scores))
    yield pa.record_batch(dict(zip(("anchor_id", "window", "vec_id", "score"), map(np.concatenate, zip(*found)))))


def _against(asked: DataFrame, candidates: DataFrame, groups: int, same: bool, n: int) -> DataFrame:
    """``anchor_id, window, rank, vec_id, score``: the ``n`` best candidates in each window of ``asked``."""
    group = F.pmod(F.xxhash64("id"), F.lit(groups))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long")))
    passing = asked.select(F.lit(True).alias("asked"), "id", "label", "vector", "windows", every.alias("group"))
    staying = candidates.select(F.lit(False).alias("asked"), "id", "label", "vector", group.alias("group"))
    met = staying.unionByName(passing, allowMissingColumns=True)
    met = met.select(F.xxhash64("group", F.size("vector")).alias("cell"), "asked", "id", "label", "vector", "windows")
    met = met.repartition("cell").sortWithinPartitions("cell", "asked")
    found = met.mapInArrow(_searched(same, n), "anchor_id long, window long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= n)


def _search(windows: DataFrame, anchors: DataFrame, candidates: DataFrame, groups: int, same: bool, n: int) -> DataFrame:
    """``_against`` for rows ``anchor_id, window, low, high``, after a first look at some of the candidates."""
    def asked(windows: DataFrame) -> DataFrame:
        by_anchor = windows.groupBy("anchor_id").agg(F.collect_set(F.struct("window", "low", "high")).alias("windows"))
        return anchors.join(by_anchor, F.col("id") == F.col("anchor_id")).drop("anchor_id")

    some = candidates.where(F.pmod(F.xxhash64("id", F.lit(1)), F.lit(SAMPLE)) == 0)
    seen = _against(asked(windows), some, -(-groups // SAMPLE), same, n).where(F.col("rank") == n)
    raised = windows.join(seen.select("anchor_id", "window", "score"), ["anchor_id", "window"], "left")
    return _against(asked(raised.withColumn("low", F.greatest("low", "score"))), candidates, groups, same, n)


def hard_negatives(
    rows: DataFrame, is_anchor: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label",
    positives: int = POSITIVES, negatives: int = NEGATIVES, window: tuple[int, int] = WINDOW,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    An anchor's positives are the ``positives`` other rows of its label that
    score highest with it. Each gets the ``negatives`` best rows of other labels
    whose score is between the two parts of its own that ``window`` gives in per cent.
    """
    own = rows.select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.col(vector).alias("vector"), is_anchor.alias("anchor"))
    own = own.where(usable(F.col("vector")) & F.col("label").isNotNull())
    groups = max(LEAST_GROUPS, -(-own.count() // GROUP))
    anchors = own.where("anchor").drop("anchor")

    everything = anchors.select(F.col("id").alias("anchor_id"), F.lit(0).cast("long").alias("window"), F.lit(-_LONG).alias("low"), F.lit(_LONG).alias("high"))
    best = _search(everything, anchors, own, groups, True, positives)
    best = workspace.write_table(best.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    # A window is named by the positive's score. Its ends are the outermost whole scores inside.
    score = F.col("positive_score").cast("decimal(20,0)")
    low, high = (f(score * part / 100).cast("long") for f, part in zip((F.ceil, F.floor), window))
    windows = best.select("anchor_id", F.col("positive_score").alias("window"), low.alias("low"), high.alias("high")).where("low <= high")
    found = _search(windows, anchors, own, groups, False, negatives).withColumnRenamed("window", "positive_score")
    return best.join(found, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
