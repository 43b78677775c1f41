"""Operators on vectors against brute force, over made-up rows."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from patternlab.llm import curve_clusters, hard_negatives, near_vectors, nearest

SCHEMA = "vec_id long, embedding array<float>, label int, cell string"


@pytest.fixture(scope="module")
def rows():
    random = np.random.default_rng(3)
    centres = random.standard_normal((6, 32))
    vectors = [centres[k % 6] + 0.12 * (k % 5) * random.standard_normal(32) for k in range(240)]
    out = [(k, [float(np.float32(x)) for x in v], k % 2, "x") for k, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 32, [None] * 32, [float("nan")] * 32, out[0][1]]
    return out + [(500 + k, v, 0, "x") for k, v in enumerate(odd)] + [(600, out[0][1], None, "x")]


@pytest.mark.parametrize("block", [20, 1000])
def test_near_vectors(spark, rows, monkeypatch, block):
    monkeypatch.setattr(near_vectors, "BLOCK", block)
    good = [r for r in rows if r[0] < 240 or r[0] == 505]
    units = np.array([r[1] for r in good])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    label = np.array([r[2] for r in good])
    linked = (units @ units.T >= 0.93) & (label[:, None] == label)
    want = {r[0]: int(n) - 1 for r, n in zip(good, linked.sum(axis=1))}
    found = {r.vec_id: r for r in near_vectors.near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {k: r.n_links for k, r in found.items()} == {r[0]: want.get(r[0], 0) for r in rows}
    assert found[505].component_id == 0 and found[600].kept and found[500].kept


def test_nearest(spark, rows):
    found = nearest.nearest(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 50 == 0).collect()
    good = [r for r in rows if r[1] and all(x is not None and np.isfinite(x) for x in r[1])]
    whole = {r[0]: np.floor(np.array(r[1]) * 1024).astype(int) for r in good}
    want = []
    for q in (k for k in whole if k % 50 == 0):
        best = sorted((-int(whole[q] @ v), k) for k, v in whole.items() if k != q)[:10]
        want += [(q, rank, k, -s) for rank, (s, k) in enumerate(best, 1)]
    assert sorted(map(tuple, found)) == sorted(want)
    assert nearest.nearest(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


def whole(vector, scale):
    return np.floor(np.array(vector, np.float64) * scale).astype(np.int64)


@pytest.mark.parametrize(("axes", "bits"), [(2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_neighbours(axes, bits):
    places = np.indices((1 << bits,) * axes).reshape(axes, -1).T
    position = curve_clusters.hilbert_position(places, bits)
    assert sorted(position) == list(range(len(places)))
    assert (np.abs(np.diff(places[np.argsort(position)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("block", [7, 512])
def test_clusters_equal_plain_kmeans(spark, rows, monkeypatch, block):
    monkeypatch.setattr(curve_clusters, "BLOCK", block)
    vectors = {r[0]: whole(r[1], 1024) for r in rows if r[1] and len(r[1]) == 32 and all(x is not None and np.isfinite(x) for x in r[1])}
    first = sorted(vectors, key=lambda k: hashlib.sha256(f"3:{k}".encode()).hexdigest())[:5]
    centroids = [vectors[k] for k in first]

    def assigned():
        return {k: min((int(((v - c) ** 2).sum()), n) for n, c in enumerate(centroids)) for k, v in vectors.items()}

    for _ in range(4):
        by = assigned()
        for n in range(len(centroids)):
            own = [vectors[k] for k, (_, c) in by.items() if c == n]
            if own:
                centroids[n] = np.sum(own, axis=0) // len(own)
    found = curve_clusters.cluster_vectors(spark.createDataFrame(rows, SCHEMA), length=32, k=5, rounds=4)
    assert found.centroids == [c.tolist() for c in centroids]
    assert {r.vec_id: (r.distance, r.cluster) for r in found.assigned.collect()} == assigned()


def test_clusters_of_few_vectors(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA)
    assert curve_clusters.cluster_vectors(table.limit(0)).assigned.count() == 0
    few = curve_clusters.cluster_vectors(table.where("vec_id < 3"), length=32)
    assert len(few.centroids) == 3 and few.assigned.agg(F.sum("distance")).first()[0] == 0


def test_boxes_leave_only_centroids_that_can_be_nearest():
    centroids = np.array([[0, 0], [10, 0], [100, 100]])
    assert curve_clusters.candidates(centroids, np.array([-1, -1]), np.array([1, 1])).tolist() == [0]
    assert curve_clusters.candidates(centroids, np.array([4, 0]), np.array([6, 0])).tolist() == [0, 1]


@pytest.mark.parametrize("leaf", [2, 32])
def test_hard_negatives_equal_brute_force(spark, rows, monkeypatch, leaf):
    monkeypatch.setattr(hard_negatives, "LEAF", leaf)
    rows = [(k, v, label if k % 7 else 1 - label if label is not None else None, c) for k, v, label, c in rows]
    good = {r[0]: (whole(r[1], 256), r[2]) for r in rows if r[1] and r[2] is not None and all(x is not None and np.isfinite(x) for x in r[1])}
    want = []
    for a in (k for k in good if k % 10 == 0):
        vector, label = good[a]
        scored = sorted((-int(v @ vector), k, other == label) for k, (v, other) in good.items() if k != a)
        for p, positive, _ in [s for s in scored if s[2]][:5]:
            inside = [(-n, k) for n, k, same in scored if not same and 30 * -p <= 100 * -n <= 90 * -p][:10]
            want += [(a, positive, rank, k, -p, n) for rank, (n, k) in enumerate(inside, 1)]
    found = hard_negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
    assert want and sorted(map(tuple, found.collect())) == sorted(want)
    assert hard_negatives.hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


def test_cover_tree_bounds_hold():
    random = np.random.default_rng(8)
    vectors = np.floor(random.standard_normal((3000, 8)) * 40 + 300 * random.standard_normal((9, 8))[random.integers(0, 9, 3000)])
    tree = hard_negatives.CoverTree(vectors, np.zeros(3000, np.int64))
    query = np.floor(random.standard_normal(8) * 256)
    low, high = tree.bounds(query)
    scores = vectors[tree.rows] @ query
    assert len(tree.start) > 50 and sorted(tree.rows) == list(range(3000))
    assert all(low[n] <= scores[a:b].min() and scores[a:b].max() <= high[n] for n, (a, b) in enumerate(zip(tree.start, tree.stop)))
