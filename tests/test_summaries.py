"""Nearest treated trees, and summaries of species, users, plant clusters and suggestions."""

import hashlib
import math
from collections import Counter

import numpy as np
import pytest

from patternlab.operators import baskets as bk
from patternlab.operators import nearest_places as near
from patternlab.operators.nearest_places import RADIUS_M, nearest_places
from patternlab.plans import baskets as bp
from patternlab.plans import clustering as cp
from patternlab.plans import ratings as rp
from patternlab.plans import treatments as tp
from tests.oracle import assert_same_rows, rows_of

PLACES = "id long, latitude double, longitude double"


def metres(one, others):
    """Haversine distances from one (latitude, longitude) to many."""
    (a, b), (c, d) = np.radians(one), np.radians(np.array(others)).T
    h = np.sin((c - a) / 2) ** 2 + np.cos(a) * np.cos(c) * np.sin((d - b) / 2) ** 2
    return 2 * RADIUS_M * np.arcsin(np.sqrt(np.minimum(h, 1)))


def assert_nearest(found, asked, places):
    by_id = {p[0]: k for k, p in enumerate(places)}
    where = {a[0]: a[1:] for a in asked}
    assert sorted(r[0] for r in found) == sorted(where)
    for key, nearest, distance in found:
        all_metres = metres(where[key], [p[1:] for p in places])
        assert distance == pytest.approx(all_metres.min(), abs=1e-3)
        assert all_metres[by_id[nearest]] == pytest.approx(distance, abs=1e-3)


def test_nearest_places_equal_brute_force(spark):
    random = np.random.default_rng(3)
    city = [(k, 45.5 + y, -73.6 + x) for k, (y, x) in enumerate(random.normal(0, 0.05, (400, 2)).tolist())]
    far = [(900, 0.0, 180.0), (901, 89.9, 10.0), (902, 45.5, 106.4), (903, -45.5, 106.4)]
    asked = [(1000 + k, a, b) for k, a, b in city[:150]] + [(2000 + k, 45.5 + k / 50, -73.6) for k in range(-40, 40)]
    asked += [(3000, 0.0, -179.9), (3001, 90.0, -170.0), (3002, -45.5, 106.4), (3003, 10.0, 10.0)]
    places = city[100:] + far
    found = nearest_places(spark.createDataFrame([*asked, (1, None, 3.0)], PLACES), spark.createDataFrame([*places, (5, 1.0, None)], PLACES), "id")
    rows = [r for r in rows_of(found) if r[0] != 1]
    assert_nearest(rows, asked, places)


def test_nearest_of_no_places(spark):
    asked = spark.createDataFrame([(1, 2.0, 3.0)], PLACES)
    assert rows_of(nearest_places(asked, asked.limit(0), "id")) == [(1, None, None)]


def test_search_starts_near_the_asked_place(spark):
    """A place with neighbours doesn't pass the cubes that hold a whole city."""
    row = [(k, 45.5 + k / 1e5, -73.6) for k in range(100)]  # 1.1 m apart
    points = near._points(spark.createDataFrame(row, PLACES), "id", "latitude", "longitude")
    known = [r.known for r in near._bounded(points.where("id % 2 = 0"), points.where("id % 2 = 1")).collect()]
    assert len(known) == 50 and min(known) > 1 and np.median(known) < 64


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_coverage_gaps(spark, data_root, tables):
    trees = [r for r in rows_of(tp.tree_register(spark, f"{data_root}/{tables}")) if r[6] is not None]
    latest = max(r.yr for r in spark.read.parquet(f"{data_root}/{tables}/tree_treatments.parquet").select("yr").distinct().collect())
    split = [[(r[0], r[6], r[7]) for r in trees if (r[8] == latest) == treated] for treated in (False, True)]
    found = rows_of(tp.coverage_gaps(spark, f"{data_root}/{tables}"))
    assert_nearest([(r[0], *r[2:]) for r in found], *split)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [
    (tp.species_top_by_borough, tp.SPECIES_TOP_BY_BOROUGH_SQL),
    (rp.user_activity_buckets, rp.USER_ACTIVITY_BUCKETS_SQL),
])
def test_matches_sql(spark, data_root, tables, job, sql):
    assert_same_rows(job(spark, f"{data_root}/{tables}"), f"{data_root}/{tables}", sql)


def test_suggestions_find_hidden_territories(spark, sf_small):
    baskets = {r.basket_id: r["items"] for r in bp.mining_baskets(spark, sf_small).collect()}
    draw = lambda key, x: hashlib.md5(f"123:{key}:{x}".encode()).hexdigest()
    hidden = {k: min(items, key=lambda x: draw(k, x)) for k, items in baskets.items() if len(items) > 1}
    reduced = bk.hide_one(bp.mining_baskets(spark, sf_small), 123)
    assert {r.basket_id: r.hidden for r in reduced.collect() if r.hidden} == hidden
    sets = bk.frequent_itemsets(reduced, 0.1)
    held = {k: set(items) - {hidden.get(k)} for k, items in baskets.items()}
    best = {}
    for r in bk.rules(sets, 0.3).collect():
        for k in hidden:
            y = r.consequent[0]
            if set(r.antecedent) <= held[k] and y not in held[k]:
                best[k, y] = max(best.get((k, y), 0), r.confidence)
    found = rows_of(bp.suggestion_quality(spark, sf_small))
    for percent, judged, suggestions, hits, precision, recall in found:
        sure = [k for k, c in best.items() if c >= percent / 100]
        assert (judged, suggestions, hits) == (len(hidden), len(sure), sum(hidden[k] == y for k, y in sure))
        assert precision == (pytest.approx(hits / suggestions, abs=1e-6) if suggestions else None) and math.isclose(recall, hits / judged, abs_tol=1e-6)
    assert sorted(r[0] for r in found) == [30, 40, 50, 60, 70, 80, 90]


def test_cluster_summary_counts_every_line(spark, sf_small):
    codes = {r.code for r in spark.read.parquet(f"{sf_small}/territories.parquet").collect()}
    cluster = {r.basket_id: r.cluster for r in cp.plant_kmeans(spark, sf_small).collect()}
    held = {c: Counter() for c in cluster.values()}
    for r in spark.read.parquet(f"{sf_small}/plant_lines.parquet").collect():
        held[cluster[r.line_no]].update(set(r.line.split(",")[1:]) & codes)
    lines = Counter(cluster.values())
    for c, n, names, counts in rows_of(cp.plant_cluster_summary(spark, sf_small)):
        top = sorted(held[c].items(), key=lambda x: (-x[1], x[0]))[:10]
        assert n == lines.pop(c) and list(zip(names, counts)) == top
    assert not lines
