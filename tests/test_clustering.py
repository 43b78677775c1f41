import os
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from patternlab import workspace
from patternlab.operators import clustering as cl
from patternlab.operators import row_kmeans
from patternlab.plans import clustering as cp
from tests.oracle import assert_same_rows, rows_of


@pytest.mark.parametrize(
    "job, sql",
    [
        (cp.state_profiles, cp.STATE_PROFILES_SQL),
        (cp.allowed_state_profiles, cp.ALLOWED_STATE_PROFILES_SQL),
        (cp.plant_vocabulary, cp.PLANT_VOCABULARY_SQL),
        (cp.state_binary_vectors, cp.STATE_BINARY_VECTORS_SQL),
        (cp.state_pair_distance, cp.STATE_PAIR_DISTANCE_SQL),
        (cp.state_nearest_states, cp.STATE_NEAREST_STATES_SQL),
        (cp.state_seed_centroids, cp.STATE_SEED_CENTROIDS_SQL),
        (cp.state_first_assignment, cp.STATE_FIRST_ASSIGNMENT_SQL),
        (cp.state_centroid_update, cp.STATE_CENTROID_UPDATE_SQL),
    ],
)
def test_matches_sql(spark, sf, job, sql):
    assert_same_rows(job(spark, sf), sf, sql)


def test_odd_tables_match_sql(spark, data_root):
    odd = f"{data_root}/odd"
    for job, sql in [(cp.state_profiles, cp.STATE_PROFILES_SQL), (cp.state_pair_distance, cp.STATE_PAIR_DISTANCE_SQL),
                     (cp.plant_vocabulary, cp.PLANT_VOCABULARY_SQL)]:
        assert_same_rows(job(spark, odd), odd, sql)


def _hand_incidence(spark):
    # Made-up incidence: a = {p, q, r}, b = {p, q}, c = {p, r}, d = {s}
    rows = [("a", "p"), ("a", "q"), ("a", "r"), ("b", "p"), ("b", "q"), ("c", "p"), ("c", "r"), ("d", "s")]
    return spark.createDataFrame(rows, "entity string, feature string")


def test_hand_worked_distances(spark):
    d = {(r.entity_a, r.entity_b): r.distance for r in cl.pair_distances(_hand_incidence(spark)).collect()}
    assert d == {("a", "b"): 1, ("a", "c"): 1, ("a", "d"): 4, ("b", "c"): 2, ("b", "d"): 3, ("c", "d"): 3}


def test_hand_worked_kmeans_ties_go_to_lowest_cluster(spark):
    inc = _hand_incidence(spark)
    ents = inc.groupBy("entity").agg(F.count(F.lit(1)).alias("n"))
    seeds = spark.createDataFrame([(0, "b"), (1, "c")], "cluster int, entity string")
    run_dir = workspace.fresh_dir(spark, "test_kmeans")
    res = cl.kmeans(ents, inc, seeds, run_dir, max_iter=10)
    got = {r.entity: (r.cluster, Fraction(r.distance).limit_denominator(100)) for r in res.assignment.collect()}
    assert got == {"a": (0, Fraction(7, 9)), "b": (0, Fraction(4, 9)), "c": (1, Fraction(0)), "d": (0, Fraction(13, 9))}
    assert res.converged and res.rounds == 1


def brute_kmeans(sets, seeds, max_iter):
    """Plain Lloyd's algorithm with exact fractions, for comparison."""
    feats = sorted({f for s in sets.values() for f in s})
    vec = {e: [1 if f in s else 0 for f in feats] for e, s in sets.items()}
    cents = {i: [Fraction(x) for x in vec[e]] for i, e in enumerate(seeds)}

    def nearest(e):
        best = None
        for c in sorted(cents):
            d = sum((vec[e][j] - cents[c][j]) ** 2 for j in range(len(feats)))
            if best is None or d < best[1]:
                best = (c, d)
        return best

    assign = {e: nearest(e) for e in sets}
    rounds, converged = 0, False
    while rounds < max_iter:
        rounds += 1
        members = {}
        for e, (c, _) in assign.items():
            members.setdefault(c, []).append(e)
        cents = {c: [Fraction(sum(vec[e][j] for e in ms), len(ms)) for j in range(len(feats))] for c, ms in members.items()}
        new = {e: nearest(e) for e in sets}
        changed = sum(1 for e in sets if new[e][0] != assign[e][0])
        assign = new
        if changed == 0:
            converged = True
            break
    return assign, rounds, converged


def test_state_kmeans_matches_brute_force(spark, sf):
    prof = {r.entity: set(r.plants) for r in cp.allowed_state_profiles(spark, sf).collect()}
    seeds = [r.entity for r in cp.state_seed_centroids(spark, sf, k=4, seed=5).orderBy("cluster").collect()]
    want, rounds, converged = brute_kmeans(prof, seeds, 100)
    res = cp.run_state_kmeans(spark, sf, k=4, seed=5)
    got = {r.entity: (r.cluster, r.distance) for r in res.assignment.collect()}
    assert {e: c for e, (c, _) in got.items()} == {e: c for e, (c, _) in want.items()}
    for e, (_, d) in want.items():
        assert abs(got[e][1] - float(d)) < 1e-9
    assert res.converged == converged and res.rounds == rounds
    costs = [r.cost for r in res.trace.orderBy("round").collect()]
    assert all(b <= a + 1e-9 for a, b in zip(costs, costs[1:]))


def test_kmeans_resumes_from_saved_rounds(spark, sf):
    inc = cp.allowed_incidence(spark, sf)
    ents = inc.groupBy("entity").agg(F.count(F.lit(1)).alias("n"))
    seeds = cl.seed_entities(ents, 3, 9)
    run_dir = workspace.fresh_dir(spark, "test_resume")
    stopped = cl.kmeans(ents, inc, seeds, run_dir, max_iter=1)
    resumed = cl.kmeans(ents, inc, seeds, run_dir, max_iter=50)
    assert resumed.round_paths[:2] == stopped.round_paths
    assert sorted(rows_of(resumed.assignment)) == sorted(rows_of(cp.state_kmeans(spark, sf, k=3, seed=9)))


def test_kmeans_notices_a_changed_table(spark, sf_small, scratch_dir):
    folder = os.path.join(scratch_dir, "tables")
    spark.read.parquet(f"{sf_small}/territories.parquet").write.parquet(f"{folder}/territories.parquet")
    lines = spark.read.parquet(f"{sf_small}/plant_lines.parquet")
    lines.where("line_no % 2 = 0").write.parquet(f"{folder}/plant_lines.parquet")
    before = sorted(rows_of(cp.state_kmeans(spark, folder, k=3)))
    assert sorted(rows_of(cp.state_kmeans(spark, folder, k=3))) == before
    lines.where("line_no % 2 = 1").write.mode("append").parquet(f"{folder}/plant_lines.parquet")
    assert sorted(rows_of(cp.state_kmeans(spark, folder, k=3))) == sorted(rows_of(cp.state_kmeans(spark, sf_small, k=3))) != before


def test_sweep_sizes_cover_all_entities(spark, sf):
    n = cp.allowed_state_profiles(spark, sf).count()
    sweep = cp.state_kmeans_sweep(spark, sf, settings=[(2, 7070), (5, 1)])
    for (k, seed), total in {(r.k, r.seed): r.total for r in sweep.groupBy("k", "seed").agg(F.sum("size").alias("total")).collect()}.items():
        assert total == n


def test_plant_kmeans_assigns_every_line(spark, sf_small):
    res = cp.plant_kmeans(spark, sf_small, k=4, max_iter=5)
    lines = spark.read.parquet(f"{sf_small}/plant_lines.parquet").count()
    assert res.count() == lines and res.select("basket_id").distinct().count() == lines
    assert res.where("distance < 0").count() == 0


def test_plant_kmeans_matches_brute_force(spark, sf_small):
    codes = {r.code for r in cp.territories(spark, sf_small).collect()}
    sets = {r.entity: codes.intersection(r.feats) for r in cp.plant_rows(spark, sf_small).collect()}
    seeds = cl.seed_entities(cp.plant_rows(spark, sf_small), 4, 5).orderBy("cluster").collect()
    want, rounds, converged = brute_kmeans(sets, [r.entity for r in seeds], 3)
    res = cp.run_plant_kmeans(spark, sf_small, k=4, seed=5, max_iter=3)
    assert {r.entity: r.cluster for r in res.assignment.collect()} == {e: c for e, (c, _) in want.items()}
    assert (res.rounds, res.converged) == (rounds, converged)


def test_plant_kmeans_resumes_from_saved_rounds(spark, sf_small):
    rows, codes = cp.plant_rows(spark, sf_small), sorted(r.code for r in cp.territories(spark, sf_small).collect())
    seeds, run_dir = cl.seed_entities(rows, 3, 9), workspace.fresh_dir(spark, "t_resume_rows")
    stopped = row_kmeans.kmeans(rows, codes, seeds, run_dir, max_iter=1)
    resumed = row_kmeans.kmeans(rows, codes, seeds, run_dir, max_iter=3)
    assert resumed.round_paths[:2] == stopped.round_paths
    whole = row_kmeans.kmeans(rows, codes, seeds, workspace.fresh_dir(spark, "t_whole_rows"), max_iter=3)
    assert sorted(rows_of(resumed.assignment)) == sorted(rows_of(whole.assignment))


def test_has_feature_is_null_for_unknown_entities(spark):
    asked = spark.createDataFrame([("d", "s"), ("d", "p"), ("x", "p")], "entity string, feature string")
    assert sorted(rows_of(cl.has_feature(asked, _hand_incidence(spark)).select("entity", "feature", "has"))) == [
        ("d", "p", False), ("d", "s", True), ("x", "p", None)]


def test_row_kmeans_matches_join_kmeans(spark, sf_small):
    codes = sorted(r.code for r in cp.territories(spark, sf_small).collect())
    feats = cp.plant_rows(spark, sf_small)
    inc = feats.select("entity", F.explode(F.array_distinct("feats")).alias("feature")).where(F.col("feature").isin(codes))
    ents = feats.select("entity").join(inc.groupBy("entity").agg(F.count(F.lit(1)).alias("n")), "entity", "left").fillna(0)
    seeds = cl.seed_entities(ents, 5, 11)
    joined = cl.kmeans(ents, inc, seeds, workspace.fresh_dir(spark, "t_join"), max_iter=6)
    rows = row_kmeans.kmeans(feats, codes, seeds, workspace.fresh_dir(spark, "t_rows"), max_iter=6)
    a = {r.entity: (r.cluster, round(r.distance, 9)) for r in joined.assignment.collect()}
    b = {r.entity: (r.cluster, round(r.distance, 9)) for r in rows.assignment.collect()}
    assert a == b
    assert (joined.rounds, joined.converged) == (rows.rounds, rows.converged)
    ta = [(r.round, round(r.cost, 6), r.changed, r.clusters) for r in joined.trace.orderBy("round").collect()]
    tb = [(r.round, round(r.cost, 6), r.changed, r.clusters) for r in rows.trace.orderBy("round").collect()]
    assert ta == tb


def test_plant_kmeans_converges_or_stops_at_max_iter(spark, sf_small):
    res = cp.run_plant_kmeans(spark, sf_small, k=3, max_iter=2)
    assert res.rounds <= 2
    costs = [r.cost for r in res.trace.orderBy("round").collect()]
    assert all(b <= a + 1e-6 for a, b in zip(costs, costs[1:]))


def test_kmeans_on_empty_input(spark):
    inc = spark.createDataFrame([], "entity string, feature string")
    ents = spark.createDataFrame([], "entity string, n bigint")
    seeds = cl.seed_entities(ents, 3, 1)
    res = cl.kmeans(ents, inc, seeds, workspace.fresh_dir(spark, "t_empty"))
    assert res.assignment.count() == 0 and res.rounds == 0
    feats = spark.createDataFrame([], "entity string, feats array<string>")
    res = row_kmeans.kmeans(feats, ["p"], cl.seed_entities(feats, 3, 1), workspace.fresh_dir(spark, "t_empty_rows"))
    assert res.assignment.count() == 0


def test_identical_seeds_share_a_cluster_and_k_above_entities(spark):
    # Made-up incidence where b and c have the same set.
    rows = [("a", "p"), ("b", "q"), ("c", "q")]
    inc = spark.createDataFrame(rows, "entity string, feature string")
    ents = inc.groupBy("entity").agg(F.count(F.lit(1)).alias("n"))
    seeds = spark.createDataFrame([(0, "b"), (1, "c"), (2, "a")], "cluster int, entity string")
    run_dir = workspace.fresh_dir(spark, "t_same")
    res = cl.kmeans(ents, inc, seeds, run_dir, max_iter=5)
    got = {r.entity: r.cluster for r in res.assignment.collect()}
    assert got == {"a": 2, "b": 0, "c": 0}
    members = spark.read.parquet(workspace.committed_attempt(spark, f"{run_dir}/members"))
    assert sorted(rows_of(members)) == [(0, 2, ("b", "c")), (2, 1, ("a",))]
    assert cl.seed_entities(ents, 10, 1).count() == 3


def test_mean_baseline_on_empty_test_set(spark):
    from patternlab.operators import ratings as rt

    split = spark.createDataFrame([(1, 1, 3.0, True)], "user_id long, movie_id long, rating double, is_train boolean")
    r = rt.mean_baseline_rmse(split).collect()[0]
    assert r.rmse is None and r.scored == 0
