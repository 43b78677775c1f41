"""Plan shape and cross-query properties."""

import pytest
from pyspark.sql import functions as F

from patternlab.plans import baskets as bp
from patternlab.plans import clustering as cp
from patternlab.plans import ratings as rp
from patternlab.plans import treatments as tp


def _physical(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [tp.park_counts_by_year, tp.top_parks_by_year, tp.new_parks_by_year, rp.train_test_split,
     rp.interactions_all, rp.bias_baseline_rmse, rp.load_rating_lines, bp.state_support,
     cp.state_pair_distance, cp.state_profiles],
)
def test_no_python_evaluation_in_plans(spark, sf, job):
    plan = _physical(job(spark, sf))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_filters_and_columns_reach_the_scan(spark, sf):
    df = tp.distinct_parks(spark, sf, year=2016)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(yr), EqualTo(yr,2016)" in plan
    assert "ReadSchema: struct<yr:int,park_name:string>" in plan


def test_park_counts_sum_to_park_count(spark, sf):
    per_park = tp.park_counts_by_year(spark, sf).groupBy("yr").agg(F.sum("records").alias("s"))
    per_year = tp.park_count(spark, sf)
    joined = per_year.join(per_park, "yr", "left").select("records_with_park", F.coalesce("s", F.lit(0)).alias("s"))
    assert joined.where("records_with_park <> s").count() == 0


def test_record_counts_sum_to_table_size(spark, sf):
    total = tp.record_count(spark, sf).agg(F.sum("records")).collect()[0][0]
    assert total == spark.read.parquet(f"{sf}/tree_treatments.parquet").count()


def test_split_is_disjoint_and_complete(spark, sf):
    split = rp.train_test_split(spark, sf)
    current = rp.current_ratings(spark, sf)
    assert split.count() == current.count() == split.select("user_id", "movie_id").distinct().count()
    share = split.agg(F.avg(F.col("is_train").cast("double"))).collect()[0][0]
    assert 0.77 < share < 0.83


def test_new_and_common_parks_partition_each_year(spark, sf):
    common = tp.common_parks_by_year(spark, sf)
    new = tp.new_parks_by_year(spark, sf)
    assert common.join(new, ["yr", "park_name"]).count() == 0
    first = spark.read.parquet(f"{sf}/tree_treatments.parquet").agg(F.min("yr")).collect()[0][0]
    distinct = (spark.read.parquet(f"{sf}/tree_treatments.parquet")
                .where("park_name IS NOT NULL AND park_name <> ''").where(F.col("yr") > first)
                .select("yr", "park_name").distinct())
    both = common.unionByName(new)
    assert both.exceptAll(distinct).count() == 0 and distinct.exceptAll(both).count() == 0


def test_pair_distance_zero_only_for_equal_sets(spark, sf):
    prof = {r.entity: set(r.plants) for r in cp.allowed_state_profiles(spark, sf).collect()}
    for r in cp.state_pair_distance(spark, sf).collect():
        a, b = prof[r.entity_a], prof[r.entity_b]
        assert r.distance == len(a ^ b) and r.shared == len(a & b)


def test_nearest_states_follow_pair_distances(spark, sf):
    pairs = cp.state_pair_distance(spark, sf).collect()
    dist = {}
    for r in pairs:
        dist.setdefault(r.entity_a, []).append((r.distance, r.entity_b))
        dist.setdefault(r.entity_b, []).append((r.distance, r.entity_a))
    got = {}
    for r in cp.state_nearest_states(spark, sf).collect():
        got.setdefault(r.entity, []).append((r.rank, r.neighbour, r.distance))
    for e, others in dist.items():
        want = [(i + 1, b, d) for i, (d, b) in enumerate(sorted(others)[:3])]
        assert sorted(got[e]) == want
