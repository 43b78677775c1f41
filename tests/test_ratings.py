import hashlib
import math

import pytest
from pyspark.sql import functions as F
from patternlab.operators import ratings as rt
from patternlab.operators import sketches
from patternlab.plans import ratings as rp
from tests.oracle import assert_same_rows, rows_of


@pytest.mark.parametrize(
    "job, sql, ordered",
    [
        (rp.train_test_split, rp.TRAIN_TEST_SPLIT_SQL, False),
        (rp.global_mean, rp.GLOBAL_MEAN_SQL, False),
        (rp.user_means, rp.USER_MEANS_SQL, False),
        (rp.item_means, rp.ITEM_MEANS_SQL, False),
        (rp.mean_interactions, rp.MEAN_INTERACTIONS_SQL, True),
        (rp.interactions_all, rp.INTERACTIONS_ALL_SQL, False),
        (rp.biases, rp.BIASES_SQL, False),
        (rp.mean_baseline_rmse, rp.MEAN_BASELINE_RMSE_SQL, False),
        (rp.bias_baseline_rmse, rp.BIAS_BASELINE_RMSE_SQL, False),
        (rp.cold_start_counts, rp.COLD_START_COUNTS_SQL, False),
        (rp.load_rating_lines, rp.LOAD_RATING_LINES_SQL, False),
    ],
)
def test_matches_sql(spark, sf, job, sql, ordered):
    assert_same_rows(job(spark, sf), sf, sql, ordered=ordered)


def test_odd_tables_match_sql(spark, data_root):
    odd = f"{data_root}/odd"
    for job, sql in [(rp.train_test_split, rp.TRAIN_TEST_SPLIT_SQL),
                     (rp.load_rating_lines, rp.LOAD_RATING_LINES_SQL),
                     (rp.bias_baseline_rmse, rp.BIAS_BASELINE_RMSE_SQL)]:
        assert_same_rows(job(spark, odd), odd, sql)


HAND = [  # made-up ratings: (user, movie, rating, is_train)
    (1, 10, 5.0, True), (1, 20, 3.0, True), (2, 10, 2.0, True), (2, 20, 2.0, True),
    (3, 30, 3.0, True), (3, 10, 4.0, False), (4, 20, 5.0, False),
]


def _hand_split(spark):
    return spark.createDataFrame(HAND, "user_id long, movie_id long, rating double, is_train boolean")


def test_hand_worked_means(spark):
    split = _hand_split(spark)
    train = rt.training(split)
    assert rows_of(rt.mean_rating(train)) == [(3.0, 5)]
    inter = {(r.user_id, r.movie_id): (r.user_mean, r.item_mean, r.interaction) for r in rt.interactions(train).collect()}
    assert inter[(1, 10)] == (4.0, 3.5, 0.5)
    assert inter[(1, 20)] == (4.0, 2.5, -0.5)
    assert inter[(3, 30)] == (3.0, 3.0, 0.0)
    r = rt.mean_baseline_rmse(split).collect()[0]
    assert r.scored == 2 and math.isclose(r.rmse, math.sqrt(2.5))
    cold = rt.cold_start_counts(split).collect()[0]
    assert (cold.test_rows, cold.cold_user, cold.cold_movie, cold.scored) == (2, 1, 0, 1)


def test_latest_rating_wins_and_merge_is_idempotent(spark):
    base = spark.createDataFrame([(1, 1, 3.0, 10), (1, 1, 3.0, 10), (1, 2, 4.0, 5)], "user_id long, movie_id long, rating double, ts long")
    upd = spark.createDataFrame([(1, 1, 2.0, 11), (1, 2, 1.0, 5), (9, 9, 5.0, 1)], "user_id long, movie_id long, rating double, ts long")
    once = rt.upsert_latest(base, upd)
    twice = rt.upsert_latest(once, upd)
    want = [(1, 1, 2.0, 11), (1, 2, 4.0, 5), (9, 9, 5.0, 1)]
    assert sorted(rows_of(once)) == want
    assert sorted(rows_of(twice)) == want


def test_split_ignores_partitioning(spark, sf):
    cur = rp.current_ratings(spark, sf)
    a = rt.with_split(cur.repartition(3)).where("is_train").select("user_id", "movie_id")
    b = rt.with_split(cur.repartition(11)).where("is_train").select("user_id", "movie_id")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_bias_weighted_mean_is_zero(spark, sf):
    b = rp.biases(spark, sf)
    assert abs(b.agg(F.avg("user_bias")).collect()[0][0]) < 1e-9


def test_rmse_matches_evaluator(spark):
    from pyspark.ml.evaluation import RegressionEvaluator

    df = spark.createDataFrame([(1.0, 1.5), (2.0, 1.0), (4.0, 4.25)], "rating double, prediction double")
    ev = RegressionEvaluator(metricName="rmse", labelCol="rating", predictionCol="prediction").evaluate(df)
    assert math.isclose(rt.rmse(df).collect()[0].rmse, ev)


def test_rating_line_validation(spark):
    from patternlab.sources.rating_lines import split_rating_lines

    # Made-up feed lines covering each validity rule.
    lines = [
        "1::2::4::100", " 1 :: 2 :: 4.5 :: 100 ", "1::2::3::100\r", "+1::-2::0.5::-7", "1::2::.5::1",
        "", "1::2::NaN::1", "1,2,3,4", "1::2::3", "1::2::3::4::web", "u1::2::3::4", "1::2::5.5::4",
        "1::2::0.4::4", "1::::3::4", "99999999999999999999::2::3::4", "1::2::1e0::4", "1::2::inf::4", None,
    ]
    feed = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "batch_id long, line string")
    good, bad = split_rating_lines(feed)
    assert sorted(r.batch_id for r in good.collect()) == [0, 1, 2, 3, 4]
    assert good.count() + bad.count() == len(lines)
    assert rows_of(good.where("batch_id = 3").select("user_id", "movie_id", "rating", "ts")) == [(1, -2, 0.5, -7)]


def test_approx_distinct_users_within_five_percent(spark, sf):
    est = {r.movie_id: r.users_est for r in rp.approx_movie_distinct_users(spark, sf).collect()}
    exact = {r.movie_id: r.n for r in spark.read.parquet(f"{sf}/movie_ratings.parquet")
             .groupBy("movie_id").agg(F.countDistinct("user_id").alias("n")).collect()}
    assert set(est) == set(exact)
    for m, n in exact.items():
        assert abs(est[m] - n) <= 0.05 * n


def test_distinct_users_of_small_movies_are_exact(spark):
    # Made-up ratings: 5,000 movies with 2 to 19 raters, each rating twice.
    raters = F.explode(F.sequence(F.lit(1), (F.col("id") % 18 + 2).cast("int")))
    rows = spark.range(5000).select(F.col("id").alias("movie"), raters.alias("rater"))
    rows = rows.select("movie", (F.col("movie") * 31 + F.col("rater")).alias("user"))
    est = sketches.approx_distinct_per_key(rows.union(rows), "movie", "user", "n")
    assert est.where("n <> movie % 18 + 2").count() == 0 and est.count() == 5000


def test_joins_to_movies_split_a_popular_movie(spark):
    # Made-up ratings, all of one movie.
    rows = spark.range(4000).select(F.col("id").alias("user_id"), F.lit(1).cast("long").alias("movie_id"))
    movies = spark.createDataFrame([(1, 2.5)], "movie_id long, item_mean double")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = rt.join_movies(rows, movies, "left")
        tasks = joined.groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len(tasks) > 2 and sum(r["count"] for r in tasks) == 4000
    assert joined.where("item_mean = 2.5").count() == 4000


def test_approx_median_rank_within_one_percent(spark, sf):
    cur = rp.current_ratings(spark, sf)
    est = {r.movie_id: (r.n, r.median_est) for r in rp.approx_movie_rating_median(spark, sf).collect()}
    by_movie = {}
    for r in cur.select("movie_id", "rating").collect():
        by_movie.setdefault(r.movie_id, []).append(r.rating)
    assert set(est) == set(by_movie)
    for m, values in by_movie.items():
        n, v = est[m]
        assert n == len(values) and v in values
        below = sum(1 for x in values if x < v)
        upto = sum(1 for x in values if x <= v)
        assert below <= 0.51 * n and upto >= 0.49 * n


def test_random_split_option_keeps_every_row(spark, sf):
    cur = rp.current_ratings(spark, sf)
    split = rt.random_split(cur, seed=123)
    assert split.count() == cur.count()
    share = split.agg(F.avg(F.col("is_train").cast("double"))).collect()[0][0]
    assert 0.77 < share < 0.83
