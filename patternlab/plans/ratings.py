"""Jobs over movie ratings: split, mean models, factor models and scores.

All jobs start from the current ratings (latest per user and movie) and the
seeded hash split with seed 123 unless told otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patternlab import workspace
from patternlab.functions import report_text
from patternlab.operators import factorization as fz
from patternlab.operators import ratings as rt
from patternlab.operators import recommendations as rec
from patternlab.operators import sketches
from patternlab.sources.rating_lines import split_rating_lines, with_parsed_rating
from patternlab.sources.tables import read_table

SEED = 123
LIKED = 4.0


def current_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return rt.latest_ratings(read_table(spark, folder, "movie_ratings"))


def split(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    return rt.with_split(current_ratings(spark, folder), seed)


def _train(spark, folder, seed=SEED):
    return rt.training(split(spark, folder, seed))


def train_test_split(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    """Current ratings with ``is_train`` from the seeded hash, about 80/20."""
    return split(spark, folder, seed).select("user_id", "movie_id", "rating", "ts", "is_train")


def global_mean(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    """Mean training rating and the number of training rows."""
    return rt.mean_rating(_train(spark, folder, seed))


def user_means(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    """Mean training rating of each user."""
    return rt.user_means(_train(spark, folder, seed))


def item_means(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    """Mean training rating of each movie."""
    return rt.item_means(_train(spark, folder, seed))


def mean_interactions(spark: SparkSession, folder: str, seed: int = SEED, n: int = 17) -> DataFrame:
    """The first n training rows by user and movie with their means and interaction, also as report lines."""
    out = rt.interactions(_train(spark, folder, seed)).orderBy("user_id", "movie_id").limit(n)
    lines = report_text.report_lines(out, ["user_id", "movie_id"], bounded=True)
    report_text.write_lines(lines, workspace.fresh_dir(spark, "mean_interactions"))
    return out


def interactions_all(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    """Every training row with its means and interaction, written as the biased model's input table."""
    return workspace.write_table(rt.interactions(_train(spark, folder, seed)), "rating_interactions")


def biases(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    """Every training row with its user and movie bias against the training mean."""
    return rt.biases(_train(spark, folder, seed))


def mean_baseline_rmse(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    """RMSE of predicting the training mean for every test row."""
    return rt.mean_baseline_rmse(split(spark, folder, seed))


def bias_baseline_rmse(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    """RMSE of user mean + movie mean - global mean on the test set."""
    return rt.bias_baseline_rmse(split(spark, folder, seed))


def cold_start_counts(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    """Test rows that a factor model cannot score, by cause."""
    return rt.cold_start_counts(split(spark, folder, seed))


def _stored_split(spark, folder, seed):
    # Fitting reads the split several times (id tables, rating blocks); a table of columns takes far less room than a checkpoint.
    return workspace.write_table(split(spark, folder, seed), "rating_split")


def als_predictions(spark: SparkSession, folder: str, seed: int = SEED, rank: int = 70) -> DataFrame:
    """Fit rank-70 ALS on the training ratings and predict the test pairs it can.

    The fitted model is saved; ``factorization.load_factors`` loads it again.
    """
    s = _stored_split(spark, folder, seed)
    fm = fz.fit_factors(rt.training(s), "rating", fz.AlsSettings(rank=rank, seed=seed))
    return fz.predict(fm, rt.testing(s).select("user_id", "movie_id", "rating")).select(
        "user_id", "movie_id", "rating", "prediction"
    )


def als_rmse(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    """RMSE and scored rows of the plain factor model."""
    return rt.rmse(als_predictions(spark, folder, seed)).select("rmse", "scored")


def biased_als_rmse(spark: SparkSession, folder: str, seed: int = SEED, rank: int = 70) -> DataFrame:
    """Fit ALS to the interactions, add the means back and score against the raw test ratings."""
    s = _stored_split(spark, folder, seed)
    train = rt.training(s)
    inter = workspace.write_table(rt.interactions(train), "rating_interactions")
    fm = fz.fit_factors(inter, "interaction", fz.AlsSettings(rank=rank, seed=seed))
    mu = rt.global_mean_value(train)
    pred = fz.predict(fm, rt.testing(s).select("user_id", "movie_id", "rating"))
    pred = rt.with_means(pred, train, how="inner")
    full = pred.select(
        "rating", (F.col("prediction") + F.col("user_mean") + F.col("item_mean") - mu).alias("prediction")
    )
    return rt.rmse(full)


GRID = [(rank, reg) for rank in (10, 70) for reg in (0.01, 0.1, 0.3)]


def als_tuning(spark: SparkSession, folder: str, seed: int = SEED, grid: list[tuple[int, float]] = GRID) -> DataFrame:
    """Choose the factor model's rank and regularisation, and score the choice on the test set.

    About a fifth of the training ratings is held out by the next seed's split.
    The setting with the smallest error over them is chosen (ties: the smaller
    rank, then regularisation) and fitted again to all training ratings. The
    test set has no part in the choice.
    """
    s = _stored_split(spark, folder, seed)
    inner = rt.with_split(rt.training(s), seed + 1)
    settings = [fz.AlsSettings(rank=rank, reg_param=reg, seed=seed) for rank, reg in sorted(grid)]
    found = fz.validate_settings(rt.training(inner), rt.testing(inner), settings)
    best = min(range(len(settings)), key=lambda i: (found[i][0] is None, found[i][0] or 0.0, i))
    model = fz.fit_factors(rt.training(s), "rating", settings[best])
    test_error = rt.rmse(fz.predict(model, rt.testing(s))).first().rmse
    rows = [
        (c.rank, c.reg_param, scored, error, i == best, test_error if i == best else None)
        for i, (c, (error, scored)) in enumerate(zip(settings, found))
    ]
    return spark.createDataFrame(
        rows, "rank int, regularisation double, validated long, valid_rmse double, chosen boolean, test_rmse double"
    )


def _recommended(train: DataFrame, n: int, settings: fz.AlsSettings) -> DataFrame:
    """Each user's best unrated movies by factors of the interactions plus the means."""
    inter = workspace.write_table(rt.interactions(train), "rating_interactions")
    users, movies = rec.factor_vectors(fz.fit_factors(inter, "interaction", settings))
    mu = rt.global_mean_value(train)
    # More components: user mean times 1 on one side, 1 times movie mean on the other. Two floats hold all digits of a mean that count.
    floats = lambda mean: [mean.cast("float"), (mean - mean.cast("float")).cast("float")]
    longer = lambda *more: F.concat("vector", F.array(*more).cast("array<float>")).alias("vector")
    one = [F.lit(1.0), F.lit(1.0)]
    users = users.join(rt.user_means(train), "user_id").select("user_id", longer(*one, *floats(F.col("user_mean") - mu)))
    movies = movies.join(rt.item_means(train), "movie_id").select("movie_id", longer(*floats(F.col("item_mean")), *one))
    return rec.top_unrated(users, movies, train, n)


def top_recommendations(spark: SparkSession, folder: str, n: int = 10, seed: int = SEED, rank: int = 70) -> DataFrame:
    """The ``n`` unrated movies that the biased factor model scores highest for every user."""
    current = workspace.write_table(current_ratings(spark, folder), "current_ratings")
    return _recommended(current, n, fz.AlsSettings(rank=rank, seed=seed))


def recommendation_quality(spark: SparkSession, folder: str, n: int = 10, seed: int = SEED, rank: int = 70) -> DataFrame:
    """How many of the movies that users liked in the test set are among their top ``n``, by factors and by popularity."""
    s = _stored_split(spark, folder, seed)
    train = rt.training(s)
    liked = rt.testing(s).where(F.col("rating") >= LIKED).join(train.select("user_id").distinct(), "user_id", "left_semi")
    one = F.array(F.lit(1.0)).alias("vector")
    counted = train.groupBy("movie_id").agg(F.array(F.count(F.lit(1)).cast("double")).alias("vector"))
    lists = {
        "factors": _recommended(train, n, fz.AlsSettings(rank=rank, seed=seed)),
        "popular": rec.top_unrated(train.select("user_id").distinct().select("user_id", one), counted, train, n),
    }
    judged = [rec.list_quality(found, liked).select(F.lit(name).alias("recommender"), "*") for name, found in lists.items()]
    return judged[0].unionByName(judged[1])


def similar_movies(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """For every movie the ``n`` others that the same users rate most alike."""
    return rec.similar_movies(workspace.checkpoint(current_ratings(spark, folder)), n)


def user_activity_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Users by their number of current ratings, to see how many a factor model knows little about."""
    return rt.activity_buckets(current_ratings(spark, folder))


USER_ACTIVITY_BUCKETS_SQL = """
WITH users AS (
  SELECT user_id, count(*) AS n, sum(rating) AS total FROM (
    SELECT user_id, movie_id, max({'ts': ts, 'rating': rating}).rating AS rating FROM movie_ratings GROUP BY ALL) GROUP BY user_id)
SELECT 1::BIGINT << (length(bin(n)) - 1) AS min_ratings, count(*) AS users, sum(n) AS ratings, sum(total) / sum(n) AS mean_rating
FROM users GROUP BY 1
"""


def feed_changes(spark: SparkSession, folder: str) -> DataFrame:
    """New ratings, replaced ratings and invalid lines of every batch of the rating feed."""
    parsed = with_parsed_rating(read_table(spark, folder, "rating_lines")).drop("line", "arrived_at")
    return rt.feed_changes(read_table(spark, folder, "movie_ratings"), workspace.write_table(parsed, "parsed_feed")).select(
        "batch_id", "lines", "invalid", "inserted", "replaced"
    )


def history(spark: SparkSession, folder: str) -> DataFrame:
    """Every rating of the table and the feed with the period in which it held, written as a table.

    A model of any date can be trained on the ratings with ts <= date < valid_to.
    """
    fed, _ = split_rating_lines(read_table(spark, folder, "rating_lines"))
    columns = ["user_id", "movie_id", "rating", "ts"]
    told = read_table(spark, folder, "movie_ratings").select(columns).unionByName(fed.select(columns))
    return workspace.write_table(rt.rating_periods(told), "rating_history")


def load_rating_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the rating feed; quarantine bad lines; write parsed rows partitioned by batch_id.

    The feed is parsed once, into a table that keeps each line with its fields;
    the quarantine, the partitioned table and the result are read from it.
    """
    feed = read_table(spark, folder, "rating_lines")
    tagged = workspace.write_table(with_parsed_rating(feed), "parsed_feed")
    parsed = tagged.where("valid").select("user_id", "movie_id", "rating", "ts", "batch_id", "arrived_at")
    base = workspace.fresh_dir(spark, "rating_lines")
    tagged.where("NOT valid").select(*feed.columns).write.mode("errorifexists").parquet(f"{base}/quarantine")
    # Range partitioning gives each task a run of consecutive batches (few
    # files per batch folder); the hash as second key splits a heavy batch
    # across tasks instead of leaving it to one.
    n = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    spread = parsed.repartitionByRange(n, "batch_id", F.xxhash64("user_id", "movie_id", "ts"))
    spread.write.mode("errorifexists").partitionBy("batch_id").parquet(f"{base}/parsed")
    return parsed


def approx_movie_distinct_users(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct raters per movie (HyperLogLog)."""
    return sketches.approx_distinct_per_key(read_table(spark, folder, "movie_ratings"), "movie_id", "user_id", "users_est")


def approx_movie_rating_median(spark: SparkSession, folder: str) -> DataFrame:
    """Median current rating per movie within 1% rank error, and the exact rating count."""
    return sketches.approx_median_per_key(current_ratings(spark, folder), "movie_id", "rating", "median_est")


# SQL over the tables that states the same results (DuckDB dialect).
CURRENT_AND_SPLIT_SQL = """
WITH cur AS (
  SELECT user_id, movie_id, rating, ts FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, rating DESC) AS rn
    FROM movie_ratings) WHERE rn = 1),
split AS (
  SELECT *, CAST(('0x' || substr(md5(concat_ws(':', '123', user_id, movie_id)), 1, 8)) AS BIGINT) % 10000 < 8000
         AS is_train
  FROM cur),
train AS (SELECT user_id, movie_id, rating, ts FROM split WHERE is_train),
test AS (SELECT user_id, movie_id, rating, ts FROM split WHERE NOT is_train),
mu AS (SELECT avg(rating) AS mu FROM train),
um AS (SELECT user_id, avg(rating) AS user_mean, count(*) AS n FROM train GROUP BY user_id),
im AS (SELECT movie_id, avg(rating) AS item_mean, count(*) AS n FROM train GROUP BY movie_id),
inter AS (
  SELECT t.user_id, t.movie_id, t.rating, um.user_mean, im.item_mean,
         t.rating - (um.user_mean + im.item_mean - mu.mu) AS interaction
  FROM train t JOIN um USING (user_id) JOIN im USING (movie_id) CROSS JOIN mu)
"""

TRAIN_TEST_SPLIT_SQL = CURRENT_AND_SPLIT_SQL + "SELECT user_id, movie_id, rating, ts, is_train FROM split"
GLOBAL_MEAN_SQL = CURRENT_AND_SPLIT_SQL + "SELECT avg(rating) AS mean, count(*) AS n FROM train"
USER_MEANS_SQL = CURRENT_AND_SPLIT_SQL + "SELECT user_id, user_mean, n FROM um"
ITEM_MEANS_SQL = CURRENT_AND_SPLIT_SQL + "SELECT movie_id, item_mean, n FROM im"
MEAN_INTERACTIONS_SQL = CURRENT_AND_SPLIT_SQL + "SELECT * FROM inter ORDER BY user_id, movie_id LIMIT 17"
INTERACTIONS_ALL_SQL = CURRENT_AND_SPLIT_SQL + "SELECT * FROM inter"
BIASES_SQL = CURRENT_AND_SPLIT_SQL + """
SELECT user_id, movie_id, rating, user_mean - mu.mu AS user_bias, item_mean - mu.mu AS item_bias
FROM inter CROSS JOIN mu
"""
MEAN_BASELINE_RMSE_SQL = CURRENT_AND_SPLIT_SQL + """
SELECT sqrt(avg((rating - mu.mu) * (rating - mu.mu))) AS rmse, count(*) AS scored FROM test CROSS JOIN mu
"""
BIAS_BASELINE_RMSE_SQL = CURRENT_AND_SPLIT_SQL + """
SELECT sqrt(avg(power(rating - (coalesce(user_mean, mu.mu) + coalesce(item_mean, mu.mu) - mu.mu), 2))) AS rmse,
       count(*) AS scored
FROM test LEFT JOIN um USING (user_id) LEFT JOIN im USING (movie_id) CROSS JOIN mu
"""
COLD_START_COUNTS_SQL = CURRENT_AND_SPLIT_SQL + """
SELECT count(*) AS test_rows,
       count(*) FILTER (WHERE um.user_id IS NULL) AS cold_user,
       count(*) FILTER (WHERE im.movie_id IS NULL) AS cold_movie,
       count(*) FILTER (WHERE um.user_id IS NOT NULL AND im.movie_id IS NOT NULL) AS scored
FROM test LEFT JOIN um USING (user_id) LEFT JOIN im USING (movie_id)
"""

VALID_LINES_SQL = r"""
WITH f AS (
  SELECT batch_id, arrived_at, line, string_split(line, '::') AS p FROM rating_lines),
t AS (
  SELECT batch_id, arrived_at, line, len(p) AS nf,
         trim(p[1], ' ' || chr(9) || chr(13) || chr(10)) AS u,
         trim(p[2], ' ' || chr(9) || chr(13) || chr(10)) AS m,
         trim(p[3], ' ' || chr(9) || chr(13) || chr(10)) AS r,
         trim(p[4], ' ' || chr(9) || chr(13) || chr(10)) AS s
  FROM f),
valid AS (
  SELECT CAST(u AS BIGINT) AS user_id, CAST(m AS BIGINT) AS movie_id, CAST(r AS DOUBLE) AS rating,
         CAST(s AS BIGINT) AS ts, batch_id, arrived_at
  FROM t
  WHERE nf = 4
    AND regexp_full_match(u, '[+-]?[0-9]+') AND TRY_CAST(u AS BIGINT) IS NOT NULL
    AND regexp_full_match(m, '[+-]?[0-9]+') AND TRY_CAST(m AS BIGINT) IS NOT NULL
    AND regexp_full_match(s, '[+-]?[0-9]+') AND TRY_CAST(s AS BIGINT) IS NOT NULL
    AND regexp_full_match(r, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
    AND TRY_CAST(r AS DOUBLE) BETWEEN 0.5 AND 5)
"""

LOAD_RATING_LINES_SQL = VALID_LINES_SQL + "SELECT * FROM valid"

LATEST_UPSERT_SQL = VALID_LINES_SQL + """
SELECT user_id, movie_id, rating, ts FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, rating DESC) AS rn
  FROM (SELECT user_id, movie_id, rating, ts FROM movie_ratings
        UNION ALL SELECT user_id, movie_id, rating, ts FROM valid))
WHERE rn = 1
"""

HISTORY_SQL = VALID_LINES_SQL + """
SELECT user_id, movie_id, ts, lead(ts) OVER (PARTITION BY user_id, movie_id ORDER BY ts) AS valid_to, rating
FROM (SELECT user_id, movie_id, ts, max(rating) AS rating
      FROM (SELECT user_id, movie_id, ts, rating FROM movie_ratings UNION ALL SELECT user_id, movie_id, ts, rating FROM valid)
      GROUP BY ALL)
"""

STREAM_ITEM_MEANS_SQL = VALID_LINES_SQL + """
SELECT movie_id, count(*) AS ratings, avg(rating) AS mean FROM valid GROUP BY movie_id
"""

SIMILAR_MOVIES_SQL = CURRENT_AND_SPLIT_SQL + """,
d AS (SELECT user_id, movie_id, rating - avg(rating) OVER (PARTITION BY user_id) AS d FROM cur),
len AS (SELECT movie_id, sqrt(sum(d * d)) AS len FROM d GROUP BY movie_id HAVING sum(d * d) > 0),
alike AS (
  SELECT a.movie_id, b.movie_id AS similar_id, round(sum(a.d * b.d) / (any_value(la.len) * any_value(lb.len)), 6) AS similarity
  FROM d a JOIN d b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
  JOIN len la ON la.movie_id = a.movie_id JOIN len lb ON lb.movie_id = b.movie_id
  GROUP BY a.movie_id, b.movie_id)
SELECT movie_id, row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, similar_id) AS rank, similar_id, similarity
FROM alike WHERE similarity > 0 QUALIFY rank <= 10
"""

FEED_CHANGES_SQL = VALID_LINES_SQL + """,
told AS (
  SELECT user_id, movie_id, batch_id, max({'ts': ts, 'rating': rating}) AS new FROM valid GROUP BY ALL
  UNION ALL SELECT user_id, movie_id, -1000000, max({'ts': ts, 'rating': rating}) FROM movie_ratings GROUP BY ALL),
merged AS (
  SELECT *, max(new) OVER (PARTITION BY user_id, movie_id ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS old
  FROM told),
changes AS (
  SELECT batch_id, count(*) FILTER (WHERE old IS NULL) AS inserted, count(*) FILTER (WHERE new > old) AS replaced
  FROM merged GROUP BY batch_id),
good AS (SELECT batch_id, count(*) AS n FROM valid GROUP BY batch_id),
lines AS (SELECT batch_id, count(*) AS lines FROM rating_lines GROUP BY batch_id)
SELECT batch_id, lines, lines - coalesce(n, 0) AS invalid, coalesce(inserted, 0) AS inserted, coalesce(replaced, 0) AS replaced
FROM lines LEFT JOIN good USING (batch_id) LEFT JOIN changes USING (batch_id)
"""
