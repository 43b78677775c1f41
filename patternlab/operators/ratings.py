"""Rating prediction: current ratings, a reproducible split, mean models and scores.

Ratings are ``user_id, movie_id, rating, ts``. The current rating of a pair
is the one with the greatest ``ts``, then the greatest rating; exact repeats
collapse. The split hashes ``seed:user:movie`` (see ``functions.hashing``), so
it does not depend on partitioning and an external SQL engine can repeat it.

Means are grouped aggregations (partial, then final) joined back on their
key. The per-user and per-movie tables grow with the data, so the join
strategy is left to adaptive execution, which broadcasts them only when their
measured size is small. One movie may hold a large share of all ratings, so
joins on the movie spread its rows over ``SPREAD`` keys. The global mean is a
one-value scalar subquery.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patternlab.functions.hashing import seeded_fraction

USER, ITEM, RATING, TS = "user_id", "movie_id", "rating", "ts"
KEY = [USER, ITEM]
SPREAD = 16


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """One row per (user, movie): the greatest ts, then the greatest rating."""
    best = ratings.groupBy(*KEY).agg(F.max(F.struct(TS, RATING)).alias("_b"))
    return best.select(*KEY, F.col("_b." + RATING).alias(RATING), F.col("_b." + TS).alias(TS))


def with_split(ratings: DataFrame, seed: int = 123, train_fraction: float = 0.8) -> DataFrame:
    """Add ``is_train``: true for about ``train_fraction`` of the pairs, chosen by the seeded hash."""
    return ratings.withColumn("is_train", seeded_fraction(seed, train_fraction, USER, ITEM))


def random_split(ratings: DataFrame, seed: int = 123, train_fraction: float = 0.8) -> DataFrame:
    """Add ``is_train`` from a seeded uniform draw per row (Spark's randomSplit style).

    Unlike ``with_split`` the draw depends on how rows are partitioned, so the
    same seed can give another split on another layout.
    """
    return ratings.withColumn("is_train", F.rand(seed) < F.lit(train_fraction))


def training(split: DataFrame) -> DataFrame:
    return split.where(F.col("is_train")).drop("is_train")


def testing(split: DataFrame) -> DataFrame:
    return split.where(~F.col("is_train")).drop("is_train")


def mean_rating(train: DataFrame) -> DataFrame:
    """``mean, n`` of the training ratings (one row)."""
    return train.agg(F.avg(RATING).alias("mean"), F.count(F.lit(1)).alias("n"))


def global_mean_value(train: DataFrame) -> Column:
    """The training mean as a scalar column (evaluated once, as a subquery)."""
    return train.agg(F.avg(RATING)).scalar()


def user_means(train: DataFrame) -> DataFrame:
    """``user_id, user_mean, n`` for every user with training rows."""
    return train.groupBy(USER).agg(F.avg(RATING).alias("user_mean"), F.count(F.lit(1)).alias("n"))


def item_means(train: DataFrame) -> DataFrame:
    """``movie_id, item_mean, n`` for every movie with training rows."""
    return train.groupBy(ITEM).agg(F.avg(RATING).alias("item_mean"), F.count(F.lit(1)).alias("n"))


def join_movies(rows: DataFrame, movies: DataFrame, how: str) -> DataFrame:
    """Join a table of one row per movie onto ratings, a popular movie's rows in ``SPREAD`` parts by user."""
    parts = F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1)))
    part = F.pmod(F.xxhash64(USER), F.lit(SPREAD)).cast("int")
    return rows.withColumn("_part", part).join(movies.withColumn("_part", parts), [ITEM, "_part"], how).drop("_part")


def with_means(rows: DataFrame, train: DataFrame, how: str = "inner") -> DataFrame:
    """Join ``user_mean`` and ``item_mean`` of the training set onto ``rows``."""
    um = user_means(train).select(USER, "user_mean")
    im = item_means(train).select(ITEM, "item_mean")
    return join_movies(rows.join(um, USER, how), im, how)


def interactions(train: DataFrame, mu: Column | None = None) -> DataFrame:
    """Every training row with its user mean, movie mean and residual interaction.

    interaction = rating - (user_mean + item_mean - mu); mu defaults to the
    training mean.
    """
    mu = global_mean_value(train) if mu is None else mu
    joined = with_means(train.select(*KEY, RATING), train)
    return joined.select(
        *KEY,
        RATING,
        "user_mean",
        "item_mean",
        (F.col(RATING) - (F.col("user_mean") + F.col("item_mean") - mu)).alias("interaction"),
    )


def biases(train: DataFrame) -> DataFrame:
    """Every training row with ``user_bias = user_mean - mu`` and ``item_bias = item_mean - mu``."""
    mu = global_mean_value(train)
    joined = with_means(train.select(*KEY, RATING), train)
    return joined.select(
        *KEY,
        RATING,
        (F.col("user_mean") - mu).alias("user_bias"),
        (F.col("item_mean") - mu).alias("item_bias"),
    )


def rmse(scored: DataFrame, label: str = RATING, prediction: str = "prediction") -> DataFrame:
    """``rmse, scored``: root mean squared error and the number of scored rows (one row)."""
    err = F.col(label).cast("double") - F.col(prediction).cast("double")
    return scored.agg(F.sqrt(F.avg(err * err)).alias("rmse"), F.count(F.lit(1)).alias("scored"))


def mean_baseline_rmse(split: DataFrame) -> DataFrame:
    """Score predicting the training mean for every test row, cold rows included."""
    mu = global_mean_value(training(split))
    return rmse(testing(split).select(RATING, mu.alias("prediction")))


def bias_baseline_rmse(split: DataFrame) -> DataFrame:
    """Score user_mean + item_mean - mu on every test row; a missing mean falls back to mu."""
    train = training(split)
    mu = global_mean_value(train)
    test = with_means(testing(split).select(*KEY, RATING), train, how="left")
    pred = F.coalesce("user_mean", mu) + F.coalesce("item_mean", mu) - mu
    return rmse(test.select(RATING, pred.alias("prediction")))


def cold_start_counts(split: DataFrame) -> DataFrame:
    """``test_rows, cold_user, cold_movie, scored``: test rows a factor model cannot score."""
    train = training(split)
    users = train.select(USER).distinct().withColumn("_u", F.lit(True))
    items = train.select(ITEM).distinct().withColumn("_i", F.lit(True))
    test = join_movies(testing(split).select(*KEY).join(users, USER, "left"), items, "left")
    return test.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.count_if(F.col("_u").isNull()).alias("cold_user"),
        F.count_if(F.col("_i").isNull()).alias("cold_movie"),
        F.count_if(F.col("_u").isNotNull() & F.col("_i").isNotNull()).alias("scored"),
    )


def upsert_latest(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge rating updates into current ratings, keeping the latest rating per pair.

    The merge is a max over (ts, rating), so it is order-free and idempotent:
    merging the same updates twice or in any batch order gives the same table.
    """
    return latest_ratings(current.select(*KEY, RATING, TS).unionByName(updates.select(*KEY, RATING, TS)))


def feed_changes(ratings: DataFrame, feed: DataFrame) -> DataFrame:
    """``batch_id, lines, invalid, inserted, replaced``: what each batch of a feed changes in ``ratings``.

    ``feed`` holds parsed lines with ``valid`` and ``batch_id``; batches merge in
    ascending order. The ratings of a pair, those of the table first, are read in
    that order with the latest one so far, so no batch waits for another.
    """
    latest = F.struct(TS, RATING).alias("_new")
    told = feed.where("valid").groupBy(*KEY, "batch_id").agg(F.max(latest).alias("_new"))
    first = ratings.select(*KEY, F.lit(None).cast("bigint").alias("batch_id"), latest)  # nulls come first
    before = Window.partitionBy(*KEY).orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    merged = first.unionByName(told).withColumn("_old", F.max("_new").over(before)).where(F.col("batch_id").isNotNull())
    changes = merged.groupBy("batch_id").agg(
        F.count_if(F.col("_old").isNull()).alias("inserted"), F.count_if(F.col("_new") > F.col("_old")).alias("replaced")
    )
    lines = feed.groupBy("batch_id").agg(F.count(F.lit(1)).alias("lines"), F.count_if(~F.col("valid")).alias("invalid"))
    return lines.join(changes, "batch_id", "left").na.fill(0, ["inserted", "replaced"])


def rating_periods(ratings: DataFrame) -> DataFrame:
    """``user_id, movie_id, ts, valid_to, rating``: each rating with the time from which the user's next one holds.

    Of ratings with the same time the greatest counts. The last one has no end.
    Repeated and late rows don't matter, so merged feeds give the same periods
    in any order.
    """
    told = ratings.groupBy(*KEY, TS).agg(F.max(RATING).alias(RATING))
    following = F.lead(TS).over(Window.partitionBy(*KEY).orderBy(TS))
    return told.select(*KEY, TS, following.alias("valid_to"), RATING)


def activity_buckets(ratings: DataFrame) -> DataFrame:
    """``min_ratings, users, ratings, mean_rating`` of users by their number of ratings, in powers of two."""
    by_user = ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"), F.sum("rating").alias("_sum"))
    least = F.expr("shiftleft(1L, length(bin(_n)) - 1)")
    return by_user.groupBy(least.alias("min_ratings")).agg(
        F.count(F.lit(1)).alias("users"), F.sum("_n").alias("ratings"), (F.sum("_sum") / F.sum("_n")).alias("mean_rating")
    )
