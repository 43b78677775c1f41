"""Record analytics over a nullable category column (for example a park name).

A record "has a category" when the value is neither null nor the empty
string; a value of only blanks is a category of its own. Names compare
exactly (case, accents, blanks) and sort by code point, which is Spark's
default string order. Repeated rows are counted every time.

All counts are grouped aggregations with map-side partial aggregation, so a
category holding a large share of the rows costs one partial count per task,
not a skewed shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def has_category(col: str):
    return F.col(col).isNotNull() & (F.col(col) != F.lit(""))


def record_counts(records: DataFrame, group_col: str = "yr", out_col: str = "records") -> DataFrame:
    """Rows per group (for example per yearly export)."""
    return records.groupBy(group_col).agg(F.count(F.lit(1)).alias(out_col))


def categorized_counts(records: DataFrame, category: str, group_col: str = "yr",
                       out_col: str = "records_with_park") -> DataFrame:
    """Rows per group whose category is present; groups without any still get 0."""
    return records.groupBy(group_col).agg(F.count_if(has_category(category)).alias(out_col))


def distinct_categories(records: DataFrame, category: str) -> DataFrame:
    """Distinct present categories, in code-point order."""
    return records.where(has_category(category)).select(category).distinct().orderBy(category)


def category_counts(records: DataFrame, category: str, out_col: str = "records") -> DataFrame:
    """Rows per present category, ordered by category."""
    return (
        records.where(has_category(category))
        .groupBy(category)
        .agg(F.count(F.lit(1)).alias(out_col))
        .orderBy(category)
    )


def top_categories(records: DataFrame, category: str, n: int = 10, out_col: str = "records") -> DataFrame:
    """The ``n`` largest categories; ties broken by category so exactly min(n, categories) rows come out.

    Sort and limit together plan as a per-partition top-n followed by a merge
    of n rows per partition.
    """
    counts = records.where(has_category(category)).groupBy(category).agg(F.count(F.lit(1)).alias(out_col))
    return counts.orderBy(F.col(out_col).desc(), F.col(category).asc()).limit(n)


def common_categories(records: DataFrame, category: str, group_col: str, first, second) -> DataFrame:
    """Categories present in a row of group ``first`` and in a row of group ``second``.

    One aggregation per category with two flags, instead of two distincts and
    an intersect: one shuffle, partially aggregated.
    """
    both = (
        records.where(has_category(category) & F.col(group_col).isin(first, second))
        .groupBy(category)
        .agg(
            F.bool_or(F.col(group_col) == F.lit(first)).alias("_a"),
            F.bool_or(F.col(group_col) == F.lit(second)).alias("_b"),
        )
    )
    return both.where("_a AND _b").select(category).orderBy(category)


def category_counts_by_group(records: DataFrame, category: str, group_col: str = "yr",
                             out_col: str = "records") -> DataFrame:
    """Rows per (group, present category)."""
    return (
        records.where(has_category(category))
        .groupBy(group_col, category)
        .agg(F.count(F.lit(1)).alias(out_col))
    )


def top_categories_by_group(records: DataFrame, category: str, group_col: str = "yr", n: int = 10,
                            out_col: str = "records") -> DataFrame:
    """The ``n`` largest categories of every group with their rank 1..n.

    The window runs over the aggregated counts (one row per group and
    category), and a rank filter lets Spark keep only n rows per group in
    each task before the window's shuffle.
    """
    counts = category_counts_by_group(records, category, group_col, out_col)
    order = Window.partitionBy(group_col).orderBy(F.col(out_col).desc(), F.col(category).asc())
    ranked = counts.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= n).select(group_col, "rank", category, out_col)


def category_years(records: DataFrame, category: str, group_col: str = "yr") -> DataFrame:
    """``category, years``: the sorted distinct groups each present category occurs in.

    The set per category is bounded by the number of groups (yearly exports),
    and collect_set is partially aggregated, so a heavy category stays cheap.
    """
    return records.where(has_category(category)).groupBy(category).agg(
        F.array_sort(F.collect_set(group_col)).alias("years")
    )


def categories_shared_with_previous(records: DataFrame, category: str, group_col: str = "yr") -> DataFrame:
    """(group, category) where the category also occurs in group - 1."""
    years = category_years(records, category, group_col)
    return years.select(
        F.explode(F.filter("years", lambda y: F.array_contains("years", y - 1))).alias(group_col),
        category,
    )


def categories_new_since_previous(records: DataFrame, category: str, group_col: str = "yr") -> DataFrame:
    """(group, category) where the category occurs in the group and not in group - 1.

    The smallest group of the whole table has no previous group to compare
    with and gives no rows.
    """
    first_group = records.agg(F.min(group_col)).scalar()
    years = category_years(records, category, group_col).withColumn("_first", first_group)
    return years.select(
        F.explode(
            F.filter("years", lambda y: (y > F.col("_first")) & ~F.array_contains("years", y - 1))
        ).alias(group_col),
        category,
    )


def value_counts_with_groups(records: DataFrame, value: str, group_col: str = "yr",
                             out_col: str = "records", groups_col: str = "years") -> DataFrame:
    """Rows and distinct groups per present value, largest first.

    Counted per (value, group) first, then rolled up per value: two partial
    aggregations instead of an exact count-distinct that expands every row.
    """
    per_group = records.where(has_category(value)).groupBy(value, group_col).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_group.groupBy(value)
        .agg(F.sum("_n").alias(out_col), F.count(F.lit(1)).alias(groups_col))
        .orderBy(F.col(out_col).desc(), F.col(value).asc())
    )


def approx_distinct_by_group(records: DataFrame, category: str, group_col: str = "yr",
                             out_col: str = "parks_est", rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct present categories per group.

    A relative standard deviation of 1% keeps the estimate within 5% of the
    exact count with a wide margin; each task keeps one fixed-size sketch per
    group, whatever the data size.
    """
    return records.groupBy(group_col).agg(
        F.approx_count_distinct(F.when(has_category(category), F.col(category)), rsd).cast("double").alias(out_col)
    )


def presence_history(records: DataFrame, entity: str, period: str, record: str) -> DataFrame:
    """``entity, records, periods, first, last, longest_gap`` of every entity.

    ``longest_gap`` is the greatest distance between periods with a record, the
    last of which is followed by the greatest period of the whole table.
    """
    seen = records.groupBy(entity).agg(F.count_distinct(record).alias("records"), F.array_sort(F.collect_set(period)).alias("_seen"))
    last, gaps = F.array_max("_seen"), F.zip_with("_seen", F.slice("_seen", 2, F.size("_seen")), lambda one, other: other - one)
    return seen.select(
        entity, "records", F.size("_seen").cast("bigint").alias("periods"), F.array_min("_seen").alias("first"), last.alias("last"),
        F.greatest(F.array_max(gaps), records.agg(F.max(period)).scalar() - last).alias("longest_gap"),
    )


def preferred_spellings(records: DataFrame, category: str) -> DataFrame:
    """``category, preferred, records, all_records``: the most used spelling of the same name, for every spelling.

    Spellings that differ only in case or outer blanks are one name, whose
    records are ``all_records``. Ties go to the smallest spelling. Records are
    counted by spelling first, so that the windows see each spelling once.
    """
    counted = records.where(F.trim(category) != "").groupBy(category).agg(F.count(F.lit(1)).alias("records"))
    name = Window.partitionBy(F.lower(F.trim(category)))
    most = F.first(category).over(name.orderBy(F.col("records").desc(), category))
    return counted.select(category, most.alias("preferred"), "records", F.sum("records").over(name).alias("all_records"))


def latest_known(records: DataFrame, entity: str, order: list[str], known: dict[str, Column]) -> DataFrame:
    """``entity`` with the latest value of each column of ``known`` that isn't null, each from a record of its own.

    ``order`` tells which of an entity's records is later; nulls come first.
    """
    latest = [F.max(F.when(value.isNotNull(), F.struct(*order, value.alias("_value")))).alias(name) for name, value in known.items()]
    return records.groupBy(entity).agg(*latest).select(entity, *[F.col(f"{name}._value").alias(name) for name in known])


def top_shares(records: DataFrame, category: str, groups: list[str], n: int) -> DataFrame:
    """``groups, rank, category, records, share``: the ``n`` categories with most records in each group.

    Rows without a category or group name are left out; ``share`` is of all
    others in the group. Ties go to the smallest category.
    """
    counted = records.where(has_category(category)).groupBy(*groups, category).agg(F.count(F.lit(1)).alias("records"))
    group = Window.partitionBy(*groups)
    ranked = counted.select(
        *groups, F.row_number().over(group.orderBy(F.col("records").desc(), category)).alias("rank"), category, "records",
        (F.col("records") / F.sum("records").over(group)).alias("share"),
    )
    return ranked.where(F.col("rank") <= n)
