"""Dense numbering of rows without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here rows are numbered where they sit: each partition (or file split) tags its
rows with a running id, a table with one row per partition gives every
partition its offset, and that small table is broadcast back. Its size is the
number of partitions, which the job chooses, so the broadcast is bounded.

The tags come from nondeterministic expressions, so the tagged rows are
checkpointed to the session's reliable checkpoint folder before they are
counted: a recomputed task must not renumber its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patternlab import workspace


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def _number_groups(tagged: DataFrame, group_cols: list[str], out_col: str) -> DataFrame:
    """Turn per-group running ids ``_mid`` into one gapless 0-based sequence."""
    stats = tagged.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first")
    )
    order = Window.orderBy(*group_cols).rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.withColumn("_offset", F.coalesce(F.sum("_n").over(order), F.lit(0)))
    numbered = tagged.join(
        F.broadcast(offsets.select(*group_cols, "_offset", "_first")), group_cols
    )
    return numbered.withColumn(out_col, F.col("_offset") + F.col("_mid") - F.col("_first")).drop(
        "_offset", "_first", "_mid", *group_cols
    )


def dense_sorted_index(df: DataFrame, col: str, out_col: str = "idx", partitions: int | None = None) -> DataFrame:
    """``col, out_col``: the distinct values of ``col`` numbered 0.. in ascending order.

    Values are range-partitioned and sorted within partitions, so partition
    ``p`` holds the ``p``-th range; offsets follow partition order.
    """
    workspace.checkpoint_root(df.sparkSession)
    n = _partitions(df, partitions)
    values = (
        df.select(col)
        .where(F.col(col).isNotNull())
        .distinct()
        .repartitionByRange(n, col)
        .sortWithinPartitions(col)
        .select(col, F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid"))
        .checkpoint(eager=True)
    )
    return _number_groups(values, ["_pid"], out_col).select(col, out_col)


def dense_ids(df: DataFrame, col: str, out_col: str, partitions: int | None = None) -> DataFrame:
    """``col, out_col``: an injective map from the distinct values of ``col`` to 0..n-1.

    Used where an algorithm needs small integer ids (ALS takes 32-bit ids) and
    the order of the numbers does not matter.
    """
    workspace.checkpoint_root(df.sparkSession)
    n = _partitions(df, partitions)
    values = (
        df.select(col)
        .distinct()
        .repartition(n, col)
        .select(col, F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid"))
        .checkpoint(eager=True)
    )
    return _number_groups(values, ["_pid"], out_col).select(col, out_col)


def number_in_file_order(lines: DataFrame, out_col: str) -> DataFrame:
    """Number the rows of a file scan 0.. in file path, then in-file order."""
    tagged = workspace.checkpoint(lines.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_mid"),
    ))
    return _number_groups(tagged, ["_file", "_block"], out_col)


def number_rows(df: DataFrame, order_cols: list, out_col: str, partitions: int | None = None) -> DataFrame:
    """Number all rows 1.. in the given order (ties in an arbitrary but fixed order).

    Rows are range-partitioned and sorted within partitions, tagged and
    checkpointed, then offset by the sizes of the partitions before them.
    """
    workspace.checkpoint_root(df.sparkSession)
    n = _partitions(df, partitions)
    tagged = (
        df.repartitionByRange(n, *order_cols)
        .sortWithinPartitions(*order_cols)
        .select("*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid"))
        .checkpoint(eager=True)
    )
    numbered = _number_groups(tagged, ["_pid"], out_col)
    return numbered.withColumn(out_col, (F.col(out_col) + 1).cast("int"))
