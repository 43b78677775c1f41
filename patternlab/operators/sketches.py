"""Approximate aggregates with bounded error and bounded memory per task.

Exact distinct counts and medians need every value of a key in one place; a
key holding a third of the table would then sit in one task. These sketches
are mergeable: each task keeps a fixed-size summary per key, and only the
summaries are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_per_key(df: DataFrame, key: str, value: str, out_col: str, log_size: int = 14) -> DataFrame:
    """HyperLogLog distinct count of ``value`` per ``key``, null values left out.

    A sketch lists the hashes of its first few hundred values, so small keys
    are counted all but exactly and take little room in the shuffle. Large
    ones use 2**log_size registers; at 14 the standard error is below 1%.
    """
    sketch = F.hll_sketch_agg(value, log_size)
    return df.groupBy(key).agg(F.hll_sketch_estimate(sketch).cast("double").alias(out_col))


def approx_median_per_key(df: DataFrame, key: str, value: str, out_col: str,
                          accuracy: int = 1000) -> DataFrame:
    """``key, n, out_col``: an actual value of the key at about the middle rank, and the exact count.

    percentile_approx returns one of the input values whose rank is within
    n / accuracy of the requested rank; accuracy 1000 keeps the rank error at
    a tenth of the 1% allowance while each group's summary stays small.
    """
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(value, 0.5, accuracy).alias(out_col),
    )
