"""Compare the members of groups of any size, and join what is linked.

A group is cut into blocks by a hash of the member, and every two blocks meet
in a cell of their own, so that a group of a third of all rows becomes many
tasks of bounded size. Cells give back sums and a few links per member, never
the pairs they compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patternlab import workspace


def cells(rows: DataFrame, keys: list[str], member: str, block: int) -> DataFrame:
    """``member`` of groups of two or more, with ``keys``, once for each cell it belongs to.

    Adds ``cell``, equal for rows that meet, and ``side``: -1 in cells where all
    rows are compared, else 0 or 1 for the block, where only rows of different
    sides are. Of groups with the same members only the one of the smallest keys
    is used. Null keys form no group. Join what is compared to the result, so
    that it isn't moved for members without company.
    """
    groups = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.bit_xor(F.xxhash64(member)).alias("_members"))
    groups = groups.where("_n > 1").groupBy("_n", "_members").agg(F.min(F.struct(*keys)).alias("_keys"))
    parts = F.ceil(F.col("_n") / block).cast("int")
    own, other = F.col("_own"), F.col("_other")
    return (
        rows.select(*keys, member)
        .join(groups.select("_keys.*", parts.alias("_parts")), keys)
        .withColumn("_own", F.pmod(F.xxhash64(member), F.col("_parts")).cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
        .withColumn("cell", F.xxhash64(*keys, F.least(own, other), F.greatest(own, other)))
        .withColumn("side", F.when(own == other, -1).otherwise((own > other).cast("int")))
        .drop("_own", "_other", "_parts")
    )


def in_cells(met: DataFrame, columns: list[str], compare: Callable[[pa.Table], dict], schema: str) -> DataFrame:
    """Apply ``compare`` to the rows of each cell; it returns arrays by column of ``schema``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        last = None

        def flush():
            if held and sum(map(len, held)) > 1:
                found = compare(pa.Table.from_batches(held))
                if len(next(iter(found.values()))):
                    yield pa.record_batch(found)

        for batch in batches:
            keys = batch.column(0).to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)]
            for a, b in zip(cuts[:-1], cuts[1:]):
                if b > a:
                    if keys[a] != last:
                        yield from flush()
                        held, last = [], keys[a]
                    held.append(batch.slice(a, b - a))
        yield from flush()

    dealt = met.select("cell", "side", *columns).repartition("cell").sortWithinPartitions("cell")
    return dealt.mapInArrow(run, schema)


def pairs_of(side: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the rows to compare in a cell with these sides."""
    if side[0] < 0:
        return np.triu_indices(len(side), 1)
    a, b = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
    return np.repeat(a, len(b)), np.tile(b, len(a))


def smallest_linked(ids: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each id the smallest one reachable over links between positions ``a`` and ``b``."""
    low = ids.copy()
    while True:
        least = np.minimum(low[a], low[b])
        if (least == low[a]).all() and (least == low[b]).all():
            return low
        np.minimum.at(low, a, least)
        np.minimum.at(low, b, least)


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``id, component`` for all linked ids: the smallest id reachable, by alternating star contraction.

    Each round links every id to the smallest neighbour it knows, first for its
    larger neighbours, then for its smaller ones, until nothing changes. Rounds
    grow with the logarithm of the longest chain and are written as tables.
    """
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u <> v").distinct()
    edges, before = workspace.write_table(edges, "links"), None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u")
        small = small.select(F.col("v").alias("u"), F.col("m").alias("v")).union(small.select("u", F.col("m").alias("v")))
        edges = workspace.write_table(small.where("u <> v").distinct(), "links")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if state == before:
            break
        before = state
    stars = edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
    return stars.union(edges.select("v", "v").distinct())
