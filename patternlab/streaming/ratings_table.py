"""A stored table of current ratings that a merge rewrites only in part.

Ratings lie in parts by a hash of user and movie. Each version of the table is
a short list of its parts and the folder that holds each. A merge writes the
parts that the new ratings belong to into new folders and then commits a version
that names them beside the untouched old ones. A stop before that commit leaves
the last version as it was, and the same merge can be done again.

A pair has one row, that of the greatest ts and then the greatest rating, so
merges give the same table in any order and however often they are repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patternlab import workspace
from patternlab.operators import ratings as rt
from patternlab.streaming.io import newest_unit, read_paths

SCHEMA = "user_id bigint, movie_id bigint, rating double, ts bigint"
PART_ROWS = 2_000_000
LEAST_PARTS = 16


def _part(parts: int) -> Column:
    return F.pmod(F.xxhash64(*rt.KEY), F.lit(parts)).cast("int")


def _unit(root: str, name: str, version: int) -> str:
    return f"{root}/{name}/epoch={version:012d}"


def _commit(spark: SparkSession, root: str, version: int, ratings: DataFrame, held: dict[int, str], parts: int, touched: int) -> None:
    """Write ``ratings`` by part and a version in which their parts replace those in ``held``."""
    dealt = ratings.withColumn("part", _part(parts)).repartition(touched, "part")
    data = workspace.write_unit(dealt, _unit(root, "data", version), ["part"])
    written = {int(name.split("=")[1]): f"{data}/{name}" for name in workspace.list_units(spark, data, "part=")}
    listed = [(part, {**held, **written}.get(part)) for part in range(parts)]
    workspace.write_unit(spark.createDataFrame(listed, "part int, path string").coalesce(1), _unit(root, "versions", version))


def stored_parts(spark: SparkSession, root: str, before: int | None = None) -> dict[int, str | None]:
    """The folder of each part in the newest version; null for a part without ratings."""
    version = newest_unit(spark, root, "versions", before)
    return {r["part"]: r["path"] for r in spark.read.parquet(version).collect()}


def create(base: DataFrame, root: str, parts: int | None = None) -> None:
    """Store the latest ratings of ``base`` as version 0, unless the table exists."""
    spark = base.sparkSession
    if newest_unit(spark, root, "versions"):
        return
    parts = parts or max(LEAST_PARTS, -(-base.count() // PART_ROWS))
    _commit(spark, root, 0, rt.latest_ratings(base), {}, parts, parts)


def merge(updates: DataFrame, root: str, version: int) -> None:
    """Merge rating rows into the table as ``version``, unless that is committed."""
    spark = updates.sparkSession
    if workspace.committed_attempt(spark, _unit(root, "versions", version)):
        return
    held = stored_parts(spark, root, version)
    touched = [r["part"] for r in updates.select(_part(len(held)).alias("part")).distinct().collect()]
    old = read_paths(spark, [held[part] for part in touched if held[part]], SCHEMA)
    _commit(spark, root, version, rt.upsert_latest(old, updates), held, len(held), max(1, len(touched)))


def read(spark: SparkSession, root: str) -> DataFrame:
    """The newest version: one row for each user and movie."""
    return read_paths(spark, [path for path in stored_parts(spark, root).values() if path], SCHEMA)
