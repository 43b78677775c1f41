"""Stream sources over table folders and the per-micro-batch sink."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patternlab import workspace


def table_stream(spark: SparkSession, path: str, schema: T.StructType | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of Parquet files at ``path`` (a folder, or one file of a folder)."""
    if schema is None:
        schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path.endswith(".parquet"):
        # A file source needs a folder or a glob; a one-item glob names a single table file.
        parent, leaf = path.rstrip("/").rsplit("/", 1)
        path = f"{parent}/{{{leaf}}}"
    return reader.parquet(path)


def unit_writer(root: str, parts: Callable[[DataFrame, int], dict[str, DataFrame]]):
    """A ``foreachBatch`` function writing the named outputs of each micro-batch as committed units.

    ``parts(batch, epoch)`` returns {name: DataFrame}; each lands in
    ``root/<name>/epoch=<epoch>``.
    """

    def write(batch: DataFrame, epoch: int) -> None:
        # The outputs of a micro-batch all read it; keep one copy while they are written.
        batch = batch.persist()
        try:
            for name, df in parts(batch, epoch).items():
                workspace.write_unit(df, f"{root}/{name}/epoch={epoch:012d}")
        finally:
            batch.unpersist()

    return write


def committed_units(spark: SparkSession, root: str, name: str, before: int | None = None, after: int | None = None) -> list[str]:
    """Committed unit paths of output ``name``, optionally only epochs below ``before`` and above ``after``.

    Only units in that range are looked up in the file system.
    """
    units = [u for u in workspace.list_units(spark, f"{root}/{name}", "epoch=")
             if (before is None or epoch_of(u) < before) and (after is None or epoch_of(u) > after)]
    paths = [workspace.committed_attempt(spark, f"{root}/{name}/{unit}") for unit in units]
    return [path for path in paths if path]


def newest_unit(spark: SparkSession, root: str, name: str, before: int | None = None) -> str | None:
    """The committed unit of the highest epoch, optionally below ``before``."""
    for unit in reversed(workspace.list_units(spark, f"{root}/{name}", "epoch=")):
        if before is None or epoch_of(unit) < before:
            path = workspace.committed_attempt(spark, f"{root}/{name}/{unit}")
            if path:
                return path
    return None


def epoch_of(path: str) -> int:
    """The micro-batch id in a unit path (``.../epoch=<id>/attempt=...``)."""
    return int(path.split("epoch=", 1)[1].split("/", 1)[0])


def read_units(spark: SparkSession, root: str, name: str, schema: T.StructType | str,
               before: int | None = None, with_epoch: bool = False, after: int | None = None) -> DataFrame:
    """All committed units of output ``name`` as one DataFrame (empty when there are none).

    ``before`` / ``after`` keep only units of lower / higher micro-batch ids.
    """
    return read_paths(spark, committed_units(spark, root, name, before, after), schema, with_epoch)


def read_paths(spark: SparkSession, paths: list[str], schema: T.StructType | str,
               with_epoch: bool = False) -> DataFrame:
    """Committed unit folders as one DataFrame, optionally with their micro-batch id as ``_epoch``."""
    if not paths:
        df = spark.createDataFrame([], schema)
        return df.withColumn("_epoch", F.lit(None).cast("bigint")) if with_epoch else df
    df = spark.read.schema(schema).parquet(*paths)
    if with_epoch:
        df = df.withColumn(
            "_epoch", F.regexp_extract(F.input_file_name(), r"epoch=(\d+)", 1).cast("bigint")
        )
    return df


def run_to_end(query) -> None:
    """Wait for an available-now query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
