"""Where jobs keep what they write: tables, checkpoints, models and stream state.

Everything lives under the session's checkpoint directory
(``spark.checkpoint.dir``), which on a cluster is a shared, reliable folder.
Only a local-mode session without that setting gets a fresh private folder of
its own, so that tests and small runs need no configuration.

Paths are never deleted or overwritten. A batch job writes into a fresh
``run=<id>`` folder; a restartable job (streams, k-means rounds) writes each
unit of work into ``<unit>/attempt=<id>`` and treats the first attempt that
carries Spark's ``_SUCCESS`` marker as committed, so a replayed unit after a
crash is either skipped or written again beside the broken attempt.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_ROOT = "patternlab"


def checkpoint_root(spark: SparkSession) -> str:
    """The configured checkpoint folder, the same one in every session that names it.

    Spark gives each session a random subfolder for its own checkpoints; job
    state that a later process must find stays out of it.
    """
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None)
    if base:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(base)
        return base.rstrip("/")
    if not sc.getCheckpointDir():
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder before running patternlab jobs on a cluster"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="patternlab-"))
    return sc.getCheckpointDir().rstrip("/")


def checkpoint(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def source_key(*parts: object) -> str:
    """A short stable key for an input location and job parameters."""
    text = "|".join(str(p) for p in parts)
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:16]


def job_dir(spark: SparkSession, job: str, key: str) -> str:
    """Stable folder of a restartable job for one input and parameter set."""
    return f"{checkpoint_root(spark)}/{_ROOT}/{job}/{key}"


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return fs.getFileStatus(hpath).isFile()


def input_record(spark: SparkSession, *paths: str) -> str:
    """File count, total bytes and latest change of the tables at ``paths``."""
    files = []
    for path in paths:
        fs, hpath = _fs(spark, path)
        files += [(st.getLen(), st.getModificationTime()) for st in fs.listStatus(hpath)]
    return f"{len(files)}:{sum(f[0] for f in files)}:{max((f[1] for f in files), default=0)}"


def open_run(spark: SparkSession, job: str, key: str) -> str:
    """The folder of the job's unfinished run for ``key``, or of a new run.

    A run is finished once its ``report`` is committed; it is never continued,
    so calling a job again computes its result again.
    """
    root = job_dir(spark, job, key)
    runs = list_units(spark, root, "run=")
    if runs and committed_attempt(spark, f"{root}/{runs[-1]}/report") is None:
        return f"{root}/{runs[-1]}"
    return f"{root}/run={len(runs):06d}"


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A new, never used folder for one run of a batch job."""
    return f"{checkpoint_root(spark)}/{_ROOT}/{job}/run={uuid.uuid4().hex}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def committed_attempt(spark: SparkSession, unit: str) -> str | None:
    """The first attempt folder under ``unit`` that Spark finished writing, if any."""
    fs, hpath = _fs(spark, unit)
    if not fs.exists(hpath):
        return None
    names = sorted(
        st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory()
    )
    jvm = spark.sparkContext._jvm
    for name in names:
        if name.startswith("attempt=") and fs.exists(
            jvm.org.apache.hadoop.fs.Path(f"{unit}/{name}/_SUCCESS")
        ):
            return f"{unit}/{name}"
    return None


def new_attempt(unit: str) -> str:
    return f"{unit}/attempt={uuid.uuid4().hex}"


def list_units(spark: SparkSession, root: str, prefix: str) -> list[str]:
    """Sub-folders of ``root`` whose names start with ``prefix``."""
    fs, hpath = _fs(spark, root)
    if not fs.exists(hpath):
        return []
    return sorted(
        st.getPath().getName()
        for st in fs.listStatus(hpath)
        if st.isDirectory() and st.getPath().getName().startswith(prefix)
    )


def write_unit(df: DataFrame, unit: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the committed content of ``unit`` unless it already has one."""
    spark = df.sparkSession
    done = committed_attempt(spark, unit)
    if done is not None:
        return done
    target = new_attempt(unit)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return target


def write_table(df: DataFrame, job: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new table folder of ``job`` and return the table read back."""
    spark = df.sparkSession
    target = fresh_dir(spark, job)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return spark.read.schema(df.schema).parquet(target).select(*df.columns)


def local_path(path: str) -> str:
    """Absolute form of a local path; URIs are returned unchanged."""
    if "://" in path or path.startswith("file:"):
        return path
    return os.path.abspath(path)


def mark_committed(spark: SparkSession, folder: str) -> None:
    """Write an empty ``_SUCCESS`` marker into ``folder`` (for outputs not written by a DataFrame writer)."""
    fs, hpath = _fs(spark, f"{folder}/_SUCCESS")
    fs.create(hpath, False).close()
