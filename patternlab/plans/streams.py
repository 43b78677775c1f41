"""Streaming jobs over the tables of a folder, each with its own checkpoint.

The job folder is keyed by the input path, so a rerun over the same input
resumes where the last run stopped, and another input gets its own state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patternlab import workspace
from patternlab.plans.ratings import VALID_LINES_SQL
from patternlab.sources.tables import read_table, table_path
from patternlab.streaming import jobs
from patternlab.streaming.io import table_stream


def _job(spark: SparkSession, name: str, path: str, start: str | None = None) -> str:
    """A folder of stream state; a table in a single file is a new stream once it was replaced.

    So is one whose result starts from the table at ``start``, once that has changed.
    """
    path = workspace.local_path(path)
    record = workspace.input_record(spark, path) if workspace.is_file(spark, path) else ""
    origin = [workspace.local_path(start), workspace.input_record(spark, start)] if start else []
    return workspace.job_dir(spark, name, workspace.source_key(path, record, *origin))


def treatment_stream_park_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running per-year park counts over the treatment records read as a stream."""
    path = table_path(folder, "tree_treatments")
    return jobs.treatment_park_counts(table_stream(spark, path), _job(spark, "treatment_park_counts", path))


def plant_stream_state_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running plants per territory code over the plant list read as a stream."""
    path = table_path(folder, "plant_lines")
    return jobs.plant_state_counts(table_stream(spark, path), _job(spark, "plant_state_counts", path))


def ratings_stream_item_means(spark: SparkSession, folder: str) -> DataFrame:
    """Running count and mean rating per movie over the rating feed read as a stream."""
    path = table_path(folder, "rating_lines")
    return jobs.rating_item_means(table_stream(spark, path), _job(spark, "rating_item_means", path))


def _ingest(spark: SparkSession, folder: str, name: str) -> DataFrame:
    path = table_path(folder, "rating_lines")
    job = _job(spark, name, path, table_path(folder, "movie_ratings"))
    return jobs.rating_ingest(read_table(spark, folder, "movie_ratings"), table_stream(spark, path), job).ratings


def ratings_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The stored ratings table, kept current with the rating feed one micro-batch at a time."""
    return _ingest(spark, folder, "rating_ingest")


def ratings_latest_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the valid feed lines into the stored ratings table, latest rating per (user, movie).

    Invalid lines are quarantined. A rerun merges only feed files that came
    since, and after a stop it goes on with the first one not yet committed.
    """
    return _ingest(spark, folder, "rating_upsert")


def ratings_stream_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Feed ratings per event day with a two-day watermark, late lines dropped."""
    path = table_path(folder, "rating_lines")
    return jobs.daily_counts(table_stream(spark, path), _job(spark, "rating_closed_days", path)).counts


# SQL stating the same results (DuckDB dialect); validity of lines as in the
# rating plans.
TREATMENT_STREAM_PARK_COUNTS_SQL = """
SELECT yr, park_name, count(*) AS records FROM tree_treatments
WHERE park_name IS NOT NULL AND park_name <> '' GROUP BY yr, park_name
"""

PLANT_STREAM_STATE_COUNTS_SQL = """
WITH b AS (SELECT list_distinct(list_filter(string_split(line, ',')[2:], lambda x: x <> '')) AS items
           FROM plant_lines)
SELECT item, count(*) AS baskets FROM (SELECT unnest(items) AS item FROM b) GROUP BY item
"""

DAILY_COUNTS_SQL = VALID_LINES_SQL + """,
bm AS (SELECT batch_id, max(ts) AS mx FROM valid GROUP BY batch_id),
wm AS (SELECT batch_id,
              max(mx) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 172800 AS wm
       FROM bm)
SELECT CAST(DATE '1970-01-01' + CAST(floor(v.ts / 86400) AS INTEGER) AS DATE) AS day, count(*) AS ratings
FROM valid v JOIN wm USING (batch_id)
WHERE wm.wm IS NULL OR (floor(v.ts / 86400) + 1) * 86400 > wm.wm
GROUP BY 1
"""
