"""Streaming jobs: running counts and means, the rating ingest and daily counts with a watermark.

Each job function takes the input stream and a job folder, runs until the
available input is processed (``availableNow``) and returns the current
result. Started again with the same folder, a job resumes from its
checkpoint; new input files are picked up, processed input is not read again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patternlab.sources.plant_lines import mining_items, parse_plant_lines
from patternlab.sources.rating_lines import split_rating_lines
from patternlab import workspace
from patternlab.streaming import ratings_table
from patternlab.streaming.io import committed_units, epoch_of, newest_unit, read_paths, read_units, run_to_end, unit_writer

DAY_SECONDS = 86400


def _start(stream: DataFrame, job_dir: str, parts, output_mode: str = "append"):
    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{job_dir}/checkpoint")
        .foreachBatch(unit_writer(f"{job_dir}/out", parts))
        .trigger(availableNow=True)
    )
    return writer.start()


def _latest_per_key(updates: DataFrame, key: list[str], values: list[str]) -> DataFrame:
    """The row of the highest micro-batch per key from running-aggregate updates."""
    best = updates.groupBy(*key).agg(F.max_by(F.struct(*values), "_epoch").alias("_v"))
    return best.select(*key, *[F.col("_v." + v).alias(v) for v in values])


COMPACT_AFTER = 200


def current_values(spark, root: str, schema, key: list[str], values: list[str],
                   compact_after: int = COMPACT_AFTER) -> DataFrame:
    """Latest value per key from the update units, starting at the newest snapshot.

    Once ``compact_after`` update units follow the newest snapshot, the
    current values are written as a new snapshot unit (tagged with the last
    micro-batch it covers), so later reads do not grow with the stream's age.
    Older units stay where they are; readers simply skip them.
    """
    snapshot = newest_unit(spark, root, "snapshot")
    recent = committed_units(spark, root, "updates", after=epoch_of(snapshot) if snapshot else None)
    paths = [snapshot, *recent] if snapshot else recent
    current = _latest_per_key(read_paths(spark, paths, schema, with_epoch=True), key, values)
    if len(recent) >= compact_after:
        last = max(epoch_of(p) for p in recent)
        workspace.write_unit(current, f"{root}/snapshot/epoch={last:012d}")
    return current


def running_counts(stream: DataFrame, job_dir: str, key: list[str], out_col: str,
                   compact_after: int = COMPACT_AFTER) -> DataFrame:
    """Keep ``count(*)`` per key over a stream; returns the current counts.

    A stateful streaming aggregation in update mode: every micro-batch emits
    the keys it changed with their new totals, which are written as one unit;
    the current table is the latest emitted total per key.
    """
    spark = stream.sparkSession
    counts = stream.groupBy(*key).agg(F.count(F.lit(1)).alias(out_col))
    run_to_end(_start(counts, job_dir, lambda b, e: {"updates": b}, "update"))
    return current_values(spark, f"{job_dir}/out", counts.schema, key, [out_col], compact_after)


def treatment_park_counts(stream: DataFrame, job_dir: str, compact_after: int = COMPACT_AFTER) -> DataFrame:
    """Running records per (yr, park_name) for present park names."""
    present = stream.where(F.col("park_name").isNotNull() & (F.col("park_name") != ""))
    return running_counts(present.select("yr", "park_name"), job_dir, ["yr", "park_name"], "records", compact_after)


def plant_state_counts(stream: DataFrame, job_dir: str) -> DataFrame:
    """Running number of plant lines holding each item (distinct non-empty codes)."""
    items = parse_plant_lines(stream).select(F.explode(mining_items(F.col("items"))).alias("item"))
    return running_counts(items, job_dir, ["item"], "baskets")


def rating_item_means(stream: DataFrame, job_dir: str) -> DataFrame:
    """Running count and mean rating per movie over the valid lines of the feed."""
    spark = stream.sparkSession
    good, _ = split_rating_lines(stream)
    agg = good.groupBy("movie_id").agg(F.count(F.lit(1)).alias("ratings"), F.sum("rating").alias("_sum"))
    run_to_end(_start(agg, job_dir, lambda b, e: {"updates": b}, "update"))
    cur = current_values(spark, f"{job_dir}/out", agg.schema, ["movie_id"], ["ratings", "_sum"])
    return cur.select("movie_id", "ratings", (F.col("_sum") / F.col("ratings")).alias("mean"))


@dataclass
class IngestResult:
    ratings: DataFrame  # user_id, movie_id, rating, ts: the current ratings table
    quarantine: DataFrame  # invalid feed rows with their batch_id


def rating_ingest(base: DataFrame, stream: DataFrame, job_dir: str) -> IngestResult:
    """Keep a stored ratings table current with the rating feed.

    The table starts as the latest ratings of ``base``, which later calls with
    the same folder don't read again. Each micro-batch quarantines its invalid
    lines and merges its valid ratings into the parts of the table that they
    belong to. A merge keeps the greatest (ts, rating), so replays and
    re-deliveries change nothing.
    """
    spark = stream.sparkSession
    table, root = f"{job_dir}/table", f"{job_dir}/out"
    ratings_table.create(base, table)

    def merge(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        try:
            good, bad = split_rating_lines(batch)
            workspace.write_unit(bad, f"{root}/quarantine/epoch={epoch:012d}")
            ratings_table.merge(good, table, epoch + 1)
        finally:
            batch.unpersist()

    writer = stream.writeStream.option("checkpointLocation", f"{job_dir}/checkpoint").foreachBatch(merge)
    run_to_end(writer.trigger(availableNow=True).start())
    return IngestResult(ratings_table.read(spark, table), read_units(spark, root, "quarantine", stream.schema))


@dataclass
class DailyCounts:
    counts: DataFrame  # day, ratings: all days, once the input has ended
    closed: DataFrame  # day, ratings: the days that no later input can change
    late: DataFrame  # one row: lines dropped as late
    watermark: DataFrame  # one row: the current watermark in seconds


DAY_ROWS = "day date, ratings bigint"
MARK_ROWS = "batch_id bigint, own bigint, earlier bigint"


def daily_counts(stream: DataFrame, job_dir: str, delay_seconds: int = 2 * DAY_SECONDS) -> DailyCounts:
    """Valid feed ratings per UTC event day, dropping lines that arrive after their day closed.

    The feed's batches arrive in ascending batch_id. The watermark of batch b
    is the greatest event time among valid lines of earlier batches minus
    the delay; a line counts when its day ends after that watermark. A
    micro-batch may hold several feed batches, and a feed batch may go on in the
    next micro-batch. Lines of an older batch than the newest one seen before
    count as part of that one.

    Each micro-batch takes over the counts of the days still open. A day is
    written to the closed ones once, when the watermark passes its end; the
    others wait. What a micro-batch reads of the past are the open days and one
    row with the newest feed batch, its greatest time and that of all before it.
    """
    spark = stream.sparkSession
    root = f"{job_dir}/out"

    def newest(name: str, schema: str, before: int | None = None) -> DataFrame:
        path = newest_unit(spark, root, name, before)
        return read_paths(spark, [path] if path else [], schema)

    def parts(batch: DataFrame, epoch: int) -> dict[str, DataFrame]:
        good, _ = split_rating_lines(batch)
        past = newest("marks", MARK_ROWS, epoch)
        last, _, earlier = past.first() or (None, None, None)
        # One row for each feed batch and day; lines are not needed beyond this.
        per_day = good.groupBy(
            F.greatest("batch_id", F.lit(last).cast("bigint")).alias("batch_id"),
            F.floor(F.col("ts") / DAY_SECONDS).cast("int").alias("_day"),
        ).agg(F.count(F.lit(1)).alias("ratings"), F.max("ts").alias("own")).persist()
        own = per_day.select("batch_id", "own").unionByName(past.select("batch_id", "own"))
        before = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
        marks = own.groupBy("batch_id").agg(F.max("own").alias("own")).withColumn(
            "earlier", F.greatest(F.max("own").over(before), F.lit(earlier).cast("bigint"))
        )
        newest_mark = marks.agg(F.max(F.struct("batch_id", "own", "earlier")).alias("m")).where("m IS NOT NULL").select("m.*")
        now = newest_mark.first()
        day_end = (F.col("_day").cast("bigint") + 1) * DAY_SECONDS
        tagged = per_day.join(marks.select("batch_id", "earlier"), "batch_id").withColumn(
            "_late", F.coalesce(day_end <= F.col("earlier") - delay_seconds, F.lit(False))
        )
        on_time = tagged.where(~F.col("_late")).select(F.date_from_unix_date("_day").alias("day"), "ratings")
        days = on_time.unionByName(newest("open", DAY_ROWS, epoch)).groupBy("day").agg(F.sum("ratings").alias("ratings"))
        # Later lines belong to the newest feed batch or to one after it, so its watermark is the least to come.
        passed = F.lit(now.earlier if now else None).cast("bigint") - delay_seconds
        closed = F.coalesce((F.unix_date("day").cast("bigint") + 1) * DAY_SECONDS <= passed, F.lit(False))
        late = tagged.agg(F.coalesce(F.sum(F.when(F.col("_late"), F.col("ratings"))), F.lit(0)).alias("late"))
        return {"late": late, "closed": days.where(closed), "open": days.where(~closed), "marks": newest_mark}

    run_to_end(_start(stream, job_dir, parts))
    closed = read_units(spark, root, "closed", DAY_ROWS)
    late = read_units(spark, root, "late", "late bigint").agg(F.coalesce(F.sum("late"), F.lit(0)).alias("late"))
    wm = newest("marks", MARK_ROWS).agg((F.max(F.greatest("own", "earlier")) - F.lit(delay_seconds)).alias("watermark"))
    return DailyCounts(closed.unionByName(newest("open", DAY_ROWS)), closed, late, wm)


def daily_counts_windowed(stream: DataFrame, job_dir: str, delay: str = "2 days") -> DataFrame:
    """Daily counts with Spark's own event-time watermark and one-day windows.

    For feeds that land one file per feed batch, read with one file per
    trigger: the micro-batches are then the feed batches, Spark's watermark
    (the greatest event time of earlier micro-batches minus the delay) is the
    feed's watermark, and a line whose day window already ended at or before
    it is dropped as late. Update mode emits each day's running count; the
    current result is the latest count per day. Lines with event times before
    1970 would meet Spark's initial watermark of 0 in the first batch; the
    per-batch ``daily_counts`` has no such edge.
    """
    spark = stream.sparkSession
    good, _ = split_rating_lines(stream)
    events = good.select(F.timestamp_seconds("ts").alias("event_time"))
    per_day = (
        events.withWatermark("event_time", delay)
        .groupBy(F.window("event_time", "1 day"))
        .agg(F.count(F.lit(1)).alias("ratings"))
        .select(F.to_date(F.col("window.start")).alias("day"), "ratings")
    )
    run_to_end(_start(per_day, job_dir, lambda b, e: {"updates": b}, "update"))
    updates = read_units(spark, f"{job_dir}/out", "updates", "day date, ratings bigint", with_epoch=True)
    return _latest_per_key(updates, ["day"], ["ratings"])
