import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from patternlab import workspace
from patternlab.operators import ratings as rt
from patternlab.plans import ratings as rp
from patternlab.plans import streams as sp
from patternlab.plans import treatments as tp
from patternlab.sources.rating_lines import split_rating_lines
from patternlab.streaming import jobs, ratings_table
from patternlab.streaming.io import table_stream
from tests.oracle import assert_same_rows, rows_of


def _chunks(df, order_col, parts):
    """Tag rows with one of ``parts`` consecutive chunks in ``order_col`` order (small test tables)."""
    return df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)) - 1)


def test_park_counts_stream_equals_batch(spark, sf):
    assert_same_rows(sp.treatment_stream_park_counts(spark, sf), sf, sp.TREATMENT_STREAM_PARK_COUNTS_SQL)


def test_plant_counts_stream_equals_batch(spark, sf):
    assert_same_rows(sp.plant_stream_state_counts(spark, sf), sf, sp.PLANT_STREAM_STATE_COUNTS_SQL)


def test_item_means_stream_equals_batch(spark, sf):
    assert_same_rows(sp.ratings_stream_item_means(spark, sf), sf, rp.STREAM_ITEM_MEANS_SQL)


def test_upsert_and_ingest_equal_batch_merge(spark, sf):
    assert_same_rows(sp.ratings_latest_upsert(spark, sf), sf, rp.LATEST_UPSERT_SQL)
    assert_same_rows(sp.ratings_stream_ingest(spark, sf), sf, rp.LATEST_UPSERT_SQL)


def test_stream_resumes_without_loss_or_double_count(spark, sf, scratch_dir):
    src = spark.read.parquet(f"{sf}/tree_treatments.parquet")
    staged = _chunks(src, "record_id", 4).persist()
    landing = os.path.join(scratch_dir, "landing")
    job = workspace.fresh_dir(spark, "test_resume")
    staged.where("_part < 2").drop("_part").repartition(2).write.parquet(landing)
    first = jobs.treatment_park_counts(table_stream(spark, landing, src.schema, 1), job)
    assert first.count() > 0
    staged.where("_part >= 2").drop("_part").repartition(2).write.mode("append").parquet(landing)
    again = jobs.treatment_park_counts(table_stream(spark, landing, src.schema, 1), job)
    want = rows_of(tp.park_counts_by_year(spark, sf))
    assert sorted(rows_of(again)) == sorted(want)


def test_ingest_replay_changes_nothing(spark, sf, scratch_dir):
    feed = spark.read.parquet(f"{sf}/rating_lines.parquet")
    landing = os.path.join(scratch_dir, "feed")
    feed.where("batch_id < 1000").write.parquet(landing)
    base = spark.read.parquet(f"{sf}/movie_ratings.parquet")
    job = workspace.fresh_dir(spark, "test_ingest")
    jobs.rating_ingest(base, table_stream(spark, landing, feed.schema, 1), job)
    # the rest of the feed, plus a re-delivery of lines already merged
    feed.where("batch_id >= 1000").write.mode("append").parquet(landing)
    feed.where("batch_id < 50").write.mode("append").parquet(landing)
    out = jobs.rating_ingest(base, table_stream(spark, landing, feed.schema, 1), job)
    good, bad = split_rating_lines(feed)
    want = rt.upsert_latest(base, good)
    assert sorted(rows_of(out.ratings)) == sorted(rows_of(want))
    assert out.quarantine.count() == bad.count() + bad.where("batch_id < 50").count()


def test_ratings_table_rewrites_only_touched_parts(spark):
    root = workspace.fresh_dir(spark, "test_ratings_table")
    rows = [(u, m, 3.0, 10) for u in range(40) for m in range(5)]
    ratings_table.create(spark.createDataFrame(rows + rows[:9], ratings_table.SCHEMA), root, parts=8)
    held = ratings_table.stored_parts(spark, root)
    update = spark.createDataFrame([(1, 1, 4.0, 11), (1, 1, 5.0, 9), (1, 1, 2.0, 11)], ratings_table.SCHEMA)
    ratings_table.merge(update, root, 1)
    after = ratings_table.stored_parts(spark, root)
    assert len(after) == 8 and sum(after[part] != held[part] for part in held) == 1
    want = sorted([r for r in rows if r[:2] != (1, 1)] + [(1, 1, 4.0, 11)])
    assert sorted(map(tuple, ratings_table.read(spark, root).collect())) == want
    ratings_table.merge(update.limit(0), root, 2)
    ratings_table.merge(spark.createDataFrame([(99, 1, 1.0, 1)], ratings_table.SCHEMA), root, 1)  # a version is merged once
    assert sorted(map(tuple, ratings_table.read(spark, root).collect())) == want


def test_stop_between_write_and_commit_loses_nothing(spark, monkeypatch):
    root = workspace.fresh_dir(spark, "test_ratings_stop")
    ratings_table.create(spark.createDataFrame([(1, 1, 3.0, 10), (2, 1, 3.0, 10)], ratings_table.SCHEMA), root)
    update = spark.createDataFrame([(1, 1, 4.0, 11), (3, 1, 2.0, 5)], ratings_table.SCHEMA)
    write = workspace.write_unit

    def stopped(df, unit, *rest):
        if "/versions/" in unit:
            raise KeyboardInterrupt
        return write(df, unit, *rest)

    monkeypatch.setattr(workspace, "write_unit", stopped)
    with pytest.raises(KeyboardInterrupt):
        ratings_table.merge(update, root, 1)
    assert ratings_table.read(spark, root).count() == 2
    monkeypatch.setattr(workspace, "write_unit", write)
    ratings_table.merge(update, root, 1)
    assert sorted(map(tuple, ratings_table.read(spark, root).collect())) == [(1, 1, 4.0, 11), (2, 1, 3.0, 10), (3, 1, 2.0, 5)]


def brute_daily_counts(rows, delay):
    """Per-batch processing in ascending batch_id, as the feed defines it."""
    by_batch = {}
    for b, ts in rows:
        by_batch.setdefault(b, []).append(ts)
    best = None
    counts, late = {}, 0
    for b in sorted(by_batch):
        wm = None if best is None else best - delay
        for ts in by_batch[b]:
            end = (ts // 86400 + 1) * 86400
            if wm is None or end > wm:
                counts[ts // 86400] = counts.get(ts // 86400, 0) + 1
            else:
                late += 1
        m = max(by_batch[b])
        best = m if best is None else max(best, m)
    return counts, late


def test_daily_counts_match_per_batch_processing(spark, sf, scratch_dir):
    feed = spark.read.parquet(f"{sf}/rating_lines.parquet")
    landing = os.path.join(scratch_dir, "feed")
    for lo, hi in [(0, 700), (700, 1500), (1500, 100000)]:
        feed.where(f"batch_id >= {lo} AND batch_id < {hi}").coalesce(1).write.mode("append").parquet(landing)
    job = workspace.fresh_dir(spark, "test_daily")
    res = jobs.daily_counts(table_stream(spark, landing, feed.schema, 1), job)
    good, _ = split_rating_lines(feed)
    counts, late = brute_daily_counts([(r.batch_id, r.ts) for r in good.select("batch_id", "ts").collect()], 172800)
    got = {(r.day.toordinal() - 719163): r.ratings for r in res.counts.collect()}
    assert got == counts
    assert res.late.collect()[0].late == late
    assert late > 0
    single = sp.ratings_stream_daily_counts(spark, sf)
    assert {(r.day.toordinal() - 719163): r.ratings for r in single.collect()} == counts


def test_days_are_written_once_when_the_watermark_passes_them(spark, scratch_dir):
    # Made-up feed: day, feed batch. Batch 3 goes on in the third file; its first line must not close day 1 for the rest.
    files = [[(0, 1), (1, 1), (1, 2)], [(3, 2), (0, 3), (1, 3), (9, 3)], [(1, 3), (2, 3)], [(2, 4), (9, 4), (8, 5)]]
    landing, job = os.path.join(scratch_dir, "feed"), workspace.fresh_dir(spark, "test_closed")
    closed = []
    for i in range(len(files)):
        lines = [(f"1::2::3.5::{day * 86400 + 5}", b) for day, b in files[i]] + [("no rating", 9)]
        feed = spark.createDataFrame(lines, "line string, batch_id long")
        feed.coalesce(1).write.mode("append").parquet(landing)
        res = jobs.daily_counts(table_stream(spark, landing, feed.schema, 1), job)
        seen = [(day * 86400 + 5, b) for f in files[: i + 1] for day, b in f]
        counts, late = brute_daily_counts([(b, ts) for ts, b in seen], 172800)
        assert {r.day.toordinal() - 719163: r.ratings for r in res.counts.collect()} == counts
        assert res.late.first().late == late
        closed.append({r.day.toordinal() - 719163: r.ratings for r in res.closed.collect()})
        assert len(closed[-1]) == res.closed.count()
    assert closed == [{}, {0: 1}, {0: 1}, {0: 1, 1: 4, 2: 1, 3: 1}]


def test_windowed_daily_counts_with_one_file_per_feed_batch(spark, sf, scratch_dir):
    # the first 60 feed batches (some lines arrive late), landed one file per batch in batch order
    feed = spark.read.parquet(f"{sf}/rating_lines.parquet")
    ids = sorted(r.batch_id for r in feed.select("batch_id").distinct().collect())[:60]
    landing = os.path.join(scratch_dir, "feed")
    for b in ids:
        feed.where(F.col("batch_id") == b).coalesce(1).write.mode("append").parquet(landing)
    small = feed.where(F.col("batch_id").isin(ids))
    job = workspace.fresh_dir(spark, "test_windowed")
    out = jobs.daily_counts_windowed(table_stream(spark, landing, feed.schema, 1), job)
    good, _ = split_rating_lines(small)
    counts, late = brute_daily_counts([(r.batch_id, r.ts) for r in good.select("batch_id", "ts").collect()], 172800)
    assert late > 0
    assert {(r.day.toordinal() - 719163): r.ratings for r in out.collect()} == counts


def test_snapshots_keep_running_counts_exact(spark, sf, scratch_dir):
    src = spark.read.parquet(f"{sf}/tree_treatments.parquet")
    staged = _chunks(src, "record_id", 6).persist()
    landing = os.path.join(scratch_dir, "landing")
    job = workspace.fresh_dir(spark, "test_snapshots")
    want = sorted(rows_of(tp.park_counts_by_year(spark, sf)))
    staged.where("_part < 3").drop("_part").repartition(3).write.parquet(landing)
    jobs.treatment_park_counts(table_stream(spark, landing, src.schema, 1), job, compact_after=2)
    staged.where("_part >= 3").drop("_part").repartition(3).write.mode("append").parquet(landing)
    out = jobs.treatment_park_counts(table_stream(spark, landing, src.schema, 1), job, compact_after=2)
    assert sorted(rows_of(out)) == want
    again = jobs.treatment_park_counts(table_stream(spark, landing, src.schema, 1), job, compact_after=2)
    assert sorted(rows_of(again)) == want
    assert len(workspace.list_units(spark, f"{job}/out/snapshot", "epoch=")) >= 1
