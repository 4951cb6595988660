"""The stream job: many micro-batches, retries, restarts and its text output."""

from __future__ import annotations

import os
import time
import uuid

import pytest
from pyspark.sql import functions as F

from compare import assert_same, check_against_sql, made_up_feed, rows_of
from offertally.plans.csv_jobs import csv_ragged_records
from offertally.plans.partials import RUNNING_STATE_UPSERT_SQL, apply_deliveries
from offertally.plans.stream_jobs import (OFFER_STATS_STREAM_JOB_SQL, OFFER_STATS_UPDATE_STREAM_SQL,
                                          csv_file_stream_quarantine)
from offertally.plans import stream_jobs
from offertally.streaming import running_stream
from offertally.operators.watermark import flag_late_rows
from offertally.sources.replay import stage_chunks
from offertally.sources.tables import listings, state_snapshots, window_partials
from offertally.streaming.event_time_stream import run_event_time_stream
from offertally.streaming.running_stream import (RunningStatsBatch, read_lines, read_manifest,
                                                 read_results, read_state, read_state_history,
                                                 run_running_stream)
from offertally.streaming.update_stream import latest_per_key, start_updates

FEED = ["seq", "received_at", "price", "living_area", "district", "type"]


def _root(spark) -> str:
    return f"{spark.sparkContext.getCheckpointDir()}/tests/{uuid.uuid4().hex}"


def test_many_batches_match_one_pass(spark, odd_dir):
    feed = listings(spark, odd_dir).select(*FEED)
    job = run_running_stream(feed, _root(spark), rows_per_chunk=max(1, feed.count() // 5))
    check_against_sql(read_results(spark, job), odd_dir, OFFER_STATS_STREAM_JOB_SQL, 3)


def test_restart_and_retry_add_nothing_twice(spark, sf0001):
    feed = listings(spark, sf0001).select(*FEED)
    root = _root(spark)
    chunks = stage_chunks(feed, f"{root}/stage", max(1, feed.count() // 4))
    staged = spark.read.parquet(f"{root}/stage")
    first = RunningStatsBatch(root)
    first(staged.where(F.col("chunk") == 0), 0)
    # A new job object on the same folder continues from the committed state,
    # and a batch delivered again (same id) changes nothing.
    second = RunningStatsBatch(root)
    for k in range(1, chunks):
        second(staged.where(F.col("chunk") == k), k)
        second(staged.where(F.col("chunk") == k), k)
    results = read_results(spark, second)
    check_against_sql(results, sf0001, OFFER_STATS_STREAM_JOB_SQL, 3)
    assert read_lines(spark, second).count() == results.count()


def test_lines_sit_in_the_hour_of_their_window_end(spark, sf0001):
    feed = listings(spark, sf0001).select(*FEED)
    job = run_running_stream(feed, _root(spark))
    results = read_results(spark, job)
    want = results.select(
        F.date_format(results.window_start + F.expr("INTERVAL 30 SECONDS"), "yyyy-MM-dd--HH")
        .alias("bucket"), "district", "type", "offer_count")
    got = read_lines(spark, job).select("bucket", F.split("line", ",").alias("p"))
    got = got.select("bucket", F.col("p")[0].alias("district"), F.col("p")[1].alias("type"),
                     F.col("p")[5].cast("bigint").alias("offer_count"))
    want = want.na.fill("null", ["district", "type"])
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_files_roll_at_the_byte_limit(spark, sf0001):
    feed = listings(spark, sf0001).select(*FEED)
    root = _root(spark)
    stage_chunks(feed, f"{root}/stage", feed.count() + 1)
    job = RunningStatsBatch(root, max_file_bytes=4096)
    job(spark.read.parquet(f"{root}/stage"), 0)
    manifest = read_manifest(spark, job).collect()
    assert len(manifest) > 1
    assert all(r["n_bytes"] <= 4096 for r in manifest)
    assert len({r["file_path"] for r in manifest}) == len(manifest)
    assert sum(r["n_lines"] for r in manifest) == read_results(spark, job).count()
    sizes = {r["file_path"]: r["n_bytes"] for r in manifest}
    for path, size in sizes.items():
        assert os.path.getsize(path.replace("file:", "")) == size


def test_failed_attempt_leaves_nothing_behind(spark, sf0001):
    feed = listings(spark, sf0001).select(*FEED)
    root = _root(spark)
    chunks = stage_chunks(feed, f"{root}/stage", max(1, feed.count() // 2))
    staged = spark.read.parquet(f"{root}/stage")
    job = RunningStatsBatch(root)
    job(staged.where(F.col("chunk") == 0), 0)

    class Lost(Exception):
        pass

    def lose_commit(*args, **kwargs):
        raise Lost()

    # An attempt that dies after writing its files but before its commit.
    import offertally.streaming.running_stream as running_stream
    publish = running_stream.publish_marker
    running_stream.publish_marker = lose_commit
    try:
        job(staged.where(F.col("chunk") == 1), 1)
    except Lost:
        pass
    finally:
        running_stream.publish_marker = publish
    for k in range(1, chunks):
        job(staged.where(F.col("chunk") == k), k)
    results = read_results(spark, job)
    check_against_sql(results, sf0001, OFFER_STATS_STREAM_JOB_SQL, 3)
    assert read_lines(spark, job).count() == results.count()


def test_replay_takes_every_row_once_in_order(spark, odd_dir):
    got = stream_jobs.replay_stream(spark, odd_dir, rate=37, paced=False)
    check_against_sql(got, odd_dir, stream_jobs.REPLAY_STREAM_SQL.replace("1000", "37"), 2)


def test_input_out_of_order_or_after_the_end_stops_the_job(spark, sf0001):
    feed = listings(spark, sf0001).select(*FEED)
    root = _root(spark)
    chunks = stage_chunks(feed, f"{root}/stage", max(1, feed.count() // 2))
    staged = spark.read.parquet(f"{root}/stage")
    job = RunningStatsBatch(root)
    with pytest.raises(ValueError, match="out of order"):
        job(staged.where(F.col("chunk") == 1), 0)
    for k in range(chunks):
        job(staged.where(F.col("chunk") == k), k)
    with pytest.raises(ValueError, match="after the end"):
        job(staged.where(F.col("chunk") == 0), chunks)


def test_empty_feed_gives_no_results(spark, sf0001):
    job = run_running_stream(listings(spark, sf0001).select(*FEED).limit(0), _root(spark))
    assert read_results(spark, job).count() == read_lines(spark, job).count() == read_manifest(spark, job).count() == 0


def test_live_stream_counts_rows_that_arrive_later(spark, sf0001):
    root = _root(spark)
    feed = listings(spark, sf0001).select(*FEED)
    half = feed.agg(F.expr("percentile(seq, 0.5)")).first()[0]
    feed.where(F.col("seq") <= half).write.parquet(f"{root}/in/a")
    stream = spark.readStream.schema(feed.schema).option("recursiveFileLookup", "true").parquet(f"{root}/in")
    query = start_updates(stream, root, trigger_seconds=1)
    query.processAllAvailable()
    feed.where(F.col("seq") > half).write.parquet(f"{root}/in/b")
    query.processAllAvailable()
    query.stop()
    check_against_sql(latest_per_key(spark, f"{root}/updates"), sf0001, OFFER_STATS_UPDATE_STREAM_SQL, 2)


def test_deliveries_are_applied_once(spark, sf0001):
    partials, state = window_partials(spark, sf0001), state_snapshots(spark, sf0001)
    base = _root(spark)
    apply_deliveries(partials.where("partial_id % 2 = 0"), base, state)
    both = apply_deliveries(partials, base, state)
    again = apply_deliveries(partials, base, state)
    check_against_sql(both, sf0001, RUNNING_STATE_UPSERT_SQL, 2)
    assert again.exceptAll(both).count() == both.exceptAll(again).count() == 0


def test_csv_stream_sets_ragged_records_aside(spark, sf0001):
    got = csv_file_stream_quarantine(spark, sf0001).drop("batch_id")
    want = csv_ragged_records(spark, sf0001)
    assert got.count() == want.count() > 0
    assert got.exceptAll(want.select(*got.columns)).count() == 0


def test_event_time_windows_close_once_and_match_the_stream_job(spark, sf0001):
    flagged = flag_late_rows(listings(spark, sf0001).select(*FEED))
    root = _root(spark)
    # Without late rows both jobs count the same offers.
    flagged.where(~F.col("late")).select(*FEED).write.parquet(f"{root}/feed")
    feed = spark.read.parquet(f"{root}/feed")
    stage_chunks(feed, f"{root}/stage", max(1, feed.count() // 3))
    first = run_event_time_stream(spark, f"{root}/stage", root).collect()
    again = run_event_time_stream(spark, f"{root}/stage", root)
    assert len(first) == again.count()
    check_against_sql(again, sf0001, OFFER_STATS_STREAM_JOB_SQL, 3)
    times = spark.read.parquet(f"{root}/batch_times").where("input_rows > 0")
    assert times.select("batch_id").distinct().count() >= 3


def test_lines_are_written_out_on_every_core(spark, monkeypatch):
    tasks, lines_of = [], running_stream.result_lines
    monkeypatch.setattr(running_stream, "result_lines",
                        lambda results, keys: tasks.append(results.rdd.getNumPartitions()) or lines_of(results, keys))
    run_running_stream(made_up_feed(spark), _root(spark))
    assert tasks == [spark.sparkContext.defaultParallelism]


def test_markers_are_looked_through_once(spark, monkeypatch):
    calls, latest = [], running_stream.latest_marker
    monkeypatch.setattr(running_stream, "latest_marker", lambda *a: calls.append(a) or latest(*a))
    run_running_stream(made_up_feed(spark), _root(spark), rows_per_chunk=500, write_lines=False)
    assert len(calls) == 1


def test_few_rows_are_late_by_the_same_rule(spark):
    few, many = flag_late_rows(made_up_feed(spark), few=True), flag_late_rows(made_up_feed(spark))
    assert few.exceptAll(many.select(few.columns)).isEmpty() and few.where("late").count() > 0


def test_late_rows_over_many_blocks(spark):
    n = F.col("id")
    # Every 1,000th offer of this made-up feed comes 100 seconds late.
    feed = spark.range(150_000).select(
        n.alias("seq"), F.timestamp_seconds(n / 100 + 1000 - F.when(n % 1000 == 0, 100).otherwise(0)).alias("received_at"),
        F.lit("a").alias("district"), F.lit("b").alias("type"), F.lit(1e5).alias("price"), F.lit(50.0).alias("living_area"))
    job = run_running_stream(feed, _root(spark), rows_per_chunk=140_000, write_lines=False, keep_late=True)
    late = flag_late_rows(feed).where("late").select("seq", "watermark")
    found = running_stream.read_late(spark, job).select("seq", "watermark_at")
    assert found.count() == late.count() > 100 and found.exceptAll(late).isEmpty()


def test_watermark_needs_no_join(spark):
    flagged = flag_late_rows(made_up_feed(spark), initial=F.lit(None).cast("timestamp"), in_blocks=True)
    assert "Join" not in flagged._jdf.queryExecution().optimizedPlan().toString()


def test_jobs_on_one_feed_store_its_sums_once(spark):
    # Made-up totals: each job starts with other ones, of a key in the feed, a null key and a key of its own.
    saved = spark.range(9).selectExpr(
        "concat('job', id % 3) AS job_id", "element_at(array('d1', null, 'gone'), int(id div 3 + 1)) AS district",
        "'flat' AS type", "id * 1e5 AS sum_price", "id * 50D AS sum_area", "id * 2e3 AS sum_ratio", "id AS n",
        "CAST(null AS timestamp) AS last_window_start")
    feed = made_up_feed(spark).withColumn("district", F.expr("nullif(district, 'd2')"))
    shared = run_running_stream(feed, _root(spark), initial=saved, jobs=saved.select("job_id").distinct(),
                                rows_per_chunk=1000, write_lines=False)
    alone = run_running_stream(feed, _root(spark), initial=saved.where("job_id = 'job1'"), rows_per_chunk=1000,
                               write_lines=False)
    assert spark.read.parquet(shared.results_dir).count() == spark.read.parquet(alone.results_dir).count()
    for read, keys in ((read_results, 3), (read_state, 2)):
        want = read(spark, alone)
        assert_same(rows_of(read(spark, shared).where("job_id = 'job1'"), want.columns), rows_of(want), keys)
    history = read_state_history(spark, shared)
    assert history.where("district = 'd1' AND type = 'flat'").select("job_id", "n").distinct().count() >= 3
