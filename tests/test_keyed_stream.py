"""Running statistics on keyed state: many batches, a restart, a saved start and the state itself."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from compare import assert_same, check_against_sql, rows_of
from offertally.operators.watermark import flag_late_rows
from offertally.plans.stream_jobs import OFFER_STATS_RESTART_SQL, OFFER_STATS_STREAM_JOB_SQL
from offertally.sources.replay import stage_chunks
from offertally.sources.tables import listings, state_snapshots
from offertally.streaming.keyed_stream import current_totals, rocksdb_state, run_keyed_stream, start_keyed_stream
from offertally.streaming.running_stream import run_running_stream, read_state

FEED = ["seq", "received_at", "price", "living_area", "district", "type"]


def _staged(spark, tables_dir, chunks):
    root = f"{spark.sparkContext.getCheckpointDir()}/tests/{uuid.uuid4().hex}"
    flag_late_rows(listings(spark, tables_dir).select(*FEED)).where(~F.col("late")).select(*FEED).write.parquet(f"{root}/feed")
    feed = spark.read.parquet(f"{root}/feed")
    stage_chunks(feed, f"{root}/stage", feed.count() // chunks + 1)
    return root


def test_many_batches_and_the_state_they_leave(spark, sf0001):
    root = _staged(spark, sf0001, 4)
    check_against_sql(run_keyed_stream(spark, f"{root}/stage", root), sf0001, OFFER_STATS_STREAM_JOB_SQL, 3)
    job = run_running_stream(listings(spark, sf0001).select(*FEED), f"{root}/other", write_lines=False)
    columns = ["district", "type", "sum_price", "sum_area", "sum_ratio", "n"]
    assert_same(rows_of(current_totals(spark, root), columns), rows_of(read_state(spark, job), columns), 2)


def test_a_stopped_job_continues(spark, odd_dir):
    root = _staged(spark, odd_dir, 5)
    schema = spark.read.parquet(f"{root}/stage").schema
    one_file = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("maxFileAge", "36500d").parquet(f"{root}/stage")
    query = start_keyed_stream(one_file, root, trigger_seconds=1)
    while query.isActive and not (query.lastProgress and query.lastProgress["batchId"] >= 1):
        query.awaitTermination(0.2)
    query.stop()
    check_against_sql(run_keyed_stream(spark, f"{root}/stage", root), odd_dir, OFFER_STATS_STREAM_JOB_SQL, 3)


def test_saved_totals_to_start_from(spark, sf0001):
    root = _staged(spark, sf0001, 2)
    got = run_keyed_stream(spark, f"{root}/stage", root, initial=state_snapshots(spark, sf0001))
    check_against_sql(got, sf0001, OFFER_STATS_RESTART_SQL, 3)


def test_state_has_no_more_parts_than_cores(spark):
    name, before = "spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions")
    for asked, given in (("500", str(spark.sparkContext.defaultParallelism)), ("2", "2")):
        spark.conf.set(name, asked)
        try:
            with rocksdb_state(spark):
                assert spark.conf.get(name) == given
            assert spark.conf.get(name) == asked
        finally:
            spark.conf.set(name, before)
