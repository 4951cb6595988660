"""Allowed lateness over many batches: none, some, and more than any row needs."""

from __future__ import annotations

import uuid

import pytest

from compare import check_against_sql, made_up_feed
from offertally.operators.watermark import flag_late_rows
from offertally.plans import stream_jobs
from offertally.plans.running import OFFER_STATS_BATCH_BACKFILL_SQL
from offertally.plans.stream_jobs import (OFFER_STATS_STREAM_JOB_SQL, late_corrections_sql,
                                          offer_stats_late_corrections)
from offertally.sources.replay import stage_chunks
from offertally.streaming.corrected_stream import run_corrected_stream


@pytest.mark.parametrize("lateness, same_as", [(0, OFFER_STATS_STREAM_JOB_SQL), (600, OFFER_STATS_BATCH_BACKFILL_SQL), (60, None)])
def test_corrections_over_many_batches(spark, sf0001, lateness, same_as):
    got = offer_stats_late_corrections(spark, sf0001, lateness, rows_per_chunk=300).cache()
    check_against_sql(got, sf0001, late_corrections_sql(lateness), 3)
    if same_as:
        check_against_sql(got.drop("late_count"), sf0001, same_as, 3)


def test_state_parts_follow_the_cores(spark):
    name, before = "spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set(name, "40")
    try:
        root = f"{spark.sparkContext.getCheckpointDir()}/tests/{uuid.uuid4().hex}"
        feed = flag_late_rows(made_up_feed(spark)).drop("watermark", "window_start")
        stage_chunks(feed, f"{root}/stage", 10_000)
        run_corrected_stream(spark, f"{root}/stage", root)
    finally:
        spark.conf.set(name, before)
    state = spark.read.format("state-metadata").load(f"{root}/checkpoint")
    assert {r.numPartitions for r in state.collect()} == {spark.sparkContext.defaultParallelism}


def test_each_result_is_sent_once(spark):
    root = f"{spark.sparkContext.getCheckpointDir()}/tests/{uuid.uuid4().hex}"
    feed = flag_late_rows(made_up_feed(spark)).drop("watermark", "window_start")
    stage_chunks(feed, f"{root}/stage", 700)
    sent = run_corrected_stream(spark, f"{root}/stage", root)
    assert sent.count() == sent.dropDuplicates(["window_ms", "district", "type", "n"]).count() > 0


def test_lateness_is_worked_out_once(spark, odd_dir, monkeypatch):
    fed = []

    def staged(feed, *args):
        fed.append(feed)
        return stage_chunks(feed, *args)

    monkeypatch.setattr(stream_jobs, "stage_chunks", staged)
    got = offer_stats_late_corrections(spark, odd_dir)
    assert "Window" not in fed[0]._jdf.queryExecution().optimizedPlan().toString()
    # The odd tables have null and empty keys, rows sent again and areas of zero.
    check_against_sql(got, odd_dir, late_corrections_sql(), 3)
