"""Compaction of the text log: bounded files, whole versions, no lost line."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import functions as F

from offertally.operators.result_log import valid_lines
from offertally.plans.result_log_jobs import compact_log, log_gaps
from offertally.sinks.tables import read_committed
from offertally.sources.tables import stat_lines


def test_compacted_files_are_bounded_and_replace_the_old_ones(spark, sf0001):
    base = f"{spark.sparkContext.getCheckpointDir()}/tests/{uuid.uuid4().hex}"
    valid = valid_lines(stat_lines(spark, sf0001)).select("job_id", "batch_id", "line_no", "bucket", "line")
    first = compact_log(valid, base, max_bytes=8192)
    second = compact_log(valid, base)
    assert first != second
    now = read_committed(spark, base).select("job_id", "batch_id", "line_no", F.col("bucket").cast("string"), "line")
    assert now.exceptAll(valid).count() == valid.exceptAll(now).count() == 0
    sizes = [os.path.getsize(os.path.join(folder, name)) for folder, _, names in os.walk(first.removeprefix("file:"))
             for name in names if name.endswith(".parquet")]
    assert len(sizes) > 1 and max(sizes) <= 8192
    buckets = valid.select("bucket").distinct().count()
    files = now.select(F.input_file_name().alias("f")).distinct().count()
    assert buckets <= files <= 2 * buckets


def test_gaps_span_days_and_ignore_batches_without_windows(spark):
    rows = [("a", "2026-03-01 00:00:00", 1), ("a", "2026-03-03 00:00:30", 2), ("a", "2026-03-02 00:00:00", 0),
            ("a", None, 0), ("b", "2026-03-01 00:00:00", 1), ("c", "2026-03-01 00:00:00", 0)]
    commits = spark.createDataFrame(rows, "job_id string, at string, lines long").select(
        "job_id", F.to_timestamp("at").alias("window_start"), "lines")
    gaps = log_gaps(commits)
    assert gaps.count() == gaps.distinct().count() == 2 * 2880
    assert [(r["job_id"], str(r["window_start"])) for r in gaps.where("committed").withColumn(
        "window_start", F.col("window_start").cast("string")).collect()] == [("a", "2026-03-02 00:00:00")]
