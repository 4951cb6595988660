"""Laws the running statistics obey, checked on the small and the odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import assert_same, rows_of
from offertally.operators.aggregates import merge_partials
from offertally.plans import final_stats, partials, running, stream_jobs
from offertally.sources.tables import window_partials

TABLE_SETS = ["sf0001", "odd_dir"]
KEYS = ["district", "type"]


def _last_per_key(df):
    w = Window.partitionBy(*KEYS).orderBy(F.col("window_start").desc())
    return df.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r", "window_start")


@pytest.mark.parametrize("tables", TABLE_SETS)
def test_last_row_per_key_is_the_final_statistics(spark, request, tables):
    folder = request.getfixturevalue(tables)
    last = _last_per_key(running.offer_stats_batch_backfill(spark, folder))
    final = final_stats.district_type_stats(spark, folder)
    assert_same(rows_of(last, final.columns), rows_of(final), 2)


@pytest.mark.parametrize("tables", TABLE_SETS)
def test_counts_rise_strictly_per_key(spark, request, tables):
    folder = request.getfixturevalue(tables)
    for df in (running.offer_stats_batch_backfill(spark, folder),
               stream_jobs.offer_stats_stream_job(spark, folder)):
        w = Window.partitionBy(*KEYS).orderBy("window_start")
        bad = df.withColumn("_prev", F.lag("offer_count").over(w)).where(
            F.col("_prev") >= F.col("offer_count"))
        assert bad.count() == 0


@pytest.mark.parametrize("tables", TABLE_SETS)
def test_both_thresholds_keep_a_subset(spark, request, tables):
    folder = request.getfixturevalue(tables)
    every = stream_jobs.offer_stats_stream_job(spark, folder).select("window_start", *KEYS)
    both = stream_jobs.offer_stats_stream_job_all(spark, folder).select("window_start", *KEYS)
    assert both.exceptAll(every).count() == 0


@pytest.mark.parametrize("tables", TABLE_SETS)
def test_merging_any_split_gives_the_same_rows(spark, request, tables):
    folder = request.getfixturevalue(tables)
    delivered = window_partials(spark, folder)
    whole = partials.merge_partials(spark, folder)
    split = F.abs(F.hash("partial_id")) % 3
    parts = [merge_partials(delivered.where(split == k)) for k in range(3)]
    first = parts[0].unionByName(parts[1]).unionByName(parts[2])
    again = first.groupBy("window_start", *KEYS).agg(
        F.sum("sum_price").alias("sum_price"), F.sum("sum_area").alias("sum_area"),
        F.sum("sum_ratio").alias("sum_ratio"), F.sum("n").cast("bigint").alias("n"))
    assert_same(rows_of(again, whole.columns), rows_of(whole), 3)
