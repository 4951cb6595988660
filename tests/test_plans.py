"""Plan shape: built-in expressions only, pruned scans, no single-task input."""

from __future__ import annotations

import re

import pytest

from offertally.plans import csv_jobs, final_stats, lateness, partials, row_ops, running

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "FlatMapGroupsInArrow", "MapInArrow")

JOBS = {
    "district_type_stats": final_stats.district_type_stats,
    "window_offer_stats": final_stats.window_offer_stats,
    "partial_sums": running.partial_sums,
    "offer_stats_batch_backfill": running.offer_stats_batch_backfill,
    "monotonic_watermark": lateness.monotonic_watermark,
    "merge_partials": partials.merge_partials,
    "running_stats": partials.running_stats,
    "threshold_filter_any": row_ops.threshold_filter_any,
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_in_the_plan(spark, sf0001, name):
    plan = _plan(JOBS[name](spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_final_stats_read_four_columns_with_pushed_null_checks(spark, sf0001):
    plan = _plan(final_stats.district_type_stats(spark, sf0001))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert sorted(f.split(":")[0] for f in schema.split(",")) == [
        "district", "living_area", "price", "type"]
    assert "IsNotNull(price)" in plan and "IsNotNull(living_area)" in plan


@pytest.mark.parametrize("name", ["district_type_stats", "partial_sums", "merge_partials",
                                  "threshold_filter_any"])
def test_no_single_partition_exchange(spark, sf0001, name):
    assert "SinglePartition" not in _plan(JOBS[name](spark, sf0001))


def test_watermark_gathers_only_block_summaries(spark, sf0001):
    plan = _plan(lateness.monotonic_watermark(spark, sf0001))
    for match in re.finditer(r"Exchange SinglePartition.*\n(.*)", plan):
        assert "HashAggregate" in match.group(1), plan


def test_csv_parse_reads_and_shuffles_its_lines_once_per_use(spark, sf0001):
    parsed = csv_jobs.csv_scan_by_header(spark, sf0001)
    parsed.collect()
    final = _plan(parsed).split("== Initial Plan ==")[0]
    assert final.count("FileScan") <= 2
    assert len(re.findall(r"- Exchange ", final)) <= 8
