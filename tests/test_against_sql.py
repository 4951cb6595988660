"""Every job with a SQL statement of its result agrees with DuckDB on it.

Run over the smallest tables and over the odd tables (nulls, NaN, signed
zeros, repeated rows and keys).
"""

from __future__ import annotations

import pytest

from compare import check_against_sql
from offertally.plans import (feed_quality, final_stats, lateness, market, partials, price_levels,
                              replay_jobs, result_log_jobs, row_ops, running, state_jobs, stream_jobs)

# (job, SQL statement, number of leading key columns)
CASES = {
    "district_type_stats": (final_stats.district_type_stats, final_stats.DISTRICT_TYPE_STATS_SQL, 2),
    "district_type_stats_all": (final_stats.district_type_stats_all,
                                final_stats.DISTRICT_TYPE_STATS_ALL_SQL, 2),
    "district_stats": (final_stats.district_stats, final_stats.DISTRICT_STATS_SQL, 1),
    "city_type_stats": (final_stats.city_type_stats, final_stats.CITY_TYPE_STATS_SQL, 2),
    "town_type_stats": (final_stats.town_type_stats, final_stats.TOWN_TYPE_STATS_SQL, 2),
    "finite_price_per_sqm_stats": (final_stats.finite_price_per_sqm_stats,
                                   final_stats.FINITE_PRICE_PER_SQM_STATS_SQL, 2),
    "window_offer_stats": (final_stats.window_offer_stats, final_stats.WINDOW_OFFER_STATS_SQL, 3),
    "avg_price": (final_stats.avg_price, final_stats.AVG_PRICE_SQL, 2),
    "avg_living_area": (final_stats.avg_living_area, final_stats.AVG_LIVING_AREA_SQL, 2),
    "avg_price_per_sqm": (final_stats.avg_price_per_sqm, final_stats.AVG_PRICE_PER_SQM_SQL, 2),
    "offer_count": (final_stats.offer_count, final_stats.OFFER_COUNT_SQL, 2),
    "group_by_keys": (final_stats.group_by_keys, final_stats.GROUP_BY_KEYS_SQL, 2),
    "drop_incomplete": (row_ops.drop_incomplete, row_ops.DROP_INCOMPLETE_SQL, 1),
    "threshold_filter_any": (row_ops.threshold_filter_any, row_ops.THRESHOLD_FILTER_ANY_SQL, 1),
    "threshold_filter_all": (row_ops.threshold_filter_all, row_ops.THRESHOLD_FILTER_ALL_SQL, 1),
    "price_per_sqm": (row_ops.price_per_sqm, row_ops.PRICE_PER_SQM_SQL, 1),
    "tumbling_window": (row_ops.tumbling_window, row_ops.TUMBLING_WINDOW_SQL, 1),
    "partial_sums": (running.partial_sums, running.PARTIAL_SUMS_SQL, 3),
    "offer_stats_batch_backfill": (running.offer_stats_batch_backfill,
                                   running.OFFER_STATS_BATCH_BACKFILL_SQL, 3),
    "nonfinite_stat_keys": (running.nonfinite_stat_keys, running.NONFINITE_STAT_KEYS_SQL, 2),
    "monotonic_watermark": (lateness.monotonic_watermark, lateness.MONOTONIC_WATERMARK_SQL, 1),
    "late_row_counts": (lateness.late_row_counts, lateness.LATE_ROW_COUNTS_SQL, 1),
    "late_row_quarantine": (lateness.late_row_quarantine, lateness.LATE_ROW_QUARANTINE_SQL, 1),
    "late_row_impact": (lateness.late_row_impact, lateness.LATE_ROW_IMPACT_SQL, 2),
    "offer_rejection_counts": (lateness.offer_rejection_counts,
                               lateness.OFFER_REJECTION_COUNTS_SQL, 2),
    "window_throughput": (lateness.window_throughput, lateness.WINDOW_THROUGHPUT_SQL, 1),
    "merge_partials": (partials.merge_partials, partials.MERGE_PARTIALS_SQL, 3),
    "finalize_averages": (partials.finalize_averages, partials.FINALIZE_AVERAGES_SQL, 3),
    "running_stats": (partials.running_stats, partials.RUNNING_STATS_SQL, 3),
    "partials_key_totals": (partials.partials_key_totals, partials.PARTIALS_KEY_TOTALS_SQL, 2),
    "partials_redelivery_check": (partials.partials_redelivery_check,
                                  partials.PARTIALS_REDELIVERY_CHECK_SQL, 1),
    "running_state_upsert": (partials.running_state_upsert, partials.RUNNING_STATE_UPSERT_SQL, 2),
    "stamp_arrival_time": (replay_jobs.stamp_arrival_time, replay_jobs.STAMP_ARRIVAL_TIME_SQL, 1),
    "result_line_parse": (result_log_jobs.result_line_parse, result_log_jobs.RESULT_LINE_PARSE_SQL, 3),
    "result_log_current_view": (result_log_jobs.result_log_current_view,
                                result_log_jobs.RESULT_LOG_CURRENT_VIEW_SQL, 3),
    "result_log_by_hour": (result_log_jobs.result_log_by_hour, result_log_jobs.RESULT_LOG_BY_HOUR_SQL, 2),
    "state_from_result_log": (result_log_jobs.state_from_result_log,
                              result_log_jobs.STATE_FROM_RESULT_LOG_SQL, 3),
    "result_log_compaction": (result_log_jobs.result_log_compaction,
                              result_log_jobs.RESULT_LOG_COMPACTION_SQL, 4),
    "result_log_gaps": (result_log_jobs.result_log_gaps, result_log_jobs.RESULT_LOG_GAPS_SQL, 2),
    "state_current_stats": (state_jobs.state_current_stats, state_jobs.STATE_CURRENT_STATS_SQL, 2),
    "listings_state_upsert": (state_jobs.listings_state_upsert, state_jobs.LISTINGS_STATE_UPSERT_SQL, 2),
    "listing_redeliveries": (feed_quality.listing_redeliveries, feed_quality.LISTING_REDELIVERIES_SQL, 1),
    "offer_stats_stream_job": (stream_jobs.offer_stats_stream_job,
                               stream_jobs.OFFER_STATS_STREAM_JOB_SQL, 3),
    "offer_stats_stream_job_all": (stream_jobs.offer_stats_stream_job_all,
                                   stream_jobs.OFFER_STATS_STREAM_JOB_ALL_SQL, 3),
    "offer_stats_town_stream": (stream_jobs.offer_stats_town_stream,
                                stream_jobs.OFFER_STATS_TOWN_STREAM_SQL, 3),
    "offer_stats_restart": (stream_jobs.offer_stats_restart, stream_jobs.OFFER_STATS_RESTART_SQL, 3),
    "offer_stats_replayed_at_rate": (stream_jobs.offer_stats_replayed_at_rate,
                                     stream_jobs.OFFER_STATS_REPLAYED_AT_RATE_SQL, 3),
    "offer_stats_update_stream": (stream_jobs.offer_stats_update_stream,
                                  stream_jobs.OFFER_STATS_UPDATE_STREAM_SQL, 2),
    "offer_stats_resume_from_log": (stream_jobs.offer_stats_resume_from_log,
                                    stream_jobs.OFFER_STATS_RESUME_FROM_LOG_SQL, 3),
    "stream_state_history": (stream_jobs.stream_state_history, stream_jobs.STREAM_STATE_HISTORY_SQL, 4),
    "offer_stats_keyed_state": (stream_jobs.offer_stats_keyed_state, stream_jobs.OFFER_STATS_STREAM_JOB_SQL, 3),
    "offer_stats_late_corrections": (stream_jobs.offer_stats_late_corrections,
                                     stream_jobs.OFFER_STATS_LATE_CORRECTIONS_SQL, 3),
    "offer_market_comparison": (market.offer_market_comparison, market.OFFER_MARKET_COMPARISON_SQL, 4),
    "offer_quartiles": (price_levels.offer_quartiles, price_levels.OFFER_QUARTILES_SQL, 2),
    "monthly_price_trend": (price_levels.monthly_price_trend, price_levels.MONTHLY_PRICE_TREND_SQL, 3),
    "replay_stream": (stream_jobs.replay_stream, stream_jobs.REPLAY_STREAM_SQL, 2),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_small_tables(spark, sf0001, name):
    job, sql, keys = CASES[name]
    check_against_sql(job(spark, sf0001), sf0001, sql, keys)


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_tables(spark, odd_dir, name):
    job, sql, keys = CASES[name]
    check_against_sql(job(spark, odd_dir), odd_dir, sql, keys)
