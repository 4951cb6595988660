"""Jobs over delivered window partials (sums and counts from upstream shards).

A partial is one shard's sums for one 30 s window and key.  A repeated
``partial_id`` is a redelivery of an identical row and counts once.  The
de-duplication is a ``dropDuplicates`` on the id (hash-partitioned on a
unique column, so it does not skew); merging is a map-side combined
``groupBy`` on the window and key.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offertally.operators.aggregates import cumulative_stats, upsert_totals
from offertally.operators.aggregates import finalize_averages as finalize
from offertally.operators.aggregates import merge_partials as merge
from offertally.session import new_run_dir
from offertally.sinks.tables import VERSIONS, markers, publish_marker
from offertally.sources.tables import state_snapshots, window_partials

KEYS = ["district", "type"]


def merge_partials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals per (window_start, district, type), groups of n = 0 included."""
    return merge(window_partials(spark, tables_dir), KEYS)


def finalize_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Averages per (window_start, district, type) of the merged partials."""
    return finalize_averages_of(merge_partials(spark, tables_dir))


def finalize_averages_of(merged: DataFrame) -> DataFrame:
    return finalize(merged, KEYS)


def running_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time averages per key as each of its windows closes."""
    merged = merge_partials(spark, tables_dir).where(F.col("n") > 0)
    return cumulative_stats(merged, KEYS)


def partials_key_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final statistics per key from all shards' partials."""
    merged = merge(window_partials(spark, tables_dir), KEYS, by_window=False)
    return finalize(merged, KEYS, by_window=False, count_name="n_total")


def partials_redelivery_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partial ids delivered more than once, with their number of copies."""
    return (window_partials(spark, tables_dir).groupBy("partial_id")
            .agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1))


def running_state_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved state plus newly delivered partials, per key."""
    state = state_snapshots(spark, tables_dir)
    base = new_run_dir(spark, "partials-state")
    return apply_deliveries(window_partials(spark, tables_dir), base, state)


def apply_deliveries(partials: DataFrame, base: str, initial: DataFrame, keys=KEYS) -> DataFrame:
    """Add the partials not applied before to the state table under ``base``; return the new state.

    ``initial`` is the state before the first call.  Each version holds the state
    and the ids it added, and both count from the moment its marker is published,
    so applying the same deliveries again changes nothing.
    """
    spark = partials.sparkSession
    versions = [text.strip() for _, text in markers(spark, f"{base}/{VERSIONS}")]
    if versions:
        initial = spark.read.parquet(f"{versions[-1]}/state")
        applied = spark.read.parquet(*[f"{v}/applied" for v in versions])
        partials = partials.join(applied, "partial_id", "left_anti")
    stamp = f"{len(versions):015d}"
    version = f"{base}/v-{stamp}-{uuid.uuid4().hex}"
    upsert_state_with_partials(initial, partials, keys).write.parquet(f"{version}/state")
    partials.select("partial_id").distinct().write.parquet(f"{version}/applied")
    publish_marker(spark, f"{base}/{VERSIONS}", stamp, version)
    return spark.read.parquet(f"{version}/state")


def upsert_state_with_partials(state: DataFrame, partials: DataFrame, keys=KEYS) -> DataFrame:
    """New all-time sums, count and last window per key.

    The last window counts only windows whose partials hold offers; keys
    whose total count stays 0 give no row.
    """
    merged = merge(partials, keys)
    delta = merged.select(
        *keys, "sum_price", "sum_area", "sum_ratio", "n",
        F.when(F.col("n") > 0, F.col("window_start")).alias("last_window_start"))
    out = upsert_totals(state, delta, keys)
    return out.where(F.col("n") > 0)


_DEDUP = "(SELECT DISTINCT * FROM window_partials)"
MERGE_PARTIALS_SQL = f"""
SELECT window_start, district, type, sum(sum_price) AS sum_price, sum(sum_area) AS sum_area,
       sum(sum_ratio) AS sum_ratio, sum(n)::BIGINT AS n
FROM {_DEDUP} p GROUP BY window_start, district, type
"""
FINALIZE_AVERAGES_SQL = f"""
SELECT window_start, district, type, sum_price / n AS avg_price, sum_area / n AS avg_living_area,
       sum_ratio / n AS avg_price_per_sqm, n AS offer_count
FROM ({MERGE_PARTIALS_SQL}) m WHERE n > 0
"""
RUNNING_STATS_SQL = f"""
SELECT window_start, district, type,
       sum(sum_price) OVER w / sum(n) OVER w AS avg_price,
       sum(sum_area) OVER w / sum(n) OVER w AS avg_living_area,
       sum(sum_ratio) OVER w / sum(n) OVER w AS avg_price_per_sqm,
       (sum(n) OVER w)::BIGINT AS offer_count
FROM ({MERGE_PARTIALS_SQL}) m WHERE n > 0
WINDOW w AS (PARTITION BY district, type ORDER BY window_start
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""
PARTIALS_KEY_TOTALS_SQL = f"""
SELECT district, type, sum(sum_price) / sum(n) AS avg_price, sum(sum_area) / sum(n) AS avg_living_area,
       sum(sum_ratio) / sum(n) AS avg_price_per_sqm, sum(n)::BIGINT AS n_total
FROM {_DEDUP} p GROUP BY district, type HAVING sum(n) > 0
"""
PARTIALS_REDELIVERY_CHECK_SQL = """
SELECT partial_id, count(*) AS copies FROM window_partials GROUP BY partial_id HAVING count(*) > 1
"""
RUNNING_STATE_UPSERT_SQL = f"""
SELECT district, type, sum(sum_price) AS sum_price, sum(sum_area) AS sum_area,
       sum(sum_ratio) AS sum_ratio, sum(n)::BIGINT AS n, max(last_window_start) AS last_window_start
FROM (
  SELECT district, type, sum_price, sum_area, sum_ratio, n, last_window_start FROM state_snapshots
  UNION ALL
  SELECT district, type, sum_price, sum_area, sum_ratio, n,
         CASE WHEN n > 0 THEN window_start END
  FROM ({MERGE_PARTIALS_SQL}) m
) u GROUP BY district, type HAVING sum(n) > 0
"""
