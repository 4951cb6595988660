"""Saved running state: serve it, and fold new offers into it.

A state row holds a key's all-time sums, count and the last window that
changed it.  Upserts are a union with the new sums and a ``groupBy`` per key
(null keys match null keys), published as a new table version in one commit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offertally.operators.aggregates import averages, partial_sums, upsert_totals
from offertally.session import new_run_dir
from offertally.sinks.tables import commit_table, read_committed
from offertally.sinks.text_files import result_line
from offertally.sources.tables import listings, state_snapshots

KEYS = ["district", "type"]
STATE_COLUMNS = [*KEYS, "sum_price", "sum_area", "sum_ratio", "n", "last_window_start"]


def state_current_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current averages per key straight from the saved state."""
    state = state_snapshots(spark, tables_dir)
    return state.select(*KEYS, *averages(state), "last_window_start")


def fold_offers_into_state(state: DataFrame, offers: DataFrame, keys=KEYS,
                           match: str = "any", time_col: str = "received_at") -> DataFrame:
    """State plus the kept offers' sums per key, with the latest window."""
    windows = partial_sums(offers, keys, time_col=time_col, match=match)
    delta = windows.groupBy(*keys).agg(
        F.sum("sum_price").alias("sum_price"), F.sum("sum_area").alias("sum_area"),
        F.sum("sum_ratio").alias("sum_ratio"), F.sum("n").alias("n"),
        F.max("window_start").alias("last_window_start"))
    return upsert_totals(state, delta, keys)


def listings_state_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All listings folded into the saved state, as a restarted job leaves it."""
    base = new_run_dir(spark, "state")
    replace_state(fold_offers_into_state(state_snapshots(spark, tables_dir), listings(spark, tables_dir)), base)
    return read_committed(spark, base)


def replace_state(state: DataFrame, base: str) -> str:
    """Publish ``state`` as the new state table under ``base`` in one commit."""
    return commit_table(state.select(*STATE_COLUMNS), base)


STATE_CURRENT_STATS_SQL = """
SELECT district, type, sum_price / n AS avg_price, sum_area / n AS avg_living_area,
       sum_ratio / n AS avg_price_per_sqm, n AS offer_count, last_window_start
FROM state_snapshots
"""

LISTINGS_STATE_UPSERT_SQL = """
SELECT district, type, sum(sum_price) AS sum_price, sum(sum_area) AS sum_area,
       sum(sum_ratio) AS sum_ratio, sum(n)::BIGINT AS n, max(last_window_start) AS last_window_start
FROM (
  SELECT district, type, sum_price, sum_area, sum_ratio, n, last_window_start FROM state_snapshots
  UNION ALL
  SELECT district, type, price::DOUBLE, living_area::DOUBLE, price::DOUBLE / living_area::DOUBLE, 1,
         to_timestamp((epoch_us(received_at) // 30000000) * 30)
  FROM listings
  WHERE price IS NOT NULL AND living_area IS NOT NULL
    AND ((NOT isnan(living_area) AND living_area >= 20) OR (NOT isnan(price) AND price >= 50000))
) u GROUP BY district, type
"""


def format_result_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each saved state row as the text line the job writes for it."""
    state = state_snapshots(spark, tables_dir)
    stats = state.select("state_id", *KEYS, *averages(state, count_name="n"))
    return stats.select("state_id", result_line(KEYS, count_col="n").alias("line"))
