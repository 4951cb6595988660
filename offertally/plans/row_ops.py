"""Row-level views of the listings feed: filters, ratios and time windows.

These are the per-row steps of the running statistics, each exposed as its
own job so that a caller can inspect what a step keeps or computes.  All are
narrow transformations: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offertally.functions.measures import price_per_sqm as ratio
from offertally.functions.predicates import is_complete, is_kept
from offertally.functions.timefn import add_seconds, window_start
from offertally.schema import WINDOW_SECONDS
from offertally.sources.tables import listings

_ROW_COLS = ["seq", "district", "type", "price", "living_area"]


def drop_incomplete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with both price and living area; NaN counts as a value."""
    return listings(spark, tables_dir).where(is_complete()).select(*_ROW_COLS)


def threshold_filter_any(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete rows with living area >= 20 or price >= 50000."""
    return listings(spark, tables_dir).where(is_kept("any")).select(*_ROW_COLS)


def threshold_filter_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete rows with living area >= 20 and price >= 50000."""
    return listings(spark, tables_dir).where(is_kept("all")).select(*_ROW_COLS)


def price_per_sqm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per complete row: price / living area as a 32-bit float, IEEE style."""
    return (listings(spark, tables_dir).where(is_complete())
            .select("seq", "price", "living_area", ratio(as_float=True).alias("price_per_sqm")))


def tumbling_window(spark: SparkSession, tables_dir: str, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Each row's epoch-aligned, half-open window of received_at."""
    start = window_start("received_at", seconds)
    return listings(spark, tables_dir).select(
        "seq", start.alias("window_start"), add_seconds(start, seconds).alias("window_end"))


DROP_INCOMPLETE_SQL = """
SELECT seq, district, type, price, living_area FROM listings
WHERE price IS NOT NULL AND living_area IS NOT NULL
"""
THRESHOLD_FILTER_ANY_SQL = """
SELECT seq, district, type, price, living_area FROM listings
WHERE price IS NOT NULL AND living_area IS NOT NULL
  AND ((NOT isnan(living_area) AND living_area >= 20) OR (NOT isnan(price) AND price >= 50000))
"""
THRESHOLD_FILTER_ALL_SQL = """
SELECT seq, district, type, price, living_area FROM listings
WHERE price IS NOT NULL AND living_area IS NOT NULL
  AND NOT isnan(living_area) AND living_area >= 20 AND NOT isnan(price) AND price >= 50000
"""
PRICE_PER_SQM_SQL = """
SELECT seq, price, living_area, (price / living_area)::FLOAT AS price_per_sqm FROM listings
WHERE price IS NOT NULL AND living_area IS NOT NULL
"""
TUMBLING_WINDOW_SQL = """
SELECT seq, to_timestamp((epoch_us(received_at) // 30000000) * 30) AS window_start,
       to_timestamp((epoch_us(received_at) // 30000000) * 30 + 30) AS window_end
FROM listings
"""
