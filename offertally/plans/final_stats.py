"""Final statistics per key over all stored listings (batch).

What a running-statistics job's last result line per key holds, computed in
one pass: filter, then a map-side combined ``groupBy`` on the key.  Late rows
are not dropped here; every stored row counts.

Each job takes a session and the folder holding the tables.  The SQL
constants state the same results for DuckDB over views named after the
tables; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offertally.functions.predicates import has_finite_positive_area, is_kept
from offertally.operators.aggregates import offer_stats, stat_columns
from offertally.functions.timefn import window_start
from offertally.sources.tables import listings


def stats_by(spark: SparkSession, tables_dir: str, keys, match: str = "any") -> DataFrame:
    return offer_stats(listings(spark, tables_dir), keys, match)


def district_type_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (district, type): the stream job's final line per key, either threshold."""
    return stats_by(spark, tables_dir, ["district", "type"], "any")


def district_type_stats_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (district, type) when both thresholds must hold."""
    return stats_by(spark, tables_dir, ["district", "type"], "all")


def district_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per district, all property types together."""
    return stats_by(spark, tables_dir, ["district"], "any")


def city_type_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (city, type); equal city names of different districts are one group."""
    return stats_by(spark, tables_dir, ["city", "type"], "any")


def town_type_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (town, type), the largest and most skewed key space."""
    return stats_by(spark, tables_dir, ["town", "type"], "any")


def finite_price_per_sqm_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (district, type) without zero, negative or unknown areas."""
    kept = has_finite_positive_area() & is_kept("any")
    return offer_stats(listings(spark, tables_dir), ["district", "type"], kept=kept)


def window_offer_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per 30 s window of received_at and key: that window's own offers only."""
    df = listings(spark, tables_dir).where(is_kept("any"))
    df = df.withColumn("window_start", window_start("received_at"))
    return df.groupBy("window_start", "district", "type").agg(*stat_columns())


def _measure_only(spark: SparkSession, tables_dir: str, column: str) -> DataFrame:
    return district_type_stats(spark, tables_dir).select("district", "type", column)


def avg_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean price per (district, type) over kept rows."""
    return _measure_only(spark, tables_dir, "avg_price")


def avg_living_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean living area per (district, type) over kept rows."""
    return _measure_only(spark, tables_dir, "avg_living_area")


def avg_price_per_sqm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of per-offer price per square metre per (district, type)."""
    return _measure_only(spark, tables_dir, "avg_price_per_sqm")


def offer_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept rows per (district, type), repeats included."""
    return _measure_only(spark, tables_dir, "offer_count")


def group_by_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct (district, type) groups of the kept rows."""
    return listings(spark, tables_dir).where(is_kept("any")).select("district", "type").distinct()


# DuckDB statement of the kept rows and their ratio.  NaN sorts above every
# number in DuckDB as in Spark, so each comparison is guarded explicitly.
KEPT_ROWS_SQL = """
SELECT *, price::DOUBLE / living_area::DOUBLE AS ratio
FROM listings
WHERE price IS NOT NULL AND living_area IS NOT NULL
  AND ((NOT isnan(living_area) AND living_area >= 20)
       OR (NOT isnan(price) AND price >= 50000))
"""

KEPT_ROWS_ALL_SQL = """
SELECT *, price::DOUBLE / living_area::DOUBLE AS ratio
FROM listings
WHERE price IS NOT NULL AND living_area IS NOT NULL
  AND (NOT isnan(living_area) AND living_area >= 20)
  AND (NOT isnan(price) AND price >= 50000)
"""


def _stats_sql(keys: str, source: str = KEPT_ROWS_SQL) -> str:
    return f"""
SELECT {keys}, avg(price::DOUBLE) AS avg_price, avg(living_area::DOUBLE) AS avg_living_area,
       avg(ratio) AS avg_price_per_sqm, count(*) AS offer_count
FROM ({source}) k GROUP BY {keys}
"""


DISTRICT_TYPE_STATS_SQL = _stats_sql("district, type")
DISTRICT_TYPE_STATS_ALL_SQL = _stats_sql("district, type", KEPT_ROWS_ALL_SQL)
DISTRICT_STATS_SQL = _stats_sql("district")
CITY_TYPE_STATS_SQL = _stats_sql("city, type")
TOWN_TYPE_STATS_SQL = _stats_sql("town, type")
FINITE_PRICE_PER_SQM_STATS_SQL = _stats_sql("district, type", KEPT_ROWS_SQL + """
  AND NOT isnan(price) AND NOT isnan(living_area) AND living_area > 0""")
WINDOW_OFFER_STATS_SQL = f"""
SELECT to_timestamp((epoch_us(received_at) // 30000000) * 30) AS window_start, district, type,
       avg(price::DOUBLE) AS avg_price, avg(living_area::DOUBLE) AS avg_living_area,
       avg(ratio) AS avg_price_per_sqm, count(*) AS offer_count
FROM ({KEPT_ROWS_SQL}) k GROUP BY 1, 2, 3
"""
AVG_PRICE_SQL = f"SELECT district, type, avg_price FROM ({DISTRICT_TYPE_STATS_SQL}) s"
AVG_LIVING_AREA_SQL = f"SELECT district, type, avg_living_area FROM ({DISTRICT_TYPE_STATS_SQL}) s"
AVG_PRICE_PER_SQM_SQL = f"SELECT district, type, avg_price_per_sqm FROM ({DISTRICT_TYPE_STATS_SQL}) s"
OFFER_COUNT_SQL = f"SELECT district, type, offer_count FROM ({DISTRICT_TYPE_STATS_SQL}) s"
GROUP_BY_KEYS_SQL = f"SELECT DISTINCT district, type FROM ({KEPT_ROWS_SQL}) k"
