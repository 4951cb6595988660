"""Offers beside the market as it was known when they arrived."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offertally.functions.measures import price_per_sqm
from offertally.functions.predicates import is_kept
from offertally.operators.aggregates import partial_columns
from offertally.operators.watermark import flag_late_rows
from offertally.plans.lateness import KEPT_PREDICATE_SQL, LATE_ROWS_SQL
from offertally.schema import PARTIAL_MEASURES
from offertally.sources.tables import listings

KEYS = ["district", "type"]


def known_before(rows: DataFrame, counts: F.Column, keys: Sequence[str] = tuple(KEYS)) -> DataFrame:
    """Add each row's ``known_*`` statistics: those of its key's earlier windows, as far as rows count.

    ``rows`` has window_start.  A window's rows are summed first, so the running sums
    go over windows, not offers, and a key with most of the offers is spread over its windows.
    """
    sums = (rows.withColumn("_counts", counts).groupBy("window_start", *keys, "_counts").agg(*partial_columns())
            .groupBy("window_start", *keys)
            .agg(*[F.coalesce(F.sum(F.when(F.col("_counts"), F.col(m))), F.lit(0)).alias(m) for m in PARTIAL_MEASURES]))
    earlier = Window.partitionBy(*keys).orderBy("window_start").rowsBetween(Window.unboundedPreceding, -1)
    known = sums.select("window_start", *keys, *[F.coalesce(F.sum(m).over(earlier), F.lit(0)).alias(m) for m in PARTIAL_MEASURES])
    r, k = rows.alias("r"), known.alias("k")
    same = F.col("r.window_start") == F.col("k.window_start")
    for key in keys:
        same &= F.col(f"r.{key}").eqNullSafe(F.col(f"k.{key}"))
    seen = F.when(F.col("k.n") > 0, F.col("k.n"))
    return r.join(k, same).select(
        "r.*", (F.col("k.sum_price") / seen).alias("known_avg_price"), (F.col("k.sum_area") / seen).alias("known_avg_living_area"),
        (F.col("k.sum_ratio") / seen).alias("known_avg_price_per_sqm"), F.col("k.n").cast("long").alias("known_count"))


def offer_market_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every offer with the averages of its district and type from the windows closed before it came."""
    rows = flag_late_rows(listings(spark, tables_dir).select("seq", "received_at", *KEYS, "price", "living_area"))
    return known_before(rows, ~F.col("late") & is_kept()).select(
        "seq", "received_at", *KEYS, "price", "living_area", price_per_sqm().alias("price_per_sqm"),
        "known_avg_price", "known_avg_living_area", "known_avg_price_per_sqm", "known_count")


OFFER_MARKET_COMPARISON_SQL = f"""
WITH feed AS ({LATE_ROWS_SQL}), counted AS (
  SELECT * FROM feed WHERE NOT late AND {KEPT_PREDICATE_SQL}
), places AS (
  SELECT DISTINCT window_start, district, type FROM feed
), known AS (
  SELECT p.window_start, p.district, p.type, avg(c.price::DOUBLE) AS known_avg_price,
         avg(c.living_area::DOUBLE) AS known_avg_living_area,
         avg(c.price::DOUBLE / c.living_area::DOUBLE) AS known_avg_price_per_sqm, count(c.seq) AS known_count
  FROM places p LEFT JOIN counted c ON c.district IS NOT DISTINCT FROM p.district
    AND c.type IS NOT DISTINCT FROM p.type AND c.window_start < p.window_start
  GROUP BY p.window_start, p.district, p.type
)
SELECT f.seq, f.received_at, f.district, f.type, f.price, f.living_area,
       f.price::DOUBLE / f.living_area::DOUBLE AS price_per_sqm,
       k.known_avg_price, k.known_avg_living_area, k.known_avg_price_per_sqm, k.known_count
FROM feed f JOIN known k ON k.window_start = f.window_start
  AND k.district IS NOT DISTINCT FROM f.district AND k.type IS NOT DISTINCT FROM f.type
"""
