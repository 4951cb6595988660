"""Running statistics in batch: partial sums, cumulative history, variants.

The batch form of the stream job.  Kept rows are folded into sums per
(30 s window, key) with a map-side combined ``groupBy``; a window function
per key then accumulates the windows in time order.  The per-key window
partition holds one row per window of that key, not its offers, so a hot
key costs no more than a cold one.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offertally.functions.measures import float_from_bits, is_finite, price_per_sqm
from offertally.functions.predicates import is_kept
from offertally.functions.timefn import utc_hour_bucket
from offertally.operators.aggregates import cumulative_stats
from offertally.operators.aggregates import keep_offers
from offertally.operators.aggregates import partial_sums as fold_partials
from offertally.operators.exact_sums import exact_parts, exact_sums
from offertally.operators.watermark import flag_late_rows
from offertally.session import shared_dir
from offertally.sinks.tables import commit_table
from offertally.sources.tables import listings

KEYS = ["district", "type"]
_FEED_COLS = ["seq", "received_at", "price", "living_area"]


def partial_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sums of price, area and ratio and the count per (window, key)."""
    return fold_partials(listings(spark, tables_dir), KEYS)


def backfill_stats(df: DataFrame, keys=KEYS, match: str = "any") -> DataFrame:
    """History of running statistics with every row in its own window."""
    return cumulative_stats(fold_partials(df, keys, match=match), keys)


def on_time_stats(df: DataFrame, keys=KEYS, match: str = "any", time_col: str = "received_at",
                  initial: DataFrame | None = None) -> DataFrame:
    """The stream job's results: late rows dropped, then running statistics.

    Batch statement of what the streaming job emits, used to backfill it
    and to check it.  ``initial`` is a saved state to continue from.
    """
    flagged = flag_late_rows(df, time_col=time_col)
    on_time = flagged.where(~F.col("late"))
    return cumulative_stats(fold_partials(on_time, keys, time_col=time_col, match=match),
                            keys, initial=initial)


def write_backfill(result: DataFrame, base: str) -> str:
    """Replace the history table under ``base``, partitioned by UTC hour of window_start."""
    return commit_table(result.withColumn("hour", utc_hour_bucket("window_start")), base, ["hour"])


def offer_stats_batch_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full history of running statistics from stored listings, late rows included.

    A rerun over the same tables replaces the table for its readers.
    """
    feed = listings(spark, tables_dir).select(*_FEED_COLS, *KEYS)
    base = f"{shared_dir(spark)}/offertally/backfill/{zlib.crc32(tables_dir.encode()):08x}"
    stats = backfill_stats(feed)
    return spark.read.schema(stats.schema).parquet(write_backfill(stats, base)).drop("hour")


def offer_measures() -> list:
    """Price, living area and their ratio, as doubles."""
    return [F.col("price").cast("double"), F.col("living_area").cast("double"), price_per_sqm()]


def offer_totals_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time sums and counts per key, the same to the last bit for any order and split of the rows."""
    offers = keep_offers(listings(spark, tables_dir))
    return exact_sums(exact_parts(offers, KEYS, offer_measures()), KEYS, ["sum_price", "sum_area", "sum_ratio"])


def nonfinite_stat_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys whose final statistics are NaN or infinite, with the rows behind them."""
    df = listings(spark, tables_dir).where(is_kept("any"))
    area, price = F.col("living_area"), F.col("price")
    stats = df.groupBy(*KEYS).agg(
        F.avg(price.cast("double")).alias("avg_price"),
        F.avg(area.cast("double")).alias("avg_living_area"),
        F.avg(price_per_sqm()).alias("avg_price_per_sqm"),
        F.count(F.lit(1)).alias("kept_rows"),
        F.count_if(area == 0).alias("zero_area_rows"),
        F.count_if(area < 0).alias("negative_area_rows"),
        F.count_if(F.isnan(price) | F.isnan(area)).alias("nan_rows"))
    finite = (is_finite("avg_price") & is_finite("avg_living_area")
              & is_finite("avg_price_per_sqm"))
    return stats.where(~finite)


# Sequential single-precision arithmetic: float accumulators that add one row at a time.
# Float addition is not associative, so the order of rows is part of the result:
# rows of a (window, key) add up in seq order, windows of a key in time order.

# Float results cross each pandas boundary as their int32 bit patterns, since
# the pandas-to-Arrow conversion would turn a NaN result into null.
_WINDOW_SUMS = "window_start timestamp, district string, type string, seq long, " \
               "s_price int, s_area int, s_ratio int, n int"
_SINGLE_BITS = "window_start timestamp, district string, type string, avg_price int, " \
               "avg_living_area int, avg_price_per_sqm int, offer_count int"
_AVERAGES = ["avg_price", "avg_living_area", "avg_price_per_sqm"]


def _bits(values: np.ndarray) -> np.ndarray:
    return values.astype(np.float32).view(np.int32)


def _window_sums_f32(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("seq", kind="stable")
    price = pdf["price"].to_numpy(dtype=np.float32)
    area = pdf["living_area"].to_numpy(dtype=np.float32)
    with np.errstate(divide="ignore", invalid="ignore", over="ignore"):
        ratio = price / area
        sums = [np.cumsum(np.append(np.float32(0), v), dtype=np.float32)[-1:] for v in (price, area, ratio)]
    first = pdf.iloc[0]
    return pd.DataFrame({
        "window_start": [first["window_start"]], "district": [first["district"]],
        "type": [first["type"]], "seq": [int(first["seq"])],
        "s_price": _bits(sums[0]), "s_area": _bits(sums[1]), "s_ratio": _bits(sums[2]),
        "n": [len(pdf)]})


def _running_f32(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("window_start", kind="stable")
    n = np.cumsum(pdf["n"].to_numpy(dtype=np.int64)).astype(np.int32)
    count = n.astype(np.float32)
    out = pd.DataFrame({"window_start": pdf["window_start"].to_numpy(),
                        "district": pdf["district"].to_numpy(), "type": pdf["type"].to_numpy()})
    with np.errstate(divide="ignore", invalid="ignore", over="ignore"):
        for src, dst in (("s_price", "avg_price"), ("s_area", "avg_living_area"),
                         ("s_ratio", "avg_price_per_sqm")):
            window_sums = pdf[src].to_numpy(dtype=np.int32).view(np.float32)
            total = np.cumsum(np.append(np.float32(0), window_sums), dtype=np.float32)[1:]
            out[dst] = _bits(total / count)
    out["offer_count"] = n
    return out


def single_precision_stats(df: DataFrame, keys=KEYS, match: str = "any") -> DataFrame:
    """On-time running statistics in 32-bit float, summed in feed order.

    Two grouped pandas steps: one per (window, key) over its rows, one per
    key over its windows.  Float addition is not associative, so each sum is
    sequential by definition: a group's rows are added in one task, in seq
    order.  The second step holds one row per window of a key, never its
    offers.
    """
    if list(keys) != KEYS:
        raise ValueError("single precision statistics are keyed by district and type")
    flagged = flag_late_rows(df)
    kept = flagged.where(~F.col("late") & is_kept(match)).select(
        "window_start", *keys, "seq", "price", "living_area")
    sums = kept.groupBy("window_start", *keys).applyInPandas(_window_sums_f32, _WINDOW_SUMS)
    running = sums.groupBy(*keys).applyInPandas(_running_f32, _SINGLE_BITS)
    return running.select("window_start", *keys,
                          *[float_from_bits(c).alias(c) for c in _AVERAGES], "offer_count")


def offer_stats_single_precision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stream job's results in 32-bit float arithmetic, bit for bit as its text output."""
    feed = listings(spark, tables_dir).select(*_FEED_COLS, *KEYS)
    return single_precision_stats(feed)


PARTIAL_SUMS_SQL = """
SELECT to_timestamp((epoch_us(received_at) // 30000000) * 30) AS window_start, district, type,
       sum(price::DOUBLE) AS sum_price, sum(living_area::DOUBLE) AS sum_area,
       sum(price::DOUBLE / living_area::DOUBLE) AS sum_ratio, count(*) AS n
FROM listings
WHERE price IS NOT NULL AND living_area IS NOT NULL
  AND ((NOT isnan(living_area) AND living_area >= 20) OR (NOT isnan(price) AND price >= 50000))
GROUP BY 1, 2, 3
"""
OFFER_STATS_BATCH_BACKFILL_SQL = f"""
SELECT window_start, district, type,
       sum(sum_price) OVER w / sum(n) OVER w AS avg_price,
       sum(sum_area) OVER w / sum(n) OVER w AS avg_living_area,
       sum(sum_ratio) OVER w / sum(n) OVER w AS avg_price_per_sqm,
       (sum(n) OVER w)::BIGINT AS offer_count
FROM ({PARTIAL_SUMS_SQL}) p
WINDOW w AS (PARTITION BY district, type ORDER BY window_start
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""
# The stream job's results: the same, after dropping late rows.
ON_TIME_STATS_SQL = """
WITH flagged AS (
  SELECT *, to_timestamp((epoch_us(received_at) // 30000000) * 30) AS window_start,
         max(received_at) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
  FROM listings
), kept AS (
  SELECT * FROM flagged
  WHERE NOT coalesce(window_start + INTERVAL 30 SECOND <= wm, false)
    AND price IS NOT NULL AND living_area IS NOT NULL
    AND ((NOT isnan(living_area) AND living_area >= 20) OR (NOT isnan(price) AND price >= 50000))
), p AS (
  SELECT window_start, district, type, sum(price::DOUBLE) AS sp, sum(living_area::DOUBLE) AS sa,
         sum(price::DOUBLE / living_area::DOUBLE) AS sr, count(*) AS n
  FROM kept GROUP BY 1, 2, 3
)
SELECT window_start, district, type, sum(sp) OVER w / sum(n) OVER w AS avg_price,
       sum(sa) OVER w / sum(n) OVER w AS avg_living_area, sum(sr) OVER w / sum(n) OVER w AS avg_price_per_sqm,
       (sum(n) OVER w)::BIGINT AS offer_count
FROM p WINDOW w AS (PARTITION BY district, type ORDER BY window_start
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""
NONFINITE_STAT_KEYS_SQL = """
SELECT * FROM (
  SELECT district, type, avg(price::DOUBLE) AS avg_price, avg(living_area::DOUBLE) AS avg_living_area,
         avg(price::DOUBLE / living_area::DOUBLE) AS avg_price_per_sqm, count(*) AS kept_rows,
         count(*) FILTER (WHERE living_area = 0) AS zero_area_rows,
         count(*) FILTER (WHERE living_area < 0) AS negative_area_rows,
         count(*) FILTER (WHERE isnan(price) OR isnan(living_area)) AS nan_rows
  FROM listings
  WHERE price IS NOT NULL AND living_area IS NOT NULL
    AND ((NOT isnan(living_area) AND living_area >= 20) OR (NOT isnan(price) AND price >= 50000))
  GROUP BY district, type
) s WHERE NOT (isfinite(avg_price) AND isfinite(avg_living_area) AND isfinite(avg_price_per_sqm))
"""
