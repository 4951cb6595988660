"""Aggregations of the running statistics.

Every measure is carried as three sums and a count (a *partial*), so that
partials of any split -- per window, shard, micro-batch or saved state --
merge by plain addition and averages are taken only at the end.  Price per
square metre is a mean of per-row ratios, never a ratio of sums.

All of this is ``groupBy`` with built-in sums: Spark combines map-side before
the shuffle, so a key holding a large share of the rows costs one partial
row per task, not a hot partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offertally.functions.measures import price_per_sqm
from offertally.functions.predicates import is_kept
from offertally.functions.timefn import window_start
from offertally.schema import DEFAULT_KEYS, WINDOW_SECONDS


def keep_offers(df: DataFrame, match: str = "any") -> DataFrame:
    """Rows with price and area that meet the thresholds (see predicates)."""
    return df.where(is_kept(match))


def with_ratio(df: DataFrame, out_col: str = "ratio") -> DataFrame:
    return df.withColumn(out_col, price_per_sqm())


def stat_columns(price: str = "price", area: str = "living_area",
                 ratio: Column | None = None) -> list[Column]:
    """The four result measures over a group of offer rows."""
    r = ratio if ratio is not None else price_per_sqm(price, area)
    return [
        F.avg(F.col(price).cast("double")).alias("avg_price"),
        F.avg(F.col(area).cast("double")).alias("avg_living_area"),
        F.avg(r).alias("avg_price_per_sqm"),
        F.count(F.lit(1)).alias("offer_count"),
    ]


def offer_stats(df: DataFrame, keys: Sequence[str] = DEFAULT_KEYS, match: str = "any",
                kept: Column | None = None) -> DataFrame:
    """Final statistics per key over the kept rows (one row per key)."""
    cond = kept if kept is not None else is_kept(match)
    return df.where(cond).groupBy(*keys).agg(*stat_columns())


def partial_columns(price: str = "price", area: str = "living_area") -> list[Column]:
    return [
        F.sum(F.col(price).cast("double")).alias("sum_price"),
        F.sum(F.col(area).cast("double")).alias("sum_area"),
        F.sum(price_per_sqm(price, area)).alias("sum_ratio"),
        F.count(F.lit(1)).alias("n"),
    ]


def partial_sums(df: DataFrame, keys: Sequence[str] = DEFAULT_KEYS, time_col: str = "received_at",
                 seconds: int = WINDOW_SECONDS, match: str = "any",
                 kept: Column | None = None) -> DataFrame:
    """Sums and count per (window_start, key) over the kept rows."""
    cond = kept if kept is not None else is_kept(match)
    return (df.where(cond)
            .withColumn("window_start", window_start(time_col, seconds))
            .groupBy("window_start", *keys)
            .agg(*partial_columns()))


def single_partials(df: DataFrame, keys: Sequence[str] = DEFAULT_KEYS, time_col: str = "received_at",
                    seconds: int = WINDOW_SECONDS, match: str = "any") -> DataFrame:
    """Each kept row as a partial of its own, to be summed together with others."""
    return df.where(is_kept(match)).select(
        window_start(time_col, seconds).alias("window_start"), *keys, F.col("price").cast("double").alias("sum_price"),
        F.col("living_area").cast("double").alias("sum_area"), price_per_sqm().alias("sum_ratio"),
        F.lit(1).cast("bigint").alias("n"))


def sum_partials(df: DataFrame, group: Sequence[str]) -> DataFrame:
    """Add partials field by field within ``group`` (IEEE addition)."""
    return df.groupBy(*group).agg(
        F.sum("sum_price").alias("sum_price"),
        F.sum("sum_area").alias("sum_area"),
        F.sum("sum_ratio").alias("sum_ratio"),
        F.sum("n").cast("bigint").alias("n"))


def deliveries_once(partials: DataFrame, id_col: str = "partial_id") -> DataFrame:
    """One row per delivery id; redelivered copies are identical."""
    return partials.dropDuplicates([id_col])


def merge_partials(partials: DataFrame, keys: Sequence[str] = DEFAULT_KEYS,
                   by_window: bool = True) -> DataFrame:
    """Merge delivered partials per (window_start, key), each delivery once."""
    group = (["window_start"] if by_window else []) + list(keys)
    return sum_partials(deliveries_once(partials), group)


def averages(df: DataFrame, count_name: str = "offer_count") -> list[Column]:
    """Sums over count as the three averages, plus the count."""
    n = F.col("n")
    return [
        (F.col("sum_price") / n).alias("avg_price"),
        (F.col("sum_area") / n).alias("avg_living_area"),
        (F.col("sum_ratio") / n).alias("avg_price_per_sqm"),
        n.cast("bigint").alias(count_name),
    ]


def finalize_averages(merged: DataFrame, keys: Sequence[str] = DEFAULT_KEYS,
                      by_window: bool = True, count_name: str = "offer_count") -> DataFrame:
    """Averages of merged partials; groups with no offers give no row."""
    lead = (["window_start"] if by_window else []) + list(keys)
    return merged.where(F.col("n") > 0).select(*lead, *averages(merged, count_name))


def cumulative_totals(partials: DataFrame, keys: Sequence[str] = DEFAULT_KEYS,
                      initial: DataFrame | None = None) -> DataFrame:
    """Per key, the sums and count of all windows up to each window.

    ``partials`` holds one row per (window_start, key) with n > 0.  The
    optional ``initial`` state (keys, sums, n) is added to every window of
    its key, as the totals a restarted job starts from.  One window
    partition per key, whose size is the key's number of windows.
    """
    rows = partials.select("window_start", *keys, "sum_price", "sum_area", "sum_ratio", "n",
                           F.lit(False).alias("_initial"))
    if initial is not None:
        rows = rows.unionByName(initial.select(
            F.lit(None).cast("timestamp").alias("window_start"), *keys,
            "sum_price", "sum_area", "sum_ratio", "n", F.lit(True).alias("_initial")))
    w = (Window.partitionBy(*keys).orderBy(F.col("_initial").desc(), F.col("window_start"))
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    totals = rows.select(
        "window_start", *keys, "_initial",
        F.sum("sum_price").over(w).alias("sum_price"),
        F.sum("sum_area").over(w).alias("sum_area"),
        F.sum("sum_ratio").over(w).alias("sum_ratio"),
        F.sum("n").over(w).alias("n"))
    return totals.where(~F.col("_initial")).drop("_initial")


def cumulative_stats(partials: DataFrame, keys: Sequence[str] = DEFAULT_KEYS,
                     initial: DataFrame | None = None) -> DataFrame:
    """Running statistics: the averages and count of ``cumulative_totals``."""
    totals = cumulative_totals(partials, keys, initial)
    return totals.select("window_start", *keys, *averages(totals))


def upsert_totals(state: DataFrame, delta: DataFrame, keys: Sequence[str] = DEFAULT_KEYS,
                  last_col: str = "last_window_start") -> DataFrame:
    """Add ``delta`` sums to ``state`` per key; keys of either side survive.

    Both sides carry keys, the three sums, n and ``last_col``.  A union and
    a ``groupBy`` (null keys match null keys), not a join.
    """
    cols = [*keys, "sum_price", "sum_area", "sum_ratio", "n", last_col]
    both = state.select(*cols).unionByName(delta.select(*cols))
    return both.groupBy(*keys).agg(
        F.sum("sum_price").alias("sum_price"),
        F.sum("sum_area").alias("sum_area"),
        F.sum("sum_ratio").alias("sum_ratio"),
        F.sum("n").cast("bigint").alias("n"),
        F.max(last_col).alias(last_col))
