"""Late rows under a zero-tolerance watermark, and per-window monitoring.

The watermark of a row is the largest ``received_at`` of all rows with a
smaller ``seq``; a row whose 30 s window had closed by then is late and the
stream job drops it.  These batch jobs show which rows that is, keep them in
a side table, and account for every row's fate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offertally.functions.measures import price_per_sqm
from offertally.functions.predicates import is_complete, is_kept, meets_thresholds
from offertally.operators.watermark import flag_late_rows
from offertally.session import new_run_dir
from offertally.sources.tables import listings
from offertally.streaming.running_stream import read_late, run_running_stream


def flagged_listings(spark: SparkSession, tables_dir: str, columns=None) -> DataFrame:
    df = listings(spark, tables_dir)
    if columns:
        df = df.select(*columns)
    return flag_late_rows(df)


def monotonic_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per row: the watermark before it, its window and whether it is late."""
    df = flagged_listings(spark, tables_dir, ["seq", "received_at"])
    return df.select("seq", "received_at", "watermark", "window_start", "late")


def late_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    cols = ["seq", "received_at", "district", "type", "price", "living_area"]
    return flagged_listings(spark, tables_dir, cols).where(F.col("late"))


def late_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per window: rows dropped as late, and how many of them were keepable."""
    return (late_rows(spark, tables_dir).groupBy("window_start").agg(
        F.count(F.lit(1)).alias("late_rows"),
        F.count_if(is_kept("any")).alias("late_kept_rows")))


def late_row_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The late rows that the stream job set aside, with the watermark that closed their window."""
    feed = listings(spark, tables_dir).select("seq", "received_at", "price", "living_area", "district", "type")
    job = run_running_stream(feed, new_run_dir(spark, "late-rows"), keep_late=True, write_lines=False)
    return read_late(spark, job)


def fate_column() -> F.Column:
    """'late', 'incomplete', 'below' or 'kept', tested in that order."""
    return (F.when(F.col("late"), F.lit("late"))
            .when(~is_complete(), F.lit("incomplete"))
            .when(~F.coalesce(meets_thresholds("any"), F.lit(False)), F.lit("below"))
            .otherwise(F.lit("kept")))


def offer_rejection_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key: rows, and how many were late, incomplete, below or kept."""
    cols = ["seq", "received_at", "district", "type", "price", "living_area"]
    df = flagged_listings(spark, tables_dir, cols).withColumn("_fate", fate_column())
    fate = F.col("_fate")
    return df.groupBy("district", "type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(fate == "late").alias("late_rows"),
        F.count_if(fate == "incomplete").alias("incomplete_rows"),
        F.count_if(fate == "below").alias("below_rows"),
        F.count_if(fate == "kept").alias("kept_rows"))


def window_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per window: rows received, dropped as late, kept, and result lines."""
    cols = ["seq", "received_at", "district", "type", "price", "living_area"]
    df = flagged_listings(spark, tables_dir, cols)
    df = df.withColumn("_kept", ~F.col("late") & is_kept("any"))
    per_key = df.groupBy("window_start", "district", "type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("late")).alias("late_rows"),
        F.count_if(F.col("_kept")).alias("kept_rows"))
    return per_key.groupBy("window_start").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum("late_rows").cast("bigint").alias("late_rows"),
        F.sum("kept_rows").cast("bigint").alias("kept_rows"),
        F.count_if(F.col("kept_rows") > 0).alias("result_lines"))


def late_row_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key that lost kept rows to lateness: its statistics without them and with them."""
    cols = ["seq", "received_at", "district", "type", "price", "living_area"]
    kept = flagged_listings(spark, tables_dir, cols).where(is_kept("any"))
    measures = {"avg_price": F.col("price").cast("double"), "avg_living_area": F.col("living_area").cast("double"),
                "avg_price_per_sqm": price_per_sqm()}
    on_time = ~F.col("late")
    stats = kept.groupBy("district", "type").agg(
        *[F.avg(F.when(on_time, value)).alias(f"stream_{name}") for name, value in measures.items()],
        F.count_if(on_time).alias("stream_offer_count"),
        *[F.avg(value).alias(f"full_{name}") for name, value in measures.items()],
        F.count(F.lit(1)).alias("full_offer_count"))
    return stats.where(F.col("stream_offer_count") < F.col("full_offer_count"))


# DuckDB statement of the per-row watermark: a plain window over the feed.
WATERMARK_ROWS_SQL = """
SELECT *, to_timestamp((epoch_us(received_at) // 30000000) * 30) AS window_start,
       max(received_at) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark
FROM listings
"""
LATE_ROWS_SQL = f"""
SELECT *, coalesce(window_start + INTERVAL 30 SECOND <= watermark, false) AS late
FROM ({WATERMARK_ROWS_SQL}) w
"""
KEPT_PREDICATE_SQL = """(price IS NOT NULL AND living_area IS NOT NULL
  AND ((NOT isnan(living_area) AND living_area >= 20) OR (NOT isnan(price) AND price >= 50000)))"""
MONOTONIC_WATERMARK_SQL = f"""
SELECT seq, received_at, watermark, window_start, late FROM ({LATE_ROWS_SQL}) l
"""
LATE_ROW_COUNTS_SQL = f"""
SELECT window_start, count(*) AS late_rows, count(*) FILTER (WHERE {KEPT_PREDICATE_SQL}) AS late_kept_rows
FROM ({LATE_ROWS_SQL}) l WHERE late GROUP BY window_start
"""
LATE_ROW_QUARANTINE_SQL = f"""
SELECT seq, received_at, window_start, watermark AS watermark_at, district, type, price, living_area,
       {KEPT_PREDICATE_SQL} AS kept
FROM ({LATE_ROWS_SQL}) l WHERE late
"""
OFFER_REJECTION_COUNTS_SQL = f"""
SELECT district, type, count(*) AS rows,
       count(*) FILTER (WHERE late) AS late_rows,
       count(*) FILTER (WHERE NOT late AND (price IS NULL OR living_area IS NULL)) AS incomplete_rows,
       count(*) FILTER (WHERE NOT late AND price IS NOT NULL AND living_area IS NOT NULL
                        AND NOT {KEPT_PREDICATE_SQL}) AS below_rows,
       count(*) FILTER (WHERE NOT late AND {KEPT_PREDICATE_SQL}) AS kept_rows
FROM ({LATE_ROWS_SQL}) l GROUP BY district, type
"""
WINDOW_THROUGHPUT_SQL = f"""
SELECT window_start, count(*) AS rows, count(*) FILTER (WHERE late) AS late_rows,
       count(*) FILTER (WHERE NOT late AND {KEPT_PREDICATE_SQL}) AS kept_rows,
       count(DISTINCT (district, type)) FILTER (WHERE NOT late AND {KEPT_PREDICATE_SQL}) AS result_lines
FROM ({LATE_ROWS_SQL}) l GROUP BY window_start
"""
LATE_ROW_IMPACT_SQL = f"""
SELECT district, type,
       avg(price::DOUBLE) FILTER (WHERE NOT late) AS stream_avg_price,
       avg(living_area::DOUBLE) FILTER (WHERE NOT late) AS stream_avg_living_area,
       avg(price::DOUBLE / living_area::DOUBLE) FILTER (WHERE NOT late) AS stream_avg_price_per_sqm,
       count(*) FILTER (WHERE NOT late) AS stream_offer_count,
       avg(price::DOUBLE) AS full_avg_price, avg(living_area::DOUBLE) AS full_avg_living_area,
       avg(price::DOUBLE / living_area::DOUBLE) AS full_avg_price_per_sqm, count(*) AS full_offer_count
FROM ({LATE_ROWS_SQL}) l WHERE {KEPT_PREDICATE_SQL}
GROUP BY district, type HAVING bool_or(late)
"""
