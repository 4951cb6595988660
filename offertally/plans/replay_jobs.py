"""Replay positions and arrival times of the stored listings (batch)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offertally.schema import DEFAULT_RATE
from offertally.sources.replay import arrival_time, replay_second, with_position
from offertally.sources.tables import listings


def stamp_arrival_time(spark: SparkSession, tables_dir: str, rate: int = DEFAULT_RATE) -> DataFrame:
    """Each row's reproducible arrival time at ``rate`` rows per second from the epoch."""
    df = with_position(listings(spark, tables_dir).select("seq"))
    return df.select("seq", arrival_time(F.col("position"), rate).alias("arrival_ts"))


def replay_schedule(spark: SparkSession, tables_dir: str, rate: int = DEFAULT_RATE) -> DataFrame:
    """Each row's replay second: position // rate."""
    df = with_position(listings(spark, tables_dir).select("seq"))
    return df.select("seq", replay_second(F.col("position"), rate).alias("replay_second"))


STAMP_ARRIVAL_TIME_SQL = """
SELECT seq, make_timestamp(((row_number() OVER (ORDER BY seq) - 1) * 1000000 // 1000)::BIGINT) AS arrival_ts
FROM listings
"""
REPLAY_SCHEDULE_SQL = """
SELECT seq, ((row_number() OVER (ORDER BY seq) - 1) // 1000)::BIGINT AS replay_second FROM listings
"""
