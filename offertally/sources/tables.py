"""Readers for the stored tables a job works on.

Each table is one Parquet dataset named after the table inside a folder;
callers pass the folder.  Readers only declare the scan, so Catalyst prunes
columns and pushes filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The offer feed: ``seq``, ``received_at`` and the 25 offer fields."""
    return read_table(spark, tables_dir, "listings")


def window_partials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partial sums per (shard, batch, 30 s window, key)."""
    return read_table(spark, tables_dir, "window_partials")


def state_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved all-time sums per key of a stopped job."""
    return read_table(spark, tables_dir, "state_snapshots")


def stat_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text result lines written by running-statistics jobs."""
    return read_table(spark, tables_dir, "stat_lines")


def window_commits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commit log of running-statistics jobs: one row per window that a batch closed."""
    return read_table(spark, tables_dir, "window_commits")


def offer_csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw offer CSV files, one row per physical line."""
    return read_table(spark, tables_dir, "offer_csv_lines")
