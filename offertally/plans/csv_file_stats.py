"""Statistics of offer CSV files given by path, each file a run of its own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offertally.operators.aggregates import offer_stats
from offertally.plans.csv_jobs import file_checks
from offertally.schema import DEFAULT_KEYS
from offertally.sinks.text_files import result_line
from offertally.sources import csv_lines as csv
from offertally.sources.csv_files import read_file_lines


def csv_file_stats(spark: SparkSession, paths: str | list[str], out_dir: str, keys=DEFAULT_KEYS,
                   match: str = "any") -> DataFrame:
    """Final statistics per file and key of the CSV files at ``paths``.

    Every file is checked whole before its first result: one record with a wrong
    cell count, or one unreadable number or boolean, rejects it.  ``out_dir``, a
    new folder, receives ``file_checks`` (one row per file, with the counts behind
    a rejection), ``stats`` and ``lines``: the results as text, one folder per
    file, named by the ``file_id`` of its check.
    """
    lines = read_file_lines(spark, paths, f"{out_dir}/raw_lines")
    csv.bound_records(lines).write.mode("errorifexists").parquet(f"{out_dir}/records")
    records = spark.read.parquet(f"{out_dir}/records")
    files = spark.read.parquet(f"{out_dir}/raw_lines").select("file_name").distinct()
    file_checks(records, files).withColumn("file_id", F.md5("file_name")).write.mode(
        "errorifexists").parquet(f"{out_dir}/file_checks")
    accepted = spark.read.parquet(f"{out_dir}/file_checks").where("accepted")

    offers = csv.typed_fields(csv.text_fields(records), with_bad_count=False)
    accepted_offers = offers.join(accepted, on="file_name", how="left_semi")
    offer_stats(accepted_offers, ["file_name", *keys], match).write.mode("errorifexists").parquet(f"{out_dir}/stats")
    stats = spark.read.parquet(f"{out_dir}/stats")
    stats.select(F.md5("file_name").alias("file_id"), result_line(keys).alias("line")).write.mode(
        "errorifexists").partitionBy("file_id").text(f"{out_dir}/lines")
    return stats
