"""Reading back the text log of a running-statistics job.

Each log line is ``district,type,avg_price,avg_living_area,avg_price_per_sqm,
offer_count`` with no quoting, a null key printed as ``null``.  A key may
itself hold commas, so a line is split from the right: the last four fields
are the numbers, the one before is the type, and everything before that,
rejoined with commas, is the district.

A micro-batch that failed and was rerun leaves the lines of both attempts;
only the highest attempt of a (job, batch) is valid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def valid_lines(lines: DataFrame) -> DataFrame:
    """Lines of the highest attempt of their (job_id, batch_id).

    The per-batch maximum is one row per batch; a left-semi join keeps the
    matching lines without shuffling their text twice.
    """
    best = lines.groupBy("job_id", "batch_id").agg(F.max("attempt").alias("attempt"))
    return lines.join(best, on=["job_id", "batch_id", "attempt"], how="left_semi")


def _key(field: Column) -> Column:
    return F.when(field == "null", F.lit(None).cast("string")).otherwise(field)


def split_line(line: Column) -> list[Column]:
    """district, type, the three averages (float text widened to double) and the count."""
    parts = F.split(line, ",", -1)
    size = F.size(parts)
    district = F.array_join(F.slice(parts, F.lit(1), size - 5), ",")
    return [
        _key(district).alias("district"),
        _key(F.element_at(parts, -5)).alias("type"),
        F.element_at(parts, -4).cast("float").cast("double").alias("avg_price"),
        F.element_at(parts, -3).cast("float").cast("double").alias("avg_living_area"),
        F.element_at(parts, -2).cast("float").cast("double").alias("avg_price_per_sqm"),
        F.element_at(parts, -1).cast("bigint").alias("offer_count"),
    ]


def parse_lines(lines: DataFrame, keep: tuple[str, ...] = ("job_id", "batch_id", "line_no")) -> DataFrame:
    return lines.select(*keep, *split_line(F.col("line")))


def latest_per_key(parsed: DataFrame) -> DataFrame:
    """Per (job_id, district, type), the values of its line of the highest batch.

    ``max_by`` is an ordinary aggregate, combined map-side, so a key present
    in every batch costs one partial row per task.
    """
    values = F.struct("avg_price", "avg_living_area", "avg_price_per_sqm", "offer_count", "batch_id")
    latest = parsed.groupBy("job_id", "district", "type").agg(
        F.max_by(values, F.col("batch_id")).alias("_v"))
    return latest.select("job_id", "district", "type", "_v.*")
