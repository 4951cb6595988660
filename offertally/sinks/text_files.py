"""Text output of running statistics: result lines in hourly folders.

A result row becomes one line: the key fields, the three averages as 32-bit
floats in Java text, and the count, joined by commas with no quoting; a null
key prints as ``null``.  Lines go to the folder of the UTC hour in which
their window ends (``yyyy-MM-dd--HH``).

A writer bounds its files in bytes by a record limit: the byte limit divided
by the longest line (plus its break).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offertally.functions.text import java_float_text
from offertally.functions.timefn import add_seconds, utc_hour_bucket
from offertally.schema import WINDOW_SECONDS

MAX_FILE_BYTES = 100 * 1024 * 1024


def result_line(keys: Sequence[str] = ("district", "type"), count_col: str = "offer_count") -> Column:
    """The text line of a result row."""
    parts = [F.coalesce(F.col(k), F.lit("null")) for k in keys]
    parts += [java_float_text(c) for c in ("avg_price", "avg_living_area", "avg_price_per_sqm")]
    parts.append(F.col(count_col).cast("string"))
    return F.concat_ws(",", *parts)


def window_end_bucket(window_col: str = "window_start", seconds: int = WINDOW_SECONDS) -> Column:
    """UTC hour folder of the window's end."""
    return utc_hour_bucket(add_seconds(window_col, seconds))


def result_lines(results: DataFrame, keys: Sequence[str] = ("district", "type")) -> DataFrame:
    """(bucket, line) for each running-statistics result row."""
    return results.select(window_end_bucket().alias("bucket"), result_line(keys).alias("line"))


def manifest_of(text: DataFrame) -> DataFrame:
    """Per file of text rows (bucket, file_path, file_size): lines and bytes."""
    return text.groupBy("bucket", "file_path").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.max("file_size").cast("bigint").alias("n_bytes"))
