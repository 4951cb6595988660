"""CSV files on storage as a table of numbered lines.

Large files are read in splits, by many tasks.  A line's number is its place
in its split plus the lines of the splits before it, so no file passes through
one task.  The lines are written once, since row ids hold only within one read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_file_lines(spark: SparkSession, paths: str | list[str], stage_dir: str) -> DataFrame:
    """``file_name``, ``line_no`` (from 1) and ``text`` of every line of the files at ``paths``.

    ``file_name`` is the file's full path as Spark reports it.  A CR before a line
    break stays in ``text``.  A file without any line gives no row.
    """
    return number_lines(split_lines(spark.read.option("lineSep", "\n").text(paths)), stage_dir)


def split_lines(texts: DataFrame) -> DataFrame:
    """``file_name``, ``split`` and ``text`` of lines that Spark reads as text, in batch or as a stream."""
    return texts.select(F.col("_metadata.file_path").alias("file_name"),
                        F.col("_metadata.file_block_start").alias("split"), F.col("value").alias("text"))


def number_lines(lines: DataFrame, stage_dir: str) -> DataFrame:
    """Number the lines of every file from 1; they are written to ``stage_dir``, a new folder."""
    lines.withColumn("id", F.monotonically_increasing_id()).write.mode("errorifexists").parquet(stage_dir)
    lines = lines.sparkSession.read.parquet(stage_dir)
    earlier = Window.partitionBy("file_name").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = lines.groupBy("file_name", "split").agg(
        F.min("id").alias("first_id"), F.count(F.lit(1)).alias("n_lines"))
    splits = splits.select("file_name", "split", "first_id",
                           F.coalesce(F.sum("n_lines").over(earlier), F.lit(0)).alias("lines_before"))
    return lines.join(splits, on=["file_name", "split"]).select(
        "file_name", (F.col("lines_before") + F.col("id") - F.col("first_id") + 1).alias("line_no"), "text")
