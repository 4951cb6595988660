"""The stream job with Spark's own event-time windows.

A streaming ``groupBy`` holds the sums of open windows in the state store and
appends each window's sums once, when the watermark passes its end.  Spark moves
the watermark between micro-batches, not between rows, so it drops at most the
rows that :mod:`offertally.streaming.running_stream` drops, usually fewer.  In
return a micro-batch writes only the windows it closes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offertally.functions.predicates import is_kept
from offertally.operators.aggregates import cumulative_stats, partial_columns
from offertally.schema import DEFAULT_KEYS, WINDOW_SECONDS
from offertally.sources.replay import END_MARKER, read_staged_stream
from offertally.streaming.running_stream import new_attempt

# The end marker's event time: after every window that a feed can hold.
END_OF_TIME = "9999-01-01 00:00:00"


def closed_window_sums(stream: DataFrame, keys: Sequence[str] = DEFAULT_KEYS, match: str = "any",
                       seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Streaming sums and count per (window, key) over the kept rows of a staged feed."""
    ended = F.col(END_MARKER)
    event_time = F.when(ended, F.to_timestamp(F.lit(END_OF_TIME))).otherwise(F.col("received_at"))
    rows = stream.withColumn("received_at", event_time).withWatermark("received_at", "0 seconds")
    # The marker passes the filter to move the watermark; its own window never closes.
    return (rows.where(ended | is_kept(match))
            .groupBy(F.window("received_at", f"{seconds} seconds").alias("w"), *keys)
            .agg(*partial_columns())
            .select(F.col("w.start").alias("window_start"), *keys, "sum_price", "sum_area", "sum_ratio", "n"))


def run_event_time_stream(spark: SparkSession, stage_dir: str, root: str, keys: Sequence[str] = DEFAULT_KEYS,
                          match: str = "any") -> DataFrame:
    """Run the staged feed to its end and return the running statistics.

    ``root/windows`` receives the closed windows and ``root/batch_times`` the time
    that each micro-batch took.  Run again on the same ``root``, it continues.
    """
    schema = spark.read.parquet(stage_dir).schema
    query = (closed_window_sums(read_staged_stream(spark, stage_dir, schema), keys, match)
             .writeStream.format("parquet").outputMode("append").option("path", f"{root}/windows")
             .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    times = {}
    ended = False
    while not ended:
        ended = query.awaitTermination(1)
        # Spark keeps only the latest reports, so they are gathered while it runs.
        times.update({p["batchId"]: (p["numInputRows"], p["batchDuration"]) for p in query.recentProgress})
    spark.createDataFrame([(b, *t) for b, t in times.items()], "batch_id long, input_rows long, millis long") \
        .write.parquet(f"{root}/batch_times/run={new_attempt()}")
    return cumulative_stats(spark.read.parquet(f"{root}/windows"), keys)
