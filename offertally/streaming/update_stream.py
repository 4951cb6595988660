"""Running statistics in update mode with Spark's own streaming state.

No row is late here: every kept row counts.  The kept rows are summed per
key by a streaming ``groupBy`` whose state store (checkpointed) holds one
partial per key; in update mode each trigger emits only the keys whose
sums changed.  Each trigger's output is written under its batch id and its
own attempt id, and counts once a commit marker names that attempt; a
retried trigger writes a new attempt and the failed one is never read.  The
current statistics are each key's row from its latest committed trigger.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from offertally.functions.predicates import is_kept
from offertally.operators.aggregates import averages, partial_columns
from offertally.schema import DEFAULT_KEYS
from offertally.sinks.tables import marker_exists, publish_marker
from offertally.sources.replay import END_MARKER, read_staged_stream
from offertally.streaming.running_stream import committed_attempts, new_attempt


REFRESH_SECONDS = 30


def changed_key_sums(stream: DataFrame, keys: Sequence[str] = DEFAULT_KEYS,
                     match: str = "any") -> DataFrame:
    """Streaming all-time sums and count per key over the kept rows."""
    rows = stream.where(~F.col(END_MARKER)) if END_MARKER in stream.columns else stream
    return rows.where(is_kept(match)).groupBy(*keys).agg(
        *partial_columns(), F.max("arrived_at").alias("updated_at"))


def start_updates(stream: DataFrame, root: str, keys: Sequence[str] = DEFAULT_KEYS, match: str = "any",
                  trigger_seconds: int | None = REFRESH_SECONDS) -> StreamingQuery:
    """Start the update-mode query over any stream that has the offer fields.

    Rows count when they arrive; ``updated_at`` is the clock's time of the
    trigger that last changed a key.  Without ``trigger_seconds`` the query takes
    what is there and stops.  Started again on the same ``root``, it continues
    the totals.  Read the results with :func:`latest_per_key`.
    """
    updates = f"{root.rstrip('/')}/updates"

    def write_changes(changed: DataFrame, batch_id: int) -> None:
        name = f"{batch_id:020d}"
        if marker_exists(changed.sparkSession, f"{updates}-commits", name):
            return
        attempt = new_attempt()
        changed.write.mode("errorifexists").parquet(
            f"{updates}/batch_id={batch_id}/attempt={attempt}")
        publish_marker(changed.sparkSession, f"{updates}-commits", name, attempt)

    trigger = {"processingTime": f"{trigger_seconds} seconds"} if trigger_seconds else {"availableNow": True}
    sums = changed_key_sums(stream.withColumn("arrived_at", F.current_timestamp()), keys, match)
    return (sums.writeStream.outputMode("update").foreachBatch(write_changes)
            .option("checkpointLocation", f"{root.rstrip('/')}/checkpoint").trigger(**trigger).start())


def run_update_stream(spark: SparkSession, stage_dir: str, root: str,
                      keys: Sequence[str] = DEFAULT_KEYS, match: str = "any") -> str:
    """Run the update-mode query over staged chunks; return the updates folder."""
    schema = spark.read.parquet(stage_dir).schema
    query = start_updates(read_staged_stream(spark, stage_dir, schema), root, keys, match, trigger_seconds=None)
    query.awaitTermination()
    return f"{root.rstrip('/')}/updates"


def latest_per_key(spark: SparkSession, updates: str, keys: Sequence[str] = DEFAULT_KEYS,
                   with_time: bool = False) -> DataFrame:
    """Current statistics: each key's row from its latest trigger, ``with_time`` also when that was."""
    emitted = spark.read.parquet(updates).join(
        committed_attempts(spark, f"{updates}-commits"), on=["batch_id", "attempt"],
        how="left_semi")
    sums = ["sum_price", "sum_area", "sum_ratio", "n", "updated_at"]
    latest = emitted.groupBy(*keys).agg(
        F.max_by(F.struct(*sums), "batch_id").alias("s")).select(*keys, "s.*")
    return latest.select(*keys, *averages(latest), *(["updated_at"] if with_time else []))
