"""Running statistics that late offers still correct.

A window's results are sent when it closes.  An offer that comes later, but by no more
than the allowed lateness, still counts: its key's results for that window and for
every later one already sent are sent again.  The last row of a window and key holds.

Keys share Spark's keyed state in groups, so that Python is called once per group and
not once per key and window.  A group keeps each key's totals up to its sealed windows
and the sums of those that may still change, so it holds few windows however long the
feed.  A timer on the event clock wakes the group when its next window closes.
Offers are summed per window and key before they are dealt to the groups.

Spark tells the time by the start of the newest window seen, which closes a window at
the same offer as the arrival times themselves would.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from offertally.functions.measures import price_per_sqm
from offertally.functions.predicates import is_kept
from offertally.functions.timefn import MICROS, window_start
from offertally.operators.aggregates import averages
from offertally.schema import DEFAULT_KEYS, WINDOW_SECONDS
from offertally.sources.replay import END_MARKER, read_staged_stream
from offertally.streaming.event_time_stream import END_OF_TIME
from offertally.streaming.keyed_stream import packed, rocksdb_state, unpacked

AMOUNTS = ["sum_price", "sum_area", "sum_ratio"]
SUMS = [*AMOUNTS, "n", "late_count"]
SUMS_SCHEMA = "sum_price double, sum_area double, sum_ratio double, n long, late_count long"
# The state of a job depends on this number: a checkpoint goes on only with the one it began with.
KEY_GROUPS = 256
# Stands for all sealed windows of a key; earlier than any window.
SEALED = -(1 << 62)


def _running_sums(amounts: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Sums of each key's rows up to each row, by plain additions: pandas' own turn Infinity into NaN."""
    out = np.empty_like(amounts)
    order = np.argsort(key, kind="stable")
    with np.errstate(invalid="ignore"):
        for at in np.split(order, np.flatnonzero(np.diff(key[order])) + 1):
            out[at] = np.cumsum(amounts[at], axis=0)
    return out


class CorrectedTotals(StatefulProcessor):
    """The running statistics of one group of keys; times are in milliseconds, windows named by their start."""

    def __init__(self, keys: Sequence[str], lateness: int, size: int):
        self._keys, self._lateness, self._size = list(keys), lateness * 1000, size * 1000

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._handle = handle
        self._held = handle.getValueState("held", "sums binary")

    def _close_time(self, start):
        """Spark's clock runs behind the newest window by the allowed lateness."""
        return start + self._size - self._lateness - 1

    def _merged(self, parts: list[pd.DataFrame]) -> pd.DataFrame:
        """One row per window and key, in the order of the windows."""
        # pandas has one value for null and NaN; no sum is null, so a null stands for NaN and stays.
        nan_stays = pc.ScalarAggregateOptions(skip_nulls=False)
        rows = pa.Table.from_pandas(pd.concat(parts, ignore_index=True), preserve_index=False)
        names = ["window_ms", *self._keys]
        sums = rows.group_by(names).aggregate([*[(s, "sum", nan_stays) for s in SUMS], ("unsent", "max")])
        return sums.rename_columns([*names, *SUMS, "unsent"]).to_pandas().sort_values("window_ms", ignore_index=True)

    def _send(self, new: list[pd.DataFrame], clock: int) -> Iterator[pd.DataFrame]:
        """Add ``new`` sums; give the statistics of closed windows that were not sent yet or have changed since."""
        held = [unpacked(self._held.get()[0])] if self._held.exists() else []
        rows = self._merged([*held, *[n[["window_ms", *self._keys, *SUMS]].assign(unsent=1) for n in new]])
        by_key = rows.groupby(self._keys, dropna=False, sort=False)
        closed = self._close_time(rows["window_ms"]) <= clock
        # What changes a window changes all later ones of its key.
        unsent = by_key["unsent"].cummax() == 1
        totals = rows.assign(n=by_key["n"].cumsum(), late_count=by_key["late_count"].cumsum())
        totals[AMOUNTS] = _running_sums(rows[AMOUNTS].to_numpy(), by_key.ngroup().to_numpy())
        yield totals.loc[unsent & closed, ["window_ms", *self._keys, *SUMS]]
        waiting = unsent & ~closed
        if waiting.any():
            self._handle.registerTimer(int(self._close_time(rows["window_ms"][waiting].min())))
        sealed = self._close_time(rows["window_ms"]) + self._lateness <= clock
        self._held.update((packed(rows.assign(unsent=waiting.astype("int64"), window_ms=rows["window_ms"].mask(sealed, SEALED))),))

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        yield from self._send(list(rows), timerValues.getCurrentWatermarkInMs())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        yield from self._send([], timerValues.getCurrentWatermarkInMs())

    def close(self) -> None:
        pass


def _summed(keys: Sequence[str]):
    """Sums per window and key of the rows that a task has at hand; drops the end marker."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.Table.from_batches([batch]).filter(batch.column("kept"))
            sums = rows.group_by(["t", "window_ms", *keys]).aggregate([(s, "sum") for s in SUMS])
            yield from sums.rename_columns(["t", "window_ms", *keys, *SUMS]).select(batch.schema.names[:-1]).to_batches()
    return run


def corrected_totals(stream: DataFrame, keys: Sequence[str] = DEFAULT_KEYS, match: str = "any",
                     lateness: int = WINDOW_SECONDS, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Totals per window and key as they are sent and sent again.

    ``stream`` is a staged feed with a flag ``late``.  Rows later than ``lateness`` seconds are dropped.
    """
    ended = F.col(END_MARKER)
    start = window_start(F.when(ended, F.to_timestamp(F.lit(END_OF_TIME))).otherwise(F.col("received_at")), seconds)
    delay = -(-lateness // seconds) * seconds
    one = F.lit(1).cast("long")
    rows = (stream.withColumn("t", F.timestamp_micros(F.unix_micros(start) + 1000))
            .withWatermark("t", f"{delay * 1000 + 1} milliseconds")
            .select("t", F.floor((F.unix_micros("t") - 1000) / (MICROS // 1000)).cast("long").alias("window_ms"), *keys,
                    F.col("price").cast("double").alias("sum_price"), F.col("living_area").cast("double").alias("sum_area"),
                    price_per_sqm().alias("sum_ratio"), one.alias("n"), F.col("late").cast("long").alias("late_count"),
                    (~ended & is_kept(match)).alias("kept")))
    names = ", ".join(f"{k} string" for k in keys)
    summed = rows.mapInArrow(_summed(keys), f"t timestamp, window_ms long, {names}, {SUMS_SCHEMA}")
    totals = summed.withColumn("key_group", F.pmod(F.xxhash64(*keys), F.lit(KEY_GROUPS))).groupBy("key_group").transformWithStateInPandas(
        CorrectedTotals(keys, delay, seconds), f"window_ms long, {names}, {SUMS_SCHEMA}", "Append", "EventTime")
    return totals.withColumns({s: F.coalesce(s, F.lit(float("nan"))) for s in AMOUNTS})


def run_corrected_stream(spark: SparkSession, stage_dir: str, root: str, keys: Sequence[str] = DEFAULT_KEYS,
                         match: str = "any", lateness: int = WINDOW_SECONDS) -> DataFrame:
    """Run the job over a staged feed to its end, or on from where it stopped; return all that it sent."""
    stream = read_staged_stream(spark, stage_dir, spark.read.parquet(stage_dir).schema)
    with rocksdb_state(spark):
        query = (corrected_totals(stream, keys, match, lateness).writeStream.format("parquet").outputMode("append")
                 .option("path", f"{root}/sent").option("checkpointLocation", f"{root}/checkpoint")
                 .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(f"{root}/sent")


def last_sent(sent: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """The results that hold: a correction counts more offers than what it replaces."""
    last = sent.groupBy("window_ms", *keys).agg(F.max_by(F.struct(*SUMS), "n").alias("s")).select("window_ms", *keys, "s.*")
    return last.select(F.timestamp_millis("window_ms").alias("window_start"), *keys, *averages(last), "late_count")
