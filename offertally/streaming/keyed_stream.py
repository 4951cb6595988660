"""The running statistics on Spark's keyed state.

Open windows are summed by a streaming ``groupBy``, which combines rows before the
shuffle and hands on each window once, when the watermark has passed its end.  A
stateful processor then holds one value per key, its all-time totals: it adds the
closed windows in time order and emits the statistics after each.  A micro-batch so
reads and writes the totals of the keys it changes and no others.

Both kinds of state, the position in the input and the list of result files belong
to the query's checkpoint.  A query that is started again continues its totals, and a
batch that is repeated gives no row twice.  Spark can read the totals of a running or
stopped query from the checkpoint, see :func:`current_totals`.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from offertally.operators.aggregates import averages
from offertally.schema import DEFAULT_KEYS, PARTIAL_MEASURES
from offertally.sources.replay import read_staged_stream
from offertally.streaming.event_time_stream import closed_window_sums

STATE_PROVIDER = ("spark.sql.streaming.stateStore.providerClass",
                  "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
STATE_PARTS = "spark.sql.shuffle.partitions"
TOTALS = "sum_price double, sum_area double, sum_ratio double, n long"


@contextmanager
def rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Keyed state needs this store, in no more parts than there are cores.

    Every micro-batch opens and saves each part, however little it holds.  A query keeps
    the settings it was started with.
    """
    parts = min(int(spark.conf.get(STATE_PARTS)), spark.sparkContext.defaultParallelism)
    settings = dict([STATE_PROVIDER, (STATE_PARTS, str(parts))])
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def packed(rows: pd.DataFrame) -> bytes:
    """A table as one value of keyed state."""
    table = pa.Table.from_pandas(rows, preserve_index=False)
    out = pa.BufferOutputStream()
    with pa.ipc.new_stream(out, table.schema) as writer:
        writer.write_table(table)
    return out.getvalue().to_pybytes()


def unpacked(data: bytes) -> pd.DataFrame:
    return pa.ipc.open_stream(data).read_pandas()


class KeyTotals(StatefulProcessor):
    """All-time totals of one key; emits them after every closed window."""

    def __init__(self, keys: Sequence[str]):
        self._keys = list(keys)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._totals = handle.getValueState("totals", TOTALS)

    def handleInitialState(self, key, initialState: Row, timerValues) -> None:
        self._totals.update(tuple(initialState[m] for m in PARTIAL_MEASURES))

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        totals = tuple(self._totals.get()) if self._totals.exists() else (0.0, 0.0, 0.0, 0)
        for window in sorted(rows, key=lambda r: r["window_start"]):
            totals = tuple(t + window[m] for t, m in zip(totals, PARTIAL_MEASURES))
            yield Row(window_start=window["window_start"], **dict(zip(self._keys, key)), **dict(zip(PARTIAL_MEASURES, totals)))
        self._totals.update(totals)

    def close(self) -> None:
        pass


def running_totals(closed: DataFrame, keys: Sequence[str] = DEFAULT_KEYS, initial: DataFrame | None = None) -> DataFrame:
    """Per closed window of a stream, the key's totals up to it; ``initial`` are totals to start from."""
    schema = ", ".join(["window_start timestamp", *[f"{k} string" for k in keys], TOTALS])
    start = None if initial is None else initial.select(*keys, *PARTIAL_MEASURES).groupBy(*keys)
    return closed.groupBy(*keys).transformWithState(KeyTotals(keys), schema, "Append", "None", start)


def start_keyed_stream(stream: DataFrame, root: str, keys: Sequence[str] = DEFAULT_KEYS, match: str = "any",
                       initial: DataFrame | None = None, trigger_seconds: float | None = None) -> StreamingQuery:
    """Start the job over a stream of offers; results go to ``root/results`` as sums per window and key.

    Without ``trigger_seconds`` it takes what is there and stops.
    """
    spark = stream.sparkSession
    totals = running_totals(closed_window_sums(stream, keys, match), keys, initial)
    trigger = {"processingTime": f"{trigger_seconds} seconds"} if trigger_seconds else {"availableNow": True}
    with rocksdb_state(spark):
        return (totals.writeStream.format("parquet").outputMode("append").option("path", f"{root}/results")
                .option("checkpointLocation", f"{root}/checkpoint").trigger(**trigger).start())


def run_keyed_stream(spark: SparkSession, stage_dir: str, root: str, keys: Sequence[str] = DEFAULT_KEYS,
                     match: str = "any", initial: DataFrame | None = None) -> DataFrame:
    """Run the job over a staged feed to its end, or on from where it stopped; return all its statistics."""
    stream = read_staged_stream(spark, stage_dir, spark.read.parquet(stage_dir).schema)
    start_keyed_stream(stream, root, keys, match, initial).awaitTermination()
    results = spark.read.parquet(f"{root}/results")
    return results.select("window_start", *keys, *averages(results))


def current_totals(spark: SparkSession, root: str) -> DataFrame:
    """The totals per key that the job holds now, read from its checkpoint."""
    state = (spark.read.format("statestore").option("path", f"{root}/checkpoint")
             .option("operatorId", 0).option("stateVarName", "totals").load())
    return state.select("key.*", "value.*")
