"""Replay of a stored feed: positions, arrival times and staged chunks.

A replay feeds stored input by list index at a capped rate.  Here the
index is a dense 0-based *position* in ``seq`` order, computed block-wise
(see ``operators.prefix``), and the replay clock is derived from it: the row
at position p arrives ``p / rate`` seconds after the start.

For a streaming replay the positioned feed is staged as Parquet chunks of
about ``rows_per_chunk`` consecutive positions.  A chunk is several files, so that a
micro-batch is read by several tasks; a file stream that takes as many files
per trigger as a chunk has then reads one chunk per micro-batch, in order.
The order rests on the files' modification times, which some stores don't
let a writer set; jobs that need it check the positions of each batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offertally.operators.prefix import dense_position
from offertally.schema import DEFAULT_RATE

END_MARKER = "end_of_input"
ROWS_PER_FILE = 125_000
# Order values per block of a staged feed: 2 ** BLOCK_BITS at most.
BLOCK_BITS = 16
# A file stream skips files older than this; stored feeds may be of any age.
MAX_FILE_AGE = "36500d"


def with_position(df: DataFrame, order_col: str = "seq", out_col: str = "position", block_bits: int = 16,
                  deal_by: Callable[[Column], dict[str, Column]] | None = None) -> DataFrame:
    return dense_position(df, order_col, out_col, block_bits=block_bits, deal_by=deal_by)


def arrival_time(position: F.Column, rate: int = DEFAULT_RATE, start_micros: int = 0) -> F.Column:
    """Start + floor(p * 1e6 / rate) microseconds."""
    inside = F.pmod(position, F.lit(rate))
    offset = (((position - inside) / F.lit(rate)).cast("bigint") * 1_000_000
              + F.floor(inside * F.lit(1_000_000) / F.lit(rate)).cast("bigint"))
    return F.timestamp_micros(F.lit(start_micros) + offset)


def replay_second(position: F.Column, rate: int = DEFAULT_RATE) -> F.Column:
    return F.floor(position / F.lit(rate)).cast("bigint")


def stamp_arrival(df: DataFrame, rate: int = DEFAULT_RATE, start_micros: int = 0,
                  order_col: str = "seq", out_col: str = "arrival_ts") -> DataFrame:
    """Add ``position`` and the arrival time the replay clock gives it."""
    out = with_position(df, order_col)
    return out.withColumn(out_col, arrival_time(F.col("position"), rate, start_micros))


def _set_modification_times(spark: SparkSession, stage_dir: str) -> int:
    """Give chunk files rising modification times in chunk order; return the number of chunks."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(stage_dir)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files = []
    it = fs.listFiles(root, True)
    while it.hasNext():
        status = it.next()
        path = status.getPath()
        name = path.getName()
        if name.endswith(".parquet"):
            part, chunk = (int(p.getName().split("=", 1)[1])
                           for p in (path.getParent(), path.getParent().getParent()))
            files.append(((chunk, part), path.toString(), path))
    files.sort(key=lambda f: (f[0], f[1]))
    base = int(jvm.java.lang.System.currentTimeMillis()) - 1000 * (len(files) + 1)
    for i, (_, _, path) in enumerate(files):
        fs.setTimes(path, base + 1000 * i, -1)
    return files[-1][0][0] + 1 if files else 0


def stage_chunks(df: DataFrame, stage_dir: str, rows_per_chunk: int,
                 order_col: str = "seq", end_marker: bool = True,
                 rows_per_file: int = ROWS_PER_FILE) -> int:
    """Stage ``df`` for replay: chunks of consecutive positions, in order.

    Each chunk is a row of files ``chunk=<k>/part=<i>`` of about
    ``rows_per_file`` rows, each written and read by a task of its own.  Files
    begin where a small block of the order begins, so that a row's file is known
    before its position is and the feed is shuffled once; rows of one order value
    share a file.  With ``end_marker`` the
    last chunk also holds one row flagged ``end_of_input`` that comes after every
    real row; the stream job uses it to close the last window.  An empty feed gives
    a chunk with that row alone.  Returns the number of chunks.
    """
    spark = df.sparkSession
    total, first, last = df.agg(F.count(F.lit(1)), F.min(order_col), F.max(order_col)).first()
    rows = df.withColumn(END_MARKER, F.lit(False))
    if end_marker:
        end = {order_col: F.lit(0 if last is None else last + 1), END_MARKER: F.lit(True)}
        rows = rows.unionByName(spark.range(1).select(
            *[end.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in rows.schema]))

    def file_of(start: Column) -> dict[str, Column]:
        position = F.least(start, F.lit(max(total - 1, 0)))
        return {"chunk": F.floor(position / F.lit(rows_per_chunk)).cast("bigint"),
                "part": F.floor(F.pmod(position, F.lit(rows_per_chunk)) / F.lit(rows_per_file)).cast("bigint")}

    # A block is the span of order values in which a 32nd of a file's rows lie on average.
    span = (last - first + 1) * min(rows_per_chunk, rows_per_file) // (32 * total) if total else 1
    positioned = with_position(rows, order_col, block_bits=min(BLOCK_BITS, max(1, span).bit_length() - 1),
                               deal_by=file_of)
    positioned.write.mode("errorifexists").partitionBy("chunk", "part").parquet(stage_dir)
    return _set_modification_times(spark, stage_dir)


def read_staged_stream(spark: SparkSession, stage_dir: str, schema) -> DataFrame:
    """The staged chunks as a stream, one chunk per micro-batch in order."""
    files = spark.read.schema(schema).parquet(stage_dir).select("part").distinct().count()
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files)
            .option("maxFileAge", MAX_FILE_AGE).parquet(stage_dir))
