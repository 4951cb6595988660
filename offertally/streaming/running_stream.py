"""The streaming running-statistics job, restartable and exactly once.

Input is a stored feed, replayed in order (see ``streaming.rated_replay``); the
last part carries an end-of-input marker.  Every micro-batch runs through
``foreachBatch`` and does, with plain DataFrame operations:

1. flag late rows against a zero-tolerance watermark: the largest event
   time of every earlier row, carried in from earlier batches and
   continued inside the batch block-wise (``operators.watermark``);
2. fold the kept on-time rows into partial sums per (window, key) and add
   them to the partials of windows still open from earlier batches;
3. close every window whose end the watermark has reached (all of them
   once the end marker arrives), emit the all-time statistics of each key
   the closed windows touch, and add them to the per-key totals.

Between batches the job keeps three things under its state folder: the
open-window partials, the per-key totals (with the key's last window), and
one commit marker per batch naming the attempt that succeeded, with the
watermark.  Every attempt of a batch writes its state, results and text
files under its own attempt id and never touches another attempt's files;
the batch counts once its marker is published.  A retried batch (same id)
starts again from the previous commit, and readers take only committed
attempts, so a failed attempt adds nothing.  Nothing is overwritten or
deleted.  The structured-streaming checkpoint keeps the source offsets, so
a restart resumes after the last committed chunk.

Nothing here is held on the driver: state and results are tables, and the
only driver-side values are the batch id, a flag and one watermark for each
block of 65,536 rows of the batch.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offertally.functions.predicates import is_kept
from offertally.functions.timefn import add_seconds
from offertally.operators.aggregates import (averages, cumulative_stats, cumulative_totals, single_partials,
                                             sum_partials, upsert_totals)
from offertally.operators.watermark import block_of, flag_late_rows
from offertally.schema import DEFAULT_KEYS, WINDOW_SECONDS
from offertally.sinks.tables import latest_marker, marker_exists, publish_marker
from offertally.sinks.text_files import MAX_FILE_BYTES, manifest_of, result_lines
from offertally.sources.replay import END_MARKER, arrival_time
from offertally.streaming.rated_replay import replay, store_feed

COMMITS = "commits"
DEFAULT_ROWS_PER_CHUNK = 1_000_000


class Commit(NamedTuple):
    batch_id: int
    attempt: str
    watermark: int | None
    ended: bool
    last_position: int


def new_attempt() -> str:
    """An attempt id that partition discovery always reads as a string."""
    return f"t{uuid.uuid4().hex}"


def committed_attempts(spark: SparkSession, commits_dir: str) -> DataFrame:
    """(batch_id, attempt) of every committed batch, read from the markers as a table."""
    if latest_marker(spark, commits_dir) is None:
        return spark.createDataFrame([], "batch_id bigint, attempt string")
    return spark.read.text(commits_dir, wholetext=True).select(
        F.col("_metadata.file_name").cast("bigint").alias("batch_id"),
        F.substring_index("value", "\n", 1).alias("attempt"))


def state_schema(keys: Sequence[str]) -> T.StructType:
    return T.StructType(
        [T.StructField(k, T.StringType(), True) for k in keys]
        + [T.StructField("sum_price", T.DoubleType(), True),
           T.StructField("sum_area", T.DoubleType(), True),
           T.StructField("sum_ratio", T.DoubleType(), True),
           T.StructField("n", T.LongType(), True),
           T.StructField("last_window_start", T.TimestampType(), True)])


class RunningStatsBatch:
    """The ``foreachBatch`` function of the stream job.

    ``root`` is the job's folder (shared storage); results go to
    ``root/results/batch_id=<id>/attempt=<a>``, text lines to
    ``root/lines/bucket=<hour>/batch_id=<id>/attempt=<a>`` and state to
    ``root/state``.
    With ``keep_late`` the rows that come too late for their window are written
    to ``root/late/batch_id=<id>/attempt=<a>`` instead of being lost.
    ``clock_rate`` replaces the event time by the replay clock: the row at
    position p arrives p / rate seconds after the epoch.
    ``jobs`` (a column ``job_id``) lets several jobs share the feed: ``initial`` then
    carries ``job_id``, and every job counts all rows.  As the jobs differ only in what
    they start from, the feed's totals and results are kept once, not once per job;
    reading them adds each job's initial totals (see ``per_job``).
    """

    def __init__(self, root: str, keys: Sequence[str] = DEFAULT_KEYS, match: str = "any",
                 time_col: str = "received_at", clock_rate: int | None = None,
                 initial: DataFrame | None = None, seconds: int = WINDOW_SECONDS,
                 max_file_bytes: int = MAX_FILE_BYTES, write_lines: bool = True,
                 keep_late: bool = False, jobs: DataFrame | None = None):
        self.root = root.rstrip("/")
        self.keys = list(keys)
        self.match = match
        self.time_col = time_col
        self.clock_rate = clock_rate
        self.initial = initial
        self.seconds = seconds
        self.max_file_bytes = max_file_bytes
        self.write_lines = write_lines
        self.keep_late = keep_late
        self.jobs = jobs
        self.total_keys = self.keys if jobs is None else ["job_id", *self.keys]
        self._schemas: dict[str, T.StructType] = {}
        self._last: Commit | None = None

    # -- committed state -------------------------------------------------

    @property
    def state_dir(self) -> str:
        return f"{self.root}/state"

    @property
    def results_dir(self) -> str:
        return f"{self.root}/results"

    @property
    def lines_dir(self) -> str:
        return f"{self.root}/lines"

    @property
    def late_dir(self) -> str:
        return f"{self.root}/late"

    @property
    def commits_dir(self) -> str:
        return f"{self.state_dir}/{COMMITS}"

    def committed(self, spark: SparkSession) -> Commit | None:
        """The last committed batch, with its watermark in microseconds."""
        found = latest_marker(spark, self.commits_dir)
        if found is None:
            return None
        attempt, wm, ended, last = found[1].strip().split("\n")
        return Commit(int(found[0]), attempt, int(wm) if wm != "-" else None, ended == "1", int(last))

    def _committed_before(self, spark: SparkSession, batch_id: int) -> Commit | None:
        """The last commit; all markers are looked through only if it isn't the one just published."""
        last = self._last
        if last and last.batch_id == batch_id - 1 and not marker_exists(spark, self.commits_dir, f"{batch_id:020d}"):
            return last
        return self.committed(spark)

    def _version(self, batch_id: int, attempt: str, what: str) -> str:
        return f"{self.state_dir}/b={batch_id}/a={attempt}/{what}"

    def _read(self, spark: SparkSession, path: str, what: str) -> DataFrame:
        """One of the job's tables; Spark looks into the files for its schema only the first time."""
        if what not in self._schemas:
            self._schemas[what] = spark.read.parquet(path).schema
        return spark.read.schema(self._schemas[what]).parquet(path)

    def _totals(self, spark: SparkSession, commit: Commit | None) -> DataFrame:
        if commit is not None:
            return self._read(spark, self._version(commit.batch_id, commit.attempt, "totals"), "totals")
        return self.initial_totals(spark) if self.jobs is None else spark.createDataFrame([], state_schema(self.keys))

    def initial_totals(self, spark: SparkSession) -> DataFrame:
        if self.initial is None:
            return spark.createDataFrame([], state_schema(self.total_keys))
        return self.initial.select(*self.total_keys, "sum_price", "sum_area", "sum_ratio",
                                   F.col("n").cast("bigint").alias("n"), "last_window_start")

    def per_job(self, totals: DataFrame) -> DataFrame:
        """Each row of the feed's totals once per job, with the job's initial totals of that key added."""
        sums = ["sum_price", "sum_area", "sum_ratio", "n"]
        rows = totals.crossJoin(F.broadcast(self.jobs))
        start = sum_partials(self.initial_totals(totals.sparkSession), self.total_keys)
        start = start.select(*[F.col(c).alias(f"_{c}") for c in start.columns])
        same_key = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in self.total_keys]
        return rows.join(start, on=same_key, how="left").withColumns(
            {c: F.col(c) + F.coalesce(F.col(f"_{c}"), F.lit(0)) for c in sums}).drop(*start.columns)

    def results_of(self, stored: DataFrame) -> DataFrame:
        """Statistics rows from what the batches stored as results."""
        if self.jobs is None:
            return stored
        rows = self.per_job(stored)
        kept = [c for c in ("batch_id", "attempt") if c in stored.columns]
        return rows.select("window_start", *self.total_keys, *averages(rows), *kept)

    def _open_windows(self, spark: SparkSession, commit: Commit | None) -> DataFrame | None:
        if commit is None:
            return None
        return self._read(spark, self._version(commit.batch_id, commit.attempt, "windows"), "windows").where(
            ~F.col("closed"))

    # -- one micro-batch -------------------------------------------------

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        commit = self._committed_before(spark, batch_id)
        if commit is not None and commit.batch_id >= batch_id:
            return
        wm0 = commit.watermark if commit else None
        attempt = new_attempt()

        rows = batch.where(~F.col(END_MARKER))
        if self.clock_rate:
            rows = rows.withColumn(self.time_col, arrival_time(F.col("position"), self.clock_rate))
        names = ["seq"] if self.keep_late else []
        rows = rows.select("position", *names, self.time_col, *self.keys, "price", "living_area")
        seen = self._seen(batch)
        ended = any(b["ended"] for b in seen)
        last = self._check_order(commit, min((b["first"] for b in seen if b["first"] is not None), default=None),
                                 max((b["last"] for b in seen if b["last"] is not None), default=None))
        # The watermark before each block of the batch, and after the last one.
        marks = [wm0]
        for b in seen:
            marks.append(max((t for t in (marks[-1], b["t"]) if t is not None), default=None))
        wm1 = marks[-1]

        before_block = F.array(*[F.lit(m).cast("bigint") for m in marks])
        initial_wm = F.timestamp_micros(F.get(before_block, block_of("position") - F.lit(seen[0]["block"] if seen else 0)))
        flagged = flag_late_rows(rows, order_col="position", time_col=self.time_col,
                                 seconds=self.seconds, initial=initial_wm, in_blocks=True)
        if self.keep_late:
            self._write_late(flagged, batch_id, attempt)
        merged = single_partials(flagged.where(~F.col("late")), self.keys,
                                 time_col=self.time_col, seconds=self.seconds, match=self.match)
        pending = self._open_windows(spark, commit)
        if pending is not None:
            merged = merged.unionByName(pending.drop("closed"))
        windows = sum_partials(merged, ["window_start", *self.keys])
        if ended:
            closed = F.lit(True)
        elif wm1 is None:
            closed = F.lit(False)
        else:
            closed = add_seconds("window_start", self.seconds) <= F.timestamp_micros(F.lit(wm1))
        windows.withColumn("closed", closed).write.mode("errorifexists").parquet(
            self._version(batch_id, attempt, "windows"))

        closing = self._read(spark, self._version(batch_id, attempt, "windows"), "windows").where(F.col("closed"))
        totals = self._totals(spark, commit)
        running = cumulative_stats if self.jobs is None else cumulative_totals
        results = running(closing, self.keys, initial=totals)
        result_path = f"{self.results_dir}/batch_id={batch_id}/attempt={attempt}"
        results.write.mode("errorifexists").parquet(result_path)

        if self.write_lines:
            self._write_lines(self.results_of(self._read(spark, result_path, "results")), batch_id, attempt)

        delta = closing.withColumnRenamed("window_start", "last_window_start")
        upsert_totals(totals, delta, self.keys).write.mode("errorifexists").parquet(
            self._version(batch_id, attempt, "totals"))

        wm_text = str(wm1) if wm1 is not None else "-"
        publish_marker(spark, self.commits_dir, f"{batch_id:020d}",
                       f"{attempt}\n{wm_text}\n{int(ended)}\n{last}")
        self._last = Commit(batch_id, attempt, wm1, ended, last)

    def _seen(self, batch: DataFrame) -> list[Row]:
        """Per block of the batch, in order: its positions, its largest event time and whether the feed ends in it."""
        marker = F.col(END_MARKER)
        event_time = arrival_time(F.col("position"), self.clock_rate) if self.clock_rate else F.col(self.time_col)
        blocks = batch.groupBy(block_of("position").alias("block")).agg(
            F.max(marker).alias("ended"), F.max(F.when(~marker, F.unix_micros(event_time))).alias("t"),
            F.min(F.when(~marker, F.col("position"))).alias("first"),
            F.max(F.when(~marker, F.col("position"))).alias("last"))
        return sorted(blocks.collect(), key=lambda b: b["block"])

    @staticmethod
    def _check_order(commit: Commit | None, first: int | None, last: int | None) -> int:
        """The last position seen so far; raises if a batch doesn't follow the one before it.

        Rows out of order would be taken for late ones, and rows after the end
        marker would find their windows closed, so the job stops instead.
        """
        before = commit.last_position if commit else -1
        if first is None or last is None:
            return before
        if commit is not None and commit.ended:
            raise ValueError(f"input at position {first} after the end of the feed")
        if first != before + 1:
            raise ValueError(f"feed out of order: position {first} follows {before}")
        return last

    def _write_late(self, flagged: DataFrame, batch_id: int, attempt: str) -> None:
        (flagged.where(F.col("late")).select(
            "seq", self.time_col, "window_start", F.col("watermark").alias("watermark_at"), *self.keys,
            "price", "living_area", is_kept(self.match).alias("kept"))
         .write.mode("errorifexists").parquet(f"{self.late_dir}/batch_id={batch_id}/attempt={attempt}"))

    def _write_lines(self, results: DataFrame, batch_id: int, attempt: str) -> None:
        # The results lie in few files; writing out floats takes long enough to need every core.
        results = results.repartition(results.sparkSession.sparkContext.defaultParallelism)
        lines = result_lines(results, self.keys).select(
            "bucket", F.lit(batch_id).cast("bigint").alias("batch_id"),
            F.lit(attempt).alias("attempt"), "line")
        lines = lines.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            longest = lines.agg(F.max(F.octet_length("line"))).first()[0]
            if longest is None:
                return
            per_file = max(1, self.max_file_bytes // (longest + 1))
            (lines.repartitionByRange("bucket", "line").sortWithinPartitions("bucket")
             .write.mode("append").option("maxRecordsPerFile", per_file)
             .partitionBy("bucket", "batch_id", "attempt").text(self.lines_dir))
        finally:
            lines.unpersist()


def run_running_stream(feed: DataFrame, root: str, keys: Sequence[str] = DEFAULT_KEYS,
                       match: str = "any", time_col: str = "received_at",
                       clock_rate: int | None = None, initial: DataFrame | None = None,
                       rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
                       trigger_seconds: float | None = None, write_lines: bool = True,
                       order_col: str = "seq", keep_late: bool = False,
                       jobs: DataFrame | None = None) -> RunningStatsBatch:
    """Store ``feed`` in ``order_col`` order and run the stream job over it to the end.

    Each micro-batch takes ``rows_per_chunk`` rows.  With ``trigger_seconds`` they
    follow one another at that interval at least instead of as fast as they can,
    which caps the replay rate at ``rows_per_chunk / trigger_seconds`` rows per second.
    """
    root = root.rstrip("/")
    job = RunningStatsBatch(root, keys, match, time_col, clock_rate, initial,
                            write_lines=write_lines, keep_late=keep_late, jobs=jobs)
    replay(store_feed(feed, f"{root}/replayed", order_col), job, f"{root}/checkpoint", rows_per_chunk, trigger_seconds)
    return job


def _committed_only(spark: SparkSession, job: RunningStatsBatch, df: DataFrame) -> DataFrame:
    done = committed_attempts(spark, job.commits_dir)
    return df.join(done, on=["batch_id", "attempt"], how="left_semi")


def read_results(spark: SparkSession, job: RunningStatsBatch) -> DataFrame:
    """All statistics rows of the job's committed batches (without batch and attempt)."""
    results = spark.read.parquet(job.results_dir)
    return job.results_of(_committed_only(spark, job, results)).drop("batch_id", "attempt")


def read_late(spark: SparkSession, job: RunningStatsBatch) -> DataFrame:
    """The late rows that committed batches set aside."""
    return _committed_only(spark, job, spark.read.parquet(job.late_dir)).drop("batch_id", "attempt")


def read_lines(spark: SparkSession, job: RunningStatsBatch) -> DataFrame:
    """The text lines of committed batches: bucket, batch_id, file path and size, line."""
    if latest_marker(spark, job.commits_dir) is None or read_results(spark, job).isEmpty():
        return spark.createDataFrame([], "bucket string, batch_id bigint, file_path string, file_size bigint, line string")
    text = spark.read.text(job.lines_dir).select(
        "bucket", "batch_id", "attempt", F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_size").alias("file_size"), F.col("value").alias("line"))
    return _committed_only(spark, job, text).drop("attempt")


def read_manifest(spark: SparkSession, job: RunningStatsBatch) -> DataFrame:
    """Per committed text file: bucket, path, lines and bytes."""
    return manifest_of(read_lines(spark, job))


def read_state(spark: SparkSession, job: RunningStatsBatch) -> DataFrame:
    """The job's last committed per-key totals, in the saved-state form."""
    commit = job.committed(spark)
    if commit is None:
        return spark.createDataFrame([], state_schema(job.total_keys))
    totals = spark.read.parquet(job._version(commit.batch_id, commit.attempt, "totals"))
    if job.jobs is None:
        return totals
    # A job also keeps the keys that the feed didn't bring.
    return upsert_totals(job.initial_totals(spark), totals.crossJoin(F.broadcast(job.jobs)), job.total_keys)


def read_state_history(spark: SparkSession, job: RunningStatsBatch) -> DataFrame:
    """Per committed batch: its watermark and the new totals of each key that it changed."""
    marker = F.split("value", "\n")
    commits = spark.read.text(job.commits_dir, wholetext=True).select(
        F.col("_metadata.file_name").cast("bigint").alias("batch_id"), marker[0].alias("attempt"),
        F.timestamp_micros(F.nullif(marker[1], F.lit("-")).cast("bigint")).alias("watermark"))
    before = commits.select((F.col("batch_id") + 1).alias("batch_id"), F.col("watermark").alias("closed_before"))
    totals = spark.read.option("basePath", job.state_dir).parquet(f"{job.state_dir}/b=*/a=*/totals")
    versions = (totals.withColumn("batch_id", F.col("b").cast("bigint")).withColumnRenamed("a", "attempt")
                .join(commits, on=["batch_id", "attempt"]).join(before, on="batch_id", how="left"))
    # Windows that ended by the watermark before this batch were closed by earlier ones.
    changed = versions.where(
        F.coalesce(add_seconds("last_window_start", job.seconds) > F.col("closed_before"), F.lit(True)))
    if job.jobs is not None:
        changed = job.per_job(changed)
    return changed.select("batch_id", "watermark", *job.total_keys, "sum_price", "sum_area",
                          "sum_ratio", "n", "last_window_start")
