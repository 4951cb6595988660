"""The stream job and its variants, each run over the stored listings.

Each query stores the listings as an ordered replay feed in a fresh folder
under the shared folder, runs the stream job over it to the end, and
returns what the job wrote: its statistics rows, its text lines or its
file manifest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offertally.functions.text import parse_java_float
from offertally.operators.aggregates import averages
from offertally.plans.csv_jobs import file_checks, replay_index
from offertally.operators.watermark import flag_late_rows, is_late
from offertally.plans.lateness import LATE_ROWS_SQL
from offertally.plans.result_log_jobs import (STATE_FROM_RESULT_LOG_SQL, result_log_current_view,
                                              state_from_log, write_recovered_state)
from offertally.schema import DEFAULT_RATE, WINDOW_SECONDS
from offertally.session import new_run_dir
from offertally.sinks.tables import commit_table, read_committed
from offertally.sources import csv_lines as csv
from offertally.sources.replay import stage_chunks
from offertally.sources.tables import listings, offer_csv_lines, state_snapshots
from offertally.streaming.corrected_stream import last_sent, run_corrected_stream
from offertally.streaming.csv_stream import current_stats, land_files, run_csv_file_stream
from offertally.streaming.event_time_stream import run_event_time_stream
from offertally.streaming.keyed_stream import run_keyed_stream
from offertally.streaming.replay_stream import read_replayed, run_replay
from offertally.streaming.running_stream import (DEFAULT_ROWS_PER_CHUNK, read_lines,
                                                 read_manifest, read_results, read_state,
                                                 read_state_history, run_running_stream)
from offertally.streaming.update_stream import latest_per_key, run_update_stream

KEYS = ["district", "type"]
_FEED = ["seq", "received_at", "price", "living_area"]
REPLAY_SECONDS = 5


def _feed(spark: SparkSession, tables_dir: str, keys=KEYS) -> DataFrame:
    return listings(spark, tables_dir).select(*_FEED, *keys)


def stream_stats(spark: SparkSession, tables_dir: str, keys=KEYS, match: str = "any",
                 rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK, initial: DataFrame | None = None,
                 purpose: str = "stream-job"):
    """Run the stream job over the listings; return the finished job."""
    root = new_run_dir(spark, purpose)
    return run_running_stream(_feed(spark, tables_dir, keys), root, keys, match,
                              initial=initial, rows_per_chunk=rows_per_chunk)


def offer_stats_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running statistics per district and type as each 30 s window closes."""
    return read_results(spark, stream_stats(spark, tables_dir))


def offer_stats_stream_job_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stream job keeping only offers that meet both thresholds."""
    return read_results(spark, stream_stats(spark, tables_dir, match="all"))


def offer_stats_town_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stream job keyed by town and type."""
    return read_results(spark, stream_stats(spark, tables_dir, keys=["town", "type"]))


def offer_stats_restart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stream job continuing every key's totals from a saved state."""
    saved = state_snapshots(spark, tables_dir)
    job = stream_stats(spark, tables_dir, initial=saved, purpose="stream-restart")
    return read_results(spark, job)


def offer_stats_resume_from_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every job of the text log brought back from it and continued over the listings.

    The recovered totals are published as a state table, from which one stream
    feeds all jobs; the continued totals replace it, so the next restart reads no log.
    """
    base = new_run_dir(spark, "resumed-state")
    write_recovered_state(state_from_log(result_log_current_view(spark, tables_dir)), base)
    saved = read_committed(spark, base)
    job = run_running_stream(_feed(spark, tables_dir), new_run_dir(spark, "stream-resume"), KEYS, initial=saved,
                             jobs=saved.select("job_id").distinct(), write_lines=False)
    commit_table(read_state(spark, job), base)
    state = read_committed(spark, base)
    return state.select("job_id", *KEYS, *averages(state))


def stream_state_history(spark: SparkSession, tables_dir: str, rows_per_batch: int = 10_000) -> DataFrame:
    """Each version of the stream job's totals: what every micro-batch changed, and its watermark."""
    job = run_running_stream(_feed(spark, tables_dir), new_run_dir(spark, "state-history"), KEYS,
                             rows_per_chunk=rows_per_batch, write_lines=False)
    return read_state_history(spark, job)


def offer_stats_event_time_append(spark: SparkSession, tables_dir: str,
                                  rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Running statistics from windows that Spark's own watermark closes."""
    root = new_run_dir(spark, "event-time")
    stage_chunks(_feed(spark, tables_dir), f"{root}/stage", rows_per_chunk)
    return run_event_time_stream(spark, f"{root}/stage", root, KEYS)


def offer_stats_keyed_state(spark: SparkSession, tables_dir: str,
                            rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """The stream job on Spark's keyed state; late rows are left out when the feed is staged."""
    root = new_run_dir(spark, "keyed-state")
    feed = flag_late_rows(_feed(spark, tables_dir))
    stage_chunks(feed.where(~F.col("late")).select(*_FEED, *KEYS), f"{root}/stage", rows_per_chunk)
    return run_keyed_stream(spark, f"{root}/stage", root, KEYS)


def offer_stats_late_corrections(spark: SparkSession, tables_dir: str, lateness: int = WINDOW_SECONDS,
                                 rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """The stream job with allowed lateness: the results of every window as they were last sent.

    The feed is staged with each row's lateness by the arrivals before it, since Spark's
    own clock moves between micro-batches only.  It is written once with that lateness,
    as staging goes over its feed more than once.
    """
    root = new_run_dir(spark, "late-corrections")
    flagged = flag_late_rows(_feed(spark, tables_dir))
    in_time = ~is_late(seconds=WINDOW_SECONDS + lateness)
    flagged.where(in_time).select(*_FEED, *KEYS, "late").write.mode("errorifexists").parquet(f"{root}/feed")
    stage_chunks(spark.read.parquet(f"{root}/feed"), f"{root}/stage", rows_per_chunk)
    return last_sent(run_corrected_stream(spark, f"{root}/stage", root, KEYS, lateness=lateness), KEYS)


def offer_stats_replayed_at_rate(spark: SparkSession, tables_dir: str,
                                 rate: int = DEFAULT_RATE,
                                 trigger_seconds: float | None = REPLAY_SECONDS) -> DataFrame:
    """The stream job with event time taken from the replay clock.

    The row at position p of the seq order arrives p / rate seconds after
    the epoch.  The replay is also paced in wall time: every ``trigger_seconds``
    bring the next ``rate * trigger_seconds`` rows; with None it isn't.
    """
    root = new_run_dir(spark, "stream-replay")
    rows_per_chunk = max(1, round(rate * trigger_seconds)) if trigger_seconds else DEFAULT_ROWS_PER_CHUNK
    job = run_running_stream(_feed(spark, tables_dir), root, KEYS, clock_rate=rate,
                             time_col="received_at", rows_per_chunk=rows_per_chunk,
                             trigger_seconds=trigger_seconds)
    return read_results(spark, job)


def text_file_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text lines the stream job appended, with their hour folders."""
    job = stream_stats(spark, tables_dir, purpose="stream-text")
    return read_lines(spark, job).select("bucket", "line")


def rolling_file_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per text file the stream job wrote: hour, path, lines and bytes."""
    job = stream_stats(spark, tables_dir, purpose="stream-files")
    return read_manifest(spark, job)


def replay_stream(spark: SparkSession, tables_dir: str, rate: int = DEFAULT_RATE,
                  paced: bool = True) -> DataFrame:
    """Every listings row as the replay stream delivered it, with its replay second."""
    root = new_run_dir(spark, "replay")
    out_dir = run_replay(listings(spark, tables_dir).select(*_FEED, *KEYS), root, rate, paced)
    return read_replayed(spark, out_dir)


def offer_stats_update_stream(spark: SparkSession, tables_dir: str,
                              rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Current statistics per key from the update-mode stream."""
    root = new_run_dir(spark, "update-stream")
    stage_dir = f"{root}/stage"
    stage_chunks(_feed(spark, tables_dir), stage_dir, rows_per_chunk)
    return latest_per_key(spark, run_update_stream(spark, stage_dir, root, KEYS), KEYS)


def checked_feed(lines: DataFrame, root: str) -> DataFrame:
    """The offers of the CSV files that pass the strict check, numbered by ``seq`` for their replay.

    The parsed records are written once under ``root``, for the check and the offers alike.
    """
    spark = lines.sparkSession
    csv.bound_records(lines).drop("raw").write.mode("errorifexists").parquet(f"{root}/records")
    bound = spark.read.parquet(f"{root}/records")
    checks = file_checks(bound, lines.select("file_name").distinct())
    checks.write.mode("errorifexists").parquet(f"{root}/file_checks")
    accepted = spark.read.parquet(f"{root}/file_checks").where("accepted").select("file_name")
    records = csv.text_fields(bound).join(accepted, on="file_name", how="left_semi")
    offers = records.select("file_name", "record_no", *KEYS,
                            parse_java_float(F.col("price")).alias("price"),
                            parse_java_float(F.col("living_area")).alias("living_area"))
    return replay_index(offers).select(
        "seq", F.lit(None).cast("timestamp").alias("received_at"), "price", "living_area", *KEYS)


def offer_stats_from_csv_job(spark: SparkSession, tables_dir: str,
                             rate: int = DEFAULT_RATE) -> DataFrame:
    """The stream job over validated raw CSV files, replayed at ``rate`` rows per second.

    Files are checked strictly first; the check (with each rejected file's
    counts of ragged records and bad cells) is written beside the results.
    Accepted records replay in (file, record) order on the replay clock.
    The typed feed is written once before staging, so that the steps of the
    replay don't repeat its joins.
    """
    root = new_run_dir(spark, "csv-job")
    checked_feed(offer_csv_lines(spark, tables_dir), root).write.mode("errorifexists").parquet(f"{root}/feed")
    job = run_running_stream(spark.read.parquet(f"{root}/feed"), root, KEYS, clock_rate=rate)
    return read_results(spark, job)


def offer_csv_file_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals per key after every raw CSV file has landed and been taken once."""
    root = new_run_dir(spark, "csv-files")
    land_files(offer_csv_lines(spark, tables_dir), f"{root}/landing")
    return current_stats(spark, run_csv_file_stream(spark, f"{root}/landing", root))


def csv_file_stream_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The records that the CSV stream set aside for a wrong cell count, with their batch."""
    root = new_run_dir(spark, "csv-quarantine")
    land_files(offer_csv_lines(spark, tables_dir), f"{root}/landing")
    return run_csv_file_stream(spark, f"{root}/landing", root).quarantine(spark).select(
        "file_name", "batch_id", "record_no", "first_line_no", "cells", "expected_cells", "raw")


# DuckDB statements of what the stream jobs emit, over views named after
# the tables.  NaN sorts above every number in DuckDB, so each threshold is
# guarded explicitly.
_KEPT_SQL = {
    "any": ("price IS NOT NULL AND living_area IS NOT NULL AND ((NOT isnan(living_area) "
            "AND living_area >= 20) OR (NOT isnan(price) AND price >= 50000))"),
    "all": ("price IS NOT NULL AND living_area IS NOT NULL AND NOT isnan(living_area) "
            "AND living_area >= 20 AND NOT isnan(price) AND price >= 50000"),
}


def running_stats_sql(keys: str = "district, type", match: str = "any", late: bool = True,
                      window_expr: str = "(epoch_us(received_at) // 30000000) * 30000000",
                      initial: str | None = None) -> str:
    """Cumulative statistics per key and window; ``initial`` is a state table to start from."""
    late_cond = ("NOT coalesce(wsu + 30000000 <= max(epoch_us(received_at)) OVER "
                 "(ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false)"
                 if late else "true")
    key_list = [k.strip() for k in keys.split(",")]
    start = ""
    if initial:
        join = " AND ".join(f"s.{k} IS NOT DISTINCT FROM p.{k}" for k in key_list)
        start = f"""
  LEFT JOIN {initial} s ON {join}"""
    base = "coalesce(s.sum_price, 0)" if initial else "0"
    base_a = "coalesce(s.sum_area, 0)" if initial else "0"
    base_r = "coalesce(s.sum_ratio, 0)" if initial else "0"
    base_n = "coalesce(s.n, 0)" if initial else "0"
    return f"""
WITH feed AS (
  SELECT *, {window_expr} AS wsu FROM listings
), flagged AS (
  SELECT *, {late_cond} AS on_time FROM feed
), p AS (
  SELECT make_timestamp(wsu) AS window_start, {keys}, sum(price::DOUBLE) AS sp,
         sum(living_area::DOUBLE) AS sa, sum(price::DOUBLE / living_area::DOUBLE) AS sr,
         count(*) AS n
  FROM flagged WHERE on_time AND {_KEPT_SQL[match]} GROUP BY ALL
), c AS (
  SELECT window_start, {keys}, sum(sp) OVER w AS sp, sum(sa) OVER w AS sa, sum(sr) OVER w AS sr,
         sum(n) OVER w AS n
  FROM p WINDOW w AS (PARTITION BY {keys} ORDER BY window_start
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT p.window_start, {", ".join(f"p.{k}" for k in key_list)},
       ({base} + p.sp) / ({base_n} + p.n) AS avg_price,
       ({base_a} + p.sa) / ({base_n} + p.n) AS avg_living_area,
       ({base_r} + p.sr) / ({base_n} + p.n) AS avg_price_per_sqm,
       ({base_n} + p.n)::BIGINT AS offer_count
FROM c p{start}
"""


OFFER_STATS_STREAM_JOB_SQL = running_stats_sql()
OFFER_STATS_STREAM_JOB_ALL_SQL = running_stats_sql(match="all")
OFFER_STATS_TOWN_STREAM_SQL = running_stats_sql(keys="town, type")
OFFER_STATS_RESTART_SQL = running_stats_sql(initial="state_snapshots")
# Replay clock at 1000 rows per second: position p lands in window 30 s x floor(p / 30000).
OFFER_STATS_REPLAYED_AT_RATE_SQL = running_stats_sql(
    late=False,
    window_expr="((row_number() OVER (ORDER BY seq) - 1) // 30000) * 30000000")
OFFER_STATS_UPDATE_STREAM_SQL = f"""
SELECT district, type, avg(price::DOUBLE) AS avg_price, avg(living_area::DOUBLE) AS avg_living_area,
       avg(price::DOUBLE / living_area::DOUBLE) AS avg_price_per_sqm, count(*) AS offer_count
FROM listings WHERE {_KEPT_SQL['any']} GROUP BY district, type
"""
REPLAY_STREAM_SQL = """
SELECT seq, (row_number() OVER (ORDER BY seq) - 1) // 1000 AS replay_second FROM listings
"""
OFFER_STATS_RESUME_FROM_LOG_SQL = f"""
WITH saved AS ({STATE_FROM_RESULT_LOG_SQL}), fed AS (
  SELECT district, type, sum(price::DOUBLE) AS sum_price, sum(living_area::DOUBLE) AS sum_area,
         sum(price::DOUBLE / living_area::DOUBLE) AS sum_ratio, count(*) AS n
  FROM ({LATE_ROWS_SQL}) l WHERE NOT late AND {_KEPT_SQL['any']} GROUP BY district, type
)
SELECT job_id, district, type, sum(sum_price) / sum(n) AS avg_price, sum(sum_area) / sum(n) AS avg_living_area,
       sum(sum_ratio) / sum(n) AS avg_price_per_sqm, sum(n)::BIGINT AS offer_count
FROM (SELECT job_id, district, type, sum_price, sum_area, sum_ratio, n FROM saved
      UNION ALL
      SELECT job_id, district, type, sum_price, sum_area, sum_ratio, n
      FROM fed, (SELECT DISTINCT job_id FROM saved) j) u
GROUP BY job_id, district, type
"""
# Micro-batches of 10,000 rows.  A window closes in the first batch whose watermark
# reaches its end, at the latest in the last one.
STREAM_STATE_HISTORY_SQL = f"""
WITH feed AS (
  SELECT *, (row_number() OVER (ORDER BY seq) - 1) // 10000 AS b FROM ({LATE_ROWS_SQL}) l
), batches AS (
  SELECT b, max(max(received_at)) OVER (ORDER BY b) AS watermark, b = max(b) OVER () AS final
  FROM feed GROUP BY b
), rows AS (
  SELECT f.*, (SELECT min(t.b) FROM batches t WHERE t.final OR t.watermark >= w.window_end) AS closed_by
  FROM feed f JOIN (SELECT DISTINCT window_start, window_start + INTERVAL 30 SECOND AS window_end FROM feed) w
    USING (window_start)
  WHERE NOT late AND {_KEPT_SQL['any']}
), changed AS (
  SELECT DISTINCT closed_by, district, type FROM rows
)
SELECT c.closed_by AS batch_id, t.watermark, c.district, c.type, sum(r.price::DOUBLE) AS sum_price,
       sum(r.living_area::DOUBLE) AS sum_area, sum(r.price::DOUBLE / r.living_area::DOUBLE) AS sum_ratio,
       count(*) AS n, max(r.window_start) AS last_window_start
FROM changed c JOIN batches t ON t.b = c.closed_by
JOIN rows r ON r.district IS NOT DISTINCT FROM c.district AND r.type IS NOT DISTINCT FROM c.type
  AND r.closed_by <= c.closed_by
GROUP BY ALL
"""


def late_corrections_sql(lateness: int = 30) -> str:
    """Cumulative statistics in which rows up to ``lateness`` seconds late count, with the number of late ones."""
    return f"""
WITH p AS (
  SELECT window_start, district, type, sum(price::DOUBLE) AS sp, sum(living_area::DOUBLE) AS sa,
         sum(price::DOUBLE / living_area::DOUBLE) AS sr, count(*) AS n, count(*) FILTER (WHERE late) AS l
  FROM ({LATE_ROWS_SQL}) f
  WHERE {_KEPT_SQL["any"]} AND NOT coalesce(window_start + INTERVAL {30 + lateness} SECOND <= watermark, false)
  GROUP BY window_start, district, type
)
SELECT window_start, district, type, sum(sp) OVER w / sum(n) OVER w AS avg_price,
       sum(sa) OVER w / sum(n) OVER w AS avg_living_area, sum(sr) OVER w / sum(n) OVER w AS avg_price_per_sqm,
       (sum(n) OVER w)::BIGINT AS offer_count, (sum(l) OVER w)::BIGINT AS late_count
FROM p WINDOW w AS (PARTITION BY district, type ORDER BY window_start
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


OFFER_STATS_LATE_CORRECTIONS_SQL = late_corrections_sql()
