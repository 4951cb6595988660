"""Jobs over the text log that running-statistics jobs write.

The log is the table of written lines with their job, micro-batch, attempt,
hour folder and position.  These jobs check it against tables, serve the
current view from it, list what each closed hour holds, rebuild a lost
state from it, and compact its folders.  The commit log beside it shows which
windows gave no result, and why.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offertally.operators.result_log import latest_per_key, parse_lines, split_line, valid_lines
from offertally.schema import WINDOW_SECONDS
from offertally.session import new_run_dir
from offertally.sinks.tables import commit_table, read_committed
from offertally.sinks.text_files import MAX_FILE_BYTES
from offertally.sources.tables import stat_lines, window_commits


def result_line_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid lines parsed back into typed rows."""
    return parse_lines(valid_lines(stat_lines(spark, tables_dir)))


def result_log_current_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest values per job and key; later batches supersede earlier ones."""
    return latest_per_key(result_line_parse(spark, tables_dir)).select(
        "job_id", "district", "type", "avg_price", "avg_living_area", "avg_price_per_sqm",
        "offer_count", "batch_id")


def result_log_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per job and hour folder: valid lines, bytes, batches and keys."""
    lines = valid_lines(stat_lines(spark, tables_dir)).select(
        "job_id", "bucket", "batch_id", "line", *split_line(F.col("line"))[:2])
    return lines.groupBy("job_id", "bucket").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.octet_length("line") + 1).cast("bigint").alias("bytes"),
        F.count_distinct("batch_id").alias("batches"),
        F.min("batch_id").alias("first_batch_id"),
        F.max("batch_id").alias("last_batch_id"),
        F.count_distinct(F.struct("district", "type")).alias("keys"))


def state_from_log(current: DataFrame) -> DataFrame:
    """A saved state per job and key from its latest line: averages times count."""
    n = F.col("offer_count")
    return current.select(
        "job_id", "district", "type",
        (F.col("avg_price") * n).alias("sum_price"),
        (F.col("avg_living_area") * n).alias("sum_area"),
        (F.col("avg_price_per_sqm") * n).alias("sum_ratio"),
        n.alias("n"), F.col("batch_id").alias("last_batch_id"))


def state_from_result_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild a lost running state from a job's text log, as a table a job can restart from."""
    base = new_run_dir(spark, "recovered-state")
    write_recovered_state(state_from_log(result_log_current_view(spark, tables_dir)), base)
    return read_committed(spark, base).drop("last_window_start")


def write_recovered_state(state: DataFrame, base: str) -> str:
    """Publish the recovered state as a table a restarted job can read.

    The log doesn't say in which window a key last changed, so that column is null.
    """
    return commit_table(state.withColumn("last_window_start", F.lit(None).cast("timestamp")), base)


def result_log_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The valid lines of the log, read back from its compacted hour folders."""
    base = new_run_dir(spark, "compacted-log")
    valid = valid_lines(stat_lines(spark, tables_dir)).select("job_id", "bucket", "batch_id", "line_no", "line")
    compact_log(valid, base)
    return read_committed(spark, base, valid.schema).select(valid.columns)


def compact_log(valid: DataFrame, base: str, max_bytes: int = MAX_FILE_BYTES) -> str:
    """Rewrite each hour folder as few files of at most ``max_bytes``; return the new version.

    Lines keep their folder and their order (job, batch, position).  Readers of
    ``base`` see the old files until all new ones are complete.
    """
    sized = valid.select("bucket", "job_id", "batch_id", "line_no", "line")
    # A stored row takes its two texts, their lengths, a long and an int.
    widest = sized.agg(F.max(F.octet_length("line") + F.octet_length("job_id"))).first()[0] or 0
    order = ["bucket", "job_id", "batch_id", "line_no"]
    # Without a partition number, adaptive execution joins small ranges into few files.
    return commit_table(sized.repartitionByRange(*order).sortWithinPartitions(*order), base, ["bucket"],
                        rows_per_file=max(1, max_bytes // (widest + 32)))


def log_gaps(commits: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Per job, the windows between its first and last result that emitted nothing.

    ``committed`` tells a quiet window, which a batch closed without a line, from
    one whose batch was lost.  Each job's span is laid out day by day, so a
    long-lived job is spread over many tasks.
    """
    start = F.unix_seconds("window_start")
    windows = commits.where("window_start IS NOT NULL").groupBy("job_id", start.alias("at")).agg(
        F.max(F.col("lines") > 0).alias("emitted"))
    spans = windows.where("emitted").groupBy("job_id").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    day = 86_400 // seconds * seconds
    days = spans.where(F.col("first") < F.col("last")).select(
        "job_id", "last", F.explode(F.sequence("first", "last", F.lit(day))).alias("day"))
    expected = days.repartition("job_id", "day").select("job_id", F.explode(F.sequence(
        "day", F.least(F.col("day") + (day - seconds), "last"), F.lit(seconds))).alias("at"))
    return expected.join(windows, on=["job_id", "at"], how="left").where(
        ~F.coalesce("emitted", F.lit(False))).select(
        "job_id", F.timestamp_seconds("at").alias("window_start"), F.col("emitted").isNotNull().alias("committed"))


def result_log_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silent windows of the commit log's jobs, quiet or lost."""
    return log_gaps(window_commits(spark, tables_dir))


_VALID_SQL = """
SELECT l.* FROM stat_lines l
JOIN (SELECT job_id, batch_id, max(attempt) AS attempt FROM stat_lines GROUP BY 1, 2) b
  USING (job_id, batch_id, attempt)
"""
RESULT_LINE_PARSE_SQL = f"""
SELECT job_id, batch_id, line_no,
       nullif(array_to_string(parts[1:len(parts) - 5], ','), 'null') AS district,
       nullif(parts[len(parts) - 4], 'null') AS type,
       parts[len(parts) - 3]::FLOAT::DOUBLE AS avg_price,
       parts[len(parts) - 2]::FLOAT::DOUBLE AS avg_living_area,
       parts[len(parts) - 1]::FLOAT::DOUBLE AS avg_price_per_sqm,
       parts[len(parts)]::BIGINT AS offer_count
FROM (SELECT *, string_split(line, ',') AS parts FROM ({_VALID_SQL}) v) s
"""
RESULT_LOG_CURRENT_VIEW_SQL = f"""
SELECT job_id, district, type, avg_price, avg_living_area, avg_price_per_sqm, offer_count, batch_id
FROM (SELECT *, row_number() OVER (PARTITION BY job_id, district, type ORDER BY batch_id DESC) AS rn
      FROM ({RESULT_LINE_PARSE_SQL}) p) r WHERE rn = 1
"""
RESULT_LOG_BY_HOUR_SQL = f"""
SELECT job_id, bucket, count(*) AS lines, sum(strlen(line) + 1)::BIGINT AS bytes,
       count(DISTINCT batch_id) AS batches, min(batch_id) AS first_batch_id,
       max(batch_id) AS last_batch_id, count(DISTINCT (district, type)) AS keys
FROM (SELECT v.*, p.district, p.type FROM ({_VALID_SQL}) v
      JOIN ({RESULT_LINE_PARSE_SQL}) p USING (job_id, batch_id, line_no)) x
GROUP BY job_id, bucket
"""
STATE_FROM_RESULT_LOG_SQL = f"""
SELECT job_id, district, type, avg_price * offer_count AS sum_price,
       avg_living_area * offer_count AS sum_area, avg_price_per_sqm * offer_count AS sum_ratio,
       offer_count AS n, batch_id AS last_batch_id
FROM ({RESULT_LOG_CURRENT_VIEW_SQL}) c
"""
RESULT_LOG_COMPACTION_SQL = f"SELECT job_id, bucket, batch_id, line_no, line FROM ({_VALID_SQL}) v"
RESULT_LOG_GAPS_SQL = """
WITH w AS (
  SELECT job_id, window_start, bool_or(lines > 0) AS emitted
  FROM window_commits WHERE window_start IS NOT NULL GROUP BY ALL
), expected AS (
  SELECT job_id, unnest(generate_series(min(window_start), max(window_start), INTERVAL 30 SECOND)) AS window_start
  FROM w WHERE emitted GROUP BY job_id
)
SELECT e.job_id, e.window_start, w.job_id IS NOT NULL AS committed
FROM expected e LEFT JOIN w ON w.job_id = e.job_id AND w.window_start = e.window_start
WHERE NOT coalesce(w.emitted, false)
"""
