"""Running statistics on a folder where CSV files keep landing, as lines of text.

Files are put into the folder whole (written elsewhere and moved, or by Spark)
and each is taken once, also after a restart.  Large files are read in splits
by many tasks.  Every refresh takes the files that are new:

1. each file is checked whole: a record with a wrong cell count, or a number or
   boolean that can't be read, rejects it, and its row in ``file_checks`` says why;
2. the offers of accepted files are added to the totals of their keys;
3. each key that changed gets one line with its all-time averages and count, in
   the folder of the current UTC hour.

A refresh writes under its own attempt and counts once it is committed, so one
that fails and is repeated adds neither offers nor lines.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from offertally.functions.timefn import utc_hour_bucket
from offertally.operators.aggregates import averages, keep_offers, partial_columns, upsert_totals
from offertally.plans.csv_jobs import file_checks
from offertally.schema import DEFAULT_KEYS
from offertally.sinks.tables import publish_marker
from offertally.sinks.text_files import MAX_FILE_BYTES, result_line
from offertally.sources import csv_lines as csv
from offertally.sources.csv_files import number_lines, split_lines
from offertally.sources.replay import MAX_FILE_AGE
from offertally.streaming.csv_stream import CsvTotalsBatch
from offertally.streaming.running_stream import committed_attempts, new_attempt
from offertally.streaming.update_stream import REFRESH_SECONDS


class CsvFolderBatch(CsvTotalsBatch):
    """``foreachBatch`` function that checks new files, updates the totals and writes lines.

    Under ``root`` lie ``file_checks``, ``results`` (keys, hour folder and line) and
    ``lines``, the text files, each at most ``max_file_bytes`` long.
    """

    def __init__(self, root: str, keys: Sequence[str] = DEFAULT_KEYS, match: str = "any",
                 max_file_bytes: int = MAX_FILE_BYTES):
        super().__init__(root, keys, match)
        self.max_file_bytes = max_file_bytes

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        last = self.committed(spark)
        if last is not None and last[0] >= batch_id:
            return
        attempt = new_attempt()
        place = f"batch_id={batch_id}/attempt={attempt}"

        lines = number_lines(batch, f"{self.root}/raw_lines/{place}")
        csv.bound_records(lines).write.parquet(f"{self.root}/records/{place}")
        records = spark.read.parquet(f"{self.root}/records/{place}")
        file_checks(records, lines.select("file_name").distinct()).write.parquet(f"{self.root}/file_checks/{place}")
        accepted = spark.read.parquet(f"{self.root}/file_checks/{place}").where("accepted")

        offers = csv.typed_fields(csv.text_fields(records), with_bad_count=False)
        kept = keep_offers(offers.join(accepted, on="file_name", how="left_semi"), self.match)
        now = F.lit(datetime.now(timezone.utc))
        sums = kept.groupBy(*self.keys).agg(*partial_columns()).withColumn("last_window_start", now)
        upsert_totals(self.totals(spark), sums, self.keys).write.parquet(self.totals_path(batch_id, attempt))
        # A key's time is its latest change, so no changed key is older than this refresh.
        changed = spark.read.parquet(self.totals_path(batch_id, attempt)).where(F.col("last_window_start") >= now)
        (changed.select(*self.keys, *averages(changed))
         .select(*self.keys, utc_hour_bucket(now).alias("bucket"), result_line(self.keys).alias("line"))
         .write.parquet(f"{self.root}/results/{place}"))
        self._write_text(spark.read.parquet(f"{self.root}/results/{place}"), batch_id, attempt)
        publish_marker(spark, self.commits_dir, f"{batch_id:020d}", attempt)

    def _write_text(self, results: DataFrame, batch_id: int, attempt: str) -> None:
        longest = results.agg(F.max(F.octet_length("line"))).first()[0]
        if longest is not None:
            (results.select("bucket", F.lit(batch_id).alias("batch_id"), F.lit(attempt).alias("attempt"), "line")
             .write.mode("append").option("maxRecordsPerFile", max(1, self.max_file_bytes // (longest + 1)))
             .partitionBy("bucket", "batch_id", "attempt").text(f"{self.root}/lines"))

    def _committed(self, found: DataFrame) -> DataFrame:
        done = committed_attempts(found.sparkSession, self.commits_dir)
        return found.join(done, on=["batch_id", "attempt"], how="left_semi")

    def checks(self, spark: SparkSession) -> DataFrame:
        """Per file taken: whether it was accepted, and the counts of what speaks against it."""
        return self._committed(spark.read.parquet(f"{self.root}/file_checks"))

    def text_lines(self, spark: SparkSession) -> DataFrame:
        """All lines written so far: hour folder, batch and line."""
        return self._committed(spark.read.text(f"{self.root}/lines")).select(
            "bucket", "batch_id", F.col("value").alias("line"))

    def latest_lines(self, spark: SparkSession) -> DataFrame:
        """The last line written for each key, and its hour folder."""
        if self.committed(spark) is None:
            return spark.createDataFrame([], ", ".join(f"{c} string" for c in (*self.keys, "bucket", "line")))
        return self._committed(spark.read.parquet(f"{self.root}/results")).groupBy(*self.keys).agg(
            F.max_by(F.struct("bucket", "line"), "batch_id").alias("last")).select(*self.keys, "last.*")


def start_csv_folder_stream(spark: SparkSession, folder: str, job: CsvFolderBatch,
                            trigger_seconds: int | None = REFRESH_SECONDS) -> StreamingQuery:
    """Start the job on the CSV files in ``folder`` and below, those that land later included.

    Without ``trigger_seconds`` it takes the files that are there and stops.
    Started again with a job of the same ``root``, it continues.
    """
    trigger = {"processingTime": f"{trigger_seconds} seconds"} if trigger_seconds else {"availableNow": True}
    texts = (spark.readStream.option("lineSep", "\n").option("recursiveFileLookup", "true")
             .option("maxFileAge", MAX_FILE_AGE).text(folder))
    return (split_lines(texts).writeStream.foreachBatch(job)
            .option("checkpointLocation", f"{job.root}/checkpoint").trigger(**trigger).start())
