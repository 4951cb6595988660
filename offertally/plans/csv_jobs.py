"""Jobs over raw offer CSV files held as a table of lines.

Binding is by header name in every job, so files may order their columns
freely, spell headers in any case and add columns of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offertally.operators.prefix import block_exclusive_prefix
from offertally.schema import FIELD_NAMES
from offertally.session import new_run_dir
from offertally.sources import csv_lines as csv
from offertally.sources.csv_files import read_file_lines
from offertally.sources.tables import offer_csv_lines


def _bound(spark: SparkSession, tables_dir: str) -> DataFrame:
    return csv.bound_records(offer_csv_lines(spark, tables_dir))


def csv_scan_by_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed records with every offer field's cell text, bound by name."""
    return csv.text_fields(_bound(spark, tables_dir))


def coerce_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed offer fields per record, with the count of unreadable cells."""
    return csv.typed_fields(csv_scan_by_header(spark, tables_dir))


def offer_csv_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed offer table: bad cells as null, malformed records left out."""
    return ingest(offer_csv_lines(spark, tables_dir), new_run_dir(spark, "csv-ingest"))


def ingest_files(spark: SparkSession, paths: str | list[str], root: str) -> DataFrame:
    """The typed offer table of CSV files at ``paths``, with quotes escaped as ``\\"`` or doubled, even in one file.

    ``root`` is a new folder for the tables that :func:`ingest` writes.
    """
    return ingest(csv.with_doubled_quotes(read_file_lines(spark, paths, f"{root}/raw_lines")), root)


def ingest(lines: DataFrame, root: str) -> DataFrame:
    """Load CSV lines into tables under ``root``.

    The parsed records are written once; from them come the offers, the records
    set aside for a wrong cell count and the bad cells, each a table of its own.
    """
    spark = lines.sparkSession
    csv.bound_records(lines).write.parquet(f"{root}/records")
    bound = spark.read.parquet(f"{root}/records")
    texts = csv.text_fields(bound)
    ragged_records(bound).write.parquet(f"{root}/quarantine")
    csv.bad_cells(texts).write.parquet(f"{root}/bad_cells")
    csv.typed_fields(texts, with_bad_count=False).write.parquet(f"{root}/offers")
    return spark.read.parquet(f"{root}/offers")


def csv_bad_cell_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cell a strict load would reject: file, record, field, raw value."""
    return csv.bad_cells(csv_scan_by_header(spark, tables_dir))


def csv_header_binding_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each file's header cells bind to the offer fields."""
    return csv.header_binding(offer_csv_lines(spark, tables_dir))


def ragged_records(bound: DataFrame) -> DataFrame:
    return bound.where(~F.col("well_formed")).select(
        "file_name", "record_no", "first_line_no", F.col("n_cells").cast("int").alias("cells"),
        F.col("expected_cells").cast("int"), "raw")


def csv_ragged_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose cell count differs from their file's header."""
    return ragged_records(_bound(spark, tables_dir))


def file_checks(bound: DataFrame, files: DataFrame) -> DataFrame:
    """Per file: records, ragged records, bad cells and whether it is accepted."""
    texts = bound.select("file_name", "record_no", "well_formed",
                         *[csv.field_text(n).alias(n) for n in FIELD_NAMES])
    bad = sum((csv.bad_cell(n, F.col(n)).cast("int") for n in csv.CHECKED_FIELDS), F.lit(0))
    per_file = texts.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(~F.col("well_formed")).alias("ragged_records"),
        F.sum(F.when(F.col("well_formed"), bad).otherwise(0)).cast("bigint").alias("bad_cells"))
    out = files.join(per_file, on="file_name", how="left").select(
        "file_name",
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        F.coalesce("ragged_records", F.lit(0)).cast("bigint").alias("ragged_records"),
        F.coalesce("bad_cells", F.lit(0)).cast("bigint").alias("bad_cells"))
    return out.select("file_name", ((F.col("ragged_records") == 0) & (F.col("bad_cells") == 0))
                      .alias("accepted"), "records", "ragged_records", "bad_cells")


def offer_csv_strict_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict validation: one bad cell or malformed record rejects its file."""
    lines = offer_csv_lines(spark, tables_dir)
    files = lines.select("file_name").distinct()
    return file_checks(csv.bound_records(lines), files)


def rank_in_order(df: DataFrame, order_col: str, out_col: str) -> DataFrame:
    """Add a 1-based rank of distinct ``order_col`` values, without a single-task window.

    Rows are range-partitioned on ``order_col`` (partition k holds smaller
    values than k + 1), numbered inside their partition, and shifted by the
    row counts of the partitions before theirs.  The partitioned table is
    persisted so that both uses see the same ranges.
    """
    spark = df.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = (df.repartitionByRange(n, order_col).withColumn("_part", F.spark_partition_id())
             .persist())
    sizes = parts.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = block_exclusive_prefix(sizes, [], "_part", "_size", "sum", "_before")
    inside = parts.withColumn(
        "_r", F.row_number().over(Window.partitionBy("_part").orderBy(order_col)))
    return inside.join(before, on="_part").withColumn(
        out_col, (F.col("_before") + F.col("_r")).cast("bigint")).drop("_part", "_r", "_before")


def replay_index(recs: DataFrame) -> DataFrame:
    """Add ``seq``: the dense 0-based place of each record in (file_name, record_no) order.

    Per-file record counts get an exclusive prefix in file-name order (one
    row per file, ranked without a single-task window), and each record adds
    its number within the file.
    """
    counts = recs.groupBy("file_name").agg(F.max("record_no").alias("_n"))
    ranked = rank_in_order(counts, "file_name", "_fi")
    offsets = block_exclusive_prefix(ranked, [], "_fi", "_n", "sum", "_offset")
    names = ranked.select("file_name", "_fi")
    offsets = offsets.join(names, on="_fi").select("file_name", "_offset")
    return recs.join(offsets, on="file_name").select(
        *recs.columns, (F.col("_offset") + F.col("record_no") - 1).cast("bigint").alias("seq"))


def csv_replay_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay index of all records after the header, malformed ones included."""
    recs = _bound(spark, tables_dir).select("file_name", "record_no")
    return replay_index(recs)
