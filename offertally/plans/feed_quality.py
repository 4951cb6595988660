"""Feed hygiene: redeliveries, repeated offers and key spelling variants.

* A *redelivery* is the same feed row sent twice under one ``seq``.  It is
  removed by ``listings_dedup``.
* A *repeated offer* is an identical offer under a new ``seq``.  The running
  statistics count it each time, so it is reported, not removed.
* A *key variant* is a district or type spelled differently only in case,
  outer white space or Unicode form.  These stay separate keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offertally.functions.keys import normal_form_udf
from offertally.functions.measures import is_negative_zero
from offertally.schema import FIELD_NAMES, FLOAT_FIELDS
from offertally.session import new_run_dir
from offertally.sources.tables import listings


def listing_redeliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every seq delivered more than once, with its number of copies."""
    return (listings(spark, tables_dir).groupBy("seq")
            .agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1))


def drop_redeliveries(df: DataFrame) -> DataFrame:
    """One row per seq; copies of a seq are identical, so any one serves.

    On a stream this drops a seq already seen, as long as its state is kept.
    """
    return df.dropDuplicates(["seq"])


def listings_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed without redeliveries, written as a table; offers repeated under a new seq stay."""
    path = new_run_dir(spark, "dedup")
    write_dedup(listings(spark, tables_dir), path)
    return spark.read.parquet(path)


def write_dedup(df: DataFrame, path: str) -> None:
    """Write the de-duplicated feed to a new folder ``path``."""
    drop_redeliveries(df).write.mode("errorifexists").parquet(path)


def offer_identity(df: DataFrame) -> tuple[DataFrame, list[str]]:
    """Columns that identify an offer field for field.

    Grouping in Spark treats all NaN as equal and -0.0 as 0.0; the sign of
    zero is kept apart by an extra flag per float field.
    """
    flags = []
    for name in FLOAT_FIELDS:
        flag = f"_negzero_{name}"
        df = df.withColumn(flag, F.coalesce(is_negative_zero(name), F.lit(False)))
        flags.append(flag)
    return df, [*FIELD_NAMES, *flags]


def duplicate_offer_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offers seen under two or more seq numbers, with their seq range."""
    df, ident = offer_identity(listings(spark, tables_dir))
    per_seq = df.groupBy(*ident, "seq").agg(F.count(F.lit(1)).alias("_copies"))
    groups = per_seq.groupBy(*ident).agg(
        F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
        F.count(F.lit(1)).alias("seq_count"), F.sum("_copies").alias("rows"))
    return (groups.where(F.col("seq_count") >= 2)
            .select("first_seq", "last_seq", "seq_count", F.col("rows").cast("bigint"),
                    "district", "type"))


def key_variants(df: DataFrame, columns=("district", "type")) -> DataFrame:
    """Per column, normal forms shared by two or more raw spellings.

    One scan: the key columns are unpivoted into (column_name, raw) and
    counted per raw value; only those distinct values reach the UDF.
    """
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    raw = (df.selectExpr(f"stack({len(columns)}, {pairs}) AS (column_name, raw)")
           .where(F.col("raw").isNotNull())
           .groupBy("column_name", "raw").agg(F.count(F.lit(1)).alias("_rows")))
    normed = raw.withColumn("norm_value", normal_form_udf(F.col("raw")))
    return (normed.groupBy("column_name", "norm_value").agg(
        F.count(F.lit(1)).alias("variants"), F.sum("_rows").cast("bigint").alias("rows"),
        F.array_sort(F.collect_list("raw")).alias("raw_values"))
        .where(F.col("variants") >= 2))


def key_variant_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """District and type spellings that differ only in case, spaces or Unicode form."""
    return key_variants(listings(spark, tables_dir).select("district", "type"))


LISTING_REDELIVERIES_SQL = """
SELECT seq, count(*) AS copies FROM listings GROUP BY seq HAVING count(*) > 1
"""
