"""Intermediate tables that survive lost executors."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from offertally.session import shared_dir


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the cluster's shared folder and read it back.

    Use it where several later steps read the result of an expensive one: they
    then start from files that every executor sees, whatever is lost meanwhile.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/corpus/{purpose}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def table(spark, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
