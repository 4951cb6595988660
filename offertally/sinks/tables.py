"""Table writes that readers see whole or not at all, without deleting anything.

Without a transactional table format, every write goes to a new folder of
its own, and is published by a small marker file created next to the
others under a sortable name.  A marker is written under a hidden name and
then renamed into place, which is atomic on HDFS and local file systems,
so readers see a marker whole or not at all.  The newest marker names the
current version.  Nothing is overwritten or removed: a rerun or a retried
attempt simply publishes another marker, and older versions stay until an
operator prunes them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

VERSIONS = "_versions"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return jvm, fs, hpath


def publish_marker(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Create ``folder/name`` holding ``text``; fails if that marker already exists."""
    jvm, fs, target = _fs(spark, f"{folder.rstrip('/')}/{name}")
    if fs.exists(target):
        raise FileExistsError(f"marker {target.toString()} already exists")
    hidden = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/.{name}.{uuid.uuid4().hex}")
    out = fs.create(hidden, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if not fs.rename(hidden, target):
        raise FileExistsError(f"could not publish marker {target.toString()}")


def _read(fs, jvm, path) -> str:
    stream = fs.open(path)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


def markers(spark: SparkSession, folder: str) -> list[tuple[str, str]]:
    """All published markers of ``folder`` as (name, text), in name order."""
    jvm, fs, root = _fs(spark, folder)
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isFile() and not name.startswith("."):
            found.append((name, _read(fs, jvm, status.getPath())))
    return sorted(found)


def marker_exists(spark: SparkSession, folder: str, name: str) -> bool:
    _, fs, target = _fs(spark, f"{folder.rstrip('/')}/{name}")
    return bool(fs.exists(target))


def latest_marker(spark: SparkSession, folder: str) -> tuple[str, str] | None:
    """The newest (greatest name) marker of ``folder``, or None; reads only that one."""
    jvm, fs, root = _fs(spark, folder)
    if not fs.exists(root):
        return None
    newest = None
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isFile() and not name.startswith(".") and (newest is None or name > newest[0]):
            newest = (name, status.getPath())
    return (newest[0], _read(fs, jvm, newest[1])) if newest else None


def commit_table(df: DataFrame, base: str, partition_by: list[str] | None = None,
                 rows_per_file: int = 0) -> str:
    """Write ``df`` as a new version under ``base`` and publish it.

    ``rows_per_file`` bounds the written files; 0 leaves them to Spark.
    """
    spark = df.sparkSession
    stamp = f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex}"
    version = f"{base.rstrip('/')}/v-{stamp}"
    writer = df.write.mode("errorifexists").option("maxRecordsPerFile", rows_per_file)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(version)
    publish_marker(spark, f"{base.rstrip('/')}/{VERSIONS}", stamp, version)
    return version


def current_version(spark: SparkSession, base: str) -> str | None:
    found = latest_marker(spark, f"{base.rstrip('/')}/{VERSIONS}")
    return found[1].strip() if found else None


def read_committed(spark: SparkSession, base: str, schema: StructType | None = None) -> DataFrame:
    """The current version; a partitioned table that may be empty needs its ``schema``."""
    version = current_version(spark, base)
    if version is None:
        raise FileNotFoundError(f"no committed table under {base}")
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(version)
