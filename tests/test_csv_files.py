"""CSV files on storage: numbered lines and statistics per file."""

from __future__ import annotations

import os
import tempfile

import pytest

from offertally.plans.csv_file_stats import csv_file_stats
from offertally.sources.csv_files import read_file_lines

# Made-up files for the test: another column order, a quoted line break, and one bad number.
GOOD = 'district,PRICE,Notes,LivingArea,type\nFaro,100000,"two\nlines",50,House\r\n\nFaro,200000,,100,House\n'
OTHER = "Price,LivingArea,Type,District\n60000,10,Land,Faro\n"
BAD = "Price,LivingArea,Type,District\n60000,10,Land,Faro\n12x,10,Land,Faro\n"


@pytest.fixture
def folder(spark):
    return tempfile.mkdtemp(prefix="csv files-", dir=spark.sparkContext.getCheckpointDir().removeprefix("file:"))


def _write(folder, name, text):
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as out:
        out.write(text)


def test_statistics_per_file_from_paths(spark, folder):
    for name, text in (("good.csv", GOOD), ("other.csv", OTHER), ("bad.csv", BAD)):
        _write(folder, name, text)
    out = f"{folder}/out"
    stats = csv_file_stats(spark, f"{folder}/*.csv", out)
    got = {(r["file_name"].rsplit("/", 1)[1], *r[1:]) for r in stats.collect()}
    assert got == {("good.csv", "Faro", "House", 150000.0, 75.0, 2000.0, 2),
                   ("other.csv", "Faro", "Land", 60000.0, 10.0, 6000.0, 1)}
    checks = {r["file_name"].rsplit("/", 1)[1]: (r["accepted"], r["bad_cells"])
              for r in spark.read.parquet(f"{out}/file_checks").collect()}
    assert checks == {"good.csv": (True, 0), "other.csv": (True, 0), "bad.csv": (False, 1)}
    assert {r["value"] for r in spark.read.text(f"{out}/lines").collect()} == {
        "Faro,House,150000.0,75.0,2000.0,2", "Faro,Land,60000.0,10.0,6000.0,1"}


def test_lines_keep_their_numbers_across_splits(spark, folder):
    _write(folder, "long.csv", "".join(f"line {i}\n" for i in range(1, 5001)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines = read_file_lines(spark, f"{folder}/long.csv", f"{folder}/lines").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert spark.read.parquet(f"{folder}/lines").select("split").distinct().count() > 1
    assert sorted(r["line_no"] for r in lines) == list(range(1, 5001))
    assert all(r["text"] == f"line {r['line_no']}" for r in lines)
