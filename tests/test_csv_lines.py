"""Raw CSV lines: records, header binding, ragged records and bad cells."""

from __future__ import annotations

import uuid

from offertally.plans.csv_jobs import file_checks, replay_index
from offertally.plans.stream_jobs import checked_feed

# Made-up files for the test.  a.csv: headers in odd case and order, an
# unknown column, a quoted comma, a quoted line break, a CRLF ending, an empty
# line and a ragged record.  b.csv: standard header and one bad number.
LINES = [
    ("a.csv", 1, "district,PRICE,Extra,livingarea,TYPE"),
    ("a.csv", 2, 'Lisboa,100000,"x,y",50,Apartment'),
    ("a.csv", 3, '"Porto ""Norte""",250000,"multi'),
    ("a.csv", 4, 'line",80.5,House\r'),
    ("a.csv", 5, ""),
    ("a.csv", 6, "Braga,1,2"),
    ("a.csv", 7, ",,,,"),
    ("b.csv", 1, "Price,District,Type,LivingArea"),
    ("b.csv", 2, "12x,Faro,Land,300"),
    ("b.csv", 3, "60000,Faro,Land,"),
]


def _lines(spark):
    return spark.createDataFrame(LINES, "file_name string, line_no long, text string")


def test_replay_index_keeps_the_other_columns(spark):
    recs = spark.createDataFrame([("b.csv", 1, "x"), ("a.csv", 2, None), ("a.csv", 1, "x")],
                                 "file_name string, record_no long, district string")
    got = sorted(map(tuple, replay_index(recs).select("seq", "file_name", "record_no", "district").collect()))
    assert got == [(0, "a.csv", 1, "x"), (1, "a.csv", 2, None), (2, "b.csv", 1, "x")]


def test_checked_feed_parses_the_lines_once(spark):
    # Made-up files for the test: one with a repeated record, empty cells, an empty line and a line
    # without text, one that holds its header alone, one whose records all fail, and one of a single record.
    lines = spark.createDataFrame([
        ("a.csv", 1, "District,Price,LivingArea,Type"), ("a.csv", 2, "Faro,60000,30,Land"),
        ("a.csv", 3, "Faro,60000,30,Land"), ("a.csv", 4, ""), ("a.csv", 5, None), ("a.csv", 6, ",,,"),
        ("b.csv", 1, "District,Price,LivingArea,Type"),
        ("c.csv", 1, "District,Price,LivingArea,Type"), ("c.csv", 2, "Faro,12x,30,Land"),
        ("d.csv", 1, "Price,LivingArea"), ("d.csv", 2, "1,2")], "file_name string, line_no long, text string")
    root = f"{spark.sparkContext.getCheckpointDir()}/tests/{uuid.uuid4().hex}"
    feed = checked_feed(lines, root)
    assert "ExistingRDD" not in feed._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(map(tuple, feed.select("seq", "price", "living_area", "district", "type").collect())) == [
        (0, 60000.0, 30.0, "Faro", "Land"), (1, 60000.0, 30.0, "Faro", "Land"), (2, None, None, "", ""),
        (3, 1.0, 2.0, None, None)]
    checks = {r["file_name"]: r["accepted"] for r in spark.read.parquet(f"{root}/file_checks").collect()}
    assert checks == {"a.csv": True, "b.csv": True, "c.csv": False, "d.csv": True}
