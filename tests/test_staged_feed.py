"""Feeds staged for a replay: order, positions and files of the chunks."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import functions as F

from offertally.sources.replay import END_MARKER, stage_chunks, with_position


def _staged(spark, feed, rows_per_chunk, rows_per_file):
    root = f"{spark.sparkContext.getCheckpointDir()}/tests/{uuid.uuid4().hex}"
    chunks = stage_chunks(feed, root, rows_per_chunk, rows_per_file=rows_per_file)
    return chunks, spark.read.parquet(root).withColumn("file", F.col("_metadata.file_path"))


def test_chunks_hold_the_feed_in_order(spark):
    # Made-up feed: order values with gaps, some rows sent again, and rows without a price or a district.
    seqs = [7 * i + 1000 * (i // 400) for i in range(990)] + [7 * i for i in range(0, 100, 10)]
    feed = spark.createDataFrame([(s, None if s % 3 else float(s), None if s % 5 else "Faro") for s in reversed(seqs)],
                                 "seq long, price double, district string")
    chunks, staged = _staged(spark, feed, 300, 100)
    rows = sorted(staged.collect(), key=lambda r: r["position"])
    assert [r["position"] for r in rows] == list(range(1001))
    assert [r["seq"] for r in rows[:-1]] == sorted(seqs)
    assert all((r["price"], r["district"]) == (None if r["seq"] % 3 else r["seq"], None if r["seq"] % 5 else "Faro")
               for r in rows[:-1])
    assert [r[END_MARKER] for r in rows] == [False] * 1000 + [True] and rows[-1]["price"] is None
    places = [(r["chunk"], r["part"]) for r in rows]
    assert places == sorted(places) and {c for c, _ in places} == set(range(chunks)) == {0, 1, 2, 3}
    assert len({r["file"] for r in rows}) == len(set(places))
    assert all(abs(places.count(p) - 100) <= 10 for p in set(places))


def test_an_empty_feed_is_its_end_alone(spark):
    chunks, staged = _staged(spark, spark.createDataFrame([], "seq long, price double"), 300, 100)
    assert chunks == 1
    assert [(r["position"], r["chunk"], r[END_MARKER]) for r in staged.collect()] == [(0, 0, True)]


def test_dealing_rows_to_files_is_their_only_shuffle(spark):
    feed = spark.range(100_000).select(F.col("id").alias("seq"), (F.col("id") % 7).alias("price"))
    dealt = with_position(feed, block_bits=10, deal_by=lambda start: {"chunk": F.floor(start / 20_000)})
    plan = dealt._jdf.queryExecution().sparkPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    planned = dealt._jdf.queryExecution().executedPlan().toString().split("InMemoryRelation")[0]
    assert re.findall(r"Exchange hashpartitioning\((\w+)#", planned) == ["chunk"]
