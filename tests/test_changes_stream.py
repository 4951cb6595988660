"""Corrected and withdrawn offers against a full recount.  The change log is made up for the test."""

from __future__ import annotations

import math
import random
import uuid

from compare import assert_same, rows_of
from offertally.operators.aggregates import offer_stats
from offertally.streaming.changes_stream import OFFER_GROUPS, apply_changes, start_changes

SCHEMA = "offer_id long, version long, withdrawn boolean, district string, type string, price float, living_area float"


def some_log():
    rng = random.Random(8)
    return [(offer, version, rng.random() < 0.2, rng.choice(["north", "south", "", None]), rng.choice(["flat", "house"]),
             rng.choice([None, 0.1, 60000.3, 1e9, math.nan, 123456.7]), rng.choice([None, 0.0, -0.0, 33.3, 80.0, 5.0]))
            for offer in range(150) for version in range(1, rng.randint(2, 5))]


def test_any_order_and_batches_end_in_a_recount(spark):
    rng = random.Random(9)
    log = some_log()
    entries = log + rng.choices(log, k=60)
    rng.shuffle(entries)
    root = f"{spark.sparkContext.getCheckpointDir()}/tests/{uuid.uuid4().hex}"
    for part in range(3):
        arrived = entries[:(part + 1) * len(entries) // 3]
        spark.createDataFrame(arrived[part * len(entries) // 3:], SCHEMA).write.parquet(f"{root}/log/part-{part}")
        stream = spark.readStream.schema(SCHEMA).option("recursiveFileLookup", "true").parquet(f"{root}/log")
        got = apply_changes(stream, root)
        latest = {}
        for e in arrived:
            latest[e[0]] = max(latest.get(e[0], e), e, key=lambda x: x[1])
        kept = spark.createDataFrame([e for e in latest.values() if not e[2]], SCHEMA)
        assert_same(rows_of(got), rows_of(offer_stats(kept)), 2, rel=1e-12)


def test_offers_share_state_and_may_lack_an_id(spark):
    root = f"{spark.sparkContext.getCheckpointDir()}/tests/{uuid.uuid4().hex}"
    log = spark.range(10_000).selectExpr("nullif(id, 7) AS offer_id", "1L AS version", "false AS withdrawn", "'north' AS district",
                                         "'flat' AS type", "float(if(id = 3, 'NaN', '5')) AS price", "float(50) AS living_area")
    log.write.parquet(f"{root}/log")
    start_changes(spark.readStream.schema(SCHEMA).parquet(f"{root}/log"), root).awaitTermination()
    moves = spark.read.parquet(f"{root}/moves")
    assert moves.count() == 10_000 and moves.where("isnan(price)").count() == 1
    state = spark.read.format("statestore").option("stateVarName", "held").load(f"{root}/checkpoint-moves")
    assert 0 < state.count() <= OFFER_GROUPS + 1
