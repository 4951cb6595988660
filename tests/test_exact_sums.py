"""Exact sums against fractions and math.fsum, over odd doubles and any split of the rows."""

from __future__ import annotations

import math
import random
import struct

import pytest
from pyspark.sql import functions as F

from offertally.operators.exact_sums import exact_parts, exact_sums
from offertally.plans.running import offer_totals_exact
from offertally.sources.tables import listings


def _bits(x):
    return struct.pack(">d", x) if not math.isnan(x) else b"nan"


def _expected(values):
    if any(math.isnan(v) for v in values) or {math.inf, -math.inf} <= set(values):
        return math.nan
    infinite = [v for v in values if math.isinf(v)]
    return infinite[0] if infinite else math.fsum(values) + 0.0


def _some_values():
    rng = random.Random(5)
    groups = {"any": [struct.unpack(">d", rng.randbytes(8))[0] for _ in range(2000)],
              "close": [rng.choice([-1, 1]) * math.ldexp(rng.random(), rng.randint(-60, 60)) for _ in range(3000)],
              "tiny": [5e-324, -5e-324, 2.2250738585072014e-308, 5e-324, 1e-310] * 3, "zero": [0.0, -0.0], "minus": [-0.0],
              "edge": [2.0**53, 1.0, 2.0**-1074, 2.0**1023, -(2.0**1023)], "powers": [s * 2.0**k for k in range(-1074, 1000) for s in (1, 1, -1)],
              "up": [1.0, math.inf], "both": [math.inf, 1.0, -math.inf], "nan": [math.nan, 2.0], "cancel": [1e300, 1.5, -1e300]}
    groups["any"] = [v for v in groups["any"] if math.isfinite(v) and abs(v) < 1e300]
    return groups


def test_sums_are_exact_for_any_partitions(spark):
    groups = _some_values()
    rows = [(k, v) for k, values in groups.items() for v in values]
    random.Random(6).shuffle(rows)
    frame = spark.createDataFrame(rows, "k string, v double")
    for parts in (1, 7, 64):
        got = exact_sums(exact_parts(frame.repartition(parts), ["k"], [F.col("v")]), ["k"], ["total"]).collect()
        assert {r.k: (_bits(r.total), r.n) for r in got} == {k: (_bits(_expected(v)), len(v)) for k, v in groups.items()}


def test_parts_merge_and_withdrawn_rows_leave_no_trace(spark):
    rows = [(i % 3, v) for i, v in enumerate([0.1, 1e17, math.inf, -3.3, math.nan, 7e-300, 2.5, None, 0.7])]
    gone = [(0, 1e250), (1, math.nan), (2, math.inf), (5, 1.0)]
    first, extra = (spark.createDataFrame(r, "k int, v double") for r in (rows, gone))
    together = exact_parts(first.union(extra), ["k"], [F.col("v")]).union(
        exact_parts(extra, ["k"], [F.col("v")], F.lit(-1)))
    got = {r.k: (_bits(r.total), r.n) for r in exact_sums(together, ["k"], ["total"]).collect()}
    assert got == {k: (_bits(_expected([v for j, v in rows if j == k and v is not None])), 3) for k in range(3)}


@pytest.mark.parametrize("tables", ["sf0001", "odd_dir"])
def test_offer_totals(spark, request, tables):
    folder = request.getfixturevalue(tables)
    groups = {}
    for r in listings(spark, folder).where("price is not null and living_area is not null").collect():
        if r.living_area >= 20 or r.price >= 50000:
            p, a = r.price, r.living_area
            ratio = p / a if a else math.nan if not p or math.isnan(p) else math.copysign(math.inf, p) * math.copysign(1, a)
            groups.setdefault((r.district, r.type), []).append((p, a, ratio))
    expected = {k: (*[_bits(_expected([v[i] for v in rows])) for i in range(3)], len(rows)) for k, rows in groups.items()}
    got = {(r.district, r.type): (_bits(r.sum_price), _bits(r.sum_area), _bits(r.sum_ratio), r.n)
           for r in offer_totals_exact(spark, folder).collect()}
    assert got == expected and got


def test_no_rows(spark):
    none = spark.createDataFrame([], "k string, v double")
    assert exact_sums(exact_parts(none, ["k"], [F.col("v")]), ["k"], ["total"]).count() == 0


def test_each_power_is_looked_for_once_a_row(spark):
    rows = spark.range(10).selectExpr("id % 2 AS k", "id * 0.1D AS v", "id / 7D AS w")
    plan = exact_parts(rows, ["k"], [F.col("v"), F.col("w")])._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("LOG2(") == 2
