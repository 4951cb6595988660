"""Exact quantiles and publication months on rows that hold every odd value."""

from __future__ import annotations

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from offertally.operators.quantiles import exact_quantiles, value_range
from offertally.plans.price_levels import month_of

ODD = [math.nan, math.inf, -math.inf, 0.0, -0.0, 5e-324, -5e-324, 1.7e308, -1.7e308, 1.0, 1.01, -3.5]


def order(value):
    return (1, 0.0) if math.isnan(value) else (0, value)


def test_quantiles_match_sorting(spark):
    rng = random.Random(4)
    rows = [(rng.choice(["a", "b", "", None]), rng.choice([*ODD, rng.gauss(100, 30), float(rng.randint(1, 9))])) for _ in range(3000)]
    rows += [("hot", float(i % 7)) for i in range(3000)] + [("one", math.nan)]
    parts = {"low": 0.0625, "mid": 0.5, "top": 1.0}
    found = exact_quantiles(spark.createDataFrame(rows, "k string, v double"), ["k"],
                            {"v": F.col("v"), "minus": -F.col("v")}, parts, "n").collect()
    assert {r.k for r in found} == {k for k, _ in rows} and len(found) == 6
    for r in found:
        for sign, name in ((1, "v"), (-1, "minus")):
            values = sorted((sign * v for k, v in rows if k == r.k), key=order)
            assert r.n == len(values)
            for part, q in parts.items():
                assert order(r[f"{name}_{part}"]) == order(values[math.ceil(q * len(values)) - 1])


def test_ranges_rise_with_the_value(spark):
    rows = spark.createDataFrame([(v,) for v in ODD], "v double").select("v", value_range(F.col("v")).alias("r")).collect()
    ranges = [r.r for r in sorted(rows, key=lambda r: order(r.v))]
    assert ranges == sorted(ranges) and len(set(ranges)) >= 9


def test_months_of_written_dates(spark):
    dates = {"2021-03-31 23:59:59": dt.date(2021, 3, 1), "2020-02-29T00:00:00Z": dt.date(2020, 2, 1),
             "05/12/2019": dt.date(2019, 12, 1), "12/31/2019": None, "2021-02-29 10:00:00": None, "2021-02-03": None,
             "2021-02-03 25:00:00": None, " 05/12/2019": None, "05/12/2019\n": None, "": None, "soon": None, None: None}
    rows = spark.createDataFrame([(d,) for d in dates], "d string").select("d", month_of(F.col("d")).alias("m")).collect()
    assert {r.d: r.m for r in rows} == dates
