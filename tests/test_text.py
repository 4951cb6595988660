"""Java-style float text, both ways."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offertally.functions.text import java_float_text, parse_java_float

# Each value as a 32-bit float, and the text Java's Float.toString gives for it.
PRINTED = [
    (100.0, "100.0"),
    (56.666668, "56.666668"),
    (1.25e7, "1.25E7"),
    (1.0e7, "1.0E7"),
    (9999999.0, "9999999.0"),
    (1.0e-4, "1.0E-4"),
    (0.001, "0.001"),
    (0.1, "0.1"),
    (1.0 / 3.0, "0.33333334"),
    (3.317198e8, "3.317198E8"),
    (-2.5, "-2.5"),
    (0.0, "0.0"),
    (-0.0, "-0.0"),
    (math.inf, "Infinity"),
    (-math.inf, "-Infinity"),
    (math.nan, "NaN"),
]


def test_java_float_text(spark):
    schema = T.StructType([T.StructField("i", T.IntegerType()), T.StructField("x", T.FloatType())])
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(PRINTED)], schema)
    got = {r["i"]: r["t"] for r in df.select("i", java_float_text("x").alias("t")).collect()}
    for i, (_, want) in enumerate(PRINTED):
        assert got[i] == want, (PRINTED[i], got[i])


@pytest.mark.parametrize("text,want", [
    ("12.5", 12.5), (" 7 ", 7.0), ("1e3", 1000.0), ("2.5f", 2.5), ("-0.5D", -0.5),
    (".5", 0.5), ("NaN", math.nan), ("-Infinity", -math.inf), ("", None), ("   ", None),
    ("12,5", None), ("abc", None), ("1.2.3", None),
])
def test_parse_java_float(spark, text, want):
    got = spark.createDataFrame([(text,)], "t string").select(
        parse_java_float(F.col("t")).alias("v")).first()["v"]
    if want is None:
        assert got is None
    elif math.isnan(want):
        assert got is not None and math.isnan(got)
    else:
        assert got == pytest.approx(want)
