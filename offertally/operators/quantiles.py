"""Exact quantiles per key, without sorting a key's rows in one task.

Equal values are counted first.  The counts are added up in narrow ranges of
value, the ranges that hold the wanted positions are found from those sums, and
only their values are put in order.  A key with a third of all rows is thus
spread over as many groups as it has ranges.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGES_PER_DOUBLING = 64


def value_range(value: Column) -> Column:
    """A number that never falls as the value rises; NaN comes last, after infinity."""
    size = F.least(F.log2(F.abs(value)), F.lit(2000.0))
    place = F.floor((size + 2000) * RANGES_PER_DOUBLING)
    return (F.when(F.isnan(value), F.lit(2**40)).when(value == 0, F.lit(0))
            .when(value > 0, place).otherwise(-place).cast("long"))


def exact_quantiles(rows: DataFrame, keys: Sequence[str], measures: Mapping[str, Column],
                    parts: Mapping[str, float], count_name: str) -> DataFrame:
    """Per key the row count and, as ``<measure>_<part>``, the value at position ceil(part x count).

    Positions count from 1 in ascending order and nothing is interpolated.
    Measures must not be null; 0.0 and -0.0 are one value.
    """
    named = F.array(*[F.struct(F.lit(m).alias("measure"), c.cast("double").alias("value")) for m, c in measures.items()])
    counts = (rows.select(*keys, F.explode(named).alias("m")).groupBy(*keys, "m.measure", "m.value")
              .agg(F.count(F.lit(1)).alias("n")).withColumn("range", value_range(F.col("value"))))

    group = [*keys, "measure"]
    sums = counts.groupBy(*group, "range").agg(F.sum("n").alias("n"))
    in_group = Window.partitionBy(*group)
    upto = in_group.orderBy("range").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    wanted = F.array(*[F.struct(F.lit(p).alias("part"), F.ceil(F.lit(q) * F.col("total")).alias("position"))
                       for p, q in parts.items()])
    wanted = (sums.withColumn("total", F.sum("n").over(in_group)).withColumn("before", F.sum("n").over(upto) - F.col("n"))
              .select(*[F.col(c).alias(f"_{c}") for c in (*group, "range")], "total", "before",
                      F.filter(wanted, lambda w: (w["position"] > F.col("before")) &
                               (w["position"] <= F.col("before") + F.col("n"))).alias("wanted"))
              .where(F.size("wanted") > 0))

    same = F.lit(True)
    for column in (*group, "range"):
        same &= F.col(column).eqNullSafe(F.col(f"_{column}"))
    in_range = Window.partitionBy(*group, "range").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = (counts.join(wanted, same).withColumn("upto", F.col("before") + F.sum("n").over(in_range))
             .select(*group, "total", "value", "upto", "n", F.explode("wanted").alias("w"))
             .where((F.col("w.position") <= F.col("upto")) & (F.col("w.position") > F.col("upto") - F.col("n"))))
    return found.groupBy(*keys).agg(F.max("total").alias(count_name), *[
        F.max(F.when((F.col("measure") == m) & (F.col("w.part") == p), F.col("value"))).alias(f"{m}_{p}")
        for m in measures for p in parts])
