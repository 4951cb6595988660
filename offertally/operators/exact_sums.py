"""Sums of doubles that are exact, whatever the order and however the rows are split.

A double is a whole number times a power of two.  Each one is cut into two such
numbers of at most 27 bits and put into one of about 70 buckets by its power, and a
bucket adds up as a whole number.  Whole numbers add exactly and can be taken back
exactly, so the buckets of any parts of the rows can be merged later, and a row that
is withdrawn (``weight`` -1) leaves no trace.  NaN and the infinities are counted in
buckets of their own.  Only the finished sum is rounded, once, to the nearest double.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

NAN, MINUS, PLUS, COUNT = -3, -2, -1, -4
LOWEST, WIDTH, HALF = 1074, 32, 26
AMOUNT = "decimal(28, 0)"


def _with_digits(rows: DataFrame, number: int) -> DataFrame:
    """Replace the double ``_v<number>`` by its whole number ``_w`` and the place ``_p`` of its last digit.

    Each step names what the next one uses several times, so that it is computed once a row.
    """
    value, guess, exponent = (F.col(f"_{c}{number}") for c in "vge")
    size, power = F.abs(value), F.lit(2.0)
    finite = size < float("inf")
    rows = rows.withColumn(f"_g{number}", F.when(finite & (size > 0), F.greatest(F.floor(F.log2(size)), F.lit(-1022)))
                           .otherwise(0).cast("int"))
    rows = rows.withColumn(f"_e{number}", F.when(F.pow(power, guess) > size, F.greatest(guess - 1, F.lit(-1022)))
                           .when((guess < 1023) & (F.pow(power, F.least(guess + 1, F.lit(1023))) <= size), guess + 1)
                           .otherwise(guess))
    # Scaled in two steps, since the whole factor may be beyond the largest double.
    whole = (value * F.pow(power, F.floor((52 - exponent) / 2)) * F.pow(power, F.ceil((52 - exponent) / 2))).cast("long")
    special = F.when(F.isnan(value), NAN).when(value == float("inf"), PLUS).when(value == float("-inf"), MINUS)
    return rows.withColumns({f"_w{number}": F.when(finite, whole).when(value.isNotNull(), F.lit(1)),
                             f"_p{number}": F.coalesce(special, exponent - 52 + LOWEST)}).drop(f"_v{number}", f"_g{number}", f"_e{number}")


def _piece(number: int, bucket: Column, amount: Column) -> Column:
    return F.struct(F.lit(number).alias("measure"), bucket.cast("int").alias("bucket"), amount.cast("long").alias("amount"))


def _pieces(number: int) -> list[Column]:
    """Buckets and whole numbers that make up one double; the amount of a missing piece is null."""
    whole, place = F.col(f"_w{number}"), F.col(f"_p{number}")
    size, sign = F.abs(whole), F.when(whole < 0, -1).otherwise(1)

    def piece(part: Column, at: Column) -> Column:
        amount = sign * part * F.pow(F.lit(2.0), F.pmod(at, F.lit(WIDTH))).cast("long")
        return _piece(number, F.when(place < 0, place).otherwise(F.floor(at / WIDTH)), F.when(place < 0, whole).otherwise(amount))

    return [piece(size.bitwiseAND((1 << HALF) - 1), place),
            F.when(place >= 0, piece(F.shiftright(size, HALF), place + HALF))]


def exact_parts(rows: DataFrame, keys: Sequence[str], measures: Sequence[Column], weight: Column | None = None) -> DataFrame:
    """keys, measure (its number), bucket and amount: sums that further parts can be added to.

    Null values count as no value.  ``weight`` is 1 for a row that comes and -1 for one
    that goes.  Works on streams too.  Spark adds up within tasks first, so a key with
    most of the rows costs no more than another.
    """
    rows = rows.select(*keys, (F.lit(1) if weight is None else weight).cast("long").alias("_weight"),
                       *[m.cast("double").alias(f"_v{i}") for i, m in enumerate(measures)])
    for i in range(len(measures)):
        rows = _with_digits(rows, i)
    count = _piece(len(measures), F.lit(COUNT), F.lit(1))
    pieces = F.array(count, *[p for i in range(len(measures)) for p in _pieces(i)])
    rows = rows.select(*keys, "_weight", F.explode(pieces).alias("_piece")).where("_piece.amount is not null")
    return _added(rows.select(*keys, "_piece.measure", "_piece.bucket", (F.col("_piece.amount") * F.col("_weight")).alias("amount")), keys)


def _added(parts: DataFrame, keys: Sequence[str]) -> DataFrame:
    return parts.groupBy(*keys, "measure", "bucket").agg(F.sum(F.col("amount").cast(AMOUNT)).alias("amount"))


def rounded(held: dict[int, int]) -> float:
    """The double nearest to the sum that the buckets hold."""
    if held.get(NAN) or held.get(PLUS) and held.get(MINUS):
        return math.nan
    if held.get(PLUS) or held.get(MINUS):
        return math.inf if held.get(PLUS) else -math.inf
    total = sum(amount << WIDTH * bucket for bucket, amount in held.items() if bucket >= 0)
    try:
        return total / (1 << LOWEST)  # Python rounds the quotient of two whole numbers once
    except OverflowError:
        return math.copysign(math.inf, total)


@arrow_udf(T.ArrayType(T.DoubleType()))
def _finished(parts: pa.Array, names: pa.Array) -> pa.Array:
    out = []
    for row, measures in zip(parts.to_pylist(), names.to_pylist()):
        held = [{} for _ in range(measures)]
        for part in row:
            if part["measure"] < measures:
                held[part["measure"]][part["bucket"]] = int(part["amount"])
        out.append([rounded(h) for h in held])
    return pa.array(out, pa.list_(pa.float64()))


def exact_sums(parts: DataFrame, keys: Sequence[str], names: Sequence[str]) -> DataFrame:
    """keys, one double per measure and ``n``, from parts of any number of inputs; keys with no rows left are gone."""
    rows = _added(parts, keys).groupBy(*keys).agg(
        F.collect_list(F.struct("measure", "bucket", "amount")).alias("parts"),
        F.sum(F.when(F.col("bucket") == COUNT, F.col("amount"))).cast("long").alias("n"))
    sums = rows.where("n > 0").withColumn("sums", _finished("parts", F.lit(len(names))))
    return sums.select(*keys, *[F.col("sums")[i].alias(name) for i, name in enumerate(names)], "n")
