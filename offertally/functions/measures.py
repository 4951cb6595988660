"""Per-offer measures under IEEE 754 rules.

Spark's ``/`` raises on a zero divisor under ANSI mode and returns null
otherwise; the statistics need IEEE results instead: x/0 and x/-0.0 are
signed Infinity and 0/0 is NaN.  ``pow(-0.0, -1)`` is -Infinity and
``pow(0.0, -1)`` is +Infinity, so a zero divisor is handled by multiplying
with the reciprocal; every other divisor takes the plain division.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ieee_divide(num: Column | str, den: Column | str, as_float: bool = False) -> Column:
    """``num / den`` in double (or 32-bit float) precision, IEEE style."""
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    kind = "float" if as_float else "double"
    n, d = n.cast(kind), d.cast(kind)
    out = F.when(d == 0, n * F.pow(d.cast("double"), F.lit(-1.0))).otherwise(n / d)
    return out.cast(kind)


def price_per_sqm(price: str = "price", area: str = "living_area", as_float: bool = False) -> Column:
    """Price over living area; zero and negative areas kept."""
    return ieee_divide(price, area, as_float=as_float)


def is_negative_zero(col: Column | str) -> Column:
    """True for -0.0, false for every other value (null for null)."""
    c = F.col(col) if isinstance(col, str) else col
    return (c == 0) & (F.pow(c.cast("double"), F.lit(-1.0)) < 0)


def is_finite(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def float_from_bits(bits: Column | str) -> Column:
    """The 32-bit float whose IEEE 754 bit pattern is the int ``bits``.

    Lets exact float results (NaN and infinities included) cross a boundary
    that would turn NaN into null, such as the pandas-to-Arrow conversion.
    """
    b = F.col(bits) if isinstance(bits, str) else bits
    exp = F.shiftright(b, 23).bitwiseAND(0xFF)
    man = b.bitwiseAND(0x7FFFFF).cast("double")
    sign = F.when(b < 0, F.lit(-1.0)).otherwise(F.lit(1.0))
    value = (F.when((exp == 255) & (man == 0), sign * F.lit(float("inf")))
             .when(exp == 255, F.lit(float("nan")))
             .when(exp == 0, sign * man * F.pow(F.lit(2.0), F.lit(-149.0)))
             .otherwise(sign * (F.lit(1.0) + man / F.lit(8388608.0))
                        * F.pow(F.lit(2.0), exp.cast("double") - F.lit(127.0))))
    return value.cast("float")
