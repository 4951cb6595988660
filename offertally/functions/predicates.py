"""Row filters of the running statistics.

A row is *complete* when it carries both a price and a living area (NaN
counts as a value).  A complete row is *kept* when it meets the thresholds:
``match="any"`` keeps living area >= 20 OR price >= 50000, ``match="all"``
requires both.  Bounds are inclusive and a comparison with NaN is false, as
in IEEE 754 (Spark on its own orders NaN above every number).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from offertally.schema import MIN_AREA, MIN_PRICE


def at_least(col: Column | str, bound: float) -> Column:
    """``col >= bound`` that is false for NaN; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return ~F.isnan(c) & (c >= F.lit(bound))


def is_complete(price: str = "price", area: str = "living_area") -> Column:
    return F.col(area).isNotNull() & F.col(price).isNotNull()


def meets_thresholds(match: str = "any", price: str = "price", area: str = "living_area",
                     min_area: float = MIN_AREA, min_price: float = MIN_PRICE) -> Column:
    area_ok = at_least(area, min_area)
    price_ok = at_least(price, min_price)
    if match == "any":
        return area_ok | price_ok
    if match == "all":
        return area_ok & price_ok
    raise ValueError(f"match must be 'any' or 'all', not {match!r}")


def is_kept(match: str = "any", price: str = "price", area: str = "living_area",
            min_area: float = MIN_AREA, min_price: float = MIN_PRICE) -> Column:
    """Complete and meeting the thresholds; never null.

    The null checks stand as their own conjunct so that Catalyst derives
    ``IsNotNull`` filters and pushes them into the Parquet scan.
    """
    return is_complete(price, area) & F.coalesce(
        meets_thresholds(match, price, area, min_area, min_price), F.lit(False))


def has_finite_positive_area(price: str = "price", area: str = "living_area") -> Column:
    """Price and area known and not NaN, area above zero."""
    return F.coalesce(
        is_complete(price, area) & ~F.isnan(F.col(price)) & ~F.isnan(F.col(area))
        & (F.col(area) > 0),
        F.lit(False))
