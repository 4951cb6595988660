"""What offers cost: typical values per key, and how prices develop by month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offertally.functions.measures import price_per_sqm
from offertally.functions.predicates import is_kept
from offertally.operators.aggregates import offer_stats
from offertally.operators.quantiles import exact_quantiles
from offertally.plans.final_stats import KEPT_ROWS_SQL
from offertally.schema import DEFAULT_KEYS
from offertally.sources.tables import listings

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def offer_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartiles of price, living area and price per square metre per district and type.

    Unlike averages they hardly move with a zero area or a price of one offer gone wrong.
    """
    measures = {"price": F.col("price"), "living_area": F.col("living_area"), "price_per_sqm": price_per_sqm()}
    return exact_quantiles(listings(spark, tables_dir).where(is_kept("any")), DEFAULT_KEYS, measures, QUARTILES, "offer_count")


def month_of(text: Column) -> Column:
    """First day of the month of a date as offers write it; null for anything that isn't one.

    Dates are ``yyyy-MM-dd HH:mm:ss``, ``yyyy-MM-ddTHH:mm:ssZ`` or ``dd/MM/yyyy``, and stay as written in any time zone.
    """
    year_first = text.rlike(r"\A\d{4}-\d\d-\d\d(?: \d\d:\d\d:\d\d|T\d\d:\d\d:\d\dZ)\z")
    day_first = text.rlike(r"\A\d\d/\d\d/\d{4}\z")
    plain = (F.when(year_first, F.concat_ws(" ", text.substr(1, 10), text.substr(12, 8)))
             .when(day_first, F.concat_ws("-", text.substr(7, 4), text.substr(4, 2), text.substr(1, 2))))
    return F.trunc(plain.try_cast("timestamp_ntz").cast("date"), "month")


def monthly_price_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offer statistics per publication month, district and type, with the price against the month before.

    ``price_ratio`` is null where the key has no offers in the month before, or they cost nothing on average.
    """
    dated = listings(spark, tables_dir).withColumn("month", month_of(F.col("publish_date"))).where("month is not null")
    in_time = Window.partitionBy(*DEFAULT_KEYS).orderBy("month")
    before = F.lag(F.struct("month", "avg_price")).over(in_time)
    follows = (before["month"] == F.add_months("month", -1)) & (before["avg_price"] != 0)
    return offer_stats(dated, ["month", *DEFAULT_KEYS]).withColumn(
        "price_ratio", F.when(follows, F.col("avg_price") / before["avg_price"]))


def _quartile_columns(measure: str, value: str) -> str:
    return ", ".join(f"max({value}) FILTER (r_{measure} = ceil({q} * n)) AS {measure}_{p}" for p, q in QUARTILES.items())


OFFER_QUARTILES_SQL = f"""
SELECT district, type, count(*) AS offer_count, {_quartile_columns("price", "price::DOUBLE")},
       {_quartile_columns("living_area", "living_area::DOUBLE")}, {_quartile_columns("price_per_sqm", "ratio")}
FROM (SELECT *, count(*) OVER (PARTITION BY district, type) AS n,
             row_number() OVER (PARTITION BY district, type ORDER BY price) AS r_price,
             row_number() OVER (PARTITION BY district, type ORDER BY living_area) AS r_living_area,
             row_number() OVER (PARTITION BY district, type ORDER BY ratio) AS r_price_per_sqm
      FROM ({KEPT_ROWS_SQL}) k) ranked
GROUP BY district, type
"""

MONTHLY_PRICE_TREND_SQL = f"""
WITH dated AS (
    SELECT *, date_trunc('month', CASE
        WHEN regexp_full_match(publish_date, '\\d{{4}}-\\d\\d-\\d\\d \\d\\d:\\d\\d:\\d\\d')
            THEN try_strptime(publish_date, '%Y-%m-%d %H:%M:%S')
        WHEN regexp_full_match(publish_date, '\\d{{4}}-\\d\\d-\\d\\dT\\d\\d:\\d\\d:\\d\\dZ')
            THEN try_strptime(publish_date, '%Y-%m-%dT%H:%M:%SZ')
        WHEN regexp_full_match(publish_date, '\\d\\d/\\d\\d/\\d{{4}}')
            THEN try_strptime(publish_date, '%d/%m/%Y') END)::DATE AS month
    FROM ({KEPT_ROWS_SQL}) k),
monthly AS (
    SELECT month, district, type, avg(price::DOUBLE) AS avg_price, avg(living_area::DOUBLE) AS avg_living_area,
           avg(ratio) AS avg_price_per_sqm, count(*) AS offer_count
    FROM dated WHERE month IS NOT NULL GROUP BY ALL)
SELECT m.*, CASE WHEN b.avg_price <> 0 THEN m.avg_price / b.avg_price END AS price_ratio
FROM monthly m LEFT JOIN monthly b ON b.month = m.month - INTERVAL 1 MONTH
    AND b.district IS NOT DISTINCT FROM m.district AND b.type IS NOT DISTINCT FROM m.type
"""
