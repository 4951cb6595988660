"""Offer record layout: CSV header names, column names and types.

The 25 offer fields in the order of the offer record, each as
(CSV header name, column name, Spark type).  Headers bind by name, ignoring
letter case; the column name is the header in snake case.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The offer fields: CSV header, snake-case column, Spark type name.
OFFER_FIELDS: list[tuple[str, str, str]] = [
    ("Price", "price", "float"),
    ("District", "district", "string"),
    ("City", "city", "string"),
    ("Town", "town", "string"),
    ("Type", "type", "string"),
    ("EnergyCertificate", "energy_certificate", "string"),
    ("Floor", "floor", "string"),
    ("Parking", "parking", "float"),
    ("HasParking", "has_parking", "boolean"),
    ("ConstructionYear", "construction_year", "float"),
    ("TotalArea", "total_area", "float"),
    ("GrossArea", "gross_area", "float"),
    ("EnergyEfficiency", "energy_efficiency", "string"),
    ("PublishDate", "publish_date", "string"),
    ("Garage", "garage", "string"),
    ("Elevator", "elevator", "string"),
    ("ElectricCarCharger", "electric_car_charger", "string"),
    ("TotalRooms", "total_rooms", "float"),
    ("NumberOfBedrooms", "number_of_bedrooms", "float"),
    ("NumberOfWC", "number_of_wc", "float"),
    ("ConservationStatus", "conservation_status", "string"),
    ("LivingArea", "living_area", "float"),
    ("LotSize", "lot_size", "string"),
    ("BuiltArea", "built_area", "string"),
    ("NumberOfBathrooms", "number_of_bathrooms", "float"),
]

FIELD_NAMES: list[str] = [name for _, name, _ in OFFER_FIELDS]
FLOAT_FIELDS: list[str] = [name for _, name, kind in OFFER_FIELDS if kind == "float"]
BOOLEAN_FIELDS: list[str] = [name for _, name, kind in OFFER_FIELDS if kind == "boolean"]
STRING_FIELDS: list[str] = [name for _, name, kind in OFFER_FIELDS if kind == "string"]
HEADER_OF: dict[str, str] = {name: header for header, name, _ in OFFER_FIELDS}

_TYPES = {"float": T.FloatType(), "string": T.StringType(), "boolean": T.BooleanType()}

OFFER_SCHEMA = T.StructType(
    [T.StructField(name, _TYPES[kind], True) for _, name, kind in OFFER_FIELDS])

LISTINGS_SCHEMA = T.StructType(
    [T.StructField("seq", T.LongType(), False),
     T.StructField("received_at", T.TimestampType(), False)]
    + list(OFFER_SCHEMA.fields))

# Summary columns exchanged between jobs: three sums and a count.
PARTIAL_MEASURES = ["sum_price", "sum_area", "sum_ratio", "n"]
RESULT_MEASURES = ["avg_price", "avg_living_area", "avg_price_per_sqm", "offer_count"]

DEFAULT_KEYS = ("district", "type")
WINDOW_SECONDS = 30
MIN_AREA = 20.0
MIN_PRICE = 50000.0
DEFAULT_RATE = 1000
