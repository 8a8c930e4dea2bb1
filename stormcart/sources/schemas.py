"""Declared schemas of the four raw inputs, so no read ever infers types."""

from __future__ import annotations

from pyspark.sql import types as T

SALES_SCHEMA = T.StructType(
    [
        T.StructField("supermarket_name", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category_name", T.StringType()),
        T.StructField("unit", T.StringType()),
        T.StructField("price_gbp", T.DoubleType()),
        T.StructField("price_unit_gbp", T.DoubleType()),
        T.StructField("capture_date", T.DateType()),
        T.StructField("city", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

# Daily observations in long form, one reading per row, named by position.
WEATHER_SCHEMA = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("obs_date", T.IntegerType()),
        T.StructField("element", T.StringType()),
        T.StructField("value", T.IntegerType()),
        T.StructField("m_flag", T.StringType()),
        T.StructField("q_flag", T.StringType()),
        T.StructField("s_flag", T.StringType()),
        T.StructField("obs_time", T.StringType()),
    ]
)

GAZETTEER_SCHEMA = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lng", T.DoubleType()),
        T.StructField("country", T.StringType()),
        T.StructField("iso2", T.StringType()),
        T.StructField("admin_name", T.StringType()),
        T.StructField("capital", T.StringType()),
        T.StructField("population", T.LongType()),
        T.StructField("population_proper", T.LongType()),
    ]
)

# Station metadata fields: (name, 1-based start, length, type). Coordinates and
# elevation are 32-bit floats, as the station file's consumers have always read them.
STATION_FIELDS = (
    ("station_id", 1, 11, "string"),
    ("latitude", 13, 8, "float"),
    ("longitude", 22, 9, "float"),
    ("elevation", 32, 6, "float"),
    ("state", 39, 2, "string"),
    ("name", 42, 30, "string"),
)

# Reader options for headerless weather CSV files: empty fields are NULL.
WEATHER_CSV_OPTIONS = {"header": "false", "mode": "PERMISSIVE"}

SALES_COLUMNS = [f.name for f in SALES_SCHEMA.fields]
WEATHER_COLUMNS = [f.name for f in WEATHER_SCHEMA.fields]
