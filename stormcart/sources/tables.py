"""The four raw inputs, as delivered in one folder of Parquet tables.

``RawTables`` bundles the sales, weather observations, station lines and gazetteer
so every job reads the same inputs the same way. The station lines are parsed with
the fixed-width reader; the gazetteer keeps name and coordinates only.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stormcart.sources.readers import name_by_position, parse_fixed_width, read_csv_header, read_csv_positional
from stormcart.sources.schemas import GAZETTEER_SCHEMA, SALES_COLUMNS, STATION_FIELDS, WEATHER_SCHEMA
from stormcart.sources.sinks import path_exists

SALES = "retail_sales"
WEATHER = "weather_obs"
STATION_LINES = "station_lines"
GAZETTEER = "gazetteer_cities"
RAW_TABLE_NAMES = (SALES, WEATHER, STATION_LINES, GAZETTEER)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


@dataclass(frozen=True)
class DeliveredFiles:
    """Where the four sources were delivered, each a file or a folder of files."""

    sales: str  # Parquet
    weather: str  # CSV without a header, eight columns
    stations: str  # fixed-width text, one record a line
    gazetteer: str  # CSV with a header


@dataclass(frozen=True)
class RawTables:
    """Lazy handles on the raw inputs of one delivery."""

    sales: DataFrame
    weather: DataFrame
    station_lines: DataFrame
    gazetteer_raw: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> RawTables:
        return cls(
            sales=read_table(spark, data_dir, SALES).select(*SALES_COLUMNS),
            weather=name_by_position(read_table(spark, data_dir, WEATHER), WEATHER_SCHEMA),
            station_lines=read_table(spark, data_dir, STATION_LINES).select("line"),
            gazetteer_raw=read_table(spark, data_dir, GAZETTEER),
        )

    @classmethod
    def from_files(cls, spark: SparkSession, files: DeliveredFiles) -> RawTables:
        """The same inputs from the files in which they are delivered.

        A missing source is an error at once, before any job runs.
        """
        missing = [path for path in vars(files).values() if not path_exists(spark, path)]
        if missing:
            raise FileNotFoundError(f"missing inputs: {', '.join(missing)}")
        return cls(
            sales=spark.read.parquet(files.sales).select(*SALES_COLUMNS),
            weather=read_csv_positional(spark, files.weather),
            station_lines=spark.read.option("lineSep", "\n").text(files.stations).withColumnRenamed("value", "line"),
            gazetteer_raw=read_csv_header(spark, files.gazetteer, schema=GAZETTEER_SCHEMA),
        )

    @property
    def stations(self) -> DataFrame:
        """Parsed station metadata, one row per line."""
        return parse_fixed_width(self.station_lines, "line", STATION_FIELDS)

    @property
    def gazetteer(self) -> DataFrame:
        """Gazetteer name and coordinates, values unchanged."""
        return self.gazetteer_raw.select("city", "lat", "lng")
