"""Readers for the raw inputs: header CSV, positional CSV, fixed-width text, Parquet.

All readers stay lazy and distributed: schemas are declared rather than inferred
(inference costs a full extra pass over the file), and fixed-width parsing is one
``select`` of substring expressions on the text scan, with no Python parser.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stormcart.functions.columns import fixed_field
from stormcart.sources.schemas import GAZETTEER_SCHEMA, STATION_FIELDS, WEATHER_SCHEMA


#: CSV options under which a written text comes back unchanged.
EXACT_TEXT = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "quote": '"', "escape": '"'}

#: What the CSV parser gives for a quoted empty field, so that it is not taken for a missing one.
EMPTY_FIELD = "\0"


def read_csv_header(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] | None = None,
    schema: T.StructType | None = None,
) -> DataFrame:
    """CSV with a header row; keeps ``columns`` when given.

    Text is kept as it is: spaces at either end, commas, and quotes (doubled within quoted
    fields) and line breaks survive. An empty field is NULL, a quoted empty one is empty text.
    Without a schema the types are inferred, at the cost of one extra pass.
    """
    reader = spark.read.option("header", True).options(**EXACT_TEXT, multiLine="true", emptyValue=EMPTY_FIELD)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    df = reader.csv(path)
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and (not columns or f.name in columns)]
    df = df.withColumns({x: F.when(F.col(f"`{x}`") == EMPTY_FIELD, "").otherwise(F.col(f"`{x}`")) for x in texts})
    return df.select(*columns) if columns else df


def read_gazetteer_csv(spark: SparkSession, path: str) -> DataFrame:
    """The city gazetteer CSV, keeping name and coordinates."""
    return read_csv_header(spark, path, ["city", "lat", "lng"], schema=GAZETTEER_SCHEMA)


def read_csv_positional(
    spark: SparkSession, path: str, schema: T.StructType = WEATHER_SCHEMA
) -> DataFrame:
    """Headerless CSV whose columns are named and typed by position from ``schema``.

    Fields are read as declared, so a text column such as an observation time keeps
    its leading zero; an empty field is NULL.
    """
    return (
        spark.read.schema(schema)
        .option("header", False)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def name_by_position(df: DataFrame, schema: T.StructType = WEATHER_SCHEMA) -> DataFrame:
    """Rename a frame's columns by position to ``schema`` and cast them to its types."""
    if len(df.columns) != len(schema.fields):
        raise ValueError(f"expected {len(schema.fields)} columns, got {len(df.columns)}")
    return df.select(
        *[
            F.col(f"`{src}`").cast(field.dataType).alias(field.name)
            for src, field in zip(df.columns, schema.fields)
        ]
    )


def parse_fixed_width(
    df: DataFrame, column: str = "value", fields: Sequence[tuple] = STATION_FIELDS
) -> DataFrame:
    """Slice each line of ``column`` into trimmed, typed fields ``(name, start, length, type)``."""
    line = F.col(column)
    return df.select(*[fixed_field(line, start, length, t).alias(name) for name, start, length, t in fields])


def read_fixed_width(
    spark: SparkSession, path: str, fields: Sequence[tuple] = STATION_FIELDS
) -> DataFrame:
    """Fixed-width text file, one record per line."""
    return parse_fixed_width(spark.read.text(path), "value", fields)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
