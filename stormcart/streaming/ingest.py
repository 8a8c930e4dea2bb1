"""Incremental ingestion of landed files into staging tables.

A file stream with a declared schema (never inferred) appends every newly landed
file to a Parquet staging table. Progress lives in the checkpoint folder: the source
records which files each micro-batch read and the Parquet sink commits each batch's
files in its own log, so a stopped job restarts where it left off - no file is read
twice and none is skipped - and readers of the staging table only ever see committed
batches. A file landed again under a new name is a new file.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stormcart.sources.schemas import SALES_SCHEMA, WEATHER_CSV_OPTIONS, WEATHER_SCHEMA


def landed_files(
    spark: SparkSession,
    landing: str,
    format: str,
    schema: T.StructType,
    options: Mapping[str, str] | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream over the files landing in ``landing``, read with ``schema``."""
    reader = spark.readStream.format(format).schema(schema).options(**(options or {}))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(landing)


def ingest_files(
    spark: SparkSession,
    landing: str,
    format: str,
    schema: T.StructType,
    target: str,
    checkpoint: str,
    options: Mapping[str, str] | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start appending newly landed files to the Parquet table at ``target``.

    With ``available_now`` the query reads what has landed, in as many micro-batches
    as ``max_files_per_trigger`` asks, and stops; run it again (same ``checkpoint``)
    after more files land.
    """
    stream = landed_files(spark, landing, format, schema, options, max_files_per_trigger)
    writer = (
        stream.writeStream.format("parquet")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingest_until_caught_up(
    spark: SparkSession,
    landing: str,
    format: str,
    schema: T.StructType,
    target: str,
    checkpoint: str,
    options: Mapping[str, str] | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run one catch-up pass of ``ingest_files`` and return the staging table."""
    query = ingest_files(spark, landing, format, schema, target, checkpoint, options, max_files_per_trigger)
    query.awaitTermination()
    return spark.read.schema(schema).parquet(target)


def ingest_sales(spark: SparkSession, landing: str, target: str, checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed sales Parquet files into the staging table, nine declared columns."""
    return ingest_until_caught_up(spark, landing, "parquet", SALES_SCHEMA, target, checkpoint, None, max_files_per_trigger)


def ingest_weather(spark: SparkSession, landing: str, target: str, checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed headerless weather CSV files, columns named and typed by position."""
    return ingest_until_caught_up(
        spark, landing, "csv", WEATHER_SCHEMA, target, checkpoint, WEATHER_CSV_OPTIONS, max_files_per_trigger
    )
