"""Tables kept current as files land: city daily sales, station-day weather, silver sales.

State and restarts
------------------
Each query keeps its progress in a checkpoint folder. Aggregates are maintained as
per-batch partial results: every micro-batch writes its partial sums to a folder named
after its batch id (overwritten if the batch is retried, so a replay never counts
twice) and readers merge the partials with one grouped aggregation. Sums and counts
merge exactly, so the merged table equals a batch computation over the same rows in
any arrival order.

Repeated sales rows count once. Accepted rows are stored by landing day; copies share
their ``loaded_at``, so a batch is compared only with the stored rows of the landing days
that it holds, however late its files arrive.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stormcart.functions.columns import normalize_key, pence, utc_midnight_seconds
from stormcart.operators import enrich, sales, weather
from stormcart.session import materialize
from stormcart.sources.schemas import SALES_COLUMNS, SALES_SCHEMA, WEATHER_CSV_OPTIONS, WEATHER_SCHEMA
from stormcart.streaming.ingest import landed_files

_STORED_SCHEMA = T.StructType(
    [*SALES_SCHEMA.fields, T.StructField("batch_id", T.LongType()), T.StructField("landing_day", T.LongType())]
)


def _partials_writer(folder: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(folder, f"batch_id={batch_id}"))

    return write


def _run(query) -> None:
    query.awaitTermination()


def accept_sales(batch: DataFrame, batch_id: int, accepted: str) -> DataFrame:
    """Store a batch's complete sales rows that no earlier batch has stored, and return them.

    A retried batch replaces what its earlier attempt stored.
    """
    spark = batch.sparkSession
    day = F.floor(F.unix_seconds("loaded_at") / 86_400).cast("long")
    rows = sales.drop_null_rows(batch).dropDuplicates(SALES_COLUMNS).withColumn("landing_day", day)
    if batch_id:
        days = [r.landing_day for r in batch.select(day.alias("landing_day")).distinct().collect()]
        stored = spark.read.schema(_STORED_SCHEMA).parquet(accepted)
        earlier = stored.where((F.col("batch_id") < batch_id) & F.col("landing_day").isin(days))
        rows = rows.join(earlier, [*SALES_COLUMNS, "landing_day"], "left_anti")
    path = os.path.join(accepted, f"batch_id={batch_id}")
    # Few tasks write a day, as each writes a file of its own for every day that it holds.
    rows.hint("rebalance", "landing_day").write.mode("overwrite").partitionBy("landing_day").parquet(path)
    return spark.read.schema(SALES_SCHEMA).parquet(path).select(*SALES_COLUMNS)


def city_daily_sales_stream(
    spark: SparkSession,
    landing: str,
    accepted: str,
    partials: str,
    checkpoint: str,
    max_late_days: int = 7,
    max_files_per_trigger: int | None = None,
) -> None:
    """Maintain daily revenue per city from landed sales files (one catch-up pass).

    A row counts when it lands before 00:00 UTC on its capture day plus
    ``max_late_days + 1`` days; later rows are ignored. Repeated rows count once.
    """
    stream = landed_files(spark, landing, "parquet", SALES_SCHEMA, None, max_files_per_trigger)
    on_time = stream.where(
        F.unix_seconds("loaded_at") < utc_midnight_seconds("capture_date", max_late_days + 1)
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        part = accept_sales(batch, batch_id, accepted).groupBy(normalize_key("city").alias("city_clean"), "capture_date").agg(
            F.count(F.lit(1)).alias("n_sales"), F.sum(pence("price_gbp")).cast("long").alias("revenue_pence")
        )
        _partials_writer(partials)(part, batch_id)

    _run(
        on_time.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def merged_city_daily_sales(spark: SparkSession, partials: str) -> DataFrame:
    """The current city daily sales table: all committed partials merged."""
    return (
        spark.read.parquet(partials)
        .groupBy("city_clean", "capture_date")
        .agg(F.sum("n_sales").cast("long").alias("n_sales"), F.sum("revenue_pence").cast("long").alias("revenue_pence"))
    )


_WEATHER_PARTS = weather.CORE_ELEMENTS


def daily_weather_stream(
    spark: SparkSession,
    landing: str,
    partials: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Maintain station-day weather from landed observation files (one catch-up pass).

    Each batch writes, per station and day, the sum and count of each element's
    readings; no state is kept between batches.
    """
    stream = landed_files(spark, landing, "csv", WEATHER_SCHEMA, WEATHER_CSV_OPTIONS, max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        from stormcart.functions.columns import parse_compact_date

        readings = batch.select("station_id", parse_compact_date("obs_date").alias("date"), "element", "value")
        aggs = [F.count(F.lit(1)).alias("n_readings")]
        for e in _WEATHER_PARTS:
            hit = F.col("element") == F.lit(e)
            aggs.append(F.sum(F.when(hit, F.col("value").cast("long"))).alias(f"{e.lower()}_sum"))
            aggs.append(F.count_if(hit).alias(f"{e.lower()}_n"))
        _partials_writer(partials)(readings.groupBy("station_id", "date").agg(*aggs), batch_id)

    _run(
        stream.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def merged_daily_weather(spark: SparkSession, partials: str) -> DataFrame:
    """Current station-day weather: merged partial sums, then the daily finishing rules."""
    parts = spark.read.parquet(partials)
    aggs = []
    for e in _WEATHER_PARTS:
        k = e.lower()
        aggs.append(F.try_divide(F.sum(f"{k}_sum").cast("double"), F.sum(f"{k}_n")).alias(k))
    wide = parts.groupBy("station_id", "date").agg(*aggs)
    return weather.finish_daily(wide).select(*weather.DAILY_COLUMNS)


def with_city_weather(rows: DataFrame, city_weather: DataFrame) -> DataFrame:
    """Sales of one batch with their city's weather that day.

    The weather table is small as a file but many times larger unpacked, and grows with cities
    and days, so it is never gathered on the driver for a broadcast.
    """
    return enrich.attach_weather(rows, city_weather.hint("merge"), "inner")


def sales_enrichment_stream(
    spark: SparkSession,
    landing: str,
    lookup: DataFrame,
    daily: DataFrame,
    accepted: str,
    target: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Append each landed, distinct, complete sale with its city's weather to ``target``.

    ``lookup`` and ``daily`` are fixed tables; the per-city weather is materialized
    once (bounded by cities x days) and joined to every micro-batch.
    """
    city_weather = materialize(enrich.attach_city(daily, lookup), "city-weather")
    stream = landed_files(spark, landing, "parquet", SALES_SCHEMA, None, max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = sales.with_sale_attributes(accept_sales(batch, batch_id, accepted))
        _partials_writer(target)(with_city_weather(rows, city_weather), batch_id)

    _run(
        stream.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def enriched_sales(spark: SparkSession, target: str) -> DataFrame:
    """The enriched sales of all batches so far."""
    return spark.read.parquet(target).drop("batch_id")
