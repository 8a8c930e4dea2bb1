"""A stored feed of what each sales delivery changes in silver.

Consumers apply the feed's inserts and deletes instead of reading silver again. A delivery adds
its own sales. When it brings the first sale of a city, other cities may get another station;
their stored sales are then deleted with the old weather and inserted with the new.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stormcart.functions.columns import utc_date
from stormcart.operators import enrich, weather
from stormcart.operators.drift import station_drift
from stormcart.plans.model import SalesWeather
from stormcart.session import fresh_work_dir, materialize
from stormcart.sources.tables import RawTables


def silver_changes(raw: RawTables, after: dt.date | None = None) -> DataFrame:
    """The silver rows that each delivery after a date adds or removes (all deliveries by default).

    A sale meets every station that its city has had since the sale landed, so all deliveries
    are worked out in one join, however many there are. Returns delivery_date, change
    (``insert`` or ``delete``) and the columns of silver sales without ids.
    """
    model = SalesWeather(raw)
    drift = materialize(station_drift(raw.sales, model.uk_stations, raw.gazetteer), "station-drift")
    until = F.lead("delivery_date").over(Window.partitionBy("city_clean").orderBy("delivery_date"))
    spans = drift.select("city_clean", "station_id", F.col("delivery_date").alias("since"), until.alias("until"))
    spans = spans.where("station_id is not null")
    if after:
        spans = spans.where(F.col("until").isNull() | (F.col("until") > F.lit(after)))
    pairs = spans.select("city_clean", "station_id").distinct()
    daily = weather.daily_weather(enrich.readings_of_stations(raw.weather, pairs))
    city_days = enrich.attach_city(daily, pairs).join(spans, ["city_clean", "station_id"]).withColumnRenamed("date", "capture_date")
    sales = model.prepared_rows.withColumn("landed", utc_date("loaded_at"))
    seen = sales.join(city_days, ["city_clean", "capture_date"]).where("until is null or until > landed")
    events = F.array(
        F.struct(F.greatest("since", "landed").alias("delivery_date"), F.lit("insert").alias("change")),
        F.struct(F.col("until").alias("delivery_date"), F.lit("delete").alias("change")),
    )
    changes = seen.withColumn("event", F.explode(events)).where("event.delivery_date is not null")
    if after:
        changes = changes.where(F.col("event.delivery_date") > F.lit(after))
    return changes.select("event.delivery_date", "event.change", *model.prepared_rows.columns, *enrich.WEATHER_OUT)


def append_changes(spark: SparkSession, raw: RawTables, path: str, after: dt.date | None = None) -> DataFrame:
    """Add the changes of all deliveries after a date to the feed stored at ``path``; return the feed.

    ``raw.sales`` holds all sales landed so far, and ``after`` is the last delivery that the feed
    has. Each delivery is a partition of its own, so a run that was cut short can be repeated.
    """
    changes = silver_changes(raw, after)
    writer = changes.hint("rebalance", "delivery_date").write.mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").partitionBy("delivery_date").parquet(path)
    return spark.read.schema(changes.schema).parquet(path).select(*changes.columns)


def silver_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed of all deliveries of one input folder, as stored."""
    return append_changes(spark, RawTables.load(spark, data_dir), fresh_work_dir(spark, "silver-changes"))
