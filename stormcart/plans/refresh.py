"""Applying one delivery of sales to stored silver and star tables.

Silver sales are stored by capture date and facts by date id, so that a delivery replaces
only the dates it touches; the files of all other dates stay as they are. Ids once given are
kept: a stored sale is recognised by its nine raw columns, products and supermarkets by their
natural keys, and new ones are numbered after the largest stored number.

The lookup in ``silver/lookup`` is written last. It tells the next delivery which cities
changed station, so a run that was cut short is made good by running it again.
"""

from __future__ import annotations

import dataclasses
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormcart.functions.columns import date_key, normalize_key
from stormcart.operators import sales, star
from stormcart.operators.keys import number_rows_by_key
from stormcart.plans.incremental import id_number, merge_dimension
from stormcart.plans.jobs import Layers
from stormcart.plans.model import SalesWeather
from stormcart.session import materialize
from stormcart.sources.schemas import SALES_COLUMNS
from stormcart.sources.sinks import path_exists, replace_partitions, write_parquet
from stormcart.sources.tables import RawTables


def _table(layers: Layers, name: str) -> str:
    return os.path.join(layers.gold, name)


def changed_cities(before: DataFrame, after: DataFrame) -> DataFrame:
    """Cities (city_clean) whose station differs between two lookups, gained and lost ones included."""
    old = before.select("city_clean", F.col("station_id").alias("_before"))
    both = after.select("city_clean", F.col("station_id").alias("_after")).join(old, "city_clean", "full")
    return both.where(~F.col("_before").eqNullSafe(F.col("_after"))).select("city_clean")


def touched_dates(raw: RawTables, delivery: DataFrame, changed: DataFrame) -> DataFrame:
    """Capture dates of delivered sales, and of all sales in cities with another station."""
    dated = lambda rows: sales.drop_null_rows(rows).select(normalize_key("city").alias("city_clean"), "capture_date")
    moved = dated(raw.sales).join(F.broadcast(changed), "city_clean", "left_semi")
    return dated(delivery).union(moved).select("capture_date").distinct()


def with_stored_ids(fresh: DataFrame, stored: DataFrame) -> DataFrame:
    """Give each fresh silver row its stored transc_id, or an unused one if it has none."""
    known = materialize(fresh.join(stored.select(*SALES_COLUMNS, "transc_id"), SALES_COLUMNS, "left"), "known")
    top = stored.agg(F.max(id_number("transc_id")).alias("top")).first()["top"] or 100
    new = number_rows_by_key(
        known.where("transc_id is null").drop("transc_id"), "capture_date", SALES_COLUMNS, "transc_id", "transc_", start=top + 1
    )
    return known.where("transc_id is not null").unionByName(new)


def _grown(
    spark: SparkSession, path: str, members: DataFrame, key: Sequence[str], id_column: str, prefix: str
) -> DataFrame:
    """Add unseen members to the dimension stored at ``path``, in order of their key."""
    if path_exists(spark, path):
        stored = spark.read.parquet(path)
    else:
        stored = members.select(*key, F.lit("").alias(id_column)).limit(0)
    incoming = members.select(*key, F.lit(0).alias("_batch"))
    merged = materialize(merge_dimension(stored, incoming, key, key, id_column, prefix, "_batch"), "dimension")
    write_parquet(merged, path)
    return merged


def apply_delivery(spark: SparkSession, raw: RawTables, delivery: DataFrame, layers: Layers) -> DataFrame:
    """Bring the stored silver and star tables up to date with a delivery of sales.

    ``raw.sales`` holds all sales landed so far, the delivery included. The first call builds
    all tables. Later ones replace the capture dates that the delivery touches, and those of
    cities that now use another station; all others keep their files. Applying a delivery again
    changes no row. Returns the stored fact table.
    """
    lookup = SalesWeather(raw).lookup
    first = not path_exists(spark, layers.silver_lookup)
    # All sales are numbered in the first call only; later ones need no more than the columns.
    model = SalesWeather(raw if first else dataclasses.replace(raw, sales=raw.sales.limit(0)), lookup=lookup)
    columns, schema = model.silver.columns, model.silver.schema
    if first:
        silver = materialize(model.silver, "silver")
        dates = materialize(silver.select("capture_date").distinct(), "touched-dates")
    else:
        changed = materialize(changed_cities(spark.read.parquet(layers.silver_lookup), lookup), "changed-cities")
        dates = materialize(touched_dates(raw, delivery, changed), "touched-dates")
        # One row a date, whatever the number of sales.
        landed = raw.sales.join(F.broadcast(dates), "capture_date", "left_semi").select(*SALES_COLUMNS)
        fresh = SalesWeather(dataclasses.replace(raw, sales=landed), lookup=lookup).silver_rows
        stored = spark.read.schema(schema).parquet(layers.silver_sales)
        silver = materialize(with_stored_ids(fresh, stored).select(*columns), "silver")
    replace_partitions(silver, layers.silver_sales, "capture_date", dates)

    days = star.dim_date(silver)
    if path_exists(spark, _table(layers, "DIM_DATE")):
        days = days.union(spark.read.parquet(_table(layers, "DIM_DATE")).select(*days.columns)).dropDuplicates(["date_id"])
    days = materialize(days, "dimension")
    write_parquet(days, _table(layers, "DIM_DATE"))
    products = _grown(spark, _table(layers, "DIM_PRODUCT"), silver, star.PRODUCT_KEY, "product_id", "prod_")
    markets = _grown(spark, _table(layers, "DIM_SUPERMARKET"), silver, ["supermarket_name"], "supermarket_id", "market_")
    stations = star.dim_station(lookup)
    write_parquet(stations, _table(layers, "DIM_STATION"))

    fact = star.fact_sales(silver, days, products, markets, stations)
    fact_schema, fact_columns = fact.schema, fact.columns
    replace_partitions(materialize(fact, "fact"), _table(layers, "FACT_SALES"), "date_id", dates.select(date_key("capture_date").alias("date_id")))
    write_parquet(lookup, layers.silver_lookup)
    return spark.read.schema(fact_schema).parquet(_table(layers, "FACT_SALES")).select(*fact_columns)
