"""Incremental maintenance: grow the product dimension and replace silver by capture day.

Deliveries are grouped into batches by the UTC day their rows landed (``loaded_at``).

Product dimension
    Each merge keeps every stored row and id and numbers the products it has not seen
    after the largest stored number, ordered by (first batch, product name, category).
    Merging several consecutive batches at once in that order is the same as merging
    them one by one, so the job merges a few groups of batches, writing each new
    version of the dimension to its own folder.

Silver by capture day
    After a batch, the silver rows of every capture date the batch touches are
    recomputed from everything landed so far and replace the stored rows of those
    dates. Rows of one date depend on other rows only through the city-station lookup,
    which changes only on days a new gazetteer city first lands. Consecutive batches
    between such days are therefore merged together - exactly the result of merging
    them one per day - and each merge replaces the files of its own dates only.
"""

from __future__ import annotations

import dataclasses
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormcart.functions.columns import normalize_key, prefixed_id, utc_date
from stormcart.operators import sales as sales_ops
from stormcart.operators.keys import number_rows_sorted
from stormcart.operators.star import PRODUCT_KEY
from stormcart.plans.model import SalesWeather
from stormcart.session import fresh_work_dir, materialize
from stormcart.sources.sinks import replace_partitions, write_parquet
from stormcart.sources.tables import RawTables

_ID_NUMBER = r"(\d+)$"


def id_number(c: str) -> F.Column:
    """The integer after a surrogate id's prefix (``prod_123`` -> 123)."""
    return F.regexp_extract(F.col(c), _ID_NUMBER, 1).cast("long")


def merge_dimension(
    stored: DataFrame,
    incoming: DataFrame,
    natural_key: Sequence[str],
    order_by: Sequence[str],
    id_col: str,
    prefix: str,
    batch_col: str,
) -> DataFrame:
    """Stored rows unchanged plus one new row per unseen natural key.

    New members are numbered after the largest stored number, in order of the first
    batch they occur in, then ``order_by``.
    """
    natural_key = list(natural_key)
    first_seen = incoming.groupBy(*natural_key).agg(F.min(batch_col).alias("_first_batch"))
    new = first_seen.join(stored.select(*natural_key), natural_key, "left_anti")
    start = stored.agg(F.max(id_number(id_col)).alias("m")).first()["m"]
    start = 101 if start is None else start + 1
    numbered = number_rows_sorted(new, ["_first_batch", *order_by], id_col, prefix, start=start)
    return stored.select(*natural_key, id_col).unionByName(numbered.select(*natural_key, id_col))


def _landing_day(df: DataFrame) -> DataFrame:
    return df.withColumn("_batch", utc_date("loaded_at"))


def _day_groups(days: list, n_groups: int | None) -> list[tuple]:
    """Split sorted landing days into ``n_groups`` consecutive ranges [first, last].

    ``None`` gives one range per landing day.
    """
    if not days:
        return []
    if n_groups is None:
        return [(d, d) for d in days]
    size = max(1, -(-len(days) // n_groups))
    return [(days[i], days[min(i + size, len(days)) - 1]) for i in range(0, len(days), size)]


def dim_product_upsert(spark: SparkSession, data_dir: str, n_merges: int | None = 4) -> DataFrame:
    """Grow the product dimension batch by batch; return the final stored version.

    ``n_merges`` consecutive groups of landing days are merged (the same result as
    merging every day on its own); ``None`` merges one landing day at a time.
    """
    root = fresh_work_dir(spark, "dim-product")
    # One row per product and landing day, materialized once for all merges.
    silver = (
        _landing_day(SalesWeather.load(spark, data_dir).silver_rows)
        .select(*PRODUCT_KEY, "_batch")
        .distinct()
    )
    silver = materialize(silver, "product-first-landing")
    days = [r["_batch"] for r in silver.select("_batch").distinct().orderBy("_batch").collect()]
    stored = spark.createDataFrame(
        [], "product_name string, category_name string, unit string, price_unit_gbp double, product_id string"
    )
    for i, (first, last) in enumerate(_day_groups(days, n_merges)):
        batch = silver.where(F.col("_batch").between(first, last))
        merged = merge_dimension(
            stored, batch, PRODUCT_KEY, ["product_name", "category_name"], "product_id", "prod_", "_batch"
        )
        path = os.path.join(root, f"version={i}")
        write_parquet(merged, path)
        stored = spark.read.parquet(path)
    return stored


def lookup_epochs(raw: RawTables) -> list:
    """Landing days on which a gazetteer city first occurs among complete sales rows."""
    names = raw.gazetteer.select(normalize_key("city").alias("city_clean")).distinct()
    complete = sales_ops.drop_null_rows(raw.sales)
    firsts = (
        complete.select(normalize_key("city").alias("city_clean"), utc_date("loaded_at").alias("d"))
        .join(names, "city_clean", "left_semi")
        .groupBy("city_clean")
        .agg(F.min("d").alias("d"))
        .select("d")
        .distinct()
    )
    return sorted(r["d"] for r in firsts.collect())


def silver_upsert_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep silver current by replacing the capture dates each landing batch touches.

    Silver is stored by capture date, and a merge writes only the dates that it touches.
    """
    root = fresh_work_dir(spark, "silver-upsert")
    raw = RawTables.load(spark, data_dir)
    landed = _landing_day(raw.sales)
    epochs = lookup_epochs(raw)
    first_day = landed.agg(F.min("_batch").alias("m")).first()["m"]
    if first_day is None:
        return SalesWeather(raw).silver
    starts = sorted({first_day, *[d for d in epochs if d > first_day]})
    ends = [*starts[1:], None]
    top = 100
    for start, end in zip(starts, ends):
        upto = landed if end is None else landed.where(F.col("_batch") < F.lit(end))
        in_group = upto.where(F.col("_batch") >= F.lit(start))
        touched = materialize(in_group.where(F.col("capture_date").isNotNull()).select("capture_date").distinct(), "touched-dates")
        so_far = RawTables(upto.drop("_batch"), raw.weather, raw.station_lines, raw.gazetteer_raw)
        # Only sales of these dates are cleaned and numbered; the lookup follows from all that landed.
        dated = so_far.sales.join(F.broadcast(touched), "capture_date", "left_semi").select(*so_far.sales.columns)
        fresh = SalesWeather(dataclasses.replace(so_far, sales=dated), lookup=SalesWeather(so_far).lookup).silver
        columns, schema = fresh.columns, fresh.schema
        number = prefixed_id("transc_", id_number("transc_id") - F.lit(100), top + 1)
        rows = materialize(fresh.withColumn("transc_id", number), "silver")
        replace_partitions(rows, root, "capture_date", touched)
        top = rows.agg(F.max(id_number("transc_id")).alias("top")).first()["top"] or top
    return spark.read.schema(schema).parquet(root).select(*columns)
