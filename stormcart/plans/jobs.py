"""The daily jobs: raw to silver, silver to gold, and the refresh that runs both.

Layout of one layer folder::

    <layers>/silver/sales            weather-enriched sales (Parquet)
    <layers>/silver/lookup           city-station lookup (Parquet)
    <layers>/silver/quality_report   null and duplicate profile before and after cleaning
    <layers>/silver/quarantine       sales rows removed by cleaning, with the reason
    <layers>/gold/<TABLE>            the five star tables (when published as Parquet)

Every table is replaced whole on each run, so a rerun on unchanged input leaves the
same tables (ids within one capture day or product name are fixed by the data, so
they are equal too). The lookup is written first and the sales are enriched from the
written copy: the matching runs once, and the long lineage is cut at a durable table.
"""

from __future__ import annotations

import dataclasses
import os
import time
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from stormcart.operators import analytics, profiling, sales, star, weather
from stormcart.plans.model import SalesWeather
from stormcart.plans.reports import quality_stages
from stormcart.session import fresh_work_dir, materialize
from stormcart.sources.sinks import path_exists, publish_tables, read_published, write_parquet
from stormcart.sources.tables import RAW_TABLE_NAMES, DeliveredFiles, RawTables, table_path


@dataclasses.dataclass(frozen=True)
class Layers:
    """Where one deployment keeps its silver and gold tables."""

    root: str

    @property
    def silver_sales(self) -> str:
        return os.path.join(self.root, "silver", "sales")

    @property
    def silver_lookup(self) -> str:
        return os.path.join(self.root, "silver", "lookup")

    @property
    def quality(self) -> str:
        return os.path.join(self.root, "silver", "quality_report")

    @property
    def quarantine(self) -> str:
        return os.path.join(self.root, "silver", "quarantine")

    @property
    def gold(self) -> str:
        return os.path.join(self.root, "gold")


def missing_inputs(spark: SparkSession, data_dir: str, names=RAW_TABLE_NAMES) -> list[str]:
    """Input tables that do not exist (checked on the cluster's file system)."""
    return [name for name in names if not path_exists(spark, table_path(data_dir, name))]


def run_raw_to_silver(spark: SparkSession, data_dir: str, layers: Layers, strategy: str = "two_stage") -> None:
    """Build silver from the Parquet tables of one folder."""
    build_silver(spark, RawTables.load(spark, data_dir), layers, strategy)


def build_silver(spark: SparkSession, raw: RawTables, layers: Layers, strategy: str = "two_stage") -> None:
    """Clean, profile, match and enrich; write silver sales, lookup, profile and quarantine."""
    # The one shuffle of whole sales rows; profile, rejects and clean sales all come from it.
    placed = materialize(sales.count_and_place(raw.sales), "sales-copies")
    counted = placed.select(*raw.sales.columns, profiling.COPIES)
    # Profile nulls and duplicates before cleaning (and after, for comparison).
    write_parquet(profiling.quality_report(quality_stages(raw, counted)), layers.quality)
    # Drop weather columns that are mostly empty, as measured on this delivery.
    raw = dataclasses.replace(raw, weather=weather.drop_sparse_columns(raw.weather))
    write_parquet(sales.rejected_rows(counted), layers.quarantine)
    model = SalesWeather(raw, strategy)
    write_parquet(model.lookup, layers.silver_lookup)
    written_lookup = spark.read.parquet(layers.silver_lookup)
    model_from_lookup = SalesWeather(raw, strategy, lookup=written_lookup, counted=placed)
    write_parquet(model_from_lookup.silver, layers.silver_sales)


def run_silver_to_gold(
    spark: SparkSession,
    layers: Layers,
    format: str = "parquet",
    options: Mapping[str, str] | None = None,
    location: str | None = None,
) -> dict[str, DataFrame]:
    """Build the star tables from silver and publish them, dimensions first."""
    silver = spark.read.parquet(layers.silver_sales)
    lookup = spark.read.parquet(layers.silver_lookup)
    gold = star.build_gold(silver, lookup)
    publish_tables(gold, format=format, options=options, location=location or layers.gold)
    return gold


def with_retries(stage: Callable[[], object], retries: int = 2, wait_seconds: float = 0.0):
    """Run ``stage``; on failure run it again, up to ``retries`` more times.

    Stages replace their outputs whole, so a retry starts from the stage's inputs and
    ends with the same tables as an uninterrupted run.
    """
    for attempt in range(retries + 1):
        try:
            return stage()
        except Exception:
            if attempt == retries:
                raise
            time.sleep(wait_seconds)


def run_daily_refresh(spark: SparkSession, data_dir: str, layers: Layers, retries: int = 2) -> DataFrame:
    """Check the four inputs, then raw to silver and silver to gold, each with retries.

    Nothing is written when an input is missing, so earlier tables stay untouched.
    Returns the published fact table.
    """
    missing = missing_inputs(spark, data_dir)
    if missing:
        raise FileNotFoundError(f"missing inputs in {data_dir}: {', '.join(missing)}")
    with_retries(lambda: run_raw_to_silver(spark, data_dir, layers), retries)
    with_retries(lambda: run_silver_to_gold(spark, layers), retries)
    return read_published(spark, layers.gold, "FACT_SALES")


# -- (session, input folder) entry points -------------------------------------------


def raw_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the raw-to-silver job into a new layer folder; return the silver sales."""
    layers = Layers(fresh_work_dir(spark, "layers"))
    run_raw_to_silver(spark, data_dir, layers)
    return spark.read.parquet(layers.silver_sales)


def raw_to_silver_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver sales matched to every city's truly nearest station."""
    layers = Layers(fresh_work_dir(spark, "layers"))
    run_raw_to_silver(spark, data_dir, layers, strategy="nearest")
    return spark.read.parquet(layers.silver_sales)


def silver_from_files(spark: SparkSession, files: DeliveredFiles, layers: Layers) -> DataFrame:
    """Build silver from the files as delivered; return the silver sales.

    Nothing is written when a source is missing, so earlier tables stay untouched.
    """
    build_silver(spark, RawTables.from_files(spark, files), layers)
    return spark.read.parquet(layers.silver_sales)


def silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw to silver, then silver to gold; return the published fact table."""
    layers = Layers(fresh_work_dir(spark, "layers"))
    run_raw_to_silver(spark, data_dir, layers)
    run_silver_to_gold(spark, layers)
    return read_published(spark, layers.gold, "FACT_SALES")


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily entry point over one input folder; returns the fact table."""
    return run_daily_refresh(spark, data_dir, Layers(fresh_work_dir(spark, "layers")))


def publish_star_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the five star tables and report what each holds, in publication order."""
    from pyspark.sql import functions as F

    layers = Layers(fresh_work_dir(spark, "layers"))
    run_raw_to_silver(spark, data_dir, layers)
    written = run_silver_to_gold(spark, layers)
    out = None
    for i, name in enumerate(n for n in ("DIM_DATE", "DIM_PRODUCT", "DIM_SUPERMARKET", "DIM_STATION", "FACT_SALES") if n in written):
        df = read_published(spark, layers.gold, name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(i + 1).alias("publish_order"), F.lit(name).alias("table_name"), "row_count"
        )
        out = df if out is None else out.unionByName(df)
    return out


def weather_sales_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star tables, then the dashboard extract from the tables as published."""
    layers = Layers(fresh_work_dir(spark, "layers"))
    run_raw_to_silver(spark, data_dir, layers)
    run_silver_to_gold(spark, layers)
    return analytics.sales_dashboard(*(read_published(spark, layers.gold, x) for x in ("FACT_SALES", "DIM_DATE", "DIM_PRODUCT", "DIM_SUPERMARKET")))


def sales_rejects_to_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rows cleaning removes to a quarantine table beside silver; return it."""
    layers = Layers(fresh_work_dir(spark, "layers"))
    write_parquet(sales.sales_rejects(RawTables.load(spark, data_dir).sales), layers.quarantine)
    return spark.read.parquet(layers.quarantine)


def _silver_frames(spark: SparkSession, data_dir: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    model = SalesWeather.load(spark, data_dir)
    silver = materialize(model.silver, "silver")  # dimensions and fact all read it
    return silver, star.build_gold(silver, model.lookup)


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.dim_date(SalesWeather.load(spark, data_dir).silver_rows)


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.dim_product(SalesWeather.load(spark, data_dir).silver_rows)


def dim_supermarket(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.dim_supermarket(SalesWeather.load(spark, data_dir).silver_rows)


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return _silver_frames(spark, data_dir)[1]["FACT_SALES"]


def fact_sales_reference_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact joined to products on name and category only (one row per variant)."""
    model = SalesWeather.load(spark, data_dir)
    silver = materialize(model.silver, "silver")  # dimensions and fact all read it
    gold = star.build_gold(silver, model.lookup, product_keys=("product_name", "category_name"))
    return gold["FACT_SALES"]


def gold_integrity_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, key uniqueness and key resolution between silver and the built gold tables."""
    layers = Layers(fresh_work_dir(spark, "layers"))
    run_raw_to_silver(spark, data_dir, layers)
    run_silver_to_gold(spark, layers)
    silver = spark.read.parquet(layers.silver_sales)
    gold = {n: read_published(spark, layers.gold, n) for n in ("DIM_DATE", "DIM_PRODUCT", "DIM_SUPERMARKET", "DIM_STATION", "FACT_SALES")}
    return star.integrity_checks(silver, gold)
