"""Streaming: file ingestion and tables maintained incrementally as files land."""

from stormcart.streaming.incremental import (
    city_daily_sales_stream,
    daily_weather_stream,
    enriched_sales,
    merged_city_daily_sales,
    merged_daily_weather,
    sales_enrichment_stream,
)
from stormcart.streaming.ingest import ingest_files, ingest_sales, ingest_weather, landed_files

__all__ = [
    "city_daily_sales_stream",
    "daily_weather_stream",
    "enriched_sales",
    "ingest_files",
    "ingest_sales",
    "ingest_weather",
    "landed_files",
    "merged_city_daily_sales",
    "merged_daily_weather",
    "sales_enrichment_stream",
]
