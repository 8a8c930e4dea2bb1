"""Column-level building blocks (pure Spark expressions, no UDFs)."""

from stormcart.functions.columns import (
    EARTH_RADIUS_KM,
    as_date,
    backfill_midpoint,
    date_key,
    day_name,
    derive_quantity,
    fixed_field,
    from_tenths,
    haversine_km,
    is_weekend,
    normalize_key,
    pack_texts,
    parse_compact_date,
    pence,
    percent,
    prefixed_id,
    rain_category,
    temp_category,
    unit_vector,
    unpack_text,
    utc_date,
    utc_midnight_seconds,
)

__all__ = [
    "EARTH_RADIUS_KM",
    "as_date",
    "backfill_midpoint",
    "date_key",
    "day_name",
    "derive_quantity",
    "fixed_field",
    "from_tenths",
    "haversine_km",
    "is_weekend",
    "normalize_key",
    "pack_texts",
    "parse_compact_date",
    "pence",
    "percent",
    "prefixed_id",
    "rain_category",
    "temp_category",
    "unit_vector",
    "unpack_text",
    "utc_date",
    "utc_midnight_seconds",
]
