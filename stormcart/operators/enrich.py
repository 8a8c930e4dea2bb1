"""Weather enrichment of sales: city weather per day and the sales join.

Join planning
-------------
The city-station lookup has at most one row per gazetteer name, so it is bounded by
the (fixed) gazetteer. Readings are cut to the looked-up stations before they are
reshaped into days, so other stations' weather is never shuffled. The per-city weather table then holds at most cities x days rows; Spark broadcasts it
when its measured size allows (adaptive execution checks the real size at runtime)
and otherwise shuffles both sides on (city, day), where adaptive skew handling
splits a hot city.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormcart.functions.columns import pack_texts, unpack_text

#: Holds the texts of a sale while it is shuffled to its weather.
_TEXTS = "_sale_texts"

WEATHER_OUT = ["station_id", "avg_temp", "max_temp", "min_temp", "precipitation", "temp_category", "rain_category"]


def readings_of_stations(observations: DataFrame, lookup: DataFrame) -> DataFrame:
    """The observations of the stations present in ``lookup`` only."""
    return observations.join(lookup.select("station_id").distinct(), "station_id", "left_semi")


def attach_city(daily: DataFrame, lookup: DataFrame) -> DataFrame:
    """Daily weather of each looked-up station under its city's normalized name.

    Weather measures are renamed to the silver names; NULL-date rows are kept.
    """
    return daily.join(lookup.select("station_id", "city_clean"), "station_id", "inner").select(
        "city_clean",
        "date",
        "station_id",
        F.col("tavg").alias("avg_temp"),
        F.col("tmax").alias("max_temp"),
        F.col("tmin").alias("min_temp"),
        F.col("prcp").alias("precipitation"),
        "temp_category",
        "rain_category",
    )


def _texts_of(sales: DataFrame) -> list[str]:
    """The text columns that only travel along when sales are joined by city or station, and day."""
    return [c for c, kind in sales.dtypes if kind == "string" and c not in ("city_clean", "station_id")]


def _packed(sales: DataFrame) -> DataFrame:
    """Sales with their texts as one, which makes a shuffle of whole rows smaller; ``_unpacked`` undoes it."""
    texts = _texts_of(sales)
    return sales.select(*[c for c in sales.columns if c not in texts], pack_texts(*texts).alias(_TEXTS)) if texts else sales


def _unpacked(sales: DataFrame) -> list[F.Column]:
    """The columns of ``sales``, to be selected from a join of its packed rows."""
    texts = {c: unpack_text(_TEXTS, i).alias(c) for i, c in enumerate(_texts_of(sales))}
    return [texts.get(c, F.col(c)) for c in sales.columns]


def attach_weather(sales: DataFrame, city_weather: DataFrame, how: str = "inner", whole_rows: bool = False) -> DataFrame:
    """Join prepared sales to their city's weather on the capture day.

    Sales keep their columns; the weather columns follow. With ``how="inner"`` a sale
    without a city, station or weather row is dropped; ``"left"`` keeps it with NULLs.
    Set ``whole_rows`` when all columns are wanted: a sale's texts are then shuffled as one,
    so that none of them can be left out.
    """
    if whole_rows:
        return attach_weather(_packed(sales), city_weather, how).select(*_unpacked(sales), *WEATHER_OUT)
    w = city_weather.where(F.col("date").isNotNull()).select(
        F.col("city_clean").alias("_w_city"), F.col("date").alias("_w_date"), *WEATHER_OUT
    )
    joined = sales.join(
        w,
        (sales["city_clean"] == w["_w_city"]) & (sales["capture_date"] == w["_w_date"]),
        how,
    )
    return joined.select(*sales.columns, *WEATHER_OUT)


def enrich_sales(
    prepared: DataFrame, daily: DataFrame, lookup: DataFrame, how: str = "inner", whole_rows: bool = False
) -> DataFrame:
    """Silver sales: prepared sales with the weather of their city's lookup station (see ``attach_weather``)."""
    if how == "inner":
        # Sales of cities without a station go before the join would shuffle them.
        cities = lookup.select(F.col("city_clean").alias("_l_city"))
        prepared = prepared.join(F.broadcast(cities), prepared["city_clean"] == cities["_l_city"], "left_semi")
    return attach_weather(prepared, attach_city(daily, lookup), how, whole_rows)


def enrich_keep_unmatched(prepared: DataFrame, daily: DataFrame, lookup: DataFrame) -> DataFrame:
    """Every prepared sale, with its lookup station when the city has one and the
    station's weather when that day has a row; NULLs where nothing matched.

    Only sales with a station are joined to the weather; the others stay where they are.
    ``prepared`` is read twice for that, so it should come from a written table.
    """
    stations = lookup.select(F.col("city_clean").alias("_l_city"), F.col("station_id"))
    # At most one row per gazetteer name, so it is sent to the sales.
    known = F.broadcast(stations.where(F.col("station_id").isNotNull()))
    same_city = prepared["city_clean"] == known["_l_city"]
    with_station = prepared.join(known, same_city, "inner").drop("_l_city")
    dw = daily.where(F.col("date").isNotNull()).select(
        F.col("station_id").alias("_w_station"),
        F.col("date").alias("_w_date"),
        F.col("tavg").alias("avg_temp"),
        F.col("tmax").alias("max_temp"),
        F.col("tmin").alias("min_temp"),
        F.col("prcp").alias("precipitation"),
        "temp_category",
        "rain_category",
    )
    sent = _packed(with_station)
    joined = sent.join(dw, (sent["station_id"] == dw["_w_station"]) & (sent["capture_date"] == dw["_w_date"]), "left")
    found = joined.select(*_unpacked(with_station), *WEATHER_OUT[1:])
    no_weather = [F.lit(None).cast(found.schema[c].dataType).alias(c) for c in WEATHER_OUT]
    without_station = prepared.join(known, same_city, "left_anti").select(*prepared.columns, *no_weather)
    return found.unionByName(without_station)


def unmatched_reasons(prepared: DataFrame, gazetteer: DataFrame, daily: DataFrame, lookup: DataFrame) -> DataFrame:
    """Each prepared sale with the first step of the enrichment that loses it.

    ``no_city``: no located gazetteer row has its name; ``no_station``: no lookup row;
    ``no_weather``: the station has no weather that day; otherwise ``matched``.
    """
    from stormcart.functions.columns import normalize_key

    known = (
        gazetteer.where(F.col("lat").isNotNull() & F.col("lng").isNotNull())
        .select(normalize_key("city").alias("_g_city"))
        .distinct()
    )
    stations = lookup.select(F.col("city_clean").alias("_l_city"), F.col("station_id").alias("_l_station"))
    days = (
        daily
        .where(F.col("date").isNotNull())
        .select(F.col("station_id").alias("_w_station"), F.col("date").alias("_w_date"), F.lit(True).alias("_has_w"))
    )
    s = prepared.join(known, prepared["city_clean"] == known["_g_city"], "left")
    s = s.join(stations, s["city_clean"] == stations["_l_city"], "left")
    s = s.join(days, (s["_l_station"] == days["_w_station"]) & (s["capture_date"] == days["_w_date"]), "left")
    reason = (
        F.when(F.col("_g_city").isNull(), F.lit("no_city"))
        .when(F.col("_l_station").isNull(), F.lit("no_station"))
        .when(F.col("_has_w").isNull(), F.lit("no_weather"))
        .otherwise(F.lit("matched"))
    )
    return s.select(*prepared.columns, reason.alias("reason"))
