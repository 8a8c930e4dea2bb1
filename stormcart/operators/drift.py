"""How the city-station lookup changes from one delivery of sales to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stormcart.functions.columns import normalize_key, utc_date
from stormcart.operators.geo import located, nearest_neighbor
from stormcart.operators.sales import drop_null_rows
from stormcart.session import materialize


def station_drift(sales: DataFrame, stations: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Every change of a city's station, with the delivery date that brought it.

    After a delivery, each station picks the nearest city with sales so far, and each city
    keeps the closest station that picked it. The lookup changes only on dates on which a
    gazetteer city has its first sale, so all those dates are searched at once, each with the
    cities known by then. Work is bounded by the gazetteer times these dates.

    Returns city_clean, delivery_date, prev_station_id, station_id, prev_distance_km and
    distance_km; the first or second pair is null where the city had or has no station.
    """
    sold = drop_null_rows(sales).groupBy(normalize_key("city").alias("city_clean")).agg(F.min(utc_date("loaded_at")).alias("since"))
    places = located(gazetteer, "lat", "lng").select(normalize_key("city").alias("city_clean"), "lat", "lng").distinct()
    places = materialize(places.join(sold, "city_clean"), "places")
    dates = materialize(places.select(F.col("since").alias("delivery_date")).distinct(), "lookup-dates")
    each_station = located(stations, "latitude", "longitude").select("station_id", "latitude", "longitude").distinct()
    picked = nearest_neighbor(
        each_station.join(F.broadcast(dates), F.lit(True)),
        places.join(F.broadcast(dates), F.col("since") <= F.col("delivery_date")).drop("since"),
        query_key=["delivery_date", "station_id", "latitude", "longitude"],
        query_lat="latitude", query_lng="longitude", cand_lat="lat", cand_lng="lng",
        payload=["city_clean"], tiebreak=["city_clean"], keys=["delivery_date"],
    )
    picks = picked.groupBy("delivery_date", "station_id").agg(F.min(F.struct("distance_km", "city_clean")).alias("pick"))
    lookup = picks.groupBy("delivery_date", "pick.city_clean").agg(
        F.min(F.struct("pick.distance_km", "station_id")).alias("best")
    )
    cities = places.groupBy("city_clean").agg(F.min("since").alias("since"))
    every = cities.join(F.broadcast(dates), F.col("since") <= F.col("delivery_date")).drop("since")
    past = Window.partitionBy("city_clean").orderBy("delivery_date")
    return (
        every.join(lookup, ["city_clean", "delivery_date"], "left")
        .withColumn("before", F.lag("best").over(past))
        .where(~F.col("before.station_id").eqNullSafe(F.col("best.station_id")))
        .select(
            "city_clean", "delivery_date", F.col("before.station_id").alias("prev_station_id"), "best.station_id",
            F.col("before.distance_km").alias("prev_distance_km"), "best.distance_km",
        )
    )
