"""The sales-and-weather model: every derived table, defined once.

``SalesWeather`` wires the operators into the raw-to-silver flow. A property is built
when it is first asked for, so a query plans only the part of the flow that it needs, and
Catalyst prunes unused columns end to end. ``cities``, ``lookup`` and
the sales behind ``prepared`` are written to the shared folder at that moment; all others stay lazy.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormcart.operators import enrich, geo, sales, weather
from stormcart.session import materialize
from stormcart.sources.tables import RawTables


class SalesWeather:
    """Derived tables of one delivery of raw inputs.

    ``strategy`` chooses the city-station lookup: ``"two_stage"`` (each station picks
    its nearest city, each city keeps its closest picker) or ``"nearest"`` (each city
    gets its truly nearest station). A ``lookup`` already built (e.g. read back from
    the silver layer) replaces the matching, and written sales from
    ``sales.count_and_place`` (``counted``) replace the cleaning.
    """

    def __init__(
        self,
        raw: RawTables,
        strategy: str = "two_stage",
        lookup: DataFrame | None = None,
        counted: DataFrame | None = None,
    ):
        self.raw = raw
        self.strategy = strategy
        self._given_lookup = lookup
        self._given_counted = counted

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str, strategy: str = "two_stage") -> SalesWeather:
        return cls(RawTables.load(spark, data_dir), strategy)

    # -- sales -------------------------------------------------------------
    @cached_property
    def clean(self) -> DataFrame:
        if self._given_counted is None:
            return sales.clean_sales(self.raw.sales)
        return sales.kept_rows(self._given_counted).select(*self.raw.sales.columns)

    @cached_property
    def prepared_rows(self) -> DataFrame:
        """Prepared sales without transaction ids (for aggregations that never use them)."""
        return sales.with_sale_attributes(self.clean)

    @cached_property
    def prepared(self) -> DataFrame:
        counted = self._given_counted
        if counted is None:
            counted = materialize(sales.count_and_place(self.raw.sales), "sales-copies")
        return sales.prepare_sales(sales.kept_rows(counted))

    # -- stations and cities ----------------------------------------------
    @cached_property
    def stations(self) -> DataFrame:
        return self.raw.stations

    @cached_property
    def uk_stations(self) -> DataFrame:
        return geo.uk_stations(self.stations)

    @cached_property
    def cities(self) -> DataFrame:
        """Gazetteer rows whose name occurs among cleaned sales cities.

        Bounded by the gazetteer, and read by every matching step, so it is
        materialized once in the shared checkpoint folder.
        """
        keys = sales.sales_city_keys(self.raw.sales)
        return materialize(geo.restrict_cities_to_sales(self.raw.gazetteer, keys), "cities")

    @cached_property
    def nearest_city_per_station(self) -> DataFrame:
        return geo.nearest_city_per_station(self.uk_stations, self.cities)

    @cached_property
    def lookup(self) -> DataFrame:
        """City-station lookup: station_id, latitude, longitude, nearest_city, city_clean.

        At most one row per gazetteer name; materialized once since the weather and
        sales joins both read it.
        """
        if self._given_lookup is not None:
            return self._given_lookup
        return materialize(self._lookup(), "lookup")

    def _lookup(self) -> DataFrame:
        if self.strategy == "two_stage":
            return geo.best_per_target(self.nearest_city_per_station)
        if self.strategy == "nearest":
            nearest = geo.match_stations_nearest(self.uk_stations, self.cities)
            place = F.min(F.struct("latitude", "longitude")).alias("place")
            st = self.uk_stations.groupBy("station_id").agg(place).select("station_id", "place.*")
            names = self.cities.groupBy("city_clean").agg(F.min("city").alias("nearest_city"))
            return nearest.join(st, "station_id").join(names, "city_clean").select(
                "station_id", "latitude", "longitude", "nearest_city", "city_clean"
            )
        raise ValueError(f"unknown strategy {self.strategy!r}")

    # -- weather -----------------------------------------------------------
    @cached_property
    def daily(self) -> DataFrame:
        """Daily weather of the looked-up stations; others' readings are dropped before the reshape."""
        return weather.daily_weather(enrich.readings_of_stations(self.raw.weather, self.lookup))

    @cached_property
    def city_weather(self) -> DataFrame:
        return enrich.attach_city(self.daily, self.lookup)

    # -- silver --------------------------------------------------------------
    @cached_property
    def silver_rows(self) -> DataFrame:
        """Weather-enriched sales without transaction ids."""
        return enrich.enrich_sales(self.prepared_rows, self.daily, self.lookup)

    @cached_property
    def silver(self) -> DataFrame:
        """Weather-enriched sales with transaction ids (numbered before the join)."""
        return enrich.enrich_sales(self.prepared, self.daily, self.lookup, whole_rows=True)
