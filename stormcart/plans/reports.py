"""Reports over one delivery of raw inputs; each takes a session and the input folder.

Every function reads the raw tables from ``data_dir`` and returns a lazy DataFrame;
the caller decides when to run it (``collect``, ``write``...).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stormcart.functions.columns import haversine_km, normalize_key, parse_compact_date
from stormcart.operators import analytics, drift, enrich, geo, prices, products, profiling, sales, weather
from stormcart.plans.model import SalesWeather
from stormcart.sources.tables import GAZETTEER, SALES, STATION_LINES, WEATHER, RawTables


def _model(spark: SparkSession, data_dir: str, strategy: str = "two_stage") -> SalesWeather:
    return SalesWeather.load(spark, data_dir, strategy)


# -- loading -------------------------------------------------------------------


def load_station_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed-width station lines parsed into typed station records."""
    return RawTables.load(spark, data_dir).stations


def load_gazetteer(spark: SparkSession, data_dir: str) -> DataFrame:
    """City gazetteer name and coordinates, values unchanged."""
    return RawTables.load(spark, data_dir).gazetteer


def load_weather_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather observations with their eight columns named and typed by position."""
    return RawTables.load(spark, data_dir).weather


def uk_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations inside the UK box whose id carries the UK prefix."""
    return _model(spark, data_dir).uk_stations


def count_box_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations inside the UK box, and how many lack the UK prefix."""
    return geo.count_box_violations(RawTables.load(spark, data_dir).stations)


def drop_sparse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather observations without the columns that are more than 90% empty."""
    return weather.drop_sparse_columns(RawTables.load(spark, data_dir).weather)


def preview_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` sales rows in a repeatable order."""
    return profiling.preview(RawTables.load(spark, data_dir).sales, n)


# -- profiling -----------------------------------------------------------------


def _raw_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    raw = RawTables.load(spark, data_dir)
    return {SALES: raw.sales, WEATHER: raw.weather, STATION_LINES: raw.station_lines, GAZETTEER: raw.gazetteer_raw}


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count and percentage of every column of each raw table."""
    return profiling.profile_tables(_raw_tables(spark, data_dir))


def null_profile_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-row null profile of the sales table."""
    return profiling.null_profile_wide(RawTables.load(spark, data_dir).sales)


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surplus copies of whole rows in each raw table."""
    return profiling.duplicate_counts(_raw_tables(spark, data_dir))


def quality_stages(raw: RawTables, counted_sales: DataFrame | None = None) -> list[tuple[str, str, DataFrame]]:
    """Tables profiled before cleaning and after it.

    Both sales profiles come from the distinct rows with their copies counted, which a
    job that needs them elsewhere can pass in. Copies of readings are counted likewise.
    """
    counted = profiling.count_copies(raw.sales) if counted_sales is None else counted_sales
    once = sales.kept_rows(counted).withColumn(profiling.COPIES, F.lit(1).cast("long"))
    return [
        ("raw", "weather", profiling.count_copies(raw.weather)),
        ("raw", "stations", raw.stations),
        ("raw", "sales", counted),
        ("clean", "weather", profiling.count_copies(weather.drop_sparse_columns(raw.weather))),
        ("clean", "sales", once),
    ]


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null and duplicate report before and after cleaning."""
    return profiling.quality_report(quality_stages(RawTables.load(spark, data_dir)))


# -- sales ---------------------------------------------------------------------


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales without repeated or incomplete rows."""
    return _model(spark, data_dir).clean


def prepare_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned sales with quantity, weekday, weekend flag, city key and transaction id."""
    return _model(spark, data_dir).prepared


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.late_arrival_report(RawTables.load(spark, data_dir).sales)


def supermarket_price_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.supermarket_price_comparison(_model(spark, data_dir).clean)


def product_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.product_price_changes(_model(spark, data_dir).clean)


def monthly_unit_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.monthly_unit_price_index(_model(spark, data_dir).clean)


def approx_distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_distinct_products(_model(spark, data_dir).clean)


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_price_quantiles(_model(spark, data_dir).clean)


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.top_products(_model(spark, data_dir).clean, 20)


def restrict_cities_to_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gazetteer rows whose normalized name occurs among cleaned sales cities."""
    return _model(spark, data_dir).cities


def shared_city_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model(spark, data_dir).cities.agg(F.count(F.lit(1)).alias("shared_cities"))


def unknown_sales_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales city names that match no gazetteer entry."""
    m = _model(spark, data_dir)
    names = m.raw.gazetteer.select(normalize_key("city").alias("city_clean"))
    s = m.clean.select(normalize_key("city").alias("city_clean"), "city")
    unknown = s.join(names, "city_clean", "left_anti")
    return unknown.groupBy("city_clean").agg(
        F.count(F.lit(1)).alias("n_sales"), F.countDistinct("city").alias("n_spellings")
    )


# -- weather -------------------------------------------------------------------


def daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather.daily_weather(RawTables.load(spark, data_dir).weather)


def daily_weather_extended(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather.daily_weather(RawTables.load(spark, data_dir).weather, extended=True)


def weather_flag_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    w = RawTables.load(spark, data_dir).weather
    return w.groupBy("element", "q_flag").agg(
        F.count(F.lit(1)).alias("n_readings"), F.countDistinct("station_id").alias("n_stations")
    )


def weather_repeated_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    w = RawTables.load(spark, data_dir).weather
    return (
        w.groupBy("station_id", "obs_date", "element")
        .agg(
            F.count(F.lit(1)).alias("n_readings"),
            F.countDistinct("value").alias("n_values"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
        .where(F.col("n_readings") >= 2)
    )


def weather_outlier_readings(spark: SparkSession, data_dir: str, z_limit: float = 4.0) -> DataFrame:
    """Readings more than ``z_limit`` standard deviations from their station-element mean.

    The per-station statistics are a grouped aggregate joined back to the readings, so
    a station with a third of all readings is still summarised in every task first.
    """
    w = RawTables.load(spark, data_dir).weather
    stats = w.groupBy("station_id", "element").agg(
        F.avg("value").alias("_mean"), F.stddev_pop("value").alias("_sd")
    ).where(F.col("_sd") > 0)
    joined = w.join(stats, ["station_id", "element"], "inner")
    z = (F.col("value") - F.col("_mean")) / F.col("_sd")
    return joined.where(F.abs(F.col("value") - F.col("_mean")) > F.lit(z_limit) * F.col("_sd")).select(
        "station_id", "obs_date", "element", "value", "q_flag", z.alias("z")
    )


def station_completeness(spark: SparkSession, data_dir: str, days_in_year: int = 366) -> DataFrame:
    w = RawTables.load(spark, data_dir).weather
    valid = w.select("station_id", "element", parse_compact_date("obs_date").alias("d")).where(F.col("d").isNotNull())
    return valid.groupBy("station_id", "element").agg(
        F.countDistinct("d").alias("days_reported"),
        F.min("d").alias("first_date"),
        F.max("d").alias("last_date"),
    ).withColumn("coverage", F.col("days_reported") / F.lit(float(days_in_year)))


def _uk_daily(m: SalesWeather) -> DataFrame:
    """Daily weather of UK stations only; readings are cut to them before the reshape."""
    ids = m.uk_stations.select("station_id").distinct()
    obs = m.raw.weather.join(ids, "station_id", "left_semi")
    return weather.daily_weather(obs)


def monthly_station_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _uk_daily(_model(spark, data_dir)).where(F.col("date").isNotNull())
    return d.groupBy("station_id", F.trunc("date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_days"),
        F.avg("tmax").alias("mean_tmax"),
        F.avg("tmin").alias("mean_tmin"),
        F.sum("prcp").alias("total_prcp"),
        F.count_if(F.col("rain_category") == "Rainy").alias("rainy_days"),
    )


def hottest_station_days(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` hottest UK station-days by daily maximum temperature."""
    m = _model(spark, data_dir)
    d = _uk_daily(m).where(F.col("tmax").isNotNull() & F.col("date").isNotNull())
    top = d.orderBy(F.col("tmax").desc(), "station_id", "date").limit(k).select("station_id", "date", "tmax")
    names = m.uk_stations.groupBy("station_id").agg(F.min("name").alias("name"))
    w = Window.orderBy(F.col("tmax").desc(), "station_id", "date")
    return top.join(names, "station_id", "left").select(
        F.row_number().over(w).cast("int").alias("rank"), "station_id", "date", "tmax", "name"
    )


# -- geography -----------------------------------------------------------------


def station_city_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _model(spark, data_dir)
    return geo.distance_pairs(m.uk_stations, m.cities).select(
        "station_id", "latitude", "longitude", "city", "city_clean", "city_lat", "city_lng", "distance_km"
    )


def nearest_city_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model(spark, data_dir).nearest_city_per_station


def match_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model(spark, data_dir).lookup


def dim_station(spark: SparkSession, data_dir: str) -> DataFrame:
    from stormcart.operators.star import dim_station as build

    return build(_model(spark, data_dir).lookup)


def match_stations_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _model(spark, data_dir)
    return geo.match_stations_nearest(m.uk_stations, m.cities)


def match_stations_one_to_one(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _model(spark, data_dir)
    return geo.match_stations_one_to_one(m.uk_stations, m.cities)


def stations_within_radius(spark: SparkSession, data_dir: str, radius_km: float = 25.0) -> DataFrame:
    m = _model(spark, data_dir)
    return geo.stations_within_radius(m.uk_stations, m.cities, radius_km)


def gazetteer_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gazetteer names held by several places, with how far apart they lie.

    Only names held by two or more rows are paired, and only within the name, so the
    pairing is bounded by the gazetteer's repeated names, never by the data volume.
    """
    g = RawTables.load(spark, data_dir).gazetteer.select("city", "lat", "lng", normalize_key("city").alias("city_clean"))
    groups = g.groupBy("city_clean").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("lat").isNotNull() & F.col("lng").isNotNull()).alias("n_located"),
    ).where(F.col("n_rows") >= 2)
    pts = geo.located(g, "lat", "lng").join(groups.select("city_clean"), "city_clean", "left_semi")
    a = pts.select("city_clean", F.col("lat").alias("lat1"), F.col("lng").alias("lng1"))
    b = pts.select(F.col("city_clean").alias("_b_city"), F.col("lat").alias("lat2"), F.col("lng").alias("lng2"))
    pairs = a.join(
        b,
        (a["city_clean"] == b["_b_city"]) & (F.struct("lat1", "lng1") < F.struct("lat2", "lng2")),
        "inner",
    )
    far = pairs.groupBy("city_clean").agg(F.max(haversine_km("lat1", "lng1", "lat2", "lng2")).alias("max_km"))
    return groups.join(far, "city_clean", "left").select(
        "city_clean",
        F.col("n_rows").cast("long"),
        F.col("n_located").cast("long"),
        F.when(F.col("n_located") >= 2, F.coalesce(F.col("max_km"), F.lit(0.0))).alias("max_km"),
    )


def city_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model(spark, data_dir).city_weather


def city_station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each matched city's station, its distance and the sales days it has no weather for."""
    m = _model(spark, data_dir)
    lookup = m.lookup
    dist = m.nearest_city_per_station.select("station_id", "distance_km")
    daily = m.daily.where(F.col("date").isNotNull())
    weather_days = daily.groupBy("station_id").agg(F.count(F.lit(1)).alias("weather_days"))
    sale_days = sales.sales_city_days(m.raw.sales).select("city_clean", F.col("capture_date").alias("date"))
    with_station = sale_days.join(lookup.select("city_clean", "station_id"), "city_clean")
    flagged = with_station.join(daily.select("station_id", "date", F.lit(True).alias("_w")), ["station_id", "date"], "left")
    per_city = flagged.groupBy("city_clean").agg(
        F.count(F.lit(1)).alias("sales_days"), F.count_if(F.col("_w").isNull()).alias("sales_days_without_weather")
    )
    return (
        lookup.select("city_clean", "station_id")
        .join(dist, "station_id", "left")
        .join(weather_days, "station_id", "left")
        .join(per_city, "city_clean", "left")
        .select(
            "city_clean",
            "station_id",
            "distance_km",
            F.coalesce("weather_days", F.lit(0)).cast("long").alias("weather_days"),
            F.coalesce("sales_days", F.lit(0)).cast("long").alias("sales_days"),
            F.coalesce("sales_days_without_weather", F.lit(0)).cast("long").alias("sales_days_without_weather"),
        )
    )


def rainy_day_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest run of consecutive rainy days for each matched city (gaps and islands)."""
    m = _model(spark, data_dir)
    cw = m.city_weather.where(F.col("date").isNotNull())
    rainy = cw.where(F.col("rain_category") == "Rainy").select("city_clean", "date")
    w = Window.partitionBy("city_clean").orderBy("date")
    islands = rainy.select(
        "city_clean", "date", (F.unix_date("date") - F.row_number().over(w)).alias("_island")
    )
    runs = islands.groupBy("city_clean", "_island").agg(
        F.count(F.lit(1)).alias("_len"), F.min("date").alias("_start")
    )
    best = runs.groupBy("city_clean").agg(
        F.max(F.struct(F.col("_len"), F.negative(F.unix_date("_start")).alias("_neg"), F.col("_start"))).alias("_b")
    )
    return (
        m.lookup.select("city_clean")
        .distinct()
        .join(best, "city_clean", "left")
        .select(
            "city_clean",
            F.coalesce(F.col("_b._len"), F.lit(0)).cast("int").alias("longest_streak"),
            F.col("_b._start").alias("streak_start"),
        )
    )


def nearest_reporting_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each city and sales day, the weather of the nearest UK station reporting that day."""
    m = _model(spark, data_dir)
    g = geo.located(m.raw.gazetteer, "lat", "lng").select(
        normalize_key("city").alias("city_clean"), "lat", "lng"
    ).dropDuplicates()
    days = sales.sales_city_days(m.raw.sales).select("city_clean", F.col("capture_date").alias("date"))
    queries = days.join(g, "city_clean", "inner")
    st = m.uk_stations.select("station_id", F.col("latitude").alias("_st_lat"), F.col("longitude").alias("_st_lng")).dropDuplicates()
    reporting = _uk_daily(m).where(F.col("date").isNotNull()).select(
        "station_id", "date", F.col("tavg").alias("avg_temp"), F.col("prcp").alias("precipitation")
    )
    cands = reporting.join(st, "station_id")
    per_point = geo.nearest_neighbor(
        queries,
        cands,
        query_key=["city_clean", "date", "lat", "lng"],
        query_lat="lat",
        query_lng="lng",
        cand_lat="_st_lat",
        cand_lng="_st_lng",
        payload=["station_id", "avg_temp", "precipitation"],
        tiebreak=["station_id"],
        keys=["date"],
    )
    best = per_point.groupBy("city_clean", "date").agg(
        F.min(F.struct("distance_km", "station_id", "avg_temp", "precipitation")).alias("_b")
    )
    return best.select(
        "city_clean",
        "date",
        F.col("_b.station_id").alias("station_id"),
        F.col("_b.distance_km").alias("distance_km"),
        F.col("_b.avg_temp").alias("avg_temp"),
        F.col("_b.precipitation").alias("precipitation"),
    )


# -- weather-enriched sales ------------------------------------------------------


def sales_by_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, units and revenue per category on rainy and dry days."""
    return analytics.sales_by_rain(_model(spark, data_dir).silver_rows)


def sales_by_temp_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.sales_by_temp_band(_model(spark, data_dir).silver_rows)


def weekend_rain_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.weekend_rain_sales(_model(spark, data_dir).silver_rows)


def city_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.city_daily_sales(_model(spark, data_dir).silver_rows)


def rolling_7day_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.rolling_revenue(_model(spark, data_dir).silver_rows, "category_name", 7)


def rain_lag_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _model(spark, data_dir)
    return analytics.rain_lag_sales(m.silver_rows, m.city_weather)


def category_rain_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units per city-day on rainy versus dry days, per category."""
    return analytics.category_rain_uplift(_model(spark, data_dir).silver_rows)


def temperature_sales_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.temperature_sales_correlation(_model(spark, data_dir).silver_rows, ["category_name"])


def temperature_sales_correlation_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.temperature_sales_correlation(
        _model(spark, data_dir).silver_rows, ["product_name", "category_name"]
    )


def sampled_sales_by_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.sampled_sales_by_rain(_model(spark, data_dir).silver_rows)


def enrich_sales_keep_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every prepared sale, with weather where its city, station and day matched."""
    m = _model(spark, data_dir)
    return enrich.enrich_keep_unmatched(m.prepared, m.daily, m.lookup)


def unmatched_sales_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared sales lost at each enrichment step, by reason (four rows)."""
    from stormcart.functions.columns import pence

    m = _model(spark, data_dir)
    tagged = enrich.unmatched_reasons(m.prepared_rows, m.raw.gazetteer, m.daily, m.lookup)
    counts = tagged.groupBy("reason").agg(
        F.count(F.lit(1)).alias("n_sales"), F.sum(pence("price_gbp")).cast("long").alias("revenue_pence")
    )
    reasons = spark.createDataFrame([(r,) for r in ("no_city", "no_station", "no_weather", "matched")], "reason string")
    return reasons.join(counts, "reason", "left").select(
        "reason",
        F.coalesce("n_sales", F.lit(0)).cast("long").alias("n_sales"),
        F.coalesce("revenue_pence", F.lit(0)).cast("long").alias("revenue_pence"),
    )


def sales_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales rows cleaning removes, with the reason (see ``plans.jobs`` for the quarantine write)."""
    return sales.sales_rejects(RawTables.load(spark, data_dir).sales)


# -- models ----------------------------------------------------------------------


def sales_weather_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares model of daily category units on temperature, rain and weekend."""
    from stormcart.operators.models import sales_weather_regression as fit

    return fit(_model(spark, data_dir).silver_rows)


def category_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next week's daily units per category and city from recent sales and weather."""
    from stormcart.operators.models import demand_forecast

    m = _model(spark, data_dir)
    return demand_forecast(m.silver_rows, m.city_weather)


def category_weather_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many more units a category sells per degree and per millimetre of rain."""
    from stormcart.operators.models import category_weather_elasticity as fit

    return fit(_model(spark, data_dir).silver_rows)


# -- deliveries and prices -----------------------------------------------------------


def supermarket_city_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sales, units and revenue per supermarket chain and city."""
    return analytics.sales_by(_model(spark, data_dir).prepared_rows, ["supermarket_name", "city_clean", "capture_date"])


def like_for_like_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly price change per category, comparing only items sold in both months."""
    return analytics.like_for_like_inflation(_model(spark, data_dir).clean)


def redelivered_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many sales of each delivery repeat one delivered earlier."""
    return analytics.redelivered_sales(_model(spark, data_dir).clean)


def weather_station_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of days in 2024 on which a UK station did not report an element."""
    m = _model(spark, data_dir)
    return weather.reading_gaps(m.raw.weather, m.uk_stations, ("TMAX", "TMIN", "PRCP", "TAVG"), "2024-01-01", "2024-12-31")


def city_station_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each city's looked-up station changes from delivery to delivery."""
    m = _model(spark, data_dir)
    return drift.station_drift(m.raw.sales, m.uk_stations, m.raw.gazetteer)


def supermarket_price_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which supermarket is cheapest for the same goods, month by month."""
    return prices.price_levels(_model(spark, data_dir).clean)


def product_equivalents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like goods under different names, such as own brands, with their unit prices."""
    return products.similar_products(_model(spark, data_dir).clean)


def weather_quality_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """City-days whose weather rests on readings that failed their quality check."""
    m = _model(spark, data_dir)
    return weather.failed_reading_impact(m.silver_rows, enrich.readings_of_stations(m.raw.weather, m.lookup))


def weather_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether knowing the weather improves the forecast of a week's units."""
    from stormcart.operators.models import forecast_backtest

    return forecast_backtest(_model(spark, data_dir).silver_rows)
