"""Reference SQL (DuckDB dialect) stating what several reports return.

Each constant is a complete query over the raw tables registered as views named
``retail_sales``, ``weather_obs``, ``station_lines`` and ``gazetteer_cities``. The test
suite runs them in DuckDB and compares the rows with the Spark reports. They follow
the same rules as the Spark code: Spark's one-decimal rounding of a double is matched
by rounding the double's shortest decimal text, and division by zero yields NULL.
"""

from __future__ import annotations

SALES_COLS = "supermarket_name, product_name, category_name, unit, price_gbp, price_unit_gbp, capture_date, city, loaded_at"

# Shared building blocks, in dependency order. A NaN is any value that is neither
# finite nor infinite (this also catches NaN bit patterns isnan() does not report).
_CLEAN = f"""
clean_sales AS (
  SELECT DISTINCT {SALES_COLS}
  FROM retail_sales
  WHERE supermarket_name IS NOT NULL AND product_name IS NOT NULL AND category_name IS NOT NULL
    AND unit IS NOT NULL AND price_gbp IS NOT NULL AND (isfinite(price_gbp) OR isinf(price_gbp))
    AND price_unit_gbp IS NOT NULL AND (isfinite(price_unit_gbp) OR isinf(price_unit_gbp))
    AND capture_date IS NOT NULL AND city IS NOT NULL AND loaded_at IS NOT NULL
)"""

_PREPARED = """
prepared AS (
  SELECT *,
         CAST(ceil(price_gbp / nullif(price_unit_gbp, 0)) AS BIGINT) AS quantity,
         strftime(capture_date, '%a') AS day_name,
         CASE WHEN strftime(capture_date, '%a') IN ('Sat', 'Sun') THEN 1 ELSE 0 END AS is_weekend,
         lower(trim(city)) AS city_clean
  FROM clean_sales
)"""

_STATIONS = """
stations AS (
  SELECT trim(substring(line, 1, 11)) AS station_id,
         TRY_CAST(trim(substring(line, 13, 8)) AS FLOAT) AS latitude,
         TRY_CAST(trim(substring(line, 22, 9)) AS FLOAT) AS longitude,
         TRY_CAST(trim(substring(line, 32, 6)) AS FLOAT) AS elevation,
         trim(substring(line, 39, 2)) AS state,
         trim(substring(line, 42, 30)) AS name
  FROM station_lines
),
uk AS (
  SELECT * FROM stations
  WHERE CAST(latitude AS DOUBLE) BETWEEN 49.8e0 AND 61.1e0
    AND CAST(longitude AS DOUBLE) BETWEEN -8.7e0 AND 2.0e0
    AND starts_with(station_id, 'UK')
)"""

_CITIES = """
cities AS (
  SELECT city, lat, lng, lower(trim(city)) AS city_clean
  FROM gazetteer_cities
  WHERE lower(trim(city)) IN (SELECT lower(trim(city)) FROM clean_sales)
)"""


def _haversine(lat1: str, lng1: str, lat2: str, lng2: str) -> str:
    a = (
        f"(pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + "
        f"cos(radians({lat1})) * cos(radians({lat2})) * pow(sin((radians({lng2}) - radians({lng1})) / 2), 2))"
    )
    return f"(2 * 6371.0 * asin(sqrt(CASE WHEN {a} > 1 THEN 1 ELSE {a} END)))"


_MATCH = f"""
pairs AS (
  SELECT u.station_id, u.latitude, u.longitude, c.city, c.city_clean, c.lat AS city_lat, c.lng AS city_lng,
         {_haversine("CAST(u.latitude AS DOUBLE)", "CAST(u.longitude AS DOUBLE)", "c.lat", "c.lng")} AS distance_km
  FROM uk u CROSS JOIN cities c
  WHERE c.lat IS NOT NULL AND c.lng IS NOT NULL
),
ncps AS (
  SELECT station_id, latitude, longitude, city AS nearest_city, distance_km
  FROM (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY distance_km, city, city_lat, city_lng) AS rn
        FROM pairs) t
  WHERE rn = 1
),
lookup AS (
  SELECT station_id, latitude, longitude, nearest_city, city_clean
  FROM (SELECT *, lower(trim(nearest_city)) AS city_clean,
               row_number() OVER (PARTITION BY lower(trim(nearest_city)) ORDER BY distance_km, station_id) AS rn
        FROM ncps) t
  WHERE rn = 1
)"""

# Spark rounds a double to one decimal from its shortest decimal text (half up).
_ROUND1_MID = "CAST(round(CAST(CAST((tmax + tmin) / 2 AS VARCHAR) AS DECIMAL(38, 18)), 1) AS DOUBLE)"

_DAILY = f"""
wide AS (
  SELECT station_id, CAST(TRY_STRPTIME(CAST(obs_date AS VARCHAR), '%Y%m%d') AS DATE) AS date,
         avg(CASE WHEN element = 'TMAX' THEN value END) / 1e1 AS tmax,
         avg(CASE WHEN element = 'TMIN' THEN value END) / 1e1 AS tmin,
         avg(CASE WHEN element = 'PRCP' THEN value END) / 1e1 AS prcp0,
         avg(CASE WHEN element = 'TAVG' THEN value END) / 1e1 AS tavg0,
         avg(CASE WHEN element = 'SNWD' THEN value END) AS snwd,
         avg(CASE WHEN element = 'SNOW' THEN value END) AS snow,
         avg(CASE WHEN element = 'AWND' THEN value END) / 1e1 AS awnd
  FROM weather_obs
  GROUP BY 1, 2
),
daily_x AS (
  SELECT station_id, date, tmax, tmin, coalesce(prcp0, 0.0) AS prcp,
         coalesce(tavg0, {_ROUND1_MID}) AS tavg, snwd, snow, awnd
  FROM wide
),
daily_ext AS (
  SELECT station_id, date, tmax, tmin, prcp, tavg,
         CASE WHEN tavg >= 20 THEN 'Hot' WHEN tavg <= 10 THEN 'Cold' ELSE 'Mild' END AS temp_category,
         CASE WHEN prcp > 0 THEN 'Rainy' ELSE 'Dry' END AS rain_category,
         snwd, snow, awnd
  FROM daily_x
),
daily AS (
  SELECT station_id, date, tmax, tmin, prcp, tavg, temp_category, rain_category FROM daily_ext
)"""

_CITY_WEATHER = """
city_weather AS (
  SELECT l.city_clean, d.date, d.station_id, d.tavg AS avg_temp, d.tmax AS max_temp, d.tmin AS min_temp,
         d.prcp AS precipitation, d.temp_category, d.rain_category
  FROM daily d JOIN lookup l ON d.station_id = l.station_id
)"""

_SILVER = """
silver AS (
  SELECT p.*, w.station_id, w.avg_temp, w.max_temp, w.min_temp, w.precipitation, w.temp_category, w.rain_category
  FROM prepared p JOIN city_weather w ON p.city_clean = w.city_clean AND p.capture_date = w.date
)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts) + "\n"


_SILVER_CHAIN = _with(_CLEAN, _PREPARED, _STATIONS, _CITIES, _MATCH, _DAILY, _CITY_WEATHER, _SILVER)

CLEAN_SALES_SQL = _with(_CLEAN) + "SELECT * FROM clean_sales"

LOAD_STATION_METADATA_SQL = _with(_STATIONS) + "SELECT * FROM stations"

UK_STATIONS_SQL = _with(_STATIONS) + "SELECT * FROM uk"

COUNT_BOX_VIOLATIONS_SQL = _with(_STATIONS) + """
SELECT count(*) AS in_box, count(*) FILTER (WHERE NOT starts_with(station_id, 'UK')) AS non_uk_in_box
FROM stations
WHERE CAST(latitude AS DOUBLE) BETWEEN 49.8e0 AND 61.1e0 AND CAST(longitude AS DOUBLE) BETWEEN -8.7e0 AND 2.0e0
"""

LOAD_GAZETTEER_SQL = "SELECT city, lat, lng FROM gazetteer_cities"

LOAD_WEATHER_CSV_SQL = "SELECT station_id, obs_date, element, value, m_flag, q_flag, s_flag, obs_time FROM weather_obs"

PREVIEW_ROWS_SQL = f"""
SELECT {SALES_COLS} FROM retail_sales
ORDER BY supermarket_name NULLS FIRST, product_name NULLS FIRST, category_name NULLS FIRST, unit NULLS FIRST,
         price_gbp NULLS FIRST, price_unit_gbp NULLS FIRST, capture_date NULLS FIRST, city NULLS FIRST,
         loaded_at NULLS FIRST
LIMIT 5
"""

RESTRICT_CITIES_TO_SALES_SQL = _with(_CLEAN, _CITIES) + "SELECT * FROM cities"

SHARED_CITY_COUNT_SQL = _with(_CLEAN, _CITIES) + "SELECT count(*) AS shared_cities FROM cities"

UNKNOWN_SALES_CITIES_SQL = _with(_CLEAN) + """
SELECT lower(trim(city)) AS city_clean, count(*) AS n_sales, count(DISTINCT city) AS n_spellings
FROM clean_sales
WHERE lower(trim(city)) NOT IN (SELECT lower(trim(city)) FROM gazetteer_cities)
GROUP BY 1
"""

LATE_ARRIVAL_REPORT_SQL = """
SELECT capture_date, count(*) AS n_rows,
       count(*) FILTER (WHERE date_diff('day', capture_date, CAST(timezone('UTC', loaded_at) AS DATE)) > 1) AS n_late,
       CAST(max(date_diff('day', capture_date, CAST(timezone('UTC', loaded_at) AS DATE))) AS INTEGER) AS max_delay_days
FROM retail_sales
WHERE capture_date IS NOT NULL
GROUP BY 1
"""

APPROX_TOP_PRODUCTS_SQL = _with(_CLEAN) + """
SELECT CAST(row_number() OVER (ORDER BY approx_count DESC, product_name) AS INTEGER) AS rank, product_name, approx_count
FROM (SELECT product_name, count(*) AS approx_count FROM clean_sales GROUP BY 1
      ORDER BY approx_count DESC, product_name LIMIT 20) t
"""

MONTHLY_UNIT_PRICE_INDEX_SQL = _with(_CLEAN) + """
SELECT category_name, unit, CAST(date_trunc('month', capture_date) AS DATE) AS month,
       count(*) AS n_captures, avg(price_unit_gbp) AS avg_unit_price
FROM clean_sales WHERE price_unit_gbp > 0
GROUP BY 1, 2, 3
"""

SUPERMARKET_PRICE_COMPARISON_SQL = _with(_CLEAN) + """
SELECT product_name, supermarket_name, n_captures, min_price, avg_price,
       CAST(dense_rank() OVER (PARTITION BY product_name ORDER BY exact_avg) AS INTEGER) AS price_rank
FROM (
  SELECT product_name, supermarket_name, count(*) AS n_captures, min(price_gbp) AS min_price, avg(price_gbp) AS avg_price,
         round(sum(CAST(price_gbp AS DECIMAL(38, 10))) / count(*), 9) AS exact_avg,
         count(*) OVER (PARTITION BY product_name) AS chains
  FROM clean_sales GROUP BY 1, 2
) t
WHERE chains >= 2
"""

PRODUCT_PRICE_CHANGES_SQL = _with(_CLEAN) + """
SELECT product_name, supermarket_name, capture_date, prev_date, prev_price, price,
       (price - prev_price) * 1e2 / nullif(prev_price, 0) AS change_pct
FROM (
  SELECT *, lag(capture_date) OVER w AS prev_date, lag(price) OVER w AS prev_price
  FROM (SELECT product_name, supermarket_name, capture_date, min(price_gbp) AS price FROM clean_sales GROUP BY 1, 2, 3) d
  WINDOW w AS (PARTITION BY product_name, supermarket_name ORDER BY capture_date)
) t
WHERE prev_date IS NOT NULL AND price <> prev_price
"""

SALES_REJECTS_SQL = f"""
SELECT {SALES_COLS}, reason FROM (
  SELECT *,
         CASE WHEN row_number() OVER (PARTITION BY {SALES_COLS}) > 1 THEN 'duplicate'
              WHEN supermarket_name IS NULL OR product_name IS NULL OR category_name IS NULL OR unit IS NULL
                OR price_gbp IS NULL OR NOT (isfinite(price_gbp) OR isinf(price_gbp))
                OR price_unit_gbp IS NULL OR NOT (isfinite(price_unit_gbp) OR isinf(price_unit_gbp))
                OR capture_date IS NULL OR city IS NULL OR loaded_at IS NULL THEN 'incomplete'
         END AS reason
  FROM retail_sales
) t
WHERE reason IS NOT NULL
"""

DAILY_WEATHER_SQL = _with(_DAILY) + "SELECT * FROM daily"

DAILY_WEATHER_EXTENDED_SQL = _with(_DAILY) + "SELECT * FROM daily_ext"

WEATHER_FLAG_SUMMARY_SQL = """
SELECT element, q_flag, count(*) AS n_readings, count(DISTINCT station_id) AS n_stations
FROM weather_obs GROUP BY 1, 2
"""

WEATHER_REPEATED_READINGS_SQL = """
SELECT station_id, obs_date, element, count(*) AS n_readings, count(DISTINCT value) AS n_values,
       min(value) AS min_value, max(value) AS max_value
FROM weather_obs GROUP BY 1, 2, 3 HAVING count(*) >= 2
"""

WEATHER_OUTLIER_READINGS_SQL = """
WITH s AS (
  SELECT station_id, element, avg(value) AS m, stddev_pop(value) AS sd FROM weather_obs GROUP BY 1, 2
)
SELECT w.station_id, w.obs_date, w.element, w.value, w.q_flag, (w.value - s.m) / s.sd AS z
FROM weather_obs w JOIN s ON w.station_id = s.station_id AND w.element = s.element
WHERE s.sd > 0 AND abs(w.value - s.m) > 4 * s.sd
"""

STATION_COMPLETENESS_SQL = """
WITH v AS (
  SELECT station_id, element, CAST(TRY_STRPTIME(CAST(obs_date AS VARCHAR), '%Y%m%d') AS DATE) AS d FROM weather_obs
)
SELECT station_id, element, count(DISTINCT d) AS days_reported, min(d) AS first_date, max(d) AS last_date,
       count(DISTINCT d) / 366e0 AS coverage
FROM v WHERE d IS NOT NULL GROUP BY 1, 2
"""

MONTHLY_STATION_CLIMATE_SQL = _with(_STATIONS, _DAILY) + """
SELECT station_id, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS n_days,
       avg(tmax) AS mean_tmax, avg(tmin) AS mean_tmin, sum(prcp) AS total_prcp,
       count(*) FILTER (WHERE rain_category = 'Rainy') AS rainy_days
FROM daily
WHERE date IS NOT NULL AND station_id IN (SELECT station_id FROM uk)
GROUP BY 1, 2
"""

HOTTEST_STATION_DAYS_SQL = _with(_STATIONS, _DAILY) + """
SELECT CAST(row_number() OVER (ORDER BY tmax DESC, station_id, date) AS INTEGER) AS rank, station_id, date, tmax,
       (SELECT min(name) FROM uk WHERE uk.station_id = t.station_id) AS name
FROM (
  SELECT station_id, date, tmax FROM daily
  WHERE tmax IS NOT NULL AND date IS NOT NULL AND station_id IN (SELECT station_id FROM uk)
  ORDER BY tmax DESC, station_id, date LIMIT 10
) t
"""

STATION_CITY_DISTANCES_SQL = _with(_CLEAN, _STATIONS, _CITIES, _MATCH) + "SELECT * FROM pairs"

NEAREST_CITY_PER_STATION_SQL = _with(_CLEAN, _STATIONS, _CITIES, _MATCH) + "SELECT * FROM ncps"

MATCH_STATIONS_SQL = _with(_CLEAN, _STATIONS, _CITIES, _MATCH) + "SELECT * FROM lookup"

DIM_STATION_SQL = MATCH_STATIONS_SQL

MATCH_STATIONS_NEAREST_SQL = _with(_CLEAN, _STATIONS, _CITIES, _MATCH) + """
SELECT city_clean, station_id, distance_km
FROM (SELECT city_clean, station_id, distance_km,
             row_number() OVER (PARTITION BY city_clean ORDER BY distance_km, station_id) AS rn
      FROM pairs) t
WHERE rn = 1
"""

STATIONS_WITHIN_RADIUS_SQL = _with(_CLEAN, _STATIONS, _CITIES, _MATCH) + """
SELECT c.city_clean, count(DISTINCT p.station_id) AS n_stations
FROM (SELECT DISTINCT city_clean FROM cities WHERE lat IS NOT NULL AND lng IS NOT NULL) c
LEFT JOIN pairs p ON p.city_clean = c.city_clean AND p.distance_km <= 25
GROUP BY 1
"""

CITY_DAILY_WEATHER_SQL = _with(_CLEAN, _STATIONS, _CITIES, _MATCH, _DAILY, _CITY_WEATHER) + "SELECT * FROM city_weather"

_SALES_AGG = """count(*) AS n_sales, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(round(price_gbp * 100)) AS BIGINT) AS revenue_pence"""

SALES_BY_RAIN_SQL = _SILVER_CHAIN + f"SELECT category_name, rain_category, {_SALES_AGG} FROM silver GROUP BY 1, 2"

SALES_BY_TEMP_BAND_SQL = _SILVER_CHAIN + f"SELECT category_name, temp_category, {_SALES_AGG} FROM silver GROUP BY 1, 2"

WEEKEND_RAIN_SALES_SQL = _SILVER_CHAIN + """
SELECT is_weekend, rain_category, count(*) AS n_sales, CAST(sum(round(price_gbp * 100)) AS BIGINT) AS revenue_pence,
       count(DISTINCT (city_clean, capture_date)) AS n_city_days,
       CAST(sum(round(price_gbp * 100)) AS DOUBLE) / count(DISTINCT (city_clean, capture_date)) AS revenue_per_city_day
FROM silver GROUP BY 1, 2
"""

CITY_DAILY_SALES_SQL = _SILVER_CHAIN + f"""
SELECT city_clean, capture_date, {_SALES_AGG}, max(avg_temp) AS avg_temp, max(precipitation) AS precipitation,
       max(rain_category) AS rain_category
FROM silver GROUP BY 1, 2
"""

ROLLING_7DAY_CATEGORY_REVENUE_SQL = _SILVER_CHAIN + """
SELECT category_name, capture_date, revenue_pence,
       CAST(sum(revenue_pence) OVER (PARTITION BY category_name ORDER BY capture_date
                                     RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS BIGINT) AS revenue_7d_pence
FROM (SELECT category_name, capture_date, CAST(sum(round(price_gbp * 100)) AS BIGINT) AS revenue_pence
      FROM silver GROUP BY 1, 2) d
"""

RAIN_LAG_SALES_SQL = _SILVER_CHAIN + """
SELECT s.category_name, w.rain_category AS prev_rain_category, count(*) AS n_sales,
       CAST(sum(round(s.price_gbp * 100)) AS BIGINT) AS revenue_pence
FROM silver s JOIN city_weather w ON s.city_clean = w.city_clean AND s.capture_date = w.date + INTERVAL 1 DAY
GROUP BY 1, 2
"""

def _correlation_sql(by: list[str]) -> str:
    keys = ", ".join(by)
    return _SILVER_CHAIN + f"""
SELECT {keys}, count(*) AS n_points,
       CASE WHEN count(*) >= 2 THEN covar_pop(x, y) / nullif(stddev_pop(x) * stddev_pop(y), 0) END AS correlation
FROM (SELECT {keys}, city_clean, capture_date, max(avg_temp) AS x, sum(price_gbp) AS y
      FROM silver GROUP BY {keys}, city_clean, capture_date) p
WHERE x IS NOT NULL
GROUP BY {keys}
"""


TEMPERATURE_SALES_CORRELATION_SQL = _correlation_sql(["category_name"])

TEMPERATURE_SALES_CORRELATION_BY_PRODUCT_SQL = _correlation_sql(["product_name", "category_name"])

CATEGORY_RAIN_UPLIFT_SQL = _SILVER_CHAIN + """
SELECT category_name,
       count(*) FILTER (WHERE rain_category = 'Rainy') AS rainy_city_days,
       count(*) FILTER (WHERE rain_category <> 'Rainy') AS dry_city_days,
       avg(units) FILTER (WHERE rain_category = 'Rainy') AS units_per_rainy_day,
       avg(units) FILTER (WHERE rain_category <> 'Rainy') AS units_per_dry_day,
       (avg(units) FILTER (WHERE rain_category = 'Rainy') - avg(units) FILTER (WHERE rain_category <> 'Rainy'))
         / nullif(avg(units) FILTER (WHERE rain_category <> 'Rainy'), 0) * 1e2 AS rain_uplift_pct
FROM (SELECT category_name, city_clean, capture_date, rain_category, coalesce(sum(quantity), 0) AS units
      FROM silver GROUP BY 1, 2, 3, 4) d
GROUP BY 1
"""

DIM_DATE_SQL = _SILVER_CHAIN + """
SELECT capture_date AS full_date, CAST(strftime(capture_date, '%Y%m%d') AS INTEGER) AS date_id,
       CAST(year(capture_date) AS INTEGER) AS year, CAST(month(capture_date) AS INTEGER) AS month,
       CAST(day(capture_date) AS INTEGER) AS day, strftime(capture_date, '%a') AS day_name,
       CASE WHEN strftime(capture_date, '%a') IN ('Sat', 'Sun') THEN 1 ELSE 0 END AS is_weekend
FROM (SELECT DISTINCT capture_date FROM silver) d
"""

DIM_SUPERMARKET_SQL = _SILVER_CHAIN + """
SELECT supermarket_name, 'market_' || CAST(100 + row_number() OVER (ORDER BY supermarket_name) AS VARCHAR) AS supermarket_id
FROM (SELECT DISTINCT supermarket_name FROM silver) d
"""

UNMATCHED_SALES_AUDIT_SQL = _with(_CLEAN, _PREPARED, _STATIONS, _CITIES, _MATCH, _DAILY) + """
, tagged AS (
  SELECT p.price_gbp,
         CASE WHEN p.city_clean NOT IN (SELECT lower(trim(city)) FROM gazetteer_cities WHERE lat IS NOT NULL AND lng IS NOT NULL)
                THEN 'no_city'
              WHEN l.station_id IS NULL THEN 'no_station'
              WHEN NOT EXISTS (SELECT 1 FROM daily d WHERE d.station_id = l.station_id AND d.date = p.capture_date)
                THEN 'no_weather'
              ELSE 'matched' END AS reason
  FROM prepared p LEFT JOIN lookup l ON p.city_clean = l.city_clean
)
SELECT r.reason, count(t.reason) AS n_sales, CAST(coalesce(sum(round(t.price_gbp * 100)), 0) AS BIGINT) AS revenue_pence
FROM (VALUES ('no_city'), ('no_station'), ('no_weather'), ('matched')) r(reason)
LEFT JOIN tagged t ON t.reason = r.reason
GROUP BY 1
"""

RAINY_DAY_STREAKS_SQL = _with(_CLEAN, _STATIONS, _CITIES, _MATCH, _DAILY, _CITY_WEATHER) + """
, islands AS (
  SELECT city_clean, date,
         date_diff('day', DATE '1970-01-01', date) - row_number() OVER (PARTITION BY city_clean ORDER BY date) AS g
  FROM city_weather WHERE date IS NOT NULL AND rain_category = 'Rainy'
),
runs AS (SELECT city_clean, g, count(*) AS len, min(date) AS start FROM islands GROUP BY 1, 2),
best AS (
  SELECT city_clean, len, start FROM (
    SELECT *, row_number() OVER (PARTITION BY city_clean ORDER BY len DESC, start) AS rn FROM runs) t
  WHERE rn = 1
)
SELECT l.city_clean, CAST(coalesce(b.len, 0) AS INTEGER) AS longest_streak, b.start AS streak_start
FROM (SELECT DISTINCT city_clean FROM lookup) l LEFT JOIN best b ON l.city_clean = b.city_clean
"""

DROP_SPARSE_COLUMNS_SQL = "SELECT station_id, obs_date, element, value, s_flag FROM weather_obs"

NEAREST_REPORTING_STATION_SQL = _with(_CLEAN, _STATIONS, _DAILY) + f"""
, points AS (
  SELECT DISTINCT lower(trim(city)) AS city_clean, lat, lng FROM gazetteer_cities WHERE lat IS NOT NULL AND lng IS NOT NULL
),
days AS (SELECT DISTINCT lower(trim(city)) AS city_clean, capture_date AS date FROM clean_sales),
reporting AS (
  SELECT d.station_id, d.date, d.tavg, d.prcp, u.latitude, u.longitude
  FROM daily d JOIN (SELECT station_id, min(latitude) AS latitude, min(longitude) AS longitude FROM uk GROUP BY 1) u
    ON d.station_id = u.station_id
  WHERE d.date IS NOT NULL
),
ranked AS (
  SELECT y.city_clean, y.date, r.station_id, r.tavg, r.prcp,
         {_haversine("p.lat", "p.lng", "CAST(r.latitude AS DOUBLE)", "CAST(r.longitude AS DOUBLE)")} AS distance_km
  FROM days y JOIN points p ON y.city_clean = p.city_clean JOIN reporting r ON r.date = y.date
)
SELECT city_clean, date, station_id, distance_km, tavg AS avg_temp, prcp AS precipitation
FROM (SELECT *, row_number() OVER (PARTITION BY city_clean, date ORDER BY distance_km, station_id) AS rn FROM ranked) t
WHERE rn = 1
"""

CITY_STATION_COVERAGE_SQL = _with(_CLEAN, _STATIONS, _CITIES, _MATCH, _DAILY) + """
, sale_days AS (SELECT DISTINCT lower(trim(city)) AS city_clean, capture_date FROM clean_sales)
SELECT l.city_clean, l.station_id, n.distance_km,
       (SELECT count(*) FROM daily d WHERE d.station_id = l.station_id AND d.date IS NOT NULL) AS weather_days,
       (SELECT count(*) FROM sale_days s WHERE s.city_clean = l.city_clean) AS sales_days,
       (SELECT count(*) FROM sale_days s WHERE s.city_clean = l.city_clean
          AND NOT EXISTS (SELECT 1 FROM daily d WHERE d.station_id = l.station_id AND d.date = s.capture_date))
         AS sales_days_without_weather
FROM lookup l JOIN ncps n ON l.station_id = n.station_id
"""

def _null_profile_sql(table: str, columns: list[str]) -> str:
    counts = ",\n         ".join(f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in columns)
    return f"""
SELECT '{table}' AS table_name, c AS column_name, n AS row_count, nn AS null_count,
       CAST(round(CAST(CAST(nn * 1e2 / nullif(n, 0) AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS null_pct
FROM (SELECT count(*) AS n, {counts} FROM {table}) t
UNPIVOT (nn FOR c IN ({", ".join(columns)}))"""


NULL_PROFILE_SQL = "\nUNION ALL".join(
    [
        _null_profile_sql("retail_sales", SALES_COLS.split(", ")),
        _null_profile_sql(
            "weather_obs", ["station_id", "obs_date", "element", "value", "m_flag", "q_flag", "s_flag", "obs_time"]
        ),
        _null_profile_sql("station_lines", ["line"]),
        _null_profile_sql(
            "gazetteer_cities",
            ["city", "lat", "lng", "country", "iso2", "admin_name", "capital", "population", "population_proper"],
        ),
    ]
)

def _quality_sql(stage: str, name: str, source: str, columns: list[str]) -> str:
    counts = ",\n         ".join(f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in columns)
    row = ", ".join(columns)
    return f"""
SELECT '{stage}' AS stage, '{name}' AS table_name, c AS column_name, n AS row_count, nn AS null_count,
       CAST(round(CAST(CAST(nn * 1e2 / nullif(n, 0) AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS null_pct,
       n - d AS duplicate_rows
FROM (SELECT count(*) AS n, count(DISTINCT ({row})) AS d, {counts} FROM {source}) t
UNPIVOT (nn FOR c IN ({row}))"""


_WEATHER_COLS = ["station_id", "obs_date", "element", "value", "m_flag", "q_flag", "s_flag", "obs_time"]
_STATION_COLS = ["station_id", "latitude", "longitude", "elevation", "state", "name"]

QUALITY_REPORT_SQL = _with(_CLEAN, _STATIONS) + "\nUNION ALL".join(
    [
        _quality_sql("raw", "weather", "weather_obs", _WEATHER_COLS),
        _quality_sql("raw", "stations", "stations", _STATION_COLS),
        _quality_sql("raw", "sales", "retail_sales", SALES_COLS.split(", ")),
        _quality_sql("clean", "weather", "weather_obs", ["station_id", "obs_date", "element", "value", "s_flag"]),
        _quality_sql("clean", "sales", "clean_sales", SALES_COLS.split(", ")),
    ]
)

DUPLICATE_COUNT_SQL = """
SELECT 'retail_sales' AS table_name, (SELECT count(*) FROM retail_sales) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM retail_sales)) AS distinct_rows,
       (SELECT count(*) FROM retail_sales) - (SELECT count(*) FROM (SELECT DISTINCT * FROM retail_sales)) AS duplicate_rows
UNION ALL
SELECT 'weather_obs', (SELECT count(*) FROM weather_obs), (SELECT count(*) FROM (SELECT DISTINCT * FROM weather_obs)),
       (SELECT count(*) FROM weather_obs) - (SELECT count(*) FROM (SELECT DISTINCT * FROM weather_obs))
UNION ALL
SELECT 'station_lines', (SELECT count(*) FROM station_lines), (SELECT count(DISTINCT line) FROM station_lines),
       (SELECT count(*) FROM station_lines) - (SELECT count(DISTINCT line) FROM station_lines)
UNION ALL
SELECT 'gazetteer_cities', (SELECT count(*) FROM gazetteer_cities),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM gazetteer_cities)),
       (SELECT count(*) FROM gazetteer_cities) - (SELECT count(*) FROM (SELECT DISTINCT * FROM gazetteer_cities))
"""

GAZETTEER_NAME_CONFLICTS_SQL = f"""
WITH g AS (SELECT city, lat, lng, lower(trim(city)) AS city_clean FROM gazetteer_cities),
groups AS (
  SELECT city_clean, count(*) AS n_rows, count(*) FILTER (WHERE lat IS NOT NULL AND lng IS NOT NULL) AS n_located
  FROM g GROUP BY 1 HAVING count(*) >= 2
),
far AS (
  SELECT a.city_clean, max({_haversine("a.lat", "a.lng", "b.lat", "b.lng")}) AS max_km
  FROM g a JOIN g b ON a.city_clean = b.city_clean
  WHERE a.lat IS NOT NULL AND a.lng IS NOT NULL AND b.lat IS NOT NULL AND b.lng IS NOT NULL
  GROUP BY 1
)
SELECT gr.city_clean, gr.n_rows, gr.n_located, CASE WHEN gr.n_located >= 2 THEN f.max_km END AS max_km
FROM groups gr LEFT JOIN far f ON gr.city_clean = f.city_clean
"""

# Report name -> reference SQL.
# Silver without transaction ids, whose order within one day is free.
SILVER_SQL = _SILVER_CHAIN + "SELECT * FROM silver"

# One row of null counts and one of percentages.
NULL_PROFILE_WIDE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{metric}' AS metric, " + ", ".join(f"{value.format(c)} AS {c}" for c in SALES_COLS.split(", ")) + " FROM retail_sales"
    for metric, value in (
        ("null_count", "CAST(count(*) - count({0}) AS DOUBLE)"),
        ("null_pct", "round((count(*) - count({0})) * 1e2 / count(*), 2)"),
    )
)

SUPERMARKET_CITY_SALES_SQL = _with(_CLEAN, _PREPARED) + f"""
SELECT supermarket_name, city_clean, capture_date, {_SALES_AGG} FROM prepared GROUP BY 1, 2, 3
"""

LIKE_FOR_LIKE_INFLATION_SQL = _with(_CLEAN) + """
, items AS (
  SELECT category_name, product_name, supermarket_name, date_trunc('month', capture_date)::DATE AS month, avg(price_gbp) AS price
  FROM clean_sales WHERE price_gbp > 0 GROUP BY 1, 2, 3, 4
),
months AS (
  SELECT a.category_name, a.month, count(b.price) AS n_matched, exp(avg(ln(a.price / b.price))) AS price_ratio
  FROM items a LEFT JOIN items b
    ON a.category_name = b.category_name AND a.product_name = b.product_name
   AND a.supermarket_name = b.supermarket_name AND b.month = a.month - INTERVAL 1 MONTH
  GROUP BY 1, 2
)
SELECT m.category_name, m.month, m.n_matched, m.price_ratio,
       (SELECT CASE WHEN count(*) = count(p.price_ratio) THEN 1e2 * coalesce(exp(sum(ln(p.price_ratio))), 1) END
        FROM months p
        WHERE p.category_name = m.category_name AND p.month <= m.month
          AND p.month > (SELECT min(f.month) FROM months f WHERE f.category_name = m.category_name)) AS price_index
FROM months m
"""

REDELIVERED_SALES_REPORT_SQL = _with(_CLEAN) + """
, dated AS (
  SELECT *, CAST(loaded_at AS DATE) AS delivery_date,
         min(CAST(loaded_at AS DATE)) OVER (
           PARTITION BY supermarket_name, product_name, category_name, unit, price_gbp, price_unit_gbp, capture_date, city
         ) AS first_date
  FROM clean_sales
)
SELECT delivery_date, count(*) AS n_sales, count(*) FILTER (WHERE first_date < delivery_date) AS n_resent,
       CAST(coalesce(sum(CAST(round(price_gbp * 100) AS BIGINT)) FILTER (WHERE first_date < delivery_date), 0) AS BIGINT) AS resent_pence
FROM dated GROUP BY 1
"""

WEATHER_STATION_GAPS_SQL = _with(_STATIONS) + """
, days AS (SELECT CAST(range AS DATE) AS day FROM range(DATE '2024-01-01', DATE '2025-01-01', INTERVAL 1 DAY)),
readings AS (SELECT DISTINCT station_id, element, CAST(TRY_STRPTIME(CAST(obs_date AS VARCHAR), '%Y%m%d') AS DATE) AS day FROM weather_obs),
missing AS (
  SELECT s.station_id, e.element, d.day,
         NOT EXISTS (SELECT 1 FROM readings a WHERE a.station_id = s.station_id AND a.day = d.day) AS silent,
         date_diff('day', DATE '2024-01-01', d.day) - row_number() OVER (PARTITION BY s.station_id, e.element ORDER BY d.day) AS run
  FROM (SELECT DISTINCT station_id FROM uk) s, (SELECT unnest(['TMAX', 'TMIN', 'PRCP', 'TAVG']) AS element) e, days d
  WHERE NOT EXISTS (SELECT 1 FROM readings r WHERE r.station_id = s.station_id AND r.element = e.element AND r.day = d.day)
)
SELECT station_id, element, min(day) AS gap_start, max(day) AS gap_end, count(*) AS n_days, count(*) FILTER (WHERE silent) AS silent_days
FROM missing GROUP BY station_id, element, run
"""

WEATHER_SALES_DASHBOARD_SQL = _SILVER_CHAIN + f"""
SELECT date_trunc('month', capture_date)::DATE AS month, category_name, supermarket_name, temp_category, rain_category,
       {_SALES_AGG}, count(DISTINCT (station_id, capture_date)) AS city_days
FROM silver GROUP BY CUBE (1, 2, 3, 4, 5)
"""

CITY_STATION_DRIFT_SQL = _with(_CLEAN, _STATIONS) + f"""
, sold AS (SELECT lower(trim(city)) AS city_clean, min(CAST(loaded_at AS DATE)) AS since FROM clean_sales GROUP BY 1),
places AS (
  SELECT s.city_clean, s.since, g.lat, g.lng FROM sold s JOIN gazetteer_cities g ON lower(trim(g.city)) = s.city_clean
  WHERE g.lat IS NOT NULL AND g.lng IS NOT NULL
),
dates AS (SELECT DISTINCT CAST(loaded_at AS DATE) AS delivery_date FROM retail_sales),
distances AS (
  SELECT u.station_id, p.city_clean, p.since,
         min({_haversine("CAST(u.latitude AS DOUBLE)", "CAST(u.longitude AS DOUBLE)", "p.lat", "p.lng")}) AS distance_km
  FROM uk u CROSS JOIN places p GROUP BY 1, 2, 3
),
picks AS (
  SELECT d.delivery_date, x.station_id, min((x.distance_km, x.city_clean)) AS pick
  FROM dates d JOIN distances x ON x.since <= d.delivery_date GROUP BY 1, 2
),
lookup AS (SELECT delivery_date, pick[2] AS city_clean, min((pick[1], station_id)) AS best FROM picks GROUP BY 1, 2),
every AS (
  SELECT c.city_clean, d.delivery_date, l.best[2] AS station_id, l.best[1] AS distance_km
  FROM (SELECT DISTINCT city_clean FROM places) c CROSS JOIN dates d LEFT JOIN lookup l USING (city_clean, delivery_date)
),
steps AS (
  SELECT *, lag(station_id) OVER w AS prev_station_id, lag(distance_km) OVER w AS prev_distance_km
  FROM every WINDOW w AS (PARTITION BY city_clean ORDER BY delivery_date)
)
SELECT city_clean, delivery_date, prev_station_id, station_id, prev_distance_km, distance_km
FROM steps WHERE station_id IS DISTINCT FROM prev_station_id
"""

_CHECKED_DAILY = _DAILY.replace("FROM weather_obs", "FROM weather_obs WHERE q_flag IS DISTINCT FROM 'X'")

WEATHER_QUALITY_IMPACT_SQL = _SILVER_CHAIN + f"""
, checked AS (WITH {_CHECKED_DAILY} SELECT * FROM daily),
failed AS (
  SELECT station_id, CAST(TRY_STRPTIME(CAST(obs_date AS VARCHAR), '%Y%m%d') AS DATE) AS date, count(*) AS n_failed
  FROM weather_obs WHERE q_flag = 'X' AND element IN ('TMAX', 'TMIN', 'PRCP', 'TAVG') GROUP BY 1, 2
)
SELECT s.city_clean, s.capture_date, s.station_id, any_value(f.n_failed) AS n_failed, count(*) AS n_sales,
       any_value(s.avg_temp) AS avg_temp, any_value(c.tavg) AS checked_avg_temp,
       any_value(s.precipitation) AS precipitation, any_value(c.prcp) AS checked_precipitation,
       any_value(s.temp_category) AS temp_category, any_value(c.temp_category) AS checked_temp_category,
       any_value(s.rain_category) AS rain_category, any_value(c.rain_category) AS checked_rain_category
FROM silver s JOIN failed f ON f.station_id = s.station_id AND f.date = s.capture_date
LEFT JOIN checked c ON c.station_id = s.station_id AND c.date = s.capture_date
GROUP BY 1, 2, 3
"""

PRODUCT_EQUIVALENTS_SQL = _with(_CLEAN) + """, products AS (
  SELECT category_name, unit, product_name, list(DISTINCT supermarket_name) AS sellers,
         avg(price_unit_gbp) FILTER (WHERE price_unit_gbp > 0) AS price,
         list_distinct(list_filter(string_split(lower(product_name), ' '), lambda x: x <> '')) AS words
  FROM clean_sales GROUP BY 1, 2, 3
), pairs AS (
  SELECT a.category_name, a.unit, a.product_name AS product_a, b.product_name AS product_b,
         len(list_intersect(a.words, b.words)) AS n, len(a.words) + len(b.words) - n AS n_either,
         CAST(len(list_intersect(a.sellers, b.sellers)) AS BIGINT) AS n_shared_supermarkets,
         a.price AS unit_price_a, b.price AS unit_price_b
  FROM products a JOIN products b USING (category_name, unit) WHERE a.product_name < b.product_name
)
SELECT category_name, unit, product_a, product_b, n / n_either AS similarity, n_shared_supermarkets, unit_price_a, unit_price_b
FROM pairs WHERE n > 0 AND 5 * n >= 3 * n_either
"""

REFERENCE_SQL = {
    "product_equivalents": PRODUCT_EQUIVALENTS_SQL,
    "weather_quality_impact": WEATHER_QUALITY_IMPACT_SQL,
    "supermarket_city_sales": SUPERMARKET_CITY_SALES_SQL,
    "like_for_like_inflation": LIKE_FOR_LIKE_INFLATION_SQL,
    "redelivered_sales_report": REDELIVERED_SALES_REPORT_SQL,
    "weather_station_gaps": WEATHER_STATION_GAPS_SQL,
    "weather_sales_dashboard": WEATHER_SALES_DASHBOARD_SQL,
    "city_station_drift": CITY_STATION_DRIFT_SQL,
    "clean_sales": CLEAN_SALES_SQL,
    "sales_rejects": SALES_REJECTS_SQL,
    "load_station_metadata": LOAD_STATION_METADATA_SQL,
    "uk_stations": UK_STATIONS_SQL,
    "count_box_violations": COUNT_BOX_VIOLATIONS_SQL,
    "load_gazetteer": LOAD_GAZETTEER_SQL,
    "load_weather_csv": LOAD_WEATHER_CSV_SQL,
    "preview_rows": PREVIEW_ROWS_SQL,
    "restrict_cities_to_sales": RESTRICT_CITIES_TO_SALES_SQL,
    "shared_city_count": SHARED_CITY_COUNT_SQL,
    "unknown_sales_cities": UNKNOWN_SALES_CITIES_SQL,
    "late_arrival_report": LATE_ARRIVAL_REPORT_SQL,
    "monthly_unit_price_index": MONTHLY_UNIT_PRICE_INDEX_SQL,
    "approx_top_products": APPROX_TOP_PRODUCTS_SQL,
    "supermarket_price_comparison": SUPERMARKET_PRICE_COMPARISON_SQL,
    "product_price_changes": PRODUCT_PRICE_CHANGES_SQL,
    "daily_weather": DAILY_WEATHER_SQL,
    "daily_weather_extended": DAILY_WEATHER_EXTENDED_SQL,
    "weather_flag_summary": WEATHER_FLAG_SUMMARY_SQL,
    "weather_repeated_readings": WEATHER_REPEATED_READINGS_SQL,
    "weather_outlier_readings": WEATHER_OUTLIER_READINGS_SQL,
    "station_completeness": STATION_COMPLETENESS_SQL,
    "monthly_station_climate": MONTHLY_STATION_CLIMATE_SQL,
    "hottest_station_days": HOTTEST_STATION_DAYS_SQL,
    "station_city_distances": STATION_CITY_DISTANCES_SQL,
    "nearest_city_per_station": NEAREST_CITY_PER_STATION_SQL,
    "match_stations": MATCH_STATIONS_SQL,
    "dim_station": DIM_STATION_SQL,
    "match_stations_nearest": MATCH_STATIONS_NEAREST_SQL,
    "stations_within_radius": STATIONS_WITHIN_RADIUS_SQL,
    "city_daily_weather": CITY_DAILY_WEATHER_SQL,
    "sales_by_rain": SALES_BY_RAIN_SQL,
    "sales_by_temp_band": SALES_BY_TEMP_BAND_SQL,
    "weekend_rain_sales": WEEKEND_RAIN_SALES_SQL,
    "city_daily_sales": CITY_DAILY_SALES_SQL,
    "rolling_7day_category_revenue": ROLLING_7DAY_CATEGORY_REVENUE_SQL,
    "rain_lag_sales": RAIN_LAG_SALES_SQL,
    "dim_date": DIM_DATE_SQL,
    "category_rain_uplift": CATEGORY_RAIN_UPLIFT_SQL,
    "temperature_sales_correlation": TEMPERATURE_SALES_CORRELATION_SQL,
    "temperature_sales_correlation_by_product": TEMPERATURE_SALES_CORRELATION_BY_PRODUCT_SQL,
    "dim_supermarket": DIM_SUPERMARKET_SQL,
    "unmatched_sales_audit": UNMATCHED_SALES_AUDIT_SQL,
    "rainy_day_streaks": RAINY_DAY_STREAKS_SQL,
    "duplicate_count": DUPLICATE_COUNT_SQL,
    "null_profile": NULL_PROFILE_SQL,
    "null_profile_wide": NULL_PROFILE_WIDE_SQL,
    "quality_report": QUALITY_REPORT_SQL,
    "gazetteer_name_conflicts": GAZETTEER_NAME_CONFLICTS_SQL,
    "drop_sparse_columns": DROP_SPARSE_COLUMNS_SQL,
    "nearest_reporting_station": NEAREST_REPORTING_STATION_SQL,
    "city_station_coverage": CITY_STATION_COVERAGE_SQL,
}
