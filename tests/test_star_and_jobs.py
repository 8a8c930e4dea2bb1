"""Star schema invariants, the daily jobs, upserts and the analyses without exact SQL."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from stormcart.operators import models
from stormcart.plans import incremental, jobs, reports
from stormcart.plans.model import SalesWeather
from stormcart.plans.reference_sql import SILVER_SQL
from tests.compare import assert_same_rows, duckdb_rows


@pytest.fixture(scope="module")
def model(spark, sf001):
    return SalesWeather.load(spark, sf001)


def test_raw_to_silver_writes_layers_and_rerun_gives_the_same_rows(spark, sf0001):
    layers = jobs.Layers(tempfile.mkdtemp(prefix="layers-"))
    jobs.run_raw_to_silver(spark, sf0001, layers)
    first = spark.read.parquet(layers.silver_sales)
    cols = [c for c in first.columns]
    a = sorted(tuple(r) for r in first.collect())
    jobs.run_raw_to_silver(spark, sf0001, layers)
    b = sorted(tuple(r) for r in spark.read.parquet(layers.silver_sales).select(*cols).collect())
    assert a == b
    lookup = spark.read.parquet(layers.silver_lookup)
    assert lookup.count() == lookup.select("city_clean").distinct().count()
    quality = spark.read.parquet(layers.quality)
    assert {r["stage"] for r in quality.select("stage").distinct().collect()} == {"raw", "clean"}


def test_daily_refresh_fails_before_writing_when_an_input_is_missing(spark, sf0001):
    partial = tempfile.mkdtemp(prefix="inputs-")
    for name in ("retail_sales", "weather_obs", "station_lines"):
        os.symlink(os.path.join(sf0001, f"{name}.parquet"), os.path.join(partial, f"{name}.parquet"))
    layers = jobs.Layers(tempfile.mkdtemp(prefix="layers-"))
    with pytest.raises(FileNotFoundError):
        jobs.run_daily_refresh(spark, partial, layers)
    assert not os.path.exists(os.path.join(layers.root, "silver"))


def test_retries_rerun_a_failed_stage():
    calls = []

    def flaky():
        calls.append(1)
        if len(calls) < 3:
            raise RuntimeError("transient")
        return "done"

    assert jobs.with_retries(flaky, retries=2) == "done" and len(calls) == 3
    with pytest.raises(RuntimeError):
        jobs.with_retries(lambda: (_ for _ in ()).throw(RuntimeError("always")), retries=1)


def test_silver_upsert_matches_rebuilds_as_of_each_dates_last_batch(spark, sf0001):
    from stormcart.functions.columns import utc_date
    from stormcart.sources.tables import RawTables

    up = incremental.silver_upsert_by_day(spark, sf0001)
    ids = [r["transc_id"] for r in up.select("transc_id").collect()]
    assert len(ids) == len(set(ids)) and all(i.startswith("transc_") for i in ids)
    raw = RawTables.load(spark, sf0001)
    day = utc_date("loaded_at")
    last = raw.sales.where(F.col("capture_date").isNotNull()).groupBy("capture_date").agg(F.max(day).alias("b"))
    batches = sorted({r["b"] for r in last.collect()})
    cols = [c for c in up.columns if c != "transc_id"]
    for b in batches[:3] + batches[-1:]:
        dates = last.where(F.col("b") == F.lit(b)).select("capture_date")
        landed = raw.sales.where(day <= F.lit(b))
        rebuilt = SalesWeather(RawTables(landed, raw.weather, raw.station_lines, raw.gazetteer_raw)).silver_rows
        want = sorted(tuple(r) for r in rebuilt.join(dates, "capture_date", "left_semi").select(*cols).collect())
        got = sorted(tuple(r) for r in up.join(dates, "capture_date", "left_semi").select(*cols).collect())
        assert got == want, b


def test_regression_matches_numpy(spark, sf001):
    from stormcart.operators.models import daily_category_points

    silver = SalesWeather.load(spark, sf001).silver_rows
    got = {r["category_name"]: r for r in reports.sales_weather_regression(spark, sf001).collect()}
    pts = daily_category_points(silver).toPandas()
    for cat, g in pts.groupby("category_name"):
        x = np.column_stack([np.ones(len(g)), g["avg_temp"], g["precipitation"], g["is_weekend"]]).astype(float)
        y = g["units"].astype(float).to_numpy()
        beta, *_ = np.linalg.lstsq(x, y, rcond=None)
        r = got[cat]
        assert r["n_points"] == len(g)
        if np.linalg.matrix_rank(x) == 4:
            assert [r["intercept"], r["coef_temp"], r["coef_rain"], r["coef_weekend"]] == pytest.approx(list(beta), rel=1e-6, abs=1e-6)
            resid = y - x @ beta
            assert r["r2"] == pytest.approx(1 - resid @ resid / ((y - y.mean()) @ (y - y.mean())), abs=1e-9)


def test_regression_coefficients_null_when_not_unique(spark):
    from stormcart.operators.models import least_squares_by_group

    pts = spark.createDataFrame(
        [("a", 1.0, 2.0, 0, 3.0), ("a", 2.0, 4.0, 0, 5.0), ("a", 3.0, 6.0, 0, 7.5), ("a", 4.0, 8.0, 0, 9.0)],
        "g string, t double, r double, w int, y double",
    )
    row = least_squares_by_group(pts, ["g"], "y", ["t", "r", "w"], ["ct", "cr", "cw"]).first()
    assert row["n_points"] == 4 and row["intercept"] is None and row["ct"] is None and row["r2"] is not None


def test_approximations_are_within_their_bounds(spark, sf001):
    model = SalesWeather.load(spark, sf001)
    clean = model.clean
    exact = {r["supermarket_name"]: r["n"] for r in clean.groupBy("supermarket_name").agg(F.countDistinct("product_name").alias("n")).collect()}
    for r in reports.approx_distinct_products(spark, sf001).collect():
        assert abs(r["approx_products"] - exact[r["supermarket_name"]]) <= 0.05 * exact[r["supermarket_name"]]
    prices = clean.groupBy("category_name").agg(F.sort_array(F.collect_list("price_gbp")).alias("p")).collect()
    q = {r["category_name"]: r for r in reports.approx_price_quantiles(spark, sf001).collect()}
    for r in prices:
        ps, n = r["p"], len(r["p"])
        for col, frac in (("p50", 0.5), ("p90", 0.9)):
            v = q[r["category_name"]][col]
            ranks = [i + 1 for i, x in enumerate(ps) if x == v]
            assert ranks and min(abs(k - frac * n) for k in ranks) <= 0.01 * n + 1
    top = reports.approx_top_products(spark, sf001).collect()
    counts = sorted((r["count"] for r in clean.groupBy("product_name").count().collect()), reverse=True)
    assert len(top) == 20 and [r["rank"] for r in top] == list(range(1, 21))
    assert [r["approx_count"] for r in top] == counts[:20]


def test_sampled_estimates_are_repeatable_and_close(spark, sf001):
    a = sorted(tuple(r) for r in reports.sampled_sales_by_rain(spark, sf001).collect())
    b = sorted(tuple(r) for r in reports.sampled_sales_by_rain(spark, sf001).collect())
    assert a == b
    exact = {(r["category_name"], r["rain_category"]): r["n_sales"] for r in reports.sales_by_rain(spark, sf001).collect()}
    total_est = sum(r[2] for r in a)
    assert abs(total_est - sum(exact.values())) <= 0.1 * sum(exact.values())


def test_correlation_is_null_for_constant_temperature(spark):
    from stormcart.operators.analytics import temperature_sales_correlation

    # Made-up city-days for the test: one category with a constant temperature.
    rows = [("c", "x", f"2024-01-0{d}", 5.0, 1.0 * d) for d in range(1, 5)] + [("k", "x", "2024-01-01", 4.0, 2.0)]
    df = spark.createDataFrame(rows, "category_name string, city_clean string, capture_date string, avg_temp double, price_gbp double")
    got = {r["category_name"]: (r["n_points"], r["correlation"]) for r in temperature_sales_correlation(df).collect()}
    assert got == {"c": (4, None), "k": (1, None)}


def test_forecast_covers_next_week_for_every_category_city(spark, sf001):
    fc = reports.category_demand_forecast(spark, sf001)
    pairs = SalesWeather.load(spark, sf001).silver_rows.select("category_name", "city_clean").distinct().count()
    assert fc.count() == 7 * pairs
    assert fc.where(F.col("forecast_units") < 0).count() == 0


def test_keep_unmatched_enrichment_agrees_with_silver_and_audit(spark, sf001):
    kept = reports.enrich_sales_keep_unmatched(spark, sf001)
    model = SalesWeather.load(spark, sf001)
    assert kept.count() == model.prepared.count()
    with_weather = kept.where(F.col("rain_category").isNotNull()).drop("transc_id")
    silver = model.silver_rows
    assert with_weather.count() == silver.count()
    assert with_weather.select(*silver.columns).exceptAll(silver).count() == 0
    lookup_cities = {r["city_clean"] for r in model.lookup.select("city_clean").collect()}
    no_station = kept.where(F.col("station_id").isNull()).select("city_clean").distinct().collect()
    assert not ({r["city_clean"] for r in no_station} & lookup_cities)
    audit = {r["reason"]: r["n_sales"] for r in reports.unmatched_sales_audit(spark, sf001).collect()}
    assert sum(audit.values()) == kept.count() and audit["matched"] == silver.count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_silver_job_equals_reference(spark, data_root, folder):
    """The job's written sales, copies and nulls in the input included, against SQL over the raw tables."""
    silver = jobs.raw_to_silver(spark, f"{data_root}/{folder}").drop("transc_id")
    columns, rows = duckdb_rows(f"{data_root}/{folder}", SILVER_SQL)
    assert_same_rows(silver.columns, silver.collect(), columns, rows)


def test_elasticity_matches_textbook_errors(spark, sf001):
    points = models.daily_category_points(SalesWeather.load(spark, sf001).silver_rows).toPandas()
    found = {r.category_name: r for r in reports.category_weather_elasticity(spark, sf001).collect()}
    assert found.keys() == set(points.category_name)
    for category, own in points.groupby("category_name"):
        x = np.column_stack([np.ones(len(own)), own.avg_temp, own.precipitation, own.is_weekend]).astype(float)
        y, r = own.units.astype(float).to_numpy(), found[category]
        assert r.n_points == len(own)
        if np.linalg.matrix_rank(x) < 4:
            assert r.units_per_degree is None and r.se_degree is None
            continue
        slopes = np.linalg.solve(x.T @ x, x.T @ y)
        variance = ((y - x @ slopes) ** 2).sum() / (len(y) - 4)
        errors = np.sqrt(variance * np.diag(np.linalg.inv(x.T @ x)))
        wanted = [slopes[1], errors[1], slopes[2], errors[2]]
        assert [r.units_per_degree, r.se_degree, r.units_per_mm, r.se_mm] == pytest.approx(wanted, rel=1e-6, abs=1e-9)
