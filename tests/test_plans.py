"""Physical plans: no Cartesian products, no Python evaluation, no single-partition sales."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stormcart.operators import analytics, enrich, profiling, sales
from stormcart.plans import jobs, reports
from stormcart.plans.model import SalesWeather
from stormcart.session import materialize
from stormcart.streaming.incremental import with_city_weather


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["sales_by_rain", "city_daily_sales", "prepare_sales", "match_stations", "nearest_reporting_station", "daily_weather"],
)
def test_no_product_and_no_python(spark, sf0001, name):
    plan = executed_plan(getattr(reports, name)(spark, sf0001))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def first_line(plan: str, *words: str) -> int:
    return next(i for i, line in enumerate(plan.splitlines()) if all(w in line for w in words))


@pytest.mark.parametrize("name", ["silver", "silver_rows", "city_weather"])
def test_weather_is_cut_to_matched_stations_before_the_reshape(spark, sf0001, name):
    plan = getattr(SalesWeather.load(spark, sf0001), name)._jdf.queryExecution().optimizedPlan().toString()
    # Plans list an operator's inputs below it.
    assert first_line(plan, "Join LeftSemi", "station_id") > first_line(plan, "Aggregate [station_id")


def test_copies_of_a_sale_are_combined_before_the_shuffle(spark):
    # Made-up sales for the test: one row, delivered a hundred thousand times.
    sale = spark.range(0, 100_000, 1, 4).select(F.lit("Shop").alias("supermarket_name"), F.lit(1.5).alias("price_gbp"))
    for combined in (sales.clean_sales(sale), profiling.count_copies(sale)):
        plan = executed_plan(combined)
        lines = plan.splitlines()
        shuffle = first_line(plan, "Exchange hashpartitioning")
        assert any("HashAggregate" in line for line in lines[shuffle + 1 : shuffle + 4])


def test_sales_that_rarely_repeat_are_shuffled_without_a_table_of_them(spark, sf0001):
    plan = executed_plan(SalesWeather.load(spark, sf0001).clean)
    lines = plan.splitlines()
    shuffle = first_line(plan, "Exchange hashpartitioning")
    assert not any("HashAggregate" in line for line in lines[shuffle + 1 : shuffle + 4])


def test_sales_are_numbered_from_one_written_table(spark, sf0001):
    # A second read of the sales must not clean them again.
    assert "keys=[supermarket_name" not in executed_plan(SalesWeather.load(spark, sf0001).prepared)


def test_facts_find_their_products_last(spark, sf0001):
    fact = jobs.fact_sales_reference_join(spark, sf0001)
    plan = fact._jdf.queryExecution().optimizedPlan().toString()
    assert "product_name" in plan.splitlines()[first_line(plan, "Join Inner")]


def test_dashboard_copies_no_city_day_for_its_subtotals(spark):
    # Made-up facts for the test: two categories sold on one city-day, one of them on a second.
    fact = spark.createDataFrame(
        [("a", 1, "p1", "m", 2, 1.0), ("a", 1, "p2", "m", None, 2.0), ("a", 2, "p1", "m", 1, 1.0)],
        "station_id string, date_id int, product_id string, supermarket_id string, quantity long, price_gbp double",
    ).selectExpr("*", "'Mild' as temp_category", "'Dry' as rain_category")
    dates = spark.sql("select explode(array(1, 2)) as date_id, date'2024-05-03' as full_date")
    products = spark.createDataFrame([("p1", "tea"), ("p2", "milk")], "product_id string, category_name string")
    out = analytics.sales_dashboard(fact, dates, products, spark.sql("select 'm' as supermarket_id, 'Shop' as supermarket_name"))
    got = {r[1]: tuple(r)[5:] for r in out.where("month is null and supermarket_name is null and temp_category is null and rain_category is null").collect()}
    assert got == {None: (3, 3, 400, 2), "tea": (2, 3, 200, 2), "milk": (1, None, 200, 1)}
    assert "Expand" not in executed_plan(out)


def test_sales_of_cities_without_a_station_go_before_the_weather_join(spark, sf0001):
    plan = SalesWeather.load(spark, sf0001).silver._jdf.queryExecution().optimizedPlan().toString()
    assert first_line(plan, "Join LeftSemi", "city_clean") > first_line(plan, "Join Inner", "capture_date")


@pytest.fixture
def sales_and_weather(spark):
    """Made-up sales for the tests: two in a city with a station (one on a day without weather), one elsewhere."""
    prepared = spark.sql(
        """select * from values ('Shop', null, 1.5, 'leeds', date'2024-05-03', 't1'), ('', 'Tea', 2.5, 'leeds', date'2024-05-04', 't2'),
        ('Shop', 'Milk', 3.5, 'nowhere', date'2024-05-03', 't3') as t(supermarket_name, product_name, price_gbp, city_clean, capture_date, transc_id)"""
    )
    daily = spark.sql(
        """select 'UK1' as station_id, date'2024-05-03' as date, 9.5d as tavg, 12d as tmax, 7d as tmin, 0d as prcp,
        'Cold' as temp_category, 'Dry' as rain_category"""
    )
    lookup = spark.sql("select 'UK1' as station_id, 'leeds' as city_clean")
    return materialize(prepared), materialize(daily), materialize(lookup)


def test_only_sales_with_a_station_are_shuffled_to_the_weather(sales_and_weather):
    out = enrich.enrich_keep_unmatched(*sales_and_weather)
    assert {r["transc_id"]: (r[0], r[1], *tuple(r)[6:]) for r in out.collect()} == {
        "t1": ("Shop", None, "UK1", 9.5, 12.0, 7.0, 0.0, "Cold", "Dry"),
        "t2": ("", "Tea", "UK1", *[None] * 6),
        "t3": ("Shop", "Milk", *[None] * 7),
    }
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert first_line(plan, "Join LeftOuter") < first_line(plan, "Join Inner") < first_line(plan, "Join LeftAnti")


def test_whole_sales_are_shuffled_to_the_weather_with_one_text(sales_and_weather):
    prepared, daily, lookup = sales_and_weather
    out = enrich.enrich_sales(prepared, daily, lookup, whole_rows=True)
    plain = enrich.enrich_sales(prepared, daily, lookup)
    assert out.schema == plain.schema and out.collect() == plain.collect() != []
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert first_line(plan, "concat_ws") > first_line(plan, "Join Inner", "capture_date")


def test_weather_for_streamed_sales_is_not_gathered_for_a_broadcast(spark, sf0001):
    model = SalesWeather.load(spark, sf0001)
    joined = with_city_weather(model.prepared_rows, materialize(model.city_weather))
    assert "BroadcastHashJoin" not in joined._jdf.queryExecution().executedPlan().toString()


def test_sales_never_pass_through_a_single_partition(spark, sf0001):
    df = reports.prepare_sales(spark, sf0001)
    plan = executed_plan(df)
    # Only the per-bucket size table (one row per date and bucket) may be gathered,
    # for its running sum: the operator under each single-partition exchange must be
    # that aggregate, never a sales row.
    lines = plan.splitlines()
    gathered = [lines[i + 1] for i, line in enumerate(lines) if "Exchange SinglePartition" in line]
    assert gathered, "expected the bucket-size running sum"
    for child in gathered:
        assert "HashAggregate" in child and "functions=[count(1)]" in child
        assert "supermarket_name" not in child and "product_name" not in child
