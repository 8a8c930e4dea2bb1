"""Cleaning, rejects and preparation of sales rows (odd rows included)."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from stormcart.operators import profiling, sales
from stormcart.operators.keys import BUCKET, in_buckets
from stormcart.operators.profiling import count_copies
from stormcart.plans.refresh import with_stored_ids
from stormcart.session import materialize
from stormcart.sources.schemas import SALES_SCHEMA

T0 = dt.datetime(2024, 1, 2, 3, 0, 0)


def _rows():
    # Made-up sales rows for the test: a repeat, a redelivery, NULL and NaN values.
    base = ("Shop", "Tea 80 Bags", "drinks", "each", 2.10, 0.70, dt.date(2024, 1, 1), " York ", T0)
    later = base[:-1] + (dt.datetime(2024, 1, 5, 3, 0, 0),)
    null_unit = base[:3] + (None,) + base[4:]
    nan_price = base[:4] + (float("nan"),) + base[5:]
    zero_unit = ("Shop", "Milk 1L", "dairy", "l", 1.0, 0.0, dt.date(2024, 1, 6), "YORK", T0)
    return [base, base, base, later, null_unit, null_unit, nan_price, zero_unit]


def test_clean_and_rejects_partition_the_input(spark):
    df = spark.createDataFrame(_rows(), SALES_SCHEMA)
    clean = sales.clean_sales(df).collect()
    rejects = sales.sales_rejects(df).collect()
    assert len(clean) + len(rejects) == len(_rows())
    assert len(clean) == 3  # base, its redelivery, the zero-unit-price row
    reasons = sorted(r["reason"] for r in rejects)
    assert reasons == ["duplicate", "duplicate", "duplicate", "incomplete", "incomplete"]
    assert all(not (isinstance(r["price_gbp"], float) and math.isnan(r["price_gbp"])) for r in clean)


def test_prepare_sales_derives_columns_and_numbers_by_date(spark):
    df = spark.createDataFrame(_rows(), SALES_SCHEMA)
    prepared = {r["transc_id"]: r for r in sales.prepare_sales(sales.clean_sales(df)).collect()}
    assert sorted(prepared) == ["transc_101", "transc_102", "transc_103"]
    last = prepared["transc_103"]
    assert last["capture_date"] == dt.date(2024, 1, 6) and last["quantity"] is None and last["is_weekend"] == 1
    first = prepared["transc_101"]
    assert first["quantity"] == 4 and first["city_clean"] == "york" and first["day_name"] == "Mon"


def test_counted_sales_are_numbered_like_cleaned_ones(spark):
    df = spark.createDataFrame(_rows(), SALES_SCHEMA)
    for per_bucket in (1, 1_000_000):
        counted = materialize(sales.count_and_place(df, rows_per_bucket=per_bucket))
        assert sorted(r[0] for r in counted.select("_copies").collect()) == [1, 1, 1, 2, 3]
        prepared = {r["transc_id"]: r for r in sales.prepare_sales(sales.kept_rows(counted)).collect()}
        assert sorted(prepared) == ["transc_101", "transc_102", "transc_103"]
        assert prepared["transc_103"]["capture_date"] == dt.date(2024, 1, 6)


def test_a_sale_without_end_counts_all_its_copies(spark):
    # Made-up sales for the test: one row a hundred thousand times among others.
    sale = spark.range(100_300).selectExpr("if(id < 100000, 'Tea', concat('Milk ', id)) as product", "if(id % 2 = 0, 0.0D, -0.0D) as price")
    counted = {r["product"]: r["_copies"] for r in count_copies(sale).collect()}
    assert len(counted) == 301 and counted["Tea"] == 100_000
    assert sales.clean_sales(sale).count() == 301


def test_sales_are_dealt_to_tasks_by_their_number(spark, monkeypatch):
    # Made-up sales for the test: two days with most of the rows.
    monkeypatch.setattr(profiling, "ROWS_PER_TASK", 20_000)
    sale = spark.range(400_000).selectExpr("id as product", "date_add(date'2024-01-01', int(id % 2)) as capture_date")
    for dealt in (count_copies(sale), count_copies(in_buckets(sale, "capture_date", sale.columns), together=["capture_date", BUCKET])):
        tasks = [r["count"] for r in dealt.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(tasks) == 400_000 and max(tasks) <= 200_000


def test_stored_ids_are_looked_up_once(spark):
    clean = sales.clean_sales(spark.createDataFrame(_rows(), SALES_SCHEMA))
    stored = materialize(sales.prepare_sales(clean).where("transc_id <> 'transc_102'"))
    found = with_stored_ids(clean, stored)
    assert sorted(r["transc_id"] for r in found.collect()) == ["transc_101", "transc_103", "transc_104"]
    assert "LeftOuter" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_expand_copies_repeats_rows_in_chunks(spark):
    df = spark.createDataFrame([("a", 0), ("b", 1), ("c", 7)], "k string, n long")
    got = sorted(r["k"] for r in sales.expand_copies(df, "n", chunk=3).collect())
    assert got == ["b"] + ["c"] * 7
