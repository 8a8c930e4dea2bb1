"""Silver and star tables of a few literal rows, built whole and delivery by delivery.

All shops, products and stations are made up for these tests.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import os
from collections import Counter

import pytest
from stormcart.plans.feed import append_changes, silver_changes
from stormcart.plans.jobs import Layers, build_silver, run_silver_to_gold
from stormcart.plans.model import SalesWeather
from stormcart.plans.refresh import apply_delivery
from stormcart.plans.release import FailedChecks, read_released, release, release_report, release_star_tables, versions
from stormcart.session import materialize
from stormcart.sources.schemas import GAZETTEER_SCHEMA, SALES_SCHEMA, WEATHER_SCHEMA
from stormcart.sources.sinks import write_parquet
from stormcart.sources.tables import RawTables


def day(n: int) -> dt.date:
    return dt.date(2024, 3, n)


def landed(n: int) -> dt.datetime:
    return dt.datetime(2024, 3, n, 6, tzinfo=dt.timezone.utc)


def station(name: str, lat: float, lng: float) -> str:
    return f"{name:<11} {lat:8.4f} {lng:9.4f} {10.0:6.1f}    {name:<30}"


MILK = ("Milk 1l", "dairy", "l", 1.5, 1.5)
MILK_LARGE = ("Milk 1l", "dairy", "l", 3.0, 1.0)  # the same name at another unit price
PEAS = ("Peas 500g", "vegetables", "kg", 0.9, 1.8)


def sale(market, product, on, city, loaded):
    return (market, *product, day(on), city, landed(loaded))


EARLY = [
    sale("Alpha", MILK, 1, "Leeds", 2),
    sale("Alpha", MILK, 1, "Leeds", 2),  # an exact copy counts once
    sale("Beta", MILK_LARGE, 1, " leeds ", 2),
    sale("Alpha", PEAS, 2, "York", 3),
    sale("Alpha", (None, *PEAS[1:]), 2, "York", 3),  # incomplete
    sale("Beta", PEAS, 3, "Leeds", 4),
    sale("Beta", PEAS, 3, "Nowhere", 4),
]


@pytest.fixture
def raw(spark):
    readings = [(s, 20240300 + d, e, v + d, None, None, None, None)
                for s, base in (("UKL00000001", 100), ("UKY00000002", 200)) for d in (1, 2, 3, 4)
                for e, v in (("TMAX", base + 50), ("TMIN", base - 50), ("PRCP", -2))]
    places = [("Leeds", 53.8, -1.55), ("York", 53.96, -1.08), ("Selby", 53.95, -1.07)]
    tables = RawTables(
        sales=spark.createDataFrame(EARLY, SALES_SCHEMA),
        weather=spark.createDataFrame(readings, WEATHER_SCHEMA),
        station_lines=spark.createDataFrame([(station("UKL00000001", 53.81, -1.56),), (station("UKY00000002", 53.95, -1.07),)], "line string"),
        gazetteer_raw=spark.createDataFrame([(*p, "United Kingdom", "GB", None, None, None, None) for p in places], GAZETTEER_SCHEMA),
    )
    return RawTables(*(materialize(getattr(tables, f.name).coalesce(1)) for f in dataclasses.fields(tables)))


def delivered(spark, raw, *more):
    """All tables after a delivery, and the delivery."""
    new = materialize(spark.createDataFrame(list(more), SALES_SCHEMA).coalesce(1))
    return dataclasses.replace(raw, sales=raw.sales.union(new)), new


def files(folder):
    """Data files by partition, with the time each was written."""
    found = {}
    for name in sorted(os.listdir(folder)):
        if "=" in name:
            own = os.path.join(folder, name)
            found[name] = {(x, os.stat(os.path.join(own, x)).st_mtime_ns) for x in os.listdir(own) if x.endswith(".parquet")}
    return found


def facts(frame):
    return {r.transc_id: tuple(r) for r in frame.collect()}


def resolved(spark, layers, fact):
    """Facts with the names behind their ids, without transaction ids."""
    read = lambda name: spark.read.parquet(os.path.join(layers.gold, name))
    named = fact.join(read("DIM_PRODUCT").drop("price_unit_gbp"), "product_id").join(read("DIM_SUPERMARKET"), "supermarket_id")
    return sorted(tuple(r) for r in named.select("date_id", "product_name", "unit", "supermarket_name", "station_id", "price_gbp", "avg_temp").collect())


def rebuilt(raw):
    silver = SalesWeather(raw).silver_rows
    return sorted(tuple(r) for r in silver.selectExpr("cast(date_format(capture_date, 'yyyyMMdd') as int)", "product_name", "unit", "supermarket_name", "station_id", "price_gbp", "avg_temp").collect())


def test_delivery_keeps_ids_and_untouched_files(spark, raw, tmp_path):
    layers = Layers(str(tmp_path))
    before = facts(apply_delivery(spark, raw, raw.sales, layers))
    silver_files, fact_files = files(layers.silver_sales), files(os.path.join(layers.gold, "FACT_SALES"))
    assert len(before) == 4
    soup = ("Carrot soup", "dairy", "l", 2.0, 2.0)
    whole, delivery = delivered(spark, raw, sale("Aardvark", soup, 4, "York", 5), sale("Alpha", PEAS, 2, "York", 5))
    fact = apply_delivery(spark, whole, delivery, layers)
    after = facts(fact)
    assert {k: after[k] for k in before} == before
    new = sorted((r[2], r[3]) for k, r in after.items() if k not in before)
    assert new == [("prod_103", "market_101"), ("prod_104", "market_103")]
    assert resolved(spark, layers, fact) == rebuilt(whole)
    for old, folder, touched in ((silver_files, layers.silver_sales, "capture_date=2024-03-02"), (fact_files, os.path.join(layers.gold, "FACT_SALES"), "date_id=20240302")):
        now = files(folder)
        assert [name for name in old if now[name] != old[name]] == [touched]
    assert facts(apply_delivery(spark, whole, delivery, layers)) == after


def test_new_city_takes_over_a_station(spark, raw, tmp_path):
    """Selby is nearer to York's station, so York loses its weather and its date is left empty."""
    layers = Layers(str(tmp_path))
    before = facts(apply_delivery(spark, raw, raw.sales, layers))
    whole, delivery = delivered(spark, raw, sale("Beta", MILK, 4, "Selby", 5))
    fact = apply_delivery(spark, whole, delivery, layers)
    assert resolved(spark, layers, fact) == rebuilt(whole)
    dates = sorted(r.date_id for r in fact.select("date_id").collect())
    assert dates == [20240301, 20240301, 20240303, 20240304]
    after = facts(fact)
    assert all(after[k] == before[k] for k in before.keys() & after.keys()) and len(before.keys() & after.keys()) == 3


def test_delivery_without_sales(spark, raw, tmp_path):
    layers = Layers(str(tmp_path))
    empty = dataclasses.replace(raw, sales=raw.sales.limit(0))
    assert facts(apply_delivery(spark, empty, empty.sales, layers)) == {}
    before = facts(apply_delivery(spark, raw, raw.sales, layers))
    assert len(before) == 4
    assert facts(apply_delivery(spark, raw, empty.sales, layers)) == before


def silver_after(raw, date):
    """Silver built anew from the sales landed up to a date."""
    sales = materialize(raw.sales.where(f"to_date(loaded_at) <= date'{date}'").coalesce(1))
    return Counter(tuple(r) for r in SalesWeather(dataclasses.replace(raw, sales=sales)).silver_rows.collect())


def test_changes_add_up_to_silver_after_every_delivery(spark, raw, tmp_path):
    """Selby takes York's station on day 5; sales of York then go, and return nowhere."""
    path = str(tmp_path / "feed")
    assert append_changes(spark, raw, path).count() == 4
    whole, _ = delivered(
        spark, raw, sale("Beta", MILK, 4, "Selby", 5), sale("Alpha", PEAS, 2, "York", 6), sale("Alpha", MILK, 1, "Selby", 7), sale("Beta", PEAS, 2, "Leeds", 7)
    )
    feed = append_changes(spark, whole, path, after=day(4))
    rows = [tuple(r) for r in feed.collect()]
    assert Counter(rows) == Counter(tuple(r) for r in silver_changes(whole).collect())
    assert [r[:2] for r in rows if r[1] == "delete"] == [(day(5), "delete")]
    for n in range(1, 8):
        stored = Counter()
        for date, change, *row in sorted(rows, key=lambda r: (r[0], r[1])):
            if date <= day(n):
                stored[tuple(row)] += 1 if change == "insert" else -1
        assert +stored == silver_after(whole, day(n)) and min(stored.values(), default=0) >= 0
    again = append_changes(spark, whole, path, after=day(4))
    assert Counter(tuple(r) for r in again.collect()) == Counter(rows)
    assert silver_changes(dataclasses.replace(raw, sales=raw.sales.limit(0))).count() == 0


def test_versions_are_released_whole_or_not_at_all(spark, raw, tmp_path, monkeypatch):
    root = str(tmp_path)
    fact_rows = lambda version=None: read_released(spark, root, version)["FACT_SALES"].count()
    assert versions(spark, root) == []
    assert release_star_tables(spark, raw, root) == 1 and fact_rows() == 4
    whole, _ = delivered(spark, raw, sale("Beta", PEAS, 2, "Leeds", 5))

    def stopped(*_, **__):
        raise RuntimeError("the run was stopped")

    with monkeypatch.context() as patch:  # silver is written, the star tables are not
        patch.setattr("stormcart.plans.release.run_silver_to_gold", stopped)
        with pytest.raises(RuntimeError):
            release_star_tables(spark, whole, root)
    assert versions(spark, root) == [1] and fact_rows() == 4

    # A run whose tables don't fit together: a product is missing.
    layers = Layers(os.path.join(root, "runs", "unfit"))
    build_silver(spark, whole, layers)
    run_silver_to_gold(spark, layers)
    products = spark.read.parquet(os.path.join(layers.gold, "DIM_PRODUCT"))
    write_parquet(materialize(products.where("product_name != 'Peas 500g'")), os.path.join(layers.gold, "DIM_PRODUCT"))
    with pytest.raises(FailedChecks, match="unresolved_product: 3"):
        release(spark, root, "unfit")
    assert versions(spark, root) == [1] and fact_rows() == 4

    assert release_star_tables(spark, whole, root) == 2
    assert fact_rows() == 5 and fact_rows(1) == 4
    report = [tuple(r) for r in release_report(spark, root).collect()]
    assert len(report) == 10 and {(1, "FACT_SALES", 4, False), (2, "FACT_SALES", 5, True), (2, "DIM_SUPERMARKET", 2, True)} < set(report)
