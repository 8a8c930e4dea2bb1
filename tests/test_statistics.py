"""Correlation and regression give null where a side is constant, however rows are spread."""

from __future__ import annotations

import datetime

import numpy as np
import pytest

from stormcart.operators.analytics import temperature_sales_correlation
from stormcart.operators.models import forecast_backtest, least_squares_by_group
from stormcart.operators.prices import price_levels


def test_constant_revenue_or_temperature_has_no_correlation(spark):
    # Made-up sales: each day one product sells at one price; another day by day for more.
    day = lambda k: datetime.date(2024, 1, 1) + datetime.timedelta(days=k)
    rows = [(f"flat{p}", "x", day(k), k * 0.1, 0.1 + p / 7) for p in range(40) for k in range(30)]
    rows += [("steady", "x", day(k), 7.1, float(k)) for k in range(30)] + [("rising", "x", day(k), k * 0.1, float(k)) for k in range(30)]
    frame = spark.createDataFrame(rows, "category_name string, city_clean string, capture_date date, avg_temp double, price_gbp double")
    got = {r.category_name: r.correlation for r in temperature_sales_correlation(frame.repartition(13)).collect()}
    assert got.pop("rising") == pytest.approx(1)
    assert len(got) == 41 and set(got.values()) == {None}


def test_constant_regressor_has_no_coefficients(spark):
    random = np.random.default_rng(1)
    rows = []
    for constant in (5.3, 7.1, 12.7, 1e6 + 0.1):
        rows += [(f"c{constant}", float(y), constant, float(x)) for x, y in random.random((50, 2))]
    x = random.random((50, 2)) + 1000
    rows += [("fit", 3 + 2 * a - 5 * b, a, b) for a, b in x.tolist()]
    frame = spark.createDataFrame(rows, "g string, y double, a double, b double").repartition(11)
    got = {r.g: r for r in least_squares_by_group(frame, ["g"], "y", ["a", "b"], ["ca", "cb"]).collect()}
    fit = got.pop("fit")
    assert (fit.intercept, fit.ca, fit.cb) == pytest.approx((3, 2, -5), rel=1e-5) and fit.r2 == pytest.approx(1)
    assert len(got) == 4 and all(r.ca is r.cb is r.intercept is None for r in got.values())


def test_price_levels_equal_a_fit_of_all_prices(spark):
    """Made-up prices; in March the reference shares nothing with Isle and Far, and in April it sells nothing."""
    random = np.random.default_rng(2)
    month = lambda m: datetime.date(2024, m, 1)
    rows = [
        (shop, f"item{i}", "food", float(p), month(m) + datetime.timedelta(days=int(d)))
        for m in (1, 2, 3, 4)
        for shop in (["Big", "Big", "Mid", "Few"] if m < 4 else ["Mid", "Few"])
        for i, p, d in zip(random.integers(0, 12, 9), random.random(9) + 0.5, random.integers(0, 28, 9))
    ]
    rows += [(shop, "rare", "food", p, month(3)) for shop, p in (("Isle", 2.0), ("Far", 3.0))]
    rows += [("Big", "free", "food", p, month(1)) for p in (0.0, -1.0, float("inf"))] + [("Big", "item1", "drink", 9.0, month(1))]
    frame = spark.createDataFrame(rows, "supermarket_name string, product_name string, category_name string, price_gbp double, capture_date date")
    got = {(r.month, r.supermarket_name): r for r in price_levels(frame.repartition(7)).collect()}
    wanted = set()
    for m in (1, 2, 3, 4):
        prices = {}
        for shop, item, category, price, date in rows:
            if date.month == m and 0 < price < float("inf"):
                prices.setdefault((shop, (category, item)), []).append(price)
        shops, items = sorted({s for s, _ in prices}), sorted({i for _, i in prices})
        design = np.zeros((len(prices), len(shops) + len(items)))
        for k, (s, i) in enumerate(prices):
            design[k, shops.index(s)] = design[k, len(shops) + items.index(i)] = 1
        fit = np.linalg.lstsq(design, np.log([np.mean(p) for p in prices.values()]), rcond=None)[0]
        for k, shop in enumerate(shops):
            found = got[month(m), shop]
            wanted.add((month(m), shop))
            assert found.n_items == sum(s == shop for s, _ in prices)
            if m == 4 or shop in ("Isle", "Far"):
                assert found.price_level is None
            else:
                assert found.price_level == pytest.approx(100 * np.exp(fit[k] - fit[shops.index("Big")]))
    assert got.keys() == wanted
    assert price_levels(frame.limit(0)).count() == 0


def test_backtest_equals_fits_of_earlier_points(spark):
    """Made-up sales of a category that depends on the weather, and of one sold in constant rain."""
    random = np.random.default_rng(3)
    rows = []
    for k in range(70):
        date = datetime.date(2024, 1, 3) + datetime.timedelta(days=k)
        for city in ("a", "b"):
            temp, rain = (float(x) for x in random.random(2) * 20)
            rows.append(("soup", city, date, int(40 - temp + random.integers(0, 9)), temp, rain, int(date.weekday() > 4)))
            rows.append(("tea", city, date, int(random.integers(0, 9)), temp, 0.1, int(date.weekday() > 4)))
    schema = "category_name string, city_clean string, capture_date date, quantity long, avg_temp double, precipitation double, is_weekend int"
    got = {(r.category_name, r.week_start): r for r in forecast_backtest(spark.createDataFrame(rows, schema).repartition(5)).collect()}
    starts = sorted({r[2] - datetime.timedelta(days=r[2].weekday()) for r in rows})
    assert got.keys() == {(c, s) for c in ("soup", "tea") for s in starts}
    for (category, start), found in got.items():
        own = [r for r in rows if r[0] == category]
        before = np.array([[1, r[6], r[4], r[5], r[3]] for r in own if r[2] < start], dtype=float).reshape(-1, 5)
        week = np.array([[1, r[6], r[4], r[5], r[3]] for r in own if 0 <= (r[2] - start).days < 7], dtype=float)
        assert (found.n_train, found.n_test) == (len(before), len(week))
        for error, used in ((found.mae_weather, 4), (found.mae_plain, 2)):
            if len(before) < 30 or (category == "tea" and used == 4):
                assert error is None
            else:
                fit = np.linalg.lstsq(before[:, :used], before[:, 4], rcond=None)[0]
                assert error == pytest.approx(np.abs(week[:, :used] @ fit - week[:, 4]).mean())
