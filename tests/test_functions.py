"""Edge cases of the column functions and the daily weather rules, on literal rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stormcart.functions import columns as C
from stormcart.operators.weather import daily_weather
from stormcart.sources.schemas import WEATHER_SCHEMA


def one(spark, expr, schema, row):
    return spark.createDataFrame([row], schema).select(expr.alias("v")).first()["v"]


@pytest.mark.parametrize(
    "p, expected",
    [((51.0, 0.0, 52.0, 0.0), 111.1949), ((0.0, 0.0, 0.0, 180.0), 20015.0868), ((53.5, -2.2, 53.5, -2.2), 0.0)],
)
def test_haversine_known_distances(spark, p, expected):
    got = one(spark, C.haversine_km("a", "b", "c", "d"), "a double, b double, c double, d double", p)
    assert got == pytest.approx(expected, abs=1e-4)


def test_quantity_is_a_ceiling_in_double_precision_and_null_on_zero(spark):
    df = spark.createDataFrame([(2.10, 0.70), (3.0, 0.0), (1.0, 0.5)], "p double, u double")
    got = [r["q"] for r in df.select(C.derive_quantity("p", "u").alias("q")).collect()]
    assert got == [4, None, 2]


def test_packed_texts_come_back_unchanged(spark):
    # Made-up texts for the test, some with the characters that packing itself uses.
    rows = [("Tea", "", None), (None, None, None), ("", "", ""), ("\x01", "\x00", "\x01b\x00a"), ("a\x00", "b", "é \x01a"), ("a", "\x00b", "é \x01a")]
    df = spark.createDataFrame(rows, "a string, b string, c string").select("*", C.pack_texts("a", "b", "c").alias("p"))
    got = df.select("p", *[C.unpack_text("p", i) for i in range(3)]).collect()
    assert [tuple(r)[1:] for r in got] == rows and len({r["p"] for r in got}) == len(rows)


def test_weekend_flag_and_day_name(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 5),), (dt.date(2024, 1, 6),), (None,)], "d date")
    rows = df.select(C.is_weekend("d").alias("w"), C.day_name("d").alias("n")).collect()
    assert [r["w"] for r in rows] == [0, 1, 0]
    assert [r["n"] for r in rows] == ["Fri", "Sat", None]


def test_temperature_bands_and_rain(spark):
    df = spark.createDataFrame([(10.0,), (10.1,), (19.9,), (20.0,), (None,)], "t double")
    bands = [r["b"] for r in df.select(C.temp_category("t").alias("b")).collect()]
    assert bands == ["Cold", "Mild", "Mild", "Hot", "Mild"]
    rain = [r["r"] for r in df.select(C.rain_category(F.col("t") - 10.0).alias("r")).collect()]
    assert rain == ["Dry", "Rainy", "Rainy", "Rainy", "Dry"]


def test_compact_date_rejects_impossible_days(spark):
    df = spark.createDataFrame([(20240131,), (20240230,), (20241301,)], "d int")
    got = [r["v"] for r in df.select(C.parse_compact_date("d").alias("v")).collect()]
    assert got == [dt.date(2024, 1, 31), None, None]


def test_fixed_width_blank_numbers_are_null_and_text_is_empty(spark):
    line = f"{'UKE00000001':<11} {'':>8} {'0.4871':>9} {'-999.9':>6} {'':<2} {'':<30}"
    df = spark.createDataFrame([(line,)], "line string")
    r = df.select(
        C.fixed_field("line", 13, 8, "float").alias("lat"),
        C.fixed_field("line", 32, 6, "float").alias("elev"),
        C.fixed_field("line", 39, 2).alias("state"),
        C.fixed_field("line", 100, 5).alias("beyond"),
    ).first()
    assert r["lat"] is None and r["elev"] == pytest.approx(-999.9) and r["state"] == "" and r["beyond"] == ""


def _readings(spark, rows):
    full = [(s, d, e, v, None, None, "E", None) for s, d, e, v in rows]
    return spark.createDataFrame(full, WEATHER_SCHEMA)


def test_daily_weather_midpoint_is_rounded_on_the_double(spark):
    # Made-up readings: TMAX 3.4 and TMIN 3.3 degrees give a midpoint of 3.3499999...
    d = daily_weather(_readings(spark, [("S1", 20240101, "TMAX", 34), ("S1", 20240101, "TMIN", 33)])).first()
    assert d["tavg"] == 3.3 and d["prcp"] == 0.0 and d["rain_category"] == "Dry" and d["temp_category"] == "Cold"


def test_daily_weather_averages_repeats_and_keeps_other_element_days(spark):
    rows = [
        ("S1", 20240101, "TMAX", 100),
        ("S1", 20240101, "TMAX", 200),
        ("S2", 20240101, "SNWD", 40),
        ("S3", 20240230, "PRCP", 5),
    ]
    got = {r["station_id"]: r for r in daily_weather(_readings(spark, rows)).collect()}
    assert got["S1"]["tmax"] == 15.0 and got["S1"]["tavg"] is None
    s2 = got["S2"]
    assert (s2["tmax"], s2["tmin"], s2["tavg"], s2["prcp"], s2["temp_category"], s2["rain_category"]) == (
        None, None, None, 0.0, "Mild", "Dry",
    )
    assert got["S3"]["date"] is None and got["S3"]["prcp"] == 0.5 and got["S3"]["rain_category"] == "Rainy"


def test_utc_date_ignores_session_time_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.sql("SELECT TIMESTAMP'2024-01-02 03:00:00 UTC' AS ts")
        assert df.select(C.utc_date("ts").alias("d")).first()["d"] == dt.date(2024, 1, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
