"""Identifiers: consecutive, ordered, and independent of partitioning."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from stormcart.operators.keys import number_rows_by_key, number_rows_sorted


def _num(s: str) -> int:
    return int(s.split("_")[1])


def test_numbering_by_key_is_consecutive_and_follows_the_key(spark):
    rows = [(dt.date(2024, 1, 1 + (i * 7) % 5), f"item{i:03d}", i % 4) for i in range(200)]
    df = spark.createDataFrame(rows, "d date, name string, v int")
    for parts, per_bucket in ((1, 1_000_000), (7, 3)):
        out = number_rows_by_key(df.repartition(parts), "d", ["name", "v"], "tid", "t_", rows_per_bucket=per_bucket).collect()
        nums = sorted(_num(r["tid"]) for r in out)
        assert nums == list(range(101, 301))
        by_date = sorted((r["d"], _num(r["tid"])) for r in out)
        assert [n for _, n in by_date] == sorted(n for _, n in by_date)


def test_numbering_by_key_is_stable_across_partitionings(spark):
    rows = [(i % 3, f"k{i}") for i in range(60)]
    df = spark.createDataFrame(rows, "g int, name string")
    a = {r["name"]: r["id"] for r in number_rows_by_key(df.repartition(1), "g", ["name"], "id", "x_", rows_per_bucket=4).collect()}
    b = {r["name"]: r["id"] for r in number_rows_by_key(df.repartition(5, "name"), "g", ["name"], "id", "x_", rows_per_bucket=4).collect()}
    assert a == b


def test_sorted_numbering_follows_the_sort_order(spark):
    names = [f"n{i:04d}" for i in range(300)]
    df = spark.createDataFrame([(n,) for n in reversed(names)], "name string").repartition(6)
    out = number_rows_sorted(df, ["name"], "pid", "prod_").collect()
    got = sorted((r["name"], _num(r["pid"])) for r in out)
    assert [n for _, n in got] == list(range(101, 401))


def test_sorted_numbering_with_custom_start(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",)], "name string")
    out = {r["name"]: r["id"] for r in number_rows_sorted(df, ["name"], "id", "market_", start=7).collect()}
    assert out == {"a": "market_7", "b": "market_8", "c": "market_9"}
    assert df.select(F.lit(1)).count() == 3
