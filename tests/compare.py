"""Row-multiset comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

RAW_TABLES = ("retail_sales", "weather_obs", "station_lines", "gazetteer_cities")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, float)):
        return float(v)
    return v


def _key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, f"{v:.6g}"))
        elif v is None:
            out.append((0, ""))
        else:
            out.append((2, str(v)))
    return out


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if a == "NaN" or b == "NaN":
            return a == b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_cols, spark_rows, duck_cols, duck_rows):
    assert list(spark_cols) == list(duck_cols), (spark_cols, duck_cols)
    s = sorted(([_norm(v) for v in r] for r in spark_rows), key=_key)
    d = sorted(([_norm(v) for v in r] for r in duck_rows), key=_key)
    assert len(s) == len(d), f"{len(s)} Spark rows vs {len(d)} reference rows"
    for a, b in zip(s, d):
        assert all(_close(x, y) for x, y in zip(a, b)), f"\nspark {a}\nref   {b}"
