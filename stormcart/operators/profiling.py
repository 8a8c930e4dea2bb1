"""Data-quality profiling: null counts, duplicate counts and repeatable previews.

Every profile is one aggregation pass per table (null counts of all columns at once)
plus one de-duplicating pass for duplicates, returned as tables rather than printed.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormcart.functions.columns import pack_texts, percent, unpack_text

#: Holds how often a row occurs, in tables that keep each distinct row once.
COPIES = "_copies"

#: Holds all texts of a row while it is shuffled.
TEXTS = "_texts"

#: Rows with this many copies are added up before a shuffle.
MANY_COPIES = 10_000

#: About so many rows are compared in one task, however large the table is.
ROWS_PER_TASK = 500_000


def row_count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def _distinct_rows(df: DataFrame) -> F.Column:
    """Distinct whole rows (NULLs equal to NULLs, NaN to NaN), as one aggregate."""
    return F.count_distinct(F.struct(*[F.col(f"`{c}`") for c in df.columns]))


def _common_rows(df: DataFrame) -> tuple[list[int], int]:
    """Hashes of the rows that a table holds over and over (at most a thousand, mostly none), and the number of other rows."""
    hashed = df.select(F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]).alias("row"))
    top, total = hashed.agg(F.expr("approx_top_k(row, 1000, 10000)"), F.count(F.lit(1))).first()
    common = [found for found in top if found["count"] >= MANY_COPIES]
    return [found["item"] for found in common], total - sum(found["count"] for found in common)


def count_copies(df: DataFrame, together: Sequence[str] | None = None) -> DataFrame:
    """Each distinct whole row once (NULLs equal, NaNs equal), with its number of copies.

    Rows are shuffled as they are: most occur once, and looking for copies before the shuffle
    would hold all rows of a file part in memory. Only rows that repeat without end are added up
    inside each map task first, so that they never gather in one task. ``together`` names the
    columns by whose values the result is partitioned. Large tables are dealt to as many tasks as
    they have rows for, so that a task's memory doesn't grow with the table. On the way, a row's
    texts are one text, which makes the shuffle smaller.
    """
    columns = [F.col(f"`{c}`") for c in df.columns]
    texts = [c for c, kind in df.dtypes if kind == "string" and c not in (together or [])]
    packed = [F.col(f"`{c}`") for c in df.columns if c not in texts] + ([pack_texts(*[F.col(f"`{c}`") for c in texts]).alias(TEXTS)] if texts else [])
    rows = df.withColumn(COPIES, F.lit(1).cast("long"))
    # Floating-point columns are left out, as equal numbers can have several forms (0.0, -0.0).
    together = together or [f"`{c}`" for c, kind in df.select(*packed).dtypes if kind not in ("double", "float")]
    if not together:
        return df.groupBy(*columns).agg(F.count(F.lit(1)).alias(COPIES))
    common, others = _common_rows(df)
    if common:
        is_common = F.xxhash64(*columns).isin(common)
        combined = df.where(is_common).groupBy(*columns).agg(F.count(F.lit(1)).alias(COPIES))
        rows = combined.unionByName(rows.where(~is_common))
    rows = rows.select(*packed, COPIES)
    tasks = math.ceil(others / ROWS_PER_TASK)
    dealt = rows.repartition(tasks, *together) if tasks > 1 else rows.repartition(*together)
    counted = dealt.groupBy(*[F.col(f"`{c}`") for c in rows.columns if c != COPIES]).agg(F.sum(COPIES).alias(COPIES))
    unpacked = {c: unpack_text(TEXTS, i).alias(c) for i, c in enumerate(texts)}
    return counted.select(*[unpacked.get(c, F.col(f"`{c}`")) for c in df.columns], COPIES)


def null_profile(df: DataFrame, table_name: str | None = None, with_duplicates: bool = False) -> DataFrame:
    """One row per column: row_count, null_count and null_pct (NaN is a value, not NULL).

    With ``with_duplicates`` the table's surplus whole-row copies are added to every
    row, computed in the same aggregation. A table from ``count_copies`` is profiled as
    the rows that it stands for, without another shuffle of them.
    """
    counted = COPIES in df.columns
    cols = [c for c in df.columns if c != COPIES]

    def rows_where(condition: F.Column) -> F.Column:
        return F.coalesce(F.sum(F.when(condition, F.col(COPIES))), F.lit(0)) if counted else F.count_if(condition)

    distinct = F.count(F.lit(1)) if counted else _distinct_rows(df)
    extra = [distinct.alias("_distinct")] if with_duplicates else []
    wide = df.agg(
        rows_where(F.lit(True)).alias("_rows"),
        *[rows_where(F.col(f"`{c}`").isNull()).alias(f"_n{i}") for i, c in enumerate(cols)],
        *extra,
    )
    stack = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count")) for i, c in enumerate(cols)])
    )
    keep = ["_distinct"] if with_duplicates else []
    long = wide.select(F.col("_rows").alias("row_count"), *keep, stack.alias("_s")).select(
        "row_count", *keep, "_s.column_name", "_s.null_count"
    )
    out = long.select(
        "column_name",
        F.col("row_count").cast("long").alias("row_count"),
        F.col("null_count").cast("long").alias("null_count"),
        percent("null_count", F.when(F.col("row_count") > 0, F.col("row_count"))).alias("null_pct"),
        *([(F.col("row_count") - F.col("_distinct")).cast("long").alias("duplicate_rows")] if with_duplicates else []),
    )
    if table_name is not None:
        out = out.select(F.lit(table_name).alias("table_name"), "*")
    return out


def null_profile_wide(df: DataFrame) -> DataFrame:
    """Two rows, ``null_count`` and ``null_pct``, one double column per input column."""
    cols = df.columns
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in cols],
    )
    total = F.when(F.col("_rows") > 0, F.col("_rows"))
    count_row = counts.select(F.lit("null_count").alias("metric"), *[F.col(f"`{c}`").cast("double").alias(c) for c in cols])
    pct_row = counts.select(F.lit("null_pct").alias("metric"), *[percent(F.col(f"`{c}`"), total).alias(c) for c in cols])
    return count_row.unionByName(pct_row)


def duplicate_count(df: DataFrame, table_name: str | None = None) -> DataFrame:
    """row_count, distinct whole rows (NULLs and NaNs equal) and the surplus copies."""
    out = df.agg(F.count(F.lit(1)).alias("_rows"), _distinct_rows(df).alias("_distinct")).select(
        F.col("_rows").cast("long").alias("row_count"),
        F.col("_distinct").cast("long").alias("distinct_rows"),
        (F.col("_rows") - F.col("_distinct")).cast("long").alias("duplicate_rows"),
    )
    if table_name is not None:
        out = out.select(F.lit(table_name).alias("table_name"), "*")
    return out


def quality_report(stages: Sequence[tuple[str, str, DataFrame]]) -> DataFrame:
    """Null profile and duplicate count of each (stage, table name, table), one row per column."""
    out = None
    for stage, name, df in stages:
        prof = null_profile(df, with_duplicates=True)
        prof = prof.select(F.lit(stage).alias("stage"), F.lit(name).alias("table_name"), *prof.columns)
        out = prof if out is None else out.unionByName(prof)
    return out


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Null profile of several tables, stacked."""
    out = None
    for name, df in tables.items():
        p = null_profile(df, name)
        out = p if out is None else out.unionByName(p)
    return out


def duplicate_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    out = None
    for name, df in tables.items():
        p = duplicate_count(df, name)
        out = p if out is None else out.unionByName(p)
    return out


def preview(df: DataFrame, n: int = 5, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows in a repeatable order (all columns, ascending, NULLs first)."""
    cols = list(order_by) if order_by else df.columns
    return df.orderBy(*[F.col(f"`{c}`").asc_nulls_first() for c in cols]).limit(n)
