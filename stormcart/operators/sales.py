"""Sales cleaning and preparation.

Cleaning keeps one copy of rows equal in every column (nulls equal) and then drops
rows with a NULL, or NaN in a numeric column. The two steps commute - whether a row
is incomplete is the same for all its copies - so the filter runs first and the
de-duplicating shuffle carries fewer rows. Values are never trimmed or re-cased.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stormcart.functions.columns import (
    day_name,
    derive_quantity,
    is_weekend,
    normalize_key,
)
from stormcart.operators.keys import (
    BUCKET,
    DEFAULT_ROWS_PER_BUCKET,
    PLACE,
    in_buckets,
    number_places,
    number_rows_by_key,
    with_places,
)
from stormcart.operators.profiling import COPIES, count_copies


def incomplete(df: DataFrame) -> F.Column:
    """True when any column is NULL, or NaN in a floating-point column."""
    checks = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            checks.append(c.isNull() | F.isnan(c))
        else:
            checks.append(c.isNull())
    out = F.lit(False)
    for chk in checks:
        out = out | chk
    return out


def drop_null_rows(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Drop a row when any (or any ``subset``) column is NULL or NaN."""
    return df.na.drop(how="any", subset=subset)


def fill_nulls(df: DataFrame, values: dict) -> DataFrame:
    """Replace NULLs column by column, e.g. ``{"prcp": 0.0}``."""
    return df.fillna(values)


def distinct_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct combinations of ``columns`` (one shuffle, partial de-duplication per task)."""
    return df.select(*columns).distinct()


def clean_sales(sales: DataFrame) -> DataFrame:
    """One copy of each distinct complete sales row.

    A row that is delivered over and over never gathers in one task (see ``count_copies``).
    """
    return count_copies(drop_null_rows(sales)).drop(COPIES)


def count_and_place(sales: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Each distinct sales row with its number of copies and its place among its day's sales.

    One shuffle of the sales serves both. The complete rows of a bucket have the first places,
    so ``prepare_sales`` can number them without moving them again.
    """
    bucketed = in_buckets(sales, "capture_date", sales.columns, rows_per_bucket)
    counted = count_copies(bucketed, together=["capture_date", BUCKET])
    order = [incomplete(sales), *[F.col(c).asc_nulls_first() for c in sales.columns]]
    return with_places(counted, "capture_date", order)


def kept_rows(counted: DataFrame) -> DataFrame:
    """The rows that cleaning keeps, from sales whose copies are counted already."""
    return drop_null_rows(counted.drop(COPIES))


def sales_city_keys(sales: DataFrame) -> DataFrame:
    """Distinct normalized cities of the sales cleaning keeps.

    De-duplication never removes a city (every copy has the same city), so the keys
    come from the complete rows directly, without the de-duplicating shuffle.
    """
    return drop_null_rows(sales).select(normalize_key("city").alias("city_clean")).distinct()


def sales_city_days(sales: DataFrame) -> DataFrame:
    """Distinct (city_clean, capture_date) of the sales cleaning keeps, without de-duplicating."""
    return (
        drop_null_rows(sales)
        .select(normalize_key("city").alias("city_clean"), F.col("capture_date"))
        .distinct()
    )


def expand_copies(df: DataFrame, count_col: str, chunk: int = 1_000_000) -> DataFrame:
    """Repeat each row ``count_col`` times (0 drops it), without gathering copies in one task.

    Counts are split into chunks of at most ``chunk`` copies; chunks are spread over the
    cluster by a round-robin repartition before each is expanded.
    """
    cols = [c for c in df.columns if c != count_col]
    n = F.col(count_col)
    chunks = df.where(n > 0).select(
        *cols,
        n.alias("_n"),
        F.explode(F.sequence(F.lit(0), F.floor((n - 1) / F.lit(chunk)).cast("long"))).alias("_chunk"),
    )
    size = F.least(F.lit(chunk).cast("long"), F.col("_n") - F.col("_chunk") * F.lit(chunk))
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = chunks.select(*cols, size.alias("_size")).repartition(parts)
    return spread.select(*cols, F.explode(F.sequence(F.lit(1), F.col("_size"))).alias("_copy")).drop("_copy")


def sales_rejects(sales: DataFrame) -> DataFrame:
    """The rows cleaning removes, each with its reason (see ``rejected_rows``)."""
    return rejected_rows(count_copies(sales))


def rejected_rows(counted: DataFrame) -> DataFrame:
    """The rows cleaning removes, from sales whose copies are counted already.

    The first copy is the one cleaning would keep: it
    is rejected as ``incomplete`` when it has a NULL or NaN. Every further copy is a
    ``duplicate``.
    """
    cols = [c for c in counted.columns if c != COPIES]
    bad = incomplete(counted.select(*cols))
    per_reason = F.array(
        F.struct(F.lit("duplicate").alias("reason"), (F.col(COPIES) - 1).alias("_n")),
        F.struct(F.lit("incomplete").alias("reason"), F.when(bad, F.lit(1)).otherwise(F.lit(0)).cast("long").alias("_n")),
    )
    tagged = counted.select(*cols, F.explode(per_reason).alias("_r")).select(*cols, "_r.reason", "_r._n")
    return expand_copies(tagged, "_n")


def with_sale_attributes(clean: DataFrame) -> DataFrame:
    """Quantity, weekday name, weekend flag and the normalized city key."""
    return clean.select(
        "*",
        derive_quantity("price_gbp", "price_unit_gbp").alias("quantity"),
        day_name("capture_date").alias("day_name"),
        is_weekend("capture_date").alias("is_weekend"),
        normalize_key("city").alias("city_clean"),
    )


def prepare_sales(clean: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Cleaned sales with derived columns and ``transc_id`` numbered by capture date.

    Sales that have their places already (``count_and_place``, written) are not shuffled again.
    """
    columns = [c for c in clean.columns if c not in (BUCKET, PLACE)]
    if PLACE in clean.columns:
        numbered = number_places(clean, "capture_date", "transc_id", "transc_")
    else:
        numbered = number_rows_by_key(clean, "capture_date", columns, "transc_id", "transc_", rows_per_bucket=rows_per_bucket)
    enriched = with_sale_attributes(numbered)
    return enriched.select(*[c for c in enriched.columns if c != "transc_id"], "transc_id")
