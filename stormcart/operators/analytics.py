"""Analyses of weather-enriched sales and of the cleaned sales themselves.

All of them are grouped aggregations with map-side partial aggregation, so a hot
city, chain or category is pre-aggregated inside every task before the shuffle.
Money is summed as integer pence, which keeps totals exact and order-independent.
Windows only ever run over already-aggregated tables (one row per group and day).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stormcart.functions.columns import pence, utc_date


def _sales_measures(with_units: bool = True) -> list:
    out = [F.count(F.lit(1)).alias("n_sales")]
    if with_units:
        out.append(F.sum("quantity").cast("long").alias("units"))
    out.append(F.sum(pence("price_gbp")).cast("long").alias("revenue_pence"))
    return out


def sales_by(silver: DataFrame, keys: Sequence[str], with_units: bool = True) -> DataFrame:
    """Rows, units and revenue per group of ``keys``."""
    return silver.groupBy(*keys).agg(*_sales_measures(with_units))


def sales_by_rain(silver: DataFrame) -> DataFrame:
    return sales_by(silver, ["category_name", "rain_category"])


def sales_by_temp_band(silver: DataFrame) -> DataFrame:
    return sales_by(silver, ["category_name", "temp_category"])


def weekend_rain_sales(silver: DataFrame) -> DataFrame:
    """Revenue per city-day, split by weekend and rain."""
    agg = silver.groupBy("is_weekend", "rain_category").agg(
        F.count(F.lit(1)).alias("n_sales"),
        F.sum(pence("price_gbp")).cast("long").alias("revenue_pence"),
        F.countDistinct("city_clean", "capture_date").alias("n_city_days"),
    )
    return agg.select(
        "is_weekend",
        "rain_category",
        "n_sales",
        "revenue_pence",
        F.col("n_city_days").cast("long").alias("n_city_days"),
        F.try_divide(F.col("revenue_pence").cast("double"), F.col("n_city_days")).alias("revenue_per_city_day"),
    )


def city_daily_sales(silver: DataFrame) -> DataFrame:
    """Daily sales of each city with that day's weather."""
    return silver.groupBy("city_clean", "capture_date").agg(
        *_sales_measures(True),
        F.max("avg_temp").alias("avg_temp"),
        F.max("precipitation").alias("precipitation"),
        F.max("rain_category").alias("rain_category"),
    )


def rolling_revenue(silver: DataFrame, key: str = "category_name", days: int = 7) -> DataFrame:
    """Daily revenue per ``key`` and its sum over the ``days`` calendar days ending that day."""
    daily = silver.groupBy(key, "capture_date").agg(F.sum(pence("price_gbp")).cast("long").alias("revenue_pence"))
    w = Window.partitionBy(key).orderBy(F.unix_date("capture_date")).rangeBetween(-(days - 1), 0)
    return daily.select(
        key, "capture_date", "revenue_pence", F.sum("revenue_pence").over(w).cast("long").alias(f"revenue_{days}d_pence")
    )


def rain_lag_sales(silver: DataFrame, city_weather: DataFrame) -> DataFrame:
    """Sales per category split by the city's rain on the day before the sale."""
    prev = city_weather.where(F.col("date").isNotNull()).select(
        F.col("city_clean").alias("_p_city"),
        F.date_add("date", 1).alias("_p_next"),
        F.col("rain_category").alias("prev_rain_category"),
    )
    joined = silver.join(
        prev, (silver["city_clean"] == prev["_p_city"]) & (silver["capture_date"] == prev["_p_next"]), "inner"
    )
    return sales_by(joined, ["category_name", "prev_rain_category"], with_units=False)


def category_rain_uplift(silver: DataFrame) -> DataFrame:
    """Units per city-day on rainy versus dry days, per category.

    Raw totals mostly reflect how many rainy and dry days there were; averaging over
    the city-days on which the category sold isolates the weather effect.
    """
    city_days = silver.groupBy("category_name", "city_clean", "capture_date", "rain_category").agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).alias("_units")
    )
    rainy = F.col("rain_category") == "Rainy"
    per = city_days.groupBy("category_name").agg(
        F.count_if(rainy).alias("rainy_city_days"),
        F.count_if(~rainy).alias("dry_city_days"),
        F.avg(F.when(rainy, F.col("_units"))).alias("units_per_rainy_day"),
        F.avg(F.when(~rainy, F.col("_units"))).alias("units_per_dry_day"),
    )
    return per.withColumn(
        "rain_uplift_pct",
        F.try_divide(F.col("units_per_rainy_day") - F.col("units_per_dry_day"), F.col("units_per_dry_day")) * F.lit(100.0),
    )


def pearson(x: str, y: str) -> F.Column:
    """Pearson correlation; NULL with fewer than two points or a constant side."""
    varies = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))  # merged deviations of equal values need not be exactly 0
    return F.when(varies, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)))


def temperature_sales_correlation(silver: DataFrame, by: Sequence[str] = ("category_name",)) -> DataFrame:
    """Correlation of a city-day's mean temperature with its revenue, per ``by`` group."""
    by = list(by)
    points = (
        silver.groupBy(*by, "city_clean", "capture_date")
        .agg(F.max("avg_temp").alias("_x"), F.sum(pence("price_gbp")).cast("double").alias("_y"))
        .where(F.col("_x").isNotNull())
    )
    return points.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_points"),
        F.when(F.count(F.lit(1)) >= 2, pearson("_x", "_y")).alias("correlation"),
    )


def sampled_sales_by_rain(silver_rows: DataFrame, fraction_denominator: int = 10, exclude: Sequence[str] = ("transc_id",)) -> DataFrame:
    """Sales by category and rain estimated from a repeatable 1-in-N sample.

    A row is sampled when the hash of its values (excluding ``exclude``) falls in one
    of N buckets, so reruns and recomputed partitions keep exactly the same rows.
    """
    cols = [c for c in silver_rows.columns if c not in exclude]
    sample = silver_rows.where(F.pmod(F.xxhash64(*cols), F.lit(fraction_denominator)) == 0)
    n = fraction_denominator
    return sample.groupBy("category_name", "rain_category").agg(
        (F.count(F.lit(1)) * n).cast("long").alias("est_sales"),
        (F.sum(pence("price_gbp")) * n).cast("long").alias("est_revenue_pence"),
    )


# ---------------------------------------------------------------------------
# Analyses of cleaned sales (no weather needed)
# ---------------------------------------------------------------------------


def late_arrival_report(sales: DataFrame) -> DataFrame:
    """Per capture day: rows, rows landed more than a day late, and the longest delay."""
    from stormcart.functions.columns import utc_date

    delay = F.datediff(utc_date("loaded_at"), F.col("capture_date"))
    return (
        sales.where(F.col("capture_date").isNotNull())
        .select("capture_date", delay.alias("_d"))
        .groupBy("capture_date")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.col("_d") > 1).alias("n_late"),
            F.max("_d").cast("int").alias("max_delay_days"),
        )
    )


def supermarket_price_comparison(clean: DataFrame) -> DataFrame:
    """Shelf price of each product at each chain, ranked within products sold by 2+ chains."""
    # Ranked on the exact decimal mean, so equal means tie whatever the summation order.
    per = clean.groupBy("product_name", "supermarket_name").agg(
        F.count(F.lit(1)).alias("n_captures"),
        F.min("price_gbp").alias("min_price"),
        F.avg("price_gbp").alias("avg_price"),
        (F.sum(F.col("price_gbp").cast("decimal(38,10)")) / F.count(F.lit(1))).alias("_exact_avg"),
    )
    by_product = Window.partitionBy("product_name")
    ranked = per.withColumn("_chains", F.count(F.lit(1)).over(by_product)).where(F.col("_chains") >= 2)
    return ranked.select(
        "product_name",
        "supermarket_name",
        "n_captures",
        "min_price",
        "avg_price",
        F.dense_rank().over(Window.partitionBy("product_name").orderBy("_exact_avg")).cast("int").alias("price_rank"),
    )


def product_price_changes(clean: DataFrame) -> DataFrame:
    """Days on which a product's lowest daily shelf price at a chain changed."""
    daily = clean.groupBy("product_name", "supermarket_name", "capture_date").agg(F.min("price_gbp").alias("price"))
    w = Window.partitionBy("product_name", "supermarket_name").orderBy("capture_date")
    with_prev = daily.select(
        "*",
        F.lag("capture_date").over(w).alias("prev_date"),
        F.lag("price").over(w).alias("prev_price"),
    )
    changed = with_prev.where(F.col("prev_date").isNotNull() & (F.col("price") != F.col("prev_price")))
    return changed.select(
        "product_name",
        "supermarket_name",
        "capture_date",
        "prev_date",
        "prev_price",
        "price",
        F.try_divide((F.col("price") - F.col("prev_price")) * F.lit(100.0), F.col("prev_price")).alias("change_pct"),
    )


def monthly_unit_price_index(clean: DataFrame) -> DataFrame:
    """Mean price per unit by category, unit and month (unit price above 0 only)."""
    return (
        clean.where(F.col("price_unit_gbp") > 0)
        .groupBy("category_name", "unit", F.trunc("capture_date", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("n_captures"), F.avg("price_unit_gbp").alias("avg_unit_price"))
    )


def approx_distinct_products(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct products per chain (relative error ``rsd``)."""
    return clean.groupBy("supermarket_name").agg(
        F.approx_count_distinct("product_name", rsd).cast("long").alias("approx_products"),
        F.count(F.lit(1)).alias("n_sales"),
    )


def approx_price_quantiles(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of shelf price per category (rank error <= n / accuracy)."""
    q = F.percentile_approx("price_gbp", [0.5, 0.9], accuracy)
    return clean.groupBy("category_name").agg(q.alias("_q"), F.count(F.lit(1)).alias("n_sales")).select(
        "category_name", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), "n_sales"
    )


def top_products(clean: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most captured products, ranked by count then name.

    Counts are exact: a grouped count with map-side combining is one shuffle of at
    most one row per product and task, and the top-k is taken per partition before
    the final merge, so the exact answer costs no more than a sketch would.
    """
    counts = clean.groupBy("product_name").agg(F.count(F.lit(1)).alias("approx_count"))
    top = counts.orderBy(F.col("approx_count").desc(), F.col("product_name").asc()).limit(k)
    w = Window.orderBy(F.col("approx_count").desc(), F.col("product_name").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "product_name", "approx_count")


def like_for_like_inflation(clean: DataFrame) -> DataFrame:
    """Monthly price change per category over items that one supermarket sold in both months.

    An item's monthly price is its mean shelf price; ratios to the month before are averaged
    geometrically. The index starts at 100 and is null from the first later month without such
    items. Windows run over items' months and then over categories' months.
    """
    item = ["category_name", "product_name", "supermarket_name"]
    month = F.trunc("capture_date", "month")
    prices = clean.where("price_gbp > 0").groupBy(*item, month.alias("month")).agg(F.avg("price_gbp").alias("price"))
    before = Window.partitionBy(*item).orderBy("month")
    ratio = F.when(F.lag("month").over(before) == F.add_months("month", -1), F.ln(F.col("price") / F.lag("price").over(before)))
    months = prices.withColumn("change", ratio).groupBy("category_name", "month").agg(
        F.count("change").alias("n_matched"), F.avg("change").alias("change")
    )
    past = Window.partitionBy("category_name").orderBy("month")
    broken = F.count_if(F.col("change").isNull()).over(past) > 1  # the first month has no change either
    return months.select(
        "category_name", "month", "n_matched", F.exp("change").alias("price_ratio"),
        F.when(~broken, 100 * F.exp(F.coalesce(F.sum("change").over(past), F.lit(0.0)))).alias("price_index"),
    )


def redelivered_sales(clean: DataFrame) -> DataFrame:
    """Per delivery date, how many sales equal one delivered on an earlier date, and their revenue.

    Equal sales of one delivery are counted in one row before they are compared across
    deliveries, so a sale sent over and over never gathers in one task.
    """
    sale = [c for c in clean.columns if c != "loaded_at"]
    counted = clean.groupBy(*sale, utc_date("loaded_at").alias("delivery_date")).agg(F.count("*").alias("n"))
    first = F.min("delivery_date").over(Window.partitionBy(*sale))
    resent = F.when(F.col("delivery_date") > F.col("first_date"), F.col("n")).otherwise(0)
    return counted.withColumn("first_date", first).groupBy("delivery_date").agg(
        F.sum("n").alias("n_sales"), F.sum(resent).alias("n_resent"), F.sum(resent * pence("price_gbp")).alias("resent_pence")
    )


DASHBOARD_KEYS = ("month", "category_name", "supermarket_name", "temp_category", "rain_category")


def sales_dashboard(fact: DataFrame, dates: DataFrame, products: DataFrame, supermarkets: DataFrame) -> DataFrame:
    """Sales and city-days by month, category, supermarket, temperature and rain, with all subtotals.

    Facts are added up per city-day first. What was sold on a city-day is then in one row, so that its
    categories and supermarkets are told apart there for each of the 32 combinations of columns, and
    only totals are shuffled. A column left out of a subtotal is null.
    """
    sold = (
        fact.join(dates.select("date_id", F.trunc("full_date", "month").alias("month")), "date_id")
        .join(products.select("product_id", "category_name"), "product_id")
        .join(supermarkets.select("supermarket_id", "supermarket_name"), "supermarket_id")
        .groupBy(*DASHBOARD_KEYS, "station_id", "date_id")
        .agg(*_sales_measures())
    )
    measures = ["n_sales", "units", "revenue_pence"]
    city_days = sold.groupBy("station_id", "date_id").agg(F.collect_list(F.struct(*DASHBOARD_KEYS, *measures)).alias("sold"))
    combined = city_days.select("*", F.explode(F.sequence(F.lit(0), F.lit(2 ** len(DASHBOARD_KEYS) - 1))).alias("combination"))

    def kept(row: Column) -> Column:
        """The columns of a combination; its number has a bit for each."""
        bit = F.col("combination").bitwiseAND
        return F.struct(*[F.when(bit(2**i) != 0, row[key]).alias(key) for i, key in enumerate(DASHBOARD_KEYS)])

    a_day = F.when(F.col("station_id").isNotNull() & F.col("date_id").isNotNull(), 1).cast("long")
    no_sales = [F.lit(None).cast("long").alias(m) for m in measures]
    sales = F.transform("sold", lambda row: F.struct(kept(row).alias("key"), *[row[m].alias(m) for m in measures], F.lit(0).cast("long").alias("city_days")))
    days = F.transform(F.array_distinct(F.transform("sold", kept)), lambda key: F.struct(key.alias("key"), *no_sales, a_day.alias("city_days")))
    totals = combined.select("combination", F.inline(F.concat(sales, days))).groupBy("combination", *[f"key.{k}" for k in DASHBOARD_KEYS])
    return totals.agg(*[F.sum(m).alias(m) for m in [*measures, "city_days"]]).drop("combination")
