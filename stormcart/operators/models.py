"""Models of daily demand: least-squares fits per group and a weekly forecast.

The least-squares fit never gathers a group's points: one grouped aggregation reduces
each group to its sufficient statistics (counts, sums and cross-products), and only
that one row per group is solved with numpy, inside an Arrow-batched grouped map.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stormcart.functions.columns import day_name
from stormcart.session import materialize


def _stat_name(kind: str, *idx: int) -> str:
    return f"_s_{kind}_" + "_".join(str(i) for i in idx)


def least_squares_by_group(
    points: DataFrame, group_cols: Sequence[str], y: str, xs: Sequence[str], coef_names: Sequence[str], error_names: Sequence[str] = ()
) -> DataFrame:
    """Ordinary least squares ``y = b0 + sum(b_i * x_i)`` for each group.

    Returns ``group_cols``, n_points, intercept, one column per ``coef_names`` and r2
    (1 - residual / total sum of squares). Coefficients are NULL when the fit is not
    unique (a regressor constant or collinear within the group); r2 is NULL when y
    does not vary. ``error_names`` adds the coefficients' classical standard errors, which
    are also NULL when the points leave no freedom.
    """
    group_cols = list(group_cols)
    xs = list(xs)
    k = len(xs)
    number = {c: F.col(c).cast("double") for c in (y, *xs)}
    spread = lambda c: F.min(number[c]) < F.max(number[c])
    aggs = [
        F.count(F.lit(1)).alias("_n"), F.avg(number[y]).alias("_my"), F.var_pop(number[y]).alias("_syy"), spread(y).alias("_vy")
    ]
    for i, x in enumerate(xs):
        aggs += [F.avg(number[x]).alias(_stat_name("x", i)), spread(x).alias(_stat_name("v", i))]
        aggs.append(F.covar_pop(number[x], number[y]).alias(_stat_name("xy", i)))
        for j in range(i, k):
            aggs.append(F.covar_pop(number[x], number[xs[j]]).alias(_stat_name("xx", i, j)))
    stats = points.groupBy(*group_cols).agg(*aggs)

    out_fields = [points.schema[c] for c in group_cols] + [
        T.StructField("n_points", T.LongType()),
        T.StructField("intercept", T.DoubleType()),
        *[T.StructField(c, T.DoubleType()) for c in coef_names],
        T.StructField("r2", T.DoubleType()),
        *[T.StructField(c, T.DoubleType()) for c in error_names],
    ]
    schema = T.StructType(out_fields)
    # Plain values only: the grouped map below is shipped to Python workers by value.
    x_names = [_stat_name("x", i) for i in range(k)]
    v_names = [_stat_name("v", i) for i in range(k)]
    xy_names = [_stat_name("xy", i) for i in range(k)]
    xx_names = {(i, j): _stat_name("xx", i, j) for i in range(k) for j in range(i, k)}
    out_names = [f.name for f in out_fields]
    coef_names = list(coef_names)
    error_names = list(error_names)

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for _, r in pdf.iterrows():
            n = float(r["_n"])
            mx = np.array([r[x_names[i]] for i in range(k)])
            my = r["_my"]
            sxx = np.empty((k, k))
            for i in range(k):
                for j in range(i, k):
                    sxx[i, j] = sxx[j, i] = r[xx_names[(i, j)]]
            sxy = np.array([r[xy_names[i]] for i in range(k)])
            syy = r["_syy"]
            usable = np.array([bool(r[v]) for v in v_names], dtype=bool)
            scale = np.sqrt(np.clip(np.diag(sxx), 0.0, None))
            unique = bool(usable.all()) and n > k
            beta = np.full(k, np.nan)
            r2 = None
            if usable.any():
                idx = np.where(usable)[0]
                corr = sxx[np.ix_(idx, idx)] / np.outer(scale[idx], scale[idx])
                if np.linalg.matrix_rank(corr, tol=1e-9) < len(idx):
                    unique = False
                b_sub = np.linalg.pinv(sxx[np.ix_(idx, idx)]) @ sxy[idx]
                explained = float(b_sub @ sxy[idx])
                if unique:
                    beta = np.linalg.solve(sxx, sxy)
            else:
                explained = 0.0
            if r["_vy"]:
                r2 = explained / syy
                r2 = float(min(1.0, max(0.0, r2))) if abs(r2) < 1.0 + 1e-9 else float(r2)
            out = {c: r[c] for c in group_cols}
            out["n_points"] = int(n)
            if unique:
                out["intercept"] = float(my - beta @ mx)
                for name, b in zip(coef_names, beta):
                    out[name] = float(b)
            else:
                out["intercept"] = None
                for name in coef_names:
                    out[name] = None
            out["r2"] = r2
            freedom = n - k - 1
            errors = [None] * k
            if unique and freedom > 0:
                variance = max(0.0, n * (syy - explained)) / freedom
                errors = [float(x) for x in np.sqrt(variance * np.diag(np.linalg.inv(n * sxx)))]
            out.update(zip(error_names, errors))
            rows.append(out)
        return pd.DataFrame(rows, columns=out_names)

    return stats.groupBy(*group_cols).applyInPandas(solve, schema)


def daily_category_points(silver: DataFrame) -> DataFrame:
    """One point per category, city and day: units sold and that day's weather."""
    return (
        silver.groupBy("category_name", "city_clean", "capture_date")
        .agg(
            F.sum("quantity").alias("units"),
            F.max("avg_temp").alias("avg_temp"),
            F.max("precipitation").alias("precipitation"),
            F.max("is_weekend").alias("is_weekend"),
        )
        .where(F.col("units").isNotNull() & F.col("avg_temp").isNotNull())
    )


def sales_weather_regression(silver: DataFrame) -> DataFrame:
    """Daily category units regressed on temperature, rain and the weekend flag."""
    points = daily_category_points(silver)
    return least_squares_by_group(
        points,
        ["category_name"],
        "units",
        ["avg_temp", "precipitation", "is_weekend"],
        ["coef_temp", "coef_rain", "coef_weekend"],
    )


def category_weather_elasticity(silver: DataFrame) -> DataFrame:
    """Daily units per degree and per millimetre of rain for each category, with standard errors."""
    fitted = least_squares_by_group(
        daily_category_points(silver),
        ["category_name"],
        "units",
        ["avg_temp", "precipitation", "is_weekend"],
        ["units_per_degree", "units_per_mm", "units_on_weekends"],
        ["se_degree", "se_mm", "se_weekend"],
    )
    return fitted.select("category_name", "n_points", "units_per_degree", "se_degree", "units_per_mm", "se_mm")


#: Points that a category needs before a week is predicted.
LEAST_HISTORY = 30


def _unique_fit(means: np.ndarray, moments: np.ndarray, varies: np.ndarray, used: list[int]) -> list[float] | None:
    """Intercept and slopes of variable 0 on the ``used`` ones, or None if they are not unique."""
    if not varies[used].all():
        return None
    inner = moments[np.ix_(used, used)]
    scale = np.sqrt(np.diag(inner))
    if np.linalg.matrix_rank(inner / np.outer(scale, scale), tol=1e-9) < len(used):
        return None
    slopes = np.linalg.solve(inner, moments[used, 0])
    return [float(means[0] - slopes @ means[used]), *map(float, slopes)]


def forecast_backtest(silver: DataFrame) -> DataFrame:
    """Mean absolute errors of weekly unit forecasts per category, with and without the weather.

    Each week is predicted by least-squares fits on all points before it. Points are reduced to
    means and co-moments per week; adding these up week by week gives every fit, so no point is
    read once per later week. Errors are null with fewer than LEAST_HISTORY earlier points, or
    if a fit is not unique.

    Returns category_name, week_start, n_train, n_test, mae_weather and mae_plain.
    """
    names = ["units", "is_weekend", "avg_temp", "precipitation"]
    number = [F.col(c).cast("double") for c in names]
    points = daily_category_points(silver).withColumn("week_start", F.trunc("capture_date", "week"))
    points = materialize(points, "daily-points")
    weeks = points.groupBy("category_name", "week_start").agg(
        F.count("*").alias("n_test"),
        F.array(*map(F.avg, number)).alias("means"),
        F.array(*(F.covar_pop(a, b) for a in number for b in number)).alias("moments"),
        F.array(*map(F.min, number)).alias("low"),
        F.array(*map(F.max, number)).alias("high"),
    )

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        k, n, out = len(names), 0, []
        means, moments, low, high = np.zeros(k), np.zeros((k, k)), np.full(k, np.inf), np.full(k, -np.inf)
        for r in rows.sort_values("week_start").itertuples():
            enough = n >= LEAST_HISTORY
            fits = [_unique_fit(means, moments, low < high, x) if enough else None for x in ([1, 2, 3], [1])]
            out.append((r.category_name, r.week_start, n, r.n_test, *fits))
            gap, total = np.asarray(r.means) - means, n + r.n_test
            moments = moments + r.n_test * np.reshape(r.moments, (k, k)) + np.outer(gap, gap) * (n * r.n_test / total)
            means, n = means + gap * (r.n_test / total), total
            low, high = np.minimum(low, r.low), np.maximum(high, r.high)
        return pd.DataFrame(out, columns=["category_name", "week_start", "n_train", "n_test", "weather", "plain"])

    fits = weeks.groupBy("category_name").applyInPandas(
        fit, "category_name string, week_start date, n_train long, n_test long, weather array<double>, plain array<double>"
    )
    plain = F.col("plain")[0] + F.col("plain")[1] * F.col("is_weekend")
    weather = F.col("weather")[0] + sum(F.col("weather")[i] * F.col(names[i]) for i in (1, 2, 3))
    error = lambda predicted: F.avg(F.abs(F.col("units") - predicted))
    return points.join(fits, ["category_name", "week_start"]).groupBy("category_name", "week_start", "n_train", "n_test").agg(
        error(weather).alias("mae_weather"), error(plain).alias("mae_plain")
    )


def demand_forecast(silver: DataFrame, city_weather: DataFrame, history_days: int = 28, horizon_days: int = 7) -> DataFrame:
    """Next week's daily units per category and city.

    The base is the mean of the same weekday over the last ``history_days`` days
    (days without sales count as 0). It is scaled by the category's rain response
    (units on rainy city-days relative to dry ones, over all history) applied to how
    much rainier the city's last week was than its whole window.
    """
    daily = silver.groupBy("category_name", "city_clean", "capture_date").agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).alias("units")
    )
    end = daily.agg(F.max("capture_date").alias("end")).first()["end"]
    pairs_cols = ["category_name", "city_clean"]
    if end is None:
        return silver.sparkSession.createDataFrame(
            [], "category_name string, city_clean string, forecast_date date, day_name string, "
            "base_units double, rain_factor double, forecast_units double"
        )
    end_lit = F.lit(end)
    first = F.date_sub(end_lit, history_days - 1)
    pairs = daily.select(*pairs_cols).distinct()
    grid = pairs.select(*pairs_cols, F.explode(F.sequence(first, end_lit)).alias("capture_date"))
    filled = grid.join(daily, [*pairs_cols, "capture_date"], "left").select(
        *pairs_cols, "capture_date", F.coalesce("units", F.lit(0)).alias("units")
    )
    base = filled.groupBy(*pairs_cols, F.dayofweek("capture_date").alias("_dow")).agg(F.avg("units").alias("base_units"))
    # Category rain response over all history.
    wet = (
        silver.groupBy("category_name", "city_clean", "capture_date", "rain_category")
        .agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("u"))
        .groupBy("category_name")
        .agg(
            F.avg(F.when(F.col("rain_category") == "Rainy", F.col("u"))).alias("_rainy"),
            F.avg(F.when(F.col("rain_category") == "Dry", F.col("u"))).alias("_dry"),
        )
        .select("category_name", (F.try_divide(F.col("_rainy"), F.col("_dry")) - 1).alias("rain_response"))
    )
    recent = city_weather.where(F.col("date").between(first, end_lit))
    rain_share = recent.groupBy("city_clean").agg(
        F.avg(F.when(F.col("date") > F.date_sub(end_lit, 7), (F.col("rain_category") == "Rainy").cast("double"))).alias("_p7"),
        F.avg((F.col("rain_category") == "Rainy").cast("double")).alias("_pall"),
    )
    horizon = F.sequence(F.date_add(end_lit, 1), F.date_add(end_lit, horizon_days))
    fc = pairs.select(*pairs_cols, F.explode(horizon).alias("forecast_date")).withColumn(
        "_dow", F.dayofweek("forecast_date")
    )
    fc = fc.join(base, [*pairs_cols, "_dow"], "left")
    fc = fc.join(wet, "category_name", "left").join(rain_share, "city_clean", "left")
    factor = F.greatest(
        F.lit(0.0),
        F.lit(1.0) + F.coalesce(F.col("rain_response"), F.lit(0.0)) * F.coalesce(F.col("_p7") - F.col("_pall"), F.lit(0.0)),
    )
    return fc.select(
        "category_name",
        "city_clean",
        "forecast_date",
        day_name("forecast_date").alias("day_name"),
        F.coalesce("base_units", F.lit(0.0)).alias("base_units"),
        factor.alias("rain_factor"),
        (F.coalesce("base_units", F.lit(0.0)) * factor).alias("forecast_units"),
    )
