"""Daily weather from long-form observations.

The reshape from one reading per row to one row per station and day is a single
``groupBy().agg()`` of conditional means: one shuffle with map-side partial
aggregation, so a station that reports a third of all readings is pre-aggregated in
every task before anything moves. (``pivot`` would plan two shuffles.)
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stormcart.functions.columns import (
    backfill_midpoint,
    from_tenths,
    parse_compact_date,
    rain_category,
    temp_category,
)

CORE_ELEMENTS = ("TMAX", "TMIN", "PRCP", "TAVG")
# Extra elements of the extended view: snow depth and snowfall (mm, kept as is) and
# average wind speed (tenths of m/s).
EXTRA_ELEMENTS = ("SNWD", "SNOW", "AWND")

DAILY_COLUMNS = ["station_id", "date", "tmax", "tmin", "prcp", "tavg", "temp_category", "rain_category"]


def pivot_means(
    df: DataFrame, keys: Sequence[str], name_col: str, value_col: str, names: Sequence[str]
) -> DataFrame:
    """Long to wide: the mean of ``value_col`` for each listed name, one row per key.

    A key whose rows hold only unlisted names still yields a row of NULLs.
    """
    aggs = [
        F.avg(F.when(F.col(name_col) == F.lit(n), F.col(value_col))).alias(n.lower()) for n in names
    ]
    return df.groupBy(*keys).agg(*aggs)


def finish_daily(wide: DataFrame) -> DataFrame:
    """Scale, fill rain, backfill the mean temperature and add the bands."""
    tmax = from_tenths("tmax")
    tmin = from_tenths("tmin")
    prcp = F.coalesce(from_tenths("prcp"), F.lit(0.0))
    tavg = backfill_midpoint(from_tenths("tavg"), tmax, tmin)
    scaled = wide.select(
        "*",
        tmax.alias("_tmax"),
        tmin.alias("_tmin"),
        prcp.alias("_prcp"),
        tavg.alias("_tavg"),
    )
    return scaled.select(
        "station_id",
        "date",
        F.col("_tmax").alias("tmax"),
        F.col("_tmin").alias("tmin"),
        F.col("_prcp").alias("prcp"),
        F.col("_tavg").alias("tavg"),
        temp_category("_tavg").alias("temp_category"),
        rain_category("_prcp").alias("rain_category"),
        *[c for c in wide.columns if c not in ("station_id", "date", "tmax", "tmin", "prcp", "tavg")],
    )


def daily_weather(observations: DataFrame, extended: bool = False) -> DataFrame:
    """One row per station and day: temperatures and rain in degrees and mm, with bands.

    ``date`` is ``obs_date`` read as ``yyyyMMdd``, NULL when it is not a calendar day
    (such readings form one NULL-date row per station). Repeated and flagged readings
    are all averaged. With ``extended``, snow depth, snowfall and wind are added.
    """
    names = CORE_ELEMENTS + (EXTRA_ELEMENTS if extended else ())
    readings = observations.select(
        "station_id", parse_compact_date("obs_date").alias("date"), "element", "value"
    )
    wide = pivot_means(readings, ["station_id", "date"], "element", "value", names)
    daily = finish_daily(wide)
    if not extended:
        return daily.select(*DAILY_COLUMNS)
    return daily.select(
        *DAILY_COLUMNS,
        F.col("snwd").alias("snwd"),
        F.col("snow").alias("snow"),
        from_tenths("awnd").alias("awnd"),
    )


def drop_sparse_columns(df: DataFrame, threshold: float = 0.9, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop every column whose share of NULL rows is strictly above ``threshold``.

    With ``columns`` the named columns are dropped without measuring. Otherwise one
    aggregation pass measures every column's NULL share.
    """
    if columns is not None:
        return df.drop(*columns)
    row = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)],
    ).first()
    rows = row["_rows"]
    if not rows:
        return df
    sparse = [c for i, c in enumerate(df.columns) if row[f"_n{i}"] / rows > threshold]
    return df.drop(*sparse)


def reading_gaps(observations: DataFrame, stations: DataFrame, elements: Sequence[str], first_day: str, last_day: str) -> DataFrame:
    """Runs of days on which a station has no reading of an element, between two days.

    ``stations`` has the column station_id. Readings of one station and day become one row
    first, so the windows run over days only. Each day carries how many days with any reading
    there are up to it; the difference across a gap tells on how many of its days the station
    was silent altogether. Returns station_id, element, gap_start, gap_end, n_days, silent_days.
    """
    first, last = F.to_date(F.lit(first_day)), F.to_date(F.lit(last_day))
    ids = stations.select("station_id").distinct()
    day = parse_compact_date("obs_date")
    days = (
        observations.join(ids, "station_id", "left_semi")
        .select("station_id", "element", day.alias("day"))
        .where(F.col("day").between(first, last))
        .groupBy("station_id", "day")
        .agg(F.collect_set("element").alias("elements"))
        .withColumn("active", F.row_number().over(Window.partitionBy("station_id").orderBy("day")))
    )
    wanted = F.array(*map(F.lit, elements))
    reported = days.select("station_id", "day", "active", F.explode(F.array_intersect("elements", wanted)).alias("element"))
    # A day before the first and one after the last close the gaps at both ends.
    totals = ids.join(days.groupBy("station_id").agg(F.max("active").alias("total")), "station_id", "left")
    ends = F.array(
        F.struct(F.date_sub(first, 1).alias("day"), F.lit(0).alias("active")),
        F.struct(F.date_add(last, 1).alias("day"), (F.coalesce("total", F.lit(0)) + 1).alias("active")),
    )
    edges = totals.select("station_id", F.explode(ends).alias("end")).select(
        "station_id", "end.day", "end.active", F.explode(wanted).alias("element")
    )
    before = Window.partitionBy("station_id", "element").orderBy("day")
    return (
        reported.unionByName(edges)
        .withColumns({"before": F.lag("day").over(before), "active_before": F.lag("active").over(before)})
        .withColumn("n_days", (F.date_diff("day", "before") - 1).cast("long"))
        .where("n_days > 0")
        .select(
            "station_id", "element", F.date_add("before", 1).alias("gap_start"), F.date_sub("day", 1).alias("gap_end"), "n_days",
            (F.col("n_days") - (F.col("active") - 1 - F.col("active_before"))).cast("long").alias("silent_days"),
        )
    )


def failed_reading_impact(silver: DataFrame, observations: DataFrame) -> DataFrame:
    """City-days of silver that rest on failed readings, with their weather as it is and without them.

    A reading has failed if its quality flag is X. The columns named checked_ are null where no
    other reading of that station and day is left. Observations are cut to stations and days with
    a failed core reading before they are reshaped.
    """
    readings = observations.withColumn("date", parse_compact_date("obs_date"))
    failed = readings.where((F.col("q_flag") == "X") & F.col("element").isin(*CORE_ELEMENTS) & F.col("date").isNotNull())
    failed = failed.groupBy("station_id", "date").agg(F.count("*").alias("n_failed"))
    others = readings.where(~F.col("q_flag").eqNullSafe("X")).join(failed, ["station_id", "date"], "left_semi").drop("date")
    checked = daily_weather(others).select(
        "station_id", "date", F.col("tavg").alias("checked_avg_temp"), F.col("prcp").alias("checked_precipitation"),
        F.col("temp_category").alias("checked_temp_category"), F.col("rain_category").alias("checked_rain_category"),
    )
    measures = ["avg_temp", "precipitation", "temp_category", "rain_category"]  # one value a station and day
    city_days = silver.groupBy("city_clean", F.col("capture_date").alias("date"), "station_id").agg(
        F.count("*").alias("n_sales"), *(F.max(c).alias(c) for c in measures)
    )
    found = city_days.join(failed, ["station_id", "date"]).join(checked, ["station_id", "date"], "left")
    return found.select(
        "city_clean", F.col("date").alias("capture_date"), "station_id", "n_failed", "n_sales", *(x for c in measures for x in (c, f"checked_{c}"))
    )
