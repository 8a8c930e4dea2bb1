"""Station and city geography: box filters, distances and nearest-neighbour matching.

Nearest neighbours without an all-pairs product
------------------------------------------------
Points are placed on the unit sphere as 3-D vectors. The straight-line (chord)
distance between two unit vectors grows monotonically with their great-circle
distance, so a regular 3-D grid of cell size ``h`` gives an exact certificate: every
point outside the 3x3x3 block of cells around a query lies at chord distance >= h.
``nearest_neighbor`` therefore

1. joins each query with the candidates in its 27 neighbouring cells (an equi-join
   on cell coordinates, so Spark hash-partitions the work),
2. keeps the best candidate when it is closer than the great-circle equivalent of
   ``h`` - no candidate outside the block can beat or tie it - and
3. retries the unresolved queries with cells four times larger.

Only queries with no candidate anywhere near reach the last level, whose cells are so
large that every candidate sharing the query's keys is in its block. Results are
identical to an all-pairs search, including tie-breaking.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stormcart.session import materialize
from stormcart.functions.columns import (
    EARTH_RADIUS_KM,
    UK_LAT_MAX,
    UK_LAT_MIN,
    UK_LNG_MAX,
    UK_LNG_MIN,
    haversine_km,
    normalize_key,
    unit_vector,
)

#: A task searches for about so many points' neighbours, each among some hundred candidates.
QUERIES_PER_TASK = 20_000

_OFFSETS = [(dx, dy, dz) for dx in (-1, 0, 1) for dy in (-1, 0, 1) for dz in (-1, 0, 1)]


def filter_bbox(
    df: DataFrame,
    lat: str = "latitude",
    lng: str = "longitude",
    bounds: tuple[float, float, float, float] = (UK_LAT_MIN, UK_LAT_MAX, UK_LNG_MIN, UK_LNG_MAX),
) -> DataFrame:
    """Keep rows inside an inclusive lat/lng box; NULL coordinates fall out.

    Coordinates are compared as stored: a 32-bit 49.8 widens to 49.79999923..., which
    lies outside a box starting at 49.8.
    """
    lat_min, lat_max, lng_min, lng_max = bounds
    return df.where(F.col(lat).between(lat_min, lat_max) & F.col(lng).between(lng_min, lng_max))


def filter_prefix(df: DataFrame, column: str, prefix: str, negate: bool = False) -> DataFrame:
    """Keep rows whose ``column`` starts with ``prefix`` (case-sensitive), or the others."""
    cond = F.col(column).startswith(prefix)
    return df.where(~cond if negate else cond)


def uk_stations(stations: DataFrame) -> DataFrame:
    """Stations inside the UK box whose id carries the ``UK`` prefix."""
    return filter_prefix(filter_bbox(stations), "station_id", "UK")


def count_box_violations(stations: DataFrame) -> DataFrame:
    """Stations inside the UK box, and how many of them lack the ``UK`` prefix."""
    in_box = filter_bbox(stations)
    return in_box.agg(
        F.count(F.lit(1)).alias("in_box"),
        F.count_if(~F.col("station_id").startswith("UK")).alias("non_uk_in_box"),
    )


def restrict_to_keys(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` occurs in ``other`` (a semi join; no duplication)."""
    return df.join(other.select(key).where(F.col(key).isNotNull()), key, "left_semi").select(*df.columns)


def restrict_cities_to_sales(gazetteer: DataFrame, sale_city_keys: DataFrame) -> DataFrame:
    """Gazetteer rows whose normalized name is among the sales ``city_clean`` keys."""
    cities = gazetteer.select("city", "lat", "lng", normalize_key("city").alias("city_clean"))
    return restrict_to_keys(cities, sale_city_keys.select("city_clean"), "city_clean")


def located(df: DataFrame, lat: str, lng: str) -> DataFrame:
    return df.where(F.col(lat).isNotNull() & F.col(lng).isNotNull())


def distance_pairs(stations: DataFrame, cities: DataFrame) -> DataFrame:
    """Every station paired with every located city, with the distance between them.

    The result is the full product by definition. The city side is the bounded one
    (a fixed gazetteer cut to sales cities), so Spark may broadcast it; otherwise the
    planner falls back to a partitioned product.
    """
    st = located(stations, "latitude", "longitude")
    ct = located(cities, "lat", "lng").select(
        "city", "city_clean", F.col("lat").alias("city_lat"), F.col("lng").alias("city_lng")
    )
    pairs = st.select("station_id", "latitude", "longitude").crossJoin(ct)
    return pairs.withColumn(
        "distance_km", haversine_km("latitude", "longitude", "city_lat", "city_lng")
    )


def _chord_to_km(h: float) -> float:
    return 2 * EARTH_RADIUS_KM * math.asin(min(h / 2.0, 1.0))


def _with_xyz(df: DataFrame, lat: str, lng: str, prefix: str) -> DataFrame:
    x, y, z = unit_vector(lat, lng)
    return df.withColumn(f"{prefix}x", x).withColumn(f"{prefix}y", y).withColumn(f"{prefix}z", z)


def _cell(prefix: str, h: float) -> list[Column]:
    return [F.floor(F.col(f"{prefix}{a}") / F.lit(h)).alias(f"_c{a}") for a in "xyz"]


def _neighbour_cells(prefix: str, h: float) -> Column:
    base = [F.floor(F.col(f"{prefix}{a}") / F.lit(h)) for a in "xyz"]
    return F.explode(
        F.array(
            *[
                F.struct(
                    (base[0] + dx).alias("_cx"), (base[1] + dy).alias("_cy"), (base[2] + dz).alias("_cz")
                )
                for dx, dy, dz in _OFFSETS
            ]
        )
    )


def _levels_from_extent(n: int, extents: list[float]) -> list[float]:
    if n == 0:
        return []
    ext = sorted(extents)
    area = max(ext[1] * ext[2], 1e-12)
    h = min(max(4.0 * math.sqrt(area / n), 1e-6), 2.0)
    levels = []
    while h < 2.0:
        levels.append(h)
        h *= 4.0
    return levels


def grid_levels(candidates_xyz: DataFrame, prefix: str = "_k") -> list[float]:
    """Cell sizes to try, starting from the candidates' density.

    The first size puts about 16 distinct candidate locations in a cell, spread over
    the area the candidates span (from one aggregation of their 3-D extent), so the
    first level nearly always resolves every query - one round of jobs - while the work
    per query stays bounded by the local density, not by the total count; each later
    size is four times larger, up to the size at which one block covers the sphere.
    """
    row = candidates_xyz.agg(
        F.approx_count_distinct(F.hash(*[f"{prefix}{a}" for a in "xyz"])).alias("n"),
        *[(F.max(f"{prefix}{a}") - F.min(f"{prefix}{a}")).alias(f"e{a}") for a in "xyz"],
    ).first()
    return _levels_from_extent(row["n"] or 0, [float(row[f"e{a}"] or 0.0) for a in "xyz"])


def _search_plan(q: DataFrame, c: DataFrame) -> tuple[list[float], bool, int]:
    """Grid levels, which side to copy into neighbouring cells, and how many tasks to search in, from one aggregation."""
    tagged = q.select(F.lit(True).alias("_is_q"), *[F.lit(None).cast("double").alias(f"_k{a}") for a in "xyz"]).unionByName(
        c.select(F.lit(False).alias("_is_q"), *[F.col(f"_k{a}") for a in "xyz"])
    )
    cand = ~F.col("_is_q")
    row = tagged.agg(
        F.count_if(F.col("_is_q")).alias("nq"),
        F.count_if(cand).alias("nc"),
        F.approx_count_distinct(F.when(cand, F.hash(*[f"_k{a}" for a in "xyz"]))).alias("n"),
        *[(F.max(f"_k{a}") - F.min(f"_k{a}")).alias(f"e{a}") for a in "xyz"],
    ).first()
    levels = _levels_from_extent(row["n"] or 0, [float(row[f"e{a}"] or 0.0) for a in "xyz"])
    return levels, row["nq"] <= row["nc"], math.ceil(row["nq"] / QUERIES_PER_TASK)


def nearest_neighbor(
    queries: DataFrame,
    candidates: DataFrame,
    *,
    query_key: Sequence[str],
    query_lat: str,
    query_lng: str,
    cand_lat: str,
    cand_lng: str,
    payload: Sequence[str],
    tiebreak: Sequence[str] = (),
    keys: Sequence[str] = (),
    levels: Sequence[float] | None = None,
) -> DataFrame:
    """For each distinct ``query_key``, the candidate with the smallest great-circle distance.

    ``queries`` must hold ``query_key`` (which includes ``keys``) and the query point;
    ``candidates`` holds ``keys``, its point and ``payload`` (column names distinct from
    the query's). Ties in distance are broken by ``tiebreak`` (candidate columns,
    ascending). Only candidates with equal ``keys`` compete. Queries without any
    candidate, or without coordinates, get no row. Returns
    ``query_key + payload + distance_km``.

    Each level's resolved queries are checkpointed to the shared folder, so a level's
    plan only reads small materialized results of the levels before it.
    """
    query_key = list(query_key)
    keys = list(keys)
    payload = list(payload)
    order = ["distance_km"] + [c for c in tiebreak if c != "distance_km"]
    carried = order + [c for c in payload if c not in order]

    q = _with_xyz(
        located(queries, query_lat, query_lng)
        .select(*query_key, F.col(query_lat).alias("_qlat"), F.col(query_lng).alias("_qlng"))
        .dropDuplicates(query_key),
        "_qlat",
        "_qlng",
        "_q",
    )
    cand_cols = list(dict.fromkeys(keys + payload + list(tiebreak)))
    c = _with_xyz(
        located(candidates, cand_lat, cand_lng).select(
            *cand_cols, F.col(cand_lat).alias("_clat"), F.col(cand_lng).alias("_clng")
        ),
        "_clat",
        "_clng",
        "_k",
    )
    # The neighbour relation between cells is symmetric, so whichever side has fewer
    # rows is the one copied into its 27 neighbouring cells.
    found_levels, explode_queries, tasks = _search_plan(q, c)
    if levels is None:
        levels = found_levels

    def scored_pairs(left: DataFrame, h: float, also: Sequence[str] = ()) -> DataFrame:
        point = [*query_key, "_qlat", "_qlng", *also]
        if explode_queries:
            qe = left.select(*point, _neighbour_cells("_q", h).alias("_n")).select(*point, "_n.*")
            ce = c.select(*cand_cols, "_clat", "_clng", *_cell("_k", h))
        else:
            qe = left.select(*point, *_cell("_q", h))
            ce = c.select(*cand_cols, "_clat", "_clng", _neighbour_cells("_k", h).alias("_n")).select(
                *cand_cols, "_clat", "_clng", "_n.*"
            )
        cell = [*keys, "_cx", "_cy", "_cz"]
        if tasks > 1:
            # The points take few bytes but form many pairs, so bytes don't tell how many tasks they need.
            qe = qe.repartition(tasks, *cell)
        return qe.join(ce, cell, "inner").withColumn("distance_km", haversine_km("_qlat", "_qlng", "_clat", "_clng"))

    def best_of(left: DataFrame, h: float, bound: float = math.inf) -> DataFrame:
        # The least distance comes first: a plain number is kept in a hash table, whereas the least
        # of whole candidates would have all pairs sorted. Then only ties are left to compare.
        least = scored_pairs(left, h).groupBy(*query_key).agg(F.min("distance_km").alias("_least"))
        least = least.where(F.col("_least") < F.lit(bound)).withColumnsRenamed({k: f"_l_{k}" for k in query_key})
        least = materialize(least, "least")
        same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_l_{k}")) for k in query_key])
        tied = scored_pairs(left.join(least, same), h, ["_least"]).where(F.col("distance_km") <= F.col("_least") * (1 + 1e-12))
        return tied.groupBy(*query_key).agg(F.min(F.struct(*carried)).alias("_best"))

    def same_key(left: DataFrame, right: DataFrame) -> Column:
        return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in query_key])

    resolved = []
    remaining = q
    for h in levels:
        # Strictly inside the certified radius: nothing outside the block can tie.
        certain = materialize(best_of(remaining, h, bound=_chord_to_km(h) * (1 - 1e-9)), "nearest")
        resolved.append(certain)
        remaining = remaining.join(certain, same_key(remaining, certain), "left_anti")
        if remaining.isEmpty():
            break
    else:
        # Last level for queries with nothing nearby: cells of size 2 put the whole unit
        # sphere inside every block, so the best candidate found is exact.
        resolved.append(best_of(remaining, 2.0))
    out = reduce(DataFrame.unionByName, resolved)
    return out.select(
        *query_key,
        *[F.col(f"_best.{p}").alias(p) for p in payload],
        F.col("_best.distance_km").alias("distance_km"),
    )


def nearest_city_per_station(stations: DataFrame, cities: DataFrame) -> DataFrame:
    """Each station's nearest located city (no distance cap); ties go to the smaller name.

    ``stations`` are parsed station rows (duplicates allowed), ``cities`` gazetteer rows
    with ``city_clean``. Returns station_id, latitude, longitude (as parsed),
    nearest_city and distance_km.
    """
    st = located(stations, "latitude", "longitude").select("station_id", "latitude", "longitude")
    ct = cities.select(F.col("city").alias("nearest_city"), F.col("lat").alias("_city_lat"), F.col("lng").alias("_city_lng"))
    per_place = nearest_neighbor(
        st,
        ct,
        query_key=["station_id", "latitude", "longitude"],
        query_lat="latitude",
        query_lng="longitude",
        cand_lat="_city_lat",
        cand_lng="_city_lng",
        payload=["nearest_city", "_city_lat", "_city_lng"],
        tiebreak=["nearest_city", "_city_lat", "_city_lng"],
    )
    # A station listed at several places is as near as its nearest one.
    best = per_place.groupBy("station_id").agg(
        F.min(F.struct("distance_km", "nearest_city", "latitude", "longitude")).alias("_best")
    )
    return best.select("station_id", *(f"_best.{c}" for c in ("latitude", "longitude", "nearest_city", "distance_km")))


def best_per_target(assigned: DataFrame) -> DataFrame:
    """Among the stations that chose a city, keep the closest one per normalized city.

    Ties go to the smaller station id. Returns the lookup: station_id, latitude,
    longitude, nearest_city, city_clean.
    """
    keyed = assigned.withColumn("city_clean", normalize_key("nearest_city"))
    w = Window.partitionBy("city_clean").orderBy("distance_km", "station_id")
    return (
        keyed.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select("station_id", "latitude", "longitude", "nearest_city", "city_clean")
    )


def match_stations(stations: DataFrame, cities: DataFrame) -> DataFrame:
    """Two-stage lookup: each station picks its nearest city, each city keeps its closest picker.

    A city no station picked gets no row; each station appears at most once.
    """
    return best_per_target(nearest_city_per_station(stations, cities))


def _city_points(cities: DataFrame) -> DataFrame:
    return located(cities, "lat", "lng").select("city_clean", "lat", "lng").dropDuplicates()


def match_stations_nearest(stations: DataFrame, cities: DataFrame) -> DataFrame:
    """Every located city's truly nearest station; ties go to the smaller station id.

    A city with several gazetteer rows is as near as its nearest row. A station may
    serve several cities. Returns city_clean, station_id, distance_km.
    """
    st = located(stations, "latitude", "longitude").select(
        "station_id", F.col("latitude").alias("_st_lat"), F.col("longitude").alias("_st_lng")
    ).dropDuplicates()
    per_point = nearest_neighbor(
        _city_points(cities),
        st,
        query_key=["city_clean", "lat", "lng"],
        query_lat="lat",
        query_lng="lng",
        cand_lat="_st_lat",
        cand_lng="_st_lng",
        payload=["station_id"],
        tiebreak=["station_id"],
    )
    return per_point.groupBy("city_clean").agg(
        F.min(F.struct("distance_km", "station_id")).alias("_b")
    ).select("city_clean", F.col("_b.station_id").alias("station_id"), F.col("_b.distance_km").alias("distance_km"))


def match_stations_one_to_one(stations: DataFrame, cities: DataFrame) -> DataFrame:
    """Greedy stable matching of cities and stations by distance, one station per city.

    Edges are ordered by (distance, city_clean, station_id); greedy matching takes the
    smallest remaining edge and removes both ends. A pair that is the best remaining
    edge of both its city and its station is an edge greedy takes, so every such pair
    is matched in one round. The rounds run on the edges no longer than a radius R
    (a grid radius join): those are exactly the first edges greedy looks at, so the
    rounds are exact until no edge between unmatched cities and stations is that
    short, and then R grows fourfold. Every round's result is a written table.
    """
    st = located(stations, "latitude", "longitude").select(
        "station_id", F.col("latitude").alias("_st_lat"), F.col("longitude").alias("_st_lng")
    ).dropDuplicates()
    pts = _city_points(cities)
    spark = pts.sparkSession
    empty = spark.createDataFrame([], "city_clean string, station_id string, distance_km double")
    levels = grid_levels(_with_xyz(st, "_st_lat", "_st_lng", "_k"))
    longest = math.pi * EARTH_RADIUS_KM
    radius = _chord_to_km(levels[0]) if levels else longest  # few stations far apart have no levels

    rounds: list[DataFrame] = []

    def unmatched(df: DataFrame, key: str) -> DataFrame:
        out = df
        for r in rounds:
            out = out.join(r.select(key), key, "left_anti")
        return out

    edges = None
    while True:
        if edges is None:
            cities_left = materialize(unmatched(pts, "city_clean"), "cities-left")
            stations_left = materialize(unmatched(st, "station_id"), "stations-left")
            if cities_left.isEmpty() or stations_left.isEmpty():
                break
            pairs = within_radius_pairs(
                cities_left, stations_left, radius, query_lat="lat", query_lng="lng", cand_lat="_st_lat", cand_lng="_st_lng"
            )
            edges = materialize(
                pairs.groupBy("city_clean", "station_id").agg(F.min("distance_km").alias("distance_km")), "edges"
            )
        city_best = edges.groupBy("city_clean").agg(F.min(F.struct("distance_km", "station_id")).alias("_c"))
        station_best = edges.groupBy("station_id").agg(F.min(F.struct("distance_km", "city_clean")).alias("_s"))
        mutual = city_best.join(
            station_best,
            (city_best["_c.station_id"] == station_best["station_id"]) & (station_best["_s.city_clean"] == city_best["city_clean"]),
        ).select("city_clean", "station_id", F.col("_c.distance_km").alias("distance_km"))
        mutual = materialize(mutual, "mutual")
        if mutual.isEmpty():
            # No edge this short joins an unmatched city and station: widen the radius.
            if radius >= longest:
                break
            radius = min(radius * 4, longest)
            edges = None
            continue
        rounds.append(mutual)
        edges = materialize(
            edges.join(mutual.select("city_clean"), "city_clean", "left_anti").join(
                mutual.select("station_id"), "station_id", "left_anti"
            ),
            "edges",
        )
    return reduce(DataFrame.unionByName, rounds) if rounds else empty


def within_radius_pairs(
    queries: DataFrame,
    candidates: DataFrame,
    radius_km: float,
    *,
    query_lat: str,
    query_lng: str,
    cand_lat: str,
    cand_lng: str,
) -> DataFrame:
    """All (query, candidate) pairs within ``radius_km`` (inclusive), via a 3-D grid join.

    Cells are at least as large as the radius's chord, so every pair within the radius
    lies in neighbouring cells; pairs farther apart are never formed beyond the block.
    """
    h = 2 * math.sin(min(radius_km / (2 * EARTH_RADIUS_KM), math.pi / 2)) * 1.0001 + 1e-12
    h = max(h, 1e-9)
    q = _with_xyz(queries, query_lat, query_lng, "_q")
    c = _with_xyz(candidates, cand_lat, cand_lng, "_k")
    qe = q.select(*queries.columns, _neighbour_cells("_q", h).alias("_n")).select(*queries.columns, "_n.*")
    ce = c.select(*candidates.columns, *_cell("_k", h))
    pairs = qe.join(ce, ["_cx", "_cy", "_cz"], "inner").drop("_cx", "_cy", "_cz")
    dist = haversine_km(query_lat, query_lng, cand_lat, cand_lng)
    return pairs.withColumn("distance_km", dist).where(F.col("distance_km") <= F.lit(radius_km))


def stations_within_radius(stations: DataFrame, cities: DataFrame, radius_km: float = 25.0) -> DataFrame:
    """Distinct stations within ``radius_km`` of any located row of each city name (0 allowed)."""
    pts = _city_points(cities)
    st = located(stations, "latitude", "longitude").select(
        "station_id", F.col("latitude").alias("_st_lat"), F.col("longitude").alias("_st_lng")
    ).dropDuplicates()
    near = within_radius_pairs(pts, st, radius_km, query_lat="lat", query_lng="lng", cand_lat="_st_lat", cand_lng="_st_lng")
    counts = near.groupBy("city_clean").agg(F.countDistinct("station_id").alias("n_stations"))
    return (
        pts.select("city_clean").distinct()
        .join(counts, "city_clean", "left")
        .select("city_clean", F.coalesce(F.col("n_stations"), F.lit(0)).cast("long").alias("n_stations"))
    )
