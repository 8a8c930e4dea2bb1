"""Grid searches agree with brute force, including ties, keys and far-away points."""

from __future__ import annotations

import math
import random

import pytest

from stormcart.operators import geo
from stormcart.session import materialize


def hav(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(min(a, 1.0)))


def _points(n, seed, spread=((49.9, 60.9), (-8.6, 1.9))):
    # Made-up coordinates for the test, uniform over the UK box.
    rnd = random.Random(seed)
    return [(round(rnd.uniform(*spread[0]), 4), round(rnd.uniform(*spread[1]), 4)) for _ in range(n)]


@pytest.mark.parametrize("levels", [None, (0.001,), (0.5,)])
def test_nearest_neighbor_matches_brute_force(spark, levels):
    qs = [(f"q{i}", lat, lng) for i, (lat, lng) in enumerate(_points(60, 1))]
    # Candidates include an exact duplicate location (a tie) and a far-away outlier.
    cs = [(f"c{i:02d}", lat, lng) for i, (lat, lng) in enumerate(_points(25, 2))]
    cs += [("c99", cs[0][1], cs[0][2]), ("c98", -33.9, 151.2)]
    qdf = spark.createDataFrame(qs, "qid string, lat double, lng double")
    cdf = spark.createDataFrame(cs, "cid string, clat double, clng double")
    got = geo.nearest_neighbor(
        qdf, cdf, query_key=["qid"], query_lat="lat", query_lng="lng", cand_lat="clat", cand_lng="clng",
        payload=["cid"], tiebreak=["cid"], levels=levels,
    ).collect()
    got = {r["qid"]: (r["cid"], r["distance_km"]) for r in got}
    for qid, lat, lng in qs:
        best = min((hav(lat, lng, clat, clng), cid) for cid, clat, clng in cs)
        assert got[qid][0] == best[1]
        assert got[qid][1] == pytest.approx(best[0], rel=1e-9)


def test_nearest_neighbor_respects_keys(spark):
    qs = [("a", 1, 51.0, 0.0), ("b", 2, 51.0, 0.0), ("c", 3, 51.0, 0.0)]
    cs = [(1, "near", 51.01, 0.0), (1, "far", 52.0, 0.0), (2, "only", 58.0, -3.0)]
    qdf = spark.createDataFrame(qs, "qid string, k int, lat double, lng double")
    cdf = spark.createDataFrame(cs, "k int, cid string, clat double, clng double")
    got = {
        r["qid"]: r["cid"]
        for r in geo.nearest_neighbor(
            qdf, cdf, query_key=["qid", "k"], query_lat="lat", query_lng="lng", cand_lat="clat", cand_lng="clng",
            payload=["cid"], tiebreak=["cid"], keys=["k"],
        ).collect()
    }
    assert got == {"a": "near", "b": "only"}


def test_two_stage_match_leaves_cities_nobody_picked(spark):
    # Made-up cities and stations for the test.
    cities = spark.createDataFrame([("A", 51.0, 0.0, "a"), ("B", 52.0, 0.0, "b")], "city string, lat double, lng double, city_clean string")
    stations = spark.createDataFrame(
        [("S1", 51.4, 0.0), ("S2", 50.9, 0.0)], "station_id string, latitude double, longitude double"
    )
    two = {r["city_clean"]: r["station_id"] for r in geo.match_stations(stations, cities).collect()}
    assert two == {"a": "S2"}
    near = {r["city_clean"]: r["station_id"] for r in geo.match_stations_nearest(stations, cities).collect()}
    assert near == {"a": "S2", "b": "S1"}


def test_one_to_one_matching_equals_greedy(spark):
    pts = _points(14, 5)
    cities = [(f"City{i}", lat, lng, f"city{i}") for i, (lat, lng) in enumerate(pts)]
    cities.append(("City0b", 55.0, -3.0, "city0"))  # a second place with an existing name
    stations = [(f"UK{i:09d}", lat, lng) for i, (lat, lng) in enumerate(_points(9, 6))]
    cdf = spark.createDataFrame(cities, "city string, lat double, lng double, city_clean string")
    sdf = spark.createDataFrame(stations, "station_id string, latitude double, longitude double")
    got = {r["city_clean"]: r["station_id"] for r in geo.match_stations_one_to_one(sdf, cdf).collect()}
    edges = {}
    for _, lat, lng, cc in cities:
        for sid, slat, slng in stations:
            d = hav(lat, lng, slat, slng)
            edges[(cc, sid)] = min(d, edges.get((cc, sid), float("inf")))
    used_c, used_s, want = set(), set(), {}
    for (cc, sid), d in sorted(edges.items(), key=lambda kv: (kv[1], kv[0][0], kv[0][1])):
        if cc not in used_c and sid not in used_s:
            want[cc] = sid
            used_c.add(cc)
            used_s.add(sid)
    assert got == want


def test_within_radius_matches_brute_force(spark):
    cities = [(f"c{i}", lat, lng) for i, (lat, lng) in enumerate(_points(20, 8))]
    stations = [(f"s{i}", lat, lng) for i, (lat, lng) in enumerate(_points(80, 9))]
    cdf = spark.createDataFrame(cities, "city_clean string, lat double, lng double")
    sdf = spark.createDataFrame(stations, "station_id string, slat double, slng double")
    for radius in (10.0, 60.0, 300.0):
        got = {
            (r["city_clean"], r["station_id"])
            for r in geo.within_radius_pairs(cdf, sdf, radius, query_lat="lat", query_lng="lng", cand_lat="slat", cand_lng="slng").collect()
        }
        want = {(c, s) for c, la, lo in cities for s, sla, slo in stations if hav(la, lo, sla, slo) <= radius}
        assert got == want


def test_float_coordinates_on_the_box_edge_fall_outside(spark):
    df = spark.createDataFrame([("UKA", 49.8, 0.0), ("UKB", 49.81, 0.0), ("EIA", 52.0, -6.0)], "station_id string, latitude float, longitude float")
    assert [r["station_id"] for r in geo.uk_stations(df).collect()] == ["UKB"]
    counts = geo.count_box_violations(df).first()
    assert (counts["in_box"], counts["non_uk_in_box"]) == (2, 1)


def test_station_at_two_places_counts_at_its_nearest(spark):
    cities = spark.createDataFrame([("A", 51.0, 0.0, "a")], "city string, lat double, lng double, city_clean string")
    places = [("S1", 51.5, 0.0), ("S1", 51.01, 0.0), ("S1", 52.0, 0.0), ("S1", 51.01, 0.0)]
    stations = spark.createDataFrame(places, "station_id string, latitude double, longitude double")
    (row,) = geo.nearest_city_per_station(stations, cities).collect()
    assert row.latitude == 51.01 and abs(row.distance_km - hav(51.0, 0.0, 51.01, 0.0)) < 1e-9


def test_one_to_one_matching_of_few_distant_stations(spark):
    cities = spark.createDataFrame([("A", 51.0, 0.0, "a")], "city string, lat double, lng double, city_clean string")
    places = [("S1", -40.0, 170.0), ("S2", 10.0, -100.0), ("S3", 60.0, 90.0)]
    stations = spark.createDataFrame(places, "station_id string, latitude double, longitude double")
    nearest = min(places, key=lambda s: hav(51.0, 0.0, s[1], s[2]))[0]
    assert [r.station_id for r in geo.match_stations_one_to_one(stations, cities).collect()] == [nearest]


def test_pairs_are_not_sorted_for_the_nearest(spark, monkeypatch):
    # Made-up places for the test. A task that sorts holds all pairs of its points at once.
    monkeypatch.setattr(geo, "QUERIES_PER_TASK", 100)
    written = []
    monkeypatch.setattr(geo, "materialize", lambda df, name: written.append((name, df)) or materialize(df, name))
    qs = spark.createDataFrame([(i, *p) for i, p in enumerate(_points(300, 3))], "qid int, lat double, lng double")
    cs = spark.createDataFrame([(str(i), *p) for i, p in enumerate(_points(300, 4))], "cid string, clat double, clng double")
    found = geo.nearest_neighbor(
        qs, cs, query_key=["qid"], query_lat="lat", query_lng="lng", cand_lat="clat", cand_lng="clng", payload=["cid"], tiebreak=["cid"]
    )
    assert found.count() == 300
    name, least = written[0]
    plan = least._jdf.queryExecution().executedPlan().toString()
    assert name == "least" and "SortAggregate" not in plan and "REPARTITION_BY_NUM" in plan
