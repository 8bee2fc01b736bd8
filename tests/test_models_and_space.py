"""Learned models checked on held-out rows; spatial jobs against brute force."""

from __future__ import annotations

import math
import random

from feedframe.functions.geo import EARTH_RADIUS_KM
from feedframe.operators.spatial import nearest_reference_points, proximity_groups


def _km(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * math.asin(min(1.0, math.sqrt(h)))


# Coordinates made up for the test: a chain across the date line, a pole pair, loners.
POINTS = {
    1: (10.0, 179.9), 2: (10.0, -179.95), 3: (10.1, -179.8), 4: (89.99, 0.0), 5: (89.99, 180.0),
    6: (0.0, 0.0), 7: (0.0, 0.3), 8: (-45.0, 60.0), 9: (-45.1, 60.1), 10: (30.0, 30.0),
}


def _groups(points: dict) -> dict:
    """Least id reachable by steps of 25 km at most, by comparing all pairs."""
    label = {}
    for start in sorted(points):
        todo = [start] if start not in label else []
        while todo:
            at = todo.pop()
            label[at] = start
            todo += [k for k in points if k not in label and k not in todo and _km(points[at], points[k]) <= 25.0]
    return label


def _found_groups(spark, points: dict) -> dict:
    df = spark.createDataFrame([(k, *v) for k, v in points.items()], "station_id bigint, lat double, lon double")
    rows = proximity_groups(df, 25.0).collect()
    assert len(rows) == len(points)
    return {r["station_id"]: r["group_id"] for r in rows}


def test_proximity_groups_match_brute_force(spark):
    got = _found_groups(spark, POINTS)
    assert got == _groups(POINTS)
    assert got[1] == got[2] == got[3] == 1 and got[4] == got[5] == 4 and got[10] == 10


def test_proximity_groups_of_crowds_chains_and_scattered_places(spark):
    # Made-up places: two crowds, a chain of 60 steps, and scattered places at a
    # density where many gaps are close to 25 km.
    rng = random.Random(5)
    places = [(50 + rng.gauss(0, 0.05), 8 + rng.gauss(0, 0.05)) for _ in range(150)]
    places += [(50.4 + rng.gauss(0, 0.03), 8 + rng.gauss(0, 0.03)) for _ in range(150)]
    places += [(-20.0, 100 + 0.2 * i) for i in range(60)]
    places += [(rng.uniform(0, 5), rng.uniform(178, 183) % 360 - 360 * (rng.random() < 0.5)) for _ in range(300)]
    rng.shuffle(places)
    points = dict(enumerate(places, start=1))
    want = _groups(points)
    assert 10 < len(set(want.values())) < 300
    assert _found_groups(spark, points) == want


def test_place_without_coordinates_is_its_own_group(spark):
    df = spark.createDataFrame([(1, 0.0, 0.0), (2, None, 0.0), (3, 0.0, 0.1)], "station_id bigint, lat double, lon double")
    assert {tuple(r) for r in proximity_groups(df, 25.0).collect()} == {(1, 1), (2, 2), (3, 1)}


def test_nearest_matches_brute_force(spark):
    ref = spark.createDataFrame([(k, *v) for k, v in POINTS.items()], "ref_id bigint, lat double, lon double")
    pts = [(100 + i, lat + 0.05, lon - 0.05) for i, (lat, lon) in enumerate(POINTS.values())]
    # Made-up places far from every reference point (settled only in wider
    # search rounds), one repeated, and the antipode of a reference point.
    pts += [(200, -60.0, -120.0), (201, -60.0, -120.0), (202, 0.0, 180.0), (203, 45.0, -100.0)]
    df = spark.createDataFrame(pts, "point_id bigint, lat double, lon double")
    got = {r["point_id"]: (r["nearest_id"], r["distance_km"]) for r in nearest_reference_points(df, ref).collect()}
    for pid, lat, lon in pts:
        d, best = min((_km((lat, lon), v), k) for k, v in POINTS.items())
        assert got[pid][0] == best and abs(got[pid][1] - d) < 1e-6


def test_proximity_groups_on_station_list(spark, sf001):
    import pyarrow.parquet as pq

    from feedframe.plans.spatial import station_proximity_groups

    st = pq.read_table(f"{sf001}/stations.parquet").to_pylist()
    parent = {s["station_id"]: s["station_id"] for s in st}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i, a in enumerate(st):
        for b in st[i + 1:]:
            if _km((a["lat"], a["lon"]), (b["lat"], b["lon"])) <= 25.0:
                ra, rb = find(a["station_id"]), find(b["station_id"])
                parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for s in parent:
        members.setdefault(find(s), []).append(s)
    want = {s: (min(m), len(m)) for m in members.values() for s in m}
    got = {r["station_id"]: (r["group_id"], r["group_size"]) for r in station_proximity_groups(spark, sf001).collect()}
    assert got == want
