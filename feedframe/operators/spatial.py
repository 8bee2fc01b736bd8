"""Spatial operators over station coordinates.

Neighbour and nearest-point search use a grid on the unit sphere in 3-D:
two points within an arc of ``d`` km are within a chord of ``d / R`` and so
lie in the same or adjacent cubes of that side.  Only points of cubes near each
other ever meet, with no special case at the poles or the date line.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedframe.functions.geo import EARTH_RADIUS_KM, haversine_km, unit_vector
from feedframe.operators.graphs import components
from feedframe.session import stored


def _cells(df: DataFrame, side: float, lat: str, lon: str) -> DataFrame:
    x, y, z = unit_vector(F.col(lat), F.col(lon))
    return df.select(
        "*",
        F.floor(x / side).cast("bigint").alias("_cx"),
        F.floor(y / side).cast("bigint").alias("_cy"),
        F.floor(z / side).cast("bigint").alias("_cz"),
    )


def _centre_km(lat: str, lon: str, cell: str, side: float) -> Column:
    """Straight-line distance from a point to the centre of a cube, in units of the radius."""
    ends = zip(unit_vector(F.col(lat), F.col(lon)), ("x", "y", "z"))
    return F.sqrt(sum(F.pow(p - (F.col(f"{cell}.{axis}") + 0.5) * side, 2) for p, axis in ends))


def proximity_groups(points: DataFrame, radius_km: float, key: str = "station_id") -> DataFrame:
    """Least key that chains of neighbours within ``radius_km`` lead to from every point.

    ``points`` has the long column ``key`` (one row each) and ``lat`` and ``lon`` in
    degrees.  Returns ``key`` and ``group_id``; a point without neighbours or
    coordinates is its own group.

    The points are put in cubes so small that all points of one cube are neighbours,
    so a crowded place costs one link per point, not one per pair.  Two cubes near
    each other are first compared by one point each, the nearest to the other cube.
    Only for cubes still in different groups after that are all of their points compared.
    """
    chord = 2 * math.sin(min(radius_km / EARTH_RADIUS_KM, math.pi) / 2)
    side = chord / math.sqrt(3) * (1 - 1e-9)
    placed = stored(
        _cells(points.select(F.col(key).alias("id"), "lat", "lon").where("lat IS NOT NULL AND lon IS NOT NULL"), side, "lat", "lon")
        .select("id", "lat", "lon", F.struct(F.col("_cx").alias("x"), F.col("_cy").alias("y"), F.col("_cz").alias("z")).alias("cell")),
        "proximity_groups",
    )
    cells = stored(placed.groupBy("cell").agg(F.min("id").alias("head")), "proximity_groups")
    within = placed.join(cells, "cell").select(F.col("id").alias("a"), F.col("head").alias("b"))

    # Points within the radius lie at most two cubes apart along each axis.
    around = [F.struct(*(F.lit(o).cast("long").alias(n) for o, n in zip(step, "xyz"))) for step in product(range(-2, 3), repeat=3) if any(step)]
    moved = F.struct(*((F.col(f"cell.{n}") + F.col(f"step.{n}")).alias(n) for n in "xyz"))
    near = stored(
        cells.select("cell", F.explode(F.array(*around)).alias("step"))
        .select("cell", moved.alias("other"))
        .join(cells.select(F.col("cell").alias("other")), "other")
        .select("cell", "other"),
        "proximity_groups",
    )
    facing = (
        placed.join(near, "cell")
        .groupBy("cell", "other")
        .agg(F.min(F.struct(_centre_km("lat", "lon", "other", side), "id", "lat", "lon")).alias("p"))
        .select("cell", "other", "p.id", "p.lat", "p.lon")
    )
    first = _close(facing.toDF("cell", "other", "a", "a_lat", "a_lon"), facing.toDF("other", "cell", "b", "b_lat", "b_lon"), ["cell", "other"], radius_km)
    edges = stored(within.union(first), "proximity_groups")

    roots = components(edges)
    grouped = cells.join(roots, F.col("head") == F.col("node"), "left").select("cell", F.coalesce("root", "head").alias("root"))
    apart = (
        near.where("cell < other")
        .join(grouped.toDF("cell", "root"), "cell")
        .join(grouped.toDF("other", "other_root"), "other")
        .where("root <> other_root")
        .select("cell", "other")
    )
    left = placed.select("cell", F.col("id").alias("a"), F.col("lat").alias("a_lat"), F.col("lon").alias("a_lon"))
    right = placed.select(F.col("cell").alias("other"), F.col("id").alias("b"), F.col("lat").alias("b_lat"), F.col("lon").alias("b_lon"))
    rest = _close(apart.join(left, "cell"), right, ["other"], radius_km)
    final = components(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).union(rest))
    return points.select(key).join(final, F.col(key) == F.col("node"), "left").select(key, F.coalesce("root", key).alias("group_id"))


def _close(left: DataFrame, right: DataFrame, on: list[str], radius_km: float) -> DataFrame:
    """Pairs ``a``, ``b`` of joined points within ``radius_km``."""
    distance = haversine_km(F.col("a_lat"), F.col("a_lon"), F.col("b_lat"), F.col("b_lon"))
    return left.join(right, on).where(distance <= F.lit(radius_km)).select("a", "b")


# Search radii in km, widened eightfold per round; at the last one a cube is
# wider than the sphere (chord 2), so every reference point is a candidate.
NEAREST_SEARCH_KM = (10.0, 80.0, 640.0, 5120.0, 40960.0)


def _nearest_within(coords: DataFrame, reference: DataFrame, radius_km: float) -> DataFrame:
    """Least (distance, ref_id) among reference points in the 27 cubes around each coordinate."""
    side = radius_km / EARTH_RADIUS_KM
    probes = _cells(coords, side, "lat", "lon")
    offsets = F.array(*[F.lit(o) for o in (-1, 0, 1)])
    # The reference side is copied into its 27 neighbour cubes (bounded by the
    # reference list), so each coordinate meets each nearby point exactly once.
    targets = _cells(
        reference.select("ref_id", F.col("lat").alias("ref_lat"), F.col("lon").alias("ref_lon")),
        side,
        "ref_lat",
        "ref_lon",
    )
    for axis in ("_cx", "_cy", "_cz"):
        targets = targets.select("*", F.explode(offsets).alias("_d")).withColumn(axis, F.col(axis) + F.col("_d")).drop("_d")
    pairs = probes.join(targets, ["_cx", "_cy", "_cz"])
    dist = haversine_km(F.col("lat"), F.col("lon"), F.col("ref_lat"), F.col("ref_lon"))
    best = pairs.groupBy("lat", "lon").agg(F.min(F.struct(dist.alias("d"), F.col("ref_id"))).alias("m"))
    return best.select("lat", "lon", F.col("m.ref_id").alias("nearest_id"), F.col("m.d").alias("distance_km"))


def nearest_reference_points(
    points: DataFrame,
    reference: DataFrame,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Nearest reference point (least distance, then least id) for every point.

    ``points`` has (point_id, lat, lon); ``reference`` has (ref_id, lat, lon).
    ``carry`` columns of ``points`` pass through unchanged.

    The search runs once per distinct coordinate (points repeat the same few
    places, and the distinct is combined map-side, so a hot place costs one
    row).  Each round looks in the cubes of side ``r`` around a coordinate:
    any reference point outside them is more than ``r`` km away, so a best
    distance of at most ``r`` is final, ties included.  Coordinates not
    settled go on to the next, wider round; only places far from every
    reference point get there.  The settled coordinates are written out and
    joined back to the points as the planner sees fit for their size.
    """
    ref = reference.select("ref_id", "lat", "lon").where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    pending = stored(points.select("lat", "lon").where("lat IS NOT NULL AND lon IS NOT NULL").distinct(), "nearest")
    settled = []
    for radius_km in NEAREST_SEARCH_KM:
        best = _nearest_within(pending, ref, radius_km)
        if radius_km != NEAREST_SEARCH_KM[-1]:
            best = best.where(F.col("distance_km") <= F.lit(radius_km * (1 - 1e-9)))
        settled.append(stored(best, "nearest"))
        pending = stored(pending.join(settled[-1], ["lat", "lon"], "left_anti"), "nearest")
        if pending.isEmpty():
            break
    lookup = reduce(DataFrame.unionByName, settled)
    out = points.select("point_id", *carry, "lat", "lon").join(lookup, ["lat", "lon"], "left")
    return out.select("point_id", *carry, "nearest_id", "distance_km")
