"""Jobs that check coordinates against the station list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedframe.operators.spatial import nearest_reference_points, proximity_groups
from feedframe.tables import read_table


def station_proximity_groups(spark: SparkSession, tables_dir: str, radius_km: float = 25.0) -> DataFrame:
    """Stations grouped by chains of neighbours within ``radius_km``."""
    stations = read_table(spark, tables_dir, "stations").select("station_id", "lat", "lon")
    groups = proximity_groups(stations, radius_km)
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "group_id").select("station_id", "group_id", "group_size")


def nearest_station_per_request(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each request with coordinates: the nearest station, its distance and
    whether it is the station the request was sent for."""
    requests = read_table(spark, tables_dir, "fetch_requests").where(
        F.col("lat").isNotNull() & F.col("lon").isNotNull()
    )
    stations = read_table(spark, tables_dir, "stations").select(F.col("station_id").alias("ref_id"), "lat", "lon")
    nearest = nearest_reference_points(
        requests.select(F.col("request_id").alias("point_id"), "station_id", "lat", "lon"),
        stations,
        carry=("station_id",),
    )
    return nearest.select(
        F.col("point_id").alias("request_id"),
        "station_id",
        F.col("nearest_id").alias("nearest_station_id"),
        "distance_km",
        (F.col("nearest_id") == F.col("station_id")).alias("matches"),
    )
