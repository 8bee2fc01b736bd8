"""Analytics over usable observations: current conditions, daily and hourly
statistics, anomalies, gaps, rankings, country summaries and coverage.

One station can hold a large share of all readings, so nothing here puts a
station's raw readings into one task: per-station results are reduced with
partially aggregated ``groupBy`` (max over a struct for "latest"), and
windows run only over small per-station summaries (days, hours or six-hour
buckets), whose size is bounded by the calendar, not by the data volume.
The station list is a small reference table; joins against it are left to
the planner, which broadcasts it when its measured size is below
``spark.sql.autoBroadcastJoinThreshold``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedframe.functions.time import (
    epoch_hour_start,
    epoch_to_timestamp,
    epoch_to_utc_date,
    epoch_to_utc_text,
)
from feedframe.operators import observations as obs
from feedframe.tables import read_table

OBS_KEEP = ("response_id", "station_id")


def usable_observations(spark: SparkSession, tables_dir: str, keep=OBS_KEEP, dedup: bool = True) -> DataFrame:
    """Observations (one per reply, or with copies when ``dedup`` is off) with the raw ``dt``."""
    replies = read_table(spark, tables_dir, "api_responses")
    return obs.weather_etl(replies, keep=keep, with_dt=True, dedup=dedup)


def latest_per_station(observations: DataFrame) -> DataFrame:
    """Most recent observation per station: greatest dt, then received_at, then response_id.

    A ``max`` over a struct is an ordinary partial aggregate, so a station
    with a huge share of rows is reduced on the map side.
    """
    latest = observations.groupBy("station_id").agg(
        F.max(
            F.struct(
                "dt",
                "received_at",
                "response_id",
                "location",
                "temperature_c",
                "weather_condition",
            )
        ).alias("m")
    )
    return latest.select(
        "station_id",
        "m.response_id",
        "m.location",
        "m.temperature_c",
        "m.weather_condition",
        epoch_to_utc_text("m.dt").alias("timestamp"),
    )


def latest_observation_per_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current conditions: the most recent usable observation of each station."""
    # A maximum cannot be changed by identical copies, so they need no dedup.
    o = usable_observations(spark, tables_dir, keep=("response_id", "station_id", "received_at"), dedup=False)
    return latest_per_station(o)


def daily_temperature(observations: DataFrame) -> DataFrame:
    return observations.groupBy("station_id", epoch_to_utc_date("dt").alias("day")).agg(
        F.count(F.lit(1)).alias("n_obs"),
        F.count_distinct("dt").alias("n_readings"),
        F.min("temperature_c").alias("min_c"),
        F.max("temperature_c").alias("max_c"),
        F.avg("temperature_c").alias("mean_c"),
    )


def daily_station_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily temperature statistics per station and UTC day of the reading."""
    return daily_temperature(usable_observations(spark, tables_dir))


def normalized_condition(col: str = "weather_condition"):
    """Condition text with case and surrounding padding removed."""
    return F.lower(F.trim(F.col(col)))


def condition_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports per UTC day and condition (trimmed, lower-cased; NULL kept)."""
    o = usable_observations(spark, tables_dir)
    return o.groupBy(epoch_to_utc_date("dt").alias("day"), normalized_condition().alias("condition")).agg(
        F.count(F.lit(1)).alias("n_obs"), F.count_distinct("station_id").alias("n_stations")
    )


def hourly_series(observations: DataFrame) -> DataFrame:
    """Mean temperature per station and UTC hour; a repeated reading
    (same station and dt) counts once, the one with the greatest response_id."""
    readings = observations.groupBy("station_id", "dt").agg(
        F.max_by("temperature_c", "response_id").alias("temperature_c")
    )
    return readings.groupBy("station_id", epoch_hour_start("dt").alias("hour")).agg(
        F.avg("temperature_c").alias("mean_c"), F.count(F.lit(1)).alias("n_readings")
    )


def hourly_station_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Readings are first reduced per (station, dt), which absorbs copies.
    return hourly_series(usable_observations(spark, tables_dir, dedup=False))


def temperature_anomaly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station-day mean against the mean of the station's preceding seven days."""
    daily = daily_temperature(usable_observations(spark, tables_dir)).select("station_id", "day", "mean_c")
    w = (
        Window.partitionBy("station_id")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-7, -1)
    )
    out = daily.select(
        "station_id",
        "day",
        "mean_c",
        F.avg("mean_c").over(w).alias("baseline_c"),
        F.count("mean_c").over(w).alias("n_baseline_days"),
    )
    return out.select(
        "station_id",
        "day",
        "mean_c",
        "baseline_c",
        (F.col("mean_c") - F.col("baseline_c")).alias("anomaly_c"),
        "n_baseline_days",
    )


def reading_gaps(observations: DataFrame, min_gap_s: int = 21600) -> DataFrame:
    """Gaps longer than ``min_gap_s`` between consecutive readings of a station.

    Two readings closer than the bucket width can never frame such a gap, so
    the readings are first reduced to the first and last ``dt`` of each
    ``min_gap_s``-wide bucket; the ordered comparison then runs over these
    summaries only (a few per day and station), never over raw readings.
    """
    bucket = F.floor(F.col("dt") / F.lit(min_gap_s))
    buckets = observations.groupBy("station_id", bucket.alias("bucket")).agg(
        F.min("dt").alias("first_dt"), F.max("dt").alias("last_dt")
    )
    w = Window.partitionBy("station_id").orderBy("bucket")
    nxt = buckets.select("station_id", "last_dt", F.lead("first_dt").over(w).alias("next_dt"))
    gaps = nxt.where((F.col("next_dt") - F.col("last_dt")) > F.lit(min_gap_s))
    return gaps.select(
        "station_id",
        epoch_to_timestamp("last_dt").alias("gap_start"),
        epoch_to_timestamp("next_dt").alias("gap_end"),
        (F.col("next_dt") - F.col("last_dt")).alias("gap_s"),
    )


def observation_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods over six hours without a usable reading, per station."""
    return reading_gaps(usable_observations(spark, tables_dir, dedup=False))


def top_hottest_stations_daily(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` stations with the highest daily maximum, per UTC day."""
    daily = daily_temperature(usable_observations(spark, tables_dir)).select("station_id", "day", "max_c")
    w = Window.partitionBy("day").orderBy(F.col("max_c").desc(), F.col("station_id").asc())
    ranked = daily.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("day", F.col("rank").cast("int").alias("rank"), "station_id", "max_c")


def station_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station to country code, trimmed and upper-cased."""
    return read_table(spark, tables_dir, "stations").select(
        "station_id", F.upper(F.trim(F.col("country"))).alias("country")
    )


def country_temperature_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Temperature summary per country; unknown or missing country is one group."""
    per_station = usable_observations(spark, tables_dir).groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("temperature_c").alias("s"),
        F.min("temperature_c").alias("lo"),
        F.max("temperature_c").alias("hi"),
    )
    joined = per_station.join(station_countries(spark, tables_dir), "station_id", "left")
    return joined.groupBy("country").agg(
        F.count(F.lit(1)).alias("n_stations"),
        F.sum("n").alias("n_obs"),
        (F.sum("s") / F.sum("n")).alias("mean_c"),
        F.min("lo").alias("min_c"),
        F.max("hi").alias("max_c"),
    )


def station_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per registered station: requests, observations, days covered, first and last reading."""
    stations = read_table(spark, tables_dir, "stations").select("station_id")
    requests = read_table(spark, tables_dir, "fetch_requests").groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n_requests")
    )
    o = usable_observations(spark, tables_dir)
    per_day = o.groupBy("station_id", epoch_to_utc_date("dt").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.min("dt").alias("lo"), F.max("dt").alias("hi")
    )
    per_station = per_day.groupBy("station_id").agg(
        F.sum("n").alias("n_obs"),
        F.count(F.lit(1)).alias("n_days"),
        F.min("lo").alias("lo"),
        F.max("hi").alias("hi"),
    )
    j = stations.join(requests, "station_id", "left").join(per_station, "station_id", "left")
    return j.select(
        "station_id",
        F.coalesce("n_requests", F.lit(0)).cast("bigint").alias("n_requests"),
        F.coalesce("n_obs", F.lit(0)).cast("bigint").alias("n_obs"),
        F.coalesce("n_days", F.lit(0)).cast("bigint").alias("n_days"),
        epoch_to_timestamp("lo").alias("first_obs"),
        epoch_to_timestamp("hi").alias("last_obs"),
    )


def temperature_gap_fill(spark: SparkSession, tables_dir: str, max_hole_h: int = 6) -> DataFrame:
    """Linear interpolation of holes of at most ``max_hole_h`` hours in hourly series."""
    hourly = hourly_series(usable_observations(spark, tables_dir, dedup=False)).select(
        "station_id", (F.unix_seconds("hour") / 3600).cast("bigint").alias("h"), "mean_c"
    )
    w = Window.partitionBy("station_id").orderBy("h")
    pairs = hourly.select(
        "station_id",
        F.col("h").alias("h1"),
        F.col("mean_c").alias("c1"),
        F.lead("h").over(w).alias("h2"),
        F.lead("mean_c").over(w).alias("c2"),
    ).where((F.col("h2") - F.col("h1") > 1) & (F.col("h2") - F.col("h1") <= max_hole_h))
    filled = pairs.select(
        "*", F.explode(F.sequence(F.col("h1") + 1, F.col("h2") - 1)).alias("h")
    )
    return filled.select(
        "station_id",
        F.timestamp_seconds(F.col("h") * 3600).alias("hour"),
        (
            F.col("c1")
            + (F.col("c2") - F.col("c1")) * (F.col("h") - F.col("h1")) / (F.col("h2") - F.col("h1"))
        ).alias("filled_c"),
    )
