"""Jobs that publish observations to storage and read them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedframe.functions.time import on_utc_day, timestamp_utc_date
from feedframe.operators import observations as obs
from feedframe.plans.observation_stats import latest_per_station
from feedframe.session import checkpointed, run_folder
from feedframe.sinks.csv_snapshot import csv_snapshot_write
from feedframe.sources.csv import CSV_READ_OPTIONS
from feedframe.tables import read_table

OBSERVATION_SCHEMA = "location STRING, temperature_c DOUBLE, weather_condition STRING, timestamp STRING"


def read_snapshot(spark: SparkSession, path: str, schema: str = OBSERVATION_SCHEMA) -> DataFrame:
    """Load a CSV snapshot with its declared header; a missing path or another header fails."""
    return (
        spark.read.schema(schema)
        .options(**CSV_READ_OPTIONS)
        .option("header", "true")
        .option("enforceSchema", "false")
        .csv(path)
    )


def publish_and_reload(spark: SparkSession, replies: DataFrame, snapshot: str, staging: str) -> DataFrame:
    """Write the replies' observations as the CSV snapshot, then start the reader on it.

    With no usable reply the previous snapshot stays and is what the reader
    loads; with no previous snapshot either, the reader fails on the
    missing path.
    """
    observations = obs.weather_etl(replies).drop("response_id", "station_id")
    csv_snapshot_write(observations, snapshot, staging)
    return read_snapshot(spark, snapshot)


def weather_publish_reload(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = run_folder(spark, "weather_publish_reload")
    replies = read_table(spark, tables_dir, "api_responses")
    return publish_and_reload(spark, replies, f"{folder}/snapshot", f"{folder}/staging")


def write_day_partitions(replies: DataFrame, table: str) -> None:
    """Flatten the given replies and replace exactly the UTC days they yield.

    Days are those of ``received_at``.  Dynamic partition overwrite replaces
    only the day partitions present in the output, so a day whose replies
    give no observation keeps its earlier partition, and rerunning a day is
    idempotent.
    """
    observations = obs.weather_etl(replies, keep=("response_id", "station_id", "received_at")).select(
        timestamp_utc_date("received_at").alias("day"),
        "response_id",
        "station_id",
        "location",
        "temperature_c",
        "weather_condition",
        "timestamp",
    )
    # Rows of a day are brought together, so a day gets few files; one with a large
    # share of the data is split by size.
    (
        observations.hint("rebalance", F.col("day")).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(table)
    )


def observation_daily_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill every day of replies into a day-partitioned table, then rerun one day."""
    table = f"{run_folder(spark, 'observation_daily_partitions')}/observations"
    replies = read_table(spark, tables_dir, "api_responses")
    write_day_partitions(replies, table)
    # A rerun of the earliest day replaces that day only.
    first_day = spark.read.parquet(table).agg(F.min("day")).first()[0]
    if first_day is not None:
        write_day_partitions(replies.where(on_utc_day("received_at", first_day)), table)
    return spark.read.parquet(table).select(
        "day", "response_id", "station_id", "location", "temperature_c", "weather_condition", "timestamp"
    )


# ------------------------------------------------------------ upsert merge

CURRENT_COLUMNS = ("dt", "received_at", "response_id", "location", "temperature_c", "weather_condition")


def current_candidates(replies: DataFrame) -> DataFrame:
    """Usable observations of a batch in the form kept by the current table."""
    o = obs.weather_etl(replies, keep=("response_id", "station_id", "received_at"), with_dt=True)
    return o.select("station_id", *CURRENT_COLUMNS)


def merge_current(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert by station: a batch row replaces the target's row only when it is
    newer (greater dt, then received_at, then response_id).  Reapplying a
    batch changes nothing, and late rows never overwrite newer ones."""
    both = target.select("station_id", *CURRENT_COLUMNS).unionByName(batch)
    latest = both.groupBy("station_id").agg(F.max(F.struct(*CURRENT_COLUMNS)).alias("m"))
    return latest.select("station_id", *[F.col(f"m.{c}").alias(c) for c in CURRENT_COLUMNS])


def station_current_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the replies day by day (UTC day of arrival) into a current-conditions table.

    Replies are decoded once into a day-partitioned stage, so each merge
    reads one day's candidates.  After each merge the (station-bounded)
    target is checkpointed, which cuts lineage and keeps every step small;
    the final target is written as a table and returned.
    """
    folder = run_folder(spark, "station_current_merge")
    replies = read_table(spark, tables_dir, "api_responses")
    staged = replies.select("*", timestamp_utc_date("received_at").alias("day"))
    cand = obs.weather_etl(staged, keep=("response_id", "station_id", "received_at", "day"), with_dt=True)
    cand.hint("rebalance", F.col("day")).write.mode("overwrite").partitionBy("day").parquet(f"{folder}/batches")
    batches = spark.read.parquet(f"{folder}/batches")
    # The distinct days are a calendar list, bounded by the period covered.
    days = [r["day"] for r in batches.select("day").distinct().orderBy("day").collect()]
    target = spark.createDataFrame(
        [],
        "station_id BIGINT, dt BIGINT, received_at TIMESTAMP, response_id BIGINT, "
        "location STRING, temperature_c DOUBLE, weather_condition STRING",
    )
    for day in days:
        batch = batches.where(F.col("day") == F.lit(day)).select("station_id", *CURRENT_COLUMNS)
        target = checkpointed(merge_current(target, batch))
    target.write.mode("overwrite").parquet(f"{folder}/current")
    return latest_per_station(spark.read.parquet(f"{folder}/current"))
