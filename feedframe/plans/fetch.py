"""Jobs that build requests and fetch them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedframe.functions.web import DEFAULT_ENDPOINT
from feedframe.functions.web import request_url as url_expr
from feedframe.operators import observations as obs
from feedframe.session import run_folder
from feedframe.sinks.csv_snapshot import csv_snapshot_write
from feedframe.sources.http import Transport, fetch_and_store
from feedframe.tables import read_table


def request_url(spark: SparkSession, tables_dir: str, endpoint: str = DEFAULT_ENDPOINT) -> DataFrame:
    """The URL of every request, without the credential."""
    return read_table(spark, tables_dir, "fetch_requests").select(
        "request_id", "run_id", "station_id", url_expr(endpoint, F.col("lat"), F.col("lon")).alias("url")
    )


def weather_fetch_store(
    spark: SparkSession,
    requests: DataFrame,
    transport: Transport,
    out_dir: str | None = None,
    endpoint: str = DEFAULT_ENDPOINT,
    partitions: int = 8,
) -> DataFrame:
    """The daily job: fetch every request, store the replies, flatten them and
    publish the observation snapshot.  Returns the observations."""
    out_dir = out_dir or run_folder(spark, "weather_fetch_store")
    with_url = requests.select("request_id", "run_id", "station_id", url_expr(endpoint, F.col("lat"), F.col("lon")).alias("url"))
    replies = fetch_and_store(with_url, transport, f"{out_dir}/replies", partitions=partitions)
    # Each request has one reply, so there are no copies to drop.
    observations = obs.weather_etl(replies, keep=("request_id", "run_id", "station_id"))
    csv_snapshot_write(
        observations.select("location", "temperature_c", "weather_condition", "timestamp"),
        f"{out_dir}/snapshot",
        f"{out_dir}/snapshot_staging",
    )
    return observations
