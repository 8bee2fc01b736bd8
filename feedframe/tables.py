"""Declared schemas of the feed's raw tables and a reader that applies them.

Reading with a declared schema keeps a job from silently changing shape when
an upstream writer adds, drops or retypes a column, and lets Parquet prune
every column a query does not use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMAS: dict[str, str] = {
    # Reference list of polled places.
    "stations": (
        "station_id BIGINT, name STRING, country STRING, lat DOUBLE, lon DOUBLE, "
        "tz_offset_s INT, elevation_m DOUBLE"
    ),
    # One row per HTTP request sent by a fetch run.
    "fetch_requests": (
        "request_id BIGINT, run_id BIGINT, station_id BIGINT, lat DOUBLE, "
        "lon DOUBLE, scheduled_at TIMESTAMP, attempt INT"
    ),
    # Raw replies, delivered at least once.
    "api_responses": (
        "response_id BIGINT, request_id BIGINT, station_id BIGINT, "
        "received_at TIMESTAMP, status INT, body STRING, error STRING"
    ),
    # Files that arrived in the landing area, with their whole text.
    "landing_files": (
        "file_id BIGINT, path STRING, modified_at TIMESTAMP, size_bytes BIGINT, "
        "content STRING"
    ),
    # Plain text files whose words are counted.
    "text_files": "file_id BIGINT, path STRING, content STRING",
    # Named values published by tasks, as logged.
    "task_values": (
        "value_id BIGINT, run_id BIGINT, dag_id STRING, task_id STRING, key STRING, "
        "value STRING, pushed_at TIMESTAMP"
    ),
}


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
