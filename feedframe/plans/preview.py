"""Preview job over the request table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedframe.operators.preview import table_preview as preview
from feedframe.tables import read_table


def table_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests shown like a console print, by request_id."""
    return preview(read_table(spark, tables_dir, "fetch_requests"), ["request_id"])
