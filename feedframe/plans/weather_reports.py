"""Reports made of the whole payload of weather replies: daily station weather, warning
periods, and the weather that each request's reader would have seen."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedframe.functions.payload import kelvin_to_celsius, nested_field
from feedframe.functions.time import epoch_to_utc_date
from feedframe.operators import observations as obs
from feedframe.plans.observation_stats import normalized_condition
from feedframe.tables import read_table

DAY = 86400


def station_daily_weather_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Temperatures, strongest gust, heaviest rain and usual condition per station and local day.

    Replies with the same station and reading time are one reading, that of the greatest
    reply id.  Of equally frequent conditions the one that sorts first counts.
    """
    fields = {"gust": ("$.wind.gust", "number"), "rain": ("$.rain['1h']", "number")}
    replies = obs.usable_payloads(
        read_table(spark, tables_dir, "api_responses"), ("response_id", "station_id"), extra=fields
    )
    values = F.struct("temp", "gust", "rain", "condition")
    readings = replies.groupBy("station_id", "dt").agg(F.max_by(values, "response_id").alias("v")).select("station_id", "dt", "v.*")
    offsets = read_table(spark, tables_dir, "stations").select("station_id", "tz_offset_s")
    local = F.col("dt") + F.coalesce("tz_offset_s", F.lit(0))
    # First by condition, so that a day is put together from a few rows however many readings it has.
    by_condition = (
        readings.join(offsets, "station_id", "left")
        .groupBy("station_id", epoch_to_utc_date(local).alias("day"), normalized_condition("condition").alias("condition"))
        .agg(F.count(F.lit(1)).alias("n"), F.min("temp").alias("low"), F.max("temp").alias("high"), F.max("gust").alias("gust"), F.max("rain").alias("rain"))
    )
    usual = F.min(F.when(F.col("condition").isNotNull(), F.struct((-F.col("n")).alias("n"), "condition")))
    return by_condition.groupBy("station_id", "day").agg(
        F.sum("n").alias("n_readings"),
        kelvin_to_celsius(F.min("low")).alias("min_c"),
        kelvin_to_celsius(F.max("high")).alias("max_c"),
        F.max("gust").alias("max_gust"),
        F.coalesce(F.max("rain"), F.lit(0.0)).alias("max_rain_1h"),
        usual.getField("condition").alias("prevailing"),
    )


def merge_periods(periods: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join periods of the same ``keys`` that share a moment, directly or through others.

    ``periods`` has ``start`` and ``end``, both included, and ``n``, which is summed up.
    """
    order = Window.partitionBy(*keys).orderBy("start", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = periods.withColumn("begins", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int"))
    return (
        begins.withColumn("nth", F.sum("begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*keys, "nth")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("n").alias("n"))
        .drop("nth")
    )


def weather_alert_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Continuous warning periods per station and event, from the alerts that replies repeat.

    Alerts are merged by the day they start on first and then over all days, so no task
    has to order all alerts of a station.
    """
    replies = obs.usable_payloads(
        read_table(spark, tables_dir, "api_responses"), ("station_id",), extra={"alerts": ("$.alerts", "array")}
    )
    alert = F.col("alert")
    alerts = (
        replies.select("station_id", F.explode("alerts").alias("alert"))
        .select(
            "station_id",
            F.lower(F.trim(nested_field(alert, "$.event", "string"))).alias("event"),
            nested_field(alert, "$.start", "integer").alias("start"),
            nested_field(alert, "$.end", "integer").alias("end"),
        )
        .where("event IS NOT NULL AND start <= end")
        .distinct()
        .select("*", F.floor(F.col("start") / DAY).alias("day"), F.lit(1).cast("bigint").alias("n"))
    )
    merged = merge_periods(merge_periods(alerts, ["station_id", "event", "day"]), ["station_id", "event"])
    return merged.select(
        "station_id", "event", F.col("start").alias("period_start"), F.col("end").alias("period_end"), F.col("n").alias("n_alerts")
    )
