"""Jobs that watch the fetch feed: reply outcomes, unanswered and late
requests, retries, stale readings, transport errors and coordinates.

Joins between requests and replies are on ``request_id``, both large; the
reply side is first reduced to one narrow row per request (or per reply) so
that the join shuffles small rows.  Spark guesses far too small a size for
decoded replies and would broadcast them all, so a merge hint makes it shuffle
both sides.  The station list is small and fixed and is joined last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedframe.functions.time import timestamp_utc_date
from feedframe.operators import observations as obs
from feedframe.operators import responses as rsp
from feedframe.tables import read_table


def _replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "api_responses")


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "fetch_requests")


def response_status_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replies per station and UTC day of arrival, by outcome class."""
    r = _replies(spark, tables_dir).select("response_id", "station_id", "received_at", "status").distinct()
    s = F.col("status")
    counts = {
        "n_ok": s == 200,
        "n_client": s.between(400, 499),
        "n_server": s.between(500, 599),
        "n_other": s.isNotNull() & (s != 200) & ~s.between(400, 599),
        "n_transport": s.isNull(),
    }
    out = r.groupBy("station_id", timestamp_utc_date("received_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_total"),
        *[F.count_if(cond).alias(name) for name, cond in counts.items()],
    )
    return out.select("station_id", "day", "n_total", *counts)


def _reply_flags_per_request(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per request that got a reply: whether a 200 and a usable one came."""
    return obs.reply_outcomes(_replies(spark, tables_dir)).hint("merge")


def fetch_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fetch run: requests sent, answered, answered with 200, usable.

    ``request_id`` is unique among requests and the flags hold one row per
    request, so plain conditional counts are distinct counts.
    """
    flags = _reply_flags_per_request(spark, tables_dir)
    req = _requests(spark, tables_dir).select("request_id", "run_id", "scheduled_at")
    joined = req.join(flags, "request_id", "left")
    return joined.groupBy("run_id").agg(
        F.min("scheduled_at").alias("started_at"),
        F.count(F.lit(1)).alias("n_requests"),
        F.count_if(F.coalesce("answered", F.lit(False))).alias("n_answered"),
        F.count_if(F.coalesce("any_ok", F.lit(False))).alias("n_ok"),
        F.count_if(F.coalesce("usable", F.lit(False))).alias("n_usable"),
    )


def station_daily_availability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and UTC day of scheduling: requests sent, answered, answered
    with 200 and turned into observations, with the usable share.

    The daily view of a station's feed: a day with requests but no usable
    observation shows up with ``usable_share`` 0.  The per-request flags hold
    one row per request, so the join on the unique ``request_id`` is even,
    and the counts are partial aggregates whatever a station's share.
    """
    flags = _reply_flags_per_request(spark, tables_dir)
    req = _requests(spark, tables_dir).select(
        "request_id", "station_id", timestamp_utc_date("scheduled_at").alias("day")
    )
    counts = req.join(flags, "request_id", "left").groupBy("station_id", "day").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_if(F.coalesce("answered", F.lit(False))).alias("n_answered"),
        F.count_if(F.coalesce("any_ok", F.lit(False))).alias("n_ok"),
        F.count_if(F.coalesce("usable", F.lit(False))).alias("n_usable"),
    )
    return counts.withColumn("usable_share", F.col("n_usable") / F.col("n_requests"))


def reply_copies_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day of arrival: replies, deliveries, replies delivered more
    than once and the most copies of one reply.

    Copies are equal rows, so they share their arrival day.  Only the narrow
    (response_id, received_at) pair is shuffled, partially counted on the map
    side; the second grouping runs over one row per reply.
    """
    per_reply = _replies(spark, tables_dir).groupBy("response_id", "received_at").agg(
        F.count(F.lit(1)).alias("copies")
    )
    return per_reply.groupBy(timestamp_utc_date("received_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_replies"),
        F.sum("copies").alias("n_deliveries"),
        F.count_if(F.col("copies") > 1).alias("n_repeated"),
        F.max("copies").alias("max_copies"),
    )


def unanswered_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests with no reply at all (a transport-error row counts as a reply)."""
    answered = _replies(spark, tables_dir).select("request_id")
    return _requests(spark, tables_dir).join(answered, "request_id", "left_anti").select(
        "request_id", "run_id", "station_id", "scheduled_at", "attempt"
    )


def retry_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and station: did the first attempt or its retry give an observation."""
    flags = _reply_flags_per_request(spark, tables_dir).select("request_id", "usable")
    req = _requests(spark, tables_dir).select("request_id", "run_id", "station_id", "attempt")
    joined = req.join(flags, "request_id", "left")
    usable = F.coalesce(F.col("usable"), F.lit(False))
    out = joined.groupBy("run_id", "station_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(usable & (F.col("attempt") == 1)).alias("first_usable"),
        F.max(usable & (F.col("attempt") == 2)).alias("retry_usable"),
    )
    return out.withColumn(
        "outcome",
        F.when(F.col("first_usable"), F.lit("first"))
        .when(F.col("retry_usable"), F.lit("retry"))
        .otherwise(F.lit("failed")),
    )


def late_responses(spark: SparkSession, tables_dir: str, threshold_s: int = 3600) -> DataFrame:
    """Replies that arrived more than ``threshold_s`` seconds after scheduling."""
    r = _replies(spark, tables_dir).select("response_id", "request_id", "station_id", "received_at").distinct()
    q = _requests(spark, tables_dir).select("request_id", "scheduled_at")
    delay_us = F.unix_micros("received_at") - F.unix_micros("scheduled_at")
    return (
        r.join(q, "request_id")
        .where(delay_us > F.lit(threshold_s * 1_000_000))
        .select(
            "response_id",
            "request_id",
            "station_id",
            "scheduled_at",
            "received_at",
            F.floor(delay_us / F.lit(1_000_000)).cast("bigint").alias("delay_s"),
        )
    )


def stale_readings(spark: SparkSession, tables_dir: str, max_age_s: int = 86400) -> DataFrame:
    """Usable observations whose reading time lies over a day before scheduling."""
    o = obs.weather_etl(
        _replies(spark, tables_dir), keep=("response_id", "request_id", "station_id"), with_dt=True
    ).select("response_id", "request_id", "station_id", "dt")
    q = _requests(spark, tables_dir).select("request_id", "scheduled_at")
    age_us = F.unix_micros("scheduled_at") - F.col("dt") * F.lit(1_000_000)
    return (
        o.hint("merge").join(q, "request_id")
        .where(age_us > F.lit(max_age_s * 1_000_000))
        .select(
            "response_id",
            "station_id",
            "dt",
            "scheduled_at",
            F.floor(age_us / F.lit(1_000_000)).cast("bigint").alias("age_s"),
        )
    )


def error_message_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed replies grouped by status and logged message."""
    failed = rsp.failed_responses(
        _replies(spark, tables_dir)
        .select("response_id", "station_id", "received_at", "status", "body", "error")
        .where(~F.col("status").eqNullSafe(F.lit(200)))
        .distinct()
    )
    return failed.groupBy("status", "message").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("station_id").alias("n_stations"),
        F.min("received_at").alias("first_at"),
        F.max("received_at").alias("last_at"),
    )


def coordinate_mismatch(spark: SparkSession, tables_dir: str, tolerance: float = 0.0001) -> DataFrame:
    """Requests whose sent coordinates are missing, swapped or otherwise off."""
    q = _requests(spark, tables_dir).select("request_id", "station_id", "lat", "lon")
    s = read_table(spark, tables_dir, "stations").select(
        "station_id", F.col("lat").alias("s_lat"), F.col("lon").alias("s_lon"), F.lit(True).alias("known")
    )
    j = q.join(s, "station_id", "left")

    def near(a, b):
        return F.abs(F.col(a) - F.col(b)) <= F.lit(tolerance)

    missing = F.col("lat").isNull() | F.col("lon").isNull()
    exact = near("lat", "s_lat") & near("lon", "s_lon")
    swapped = near("lat", "s_lon") & near("lon", "s_lat")
    kind = (
        F.when(F.col("known").isNull(), F.lit("unknown_station"))
        .when(missing, F.lit("missing"))
        .when(exact, F.lit(None).cast("string"))
        .when(swapped, F.lit("swapped"))
        .otherwise(F.lit("other"))
    )
    return j.select("request_id", "station_id", kind.alias("kind")).where(F.col("kind").isNotNull())
