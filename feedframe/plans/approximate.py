"""Approximate aggregates and reproducible sampling.

Sketches keep the per-group state bounded whatever the data volume and are
merged across partitions by partial aggregation: HyperLogLog for distinct
counts, KLL-style quantile summaries (``percentile_approx``) for medians,
and a seeded hash for sampling that does not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedframe.functions.time import epoch_to_utc_date, timestamp_utc_date
from feedframe.plans.observation_stats import normalized_condition, station_countries, usable_observations
from feedframe.session import checkpointed
from feedframe.tables import read_table


def approx_distinct_stations_daily(spark: SparkSession, tables_dir: str, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct stations with an observation per UTC day.

    A DataSketches HLL sketch with 2^14 buckets has about 0.8% relative
    error and is exact in its list mode for small days.
    """
    # A distinct-count sketch is not changed by copies of a reply.
    o = usable_observations(spark, tables_dir, dedup=False)
    sketches = o.groupBy(epoch_to_utc_date("dt").alias("day")).agg(
        F.hll_sketch_agg("station_id", lg_config_k).alias("sketch")
    )
    return sketches.select("day", F.hll_sketch_estimate("sketch").alias("approx_stations"))


def approx_temperature_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of Celsius temperature per country."""
    o = usable_observations(spark, tables_dir).select("station_id", "temperature_c")
    j = o.join(station_countries(spark, tables_dir), "station_id", "left")
    agg = j.groupBy("country").agg(
        F.count(F.lit(1)).alias("n_obs"),
        F.percentile_approx("temperature_c", [0.5, 0.9], accuracy).alias("q"),
    )
    return agg.select("country", "n_obs", F.col("q")[0].alias("p50_c"), F.col("q")[1].alias("p90_c"))


def reply_latency_daily(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per UTC day of scheduling: distinct replies and the delay from a
    request's scheduled time to its reply's arrival, in seconds.

    ``p50_delay_s`` and ``p95_delay_s`` come from quantile summaries whose
    rank error is about 1/``accuracy`` of the day's replies; they are merged
    across partitions, so a busy day costs a bounded state.  ``max_delay_s``
    is exact.  Copies of a reply count once; replies whose request is not in
    the request table are left out.
    """
    replies = read_table(spark, tables_dir, "api_responses").select("response_id", "request_id", "received_at").distinct()
    requests = read_table(spark, tables_dir, "fetch_requests").select("request_id", "scheduled_at")
    delay = (F.unix_micros("received_at") - F.unix_micros("scheduled_at")) / F.lit(1_000_000.0)
    timed = replies.join(requests, "request_id").select(
        timestamp_utc_date("scheduled_at").alias("day"), delay.alias("delay_s")
    )
    agg = timed.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_replies"),
        F.percentile_approx("delay_s", [0.5, 0.95], accuracy).alias("q"),
        F.max("delay_s").alias("max_delay_s"),
    )
    return agg.select(
        "day", "n_replies", F.col("q")[0].alias("p50_delay_s"), F.col("q")[1].alias("p95_delay_s"), "max_delay_s"
    )


def approx_frequent_conditions(spark: SparkSession, tables_dir: str, min_share: float = 0.05) -> DataFrame:
    """Conditions holding at least ``min_share`` of observations, with their counts.

    Texts are counted exactly: each task sends one small row for every text it has
    met, so rare texts never blur the counts of common ones.
    """
    o = usable_observations(spark, tables_dir).select(normalized_condition().alias("condition"))
    counts = checkpointed(o.groupBy("condition").agg(F.count(F.lit(1)).alias("est_count")))
    total = counts.agg(F.sum("est_count")).first()[0] or 0
    return counts.where(F.col("est_count") >= F.lit(min_share) * F.lit(total))


def sample_replies(replies: DataFrame, rate: float, seed: int) -> DataFrame:
    """Reproducible Bernoulli sample: a reply is chosen when the seeded hash
    of its ``response_id`` falls below ``rate``; partitioning and reruns do
    not change the choice."""
    u = F.xxhash64(F.lit(seed), F.col("response_id")).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)) / F.lit(float(2**63))
    return replies.where(u < F.lit(rate))


def sampled_reply_audit(spark: SparkSession, tables_dir: str, rate: float = 0.01, seed: int = 20260101) -> DataFrame:
    """A reproducible one-percent sample of distinct replies for manual audit."""
    replies = read_table(spark, tables_dir, "api_responses").select("response_id", "station_id", "status", "body")
    return sample_replies(replies, rate, seed).distinct()
