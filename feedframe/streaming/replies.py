"""Structured Streaming jobs over arriving replies.

Replies arrive as Parquet files in a source folder.  Every job keeps its
progress in a checkpoint folder, so a stopped job resumes where it left off
and counts nothing twice.  Sinks written from ``foreachBatch`` write each
micro-batch to a folder named after its batch id with overwrite, so a batch
replayed after a failure replaces its own earlier attempt instead of adding
rows.

Deduplication and per-station results keep state in the state store.  No
watermark drops rows: a copy or a late reply is handled whenever it comes,
so dedup state grows with the number of distinct replies (use the RocksDB
state store provider at scale), while per-station and per-window results
are bounded by stations and hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedframe.operators import observations as obs
from feedframe.tables import SCHEMAS


def reply_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Replies read as a stream with the declared reply schema."""
    reader = spark.readStream.schema(SCHEMAS["api_responses"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _run(query_writer, available_now: bool = True):
    q = query_writer.trigger(availableNow=True).start() if available_now else query_writer.start()
    if available_now:
        q.awaitTermination()
    return q


def _batch_writer(path: str, fmt: str = "parquet"):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").format(fmt).save(f"{path}/batch_id={batch_id}")

    return write


def dedup_replies_stream(spark: SparkSession, source: str, sink: str, checkpoint: str) -> None:
    """Append each reply once to ``sink`` although the feed delivers some twice."""
    stream = reply_stream(spark, source).dropDuplicates(["response_id"])
    _run(stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(_batch_writer(sink)))


def reply_window_counts_stream(spark: SparkSession, source: str, sink: str, checkpoint: str) -> None:
    """Distinct replies per station and one-hour event-time window of arrival.

    In update mode each micro-batch writes only the windows it changed, to
    its own batch folder; ``read_latest_rows`` gives the current counts.
    """
    stream = reply_stream(spark, source).dropDuplicates(["response_id"])
    counts = stream.groupBy("station_id", F.window("received_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("n_replies"),
        F.count_if(F.col("status") == 200).alias("n_ok"),
    )
    result = counts.select(
        "station_id",
        F.col("w.start").alias("window_start"),
        "n_replies",
        "n_ok",
        (F.col("n_replies") - F.col("n_ok")).alias("n_failed"),
    )

    _run(result.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(_batch_writer(sink)))


def current_conditions_stream(spark: SparkSession, source: str, sink: str, checkpoint: str) -> None:
    """Each station's latest usable observation, whatever order replies arrive in.

    Update mode: each micro-batch writes the stations it changed to its own
    batch folder; ``read_latest_rows`` gives the current table.
    """
    o = obs.weather_etl(
        reply_stream(spark, source), keep=("response_id", "station_id", "received_at"), with_dt=True, dedup=False
    )
    latest = o.groupBy("station_id").agg(
        F.max(F.struct("dt", "received_at", "response_id", "location", "temperature_c", "weather_condition")).alias("m")
    )

    _run(latest.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(_batch_writer(sink)))


def observation_sink_stream(
    spark: SparkSession, source: str, observations_sink: str, quarantine_sink: str, checkpoint: str
) -> None:
    """Flatten replies as they arrive: usable ones to the observation sink,
    invalid 200 replies to the quarantine sink, each reply once."""
    classified = obs.classify_replies(reply_stream(spark, source))
    narrow = classified.select(
        "response_id",
        "station_id",
        "reason",
        F.when(F.col("reason").isNotNull(), F.col("body")).alias("body"),
        F.col("name").alias("location"),
        obs.kelvin_to_celsius("temp").alias("temperature_c"),
        F.col("condition").alias("weather_condition"),
        obs.epoch_to_utc_text("dt").alias("timestamp"),
    ).dropDuplicates(["response_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            batch.where(F.col("reason").isNull()).select(
                "response_id", "station_id", "location", "temperature_c", "weather_condition", "timestamp"
            ).write.mode("overwrite").parquet(f"{observations_sink}/batch_id={batch_id}")
            batch.where(F.col("reason").isNotNull()).select(
                "response_id", "station_id", "reason", "body"
            ).write.mode("overwrite").parquet(f"{quarantine_sink}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    _run(narrow.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write))


def read_sink(spark: SparkSession, sink: str) -> DataFrame:
    """A sink written per batch, as one table (without the batch id)."""
    return spark.read.parquet(sink).drop("batch_id")


def read_latest_rows(spark: SparkSession, sink: str, keys: list[str]) -> DataFrame:
    """An update-mode sink written per batch, reduced to the latest row per key.

    A key's row from the highest batch id carries its current aggregate; the
    reduction is an ordinary partial aggregate over the update rows.
    """
    df = spark.read.parquet(sink)
    values = [c for c in df.columns if c not in keys and c != "batch_id"]
    # The batch id is compared as a number even where partition values are read as text.
    batch = F.col("batch_id").cast("bigint")
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*values), batch).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def read_current_conditions(spark: SparkSession, sink: str) -> DataFrame:
    """The current-conditions sink as a table: each station's latest usable
    observation with its reading time as UTC text."""
    m = read_latest_rows(spark, sink, ["station_id"])
    return m.select(
        "station_id",
        "m.response_id",
        "m.location",
        "m.temperature_c",
        "m.weather_condition",
        obs.epoch_to_utc_text("m.dt").alias("timestamp"),
    )
