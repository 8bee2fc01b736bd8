"""Structured Streaming over files arriving in a watched folder.

The file source lists the folder on every trigger and hands each new path to
exactly one micro-batch; paths already seen are recorded in the checkpoint,
so a restarted job neither re-reads nor skips a file.  A file rewritten in
place keeps its path and is therefore not read again.  The folder must exist
before the stream starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from feedframe.sources.csv import (
    CSV_READ_OPTIONS,
    _numbered,
    _relative_path,
    parse_typed,
    path_exists,
    without_line_ends,
)

OBSERVATION_SCHEMA = "location STRING, temperature_c STRING, weather_condition STRING, timestamp STRING"
OBSERVATION_HEADERS = (
    "location,temperature_c,weather_condition,timestamp",
    "location,temperature_celsius,weather_condition,timestamp",
)


def _require(spark: SparkSession, directory: str) -> None:
    if not path_exists(spark, directory):
        raise FileNotFoundError(f"watched folder does not exist: {directory}")


def file_arrival_stream(
    spark: SparkSession, directory: str, schema: str = OBSERVATION_SCHEMA, glob: str = "*.csv"
) -> DataFrame:
    """Rows of newly arrived CSV files matching ``glob``, read by position
    with ``schema`` after their header line, with their ``path``.  Values that
    don't fit their type are NULL."""
    _require(spark, directory)
    fields = StructType.fromDDL(schema).fields
    stream = (
        spark.readStream.schema(", ".join(f"`{f.name}` STRING" for f in fields))
        .options(**CSV_READ_OPTIONS)
        .option("header", "true")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .csv(directory)
        .select(F.col("_metadata.file_path").alias("path"), "*")
    )
    typed = [
        F.col(f"`{f.name}`") if f.dataType == StringType() else F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name)
        for f in fields
    ]
    return without_line_ends(stream, [f.name for f in fields]).select("path", *typed)


def _observation_records(batch: DataFrame, root: str | None) -> DataFrame:
    """Data records of known-layout observation files in one micro-batch."""
    names = [f"_c{i}" for i in range(5)]
    numbered = _numbered(without_line_ends(batch, names), names, root, "record_no", file_col="_file")
    header = F.concat_ws(",", *[F.coalesce(F.col(c), F.lit("")) for c in names[:4]])
    known = F.col("_c4").isNull() & header.isin(*OBSERVATION_HEADERS)
    headers = numbered.where(F.col("record_no") == 1).select("path", known.alias("known"))
    data = numbered.where(F.col("record_no") > 1).join(headers.where("known"), "path", "left_semi")
    return data.select(
        "path",
        (F.col("record_no") - 1).alias("line_no"),
        F.col("_c0").alias("location"),
        parse_typed("_c1", "double")[0].alias("temperature_c"),
        F.col("_c2").alias("weather_condition"),
        F.col("_c3").alias("timestamp"),
    )


def observation_arrivals(
    spark: SparkSession, directory: str, sink: str, checkpoint: str, root: str | None = None
) -> None:
    """Typed rows of newly arrived observation files, appended to ``sink``.

    Rows are read by position under the ``temperature_c`` layout (files with
    the other header too), the temperature's missing-value tokens become
    NULL and the rest is cast to double; ``path`` is relative to ``root``.
    Batches are written under their batch id, so a replayed batch replaces
    itself, and the checkpoint keeps the paths already read.
    """
    stream = file_arrival_stream(spark, directory)
    typed = stream.select(
        _relative_path(root, "path").alias("path"),
        "location",
        parse_typed("temperature_c", "double")[0].alias("temperature_c"),
        "weather_condition",
        "timestamp",
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    q = typed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write).trigger(availableNow=True).start()
    q.awaitTermination()


def ingest_observation_files(
    spark: SparkSession, directory: str, sink: str, checkpoint: str, root: str | None = None
) -> None:
    """Ingest each new observation CSV once into an append-only table.

    Each micro-batch holds whole files; their header decides the layout
    (files of an unknown layout are not loaded) and records keep their
    position.  Batches are written under their batch id, so a replayed
    batch replaces itself.
    """
    _require(spark, directory)
    schema = ", ".join(f"_c{i} STRING" for i in range(5))
    stream = (
        spark.readStream.schema(schema)
        .options(**CSV_READ_OPTIONS)
        .option("header", "false")
        .option("pathGlobFilter", "*.csv")
        .option("recursiveFileLookup", "true")
        .csv(directory)
        .select("*", F.col("_metadata.file_path").alias("_file"))
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        _observation_records(batch, root).write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    q = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write).trigger(availableNow=True).start()
    q.awaitTermination()
