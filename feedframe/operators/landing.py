"""Operators over the landing-area delivery log (one row per delivered file,
with its whole text): inventories, rewrites and header checks.  They need no
file system access, so they can audit a landing area before it is read."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedframe.functions.csv_text import csv_fields, csv_records

# The two observation CSV layouts a weather job writes.
OBSERVATION_LAYOUTS = {
    "celsius_c": "location,temperature_c,weather_condition,timestamp",
    "celsius_long": "location,temperature_celsius,weather_condition,timestamp",
}

# Quoted text, which may hold line breaks, up to its closing quote or the end of
# a file that was cut off.  A doubled quote reads as two quoted texts in a row.
QUOTED = r'"[^"]*("|\z)'


def in_glob(path: Column, suffix: str = ".csv") -> Column:
    """True when the last path segment ends with ``suffix`` (case-sensitive)."""
    return F.regexp_extract(path, r"([^/]*)$", 1).endswith(F.lit(suffix))


def latest_versions(deliveries: DataFrame) -> DataFrame:
    """Per path: deliveries and the latest one (greatest modified_at, then file_id)."""
    agg = deliveries.groupBy("path").agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.max(F.struct("modified_at", "file_id", "size_bytes")).alias("m"),
    )
    return agg.select(
        "path",
        "n_versions",
        F.col("m.file_id").alias("latest_file_id"),
        F.col("m.modified_at").alias("latest_at"),
        F.col("m.size_bytes").alias("latest_size"),
        in_glob(F.col("path")).alias("in_glob"),
    )


def latest_content(deliveries: DataFrame) -> DataFrame:
    """The current file of each path: its latest delivery's id and content."""
    agg = deliveries.groupBy("path").agg(F.max(F.struct("modified_at", "file_id", "content")).alias("m"))
    return agg.select("path", F.col("m.file_id").alias("file_id"), F.col("m.content").alias("content"))


def first_content(deliveries: DataFrame) -> DataFrame:
    """The first delivery of each path (least modified_at, then file_id)."""
    agg = deliveries.groupBy("path").agg(F.min(F.struct("modified_at", "file_id", "content")).alias("m"))
    return agg.select(
        "path",
        F.col("m.file_id").alias("file_id"),
        F.col("m.modified_at").alias("modified_at"),
        F.col("m.content").alias("content"),
    )


def rewrites(deliveries: DataFrame) -> DataFrame:
    """Every delivery of a path after its first one, and whether its text changed.

    Texts are compared by their SHA-256, so only digests are shuffled.
    """
    deliveries = deliveries.select("file_id", "path", "modified_at", F.sha2("content", 256).alias("content"))
    first = first_content(deliveries).select(
        "path", F.col("file_id").alias("first_file_id"), F.col("content").alias("first_content")
    )
    j = deliveries.join(first, "path")
    return j.where(F.col("file_id") != F.col("first_file_id")).select(
        "file_id",
        "path",
        "modified_at",
        "first_file_id",
        (F.col("content") == F.col("first_content")).alias("same_content"),
    )


def header_line(content: Column) -> Column:
    """First line of a file's text, without a byte-order mark or line end."""
    return F.regexp_extract(F.regexp_replace(content, r"^\x{FEFF}", ""), r"^([^\r\n]*)", 1)


def header_layout(content: Column, layouts: Mapping[str, str] = OBSERVATION_LAYOUTS) -> Column:
    """Name of the layout whose header the text starts with, 'empty' or 'unknown'."""
    head = header_line(content)
    out = F.when(F.length(content) == 0, F.lit("empty"))
    for name, header in layouts.items():
        out = out.when(head == F.lit(header), F.lit(name))
    return out.otherwise(F.lit("unknown"))


def record_count(content: Column) -> Column:
    """Records after the header, the file's first line: non-blank lines that start a record."""
    plain = F.regexp_replace(F.regexp_replace(content, r"^\x{FEFF}", ""), QUOTED, "q")
    headed = plain.rlike(r"^[^\r\n]").cast("int")
    return (F.coalesce(F.regexp_count(plain, F.lit(r"[^\r\n]+")), F.lit(0)) - headed).cast("bigint")


def delivered_records(deliveries: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Data records of delivered CSV files whose header is ``columns``, all values as text.

    Returns ``file_id``, ``path``, ``modified_at``, ``line_no`` (from 1 in each file) and
    the columns.  A file with another header fails the job; an empty one has no records.
    """
    records = deliveries.select(
        "file_id", "path", "modified_at", F.posexplode(csv_records(F.col("content"))).alias("line_no", "record")
    ).withColumn("fields", csv_fields(F.col("record"), columns))
    wrong = F.concat(F.lit(f"The header is not {','.join(columns)}: "), F.col("path"))
    is_data = (
        F.when(F.col("line_no") > 0, True)
        .when(F.col("record") == ",".join(columns), False)
        .otherwise(F.raise_error(wrong).cast("boolean"))
    )
    return records.where(is_data).select(
        "file_id", "path", "modified_at", F.col("line_no").cast("bigint").alias("line_no"), "fields.*"
    )
