"""Shared steps of the corpus operators: reading tables and mapping texts by Arrow."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

PIECE_BYTES = 2 << 20
BATCH_BYTES = 4 << 20


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def text_size(column: str = "text") -> Column:
    """UTF-8 bytes of a text and one for its end; a null text has no bytes."""
    return F.coalesce(F.octet_length(column), F.lit(0)).cast("long") + 1


def use_small_batches(spark: SparkSession) -> None:
    """Let the session send rows to Python in Arrow batches of about ``BATCH_BYTES``.

    By default 10,000 texts go at once, which takes several times their size in memory
    for each task.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def pieces(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose texts hold about ``PIECE_BYTES`` bytes (one row at least)."""
    texts = batch.column(column).cast(pa.large_string())
    if not len(batch):
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset :][: len(texts) + 1]
    at = 0
    while at < len(batch):
        to = int(np.searchsorted(offsets, offsets[at] + PIECE_BYTES, side="right")) - 1
        to = min(max(to, at + 1), len(batch))
        yield batch.slice(at, to - at)
        at = to


def map_texts(
    df: DataFrame,
    work: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    column: str = "text",
) -> DataFrame:
    """Apply ``work`` to slices of ``df`` of bounded size, all rows of it in some slice."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, column):
                yield work(piece)

    use_small_batches(df.sparkSession)
    return df.mapInArrow(run, schema)


def with_text_result(
    df: DataFrame,
    text_column: str,
    name: str,
    work: Callable[[pa.Array], pa.Array],
    kind: str,
) -> DataFrame:
    """``df`` with the column ``name`` of type ``kind``: ``work`` applied to the texts.

    All other columns pass through unchanged; one already called ``name`` is replaced.
    """
    kept = [c for c in df.columns if c != name or c == text_column]
    at = kept.index(text_column)
    plain = df.select(*(F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(kept)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, f"c{at}"):
                yield pa.RecordBatch.from_arrays(
                    [*piece.columns, work(piece.column(at))], [*piece.schema.names, "result"]
                )

    use_small_batches(df.sparkSession)
    done = plain.mapInArrow(run, StructType([*plain.schema.fields, StructField("result", _type(kind))]))
    back = [F.col(f"c{i}").alias(c) for i, c in enumerate(kept) if c != name]
    return done.select(*back, F.col("result").alias(name))


def _type(kind: str) -> DataType:
    return StructType.fromDDL(f"result {kind}")["result"].dataType
