"""Console-style preview of a large table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_preview(df: DataFrame, order_by: Sequence[str], edge: int = 5, max_rows: int = 60) -> DataFrame:
    """Every row when the table has at most ``max_rows`` rows, otherwise the
    first and last ``edge`` rows by ``order_by`` (which must be unique); each
    row carries ``total_rows``.

    The total is one counting job; the two ends are top-k selections
    (``TakeOrderedAndProject``), so the table is never sorted or gathered
    as a whole.
    """
    total = df.count()
    if total <= max_rows:
        shown = df
    else:
        first = df.orderBy(*[F.col(c).asc() for c in order_by]).limit(edge)
        last = df.orderBy(*[F.col(c).desc() for c in order_by]).limit(edge)
        shown = first.unionByName(last)
    return shown.withColumn("total_rows", F.lit(total).cast("bigint"))
