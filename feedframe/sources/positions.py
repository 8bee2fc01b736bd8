"""Position of each row within its file, for readers that keep line or
record numbers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedframe.session import checkpointed, stored


def number_in_file(
    staged: DataFrame, number: str, columns: Sequence[str], total: str | None = None
) -> DataFrame:
    """1-based position of each row within its file, without sorting the rows.

    ``staged`` holds ``path``, ``_blk`` (start offset of the file split the
    row was read from) and ``_pos`` (``monotonically_increasing_id`` taken
    straight after the scan).  A task reads a split's rows in file order and
    numbers them consecutively, so a row's place in its split is ``_pos``
    minus the split's smallest ``_pos``; the rows of the file's earlier
    splits come before it.  Only one row per split is aggregated and
    windowed; that table is written out, so the planner knows its size when it
    joins it to the rows.  The column ``total``, if any, is returned as its sum
    over the file.

    ``staged`` is checkpointed first, so the split table and the rows come
    from one read of the files: a second, separately planned scan could cut
    or pack the splits differently (the split size follows the cluster's
    parallelism and the session's file settings), and its ids would not
    match.  Stage only the narrow columns the result needs.
    """
    staged = checkpointed(staged)
    splits = staged.groupBy("path", "_blk").agg(
        F.min("_pos").alias("_first"),
        F.count(F.lit(1)).alias("_n"),
        *([F.sum(total).alias("_sum")] if total else []),
    )
    file = Window.partitionBy("path")
    earlier = file.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    splits = stored(
        splits.select(
            "path",
            "_blk",
            "_first",
            F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
            *([F.sum("_sum").over(file).alias(total)] if total else []),
        ),
        "number_in_file",
    )
    place = F.col("_pos") - F.col("_first") + F.col("_before") + 1
    rows = staged.drop(total) if total else staged
    return rows.join(splits, ["path", "_blk"]).select(
        "path", place.cast("bigint").alias(number), *columns, *([total] if total else [])
    )
