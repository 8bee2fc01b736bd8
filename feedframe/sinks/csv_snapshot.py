"""CSV snapshots that are only replaced by good data.

A plain ``write.mode("overwrite")`` deletes the old snapshot before it knows
whether the new input has rows (an empty input leaves a header-only file, a
failing plan an empty folder).  ``csv_snapshot_write`` therefore stages the
new rows as Parquet first, checks that the stage has rows, and only then
overwrites the snapshot from the stage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

# Writer options that keep values as a pandas-style CSV has them: quotes are
# doubled, padding is kept, empty strings are written as empty fields.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}


def csv_snapshot_write(
    df: DataFrame,
    path: str,
    staging: str,
    partition_by: Sequence[str] = (),
) -> bool:
    """Replace the CSV snapshot at ``path`` with ``df``; keep it when ``df`` is empty.

    ``staging`` is a folder owned by this call (on shared storage).  Returns
    True when the snapshot was replaced.  If computing ``df`` fails, the
    error propagates before the snapshot is touched.
    """
    spark = df.sparkSession
    df.write.mode("overwrite").parquet(staging)
    staged = spark.read.parquet(staging)
    if staged.isEmpty():
        return False
    writer = staged.write.mode("overwrite").options(**CSV_WRITE_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)
    return True
