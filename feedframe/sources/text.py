"""Text-file reader that keeps each line's number within its file."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedframe.functions.text import text_lines
from feedframe.sources.csv import _paths, _relative_path
from feedframe.sources.positions import number_in_file

BYTE_ORDER_MARK = "\ufeff"
#: Names of files whose size says nothing about the length of their text.
COMPRESSED = r"\.(gz|bz2|deflate|lz4|snappy|zst)$"


def text_scan(
    spark: SparkSession,
    paths: str | Sequence[str],
    root: str | None = None,
    recursive: bool = True,
    whole_file: bool = False,
    per_line: tuple[str, Callable[[Column], Column]] | None = None,
) -> DataFrame:
    """One row per line: ``path`` (relative to ``root``), ``line_no`` from 1, ``value``.

    Lines end at LF, CR LF or CR; a final line end adds no line, an empty
    file gives no row.  Spark's line reader splits large files into pieces
    that load in parallel (a line belongs to the piece it starts in), so no
    file has to fit in one task; line numbers come from each piece's offset
    within its file (see ``number_in_file``).  A byte-order mark stays at the
    start of the first line, except in compressed files.

    ``per_line`` = (name, function of the line) returns that value in place
    of the text, e.g. a word count; only it is staged for the numbering.

    With ``whole_file`` each non-empty file is one row (``path``, ``value``),
    its text unchanged, as a plain ``read()`` of the file gives it; such a
    file is read by one task and must stay under 2 GB.  Spark plans no split
    for an empty file, so it gives no row here either.
    """
    reader, files = spark.read, spark.read.format("binaryFile")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
        files = files.option("recursiveFileLookup", "true")
    if whole_file:
        whole = reader.text(_paths(paths), wholetext=True)
        return whole.select(_relative_path(root).alias("path"), "value")
    name, expr = per_line if per_line else ("value", lambda c: c)
    line = F.col("line")
    # What the first line gives with a mark before it; any line of a file's first split may be it.
    marked = F.when(F.col("_blk") == 0, expr(F.concat(F.lit(BYTE_ORDER_MARK), line))) if per_line else F.lit(None)
    lines = (
        reader.text(_paths(paths), lineSep="\n")
        .select(
            _relative_path(root).alias("path"),
            F.col("_metadata.file_block_start").alias("_blk"),
            F.col("_metadata.file_size").alias("_size"),
            (F.octet_length("value") + 1).alias("_bytes"),
            F.posexplode(text_lines(F.concat("value", F.lit("\n")))).alias("_nth", "line"),
        )
        .select(
            "path",
            "_blk",
            "_size",
            F.monotonically_increasing_id().alias("_pos"),
            F.when(F.col("_nth") == 0, F.col("_bytes")).otherwise(0).alias("_bytes"),
            expr(line).alias(name),
            marked.alias("_marked"),
        )
    )
    numbered = number_in_file(lines, "line_no", [name, "_marked", "_size"], total="_bytes")
    # The reader passes over a mark, so the file is three bytes longer than its lines
    # (two, if the last line has no end but was counted with one).
    has_mark = (F.col("_size") - F.col("_bytes")).isin(2, 3) & ~F.col("path").rlike(COMPRESSED)
    with_mark = F.col("_marked") if per_line else F.concat(F.lit(BYTE_ORDER_MARK), F.col(name))
    value = F.when(has_mark & (F.col("line_no") == 1), with_mark).otherwise(F.col(name))
    # The reader finds no line in a file of nothing but the mark.  Only files of its length are opened.
    mark = F.lit(BYTE_ORDER_MARK)
    alone = files.load(_paths(paths)).where((F.col("length") == 3) & (F.col("content") == F.encode(mark, "UTF-8")))
    return numbered.select("path", "line_no", value.alias(name)).union(
        alone.select(_relative_path(root, "path"), F.lit(1).cast("bigint"), expr(mark))
    )
