"""CSV readers that follow a pandas-style dialect and keep each record's
position in its file.

Dialect: comma separator, double-quote quoting with doubled quotes as the
escape, quoted fields may hold commas and line breaks, LF or CRLF endings,
a leading byte-order mark ignored, blank lines skipped, short records padded
with NULL, extra fields dropped, padding inside fields kept, an empty field
read as NULL.  Spark's reader does all of this with ``multiLine`` on, which
reads each file start to end in one task (a quoted line break makes a file
unsplittable) while many files still load in parallel.  Left to find the line end by
itself, the reader would turn every CR LF of a file into LF, inside quotes too.  So all
files are read with LF as the end, and the CR before it is taken off the last field.

Positions: rows of one file come out of a multi-line read in file order, so
numbering them by ``monotonically_increasing_id`` inside each path gives the
1-based record number.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


CSV_READ_OPTIONS = {
    "multiLine": "true",
    "lineSep": "\n",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Text that a pandas-style reader takes for a missing value.
MISSING_TOKENS = ("NA", "N/A", "null", "NaN", "")


def _paths(paths: str | Sequence[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def _relative_path(root: str | None, file_col: str | None = None) -> Column:
    path = F.regexp_replace(F.col(file_col or "_metadata.file_path"), r"^file:", "")
    if root:
        prefix = root[len("file:"):] if root.startswith("file:") else root
        path = F.substring(path, len(prefix.rstrip("/")) + 1, 1 << 30)
    return path


def without_line_ends(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Take the CR of CR LF line ends off the last field of each record, and drop blank lines.

    ``fields`` are text columns in the order of the file, as read with LF as the line end.
    A field that was nothing but the CR becomes NULL.  (A quoted last field that really ends
    in a CR loses it, as the reader doesn't tell whether a field was quoted.)
    """
    cleaned, last = {}, F.lit(True)
    for name in reversed(fields):
        field = F.col(f"`{name}`")
        ended = last & field.endswith("\r")
        cleaned[name] = F.when(ended, F.nullif(F.regexp_replace(field, r"\r\z", ""), F.lit(""))).otherwise(field)
        last = last & field.isNull()
    blank = F.lit(len(fields) > 1) & F.col(f"`{fields[0]}`").eqNullSafe("\r")
    for name in fields[1:]:
        blank = blank & F.col(f"`{name}`").isNull()
    return df.where(~blank).withColumns(cleaned)


def _numbered(
    df: DataFrame, columns: Sequence[str], root: str | None, number: str, file_col: str | None = None
) -> DataFrame:
    """Number the records of each file from 1, in file order.

    A multi-line read parses each file start to end in one task, and its
    records get consecutive ids there; the window over one path sorts rows
    that one task produced, so it adds no per-file limit beyond the read
    itself, and it runs on the same single scan as the rows.
    """
    staged = df.select(
        _relative_path(root, file_col).alias("path"),
        F.monotonically_increasing_id().alias("_pos"),
        *columns,
    )
    w = Window.partitionBy("path").orderBy("_pos")
    return staged.select("path", F.row_number().over(w).cast("bigint").alias(number), *columns)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (checked on the driver)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def empty_table(spark: SparkSession, columns: Sequence[str]) -> DataFrame:
    schema = ", ".join(["path STRING", "line_no BIGINT", *[f"`{c}` STRING" for c in columns]])
    return spark.createDataFrame([], schema)


def _read_records(
    spark: SparkSession, paths: str | Sequence[str], fields: Sequence[str], malformed: str | None, glob: str | None, recursive: bool
) -> DataFrame:
    """Records of CSV files by field position, headers included, with ``_file``."""
    columns = [*fields, malformed] if malformed else fields
    reader = spark.read.schema(", ".join(f"`{c}` STRING" for c in columns)).options(**CSV_READ_OPTIONS)
    if malformed:
        reader = reader.option("columnNameOfCorruptRecord", malformed)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    records = reader.csv(_paths(paths)).select("*", F.col("_metadata.file_path").alias("_file"))
    return without_line_ends(records, fields)


def read_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    columns: Sequence[str],
    root: str | None = None,
    glob: str | None = "*.csv",
    recursive: bool = True,
    malformed_column: str | None = None,
) -> DataFrame:
    """Read CSV files whose header must equal ``columns``; all values as text.

    Returns ``path`` (relative to ``root`` when given), ``line_no`` (1-based
    data record number) and the columns.  A missing path fails at once; a
    file whose header differs from ``columns`` fails the read.  With
    ``malformed_column``, a record with too few or too many fields keeps
    its raw text there (NULL for well-formed records).
    """
    malformed = malformed_column or "_malformed"
    records = _read_records(spark, paths, columns, malformed, glob, recursive)
    numbered = _numbered(records, [*columns, malformed], root, "record_no", file_col="_file")
    same = F.col(f"`{malformed}`").isNull()
    for name in columns:
        same = same & F.col(f"`{name}`").eqNullSafe(name)
    wrong = F.concat(F.lit(f"The header is not {','.join(columns)}: "), F.col("path"))
    is_data = F.when(F.col("record_no") > 1, True).when(same, False).otherwise(F.raise_error(wrong).cast("boolean"))
    kept = [*columns, malformed] if malformed_column else columns
    return numbered.where(is_data).select("path", (F.col("record_no") - 1).alias("line_no"), *(F.col(f"`{c}`") for c in kept))


def read_csv_records(
    spark: SparkSession,
    paths: str | Sequence[str],
    width: int,
    root: str | None = None,
    glob: str | None = "*.csv",
    recursive: bool = True,
) -> DataFrame:
    """Every record of CSV files, the header included, by field position.

    For files whose header is not known in advance.  Returns ``path``,
    ``record_no`` (1 is the header) and ``_c0`` .. ``_c{width-1}``; fields
    beyond ``width`` are dropped, missing and empty ones are NULL.
    """
    names = [f"_c{i}" for i in range(width)]
    return _numbered(_read_records(spark, paths, names, None, glob, recursive), names, root, "record_no", file_col="_file")


def missing_to_null(col: Column | str, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """NULL for missing-value tokens, the text otherwise."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isin(*tokens), F.lit(None).cast("string")).otherwise(c)


def parse_typed(col: Column | str, spark_type: str) -> tuple[Column, Column]:
    """(typed value, bad flag): tokens give NULL; other unparsable text gives NULL and bad=True."""
    text = missing_to_null(col)
    if spark_type == "date":
        value = F.try_to_date(text, "yyyy-MM-dd")
    else:
        # A cast alone would take Java's suffixed numbers, such as 12d.
        value = F.when(~text.rlike(r"[0-9.][dDfF]\s*$"), text.try_cast(spark_type))
    return value, text.isNotNull() & value.isNull()


def typed_columns(df: DataFrame, types: Mapping[str, str], keep: Sequence[str]) -> DataFrame:
    """Cast text columns to ``types`` with missing tokens as NULL and a ``bad_value`` flag."""
    out, bad = [], F.lit(False)
    for name, spark_type in types.items():
        if spark_type == "string":
            out.append(F.col(name))
            continue
        value, is_bad = parse_typed(name, spark_type)
        out.append(value.alias(name))
        bad = bad | is_bad
    return df.select(*keep, *out, bad.alias("bad_value"))


def csv_scan_many(
    spark: SparkSession,
    paths_by_name: Mapping[str, str | Sequence[str]],
    columns_by_name: Mapping[str, Sequence[str]],
    root: str | None = None,
) -> dict[str, DataFrame]:
    """Open several CSV datasets at once, each with its own declared header.

    Returns one lazy DataFrame per name; nothing is read until an action, so
    the datasets stay independent and a caller can combine or count them in
    a single job.
    """
    return {
        name: read_csv(spark, paths, columns_by_name[name], root=root)
        for name, paths in paths_by_name.items()
    }
