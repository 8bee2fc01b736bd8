"""Jobs over text files on storage (``root`` holds the files' folders)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedframe.functions.text import word_count
from feedframe.sources.text import text_scan as scan


def text_scan(spark: SparkSession, root: str) -> DataFrame:
    return scan(spark, root, root=root)


def text_line_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Words per line of each file; per file they add up to the file's count."""
    return scan(spark, root, root=root, per_line=("n_words", word_count))
