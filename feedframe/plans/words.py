"""Word counting jobs over the text-file table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedframe.functions.text import word_count as word_count_expr
from feedframe.operators import words as w
from feedframe.session import checkpointed
from feedframe.tables import read_table


def _texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "text_files")


def text_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words per text file (0 for empty or blank files)."""
    return _texts(spark, tables_dir).select("file_id", "path", word_count_expr("content").alias("n_words"))


def corpus_word_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of files and total words over the whole corpus; one row."""
    return _texts(spark, tables_dir).agg(
        F.count(F.lit(1)).alias("n_files"),
        F.coalesce(F.sum(word_count_expr("content")), F.lit(0)).cast("bigint").alias("n_words"),
    )


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words per file plus a corpus row (file_id NULL) holding the total.

    The per-file counts (one narrow row per file) are checkpointed, so the
    texts are tokenized once; the corpus row is a global aggregate over
    them and exists even for an empty corpus.
    """
    per_file = (
        _texts(spark, tables_dir)
        .select("file_id", word_count_expr("content").alias("n_words"))
    )
    per_file = checkpointed(per_file)
    corpus = per_file.agg(
        F.lit(None).cast("bigint").alias("file_id"),
        F.coalesce(F.sum("n_words"), F.lit(0)).cast("bigint").alias("n_words"),
    )
    return per_file.unionByName(corpus)


def whitespace_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every token of every file with its position."""
    return w.tokens_with_positions(_texts(spark, tables_dir), "content", keep=("file_id",))


def word_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences and files per distinct token, compared exactly."""
    tokens = w.tokens_with_positions(_texts(spark, tables_dir), "content", keep=("file_id",))
    return w.token_frequency(tokens, "file_id")
