"""Word counting over text tables.

Words are the tokens of a plain ``str.split()`` (see
:mod:`feedframe.functions.text`).  Counting is a built-in regex count per
row followed by a partially aggregated sum, so huge files can be counted
line by line and the only exchange carries one partial sum per task and
group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedframe.functions.text import whitespace_tokens
from feedframe.functions.text import word_count as word_count_expr


def word_count(df: DataFrame, text_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Total number of words per group of ``by`` (one total when empty); never NULL."""
    total = F.coalesce(F.sum(word_count_expr(text_col)), F.lit(0)).cast("bigint").alias("n_words")
    if by:
        return df.groupBy(*by).agg(total)
    return df.agg(total)


def tokens_with_positions(df: DataFrame, text_col: str, keep: Sequence[str]) -> DataFrame:
    """One row per token with its 0-based position in the text."""
    return df.select(*keep, F.posexplode(whitespace_tokens(text_col)).alias("pos", "token")).withColumn(
        "pos", F.col("pos").cast("bigint")
    )


def token_frequency(tokens: DataFrame, doc_key: str) -> DataFrame:
    """Occurrences and number of documents per distinct token (exact text).

    Counting first per (document, token) and then per token keeps both
    steps partially aggregated; a very common token never gathers its raw
    occurrences in one task.
    """
    per_doc = tokens.groupBy("token", doc_key).agg(F.count(F.lit(1)).alias("n"))
    return per_doc.groupBy("token").agg(
        F.sum("n").cast("bigint").alias("n"), F.count(F.lit(1)).alias("n_files")
    )
