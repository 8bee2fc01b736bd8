"""From raw documents to shards of a training corpus.

Every stage takes ``(spark, docs, tables_dir)`` and returns a table; it is written as
Parquet and read again as the next stage's ``docs``.  All columns of the documents are
kept as they are, whatever their names; the last stage adds its own.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedframe.llm.decontamination import contaminated, find_benchmark_passages
from feedframe.llm.mixing import mix_sources
from feedframe.llm.near_duplicates import without_near_duplicates
from feedframe.llm.quality import labelled_documents, train_quality_model, with_quality_score
from feedframe.llm.sharding import shard_rows
from feedframe.llm.texts import read, text_size
from feedframe.session import stored


def _free_name(docs: DataFrame, name: str) -> str:
    """``name``, with as many underscores after it as it takes to differ from all columns."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def _by_column(docs: DataFrame, name: str, choose: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``choose`` filters or sorts by a column ``name`` that it adds.

    The column goes afterwards, and one of that name in ``docs`` comes back.
    """
    own = _free_name(docs, f"own_{name}")
    aside = docs.select(*(F.col(f"`{c}`").alias(own if c.lower() == name else c) for c in docs.columns))
    chosen = choose(aside)
    return chosen.select(*(F.col(f"`{own if c.lower() == name else c}`").alias(c) for c in docs.columns))


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier scores below one half."""
    model = train_quality_model(labelled_documents(docs, read(spark, tables_dir, "labels")))
    return _by_column(docs, "quality_score", lambda d: with_quality_score(d, model).where("quality_score >= 0.5"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the least id of every group of near duplicates."""
    return without_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more."""
    benchmark = read(spark, tables_dir, "benchmark")
    return _by_column(docs, "benchmark_passages", lambda d: find_benchmark_passages(d, benchmark).where(~contaminated()))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put all documents in the order in which their sources take turns."""
    return _by_column(docs, "mix", lambda d: mix_sources(d, ["doc_id"], text_size()).orderBy("mix.turn", "mix.start"))


def shard(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Deal runs of the mixture to shards of equal size, with the slot in each.

    The place in the mixture is the place in the files that the last stage wrote.  Where
    the documents have a ``shard`` or ``slot`` already, the new one ends in an underscore.
    """
    part = F.regexp_extract(F.col("_metadata.file_name"), r"part-(\d+)", 1).cast("long")
    place = F.shiftleft(part, 40) + F.col("_metadata.row_index")
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("document"), place.alias("place"))
    return shard_rows(rows, F.col("place"), ["place"], text_size("document.text")).select(
        *(F.col("document").getField(c).alias(c) for c in docs.columns),
        *(F.col("placed").getField(c).alias(_free_name(docs, c)) for c in ("shard", "slot")),
    )


STAGES = [
    ("quality classifier", keep_good_texts),
    ("n-gram Jaccard join", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("mixing sources to target weights", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``."""
    docs = read(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), "corpus")
    return docs
