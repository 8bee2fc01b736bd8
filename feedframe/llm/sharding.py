"""Shards of nearly equal size, by sampled range splitters.

Keys are drawn from all rows with a chance in proportion to the row's size, and
their quantiles split the key space into ranges of about the same bytes.  A range
that turns out overfull is subdivided by key, and a single key with very many rows
into parts of its own.  The resulting pieces are measured exactly and dealt to the
shards, largest first, each to the shard with the fewest bytes so far.  The parts of
one key go to the same shard, unless they are more than a shard's share.

Only the narrow key table is read repeatedly; the rows themselves are shuffled once.
"""

from __future__ import annotations

import heapq
import math
from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedframe.llm.texts import read, text_size
from feedframe.session import stored

SHARDS = 16
#: Pieces that each shard is put together from, at least.
PIECES_PER_SHARD = 64
#: Largest size that a piece aims at, in bytes.
PIECE_BYTES = 512 << 20
#: Keys drawn for each range.
DRAWS = 16


def _splitters(keys: DataFrame, ranges: int, total: int) -> np.ndarray:
    """Keys that split the rows into ``ranges`` of about the same size."""
    chance = F.pmod(F.xxhash64("key", "tie", F.lit("draw")), F.lit(1 << 30)) / (1 << 30)
    draws = F.floor(F.col("size") * (DRAWS * ranges / total) + chance)
    drawn = keys.select("key", draws.alias("draws")).where("draws > 0").groupBy("key").sum("draws").toPandas()
    drawn = drawn.sort_values("key")
    upto = drawn["sum(draws)"].cumsum().to_numpy()
    if not len(upto):
        return np.zeros(0, dtype=np.int64)
    quantiles = np.searchsorted(upto, np.arange(1, ranges) * (upto[-1] / ranges))
    return np.unique(drawn["key"].to_numpy(dtype=np.int64)[quantiles])


def _range_of(splitters: np.ndarray, df: DataFrame) -> Column:
    shared = df.sparkSession.sparkContext.broadcast(splitters)

    @F.pandas_udf("int")
    def place(key: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(shared.value, key.to_numpy(), side="left").astype(np.int32))

    return place(F.col("key"))


def shard_rows(
    df: DataFrame,
    key: Column,
    tie: list[str],
    size: Column,
    shards: int = SHARDS,
) -> DataFrame:
    """``df`` with a struct column ``placed``: the ``shard`` and the ``slot`` in it, without gaps.

    ``key`` is a long that is never null: rows with neighbouring keys stay together
    unless their range is overfull, and follow each other by key.  Rows with equal keys
    share a shard unless they are more than its part of all bytes.  ``tie``
    names the columns that tell rows of one key apart; rows equal in all of them stay
    in one piece.  ``size`` is a positive long.  A column named ``placed`` is replaced.
    """
    kept = [c for c in df.columns if c != "placed"]
    rows = df.select(
        F.struct(*(F.col(f"`{c}`") for c in kept)).alias("row"),
        key.alias("key"),
        F.xxhash64(*tie).alias("tie"),
        size.alias("size"),
    )
    keys = stored(rows.select("key", "tie", "size"), "sharding")
    total = keys.agg(F.sum("size")).first()[0] or 1
    ranges = max(shards * PIECES_PER_SHARD, math.ceil(total / PIECE_BYTES))
    splitters = _splitters(keys, ranges, total)

    keys = keys.withColumn("range", _range_of(splitters, df))
    parts = {
        r.range: math.ceil(r.bytes * ranges / total)
        for r in keys.groupBy("range").agg(F.sum("size").alias("bytes")).collect()
        if r.bytes * ranges > 2 * total
    }
    overfull = F.broadcast(df.sparkSession.createDataFrame(list(parts.items()), "range int, parts long"))
    # Keys that fill a piece or more by themselves, numbered from 1: as many as there are ranges at most.
    large = (
        keys.join(overfull, "range", "left_semi").groupBy("key").agg(F.sum("size").alias("bytes"))
        .where(F.col("bytes") * ranges > total).orderBy("key").collect()
    )
    own_parts = [(r.key, n, math.ceil(r.bytes * ranges / total)) for n, r in enumerate(large, start=1)]
    own_parts = F.broadcast(df.sparkSession.createDataFrame(own_parts, "key long, large int, own_parts long"))
    together = {n for n, r in enumerate(large, start=1) if r.bytes * shards <= total}

    def in_pieces(some: DataFrame) -> DataFrame:
        part = F.coalesce(F.pmod("tie", "own_parts"), F.pmod(F.xxhash64("key"), "parts"), F.lit(0))
        joined = some.join(overfull, "range", "left").join(own_parts, "key", "left")
        return joined.withColumn("part", part).withColumn("large", F.coalesce("large", F.lit(0)))

    pieces = (
        in_pieces(keys)
        .groupBy("range", "large", "part")
        .agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
        .collect()
    )
    groups = defaultdict(list)
    for piece in pieces:
        groups[(piece.large,) if piece.large in together else (piece.range, piece.large, piece.part)].append(piece)
    fill = [(0, shard) for shard in range(shards)]
    shard_of = {}
    for group in sorted(groups.values(), key=lambda g: (-sum(p.bytes for p in g), min(p[:3] for p in g))):
        filled, shard = heapq.heappop(fill)
        shard_of |= {piece[:3]: shard for piece in group}
        heapq.heappush(fill, (filled + sum(p.bytes for p in group), shard))
    used = [0] * shards
    table = []
    for piece in sorted(pieces, key=lambda p: p[:3]):
        shard = shard_of[piece[:3]]
        table.append((*piece[:3], shard, used[shard]))
        used[shard] += piece.rows
    places = df.sparkSession.createDataFrame(table, "range int, large int, part long, shard int, first long")

    own = Window.partitionBy("range", "large", "part").orderBy("key", "tie")
    return (
        in_pieces(rows.withColumn("range", _range_of(splitters, df)))
        .withColumn("nth", F.row_number().over(own))
        .join(F.broadcast(places), ["range", "large", "part"])
        .select(
            *(F.col("row").getField(c).alias(c) for c in kept),
            F.struct("shard", (F.col("first") + F.col("nth") - 1).alias("slot")).alias("placed"),
        )
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document; equal texts stay together where they fit."""
    text = F.coalesce("text", F.lit(""))
    documents = read(spark, tables_dir, "documents").select(
        "doc_id",
        text_size().alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_key"),
    )
    return shard_rows(documents, F.col("text_key"), ["doc_id"], F.col("size")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "placed.shard",
        "placed.slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
