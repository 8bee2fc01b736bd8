"""Mixing text sources to target weights by proportionate-fair turns.

The texts of every source are lined up and cut into blocks of equal bytes.  A source
with the share ``w`` of all weights owes its ``k``-th block (from 0) no sooner than turn
``floor(k / w)`` and before turn ``ceil((k + 1) / w)``.  Giving each turn to the released
block with the earliest deadline meets all of them, so after any number of turns a
source is less than one block away from its target.

The turns depend on the weights and on the number of blocks alone.  They are worked out
first, one row for each block, and joined to the texts, so no text is left out.  However
large the corpus is, it has about ``MOST_BLOCKS`` blocks and one for each source at most.  When a
source runs out, its turns stay vacant and the others keep their proportions.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedframe.llm.texts import read, text_size

BLOCK_BYTES = 1 << 16
#: Blocks grow once there would be more of them (beyond 32 GB), which bounds the table of turns.
MOST_BLOCKS = 500_000
#: Bytes of one source that a task lines up at once.
LINE_BYTES = 256 << 20
#: Shares of sources are raised to this power, which favours small sources.
TEMPER = 0.7
#: Weights are turned into whole numbers with about this sum.
_WHOLE = 1 << 40


def block_turns(weights: list[float], blocks: list[int]) -> Iterator[tuple[int, int, int, int, int]]:
    """Earliest-deadline-first turns of all blocks: (source, block, release, deadline, turn)."""
    total = sum(weights)
    parts = [max(1, round(w / total * _WHOLE)) for w in weights]
    whole = sum(parts)
    coming = [(0, source, 0) for source, n in enumerate(blocks) if n]
    waiting: list[tuple[int, int, int, int]] = []
    turn = 0
    while coming or waiting:
        if not waiting:
            turn = max(turn, coming[0][0])
        while coming and coming[0][0] <= turn:
            release, source, k = heapq.heappop(coming)
            heapq.heappush(waiting, (-(-(k + 1) * whole // parts[source]), source, k, release))
            if k + 1 < blocks[source]:
                heapq.heappush(coming, ((k + 1) * whole // parts[source], source, k + 1))
        deadline, source, k, release = heapq.heappop(waiting)
        yield source, k, release, deadline, turn
        turn += 1


def mix_sources(
    df: DataFrame,
    order_by: list[str],
    size: Column,
    source_column: str = "source",
    weights: dict[str | None, float] | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """``df`` with a struct column ``mix``; sorting by ``mix.turn, mix.start`` gives the mixture.

    ``weights`` are target shares of the bytes by source; by default the sources' own
    sizes to the power ``TEMPER``.  Sources not named get the least weight named.
    Within a source, texts follow in a fixed random order that ``order_by`` decides;
    rows equal in those columns may change places.  The struct holds ``block`` (of the
    source), its ``release`` and ``deadline``, its ``turn`` and the ``start`` of the text
    within its source in bytes.  ``size`` is the bytes of a row, a positive long.  A null
    source is a source of its own.  A column named ``mix`` is replaced.
    """
    kept = [c for c in df.columns if c != "mix"]
    source = F.col(source_column)
    sizes = df.groupBy(source.alias("source")).agg(F.sum(size).alias("bytes"))
    known = sizes.orderBy("source").collect()
    if weights is None:
        shares = [r.bytes**TEMPER for r in known]
    else:
        shares = [weights.get(r.source, min(weights.values())) for r in known]
    block_bytes = max(block_bytes, sum(r.bytes for r in known) // MOST_BLOCKS)
    blocks = [-(-r.bytes // block_bytes) for r in known]
    turns = df.sparkSession.createDataFrame(
        [(known[s].source, *rest) for s, *rest in block_turns(shares, blocks)],
        f"source {df.schema[source_column].dataType.simpleString()}, "
        "block long, release long, deadline long, turn long",
    )

    lines = max(64, sum(r.bytes for r in known) // LINE_BYTES)
    mixed = F.xxhash64(*order_by)
    rows = df.select(
        F.struct(*(F.col(f"`{c}`") for c in kept)).alias("row"),
        source.alias("source"),
        F.pmod(mixed, F.lit(lines)).alias("line"),
        mixed.alias("place"),
        F.struct(*order_by).alias("tie"),
        size.alias("size"),
    )
    before = Window.partitionBy("source").orderBy("line").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.groupBy("source", "line")
        .agg(F.sum("size").alias("bytes"))
        .select("source", "line", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("line_start"))
    )
    own = Window.partitionBy("source", "line").orderBy("place", "tie")
    ahead = F.sum("size").over(own.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    placed = (
        _joined(rows, starts, ["source", "line"])
        .withColumn("start", F.col("line_start") + ahead)
        .withColumn("block", F.floor(F.col("start") / block_bytes))
    )
    if sum(blocks) <= 2 * MOST_BLOCKS:  # not so with very many sources, each with a block at least
        turns = F.broadcast(turns)
    return _joined(placed, turns, ["source", "block"]).select(
        *(F.col("row").getField(c).alias(c) for c in kept),
        F.struct("block", "release", "deadline", "turn", "start").alias("mix"),
    )


def _joined(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join that also matches null keys."""
    match: Column = F.lit(True)
    for k in keys:
        match = match & left[k].eqNullSafe(right[k])
    return left.join(right, match).drop(*(right[k] for k in keys))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Turn of every document in the mixture of all sources."""
    documents = read(spark, tables_dir, "documents").select("doc_id", "source", text_size().alias("size"))
    return mix_sources(documents, ["doc_id"], F.col("size")).select("doc_id", "source", "size", "mix.*")
