"""Near-duplicate texts: an exact n-gram Jaccard join over size-banded tiles.

Two texts are linked when the Jaccard similarity of their sets of word n-grams
reaches a threshold.  Each distinct set is sketched once: its size, a bitmap of
``BITMAP_BITS`` parities, and tile keys.  Sets meet only inside a tile, which is a
key together with a band of set sizes.  There the number of differing bits bounds
their overlap from above, and only pairs that could still reach the threshold are
settled by intersecting their sorted n-gram hashes.

Tile keys are pairs of minimum hashes, as many as it takes for two sets at the
threshold to share no tile with a probability below ``MISSED``.

Large groups of near copies are never expanded into all their pairs.  Every set is
first compared with a few leaders of its tiles, and links found join sets into
components; after that only pairs across components are compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedframe.llm.texts import map_texts, read
from feedframe.llm.words import LOWERED, mixed, run_hashes, signed, words_of
from feedframe.operators.graphs import components
from feedframe.session import stored

NGRAM_WORDS = 5
PERCENT = 75
BITMAP_BITS = 1024
MISSED = 1e-9
#: Leaders of its tiles that each set is compared with in the first pass.
LEADERS = 3
#: Size of the filter that keeps rows without a partner out of a shuffle.
FILTER_SLOTS = 1 << 20

_BITS = [f"bits{i}" for i in range(BITMAP_BITS // 64)]


def _ngram_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """Sorted distinct n-gram hashes of each text; a text of fewer words is one n-gram."""
    words = words_of(texts, LOWERED)
    runs = run_hashes(words.hashes, n)
    sets = []
    for start, end in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if end - start >= n:
            sets.append(np.unique(runs[start : end - n + 1]))
        elif end > start:
            sets.append(run_hashes(words.hashes[start:end], end - start) ^ np.uint64(end - start))
        else:
            sets.append(np.zeros(0, dtype=np.uint64))
    return sets


def _sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, starts)


def _sketch(piece: pa.RecordBatch, n: int, tiles: int) -> pa.RecordBatch:
    sets = _ngram_sets(piece.column("text"), n)
    sizes = np.array([len(x) for x in sets], dtype=np.int64)
    full = np.flatnonzero(sizes)
    set_ids = np.zeros(len(sets), dtype=np.int64)
    keys = np.zeros((len(sets), tiles), dtype=np.uint64)
    bits = np.zeros((len(sets), BITMAP_BITS // 64), dtype=np.int64)
    if len(full):
        grams = np.concatenate([sets[i] for i in full])
        starts = np.concatenate(([0], np.cumsum(sizes[full])[:-1]))
        total = _sums(mixed(grams ^ np.uint64(0x1F83D9ABFB41BD6B)), starts)
        set_ids[full] = signed(mixed(total + sizes[full].astype(np.uint64)))
        owner = np.repeat(np.arange(len(full)), sizes[full])
        place = owner * BITMAP_BITS + (grams >> np.uint64(64 - 10)).astype(np.int64)
        odd = np.bincount(place, minlength=len(full) * BITMAP_BITS).astype(np.uint8) & 1
        bits[full] = np.packbits(odd.reshape(len(full), -1), axis=1).view(np.int64)
        factors = mixed(np.arange(1, 2 * tiles + 1, dtype=np.uint64)) | np.uint64(1)
        for t in range(tiles):
            one = np.minimum.reduceat((grams ^ factors[-2 * t]) * factors[2 * t], starts)
            two = np.minimum.reduceat((grams ^ factors[-2 * t - 1]) * factors[2 * t + 1], starts)
            keys[full, t] = mixed(mixed(one + np.uint64(t)) ^ two)
    offsets = np.concatenate(([0], np.cumsum(np.where(sizes > 0, tiles, 0)))).astype(np.int32)
    tile_keys = pa.ListArray.from_arrays(offsets, signed(keys[full].ravel()))
    return pa.RecordBatch.from_arrays(
        [
            piece.column("id"),
            piece.column("row_key"),
            pa.array(sizes),
            pa.array(set_ids, mask=sizes == 0),
            tile_keys,
            *(pa.array(np.ascontiguousarray(x)) for x in bits.T),
        ],
        ["id", "row_key", "size", "set_id", "tiles", *_BITS],
    )


def _overlaps(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs of n-gram sets that reach the threshold, by intersecting sorted arrays."""
    for batch in batches:
        linked = []
        for left, right in zip(batch.column("left"), batch.column("right")):
            x = np.frombuffer(left.as_buffer(), dtype=np.uint64)
            y = np.frombuffer(right.as_buffer(), dtype=np.uint64)
            both = np.concatenate((x, y))
            both.sort(kind="stable")
            common = int(np.count_nonzero(both[1:] == both[:-1]))
            linked.append(100 * common >= percent * (len(x) + len(y) - common))
        yield batch.select(["a", "b"]).filter(pa.array(linked, type=pa.bool_()))


def _differing_bits(one: str, other: str) -> F.Column:
    return sum(F.bit_count(F.col(f"{one}.{x}").bitwiseXOR(F.col(f"{other}.{x}"))) for x in _BITS)


def _possible(one: str, other: str, percent: int) -> F.Column:
    """Whether sizes and differing bits leave room for the threshold.

    At the threshold ``t`` two sets differ in at most ``(1 - t) / (1 + t)`` of their
    summed sizes, and every differing bit stands for one differing n-gram at least.
    """
    total = F.col(f"{one}.size") + F.col(f"{other}.size")
    return (
        (100 * F.least(f"{one}.size", f"{other}.size") >= percent * F.greatest(f"{one}.size", f"{other}.size"))
        & ((100 + percent) * _differing_bits(one, other) <= (100 - percent) * total)
    )


def _mostly_in(df: DataFrame, key: str, wanted: DataFrame, wanted_key: str) -> DataFrame:
    """``df`` without most of the rows whose ``key`` is not in ``wanted``, ahead of a join with it.

    Keys are evenly spread hashes.  Only the slots that they fall into are sent to all
    tasks: ``FILTER_SLOTS`` small numbers at most, however large ``wanted`` is.
    """
    slots = wanted.select(F.pmod(wanted_key, F.lit(FILTER_SLOTS)).alias("slot")).distinct()
    return df.join(F.broadcast(slots), F.pmod(df[key], F.lit(FILTER_SLOTS)) == slots["slot"], "left_semi")


def near_duplicates(
    df: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    n: int = NGRAM_WORDS,
    percent: int = PERCENT,
) -> DataFrame:
    """Similarity component of every text of ``df``.

    Words are runs without blanks, A-Z lower-cased.  Returns one row per row of
    ``df`` with ``id``, ``row_key`` (a hash of id and text), ``size`` (distinct
    n-grams), ``group`` (equal within a component only) and ``component_id``, the
    least id that links lead to.  Texts that are null or without words have size 0,
    a null ``group`` and their own id as component; rows with a null id take part,
    but never name a component unless all of its ids are null.
    """
    share = (percent / 100) ** 2
    tiles = math.ceil(math.log(MISSED) / math.log(1 - share)) if share < 1 else 1
    texts = df.select(
        F.col(id_column).alias("id"),
        F.col(text_column).alias("text"),
        F.xxhash64(id_column, text_column).alias("row_key"),
    )
    id_type = texts.schema["id"].dataType.simpleString()
    sketches = stored(
        map_texts(
            texts,
            lambda piece: _sketch(piece, n, tiles),
            f"id {id_type}, row_key long, size long, set_id long, tiles array<long>, "
            + ", ".join(f"{x} long" for x in _BITS),
        ),
        "near_duplicates",
    )

    # Tiles that at least two different sets share, each with a few leaders.
    members = sketches.where("size > 0").select(F.explode("tiles").alias("tile"), "set_id")
    # Of a tile the sets nearest to and farthest from its own key lead, so that a large group
    # that shares many tiles has as many different leaders.
    apart = F.col("set_id").bitwiseXOR(F.col("tile"))
    # Written out, so that the planner can split a tile with very many sets in the join.
    shared = stored(
        members.groupBy("tile")
        .agg(F.min(apart).alias("one"), F.max(apart).alias("other"))
        .where("one <> other")
        .select("tile", F.array(*(F.col(x).bitwiseXOR(F.col("tile")) for x in ("one", "other"))).alias("leaders")),
        "near_duplicates",
    )
    members = stored(members.join(shared, "tile").distinct(), "near_duplicates")
    met = members.select("set_id").distinct()
    nodes = stored(
        sketches.join(met, "set_id", "left_semi").dropDuplicates(["set_id"]).select("set_id", "id", "row_key", "size", *_BITS),
        "near_duplicates",
    )
    grams = _gram_arrays(texts, nodes, n)

    def verified(pairs: DataFrame) -> DataFrame:
        pairs = stored(pairs, "near_duplicates")
        paired = pairs.select(F.explode(F.array("a", "b")).alias("set_id"))
        some = _mostly_in(grams, "set_id", paired, "set_id")
        both = pairs.join(some.toDF("a", "left"), "a").join(some.toDF("b", "right"), "b")
        return both.select("a", "b", "left", "right").mapInArrow(
            lambda batches: _overlaps(batches, percent), "a long, b long"
        )

    tries = (
        members.select(F.col("set_id").alias("a"), F.explode("leaders").alias("b")).where("a <> b").distinct()
    )
    close = (
        tries.join(nodes.alias("x"), F.col("a") == F.col("x.set_id"))
        .join(nodes.alias("y"), F.col("b") == F.col("y.set_id"))
        .where(_possible("x", "y", percent))
        .select("a", "b", (_differing_bits("x", "y") / (F.col("x.size") + F.col("y.size"))).alias("apart"))
        .withColumn("rank", F.row_number().over(Window.partitionBy("a").orderBy("apart", "b")))
        .where(F.col("rank") <= LEADERS)
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )
    # Pairs across components are added to their roots, which is all that is left to join up.
    roots = components(verified(close))
    across = verified(_pairs_across(members, nodes, roots, percent))
    roots = components(roots.toDF("a", "b").union(across))

    least = (
        sketches.where("size > 0").groupBy("set_id").agg(F.min("id").alias("least_id"))
        .join(roots, F.col("set_id") == F.col("node"), "left")
        .select("set_id", F.coalesce("root", "set_id").alias("root"), "least_id")
    )
    named = least.join(least.groupBy("root").agg(F.min("least_id").alias("component_id")), "root")
    component = F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("id"))
    return (
        sketches.select("id", "row_key", "size", "set_id")
        .join(named.select("set_id", "root", "component_id"), "set_id", "left")
        .select("id", "row_key", "size", F.col("root").alias("group"), component.alias("component_id"))
    )


def _gram_arrays(texts: DataFrame, nodes: DataFrame, n: int) -> DataFrame:
    """Sorted n-gram hashes of the sets in ``nodes``, cut anew from one text of each."""

    def cut(piece: pa.RecordBatch) -> pa.RecordBatch:
        grams = [x.tobytes() for x in _ngram_sets(piece.column("text"), n)]
        return pa.RecordBatch.from_arrays(
            [piece.column("set_id"), pa.array(grams, type=pa.binary())], ["set_id", "grams"]
        )

    found = _mostly_in(texts, "row_key", nodes, "row_key").join(nodes.select("row_key", "set_id"), "row_key")
    return stored(
        map_texts(found.select("text", "set_id"), cut, "set_id long, grams binary"), "near_duplicates"
    )


def _pairs_across(members: DataFrame, nodes: DataFrame, roots: DataFrame, percent: int) -> DataFrame:
    """Pairs that share a tile, lie in different components and could be linked.

    In every tile the largest component stands aside: its sets are paired only with
    those of other components, never with each other.
    """
    band = F.floor(F.log(F.col("size")) / math.log(100 / percent))
    placed = stored(
        members.select("tile", "set_id")
        .join(roots, F.col("set_id") == F.col("node"), "left")
        .select("tile", "set_id", F.coalesce("root", "set_id").alias("root")),
        "near_duplicates",
    )
    counts = placed.groupBy("tile", "root").agg(F.count("*").alias("rows"))
    main = stored(
        counts.groupBy("tile")
        .agg(F.count("*").alias("roots"), F.max(F.struct("rows", "root")).getField("root").alias("main"))
        .where("roots > 1")
        .select("tile", "main"),
        "near_duplicates",
    )
    sized = placed.join(main, "tile").join(nodes, "set_id").withColumn("band", band)
    outside = sized.where("root <> main").withColumn(
        "band", F.explode(F.array(F.col("band") - 1, F.col("band"), F.col("band") + 1))
    )
    return (
        outside.alias("x")
        .join(sized.alias("y"), ["tile", "band"])
        .where(F.col("x.root") != F.col("y.root"))
        .where(_possible("x", "y", percent))
        .select(F.least("x.set_id", "y.set_id").alias("a"), F.greatest("x.set_id", "y.set_id").alias("b"))
        .distinct()
    )


def without_near_duplicates(
    df: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Rows of ``df``, one of each group of near duplicates: the one with the least id.

    Rows with a null id give way to others.  Texts that are null or without words are
    not duplicates of anything, so all of them stay.  Columns are those of ``df``.
    """
    found = near_duplicates(df, id_column, text_column)
    chosen = (
        found.where("size > 0")
        .groupBy("group")
        .agg(F.min(F.struct(F.col("id").isNull(), "id", "row_key")).getField("row_key").alias("row_key"))
        .select("row_key", F.lit(1).alias("copies"))
        .union(found.where("size = 0").groupBy("row_key").agg(F.count("*").cast("int").alias("copies")))
    )
    rows = df.select(
        F.struct(*(F.col(f"`{c}`") for c in df.columns)).alias("row"),
        F.xxhash64(id_column, text_column).alias("row_key"),
    )
    same = Window.partitionBy("row_key").orderBy("row_key")
    return (
        rows.join(chosen, "row_key")
        .withColumn("nth", F.row_number().over(same))
        .where("nth <= copies")
        .select(*(F.col("row").getField(c).alias(c) for c in df.columns))
    )


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``n_shingles`` and ``component_id`` of every document."""
    found = near_duplicates(read(spark, tables_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"), "component_id")
