"""Near-duplicate vectors, by sign hashing against random hyperplanes.

Each vector is turned into bits: on which side of fixed random planes it lies.  Runs
of bits are its keys in several tables, as many as it takes for two vectors at the
threshold to miss each other in all of them with a probability below ``MISSED``.
Vectors meet when a key and their label are equal.  The number of differing bits
grows with the angle and drops most other pairs; the cosine of the rest is computed
in double precision.

Equal vectors are treated as one.  A key that many vectors have is cut into tiles
of at most ``TILE`` vectors, so no group has to fit into one task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedframe.llm.texts import read
from feedframe.operators.graphs import components
from feedframe.session import stored

COSINE = 0.93
MISSED = 1e-4
#: Bits that the angle between two vectors is estimated from, at least.
SKETCH_BITS = 256
TILE = 2048


def _planes(size: int, bits: int) -> np.ndarray:
    return np.random.default_rng(size).normal(size=(size, bits))


def _signed_bits(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = [np.array(v, dtype=np.float64) for v in batch.column("embedding").to_pylist()]
        sizes = np.array([len(v) for v in vectors])
        packed = np.zeros((len(vectors), -(-bits // 8)), dtype=np.uint8)
        for size in np.unique(sizes):
            some = np.flatnonzero(sizes == size)
            sides = np.stack([vectors[i] for i in some]) @ _planes(int(size), bits) > 0
            packed[some] = np.packbits(sides, axis=1)
        yield pa.RecordBatch.from_arrays(
            [batch.column("same"), batch.column("space"), pa.array([x.tobytes() for x in packed], pa.binary())],
            ["same", "space", "bits"],
        )


def _unpacked(bits: pa.ChunkedArray, n: int) -> np.ndarray:
    rows = np.frombuffer(b"".join(bits.to_pylist()), dtype=np.uint8)
    return np.unpackbits(rows.reshape(len(bits), -1), axis=1)[:, :n]


def _keys(batches: Iterator[pa.RecordBatch], bits: int, per_table: int, tables: int) -> Iterator[pa.RecordBatch]:
    """One row for each vector and table, with the key that its bits give it there."""
    weights = np.left_shift(np.int64(1), np.arange(per_table, dtype=np.int64))
    for batch in batches:
        sides = _unpacked(batch.column("bits"), bits)[:, : tables * per_table].astype(np.int64)
        own = (sides.reshape(len(batch), tables, per_table) * weights).sum(axis=2)
        keys = batch.column("space").to_numpy()[:, None] ^ own
        rows = np.repeat(np.arange(len(batch)), tables)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("same").take(pa.array(rows)),
                batch.column("bits").take(pa.array(rows)),
                pa.array(np.tile(np.arange(tables, dtype=np.int32), len(batch))),
                pa.array(keys.ravel()),
            ],
            ["same", "bits", "table", "key"],
        )


def _close_pairs(tile: pa.Table, bits: int, per_table: int, most: float) -> pa.Table:
    """Pairs of a group of keys that differ in few bits, each in its first shared table only."""
    same = tile["same"].to_numpy()
    keys = tile["key"].to_numpy()
    chunks, left, right = (tile[c].to_numpy() for c in ("chunk", "left", "right"))
    table = tile["table"][0].as_py()
    order = np.lexsort((right, left, keys))
    place = np.column_stack([keys, left, right])[order]
    cuts = np.flatnonzero((place[1:] != place[:-1]).any(axis=1)) + 1
    sides = _unpacked(tile["bits"], bits)
    signs = sides.astype(np.float32) * 2 - 1
    found = [np.zeros((0, 2), dtype=np.int64)]
    for group in np.split(order, cuts):
        if len(group) < 2:
            continue
        one = group[chunks[group] == left[group]]
        other = group[chunks[group] == right[group]]
        apart = (bits - signs[one] @ signs[other].T) / 2
        a, b = np.nonzero(apart <= most)
        a, b = one[a], other[b]
        new = same[a] != same[b]
        if left[group[0]] == right[group[0]]:
            new &= same[a] < same[b]
        a, b = a[new], b[new]
        for t in range(table):
            earlier = slice(t * per_table, (t + 1) * per_table)
            new = (sides[a, earlier] != sides[b, earlier]).any(axis=1)
            a, b = a[new], b[new]
        found.append(np.column_stack([np.minimum(same[a], same[b]), np.maximum(same[a], same[b])]))
    pairs = np.concatenate(found)
    return pa.table([pairs[:, 0], pairs[:, 1]], names=["a", "b"])


def _cosine_links(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        linked = []
        for x, y in zip(batch.column("left"), batch.column("right")):
            x, y = (v.values.to_numpy().astype(np.float64) for v in (x, y))
            linked.append(bool(x @ y >= least * math.sqrt(x @ x) * math.sqrt(y @ y)))
        yield batch.select(["a", "b"]).filter(pa.array(linked, type=pa.bool_()))


def similar_vectors(
    df: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    cosine: float = COSINE,
) -> DataFrame:
    """Links and component of every vector of ``df``.

    Vectors are compared when their labels are equal and not null and their lengths
    are the same.  Those that are null, all zero, or hold a null or non-finite number
    link with nothing.  Returns one row per row of ``df``: ``id``; ``n_links``, how many
    other ids are linked directly; ``component_id``, the least id that links lead to;
    and ``kept``, whether that is the row's own.  Rows that repeat an id count once.
    """
    vector = F.col("embedding")
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) <= 1.7e308, F.lit(False)) & ~F.isnan(x))
    usable = F.col("label").isNotNull() & finite & F.exists(vector, lambda x: x != 0)
    rows = df.select(
        F.col(id_column).alias("id"), F.col(label_column).alias("label"), F.col(vector_column).alias("embedding")
    ).withColumn("same", F.when(usable, F.xxhash64("label", "embedding")))
    ids = stored(rows.select("id", "same"), "embeddings")
    groups = ids.where("same IS NOT NULL").distinct().groupBy("same").agg(
        F.count("*").alias("n"), F.min("id").alias("least_id")
    )
    vectors = stored(
        rows.join(groups.select("same", "least_id"), "same")
        .where(F.col("id").eqNullSafe(F.col("least_id")))
        .dropDuplicates(["same"])
        .select("same", F.xxhash64("label", F.size("embedding")).alias("space"), "embedding"),
        "embeddings",
    )

    agree = 1 - math.acos(cosine) / math.pi
    per_table = max(6, math.ceil(math.log2(max(vectors.count(), 1) / 4096)))
    tables = math.ceil(math.log(MISSED) / math.log(1 - agree**per_table))
    bits = max(SKETCH_BITS, tables * per_table)
    most = bits * (1 - agree) + 5 * math.sqrt(bits * agree * (1 - agree))

    sketches = vectors.mapInArrow(lambda b: _signed_bits(b, bits), "same long, space long, bits binary")
    keyed = stored(
        sketches.mapInArrow(
            lambda b: _keys(b, bits, per_table, tables), "same long, bits binary, table int, key long"
        ),
        "embeddings",
    )
    parts = keyed.groupBy("table", "key").agg(F.ceil(F.count("*") / TILE).alias("parts")).where("parts > 1")
    chunk = F.pmod("same", F.coalesce("parts", F.lit(1)))
    tiled = (
        keyed.join(parts, ["table", "key"], "left")
        .withColumn("chunk", chunk)
        .withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("parts", F.lit(1)) - 1)))
        .withColumn("left", F.least("chunk", "with"))
        .withColumn("right", F.greatest("chunk", "with"))
    )
    spread = F.pmod(F.xxhash64("key", "left", "right"), F.lit(max(16, keyed.count() // (32 * TILE * tables))))
    pairs = (
        tiled.withColumn("spread", spread)
        .groupBy("table", "spread")
        .applyInArrow(lambda tile: _close_pairs(tile, bits, per_table, most), "a long, b long")
    )
    sides = vectors.select("same", "embedding")
    links = stored(
        pairs.join(sides.toDF("a", "left"), "a")
        .join(sides.toDF("b", "right"), "b")
        .select("a", "b", "left", "right")
        .mapInArrow(lambda b: _cosine_links(b, cosine), "a long, b long"),
        "embeddings",
    )

    ends = links.union(links.select("b", "a")).toDF("same", "other")
    linked = ends.join(groups.select(F.col("same").alias("other"), "n"), "other").groupBy("same").agg(
        F.sum("n").alias("others")
    )
    placed = groups.join(linked, "same", "left").join(
        components(links), F.col("same") == F.col("node"), "left"
    ).select(
        "same",
        (F.col("n") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
        F.coalesce("root", "same").alias("root"),
        "least_id",
    )
    named = placed.join(placed.groupBy("root").agg(F.min("least_id").alias("component_id")), "root")
    component = F.when(F.col("same").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return (
        ids.join(named.select("same", "n_links", "component_id"), "same", "left")
        .select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"))
        .withColumn("kept", F.col("id").eqNullSafe(F.col("component_id")))
    )


def vector_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links, component and the choice of one vector each for all embeddings."""
    found = similar_vectors(read(spark, tables_dir, "embeddings"))
    return found.select(F.col("id").alias("vec_id"), "n_links", "component_id", "kept")
