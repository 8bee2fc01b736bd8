"""Balance, order and completeness of shards."""

from pyspark.sql import functions as F

from feedframe.llm.sharding import shard_rows
from feedframe.llm.texts import text_size


def test_shards_are_even_and_without_gaps(spark):
    rows = [(i, "same text" if i % 3 == 0 else f"text {i} " * (i % 40), i) for i in range(20000)]
    rows += [(5, None, 1), (5, None, 1), (None, "", 2)]
    df = spark.createDataFrame(rows, "doc_id long, text string, shard int")
    key = F.xxhash64(F.coalesce("text", F.lit("")))
    found = shard_rows(df, key, ["doc_id"], text_size(), 16).toPandas()
    assert len(found) == len(rows)
    found["place"] = found.placed.map(lambda p: p["shard"])
    found["slot"] = found.placed.map(lambda p: p["slot"])
    size = found.text.fillna("").str.len() + 1
    filled = size.groupby(found.place).sum()
    assert len(filled) == 16 and filled.max() < 1.02 * filled.min()
    assert (found.groupby("place").slot.apply(sorted).map(lambda s: s == list(range(len(s))))).all()
    assert shard_rows(df.limit(0), key, ["doc_id"], text_size()).count() == 0


def test_equal_keys_share_a_shard(spark):
    """Groups of copies from two to nearly a whole shard, and one too large for any."""
    rows = [(f"two {i // 2}", 40) for i in range(12000)] + [("large " * 5, 40)] * 1100 + [("huge", 40)] * 9000
    df = spark.createDataFrame([(i, t, s) for i, (t, s) in enumerate(rows)], "doc_id long, text string, size long")
    found = shard_rows(df, F.xxhash64("text"), ["doc_id"], F.col("size"), 16).select("text", "size", "placed.*").toPandas()
    shards = found.groupby("text").shard.nunique()
    assert shards[shards > 1].index.tolist() == ["huge"] and shards["huge"] > 4
    filled = found.groupby("shard")["size"].sum()
    assert len(filled) == 16 and filled.max() < 1.05 * filled.min()
    assert (found.groupby("shard").slot.apply(sorted).map(lambda s: s == list(range(len(s))))).all()


def test_one_row(spark):
    df = spark.createDataFrame([(1, "x")], "doc_id long, text string")
    row = shard_rows(df, F.lit(4).cast("long"), ["doc_id"], text_size()).first()
    assert row.placed.slot == 0
