"""Turns of sources against their deadlines and target shares."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from feedframe.llm import mixing
from feedframe.llm.mixing import block_turns, mix_sources
from feedframe.llm.texts import text_size


@pytest.mark.parametrize("weights", [[1], [1, 1, 1], [50, 3, 2, 1, 1, 0.01], list(range(1, 40)), [999, 1], [0.7, 0.2, 0.1]])
def test_less_than_one_block_from_target(weights):
    turns, total = 20_000, sum(weights)
    blocks = [math.ceil(turns * w / total) + 1 for w in weights]
    done = Counter()
    for n, (source, block, release, deadline, turn) in enumerate(block_turns(weights, blocks)):
        assert release <= turn < deadline and block == done[source]
        done[source] += 1
        if n < turns:
            assert turn == n
            assert all(abs(done[s] - w / total * (n + 1)) < 1 + 1e-6 for s, w in enumerate(weights))
    assert done == dict(enumerate(blocks))


def test_more_than_100_000_sources(spark):
    df = spark.range(100_500).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("source"))
    found = mix_sources(df, ["doc_id"], F.lit(5).cast("long"))
    assert found.select("mix.turn").distinct().count() == 100_500


def test_blocks_grow_with_the_corpus(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MOST_BLOCKS", 50)
    df = spark.range(4000).select(F.col("id").alias("doc_id"), (F.col("id") % 3).cast("string").alias("source"))
    found = mix_sources(df, ["doc_id"], F.lit(10).cast("long"), block_bytes=100)
    assert found.count() == 4000 and 50 <= found.select("mix.turn").distinct().count() <= 53


def test_every_row_gets_its_turn(spark):
    rows = [(i, "big" if i % 3 else None, "t" * (i % 50), 9) for i in range(3000)] + [(1, "big", None, 9)] * 2
    df = spark.createDataFrame(rows, "doc_id long, source string, text string, turn int")
    found = mix_sources(df, ["doc_id"], text_size(), weights={"big": 3, None: 1}, block_bytes=1000)
    mixed = sorted(found.collect(), key=lambda r: (r.mix.turn, r.mix.start))
    assert sorted(map(str, rows)) == sorted(str((r.doc_id, r.source, r.text, r.turn)) for r in mixed)
    upto = Counter()
    for r in mixed:
        assert r.mix.release <= r.mix.turn < r.mix.deadline
        assert r.mix.start == upto[r.source]
        upto[r.source] += len(r.text or "") + 1
        if upto["big"] < 48000:
            assert abs(upto["big"] - 3 * upto[None]) < 5000
    assert mix_sources(df.limit(0), ["doc_id"], text_size()).count() == 0
