"""The containment join against a plain-Python search for every window."""

import random
import re

import pytest

from feedframe.llm import decontamination
from feedframe.llm.decontamination import contaminated, find_benchmark_passages, hit_words

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text):
    return re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items):
    own, hit, found = words(text), set(), set()
    for item, item_text in items:
        parts = words(item_text)
        size = min(13, len(parts))
        for k in range(len(parts) - size + 1 if size else 0):
            for s in range(len(own) - size + 1):
                if own[s : s + size] == parts[k : k + size]:
                    hit.update(range(s, s + size))
                    found.add(str(item))
    return len(own), len(hit), sorted(found), len(hit) > 0 and 20 * len(hit) >= len(own)


def made_tables():
    """Made-up texts over a small vocabulary, so that items overlap and repeat."""
    rng = random.Random(3)
    some = [f"w{i}" for i in range(30)] + ["é", "ß9"]
    items = [(i, " ".join(rng.choices(some, k=k))) for i, k in enumerate([40, 13, 12, 5, 20, 14])]
    items += [(6, items[0][1][:60]), (7, None), (8, " .,"), (8, items[1][1]), (10, "rare")]
    texts = [None, "", "...", "rare", "RARE-rare x"]
    for _ in range(60):
        parts = rng.choices(some, k=rng.randrange(200))
        for _ in range(rng.randrange(3)):
            piece = (rng.choice(items)[1] or "").upper().split(" ")
            at = rng.randrange(len(parts) + 1)
            parts[at:at] = piece[rng.randrange(3) :]
        texts.append(rng.choice([" ", ", ", "\n"]).join(parts))
    return list(enumerate(texts)), items


@pytest.mark.parametrize("block_bytes", [16 << 20, 100])
def test_matches_plain_search(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    texts, items = made_tables()
    df = spark.createDataFrame([(i, t, i) for i, t in texts], "doc_id long, text string, n_words long")
    found = find_benchmark_passages(df, spark.createDataFrame(items, "item_id long, text string"))
    rows = found.select(
        "doc_id",
        "n_words",
        "benchmark_passages.*",
        hit_words("benchmark_passages.starts", "benchmark_passages.ends").alias("hit"),
        contaminated().alias("bad"),
    ).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert r[1] == r.doc_id
        assert (r[2], r.hit, r["items"], r.bad) == expected(dict(texts)[r.doc_id], items)


def test_empty_tables(spark):
    texts = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert find_benchmark_passages(texts, none).first().benchmark_passages.n_words == 2
    assert find_benchmark_passages(texts.limit(0), none).count() == 0
