"""Repeated passages against a plain-Python search."""

import random
import re

import pytest

from feedframe.llm import passages
from feedframe.llm.passages import without_repeated_passages


def expected(rows, window=20):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for _, t in rows]
    first = {}
    for (i, _), own in zip(rows, words):
        for s in range(len(own) - window + 1):
            place = (float("inf") if i is None else i, s)
            run = tuple(own[s : s + window])
            first[run] = min(first.get(run, place), place)
    out = []
    for (i, _), own in zip(rows, words):
        gone = set()
        for s in range(len(own) - window + 1):
            if first[tuple(own[s : s + window])] < (float("inf") if i is None else i, s):
                gone.update(range(s, s + window))
        out.append((i, len(own), len(gone), " ".join(w for k, w in enumerate(own) if k not in gone)))
    return sorted(map(str, out))


@pytest.mark.parametrize("gathered, buckets", [(1 << 20, 256), (50, 2)])
def test_matches_plain_search(spark, monkeypatch, gathered, buckets):
    """Made-up texts that share passages of 15 to 60 words, some of them within one text."""
    monkeypatch.setattr(passages, "GATHERED", gathered)
    monkeypatch.setattr(passages, "LEAST_BUCKETS", buckets)
    rng = random.Random(2)
    words = [f"w{i}" for i in range(60)] + ["é", "W1", "x y"]
    shared = [rng.choices(words, k=k) for k in (15, 19, 20, 21, 45, 60)] + [["na"] * 30]
    rows = [(900, None), (901, ""), (902, " \n"), (903, "one")]
    for i in range(150):
        own = rng.choices(words, k=rng.randrange(60))
        for _ in range(rng.randrange(4)):
            at = rng.randrange(len(own) + 1)
            own[at:at] = rng.choice(shared)
        rows.append((None if i % 40 == 7 else rng.randrange(10**6), rng.choice([" ", " \t", "\n"]).join(own)))
    alone = [f"a{i}" for i in range(25)]
    rows += [(77, " ".join(alone + ["z"] + alone)), (78, "so " * 26), (79, "la di " * 15)]
    rows += [rows[8], rows[8], (rows[9][0], rows[10][1]), (5, rows[20][1])]
    df = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, home string")
    found = without_repeated_passages(df.repartition(4)).collect()
    assert sorted(str(tuple(r)) for r in found) == expected(rows)


def test_empty_table(spark):
    assert without_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
