"""Fingerprints: the lexicon counted by hand, what changes them and what they have in common."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from feedframe.llm.fingerprints import lexicon, likeness, with_fingerprint
from feedframe.llm.words import ALPHANUMERIC, words_of


def made_texts(n=300):
    draw = random.Random(3)
    vocabulary = [f"w{k}" for k in range(4000)]
    return [" ".join(["the", *draw.choices(vocabulary, k=draw.randrange(20, 400)), "of"]) for _ in range(n)]


def hashes(words):
    return {w: int(h) for w, h in zip(words, words_of(pa.array([" ".join(words)]), ALPHANUMERIC).hashes)}


def test_lexicon_holds_the_terms_between(spark):
    texts = made_texts()
    df = spark.createDataFrame([(t,) for t in [*texts, None]], "text string").repartition(4)
    counts = Counter(w for t in texts for w in set(t.split()))
    known = hashes(sorted(counts))
    wanted = sorted(known[w] for w, n in counts.items() if 0.02 * 300 <= n <= 0.05 * 300)
    assert 0 < len(wanted) < 4000 and lexicon(df, rare=0.02, common=0.05).tolist() == wanted


def test_likeness_follows_shared_terms(spark):
    texts = made_texts()
    rows = []
    for a, b in zip(texts, texts[1:]):
        words = a.split()
        cut = len(words) // 8
        rows.append((a, " ".join(words[:-cut] + b.split()[:cut]), b, " ".join(["the", *reversed(words)])))
    df = spark.createDataFrame(rows, "a string, edited string, b string, mixed string")
    terms = np.array(sorted(hashes([f"w{k}" for k in range(4000)]).values()), dtype=np.uint64)
    for column in "a", "edited", "b", "mixed":
        df = with_fingerprint(df, terms, column, f"of_{column}")
    near = [likeness(F.col("of_a"), F.col(f"of_{x}")).alias(x) for x in ("edited", "b", "mixed")]
    back = likeness(F.col("of_edited"), F.col("of_a")).alias("back")
    found = df.select(*near, back).toPandas()
    assert (found.mixed == 1).all() and (found.back == found.edited).all()
    assert found.edited.mean() > 0.6 and found.b.mean() < 0.05
    assert (found.edited > found.b).mean() > 0.99


def test_odd_texts(spark):
    texts = [None, "", " \n", "...", "The THE the", "the", "the w1", "w1", "w1 " * 50000, "zz"]
    df = spark.createDataFrame([(t, 1) for t in texts], "text string, fingerprint int")
    found = [r.fingerprint for r in with_fingerprint(df, np.array([hashes(["w1"])["w1"]], dtype=np.uint64)).collect()]
    assert found[:4] == [""] * 4 and found[4] == found[5] != ""
    assert found[6] == found[7] == found[8] != found[9]
    assert with_fingerprint(df.limit(0), lexicon(df.limit(0))).count() == 0
    none = df.select(likeness(F.lit(""), F.lit("")).alias("a"), likeness(F.lit(""), F.lit(found[4])).alias("b")).first()
    assert tuple(none) == (1.0, 0.0)
