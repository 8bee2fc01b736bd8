"""Known secrets against Python's regular expressions, random strings against words."""

import base64
import random
import re
import string

import pytest
from pyspark.sql import functions as F

from feedframe.llm import secrets
from feedframe.llm.secrets import KNOWN, find_secrets


def expected(text):
    spans = []
    for rank, (kind, (pattern, group, least)) in enumerate(KNOWN.items()):
        for m in re.finditer(pattern, text or "", re.ASCII):
            if len(m[group]) >= least:
                spans.append((m.start(), rank, kind, m.end()))
    return sorted(spans)


def test_known_forms(spark):
    """All credentials here are made up for the test."""
    texts = [
        None, "", "plain words only", "password: hunter22 and token=abc",
        'é😀 "API_key" : "x.y/z=1-2_3" secret=ab passwd=toolong99', "password: token: abcdefgh",
        "AKIA" + "B7" * 8 + " AKIAB AKIA" + "Z" * 15 + " xAKIAAKIA" + "Q" * 16,
        "deadbeef" * 3 + " " + "0123456789abcdef" * 2 + "G" + "a" * 23, "TOKEN = '" + "f0" * 20 + "'",
        "secret:" * 3000 + "abcdef", "ab " * 100000,
    ]
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, spans int")
    rows = find_secrets(df).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert [tuple(s) for s in r.spans if s.kind != "random"] == expected(texts[r.id])


def test_texts_are_searched_once_for_runs_and_once_for_assignments(spark, monkeypatch):
    """All credentials here are made up for the test."""
    texts = ["AKIA" + "B7" * 9 + " at " + "deadbeef" * 4 + "/" + "0a" * 13, None, "", "no keys"]
    rows = [(i, t) for i, t in enumerate(texts)] * 2 + [(None, texts[0])]
    written = []
    stored = secrets.stored
    monkeypatch.setattr(secrets, "stored", lambda df, job: written.append(df) or stored(df, job))
    found = find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    spans = {r.id: [tuple(s) for s in r.spans] for r in found}
    assert len(found) == len(rows)
    assert spans == {i: expected(t) for i, t in enumerate(texts)} | {None: expected(texts[0])}
    plan = written[0]._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all(text#") == 2


def test_a_text_with_very_many_secrets(spark):
    """All credentials here are made up for the test."""
    n = 100_000
    text = "token=abcdef12 and more " * n
    row = find_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert [(s.start, s.end, s.kind) for s in row.spans] == [(24 * i, 24 * i + 14, "assign") for i in range(n)]


def test_patterns_pass_over_most_places_quickly(spark):
    """The texts are made up for the test."""
    assert "-" not in secrets.TOKEN.removesuffix("-]{20,}")
    every = "".join(map(chr, range(1, 0x250))) + "\u017f\u212a"
    df = spark.createDataFrame([(c,) for c in every], "c string")
    runs = df.where(F.size(secrets.matches(F.repeat("c", F.lit(20)), secrets.TOKEN)) == 1)
    assert {r.c for r in runs.collect()} == set(string.ascii_letters + string.digits + "+/=_-")
    begun = df.where(F.size(secrets.known_secrets(F.concat("c", F.lit("ecret=abcdef")), "assign")) == 1)
    assert {r.c for r in begun.collect()} == {"s", "S"}


def test_each_run_is_measured_once(spark):
    """The string is made up for the test."""
    df = spark.createDataFrame([("q7Rz0Kx9" * 20,), (None,)], "run string")
    df = df.select(secrets._doubt(F.col("run")).alias("doubt"))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert (plan.count("split(run#"), plan.count("lower(run#")) == (1, 2)
    assert [r.doubt for r in df.collect()] == [721, 0]


def test_random_strings_overlapping_known_secrets_are_left_out(spark):
    """All credentials here are made up for the test."""
    rng = random.Random(3)
    keys = ["".join(rng.choices(string.ascii_letters + string.digits, k=40)) for _ in range(40)]
    text = " ".join(f"token={k}" if i % 2 else k for i, k in enumerate(keys))
    row = find_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    places = [(text.index(k) - 6 * (i % 2), text.index(k) + 40) for i, k in enumerate(keys)]
    assert [(s.start, s.end) for s in row.spans] == places
    assert [s.kind for s in row.spans] == ["random", "assign"] * 20


def test_random_strings_are_told_from_words(spark):
    """Keys are drawn at random for the test."""
    rng = random.Random(1)
    words = ["configuration", "Internationalisation", "number", "return", "value", "request", "Handler", "2024", "01"]
    rows = []
    for i in range(400):
        name = rng.choice(["_", "-", ""]).join(rng.choices(words, k=4))
        key = base64.b64encode(rng.randbytes(36)).decode() if i % 4 == 0 else "none"
        rows.append((i, f"see {name} or {key} here"))
    found = find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    with_key = [bool(r.spans) for r in found if r.id % 4 == 0]
    without = [bool(r.spans) for r in found if r.id % 4]
    assert sum(with_key) > 0.9 * len(with_key) and sum(without) < 0.02 * len(without)
    assert find_secrets(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize(
    "alphabet",
    [
        string.ascii_lowercase + string.digits,
        string.ascii_uppercase + string.digits,
        string.ascii_uppercase + "234567",
        string.ascii_letters + string.digits,
    ],
)
def test_keys_of_every_alphabet_are_found(spark, alphabet):
    """Keys are drawn at random for the test."""
    rng = random.Random(2)
    words = ["configuration", "internationalisation", "number", "return", "value", "request", "Handler", "2024", "01"]
    rows = []
    for i in range(1000):
        key = "".join(rng.choices(alphabet, k=32))
        rows.append((i, key if i % 5 == 0 else rng.choice(["_", "-", ""]).join(rng.choices(words, k=5))))
    rows += [(1000, string.ascii_letters), (1001, "1234567890" * 2)]
    found = {r.id for r in find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect() if r.spans}
    keys = set(range(0, 1000, 5))
    assert len(found & keys) > 0.8 * len(keys) and len(found - keys) < 0.02 * len(rows)
    assert not found & {1000, 1001}
