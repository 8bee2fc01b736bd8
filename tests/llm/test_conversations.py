"""Repairs of conversations against every possible edit tried out."""

import hashlib
import random
from functools import cache

from feedframe.llm.conversations import conversation_repairs, repair_plans, repaired_turns

BLANKS = " \t\n\x0b\f\r"
STEPS = {"": "su", "s": "u", "u": "a", "a": "u"}


def faults_of(turns):
    seen, out = set(), []
    for _, role, text in turns:
        end = text.rstrip(BLANKS)
        out.append("blank" if not end else "duplicate" if (role, text) in seen else "" if end[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def cheapest(turns):
    """Least cost, edits and repaired turns, by trying everything from left to right."""
    faults = faults_of(turns)

    @cache
    def best(i, last, added):
        ways = [(0, "", ())] if i == len(turns) and last in ("", "a") else []
        put = lambda cost, letter, role, text, rest: (cost + rest[0], letter + rest[1], ((role, text), *rest[2]))
        if added < 2:
            ways += [put(3, "I", {"u": "user", "a": "assistant"}[r], "", best(i, r, added + 1)) for r in STEPS[last] if r != "s"]
        if i < len(turns):
            _, role, text = turns[i]
            rest = best(i + 1, last, 0)
            ways.append((4 + rest[0], "D" + rest[1], rest[2]))
            if faults[i] not in ("blank", "duplicate"):
                more = 3 * (faults[i] == "truncated")
                if role[:1] and role[:1] in STEPS[last]:
                    ways.append(put(more, "K", role, text, best(i + 1, role[:1], 0)))
                ways += [
                    put(3 + more, "R", {"u": "user", "a": "assistant"}[r], text, best(i + 1, r, 0)) for r in STEPS[last] if r != "s"
                ]
        return min(ways, default=(10**6, "", ()))

    return best(0, "", 0)


def made_conversations():
    """Chat turns made up for the test."""
    draw = random.Random(5)
    texts = ["Yes.", "No!", "Why?", "Why", " \n", "", "It rains. ", "One.\nTwo", "Sun.\x0b"]
    rows = []
    for conv in range(150):
        number = 0
        for k in range(draw.randrange(1, 9)):
            role = draw.choice(["system"] * (k == 0) + ["user", "assistant"] * 3 + ["tool", "system", ""])
            rows.append((conv, number, role, draw.choice(texts) if draw.random() < 0.5 else f"Turn {k}."))
            number += draw.choice([1, 1, 1, 2])
    return rows


def expected(rows):
    out = {}
    for conv in {r[0] for r in rows}:
        turns = sorted((r[1:] for r in rows if r[0] == conv), key=lambda t: t[0])
        faults, (cost, audit, repaired) = faults_of(turns), cheapest(turns)
        numbers = [t[0] for t in turns]
        illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        out[conv] = (
            max(numbers) - min(numbers) + 1 - len(set(numbers)), *map(faults.count, ("blank", "duplicate", "truncated")),
            illegal, cost, audit, hashlib.sha256("\n".join(f"{r}:{t}" for r, t in repaired).encode()).hexdigest(),
        )
    return out


def test_matches_trying_every_edit(spark):
    rows = made_conversations()
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(7)
    assert {r[0]: tuple(r[1:]) for r in conversation_repairs(df).collect()} == expected(rows)


def test_conversations_cut_over_tasks(spark):
    """A single long conversation is parsed in several tasks."""
    rows = [(1, k, "user" if k % 3 else "assistant", f"Made up {k % 40}.") for k in range(300)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(3)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = conversation_repairs(df).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert {r[0]: tuple(r[1:]) for r in found} == expected(rows)


def test_nulls_repeats_and_empty_tables(spark):
    schema = "conv_id string, turn int, role string, text string, place int, audit int"
    rows = [("x", None, None, None, 1, 1), ("x", 3, "user", "Hi.", 1, 1), ("x", 3, "user", "Hi.", 1, 1)]
    df = spark.createDataFrame(rows, schema)
    plans = repair_plans(df)
    assert [tuple(r) for r in plans.collect()] == [("x", 0, 1, 1, 0, 2, 11, "DKDI")]
    turns = [(r.place, r.role, r.text) for r in repaired_turns(df, plans).collect()]
    assert turns == [(0, "user", "Hi."), (1, "assistant", "")]
    assert conversation_repairs(df.limit(0)).count() == 0
