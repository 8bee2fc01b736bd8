"""The similarity join against all pairs compared in plain Python."""

import random
import re

from feedframe.llm.near_duplicates import near_duplicates, without_near_duplicates


def expected(rows):
    sets, root = {}, {}
    for i, text in rows:
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", low)
        grams = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
        sets[i], root[i] = grams, i

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(sets[i]), find(i)) for i in sets}


def made_rows():
    """Made-up texts: random words, edited copies of them, and odd ones."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    rows = [(0, None), (1, ""), (2, " \t\n"), (3, "one two"), (4, "ONE\u000btwo"), (5, "one two "), (6, "é x y")]
    for _ in range(25):
        base = rng.choices(words, k=rng.choice([3, 5, 9, 60, 300]))
        for _ in range(rng.choice([1, 2, 9])):
            copy = list(base)
            for _ in range(rng.randrange(1 + len(base) // 40)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append((len(rows), " ".join(copy)))
    rows.append((len(rows), "long " * 30000))
    return rows


def test_matches_all_pairs(spark):
    rows = made_rows()
    df = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, size string")
    found = {r.id: (r.size, r.component_id) for r in near_duplicates(df).collect()}
    assert found == expected(rows)


def test_repeated_rows_null_ids_and_empty_tables(spark):
    text = "a b c d e f g h"
    df = spark.createDataFrame([(7, text), (7, text), (None, text), (9, None)], "doc_id long, text string")
    found = sorted((r.id or -1, r.component_id) for r in near_duplicates(df).collect())
    assert found == [(-1, 7), (7, 7), (7, 7), (9, 9)]
    assert near_duplicates(df.limit(0)).count() == 0


def test_one_row_of_each_group_stays(spark):
    text = "a b c d e f g h"
    rows = [(7, text, 1), (7, text, 1), (None, text, 1), (8, text + " ", 2), (9, None, 3), (9, None, 3), (7, "other", 4)]
    df = spark.createDataFrame(rows, "doc_id long, text string, size int")
    left = without_near_duplicates(df)
    assert left.columns == df.columns
    assert sorted(map(str, left.collect())) == sorted(
        map(str, spark.createDataFrame([rows[0], rows[4], rows[5], rows[6]], df.schema).collect())
    )
