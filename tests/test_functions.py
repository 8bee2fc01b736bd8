"""Edge cases of the column functions on rows built here."""

from __future__ import annotations

from pyspark.sql import functions as F

from feedframe.functions import payload, text, time
from feedframe.operators import observations as obs

# Bodies made up for the test, covering the empty forms and broken JSON.
EMPTY = ["", " ", "{}", "{ }", "[]", "[ ]", "null", "false", '""', "0", "-0", "0.0", "0e5", None]
NOT_EMPTY = ["{bad", '{"x":1}', "1", "true", "[1]", '"a"']


def test_empty_bodies(spark):
    rows = [(b,) for b in EMPTY + NOT_EMPTY]
    df = spark.createDataFrame(rows, "body string").select("body", payload.is_empty_body("body").alias("e"))
    got = {r["body"]: r["e"] for r in df.collect()}
    assert all(got[b] for b in EMPTY)
    assert not any(got[b] for b in NOT_EMPTY)


def test_decode_and_reasons(spark):
    bodies = [
        (1, '{"name":"A","main":{"temp":300},"weather":[{"description":"Light Rain "}],"dt":0}'),
        (2, '{"name":"","main":{"temp":"300"},"weather":[{"description":"x"}],"dt":1}'),
        (3, '{"main":{"temp":273.15},"weather":[{"description":"x"}],"dt":1.5}'),
        (4, '{"main":{"temp":273.15},"weather":[],"dt":2}'),
        (5, "{bad"),
        (6, "{}"),
        (7, '[{"main":{"temp":1}}]'),
        (8, '{"main":{"temp":0},"weather":[{"id":1}],"dt":-1}'),
    ]
    df = spark.createDataFrame([(i, 200, b) for i, b in bodies], "response_id bigint, status int, body string")
    got = {r["response_id"]: r for r in obs.classify_replies(df.withColumn("station_id", F.lit(1))).collect()}
    assert got[1]["reason"] is None and got[1]["condition"] == "Light Rain " and got[1]["temp"] == 300.0
    assert got[2]["reason"] == "no_temp" and got[2]["name"] == ""
    assert got[3]["reason"] == "no_dt"
    assert got[4]["reason"] == "no_weather"
    assert got[5]["reason"] == "not_json"
    assert got[6]["reason"] == "empty"
    assert got[7]["reason"] == "not_json"
    assert got[8]["reason"] is None and got[8]["condition"] is None
    out = {r["response_id"]: r for r in obs.weather_etl(df.withColumn("station_id", F.lit(1))).collect()}
    assert set(out) == {1, 8}
    assert out[1]["temperature_c"] == 300 - 273.15 == 26.850000000000023
    assert out[1]["timestamp"] == "1970-01-01 00:00:00"
    assert out[8]["temperature_c"] == -273.15


def test_epoch_text_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(1710037800,), (-1,), (0,)], "dt bigint")
        got = [r[0] for r in df.select(time.epoch_to_utc_text("dt")).collect()]
        days = [r[0] for r in df.select(time.epoch_to_utc_date("dt").cast("string")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == ["2024-03-10 02:30:00", "1969-12-31 23:59:59", "1970-01-01 00:00:00"]
    assert days == ["2024-03-10", "1969-12-31", "1970-01-01"]


# Separators made up for the test: every whitespace kind of a plain split, plus U+200B.
WORD_CASES = [
    "",
    "   ",
    "don't stop-now.",
    "a\tb\nc\rd\x0be\x0cf",
    "a\x1cb\x1dc\x1ed\x1fe",
    "a\x85b\xa0c d e f g h i j　k",
    "zero​width stays",
    "  padded  UPPER  ",
    "line1\r\nline2\n\nline4\n",
]


def test_tokens_match_plain_split(spark):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(WORD_CASES)], "i int, s string")
    got = {
        r["i"]: (r["t"], r["n"])
        for r in df.select("i", text.whitespace_tokens("s").alias("t"), text.word_count("s").alias("n")).collect()
    }
    for i, s in enumerate(WORD_CASES):
        assert got[i][0] == s.split(), repr(s)
        assert got[i][1] == len(s.split())


def test_lines_sum_to_file_count(spark):
    df = spark.createDataFrame([(s,) for s in WORD_CASES], "s string")
    rows = df.select("s", F.transform(text.text_lines("s"), lambda x: text.word_count(x)).alias("per_line")).collect()
    for r in rows:
        assert sum(r["per_line"]) == len(r["s"].split())
    lines = [r[0] for r in spark.createDataFrame([("a\r\nb\rc\n\nd\n",)], "s string").select(text.text_lines("s")).collect()]
    assert lines == [["a", "b", "c", "", "d"]]
