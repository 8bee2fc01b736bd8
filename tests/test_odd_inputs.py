"""Inputs that no well-behaved sender makes: each must end up in its defined place."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from feedframe.operators import observations as obs
from feedframe.operators.landing import record_count
from feedframe.plans.approximate import approx_frequent_conditions
from feedframe.sources.csv import parse_typed

GOOD = '{"name":"A","main":{"temp":280.5},"weather":[{"description":"rain"}],"dt":%s}'


def test_odd_replies_are_quarantined_or_kept(spark):
    """The replies are made up for the test."""
    cases = [
        (GOOD % 1767225600, None),
        (GOOD % 1000000000000000, "no_dt"),
        (GOOD % 253402300800, "no_dt"),
        (GOOD % 1767225600 + " <html>oops", "not_json"),
        (GOOD % 1767225600 + GOOD % 1767225600, "not_json"),
        (GOOD % 1767225600 + "," + GOOD % 1767225600, "not_json"),
        ("{}],[{}", "not_json"),
        ('{"dt":1,' + (GOOD % 1767225600)[1:] + " \n", None),
    ]
    df = spark.createDataFrame(
        [(i, 1, 200, body, None) for i, (body, _) in enumerate(cases)],
        "response_id long, station_id long, status int, body string, error string",
    )
    reasons = {r.response_id: r.reason for r in obs.classify_replies(df).collect()}
    assert reasons == {i: reason for i, (_, reason) in enumerate(cases)}
    kept = obs.weather_etl(df).collect()
    assert {(r.response_id, r.timestamp) for r in kept} == {(0, "2026-01-01 00:00:00"), (7, "2026-01-01 00:00:00")}


def test_invalid_payloads_can_stop_the_job(spark):
    """The replies are made up for the test."""
    rows = [(1, GOOD % 1767225600), (2, "{}"), (3, '{"dt":5}')]
    df = spark.createDataFrame(rows, "response_id long, body string")
    decoded = obs.decode_payloads(df, ["response_id"])
    fail = lambda d: obs.observation_project(d, keep=["response_id"], on_invalid="fail")
    assert [r.location for r in fail(decoded.where("response_id = 1")).collect()] == ["A"]
    for bad in 2, 3:
        with pytest.raises(Exception, match="invalid weather payload"):
            fail(decoded.where(F.col("response_id") == bad)).count()
    assert obs.observation_project(decoded, on_invalid="drop").count() == 1
    with pytest.raises(ValueError):
        obs.observation_project(decoded, on_invalid="keep")


def test_bodies_are_parsed_once_and_settings_kept(spark):
    name = "spark.sql.variant.allowDuplicateKeys"
    before = spark.conf.get(name)
    df = spark.createDataFrame([(1, 1, 200, GOOD % 1767225600)], "response_id long, station_id long, status int, body string")
    plan = obs.weather_etl(df)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson") == 1
    assert spark.conf.get(name) == before


def test_records_of_odd_files(spark):
    cases = {
        "": 0, "h,i\n": 0, "h,i\r\n1,2\r\n\r\n3,4": 2, "\n1,2\n": 1, "\ufeffh\n1": 1,
        'h\n"a\nb",1\n"x ""y""\n",2\n': 2, 'h\n1\n"cut\noff\nhere': 2,
        'h\n"' + "long\n" * 200_000 + '",2\n': 1,
    }
    df = spark.createDataFrame([(c,) for c in cases], "content string")
    found = df.select(F.col("content"), record_count(F.col("content")).alias("n")).collect()
    assert [r.n for r in found] == list(cases.values())


def test_suffixed_numbers_are_bad_values(spark):
    value, bad = parse_typed("text", "double")
    rows = spark.createDataFrame([("12d",), ("1.5F",), ("2e3",), ("NA",)], "text string").select(value, bad).collect()
    assert [tuple(r) for r in rows] == [(None, True), (None, True), (2000.0, False), (None, False)]


def test_rare_conditions_do_not_hide_common_ones(spark, scratch):
    n = F.col("id")
    text = F.when(n % 4 == 0, "rain").when(n % 4 == 1, "overcast clouds").otherwise(F.concat(F.lit("cond "), n))
    body = F.concat(
        F.lit('{"main":{"temp":280},"dt":1767225600,"weather":[{"description":"'), text, F.lit('"}]}')
    )
    spark.range(200_000).select(
        n.alias("response_id"), n.alias("request_id"), n.alias("station_id"),
        F.timestamp_seconds(F.lit(1767225600)).alias("received_at"), F.lit(200).alias("status"),
        body.alias("body"), F.lit(None).cast("string").alias("error"),
    ).write.parquet(f"{scratch}/api_responses.parquet")
    found = {tuple(r) for r in approx_frequent_conditions(spark, scratch).collect()}
    assert found == {("rain", 50_000), ("overcast clouds", 50_000)}
