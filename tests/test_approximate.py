"""Approximate answers within their stated error of the exact ones (DuckDB)."""

from __future__ import annotations

import math

from feedframe.plans import approximate
from feedframe.plans.feed_sql import COUNTRY_TEMPERATURE_SUMMARY
from feedframe.plans.weather_sql import USABLE_OBSERVATIONS
from tests.compare import duckdb_rows

_DAY = "(DATE '1970-01-01' + CAST(floor(dt / 86400) AS INTEGER))"


def test_distinct_stations_per_day(spark, sf001):
    exact = duckdb_rows(sf001, f"SELECT {_DAY} AS day, count(DISTINCT station_id) AS n FROM ({USABLE_OBSERVATIONS}) GROUP BY 1")
    want = {r.day.date(): r.n for r in exact.itertuples()}
    got = {r["day"]: r["approx_stations"] for r in approximate.approx_distinct_stations_daily(spark, sf001).collect()}
    assert set(got) == set(want)
    for day, n in want.items():
        if n < 100:
            assert got[day] == n
        else:
            assert abs(got[day] - n) <= 0.05 * n


def test_quantiles_within_one_percent_of_rank(spark, sf001):
    obs = duckdb_rows(
        sf001,
        f"SELECT upper(trim(s.country)) AS country, o.temp - 273.15 AS t FROM ({USABLE_OBSERVATIONS}) o "
        "LEFT JOIN stations s USING (station_id)",
    )
    groups = {}
    for r in obs.itertuples():
        key = None if r.country is None or (isinstance(r.country, float) and math.isnan(r.country)) else r.country
        groups.setdefault(key, []).append(r.t)
    got = {r["country"]: r for r in approximate.approx_temperature_quantiles(spark, sf001).collect()}
    assert set(got) == set(groups)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        assert got[key]["n_obs"] == n
        for q, col in ((0.5, "p50_c"), (0.9, "p90_c")):
            v = got[key][col]
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            # Some rank held by the value lies within 1% of n of the exact rank.
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1, (key, col)
    assert len(duckdb_rows(sf001, COUNTRY_TEMPERATURE_SUMMARY)) == len(groups)


def test_frequent_conditions(spark, sf001):
    exact = duckdb_rows(
        sf001, f"SELECT lower(trim(condition)) AS c, count(*) AS n FROM ({USABLE_OBSERVATIONS}) GROUP BY 1"
    )
    total = int(exact.n.sum())
    counts = {(None if not isinstance(r.c, str) else r.c): int(r.n) for r in exact.itertuples()}
    got = {r["condition"]: r["est_count"] for r in approximate.approx_frequent_conditions(spark, sf001).collect()}
    for c, n in counts.items():
        if n >= 0.05 * total:
            assert c in got
        if n < 0.04 * total:
            assert c not in got
    for c, est in got.items():
        assert abs(est - counts[c]) <= 0.01 * total


def test_sample_is_reproducible_and_binomial(spark, sf001):
    a = approximate.sampled_reply_audit(spark, sf001)
    b = approximate.sampled_reply_audit(spark, sf001)
    ids_a = {r[0] for r in a.select("response_id").collect()}
    assert ids_a == {r[0] for r in b.select("response_id").collect()}
    total = duckdb_rows(sf001, "SELECT count(DISTINCT response_id) AS n FROM api_responses").n[0]
    p, n = 0.01, int(total)
    # 99.9% normal interval of a binomial count.
    half = 3.29 * math.sqrt(n * p * (1 - p))
    assert n * p - half <= len(ids_a) <= n * p + half
    assert a.select("response_id").distinct().count() == a.count()


def test_reply_latency_within_one_percent_of_rank(spark, sf001):
    exact = duckdb_rows(
        sf001,
        "SELECT CAST(q.scheduled_at AS DATE) AS day, "
        "(epoch_us(r.received_at) - epoch_us(q.scheduled_at)) / 1e6 AS d "
        "FROM (SELECT DISTINCT response_id, request_id, received_at FROM api_responses) r "
        "JOIN fetch_requests q USING (request_id)",
    )
    groups = {}
    for r in exact.itertuples():
        groups.setdefault(r.day.date(), []).append(r.d)
    got = {r["day"]: r for r in approximate.reply_latency_daily(spark, sf001).collect()}
    assert set(got) == set(groups)
    for day, values in groups.items():
        values.sort()
        n = len(values)
        assert got[day]["n_replies"] == n
        assert abs(got[day]["max_delay_s"] - values[-1]) < 1e-6
        for q, col in ((0.5, "p50_delay_s"), (0.95, "p95_delay_s")):
            v = got[day][col]
            lo = sum(1 for x in values if x < v - 1e-9)
            hi = sum(1 for x in values if x <= v + 1e-9)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1, (day, col)
