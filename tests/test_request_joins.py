"""Requests joined to their decoded replies: both sides are large, so neither may pass through the driver."""

from __future__ import annotations

from datetime import datetime

import pytest

from feedframe.plans import feed_health
from feedframe.tables import SCHEMAS

DAY = datetime(2026, 1, 3)
# Made-up replies: the second reading is two days older than its request.
BODY = '{"name":"A","main":{"temp":280.5},"weather":[{"description":"rain"}],"dt":%d}'
REPLIES = [
    (11, 1, 7, DAY, 200, BODY % 1767398400, None),
    (12, 2, 7, DAY, 200, BODY % 1767225600, None),
    (12, 2, 7, DAY, 200, BODY % 1767225600, None),
    (13, 3, 7, DAY, 500, None, "made up"),
]
REQUESTS = [(i, 5, 7, 0.0, 0.0, DAY, 1) for i in (1, 2, 3, 4)]


@pytest.fixture()
def feed(spark, scratch):
    for name, rows in (("api_responses", REPLIES), ("fetch_requests", REQUESTS)):
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


@pytest.mark.parametrize("job, want", [
    (feed_health.fetch_run_summary, [(5, DAY, 4, 3, 2, 2)]),
    (feed_health.station_daily_availability, [(7, DAY.date(), 4, 3, 2, 2, 0.5)]),
    (feed_health.retry_outcomes, [(5, 7, 4, True, False, "first")]),
    (feed_health.stale_readings, [(12, 7, 1767225600, DAY, 172800)]),
])
def test_replies_are_not_broadcast(spark, feed, job, want):
    out = job(spark, feed)
    assert [tuple(r) for r in out.collect()] == want
    assert "Broadcast" not in out._jdf.queryExecution().executedPlan().toString()
