"""Replies delivered more than once are kept once."""

from __future__ import annotations

from feedframe.operators.responses import dedup_replies


def test_one_row_per_reply(spark):
    # Made-up replies: one delivered once, one three times, two copies without an id.
    rows = [(1, "a"), (2, "b"), (2, "b"), (2, "b"), (None, "c"), (None, "c"), (3, None)]
    got = dedup_replies(spark.createDataFrame(rows, "response_id bigint, body string"))
    assert got.columns == ["response_id", "body"]
    assert sorted(map(tuple, got.collect()), key=str) == [(1, "a"), (2, "b"), (3, None), (None, "c")]


def test_no_replies(spark):
    assert dedup_replies(spark.createDataFrame([], "response_id bigint, body string")).isEmpty()
