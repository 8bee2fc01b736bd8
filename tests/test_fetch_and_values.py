"""HTTP fetching with a stub transport, and named values round trips."""

from __future__ import annotations

from pyspark.sql import functions as F

from feedframe.functions.web import request_url
from feedframe.sources.http import http_fetch


def _transport():
    # Replies made up for the test: odd request ids fail once, id 4 always fails.
    calls = {}

    def send(url, timeout, attempt):
        rid = int(url.split("rid=")[1])
        calls[rid] = calls.get(rid, 0) + 1
        if rid == 4:
            raise ConnectionError("refused for " + url)
        if rid % 2 == 1 and calls[rid] == 1:
            raise TimeoutError("slow")
        return 200, f'{{"rid": {rid}}}'

    return send


def test_fetch_one_row_per_request_without_secrets(spark):
    reqs = spark.createDataFrame([(i, f"https://weather.invalid/x?rid={i}") for i in range(1, 9)], "request_id bigint, url string")
    rows = {r["request_id"]: r for r in http_fetch(reqs, _transport(), partitions=3, retries=1).collect()}
    assert sorted(rows) == list(range(1, 9))
    assert rows[4]["status"] is None and rows[4]["error"] == "ConnectionError"
    assert all(rows[i]["status"] == 200 for i in rows if i != 4)
    assert all("refused" not in (r["error"] or "") for r in rows.values())


def test_request_url_parses_back(spark):
    df = spark.createDataFrame([(1.5, -0.0001), (None, 3.0), (12.34567, 179.9)], "lat double, lon double")
    urls = [r[0] for r in df.select(request_url("https://weather.invalid/current", F.col("lat"), F.col("lon"))).collect()]
    assert urls[1] is None
    for (lat, lon), url in zip([(1.5, -0.0001), (12.34567, 179.9)], [urls[0], urls[2]]):
        q = dict(p.split("=") for p in url.split("?")[1].split("&"))
        assert float(q["lat"]) == lat and float(q["lon"]) == lon
        assert "appid" not in url
