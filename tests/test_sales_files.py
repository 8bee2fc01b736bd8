"""Sales jobs over delivered files against plain Python, and periods that overlap."""

from __future__ import annotations

import datetime as dt
import random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from feedframe.functions.csv_text import csv_records
from feedframe.plans import sales
from feedframe.plans.weather_reports import merge_periods


def test_price_changes_between_deliveries(spark, scratch):
    """Deliveries made up for the test: the price repeats, changes, is missing and comes back."""
    head = "product_id,product_name,category,unit_price,in_stock\r\n"
    texts = ["p,a,b,5,1\r\np,a,b,1.5,1\r\n", "p,a,b,1.50,1", "q,a,b,2,1\r\n", "p,a,b,NA,1", "p,a,b,3,1", "p,a,b,1.5,1", ""]
    day = lambda k: dt.datetime(2026, 1, k + 1)
    rows = [(k, "/landing/products/a.csv", day(k), 1, head + t if t else t) for k, t in enumerate(texts)]
    schema = "file_id long, path string, modified_at timestamp, size_bytes long, content string"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/landing_files.parquet")
    found = sales.product_price_history(spark, scratch).orderBy("product_id", "valid_from").collect()
    assert [tuple(r) for r in found] == [
        ("p", day(0), day(4), 1.5, False), ("p", day(4), day(5), 3.0, False), ("p", day(5), None, 1.5, True), ("q", day(2), None, 2.0, True)
    ]


def test_records_with_many_quotes(spark):
    record = '"' + 'a ""b"" \r\n' * 20_000 + '",' + '"x",' * 20_000
    found = spark.createDataFrame([("h\r\n\r\n" + record + "\r\nz",)], "t string").select(csv_records(F.col("t"))).first()[0]
    assert found == ["h", record, "z"]


def test_overlapping_periods_are_merged(spark):
    draw = random.Random(2)
    rows = {(k % 3, s, s + draw.randrange(0, 12)) for k in range(150) for s in [draw.randrange(0, 600)]}
    want = []
    for key in range(3):
        for _, s, e in sorted(r for r in rows if r[0] == key):
            if want and want[-1][0] == key and s <= want[-1][2]:
                want[-1] = (key, want[-1][1], max(e, want[-1][2]), want[-1][3] + 1)
            else:
                want.append((key, s, e, 1))
    periods = spark.createDataFrame(list(rows), "key int, start long, end long").withColumn("n", F.lit(1)).withColumn("part", F.floor(F.col("start") / 50))
    for merged in merge_periods(periods, ["key"]), merge_periods(merge_periods(periods, ["key", "part"]), ["key"]):
        assert sorted((r.key, r.start, r.end, r.n) for r in merged.select("key", "start", "end", "n").collect()) == want
