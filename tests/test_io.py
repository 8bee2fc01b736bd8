"""Readers, writers and streams on small files written by the tests."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from feedframe.plans.publish import merge_current, read_snapshot
from feedframe.sinks.csv_snapshot import csv_snapshot_write
from feedframe.sources.csv import read_csv
from feedframe.sources.text import text_scan
from feedframe.streaming import replies as rs
from feedframe.streaming.files import file_arrival_stream
from feedframe.tables import SCHEMAS

OBS = ["location", "temperature_c", "weather_condition", "timestamp"]


def _write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def test_csv_dialect_and_positions(spark, scratch):
    _write(
        f"{scratch}/w/a.csv",
        '﻿location,temperature_c,weather_condition,timestamp\r\n'
        '"A, ""x""",1.5,rain,t1\r\n\r\n  B  ,NA,"two\nlines",t2\r\nC,,x\r\n',
    )
    _write(f"{scratch}/w/skip.csv.tmp", "not,a,csv\n")
    rows = read_csv(spark, f"{scratch}/w", OBS, root=scratch).orderBy("line_no").collect()
    assert [r["path"] for r in rows] == ["/w/a.csv"] * 3
    assert [r["line_no"] for r in rows] == [1, 2, 3]
    assert rows[0]["location"] == 'A, "x"' and rows[1]["location"] == "  B  "
    assert rows[1]["weather_condition"] == "two\nlines"
    assert rows[2]["temperature_c"] is None and rows[2]["timestamp"] is None


def test_csv_keeps_line_ends_in_quotes(spark, scratch):
    """Files of both kinds in one read; the quoted line breaks stay as they were written."""
    lines = ["location,temperature_c,weather_condition,timestamp", '"a\r\nb",1,"c\nd",t', "", 'e,2,f,"g\r\nh"', "i", "j,3,,", "k,4,x,y,z"]
    want = [("a\r\nb", "1", "c\nd", "t"), ("e", "2", "f", "g\r\nh"), ("i", None, None, None), ("j", "3", None, None), ("k", "4", "x", "y")]
    for name, end in (("lf", "\n"), ("crlf", "\r\n")):
        _write(f"{scratch}/w/{name}.csv", end.join(lines) + end)
    rows = read_csv(spark, f"{scratch}/w", OBS, root=scratch, malformed_column="raw").orderBy("path", "line_no").collect()
    assert [tuple(r[2:6]) for r in rows] == want * 2
    assert [r.line_no for r in rows] == [1, 2, 3, 4, 5] * 2
    assert [r.raw is None for r in rows] == [True, True, False, True, False] * 2
    stream = file_arrival_stream(spark, f"{scratch}/w", "location STRING, temperature_c DOUBLE, weather_condition STRING, timestamp STRING")
    stream.writeStream.format("parquet").option("checkpointLocation", f"{scratch}/c").option("path", f"{scratch}/out").trigger(
        availableNow=True
    ).start().awaitTermination()
    arrived = [tuple(r[1:]) for r in spark.read.parquet(f"{scratch}/out").orderBy("path", "location").collect()]
    assert arrived == [(a, b and float(b), c, d) for a, b, c, d in want] * 2


def test_csv_header_mismatch_and_missing_path(spark, scratch):
    _write(f"{scratch}/w/b.csv", "location,temperature_celsius,weather_condition,timestamp\nD,2,snow,t\n")
    with pytest.raises(Exception):
        read_csv(spark, f"{scratch}/w", OBS).collect()
    with pytest.raises(Exception):
        read_csv(spark, f"{scratch}/missing", OBS)


def test_snapshot_keeps_last_good(spark, scratch):
    schema = "id BIGINT, name STRING"
    # Names made up for the test, with commas, quotes, padding and a line break.
    rows = [(1, 'a, "b"'), (2, "  pad  "), (3, "two\nlines"), (4, "")]
    snap = f"{scratch}/snap"
    assert csv_snapshot_write(spark.createDataFrame(rows[:1], schema), snap, f"{scratch}/s1")
    assert csv_snapshot_write(spark.createDataFrame(rows, schema), snap, f"{scratch}/s2")
    assert not csv_snapshot_write(spark.createDataFrame([], schema), snap, f"{scratch}/s3")
    bad = spark.createDataFrame([("x",)], "v string").select(F.col("v").cast("int").alias("id"), F.lit("n").alias("name"))
    with pytest.raises(Exception):
        csv_snapshot_write(bad.select(F.col("id").cast("bigint"), "name"), snap, f"{scratch}/s4")
    back = {r["id"]: r["name"] for r in read_snapshot(spark, snap, schema).collect()}
    assert back == {1: 'a, "b"', 2: "  pad  ", 3: "two\nlines", 4: None}


def test_snapshot_reader_rejects_other_header(spark, scratch):
    snap = f"{scratch}/snap"
    df = spark.createDataFrame([("X", 1.0, "rain", "t")], "location string, temperature_celsius double, weather_condition string, timestamp string")
    assert csv_snapshot_write(df, snap, f"{scratch}/stage")
    with pytest.raises(Exception):
        read_snapshot(spark, snap).collect()


def test_text_scan_lines(spark, scratch):
    _write(f"{scratch}/t/a.txt", "one two\r\n\r\nthree\rfour\n")
    _write(f"{scratch}/t/empty.txt", "")
    rows = text_scan(spark, f"{scratch}/t", root=scratch).orderBy("path", "line_no").collect()
    assert [(r["path"], r["line_no"], r["value"]) for r in rows] == [
        ("/t/a.txt", 1, "one two"), ("/t/a.txt", 2, ""), ("/t/a.txt", 3, "three"), ("/t/a.txt", 4, "four")
    ]


def test_text_scan_whole_files(spark, scratch):
    _write(f"{scratch}/w/a.txt", "one two\r\n\r\nthree\rfour\n\n")
    _write(f"{scratch}/w/empty.txt", "")
    rows = text_scan(spark, f"{scratch}/w", root=scratch, whole_file=True).collect()
    assert {(r["path"], r["value"]) for r in rows} == {("/w/a.txt", "one two\r\n\r\nthree\rfour\n\n")}


def test_merge_never_lets_older_rows_win(spark):
    cols = "station_id BIGINT, dt BIGINT, received_at TIMESTAMP, response_id BIGINT, location STRING, temperature_c DOUBLE, weather_condition STRING"
    import datetime as dt

    t = dt.datetime(2026, 1, 1)
    target = spark.createDataFrame([(1, 100, t, 5, "new", 1.0, "x")], cols)
    late = spark.createDataFrame([(1, 90, t, 9, "old", 2.0, "y"), (2, 10, t, 1, "other", 3.0, "z")], cols)
    merged = merge_current(target, late)
    again = merge_current(merged, late)
    got = {r["station_id"]: r["location"] for r in again.collect()}
    assert got == {1: "new", 2: "other"}


def test_stream_dedup_survives_restart(spark, scratch):
    schema = SCHEMAS["api_responses"]
    import datetime as dt

    t = dt.datetime(2026, 1, 1)
    # Replies made up for the test; reply 2 is delivered twice, in separate batches.
    first = [(1, 10, 1, t, 200, "{}", None), (2, 11, 1, t, 500, "err", None)]
    second = [(2, 11, 1, t, 500, "err", None), (3, 12, 2, t, None, None, "timeout")]
    src, sink, ckpt = f"{scratch}/src", f"{scratch}/sink", f"{scratch}/ckpt"
    spark.createDataFrame(first, schema).write.mode("append").parquet(src)
    rs.dedup_replies_stream(spark, src, sink, ckpt)
    spark.createDataFrame(second, schema).write.mode("append").parquet(src)
    rs.dedup_replies_stream(spark, src, sink, ckpt)
    rs.dedup_replies_stream(spark, src, sink, ckpt)
    ids = sorted(r["response_id"] for r in rs.read_sink(spark, sink).collect())
    assert ids == [1, 2, 3]


def test_window_counts_update_across_restarts(spark, scratch):
    schema = SCHEMAS["api_responses"]
    import datetime as dt

    h = dt.datetime(2026, 1, 1, 10, 5)
    # Replies made up for the test: the 10:00 window of station 1 gets replies
    # in both deliveries, reply 2 comes twice, station 2 only in the first.
    first = [(1, 10, 1, h, 200, "{}", None), (2, 11, 1, h, 500, "err", None), (4, 13, 2, h, 200, "{}", None)]
    second = [
        (2, 11, 1, h, 500, "err", None),
        (3, 12, 1, h + dt.timedelta(minutes=50), None, None, "timeout"),
        (5, 14, 1, h + dt.timedelta(hours=1), 200, "{}", None),
    ]
    src, sink, ckpt = f"{scratch}/src", f"{scratch}/sink", f"{scratch}/ckpt"
    spark.createDataFrame(first, schema).write.mode("append").parquet(src)
    rs.reply_window_counts_stream(spark, src, sink, ckpt)
    spark.createDataFrame(second, schema).write.mode("append").parquet(src)
    rs.reply_window_counts_stream(spark, src, sink, ckpt)
    rs.reply_window_counts_stream(spark, src, sink, ckpt)
    got = {
        (r["station_id"], r["window_start"].hour): (r["n_replies"], r["n_ok"], r["n_failed"])
        for r in rs.read_latest_rows(spark, sink, ["station_id", "window_start"]).collect()
    }
    assert got == {(1, 10): (3, 1, 2), (2, 10): (1, 1, 0), (1, 11): (1, 1, 0)}


def test_day_partitions_replace_only_their_day(spark, scratch):
    import datetime as dt

    from feedframe.plans.publish import write_day_partitions

    schema = SCHEMAS["api_responses"]
    body = '{"name":"%s","main":{"temp":280},"weather":[{"description":"x"}],"dt":1767225600}'
    d1, d2 = dt.datetime(2026, 1, 1, 12), dt.datetime(2026, 1, 2, 12)
    # Replies made up for the test: two days, then a rerun of day one that yields nothing usable.
    day1 = spark.createDataFrame([(1, 1, 1, d1, 200, body % "a", None)], schema)
    day2 = spark.createDataFrame([(2, 2, 1, d2, 200, body % "b", None), (2, 2, 1, d2, 200, body % "b", None)], schema)
    empty_rerun = spark.createDataFrame([(3, 3, 1, d1, 500, "down", None)], schema)
    table = f"{scratch}/obs"
    write_day_partitions(day1, table)
    write_day_partitions(day2, table)
    write_day_partitions(day2, table)
    write_day_partitions(empty_rerun, table)
    rows = sorted((str(r["day"]), r["response_id"], r["location"]) for r in spark.read.parquet(table).collect())
    assert rows == [("2026-01-01", 1, "a"), ("2026-01-02", 2, "b")]


def test_publish_and_reload_keeps_previous_snapshot(spark, scratch):
    import datetime as dt

    from feedframe.plans.publish import publish_and_reload

    schema = SCHEMAS["api_responses"]
    t = dt.datetime(2026, 1, 1)
    # Replies made up for the test.
    good = spark.createDataFrame(
        [(1, 1, 1, t, 200, '{"name":"","main":{"temp":300},"weather":[{"description":"fog"}],"dt":0}', None)], schema
    )
    useless = spark.createDataFrame([(2, 2, 1, t, 200, "{}", None), (3, 3, 1, t, None, None, "reset")], schema)
    snap = f"{scratch}/snapshot"
    with pytest.raises(Exception):
        publish_and_reload(spark, useless, snap, f"{scratch}/stage0").collect()
    first = publish_and_reload(spark, good, snap, f"{scratch}/stage1").collect()
    assert [tuple(r) for r in first] == [(None, 26.850000000000023, "fog", "1970-01-01 00:00:00")]
    again = publish_and_reload(spark, useless, snap, f"{scratch}/stage2").collect()
    assert [tuple(r) for r in again] == [tuple(r) for r in first]


def test_scan_many_returns_one_table_per_dataset(spark, scratch):
    from feedframe.sources.csv import csv_scan_many

    _write(f"{scratch}/a/x.csv", "id,v\n1,a\n2,b\n")
    _write(f"{scratch}/b/y.csv", "k\n\n7\n")
    tables = csv_scan_many(spark, {"a": f"{scratch}/a", "b": f"{scratch}/b"}, {"a": ["id", "v"], "b": ["k"]}, root=scratch)
    assert {n: t.count() for n, t in tables.items()} == {"a": 2, "b": 1}


def test_ingest_reads_each_file_once_in_first_version(spark, scratch):
    from feedframe.streaming.files import file_arrival_stream, ingest_observation_files

    watch, sink, ckpt = f"{scratch}/watch", f"{scratch}/sink", f"{scratch}/ckpt"
    with pytest.raises(FileNotFoundError):
        file_arrival_stream(spark, watch)
    head = "location,temperature_c,weather_condition,timestamp\n"
    _write(f"{watch}/a.csv", head + "A,1.0,x,t1\n")
    _write(f"{watch}/skip.csv.tmp", head + "Z,9,z,t\n")
    ingest_observation_files(spark, watch, sink, ckpt, root=scratch)
    # A rewrite in place is not seen; a new file with the other header is.
    _write(f"{watch}/a.csv", head + "A2,2.0,y,t2\nA3,3.0,y,t3\n")
    _write(f"{watch}/b.csv", "location,temperature_celsius,weather_condition,timestamp\nB,NA,w,t4\n")
    _write(f"{watch}/c.csv", "city,temp\nC,1\n")
    ingest_observation_files(spark, watch, sink, ckpt, root=scratch)
    ingest_observation_files(spark, watch, sink, ckpt, root=scratch)
    rows = sorted(tuple(r) for r in rs.read_sink(spark, sink).collect())
    assert rows == [("/watch/a.csv", 1, "A", 1.0, "x", "t1"), ("/watch/b.csv", 1, "B", None, "w", "t4")]
