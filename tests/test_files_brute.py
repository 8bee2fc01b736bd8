"""File-based jobs against plain-Python versions over the sf0.01 tables."""

from __future__ import annotations

import datetime as dt
import os
import re
import tempfile

import pyarrow.parquet as pq
import pytest

from feedframe.plans import text_files


def _write_all(files: dict[str, str]) -> str:
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for path, content in files.items():
        os.makedirs(os.path.dirname(root + path), exist_ok=True)
        with open(root + path, "w", encoding="utf-8", newline="") as fh:
            fh.write(content)
    return root


def _lines(text: str) -> list[str]:
    """Plain-Python line split: LF, CR LF or CR, a final line end adds no line."""
    if text == "":
        return []
    return re.split(r"\r\n|\r|\n", re.sub(r"(\r\n|\r|\n)\Z", "", text))


def test_text_lines_and_counts(spark, sf001):
    rows = pq.read_table(f"{sf001}/text_files.parquet").to_pylist()
    root = _write_all({r["path"]: r["content"] for r in rows})
    want, want_counts = set(), set()
    for r in rows:
        text = r["content"]
        if text == "":
            continue
        lines = _lines(text)
        for i, line in enumerate(lines, start=1):
            want.add((r["path"], i, line))
            want_counts.add((r["path"], i, len(line.split())))
    assert {tuple(x) for x in text_files.text_scan(spark, root).collect()} == want
    assert {tuple(x) for x in text_files.text_line_word_counts(spark, root).collect()} == want_counts


def test_text_lines_numbered_across_file_splits(spark):
    # Made-up files; small split sizes cut each file into many pieces, some
    # of them inside a CR LF pair or a multi-byte character.
    texts = {
        "/x/a.txt": "".join(f"line {i} \u3000word\u0085x{'\r\n' if i % 3 else '\r'}" for i in range(200)),
        "/x/b.txt": "a\n\n",
        "/x/c.txt": "\n\n\nend",
        "/x/d.txt": "",
        "/x/e.txt": "one\u2028two  three\n" * 150 + "\r",
        "/x/f.txt": "\ufeff one two\r\n" + "three\r\n" * 50,
        "/x/g.txt": "\ufeff\nfour",
        "/x/h.txt": "\ufefffive",
        "/x/i.txt": "six \ufeff\n\ufeffseven",
        "/x/j.txt": "\ufeff",
        "/x/k.txt": "abc",
    }
    root = _write_all(texts)
    want = {(p, i, line) for p, t in texts.items() for i, line in enumerate(_lines(t), start=1)}
    keys = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    saved = {k: spark.conf.get(k) for k in keys}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "97")
        spark.conf.set("spark.sql.files.openCostInBytes", "1")
        lines = text_files.text_scan(spark, root)
        counts = text_files.text_line_word_counts(spark, root)
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    # The split settings are back to their defaults before the rows are read:
    # the numbering must not depend on how a later scan would cut the files.
    assert lines.rdd.getNumPartitions() > 20
    assert {tuple(x) for x in lines.collect()} == want
    assert {tuple(x) for x in counts.collect()} == {(p, i, len(v.split())) for p, i, v in want}
