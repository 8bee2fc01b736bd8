"""Licence notices and their inheritance, over a small made-up tree of files."""

from pyspark.sql import functions as F

from feedframe.llm.licenses import LICENCE_TEXTS, file_licences, notices_in

FILES = [
    ("/a/LICENSE", "Released under the MIT License.", "MIT", None),
    ("/a/x.txt", "words " * 50, "MIT", "/a/"),
    ("/a/b/c/y.txt", None, "GPL-3.0", "/a/b/"),
    ("/a/b/COPYING.txt", "intro\r\nThis work is licensed under the GNU General Public License, version 3.\nend", "GPL-3.0", None),
    ("/a/b/z.txt", "the license of a work is public", "GPL-3.0", "/a/b/"),
    ("/a/b/d/own.txt", "text\nLicensed under the Apache License, Version 2.0.", "Apache-2.0", None),
    ("/ab/none.txt", "", None, None),
    ("/ab/header.txt", "Licensed under CC BY-NC 4.0.\n" + "long " * 50000, "CC-BY-NC-4.0", None),
    ("/ab/other.txt", "Licensed under nothing\n\nversion 3", None, None),
    ("top.txt", "x", None, None),
    (None, "Licensed under CC BY 4.0", "CC-BY-4.0", None),
    (None, None, None, None),
]


def test_notices_and_nearest_directory(spark):
    rows = FILES + [FILES[1]]
    df = spark.createDataFrame([(p, t, 1.0) for p, t, *_ in rows], "path string, text string, score double")
    found = [(r.path, r.licence, r.inherited_from) for r in file_licences(df).collect()]
    assert sorted(map(str, found)) == sorted(str((p, l, a)) for p, _, l, a in rows)
    assert file_licences(df.limit(0)).count() == 0


def test_licence_file_at_the_root(spark):
    df = spark.createDataFrame([("LICENSE", "Released under the MIT License"), ("b/c", "x")], "path string, text string")
    assert {(r.path, r.licence, r.inherited_from) for r in file_licences(df).collect()} == {
        ("LICENSE", "MIT", None),
        ("b/c", "MIT", ""),
    }


def test_scores_do_not_depend_on_the_number_of_texts(spark):
    line = "This work is licensed under the GNU General Public License, version 3."
    plain = "the number of this is under a version for the work"
    scores = []
    for n in (1_000, 200_000):
        said = F.when(F.col("id") % 125 == 0, line).when(F.col("id") % 3 == 0, plain).otherwise("other words")
        found = notices_in(spark.range(n).select(F.col("id").alias("key"), said.alias("text")))
        row = found.agg(F.count("*"), F.min("score"), F.max("licence")).first()
        assert (row[0], row[2]) == (n // 125, "GPL-3.0")
        scores.append(row[1])
    assert abs(scores[0] - scores[1]) < 0.01


def test_whole_licences_and_wrapped_headers(spark):
    header = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.
import os"""
    rows = [(f"{p.stem}/LICENSE", "Copyright (c) 2020 A. Writer\n\n" + p.read_text(), p.stem) for p in LICENCE_TEXTS.glob("*.txt")]
    rows += [("BSD-3-Clause/code.c", "int x;", "BSD-3-Clause"), ("src/a.py", header, "GPL-3.0"), ("src/b.py", "import os", None)]
    found = file_licences(spark.createDataFrame([r[:2] for r in rows], "path string, text string"))
    assert {r.path: r.licence for r in found.collect()} == {path: licence for path, _, licence in rows}


def test_relatives_of_licences_keep_their_own_name(spark):
    """Texts made up for the test: licences of the same families under other titles."""
    text = {p.stem: p.read_text() for p in LICENCE_TEXTS.glob("*.txt")}
    rows = [
        ("a/LICENSE", text["GPL-3.0"].replace("GNU GENERAL", "GNU AFFERO GENERAL", 1), ("AGPL-3.0", None)),
        ("b/LICENSE", text["MPL-2.0"].replace("2.0", "1.1"), ("MPL-1.1", None)),
        ("c/LICENSE", text["GPL-2.0"].replace("Version 2,", "Version 1,", 1), ("GPL-1.0", None)),
        ("d/LICENSE", "The Artistic License 2.0\n\n" + "Redistribution of the package in source form is permitted. " * 9, ("Artistic-2.0", None)),
        ("e/LICENSE", "Licensed under the GNU Free Documentation License, version 1.3.", ("GFDL-1.3",)),
        ("f/x.c", "// SPDX-License-Identifier: GPL-1.0-only\nint x;", ("GPL-1.0",)),
        ("g/x.c", "// It can't be combined with code under the ISC License.\nint x;", (None,)),
    ]
    found = file_licences(spark.createDataFrame([r[:2] for r in rows], "path string, text string"))
    licences = {r.path: r.licence for r in found.collect()}
    assert all(licences[path] in allowed for path, _, allowed in rows), licences
