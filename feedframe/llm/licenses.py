"""Licences of files: sparse TF-IDF cosine to known notices, then inheritance by directory.

Every block of up to ``BLOCK_LINES`` neighbouring lines is compared with the notices, and
licence files are also compared as a whole with whole licences, which then decide.  Words are weighted by how rare
they are among all texts.  A block can only reach the threshold if it holds one of a
notice's heaviest words: without them too little of the notice's weight is left.  So
only blocks with such a word are taken apart.

A file without a notice of its own takes the licence of the nearest directory above it
that has a licence file.  Everything is built from column functions and joins.
"""

from __future__ import annotations

import math
import re
from pathlib import Path

from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from feedframe.session import stored

#: Names of licences by identifier.
NAMES = {
    "AGPL-3.0": "GNU Affero General Public License, version 3",
    "Apache-2.0": "Apache License, Version 2.0",
    "Artistic-2.0": "Artistic License 2.0",
    "BSD-2-Clause": "2-Clause BSD License",
    "BSD-3-Clause": "3-Clause BSD License",
    "CC-BY-4.0": "CC BY 4.0",
    "CC-BY-NC-4.0": "CC BY-NC 4.0",
    "GFDL-1.3": "GNU Free Documentation License, version 1.3",
    "GPL-1.0": "GNU General Public License, version 1",
    "GPL-2.0": "GNU General Public License, version 2",
    "GPL-3.0": "GNU General Public License, version 3",
    "ISC": "ISC License",
    "LGPL-2.1": "GNU Lesser General Public License, version 2.1",
    "LGPL-3.0": "GNU Lesser General Public License, version 3",
    "MIT": "MIT License",
    "MPL-1.1": "Mozilla Public License, version 1.1",
    "MPL-2.0": "Mozilla Public License, version 2.0",
}
#: How notices put a licence's name, or its identifier in the last one.
PHRASES = [
    "Licensed under the {0}",
    "Released under the {0}",
    "Made available under the terms of the {0}",
    "SPDX-License-Identifier: {1}",
]
#: How texts mention a licence that is not their own.
MENTIONS = ["It can't be combined with code under the {0}"]
#: Notices with a wording of their own.
NOTICES = [
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version"),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License'),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("GPL-2.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 2 of the License, or (at your option) any later version"),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version"),
    ("LGPL-2.1", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 2.1 of the License, or (at your option) any later version"),
    ("LGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version"),
    ("MIT", "This file is licensed under the MIT License; see LICENSE for details"),
]
NOTICES += [(licence, phrase.format(name, licence)) for licence, name in NAMES.items() for phrase in PHRASES]
NOTICES += [(None, phrase.format(name)) for name in NAMES.values() for phrase in MENTIONS]
#: Whole licences, named by their identifiers.
LICENCE_TEXTS = Path(__file__).with_name("licence_texts")
#: Most lines over which a notice is wrapped, and most characters of such a block.
BLOCK_LINES = 8
BLOCK_LENGTH = 1000
#: Least cosine between a block or file and a notice or licence.
COSINE = 0.7
#: Least cosine between a file and a whole licence.
WHOLE_COSINE = 0.9
#: Characters in which a licence that has a title names it.
TITLE_LENGTH = 400
#: Words in fewer than one of so many texts all count as equally rare.
RARE = 1000
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|notice)([._-].*)?$"
_CUT = r"[^a-z0-9]+"
#: Lines end at line breaks and after sentences.
_ENDS = r"\R|(?<=[.!?])[ \t]+"


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), _CUT), "")


def _weighted_notices(notices: list[tuple[str | None, str]], rarity: dict[str, float]) -> list[tuple[str, dict[str, float]]]:
    """Notices as word weights of length 1."""
    found = []
    for licence, notice in notices:
        words = [w for w in re.split(_CUT, notice.lower()) if w]
        weights = {w: words.count(w) * rarity[w] for w in words}
        length = math.sqrt(sum(x * x for x in weights.values()))
        found.append((licence, {w: x / length for w, x in weights.items()}))
    return found


def _needed_words(notices: list[tuple[str, dict[str, float]]], cosine: float) -> list[str]:
    """Words of which a block must hold one to reach the threshold with some notice."""
    needed = set()
    for _, weights in notices:
        left = 1.0
        for word, weight in sorted(weights.items(), key=lambda x: (-x[1], x[0])):
            if math.sqrt(max(left, 0)) < cosine:
                break
            needed.add(word)
            left -= weight * weight
    return sorted(needed)


def _any_of(words: list[str]) -> str:
    """Pattern of whole words; those with the same first letter share a branch, which is faster."""
    rest: dict[str, list[str]] = {}
    for word in words:
        rest.setdefault(word[0], []).append(word[1:])
    branches = "|".join(f"{first}(?:{'|'.join(ends)})" for first, ends in rest.items())
    return rf"(?<![a-z0-9])(?:{branches})(?![a-z0-9])"


def _frequent_words(texts: DataFrame, n: int) -> DataFrame:
    """Words of more than one in ``RARE`` of ``n`` texts: ``word`` (its hash) and ``rarity``.

    All other words have the rarity ``_rarest(n)``, so this table stays small however many
    texts there are, and weights depend on the share of texts with a word alone.
    """
    return (
        texts.select(F.explode(F.array_distinct(_words(F.col("text")))).alias("word"))
        .groupBy(F.xxhash64("word").alias("word"))
        .count()
        .where((F.col("count") + 1) * RARE > n + 1)
        .select("word", (F.log((n + 1) / (F.col("count") + 1)) + 1).alias("rarity"))
    )


def _rarest(n: int) -> float:
    return math.log(min(n + 1, RARE)) + 1


def _blocks(files: DataFrame, needed: str) -> DataFrame:
    """Blocks of neighbouring lines with a needed word: ``key``, ``block``, ``said``."""

    def near(lines: Column) -> Column:
        """For each line at most ``BLOCK_LINES`` - 1 before one with a needed word: it and the next ones."""
        at = F.sequence(F.lit(0), F.size(lines) - 1)
        hits = F.filter(at, lambda i: F.lower(F.get(lines, i)).rlike(needed))
        starts = F.transform(hits, lambda i: F.sequence(F.greatest(i - BLOCK_LINES + 1, F.lit(0)), i))
        return F.transform(F.array_distinct(F.flatten(starts)), lambda i: F.slice(lines, i + 1, F.lit(BLOCK_LINES)))

    found = files.where(F.lower("text").rlike(needed)).select(
        "key", F.posexplode(F.transform(F.array(F.split("text", _ENDS)), near)[0]).alias("start", "lines")
    )
    sizes = F.explode(F.sequence(F.lit(1), F.size("lines"))).alias("n")
    said = F.array_join(F.slice("lines", F.lit(1), F.col("n")), " ")
    return (
        found.select("key", "start", "lines", sizes)
        .select("key", "n", (F.col("start").cast("long") * BLOCK_LINES + F.col("n")).alias("block"), said.alias("said"))
        .where((F.col("n") == 1) | (F.length("said") <= BLOCK_LENGTH))
        .where(F.lower("said").rlike(needed))
        .select("key", "block", "said")
    )


def _best(
    blocks: DataFrame, notices: list[tuple[str, dict[str, float]]], frequent: DataFrame, rarest: float
) -> DataFrame:
    """The best notice of each ``key``: a struct ``best`` of ``score`` and ``licence``."""
    vocabulary = sorted({w for _, weights in notices for w in weights})
    # Words of no notice share the empty name.
    share = lambda w: {i: weights[w] for i, (_, weights) in enumerate(notices) if w in weights}
    shares = blocks.sparkSession.createDataFrame(
        [(w, Vectors.sparse(len(notices), share(w))) for w in ["", *vocabulary]],
        StructType([StructField("name", StringType()), StructField("shares", VectorUDT())]),
    )
    # Blocks are shuffled as texts, and both groupings of their words then stay where they are.
    words = (
        blocks.repartition("key", "block")
        .select("key", "block", F.explode(_words(F.col("said"))).alias("word"))
        .groupBy("key", "block", "word")
        .count()
        .select("key", "block", "count", F.xxhash64("word").alias("word"), F.when(F.col("word").isin(vocabulary), F.col("word")).otherwise("").alias("name"))
        .join(F.broadcast(frequent), "word", "left")
        .join(F.broadcast(shares), "name")
        .withColumn("weight", F.col("count") * F.coalesce("rarity", F.lit(rarest)))
    )
    scored = words.groupBy("key", "block").agg(
        F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("length"),
        Summarizer.sum(F.col("shares"), F.col("weight")).alias("notices"),
    )
    names = F.array(*(F.lit(licence) for licence, _ in notices))
    each = F.transform(
        vector_to_array("notices"),
        lambda x, i: F.struct(F.round(x / F.col("length"), 9).alias("score"), F.get(names, i).alias("licence")),
    )
    return scored.groupBy("key").agg(F.max(F.array_max(each)).alias("best"))


def notices_in(files: DataFrame, cosine: float = COSINE, licence_files: DataFrame | None = None) -> DataFrame:
    """The best notice of each text of ``files`` (``key``, ``text``): ``key``, ``licence``, ``score``.

    Those also in ``licence_files`` are compared with whole licences first.
    """
    spark = files.sparkSession
    licences = [(p.stem, p.read_text(encoding="utf-8")) for p in sorted(LICENCE_TEXTS.glob("*.txt"))]
    vocabulary = sorted({w for _, n in NOTICES + licences for w in re.split(_CUT, n.lower()) if w})
    known = spark.createDataFrame([(w,) for w in vocabulary], "name string")
    n = files.count()
    rarest = _rarest(n)
    frequent = stored(_frequent_words(files, n), "licences")
    found = frequent.join(F.broadcast(known), frequent["word"] == F.xxhash64("name"))
    rarity = dict.fromkeys(vocabulary, rarest) | {r.name: r.rarity for r in found.collect()}
    notices = _weighted_notices(NOTICES, rarity)
    # Mentions only have to beat a notice, so a block needs no word of theirs.
    needed = _any_of(_needed_words([x for x in notices if x[0]], cosine))
    best = _best(_blocks(files, needed), notices, frequent, rarest).withColumn("whole", F.lit(False))
    if licence_files is not None:
        texts = licence_files.select("key", F.lit(0).alias("block"), F.col("text").alias("said"))
        whole = _best(texts, _weighted_notices(licences, rarity), frequent, rarest)
        alike = whole.where(F.col("best.score") >= WHOLE_COSINE).join(licence_files, "key")
        alike = stored(alike.select("key", "best", _has_title(F.col("text"), F.col("best.licence")).alias("titled")), "licences")
        # What a relative of a licence says about that one is not its own name.
        other = alike.where("NOT titled").select("key", F.col("best.licence").alias("relative")).distinct()
        best = best.join(other, "key", "left").where(~F.col("best.licence").eqNullSafe(F.col("relative")) | F.col("relative").isNull())
        best = best.select("key", "best", "whole").union(alike.where("titled").select("key", "best", F.lit(True)))
    best = best.where(F.col("best.score") >= cosine).groupBy("key").agg(F.max_by("best", "whole").alias("best"))
    return best.where("best.licence IS NOT NULL").select("key", "best.licence", "best.score")


def _has_title(text: Column, licence: Column) -> Column:
    """Whether a whole text begins with the title of ``licence``, if that has one.

    Licences of one family are nearly the same text and only differ there.
    """
    plain = lambda words: " ".join(w for w in re.split(_CUT, words.lower()) if w)
    start = F.array_join(_words(F.substring(text, 1, TITLE_LENGTH)), " ")
    titled = {name: plain(NAMES[name]) for name in NAMES if re.search(r"GPL|MPL|Apache", name)}
    fits = F.lit(True)
    for name, title in titled.items():
        fits = F.when(licence == name, F.concat(start, F.lit(" ")).contains(title + " ")).otherwise(fits)
    return fits


def file_licences(df: DataFrame, path_column: str = "path", text_column: str = "text") -> DataFrame:
    """Licence of every file: one row per row of ``df``.

    Returns ``path``; ``licence``, or null if there is none; ``score``, the cosine of the
    file's own notice; and ``inherited_from``, the directory of the licence file that
    decided where the file has no notice.  Directories end in ``/``.  If a directory has
    several licence files, the first identifier counts.  Files without a path or text
    can still have or inherit a licence as far as the other one allows.
    """
    path = F.col(path_column)
    files = df.select(
        path.alias("path"),
        F.xxhash64(path_column, text_column).alias("key"),
        F.coalesce(F.regexp_extract(path, r"^(?s)(.*/)?", 0), F.lit("")).alias("folder"),
        F.coalesce(F.regexp_extract(path, r"[^/]*$", 0).rlike(LICENCE_FILE), F.lit(False)).alias("decides"),
    )
    texts = df.select(F.xxhash64(path_column, text_column).alias("key"), F.col(text_column).alias("text"))
    named = F.regexp_extract(path, r"[^/]*$", 0).rlike(LICENCE_FILE)
    licence_files = df.where(named).select(F.xxhash64(path_column, text_column).alias("key"), F.col(text_column).alias("text"))
    own = stored(notices_in(texts, licence_files=licence_files), "licences")
    files = stored(files.join(own, "key", "left"), "licences")

    licensed = files.where("decides AND licence IS NOT NULL").groupBy("folder").agg(
        F.min("licence").alias("from_above")
    )
    folders = files.where("path IS NOT NULL").select("folder").distinct()
    parts = F.split("folder", "/")
    above = F.transform(
        F.sequence(F.lit(0), F.size(parts) - 1),
        lambda n: F.when(n == 0, "").otherwise(F.concat(F.array_join(F.slice(parts, F.lit(1), n), "/"), F.lit("/"))),
    )
    nearest = (
        folders.select("folder", F.explode(F.array_distinct(above)).alias("above"))
        .join(licensed.withColumnRenamed("folder", "above"), "above")
        .groupBy("folder")
        .agg(F.max(F.struct(F.length("above").alias("n"), "above", "from_above")).alias("nearest"))
    )
    return files.join(nearest, "folder", "left").select(
        "path",
        F.coalesce("licence", F.when(F.col("path").isNotNull(), F.col("nearest.from_above"))).alias("licence"),
        "score",
        F.when(F.col("licence").isNull() & F.col("path").isNotNull(), F.col("nearest.above")).alias("inherited_from"),
    )
