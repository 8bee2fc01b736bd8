"""Document fingerprints from the middling common terms of a text (I-Match).

Terms that are in very many or very few texts say little about what a text has in common
with another one; a lexicon keeps those between.  A text's distinct terms in the lexicon
are sorted and hashed, so word order, common words and slips of the pen don't matter.

One hash breaks with a single term, so it is joined by hashes over ``SUBSETS`` random
subsets of the lexicon.  A changed term breaks only the subsets that hold it.  Subsets come
in sizes, each half of the one before and part of it.  A text uses the two sizes of which
it has about one term, whatever its length, so texts up to twice as long can be compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedframe.llm.texts import map_texts, with_text_result
from feedframe.llm.words import ALPHANUMERIC, mixed, signed, words_of
from feedframe.session import stored

#: Share of all texts that a term of the lexicon is in.
RARE, COMMON = 0.001, 0.1
SUBSETS = 48

_SEEDS = mixed(np.arange(1, SUBSETS + 1, dtype=np.uint64))
_DIGITS = 4  # of a subset's hash
_HEAD = 18  # hash of all terms and size, ahead of the subsets


def _distinct(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct terms of each text, sorted, with the text's place."""
    words = words_of(texts, ALPHANUMERIC)
    owner = np.repeat(np.arange(len(texts)), np.diff(words.first))
    order = np.lexsort((words.hashes, owner))
    owner, terms = owner[order], words.hashes[order]
    new = np.ones(len(terms), dtype=bool)
    new[1:] = (owner[1:] != owner[:-1]) | (terms[1:] != terms[:-1])
    return owner[new], terms[new]


def _counted(piece: pa.RecordBatch) -> pa.RecordBatch:
    terms, texts = np.unique(_distinct(piece.column("text"))[1], return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(signed(terms)), pa.array(texts)], ["term", "texts"])


def lexicon(df: DataFrame, text_column: str = "text", rare: float = RARE, common: float = COMMON) -> np.ndarray:
    """Sorted hashes of the terms that a share of ``rare`` to ``common`` of all texts holds.

    All terms of all texts are counted.  However many texts there are, the lexicon has at
    most ``1 / rare`` times as many terms as a text has distinct ones on average, which is
    why it may be sent to all tasks.
    """
    texts = df.select(F.col(text_column).alias("text")).where("text IS NOT NULL")
    counted = stored(map_texts(texts, _counted, "term long, texts long").groupBy("term").agg(F.sum("texts").alias("texts")), "lexicon")
    n = texts.count()
    kept = counted.where(F.col("texts").between(rare * n, common * n)).select("term").toPandas()["term"]
    return np.sort(kept.to_numpy(dtype=np.int64).view(np.uint64))


def _fingerprints(texts: pa.Array, terms: np.ndarray) -> pa.Array:
    owner, found = _distinct(texts)
    known = np.zeros(len(found), dtype=bool)
    if len(terms):
        known = terms[np.minimum(np.searchsorted(terms, found), len(terms) - 1)] == found
    some = np.bincount(owner[known], minlength=len(texts)) > 0
    kept = known | ~some[owner]
    owner, found = owner[kept], found[kept]
    out = np.full(len(texts), "", dtype=object)
    if not len(found):
        return pa.array(out, pa.string())
    starts = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
    sizes = np.diff(np.append(starts, len(found)))
    level = np.log2(sizes).astype(np.int64)
    hashes = np.zeros((len(starts), 2, SUBSETS), dtype=">u2")
    shift = (64 - np.repeat(level, sizes)).astype(np.uint64)
    for k, seed in enumerate(_SEEDS):
        drawn = mixed(found ^ seed)
        # A shift by 64 bits would leave a number as it is.
        inside = np.where(shift == 64, True, (drawn >> np.minimum(shift, np.uint64(63))) == 0)
        smaller = drawn >> (shift - np.uint64(1)) == 0
        marks = mixed(drawn)
        for size, chosen in enumerate((inside, smaller)):
            total = np.add.reduceat(np.where(chosen, marks, np.uint64(0)), starts)
            held = np.add.reduceat(chosen.astype(np.int64), starts) > 0
            hashes[:, size, k] = np.where(held, (mixed(total) >> np.uint64(48)) | np.uint64(1), 0)
    whole = mixed(np.add.reduceat(mixed(found), starts))
    for i, text in enumerate(owner[starts].tolist()):
        out[text] = f"{whole[i]:016x}{level[i]:02x}{hashes[i].tobytes().hex()}"
    return pa.array(out, pa.string())


def with_fingerprint(
    df: DataFrame, terms: np.ndarray, text_column: str = "text", name: str = "fingerprint"
) -> DataFrame:
    """``df`` with the fingerprint of every whole text by the lexicon ``terms``.

    A text without any term of the lexicon is told by all of its terms; one without
    words, or null, has an empty fingerprint.  Equal texts have equal fingerprints.
    """
    return with_text_result(df, text_column, name, lambda texts: _fingerprints(texts, terms), "string")


def likeness(one: Column, other: Column) -> Column:
    """Share of equal hashes of two fingerprints, among subsets that either text has terms of.

    1 for equal fingerprints, 0 where the texts differ in length too much to be alike.
    """
    half = SUBSETS * _DIGITS
    level = lambda x: F.conv(F.substring(x, _HEAD - 1, 2), 16, 10).cast("int")
    apart = level(one) - level(other)

    def part(x: Column, longer: Column) -> Column:
        return (
            F.when(apart == 0, F.substring(x, _HEAD + 1, 2 * half))
            .when(longer, F.substring(x, _HEAD + 1, half))
            .otherwise(F.substring(x, _HEAD + 1 + half, half))
        )

    def hashes(x: Column) -> Column:
        return F.regexp_extract_all(x, F.lit("[0-9a-f]{%d}" % _DIGITS), F.lit(0))

    none = "0" * _DIGITS
    pairs = F.arrays_zip(hashes(part(one, apart == 1)).alias("a"), hashes(part(other, apart == -1)).alias("b"))
    used = F.filter(pairs, lambda p: (p["a"] != none) | (p["b"] != none))
    same = F.filter(used, lambda p: p["a"] == p["b"])
    return (
        F.when(one == other, 1.0)
        .when((one == "") | (other == "") | (F.abs(apart) > 1), 0.0)
        .otherwise(F.coalesce(F.try_divide(F.size(same), F.size(used)), F.lit(0.0)))
    )
