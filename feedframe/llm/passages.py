"""Repeated passages across texts, by level-wise doubling of word windows.

A window of ``WINDOW`` words can only repeat if the windows of half its length
inside it repeat.  So the first level looks at half windows, and of those only at
the one with the least hash inside every full window: a repeated full window has
the same one everywhere.  Full windows around half windows that do repeat are the
candidates of the second level, where each is compared with its other occurrences
by hash.  Longer passages are covered by their full windows, so no further level
changes what is removed.

Texts are dealt to buckets by a hash, and packed arrays travel between tasks instead
of a row for each window.  A task settles the repetitions among its own texts first
and sends on a single occurrence of each window, so one passage that very many texts
share never meets in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedframe.llm.texts import pieces, read, use_small_batches
from feedframe.llm.words import WRITTEN, Words, run_hashes, runs_within, signed, words_of
from feedframe.session import stored

WINDOW = 20
#: Text bytes of a bucket, on average.
BUCKET_BYTES = 8 << 20
LEAST_BUCKETS = 256
#: Half windows that a task gathers before it sends them on.
GATHERED = 1 << 20

_PACKED = "bucket long, settled boolean, home long, data binary"


def _guides(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """For the full window at every word, the least hash of the half windows in it.

    Also the word where the first half window with that hash starts.
    """
    half = run_hashes(words.hashes, window // 2)
    n = max(0, len(words.hashes) - window + 1)
    least, place = half[:n].copy(), np.arange(n)
    for k in range(1, window - window // 2 + 1):
        less = half[k : k + n] < least
        place[less] = np.flatnonzero(less) + k
        np.minimum(least, half[k : k + n], out=least)
    return least, place


def _packed(rows: list[tuple[int, bool, int, bytes]]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[]] * 4
    kinds = [pa.int64(), pa.bool_(), pa.int64(), pa.binary()]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, type=k) for c, k in zip(columns, kinds)], ["bucket", "settled", "home", "data"]
    )


def _split(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Every distinct key with the positions that hold it, in order."""
    order = np.argsort(keys, kind="stable")
    cuts = np.flatnonzero(np.diff(keys[order])) + 1
    for some in np.split(order, cuts) if len(order) else []:
        yield int(keys[some[0]]), some


def _first_level(batches: Iterator[pa.RecordBatch], window: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """Half windows of all texts, dealt by hash, with the bucket of their text."""
    hashes, homes, total = [], [], 0

    def flush() -> pa.RecordBatch:
        guide, home = np.concatenate(hashes), np.concatenate(homes)
        order = np.lexsort((home, guide))
        guide, home = guide[order], home[order]
        new = np.concatenate(([True], guide[1:] != guide[:-1]))
        met = ~new | np.concatenate((~new[1:], [False]))
        other = new | np.concatenate(([True], home[1:] != home[:-1]))
        rows = []
        # Those that meet here are settled: their texts are told without further search.
        settled, owner = guide[met & other], home[met & other]
        for to, some in _split(owner):
            rows.append((to, True, to, settled[some].tobytes()))
        guide, home = guide[new], home[new]
        for to, some in _split(guide % np.uint64(buckets)):
            rows.append((to, False, 0, np.concatenate((guide[some], home[some])).tobytes()))
        return _packed(rows)

    for batch in batches:
        for piece in pieces(batch, "text"):
            words = words_of(piece.column("text"), WRITTEN)
            guides, place = _guides(words, window)
            inside = runs_within(words.first, window)[: len(guides)]
            home = np.repeat(piece.column("home").to_numpy(), np.diff(words.first))[: len(guides)]
            # Neighbouring windows mostly have the same half window for a guide.
            new = np.ones(len(guides), dtype=bool)
            new[1:] = (place[1:] != place[:-1]) | ~inside[:-1]
            hashes.append(guides[inside & new])
            homes.append(home[inside & new].astype(np.uint64))
            total += len(hashes[-1])
            if total >= GATHERED:
                yield flush()
                hashes, homes, total = [], [], 0
    if total:
        yield flush()


def _repeated_halves(table: pa.Table) -> pa.Table:
    """Tell the texts' buckets which half windows of theirs others have too."""
    rows, hashes, homes = [], [], []
    for settled, home, data in zip(*(table[c].to_pylist() for c in ("settled", "home", "data"))):
        if settled:
            rows.append((home, True, 0, data))
        else:
            both = np.frombuffer(data, dtype=np.uint64).reshape(2, -1)
            hashes.append(both[0])
            homes.append(both[1])
    if hashes:
        guide, home = np.concatenate(hashes), np.concatenate(homes)
        _, which, times = np.unique(guide, return_inverse=True, return_counts=True)
        shared = times[which] > 1
        for to, some in _split(home[shared]):
            rows.append((to, True, 0, guide[shared][some].tobytes()))
    return pa.Table.from_batches([_packed(rows)])


def _in_order(texts: pa.Table) -> pa.Table:
    """Texts of a bucket in an order that every level finds again."""
    return texts.sort_by([("id", "ascending"), ("row_key", "ascending")]).combine_chunks()


def _column(table: pa.Table, name: str) -> pa.Array:
    column = table[name].combine_chunks()
    return column.chunk(0) if isinstance(column, pa.ChunkedArray) else column


def _second_level(texts: pa.Table, told: pa.Table, window: int, buckets: int) -> pa.Table:
    """Full windows around repeated half windows, dealt by the half window's hash."""
    known = [np.frombuffer(x, dtype=np.uint64) for x in told["data"].to_pylist()]
    if not len(texts) or not known:
        return pa.Table.from_batches([_packed([])])
    texts = _in_order(texts)
    home = texts["home"][0].as_py()
    words = words_of(_column(texts, "text"), WRITTEN)
    guides, _ = _guides(words, window)
    inside = runs_within(words.first, window)[: len(guides)]
    start = np.flatnonzero(inside & np.isin(guides, np.concatenate(known)))
    row = np.searchsorted(words.first, start, side="right") - 1
    at = start - words.first[row]
    ids = _column(texts, "id").to_numpy()[row]
    hashes = run_hashes(words.hashes, window)[start]
    later = np.zeros(len(start), dtype=bool)
    order, first = _earliest(hashes, ids, at)
    later[order] = (ids[order] != ids[first]) | (at[order] != at[first])
    rows = []
    if later.any():
        rows.append((home, True, home, _places(row[later], at[later])))
    sent = np.zeros(len(start), dtype=bool)
    sent[first] = True
    which = np.flatnonzero(sent)
    for to, some in _split(guides[start[which]] % np.uint64(buckets)):
        some = which[some]
        data = (signed(hashes[some]), ids[some], row[some], np.diff(at[some], prepend=0))
        rows.append((to, False, home, np.concatenate(data).tobytes()))
    return pa.Table.from_batches([_packed(rows)])


def _earliest(hashes: np.ndarray, ids: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All windows sorted by hash and place, and for each the first one of its hash."""
    order = np.lexsort((at, ids, hashes))
    new = np.ones(len(order), dtype=bool)
    new[1:] = hashes[order][1:] != hashes[order][:-1]
    return order, order[np.flatnonzero(new)[np.cumsum(new) - 1]] if len(order) else order


def _places(row: np.ndarray, at: np.ndarray) -> bytes:
    """Rows and word positions as differences, which compress well."""
    return np.concatenate((np.diff(row, prepend=0), np.diff(at, prepend=0))).astype(np.int32).tobytes()


def _later_windows(table: pa.Table) -> pa.Table:
    """Tell the texts' buckets which full windows start earlier elsewhere."""
    rows, parts, homes = [], [], []
    for settled, home, data in zip(*(table[c].to_pylist() for c in ("settled", "home", "data"))):
        if settled:
            rows.append((home, True, 0, data))
        else:
            part = np.frombuffer(data, dtype=np.int64).reshape(4, -1).copy()
            part[3] = np.cumsum(part[3])
            parts.append(part)
            homes.append(np.full(part.shape[1], home))
    if parts:
        hashes, ids, row, at = np.concatenate(parts, axis=1)
        home = np.concatenate(homes)
        order, first = _earliest(hashes, ids, at)
        later = np.zeros(len(order), dtype=bool)
        later[order] = (ids[order] != ids[first]) | (at[order] != at[first])
        for to, some in _split(home[later]):
            rows.append((to, True, 0, _places(row[later][some], at[later][some])))
    return pa.Table.from_batches([_packed(rows)])


def _kept_texts(texts: pa.Table, told: pa.Table, window: int) -> pa.Table:
    """Texts of a bucket without the words that later windows cover."""
    texts = _in_order(texts)
    words = words_of(_column(texts, "text") if len(texts) else pa.array([], pa.string()), WRITTEN)
    change = np.zeros(len(words.hashes) + 1, dtype=np.int64)
    for data in told["data"].to_pylist():
        row, at = np.cumsum(np.frombuffer(data, dtype=np.int32).reshape(2, -1), axis=1, dtype=np.int64)
        np.add.at(change, words.first[row] + at, 1)
        np.add.at(change, words.first[row] + at + window, -1)
    kept = np.flatnonzero(np.cumsum(change)[:-1] == 0)
    first = np.searchsorted(kept, words.first)
    size = words.end[kept] - words.begin[kept] + 1
    upto = np.concatenate(([0], np.cumsum(size)))
    data = np.append(words.data, np.uint8(32))
    out = data[np.repeat(words.begin[kept] - upto[:-1], size) + np.arange(upto[-1])]
    out[upto[1:] - 1] = 32
    left = [out[upto[a] : max(upto[b] - 1, upto[a])].tobytes() for a, b in zip(first[:-1], first[1:])]
    n_words = np.diff(words.first)
    return pa.table(
        [
            texts["id"],
            pa.array(n_words),
            pa.array(n_words - np.diff(first)),
            pa.array(left, type=pa.binary()).cast(pa.string()),
        ],
        names=["id", "n_words", "n_removed", "kept"],
    )


def without_repeated_passages(
    df: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = WINDOW
) -> DataFrame:
    """Texts without the words of windows that also start earlier.

    Words are runs without blanks, as written.  Earlier means in a text with a lesser
    id, or before in the same text; all windows are judged on the texts as given.
    ``id_column`` is a whole number; rows without one come last.  Rows that repeat an
    id count as one text: the same start in them is not earlier.  Returns one row per
    row of ``df``: ``id``, ``n_words``, ``n_removed`` and ``kept``, the words left, joined
    by one space.  Null texts have no words.
    """
    last = F.lit((1 << 63) - 1)
    size = df.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    buckets = max(LEAST_BUCKETS, int(size // BUCKET_BYTES))
    texts = df.select(
        F.coalesce(F.col(id_column).cast("long"), last).alias("id"),
        F.col(text_column).alias("text"),
        F.xxhash64(id_column, text_column).alias("row_key"),
    ).withColumn("home", F.pmod("row_key", F.lit(buckets)))

    use_small_batches(df.sparkSession)
    halves = texts.select("home", "text").mapInArrow(
        lambda batches: _first_level(batches, window, buckets), _PACKED
    )
    told = stored(halves.groupBy("bucket").applyInArrow(_repeated_halves, _PACKED), "passages")
    by_home = texts.groupBy("home")
    windows = by_home.cogroup(told.groupBy("bucket")).applyInArrow(
        lambda left, right: _second_level(left, right, window, buckets), _PACKED
    )
    told = stored(windows.groupBy("bucket").applyInArrow(_later_windows, _PACKED), "passages")
    kept = by_home.cogroup(told.groupBy("bucket")).applyInArrow(
        lambda left, right: _kept_texts(left, right, window),
        "id long, n_words long, n_removed long, kept string",
    )
    return kept.withColumn("id", F.nullif("id", last))


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words removed from every document, and a checksum of those kept."""
    found = without_repeated_passages(read(spark, tables_dir, "documents"))
    return found.select(
        F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )
