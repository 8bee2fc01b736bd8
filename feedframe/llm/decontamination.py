"""Benchmark passages in training texts, by a prefix-filtered containment join.

Every run of ``WINDOW`` consecutive words of a benchmark item is a window, and a
shorter item is one window as a whole.  A text can hold a window only if it holds
the window's rarest word, so that word alone is the window's necessary prefix.
Word rarity is counted over all texts.  Where a text has such a word, the window's
start follows from the word's place in it; starts that would leave the text are
passed over, and the others are settled word by word.

The benchmark is taken in blocks of bounded size.  Each block is sent to all
tasks, and the texts run through one step per block, so neither side is shuffled
and a benchmark of any size can be checked.  Only its vocabulary is held as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedframe.llm.texts import map_texts, pieces, read, use_small_batches, with_text_result
from feedframe.llm.words import ALPHANUMERIC, run_hashes, signed, words_of

WINDOW = 13
#: A text is contaminated when at least this percentage of its words is hit.
PERCENT = 5
#: Benchmark text sent to the tasks at once.
BLOCK_BYTES = 4 << 20
#: Candidate starts settled at once.
_CANDIDATES = 1 << 20

_FOUND = "struct<n_words: long, starts: array<long>, ends: array<long>, items: array<string>>"


@dataclass(frozen=True)
class Windows:
    """Distinct windows, sorted by their prefix word; ``owners`` are (window, item) pairs."""

    words: np.ndarray
    length: np.ndarray
    prefix: np.ndarray
    place: np.ndarray
    hashes: np.ndarray
    owner_first: np.ndarray
    owner_item: np.ndarray
    item_ids: list[str | None]


def _windows(texts: pa.Array, item_ids: list[str | None], window: int) -> Windows:
    """Windows of the items, without prefixes as yet."""
    cut = words_of(texts, ALPHANUMERIC)
    size = np.diff(cut.first)
    many = np.where(size > 0, np.maximum(size - window + 1, 1), 0)
    owners = np.repeat(np.arange(len(size)), many)
    starts = cut.first[owners] + np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
    lengths = np.minimum(size, window)[owners]
    table = np.zeros((len(starts), window + 1), dtype=np.uint64)
    table[:, window] = lengths
    for k in range(window):
        inside = lengths > k
        table[inside, k] = cut.hashes[starts[inside] + k]
    distinct, which = np.unique(table, axis=0, return_inverse=True)
    pairs = np.unique(np.column_stack([which.ravel(), owners]), axis=0)
    none = np.zeros(0, dtype=np.int64)
    return Windows(
        distinct[:, :window],
        distinct[:, window].astype(np.int64),
        none,
        none,
        none,
        np.searchsorted(pairs[:, 0], np.arange(len(distinct) + 1)),
        pairs[:, 1],
        item_ids,
    )


def _with_prefixes(found: Windows, vocabulary: np.ndarray, counts: np.ndarray) -> Windows:
    """Choose every window's rarest word and sort the windows by it."""
    inside = np.arange(found.words.shape[1]) < found.length[:, None]
    known = np.minimum(np.searchsorted(vocabulary, found.words), max(len(vocabulary) - 1, 0))
    often = np.where(inside, counts[known] if len(counts) else 0, np.iinfo(np.int64).max)
    place = np.argmin(often, axis=1)
    prefix = found.words[np.arange(len(place)), place]
    order = np.argsort(prefix, kind="stable")
    sizes = np.diff(found.owner_first)[order]
    owners = [found.owner_item[found.owner_first[w] : found.owner_first[w + 1]] for w in order]
    hashes = np.zeros(len(order), dtype=np.uint64)
    length = found.length[order]
    words = found.words[order]
    for size in np.unique(length):
        of_size = length == size
        hashes[of_size] = run_hashes(words[of_size, :size].ravel(), int(size))[:: int(size)]
    return Windows(
        words,
        length,
        prefix[order],
        place[order],
        hashes,
        np.concatenate(([0], np.cumsum(sizes))),
        np.concatenate(owners) if owners else np.zeros(0, dtype=np.int64),
        found.item_ids,
    )


def _vocabulary(items: DataFrame) -> np.ndarray:
    """Sorted hashes of all words of the benchmark."""

    def cut(piece: pa.RecordBatch) -> pa.RecordBatch:
        words = np.unique(words_of(piece.column("text"), ALPHANUMERIC).hashes)
        return pa.RecordBatch.from_arrays([pa.array(signed(words))], ["word"])

    words = map_texts(items.select("text"), cut, "word long").distinct().toPandas()["word"]
    return np.sort(words.to_numpy(dtype=np.int64).view(np.uint64))


def _word_counts(df: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """How often each word of ``vocabulary`` (sorted hashes) occurs in all texts."""
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        total = np.zeros(len(known) + 1, dtype=np.int64)
        for batch in batches:
            for piece in pieces(batch, "text"):
                hashes = words_of(piece.column("text"), ALPHANUMERIC).hashes
                at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                total += np.bincount(
                    np.where(known[at] == hashes, at, len(known)), minlength=len(total)
                )
        seen = np.flatnonzero(total[:-1])
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["word", "n"])

    use_small_batches(df.sparkSession)
    counts = np.zeros(len(vocabulary), dtype=np.int64)
    if len(vocabulary):
        for word, n in df.mapInArrow(count, "word long, n long").groupBy("word").sum("n").collect():
            counts[word] = n
    return counts


def _occurrences(hashes: np.ndarray, first: np.ndarray, windows: Windows) -> Iterator[tuple]:
    """Starts and windows of all occurrences, from places of prefix words."""
    low = np.searchsorted(windows.prefix, hashes, side="left")
    many = np.searchsorted(windows.prefix, hashes, side="right") - low
    places = np.flatnonzero(many)
    if not len(places):
        return
    text_end = np.repeat(first[1:], np.diff(first))
    text_start = np.repeat(first[:-1], np.diff(first))
    runs = {int(size): run_hashes(hashes, int(size)) for size in np.unique(windows.length)}
    total = np.concatenate(([0], np.cumsum(many[places])))
    at = 0
    while at < len(places):
        to = max(at + 1, int(np.searchsorted(total, total[at] + _CANDIDATES, side="right")) - 1)
        some = places[at:to]
        where = np.repeat(some, many[some])
        nth = np.arange(len(where)) - np.repeat(total[at:to] - total[at], many[some])
        which = low[where] + nth
        start = where - windows.place[which]
        fits = (start >= text_start[where]) & (start + windows.length[which] <= text_end[where])
        start, which = start[fits], which[fits]
        for size, run in runs.items():
            of_size = windows.length[which] == size
            begin, window = start[of_size], which[of_size]
            same = run[begin] == windows.hashes[window]
            begin, window = begin[same], window[same]
            exact = np.ones(len(begin), dtype=bool)
            for k in range(size):
                exact &= hashes[begin + k] == windows.words[window, k]
            yield begin[exact], window[exact]
        at = to



def _found_in(texts: pa.Array, windows: Windows) -> pa.Array:
    """Number of words, hit runs of words and items found, for every text."""
    cut = words_of(texts, ALPHANUMERIC)
    change = np.zeros(len(cut.hashes) + 1, dtype=np.int64)
    pairs = [np.zeros((0, 2), dtype=np.int64)]
    for start, which in _occurrences(cut.hashes, cut.first, windows):
        np.add.at(change, start, 1)
        np.add.at(change, start + windows.length[which], -1)
        text = np.searchsorted(cut.first, start, side="right") - 1
        each = np.unique(np.column_stack([text, which]), axis=0)
        n = windows.owner_first[each[:, 1] + 1] - windows.owner_first[each[:, 1]]
        nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        items = windows.owner_item[np.repeat(windows.owner_first[each[:, 1]], n) + nth]
        pairs.append(np.unique(np.column_stack([np.repeat(each[:, 0], n), items]), axis=0))
    hit = np.cumsum(change)[:-1] > 0
    found = np.unique(np.concatenate(pairs), axis=0)
    by_text = np.searchsorted(found[:, 0], np.arange(len(texts) + 1))
    starts, ends, items = [[] for _ in by_text[1:]], [[] for _ in by_text[1:]], [[] for _ in by_text[1:]]
    for i, (a, b) in enumerate(zip(cut.first[:-1].tolist(), cut.first[1:].tolist())):
        if by_text[i] == by_text[i + 1]:
            continue
        edges = np.diff(np.concatenate(([0], hit[a:b].astype(np.int8), [0])))
        starts[i] = np.flatnonzero(edges == 1).tolist()
        ends[i] = np.flatnonzero(edges == -1).tolist()
        ids = {windows.item_ids[k] for k in found[by_text[i] : by_text[i + 1], 1]}
        items[i] = sorted(ids - {None})
    return pa.StructArray.from_arrays(
        [
            pa.array(np.diff(cut.first)),
            pa.array(starts, type=pa.list_(pa.int64())),
            pa.array(ends, type=pa.list_(pa.int64())),
            pa.array(items, type=pa.list_(pa.string())),
        ],
        ["n_words", "starts", "ends", "items"],
    )


def find_benchmark_passages(
    df: DataFrame,
    benchmark: DataFrame,
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    window: int = WINDOW,
) -> DataFrame:
    """``df`` with a struct column ``benchmark_passages`` about every text.

    Words are runs of ASCII letters and digits and of non-ASCII characters, A-Z
    lower-cased.  The struct holds ``n_words``; ``starts`` and ``ends``, the runs of
    words that lie in some occurrence of a window (ends exclusive; runs may overlap
    where items come from different blocks); and ``items``, the ids of items with
    such windows as sorted strings.  Null and empty texts have no words, null and
    empty items no windows; an item without an id hits words but is not listed.
    A column of the same name is replaced.
    """
    context = df.sparkSession.sparkContext
    items = benchmark.select(
        F.col(item_column).cast("string").alias("item"), F.col(item_text_column).alias("text")
    ).where(F.length("text") > 0)
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(size // BLOCK_BYTES) + 1
    texts = df.select(F.col(text_column).alias("text"))
    vocabulary = _vocabulary(items)
    counts = _word_counts(texts, vocabulary)
    done, parts = df, []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text", "item"), F.lit(blocks)) == block).collect()
        found = _windows(pa.array([r.text for r in rows], type=pa.string()), [r.item for r in rows], window)
        shared = context.broadcast(_with_prefixes(found, vocabulary, counts))
        part = "benchmark_passages" if not block else f"benchmark_passages_{block}"
        done = with_text_result(
            done, text_column, part, lambda column, w=shared: _found_in(column, w.value), _FOUND
        )
        parts.append(F.col(part))
    if blocks == 1:
        return done
    merged = F.struct(
        parts[0]["n_words"].alias("n_words"),
        F.concat(*(p["starts"] for p in parts)).alias("starts"),
        F.concat(*(p["ends"] for p in parts)).alias("ends"),
        F.array_sort(F.array_distinct(F.concat(*(p["items"] for p in parts)))).alias("items"),
    )
    return done.withColumn("benchmark_passages", merged).drop(
        *(f"benchmark_passages_{block}" for block in range(1, blocks))
    )


def hit_words(starts: str, ends: str) -> F.Column:
    """Number of words in the union of the runs."""
    runs = F.array_sort(F.arrays_zip(F.col(starts).alias("s"), F.col(ends).alias("e")))
    covered = F.aggregate(
        runs,
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("upto")),
        lambda done, run: F.struct(
            (done["n"] + F.greatest(F.lit(0), run["e"] - F.greatest(run["s"], done["upto"]))).alias("n"),
            F.greatest(done["upto"], run["e"]).alias("upto"),
        ),
    )
    return covered["n"]


def contaminated(percent: int = PERCENT) -> F.Column:
    """Whether ``benchmark_passages`` covers at least ``percent`` % of a text's words."""
    hit = hit_words("benchmark_passages.starts", "benchmark_passages.ends")
    return (hit > 0) & (100 * hit >= percent * F.col("benchmark_passages.n_words"))


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words hit, items found and the verdict for every document."""
    documents = read(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_benchmark_passages(documents, read(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        F.col("benchmark_passages.n_words").alias("n_words"),
        hit_words("benchmark_passages.starts", "benchmark_passages.ends").alias("n_hit"),
        F.size("benchmark_passages.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "benchmark_passages.items"), 256).alias("items_sha256"),
        contaminated().alias("contaminated"),
    )
