"""Word boundaries and 64-bit word hashes of Arrow text columns, by numpy.

The corpus operators compare documents by runs of words.  Cutting words and
hashing them in Python loops would dominate those jobs, so both are done on the
UTF-8 bytes of a whole Arrow batch at once.  Words are runs of bytes that a
``WordKind`` accepts; since every separator is an ASCII character, cutting bytes
equals cutting characters.

Texts are scanned in pieces of a fixed number of bytes, so memory stays in
proportion to the number of words, however long a single text or word is.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20

# Odd multipliers, so that powers of them have inverses modulo 2**64.
_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD6E8FEB86659FD93
_MASK = (1 << 64) - 1


@dataclass(frozen=True)
class WordKind:
    """Which bytes belong to words, and what each byte is read as."""

    is_word: np.ndarray
    read_as: np.ndarray


def _lowered() -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


def _kind(separators: list[int], lower: bool) -> WordKind:
    is_word = np.ones(256, dtype=bool)
    is_word[separators] = False
    return WordKind(is_word, _lowered() if lower else np.arange(256, dtype=np.uint8))


_BLANKS = [0x20, *range(0x09, 0x0E)]
#: Runs without blanks, as written.
WRITTEN = _kind(_BLANKS, lower=False)
#: Runs without blanks, A-Z lower-cased.
LOWERED = _kind(_BLANKS, lower=True)
#: Runs of ASCII letters, digits and all non-ASCII characters, A-Z lower-cased.
ALPHANUMERIC = _kind(
    [*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)], lower=True
)


@dataclass(frozen=True)
class Words:
    """Words of a batch of texts: text ``i`` has words ``first[i]`` to ``first[i + 1]``.

    ``begin`` and ``end`` are byte positions in ``data``, the batch's UTF-8 bytes.
    """

    data: np.ndarray
    first: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    hashes: np.ndarray


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP = _powers(_BYTE_BASE, PIECE_BYTES + 1)
_DOWN = _powers(pow(_BYTE_BASE, -1, 1 << 64), PIECE_BYTES + 1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over their range (one to one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and its offsets (null reads as empty)."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or not len(texts) or bounds[-1] == bounds[0]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def words_of(texts: pa.Array, kind: WordKind) -> Words:
    """Cut and hash the words of every text of an Arrow string array."""
    data, bounds = text_bytes(texts)
    begins, ends, hashes = [], [], []
    values = _BYTE_VALUES[kind.read_as]
    joined = False  # whether the word that ended the last piece goes on
    # Positions where a new text starts cut a word even without a separator.
    cuts = np.unique(bounds[:-1])
    for at in range(0, len(data), PIECE_BYTES):
        piece = data[at : at + PIECE_BYTES]
        n = len(piece)
        inside = kind.is_word[piece]
        before = np.concatenate(([False], inside[:-1]))
        here = cuts[np.searchsorted(cuts, at) : np.searchsorted(cuts, at + n)] - at
        before[here] = False
        starts = np.flatnonzero(inside & ~before)
        after = np.concatenate((inside[1:] & before[1:], [False]))
        stops = np.flatnonzero(inside & ~after) + 1
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(values[piece] * _UP[:n], out=sums[1:])
        hashed = (sums[stops] - sums[starts]) * _DOWN[starts]
        if joined and len(starts) and starts[0] == 0 and not (len(here) and here[0] == 0):
            # The last piece ended inside this word: put both parts together.
            length = int(ends[-1][-1] - begins[-1][-1])
            shift = pow(_BYTE_BASE, length, 1 << 64)
            hashes[-1][-1] = (int(hashes[-1][-1]) + int(hashed[0]) * shift) & _MASK
            ends[-1][-1] = at + stops[0]
            starts, stops, hashed = starts[1:], stops[1:], hashed[1:]
        if len(starts):
            begins.append(starts + at)
            ends.append(stops + at)
            hashes.append(hashed)
        joined = bool(inside[-1])
    if not begins:
        none = np.zeros(0, dtype=np.int64)
        first = np.zeros(len(bounds), dtype=np.int64)
        return Words(data, first, none, none, none.astype(np.uint64))
    begin = np.concatenate(begins)
    return Words(
        data,
        np.searchsorted(begin, bounds),
        begin,
        np.concatenate(ends),
        mixed(np.concatenate(hashes)),
    )


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive word hashes, by its first word.

    Runs are taken over the whole array; the caller leaves out those that
    cross from one text into the next.
    """
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = np.zeros(n, dtype=np.uint64)
    for k in range(length):
        out *= np.uint64(_WORD_BASE)
        out += hashes[k : k + n]
    return mixed(out)


def runs_within(first: np.ndarray, length: int) -> np.ndarray:
    """Whether a run of ``length`` words starting at each word stays in its text."""
    n = int(first[-1])
    room = np.repeat(first[1:], np.diff(first)) - np.arange(n)
    return room >= length


def signed(x: np.ndarray) -> np.ndarray:
    """The same bits as Spark's ``long``."""
    return x.view(np.int64)
