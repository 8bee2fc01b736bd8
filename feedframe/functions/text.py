"""Whitespace tokenizing that matches a plain ``str.split()``.

``str.split()`` without arguments cuts at runs of the code points below and
never yields empty tokens; case and punctuation stay.  Java's ``\\s`` and
``\\S`` disagree with it on several of them (U+001C-U+001F, U+0085, U+00A0,
U+200B ...), so the class is spelled out.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace of str.split(): U+0009-U+000D, U+001C-U+0020, U+0085, U+00A0,
# U+1680, U+2000-U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WHITESPACE_CLASS = (
    r"\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)
TOKEN = f"[^{WHITESPACE_CLASS}]+"

# Line ends of a text file: LF, CR LF or a lone CR.
LINE_BREAK = r"\r\n|\r|\n"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whitespace_tokens(text: Column | str) -> Column:
    """Array of the maximal runs of non-whitespace characters, in order."""
    return F.regexp_extract_all(_col(text), F.lit(TOKEN), 0)


def word_count(text: Column | str) -> Column:
    """Number of whitespace-separated words; 0 for empty or blank text."""
    return F.coalesce(F.regexp_count(_col(text), F.lit(TOKEN)), F.lit(0)).cast("bigint")


def text_lines(text: Column | str) -> Column:
    """Lines of a whole-file string, without line ends.

    A final line break does not start an extra line, and an empty text has no
    lines; interior empty lines are kept.
    """
    t = _col(text)
    # \z is the very end of the text; $ would also match before a last line end.
    body = F.regexp_replace(t, r"(\r\n|\r|\n)\z", "")
    return F.when(t == F.lit(""), F.array().cast("array<string>")).otherwise(
        F.split(body, LINE_BREAK, -1)
    )
