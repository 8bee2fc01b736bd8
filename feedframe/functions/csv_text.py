"""Column expressions that parse the text of a whole CSV file held in a column.

The dialect is that of the CSV file reader (see ``feedframe.sources.csv``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters up to a line end, where quoted text may hold line breaks and is closed at
# the end of a file that was cut off.  A doubled quote reads as two quoted texts in a row.
_RECORD = r'(?:[^"\r\n]++|"[^"]*+(?:"|\z))++'
_OPTIONS = {
    "sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE", "lineSep": "\n", "maxCharsPerColumn": "-1",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def csv_records(content: Column) -> Column:
    """Texts of the records of a file, its header first; blank lines are no records."""
    plain = F.regexp_replace(content, r"^\x{FEFF}", "")
    return F.regexp_extract_all(plain, F.lit(_RECORD), F.lit(0))


def csv_fields(record: Column, columns: Sequence[str]) -> Column:
    """A record's fields as a struct of texts: short ones padded with NULL, others dropped."""
    return F.from_csv(record, ", ".join(f"`{c}` STRING" for c in columns), _OPTIONS)
