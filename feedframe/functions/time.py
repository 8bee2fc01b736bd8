"""Time expressions that ignore the session time zone.

Reading times arrive as epoch seconds and must print as UTC wall-clock text.
``from_unixtime`` and ``date_format`` follow the session zone (and misprint
inside daylight-saving gaps), so these helpers add seconds to a zone-less
epoch instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"

# Epoch seconds of the first and last second of the years 1 to 9999.
FIRST_SECOND, LAST_SECOND = -62_135_596_800, 253_402_300_799


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def calendar_seconds(seconds: Column | str) -> Column:
    """Epoch seconds within the years 1 to 9999; NULL for others."""
    return F.when(_col(seconds).between(FIRST_SECOND, LAST_SECOND), _col(seconds))


def epoch_to_utc_ntz(seconds: Column | str) -> Column:
    """Epoch seconds as a zone-less UTC wall-clock timestamp, NULL outside the years 1 to 9999."""
    return F.timestamp_add("SECOND", calendar_seconds(seconds), F.expr(_EPOCH_NTZ))


def epoch_to_utc_text(seconds: Column | str) -> Column:
    """Epoch seconds as UTC text 'yyyy-MM-dd HH:mm:ss' (0 -> 1970-01-01 00:00:00)."""
    return epoch_to_utc_ntz(seconds).cast("string")


def epoch_to_utc_date(seconds: Column | str) -> Column:
    """UTC calendar day of epoch seconds."""
    return F.date_from_unix_date(F.floor(_col(seconds) / F.lit(86400)).cast("int"))


def epoch_to_timestamp(seconds: Column | str) -> Column:
    """Epoch seconds as an instant (TIMESTAMP)."""
    return F.timestamp_seconds(_col(seconds))


def epoch_hour_start(seconds: Column | str) -> Column:
    """Start of the UTC hour holding the epoch second, as an instant."""
    s = _col(seconds)
    return F.timestamp_seconds(s - F.pmod(s, F.lit(3600)))


def timestamp_utc_date(ts: Column | str) -> Column:
    """UTC calendar day of an instant, whatever the session zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))


def on_utc_day(ts: Column | str, day) -> Column:
    """``ts`` falls on the UTC calendar ``day`` (a ``datetime.date``).

    Written as a range on the raw column with constant bounds, so the
    filter reaches the file scan and its min/max statistics.
    """
    import datetime as _dt

    start = int(_dt.datetime(day.year, day.month, day.day, tzinfo=_dt.timezone.utc).timestamp())
    c = _col(ts)
    return (c >= F.timestamp_seconds(F.lit(start))) & (c < F.timestamp_seconds(F.lit(start + 86400)))
