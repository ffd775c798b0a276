"""Event-time column expressions.

Times travel as epoch milliseconds (``bigint``) so that window and day bounds are
exact integer arithmetic, independent of the session time zone. Windows align to
the epoch: a window of length ``size`` ending at ``end`` holds ``[end - size, end)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def seconds_to_ms(ts_sec: str | Column) -> Column:
    """Epoch seconds to epoch milliseconds; null stays null."""
    return _col(ts_sec) * F.lit(SECOND_MS)


def ms_to_timestamp(ts_ms: str | Column) -> Column:
    """Epoch milliseconds as a ``timestamp`` (an instant; 0 is 1970-01-01 00:00 UTC)."""
    return F.timestamp_millis(_col(ts_ms))


def floor_to(ts_ms: str | Column, unit_ms: int) -> Column:
    """Largest multiple of ``unit_ms`` not above the time (floors before 1970 too)."""
    c = _col(ts_ms)
    return F.try_subtract(c, F.pmod(c, F.lit(unit_ms)))


def next_boundary(ts_ms: str | Column, unit_ms: int) -> Column:
    """Smallest multiple of ``unit_ms`` strictly after the time; null where that leaves 64 bits."""
    return F.try_add(floor_to(ts_ms, unit_ms), F.lit(unit_ms))


def day_start(ts_ms: str | Column) -> Column:
    """Start of the UTC day holding the time."""
    return floor_to(ts_ms, DAY_MS)


def day_end(ts_ms: str | Column) -> Column:
    """Next UTC midnight strictly after the time: the instant its day's report is due.

    An event exactly at midnight belongs to the day that starts there.
    """
    return next_boundary(ts_ms, DAY_MS)


def hour_start(ts_ms: str | Column) -> Column:
    return floor_to(ts_ms, HOUR_MS)


def sliding_window_ends(ts_ms: str | Column, size_ms: int, slide_ms: int) -> Column:
    """Array of the ends of every sliding window holding the time.

    Windows end at multiples of ``slide_ms``; a time lies in ``[end - size, end)``,
    so the first end is the next slide boundary and there are ``size / slide``.
    """
    if size_ms <= 0 or slide_ms <= 0 or size_ms % slide_ms:
        raise ValueError("window size must be a positive multiple of the slide")
    first = next_boundary(ts_ms, slide_ms)
    return F.sequence(first, F.try_add(first, F.lit(size_ms - slide_ms)), F.lit(slide_ms))


def interval(ms: int) -> str:
    """A Spark interval string for a length in milliseconds."""
    return f"{ms} milliseconds"
