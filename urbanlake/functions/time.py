"""Date and time parts of sensor readings.

Readings carry ``date_key`` as the integer ``yyyyMMdd`` and ``time_key`` as the
text ``HHmmss`` with leading zeros.  Every helper returns NULL instead of
raising on a value that does not parse.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_local_time(text: Column | str, separator: str = "T") -> Column:
    """A real time written ``yyyy-MM-ddTHH:mm:ss``, without a zone, else NULL.

    It never passes through the session's time zone, so hours that clocks skip stay.
    """
    form = f"^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}{separator}[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$"
    return F.when(_c(text).rlike(form), _c(text).try_cast("timestamp_ntz"))


def date_key(ts: Column | str) -> Column:
    """The date of a timestamp as the integer yyyyMMdd."""
    return F.date_format(_c(ts), "yyyyMMdd").cast("int")


def time_key(ts: Column | str) -> Column:
    """The time of a timestamp as the text HHmmss."""
    return F.date_format(_c(ts), "HHmmss")


def hour_of(tk: Column | str) -> Column:
    """Integer of the first two characters of a time key."""
    return F.substring(_c(tk), 1, 2).try_cast("int")


def minute_of(tk: Column | str) -> Column:
    """Integer of the third and fourth characters of a time key."""
    return F.substring(_c(tk), 3, 2).try_cast("int")


def key_to_date(dk: Column | str) -> Column:
    """The calendar date of a yyyyMMdd key, NULL when it is not a real date."""
    return F.try_to_date(_c(dk).cast("string"), "yyyyMMdd")


def day_of_week(dk: Column | str) -> Column:
    """Weekday of a yyyyMMdd key, Sunday 1 to Saturday 7."""
    return F.dayofweek(key_to_date(dk))


def hour_in(hour: Column | str, *ranges: tuple[int, int]) -> Column:
    """1 when the hour lies in any inclusive range, else 0 (also for NULL)."""
    h = _c(hour)
    cond = None
    for lo, hi in ranges:
        part = h.between(lo, hi) if lo <= hi else (h >= lo) | (h <= hi)
        cond = part if cond is None else cond | part
    return F.when(cond, 1).otherwise(0)


def day_period(hour: Column | str, cuts: tuple[int, ...]) -> Column:
    """Period code: 0 below the first cut, 1 below the second, and so on.

    A NULL hour falls through to the last code.
    """
    h = _c(hour)
    expr = None
    for code, cut in enumerate(cuts):
        expr = F.when(h < cut, code) if expr is None else expr.when(h < cut, code)
    return expr.otherwise(len(cuts))
