"""Calendar and time-zone expressions.

Jobs never read the clock: every "yesterday" is derived from an explicit
as-of date.  Local days are bounded by converting local midnights to UTC
instants, so clock-change days last 23 or 25 hours instead of an assumed 24.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_to_timestamp(seconds: str | Column) -> Column:
    """Seconds since 1970-01-01 00:00:00 UTC as an instant."""
    return F.timestamp_seconds(_col(seconds))


def utc_day(ts: str | Column) -> Column:
    """UTC calendar date of an instant, whatever the session zone."""
    return F.to_date(F.to_utc_timestamp(_col(ts), F.current_timezone()))


def utc_wall_time(ts: str | Column) -> Column:
    """An instant as a zone-less UTC wall time (TIMESTAMP_NTZ)."""
    return F.to_timestamp_ntz(
        F.date_format(F.to_utc_timestamp(_col(ts), F.current_timezone()), "yyyy-MM-dd HH:mm:ss")
    )


def wall_time_as_utc(ts_ntz: str | Column) -> Column:
    """A zone-less UTC wall time as an instant (TIMESTAMP)."""
    return F.convert_timezone(F.lit("UTC"), F.current_timezone(), _col(ts_ntz)).cast("timestamp")


def trailing_days(as_of: str | Column, n: str | Column | int) -> tuple[Column, Column]:
    """Inclusive range of the n days before ``as_of``: (as_of - n, as_of - 1)."""
    n_col = F.lit(n) if isinstance(n, int) else _col(n)
    d = _col(as_of)
    return F.date_sub(d, n_col), F.date_sub(d, 1)


def day_bounds(day: str | Column, tz: str | Column) -> tuple[Column, Column]:
    """(start, end) instants of a local day in zone ``tz``: its midnight and the next.

    Needs the session zone to be UTC (see ``meteolake.session``).
    """
    d = _col(day)
    tz = _col(tz)
    start = F.to_utc_timestamp(F.to_timestamp(d), tz)
    end = F.to_utc_timestamp(F.to_timestamp(F.date_add(d, 1)), tz)
    return start, end


def hours_between(start: Column, end: Column) -> Column:
    """Whole hours from ``start`` to ``end``."""
    return ((F.unix_seconds(end) - F.unix_seconds(start)) / F.lit(3600)).cast("int")


def format_day(day: str | Column) -> Column:
    """ISO text of a day, 'yyyy-MM-dd'."""
    return F.date_format(_col(day), "yyyy-MM-dd")


def day_file_key(slug: str | Column, location_id: str | Column, day: str | Column) -> Column:
    """Raw-zone key of a station's day file: raw/<slug>/st<id>/weather_<day>.csv."""
    return F.concat(
        F.lit("raw/"),
        _col(slug),
        F.lit("/st"),
        _col(location_id).cast("string"),
        F.lit("/weather_"),
        format_day(day),
        F.lit(".csv"),
    )
