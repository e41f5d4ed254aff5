"""Instants given as parameters, turned into Spark values without the session zone."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_utc_datetime(value) -> _dt.datetime:
    """A timezone-aware UTC datetime from a datetime, a date or ISO text (naive means UTC)."""
    if isinstance(value, _dt.datetime):
        t = value
    elif isinstance(value, _dt.date):
        t = _dt.datetime(value.year, value.month, value.day)
    else:
        text = str(value).strip().replace(" UTC", "").replace("Z", "+00:00")
        t = _dt.datetime.fromisoformat(text)
    if t.tzinfo is None:
        t = t.replace(tzinfo=_dt.timezone.utc)
    return t.astimezone(_dt.timezone.utc)


def epoch_seconds(value) -> int:
    return int(to_utc_datetime(value).timestamp())


def instant(value) -> Column:
    """A timestamp literal for the instant ``value`` (UTC when no zone is given)."""
    t = to_utc_datetime(value)
    micros = int(t.timestamp()) * 1_000_000 + t.microsecond
    return F.timestamp_micros(F.lit(micros))


def utc_text(value, pattern: str = "%Y-%m-%d %H:%M:%S") -> str:
    """Wall-clock text of the instant in UTC."""
    return to_utc_datetime(value).strftime(pattern)


def utc_text_of(column: str) -> Column:
    """Wall-clock text in UTC of a timestamp column, to the second."""
    return F.expr(f"cast(timestamp_ntz'1970-01-01 00:00:00' + make_dt_interval(0, 0, 0, unix_seconds({column})) as string)")


def utc_date(value) -> _dt.date:
    return to_utc_datetime(value).date()
