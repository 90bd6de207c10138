"""Time expressions on UTC wall-clock ``timestamp_ntz`` columns.

Buckets are computed from date parts, so they do not depend on the session
time zone and stay ``timestamp_ntz`` (``date_trunc`` would return a zoned
timestamp).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_timestamp(value: str | dt.datetime) -> dt.datetime:
    """Parse an ``as_of`` argument given as text or ``datetime``."""
    if isinstance(value, dt.datetime):
        return value
    return dt.datetime.fromisoformat(str(value))


def ts_lit(value: str | dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal, folded into plans as a constant.

    Built from text, so neither the Python process's nor the session's time
    zone can shift it.
    """
    return F.lit(as_timestamp(value).isoformat(sep=" ")).cast("timestamp_ntz")


def minus(as_of: str | dt.datetime, delta: dt.timedelta) -> dt.datetime:
    """``as_of - delta`` computed once on the driver, so filters push down as literals."""
    return as_timestamp(as_of) - delta


def micros(ts: Column) -> Column:
    """Microseconds of a UTC wall-clock time since 1970, whatever the session's time zone."""
    minutes = (F.unix_date(F.to_date(ts)).cast("bigint") * 24 + F.hour(ts)) * 60 + F.minute(ts)
    return minutes * 60_000_000 + (F.extract(F.lit("SECOND"), ts) * 1_000_000).cast("bigint")


def floor_minute(ts: Column) -> Column:
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                F.minute(ts), F.lit(0))


def floor_hour(ts: Column) -> Column:
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                F.lit(0), F.lit(0))


def floor_hours(ts: Column, step_hours: int) -> Column:
    """Start of the ``step_hours`` bucket counted from midnight."""
    h = F.hour(ts)
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts),
                                h - h % F.lit(step_hours), F.lit(0), F.lit(0))


def floor_day(ts: Column) -> Column:
    return F.to_date(ts).cast("timestamp_ntz")


def floor_week(ts: Column) -> Column:
    """Monday 00:00 of the week holding ``ts``."""
    return F.date_sub(F.to_date(ts), F.weekday(ts)).cast("timestamp_ntz")


FLOORS = {"hour": floor_hour, "day": floor_day, "week": floor_week}
