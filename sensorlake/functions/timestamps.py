"""Event-time parsing for push messages.

Accepted forms, all read as UTC wall-clock time:

* text containing ``T``: ISO 8601 with date ``YYYY-MM-DD`` or ``YYYYMMDD``, time
  ``HH:MM:SS`` or ``HHMMSS``, an optional fraction of 1 to 6 digits and an
  optional ``Z`` or ``+HH:MM`` / ``-HH:MM`` offset, which is converted to UTC;
* other text: exactly ``YYYY-MM-DD HH:MM:SS``.

Anything else (bare dates, epoch numbers, a fraction after a space, a time
without a date, impossible dates) gives null, and callers fall back to the
arrival time. Fields are matched with a regular expression and assembled with
``try_make_timestamp_ntz``, so parsing never depends on the session time zone
and never guesses a missing date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO = (r"\A(\d{4}-\d{2}-\d{2}|\d{8})T(\d{2}:\d{2}:\d{2}|\d{6})(?:\.(\d{1,6}))?"
       r"(Z|[+-]\d{2}:\d{2})?\z")
SPACED = r"\A(\d{4}-\d{2}-\d{2}) (\d{2}:\d{2}:\d{2})\z"


def _assemble(date_part: Column, time_part: Column, fraction: Column) -> Column:
    digits_d = F.regexp_replace(date_part, "-", "")
    digits_t = F.regexp_replace(time_part, ":", "")
    second = F.substr(digits_t, F.lit(5), F.lit(2)).cast("int")
    frac = F.when(fraction != "", F.concat(F.lit("0."), fraction).cast("decimal(7,6)")) \
        .otherwise(F.lit(0).cast("decimal(7,6)"))
    seconds = (second.cast("decimal(8,6)") + frac).cast("decimal(8,6)")
    stamp = F.try_make_timestamp_ntz(
        F.substr(digits_d, F.lit(1), F.lit(4)).cast("int"),
        F.substr(digits_d, F.lit(5), F.lit(2)).cast("int"),
        F.substr(digits_d, F.lit(7), F.lit(2)).cast("int"),
        F.substr(digits_t, F.lit(1), F.lit(2)).cast("int"),
        F.substr(digits_t, F.lit(3), F.lit(2)).cast("int"),
        seconds)
    # make_timestamp reads second 60 as the next minute; a clock never shows it.
    return F.when(second <= 59, stamp)


def parse_event_time(text: Column) -> Column:
    """UTC ``timestamp_ntz`` from the accepted forms, else null."""
    iso = _assemble(F.regexp_extract(text, ISO, 1), F.regexp_extract(text, ISO, 2),
                    F.regexp_extract(text, ISO, 3))
    offset = F.regexp_extract(text, ISO, 4)
    sign = F.when(F.substr(offset, F.lit(1), F.lit(1)) == "-", F.lit(-1)).otherwise(F.lit(1))
    off_h = F.substr(offset, F.lit(2), F.lit(2)).cast("int")
    off_m = F.substr(offset, F.lit(5), F.lit(2)).cast("int")
    shift = F.make_dt_interval(F.lit(0), off_h * sign, off_m * sign, F.lit(0))
    iso_utc = (F.when(offset.isin("", "Z"), iso)
               .when((off_h <= 23) & (off_m <= 59), iso - shift))
    spaced = _assemble(F.regexp_extract(text, SPACED, 1), F.regexp_extract(text, SPACED, 2),
                       F.lit(""))
    return (F.when(text.contains("T"), F.when(text.rlike(ISO), iso_utc))
            .when(text.rlike(SPACED), spaced))
