"""Calendar keys of timestamps, always in UTC.

These are computed from the epoch offset of the instant, so they do not depend
on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(ts) -> Column:
    """DateType day of an instant in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / _MICROS_PER_DAY).cast("int"))


def day_key(ts) -> Column:
    """'yyyy-MM-dd' of an instant in UTC; NULL for NULL."""
    return utc_day(ts).cast("string")


def utc_hour(ts) -> Column:
    """Hour of day 0-23 in UTC."""
    return F.pmod(F.floor(F.unix_micros(_col(ts)) / _MICROS_PER_HOUR), F.lit(24)).cast("int")


def iso_weekday(day) -> Column:
    """1 for Monday to 7 for Sunday, of a DateType column."""
    return (F.pmod(F.dayofweek(_col(day)) + 5, F.lit(7)) + 1).cast("int")


def week_start(day) -> Column:
    """Monday of the week holding a DateType day."""
    d = _col(day)
    return F.date_sub(d, F.pmod(F.dayofweek(d) + 5, F.lit(7)).cast("int"))


def seconds_between(later, earlier) -> Column:
    """Seconds from ``earlier`` to ``later``, truncated toward zero."""
    diff = F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
    return (diff / F.lit(1_000_000)).cast("long")
