"""Clocks of the source systems and the UTC+8 business day.

Timestamps are true instants (``TimestampType``).  Business-day arithmetic
uses epoch microseconds, so it does not depend on the session time zone;
rendering local text assumes the UTC session that ``session.configure`` sets.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from canteenwatch.config import UTC_OFFSET_HOURS

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 24 * _MICROS_PER_HOUR


# Milliseconds of the years 1 to 9999, less a day at each end for local clocks.
_FIRST_MILLIS, _LAST_MILLIS = -62_135_510_400_000, 253_402_214_400_000


def utc_instant(moment: datetime) -> Column:
    """A fixed instant; a datetime without a zone is in UTC, wherever the program runs."""
    return F.lit(moment if moment.tzinfo else moment.replace(tzinfo=timezone.utc)).cast("timestamp")


def usable_millis(ms: Column) -> Column:
    """``ms`` where it is a time of the years 1 to 9999; null otherwise."""
    return F.when(ms.between(_FIRST_MILLIS, _LAST_MILLIS), ms)


def _hours(h: int) -> Column:
    return F.make_dt_interval(hours=F.lit(h))


def wall_millis_to_instant(ms: Column, offset_hours: int = UTC_OFFSET_HOURS) -> Column:
    """Local wall-clock milliseconds written as if UTC -> the true instant."""
    return F.timestamp_millis(ms) - _hours(offset_hours)


def business_date(ts: Column, offset_hours: int = UTC_OFFSET_HOURS) -> Column:
    """Local calendar date of an instant."""
    local_micros = F.unix_micros(ts) + F.lit(offset_hours * _MICROS_PER_HOUR)
    return F.date_from_unix_date(F.floor(local_micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def day_start(biz_date: Column, offset_hours: int = UTC_OFFSET_HOURS) -> Column:
    """Instant of local midnight at the start of ``biz_date``."""
    micros = F.unix_date(biz_date).cast("bigint") * F.lit(_MICROS_PER_DAY) - F.lit(offset_hours * _MICROS_PER_HOUR)
    return F.timestamp_micros(micros)


def day_end(biz_date: Column, offset_hours: int = UTC_OFFSET_HOURS) -> Column:
    """Instant of local midnight at the end of ``biz_date`` (when the day closes)."""
    return day_start(F.date_add(biz_date, 1), offset_hours)


def local_text(ts: Column, offset_hours: int = UTC_OFFSET_HOURS) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` of the local time, fraction dropped."""
    return F.date_format(ts + _hours(offset_hours), "yyyy-MM-dd HH:mm:ss")


def local_text_instant(text: Column, offset_hours: int = UTC_OFFSET_HOURS) -> Column:
    """Local ``yyyy-MM-dd HH:mm:ss`` text -> the true instant; null if unparseable."""
    return F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss")) - _hours(offset_hours)


def iso_instant(text: Column) -> Column:
    """ISO-8601 UTC text (``2025-04-03T02:11:09Z``) truncated to the second; null if unparseable."""
    return F.date_trunc("second", F.try_to_timestamp(text))


def hours_between(start: Column, end: Column) -> Column:
    """Elapsed hours from ``start`` to ``end`` as a double."""
    return (F.unix_micros(end) - F.unix_micros(start)).cast("double") / F.lit(float(_MICROS_PER_HOUR))
