"""Date arithmetic on timestamps without a time zone (``timestamp_ntz``).

Several built-ins (``timestamp_diff``, ``date_trunc``, ``date_format``, ``unix_micros``) first cast
these timestamps to the session time zone, which shifts them around DST transitions. This module
avoids that cast, so results do not depend on the session time zone.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    floor,
    lit,
    localtimestamp,
    month,
    struct,
    substring,
    trunc,
    unix_date,
    when,
    year,
)

TimestampLike = str | date | datetime

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

_NTZ = "timestamp_ntz"
_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_FRACTION_PATTERN = r"(\.\d{1,6})?"


def timestamp_literal(value: TimestampLike) -> Column:
    """Return a ``timestamp_ntz`` literal. A date without a time is treated as midnight."""
    return lit(datetime.fromisoformat(str(value)).isoformat(" ")).cast(_NTZ)


def current_datetime(now: TimestampLike | None = None) -> Column:
    """Return ``now`` if given, otherwise the query start time truncated to seconds."""
    if now is not None:
        return timestamp_literal(now)
    return substring(localtimestamp().cast("string"), 1, 19).cast(_NTZ)


def in_period(time: Column, start: TimestampLike, end: TimestampLike) -> Column:
    """Return whether ``time`` is between ``start`` and ``end``, inclusive."""
    return time.between(timestamp_literal(start), timestamp_literal(end))


def parse_datetime(text: Column, fractions: bool = False) -> Column:
    """Parse ``YYYY-MM-DD`` or ``YYYY-MM-DD HH:MM:SS``; other formats and invalid dates give null.

    If ``fractions`` is true, the seconds may have up to six decimal places.
    """
    time_regex = _TIME_PATTERN + _FRACTION_PATTERN if fractions else _TIME_PATTERN
    return when(
        text.rlike(rf"\A{_DATE_PATTERN}( {time_regex})?\z"), text.try_cast(_NTZ)
    )


def month_start(time: Column) -> Column:
    """Truncate ``time`` to the first day of its month, as a date."""
    return trunc(time.cast("date"), "month")


def month_index(time: Column) -> Column:
    """Return a sequential month number, for month differences that ignore the day."""
    return year(time) * 12 + month(time)


def whole_months(start: Column, end: Column) -> Column:
    """Count complete months from ``start`` to ``end``; negative if ``end`` is earlier.

    A month is complete once the same day of the month and time of day is reached, so there is no
    complete month from 31 January to 29 February.
    """
    months = (month_index(end) - month_index(start)).cast("long")
    start_offset = start - month_start(start).cast(_NTZ)
    end_offset = end - month_start(end).cast(_NTZ)
    return (
        when((months > 0) & (end_offset < start_offset), months - 1)
        .when((months < 0) & (end_offset > start_offset), months + 1)
        .otherwise(months)
    )


def whole_years(start: Column, end: Column) -> Column:
    """Count complete years from ``start`` to ``end``; negative if ``end`` is earlier."""
    return (whole_months(start, end) / 12).cast("long")


def age_on(birth: Column, day: Column) -> Column:
    """Return the age in years on ``day``; negative if ``day`` is before ``birth``."""
    before_birthday = struct(month(day), F.day(day)) < struct(
        month(birth), F.day(birth)
    )
    return year(day) - year(birth) - before_birthday.cast("int")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of seconds from ``start`` to ``end``, truncated toward zero."""
    return (end - start).cast("long")


def epoch_day(time: Column) -> Column:
    """Return the date of ``time`` as days since 1970-01-01."""
    return unix_date(time.cast("date"))


def epoch_micros(time: Column) -> Column:
    """Return ``time`` as microseconds since 1970-01-01 00:00:00."""
    since_midnight = time - time.cast("date").cast(_NTZ)
    return epoch_day(time) * MICROS_PER_DAY + (since_midnight * MICROS_PER_SECOND).cast(
        "long"
    )


def day_bucket(time: Column, days: int = 4) -> Column:
    """Return the bucket index of ``time``, using buckets of ``days`` calendar days."""
    return floor(epoch_day(time) / days)
