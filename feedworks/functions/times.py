"""Timestamp arithmetic in UTC, independent of the session time zone."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Epoch timestamps on or after this date are assumed to be in the wrong unit.
_VALID_DATE_UPPER_BOUND = date(2100, 1, 1)


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def timestamp_literal(dt: datetime) -> Column:
    """Create a timestamp literal. Naive datetimes are treated as UTC."""
    return F.timestamp_micros(
        F.lit(to_micros(dt.replace(tzinfo=dt.tzinfo or UTC) - EPOCH))
    )


def add_duration(timestamp: Column | str, duration: timedelta) -> Column:
    """Add a fixed ``duration`` to a timestamp. Unlike a day interval, this is unaffected by daylight saving time."""
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(duration))


def period_number(timestamp: Column | str, period: timedelta) -> Column:
    """Return the number of complete periods between the Unix epoch and ``timestamp``."""
    epoch_micros = F.unix_micros(timestamp)
    period_micros = F.lit(to_micros(period))
    return F.call_function(
        "div", epoch_micros - F.pmod(epoch_micros, period_micros), period_micros
    )


def utc_day(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def epoch_day(epoch_millis: Column) -> Column:
    """Convert epoch milliseconds to a UTC date, or null outside the years 1970 to 2099."""
    end_millis = (_VALID_DATE_UPPER_BOUND - EPOCH.date()) // timedelta(milliseconds=1)
    days = F.call_function("div", epoch_millis, F.lit(DAY // timedelta(milliseconds=1)))
    return F.when(
        (epoch_millis >= 0) & (epoch_millis < end_millis),
        F.date_from_unix_date(days.try_cast("int")),
    )


def is_within_time_bounds(
    epoch_millis: Column | str,
    ref_time: Column | str,
    before: timedelta,
    after: timedelta,
) -> Column:
    """Check that ``epoch_millis`` is in ``[ref_time - before, ref_time + after]``, inclusive. Never returns null."""
    ref_micros = F.unix_micros(ref_time)
    in_bounds = F.try_multiply(epoch_millis, F.lit(1000)).between(
        ref_micros - to_micros(before), ref_micros + to_micros(after)
    )
    return F.coalesce(in_bounds, F.lit(False))
