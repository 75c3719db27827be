"""Arithmetic, parsing and formatting for timezone-naive UTC timestamps.

`date_format`, `timestampdiff` and datetime literals are avoided because they convert through the
session or system time zone, which shifts timestamps that fall in a DST transition.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    floor,
    lit,
    overlay,
    regexp_replace,
    rpad,
    substring_index,
    timestamp_add,
    timestamp_seconds,
    unix_micros,
    when,
)

EPOCH = datetime(1970, 1, 1)

_ISO_WITH_OFFSET = (
    r"\A\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)\z"
)


def as_utc(moment: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive inputs are assumed to be UTC already."""
    return moment.astimezone(UTC).replace(tzinfo=None) if moment.tzinfo else moment


def timestamp_ntz_literal(moment: datetime | None) -> Column:
    """Create a `timestamp_ntz` literal in UTC."""
    return lit(moment and as_utc(moment).isoformat()).cast("timestamp_ntz")


def to_utc(timestamp: Column) -> Column:
    """Convert a `timestamp` column to `timestamp_ntz` in UTC."""
    return timestamp_add(
        "MICROSECOND", unix_micros(timestamp), timestamp_ntz_literal(EPOCH)
    )


def to_zoned(time: Column) -> Column:
    """Convert a UTC `timestamp_ntz` back to `timestamp`, as streaming watermarks require."""
    return timestamp_seconds(_exact_seconds(timestamp_ntz_literal(EPOCH), time))


def parse_iso(text: Column) -> Column:
    """Parse an ISO 8601 string with Z or an offset to UTC. Return null for any other input."""
    # Spark only parses an offset if the seconds field is present.
    with_seconds = regexp_replace(text, r"(?<=\A.{16})(?=[Z+-])", ":00")
    return to_utc(
        when(text.rlike(_ISO_WITH_OFFSET), with_seconds.try_cast("timestamp"))
    )


def utc_date(time: Column) -> Column:
    """Return the UTC date."""
    return time.cast("date")


def seconds_between(start: Column, end: Column) -> Column:
    """Return `end` minus `start` in fractional seconds."""
    return _exact_seconds(start, end).cast("double")


def epoch_seconds(time: Column) -> Column:
    """Return the seconds since the Unix epoch, rounded down."""
    return floor(_exact_seconds(timestamp_ntz_literal(EPOCH), time)).cast("long")


def time_bucket(time: Column, width: timedelta) -> Column:
    """Return the timestamp's bucket index, with buckets of `width` starting at the Unix epoch."""
    return floor(epoch_seconds(time) / width.total_seconds())


def format_utc(time: Column) -> Column:
    """Format as 2026-03-08T07:05:09Z. Fractional seconds are truncated, not rounded."""
    return concat(substring_index(_text(time), ".", 1), lit("Z"))


def format_iso(time: Column) -> Column:
    """Format as 2026-03-08T07:05:09.120000, omitting fractional seconds if they are zero."""
    # Padding extends a fraction to six digits. Without a fraction it adds seven zeros to remove.
    return regexp_replace(rpad(_text(time), 26, "0"), r"0000000\z", "")


def _text(time: Column) -> Column:
    return overlay(time.cast("string"), lit("T"), len("yyyy-mm-dd") + 1)


def _exact_seconds(start: Column, end: Column) -> Column:
    return (end - start).cast("decimal(18,6)")
