"""Column expressions for timestamps, time zones and dates.

Every timestamp is ``timestamp_ntz``; the column name says whether it holds UTC or local time.
Time zone conversions use ``from_utc_timestamp``, which resolves a constant zone once per task,
whereas ``convert_timezone`` resolves both zones for every row. Differences are computed by
subtraction, because ``timestamp_diff`` would interpret its arguments in the session time zone.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    expr,
    floor,
    from_utc_timestamp,
    lit,
    lpad,
    substring_index,
    timestamp_add,
    timestamp_seconds,
    to_utc_timestamp,
    trunc,
    unix_date,
    unix_seconds,
    weekday,
    when,
)

LOCAL_ZONE = "America/New_York"
HOUR_SECONDS = 3600
SECOND_MICROS = 1_000_000

_DATE_REGEX = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_REGEX = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"
DAY_PATTERN = rf"^{_DATE_REGEX}\z"
WALL_CLOCK_PATTERN = rf"^{_DATE_REGEX} {_TIME_REGEX}\z"
INSTANT_PATTERN = (
    rf"^{_DATE_REGEX}T{_TIME_REGEX}(?:\.[0-9]+)?(?:Z|[+-][0-9]{{2}}:[0-9]{{2}})\z"
)
WALL_CLOCK_FORMAT = "yyyy-MM-dd HH:mm:ss"

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def utc_literal(instant: datetime) -> Column:
    """Return a timestamp literal that allows predicate pushdown on stored UTC columns."""
    return expr(f"TIMESTAMP_NTZ '{instant.astimezone(UTC).replace(tzinfo=None)}'")


def epoch_seconds(timestamp: Column) -> Column:
    """Return whole seconds since 1970-01-01 00:00, without time zone conversion."""
    return (timestamp - expr(_EPOCH)).cast("long")


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp; the inverse of :func:`epoch_seconds`."""
    return timestamp_add("SECOND", seconds, expr(_EPOCH))


def epoch_micros(timestamp: Column) -> Column:
    """Return microseconds since 1970-01-01 00:00, preserving fractional seconds."""
    return ((timestamp - expr(_EPOCH)).cast("decimal(18, 6)") * SECOND_MICROS).cast(
        "long"
    )


def from_epoch_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a timestamp; the inverse of :func:`epoch_micros`."""
    return timestamp_add("MICROSECOND", micros, expr(_EPOCH))


def parse_epoch_seconds(text: Column) -> Column:
    """Parse an ISO-8601 instant with ``Z`` or an offset to epoch seconds; null if invalid."""
    return unix_seconds(
        when(text.rlike(INSTANT_PATTERN), text).try_cast("timestamp_ltz")
    )


def parse_instant(text: Column) -> Column:
    """Parse ISO-8601 with ``Z`` or an offset to UTC, truncated to seconds; null if invalid."""
    return from_epoch_seconds(parse_epoch_seconds(text))


def parse_day(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date; null if invalid."""
    return when(text.rlike(DAY_PATTERN), text).try_cast("date")


def local_time_at(seconds: Column, zone: str = LOCAL_ZONE) -> Column:
    """Convert epoch seconds to a local timestamp in ``zone``."""
    local_timestamp = from_utc_timestamp(timestamp_seconds(seconds), zone)
    return from_epoch_seconds(unix_seconds(local_timestamp))


def local_day_at(seconds: Column, zone: str = LOCAL_ZONE) -> Column:
    """Convert epoch seconds to a local date in ``zone``."""
    return local_time_at(seconds, zone).cast("date")


def midnight_seconds(day: Column, zone: str = LOCAL_ZONE) -> Column:
    """Return the start of a date in ``zone`` as epoch seconds."""
    local_midnight = timestamp_seconds(
        unix_date(day).cast("long") * (24 * HOUR_SECONDS)
    )
    return unix_seconds(to_utc_timestamp(local_midnight, zone))


def month_start(timestamp: Column) -> Column:
    """Return the first day of the month for a date or timestamp."""
    return trunc(timestamp.cast("date"), "month")


def is_working_day(day: Column) -> Column:
    """Check whether a date falls on Monday to Friday; holidays are not excluded."""
    return weekday(day) < 5


def working_day_number(day: Column) -> Column:
    """Return a sequential working-day index in which Monday directly follows Friday."""
    return floor((unix_date(day) - weekday(day)) / 7) * 5 + weekday(day)


def format_wall_clock(timestamp: Column) -> Column:
    """A time like ``2024-01-10 13:05:00``. ``date_format`` would pass through the session zone."""
    return substring_index(timestamp.cast("string"), ".", 1)


def format_utc_offset(utc_timestamp: Column, local_timestamp: Column) -> Column:
    """Format a local timestamp's UTC offset, for example ``-05:00``."""
    offset_minutes = ((local_timestamp - utc_timestamp).cast("long") / 60).cast("int")
    sign = when(offset_minutes < 0, "-").otherwise("+")
    abs_minutes = F.abs(offset_minutes)
    return concat(
        sign,
        _pad_two_digits(floor(abs_minutes / 60)),
        lit(":"),
        _pad_two_digits(abs_minutes % 60),
    )


def _pad_two_digits(number: Column) -> Column:
    return lpad(number.cast("string"), 2, "0")
