"""UTC time buckets and timestamps, computed from the epoch so they are independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    current_timestamp,
    date_from_unix_date,
    expr,
    floor,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
)

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 3_600
DAY = 86_400

_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{3}\z"


def floor_to_multiple(value: Column, step: int) -> Column:
    """Round the integer `value` down to the nearest multiple of `step`."""
    return value - pmod(value, lit(step))


def bucket_start(timestamp: Column | str, seconds: int) -> Column:
    """Truncate `timestamp` to the start of its epoch-aligned bucket of length `seconds`."""
    return timestamp_micros(
        floor_to_multiple(unix_micros(timestamp), seconds * MICROS_PER_SECOND)
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the calendar date of `timestamp` in UTC."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / DAY).cast("int"))


def format_timestamp(column: str) -> Column:
    """Format the timestamp in `column` as yyyy-MM-dd HH:mm:ss.SSS in UTC."""
    whole_seconds = f"timestampadd(SECOND, unix_seconds({column}), TIMESTAMP_NTZ '1970-01-01 00:00:00')"
    millis = f"lpad(CAST(pmod(unix_millis({column}), 1000) AS STRING), 3, '0')"
    return expr(f"concat(CAST({whole_seconds} AS STRING), '.', {millis})")


def parse_timestamp(column: str) -> Column:
    """Parse a `format_timestamp` string. Returns null unless the format matches exactly and the timestamp is valid."""
    text = col(column)
    return when(
        text.rlike(_TIMESTAMP_PATTERN), concat(text, lit("Z")).try_cast("timestamp_ltz")
    )


def timestamp_literal(
    dt: datetime | None, earlier_by: timedelta = timedelta(0)
) -> Column:
    """Return `dt` minus `earlier_by` as a timestamp literal. None means now; a naive datetime is treated as UTC."""
    if dt is None:
        return timestamp_micros(
            unix_micros(current_timestamp()) - earlier_by // timedelta(microseconds=1)
        )
    return lit(to_utc(dt) - earlier_by)


def to_utc(dt: datetime) -> datetime:
    """Convert `dt` to UTC. A naive datetime is treated as already being in UTC."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def within(timestamp: Column, start: datetime | None, end: datetime | None) -> Column:
    """Check whether `timestamp` is between `start` and `end`, inclusive. None leaves that side unbounded."""
    return (timestamp >= timestamp_literal(start) if start else lit(True)) & (
        timestamp <= timestamp_literal(end) if end else lit(True)
    )
