"""Timestamp parsing and bucketing. All functions use UTC, regardless of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    when,
)

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Options that preserve microsecond precision when timestamps round-trip through JSON.
JSON_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

_EPOCH_SECONDS_PATTERN = r"[0-9]{1,10}(\.[0-9]{1,6})?"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[T ]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?"
_TIMEZONE_PATTERN = r"(Z|[+-][0-9]{2}:[0-9]{2})"


def parse_event_time(text: Column) -> Column:
    """Parse an ISO 8601 string or epoch seconds. Return null for other formats and invalid dates.

    Spark's cast is more lenient (it reads ``2024`` as a year) and applies the session time zone,
    so the accepted formats are matched first and given an explicit UTC offset if they have none.
    """

    def matches(*patterns: str) -> Column:
        return text.rlike(rf"\A{''.join(patterns)}\z")

    iso_with_offset = (
        when(matches(_DATE_PATTERN, _TIME_PATTERN, _TIMEZONE_PATTERN), text)
        .when(matches(_DATE_PATTERN, _TIME_PATTERN), concat(text, lit("Z")))
        .when(matches(_DATE_PATTERN), concat(text, lit("T00:00:00Z")))
    )
    from_epoch = when(
        matches(_EPOCH_SECONDS_PATTERN),
        timestamp_seconds(text.try_cast("decimal(16,6)")),
    )
    return coalesce(iso_with_offset.try_cast("timestamp"), from_epoch)


def epoch_seconds(timestamp: Column | str) -> Column:
    """Return fractional seconds since the Unix epoch, or 0 for a null timestamp."""
    return coalesce(unix_micros(timestamp) / SECOND, lit(0.0))


def floor_time(timestamp: Column | str, interval_micros: int) -> Column:
    """Round a timestamp down to a multiple of ``interval_micros``."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(interval_micros)))


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(
        (unix_micros(floor_time(timestamp, DAY)) / DAY).cast("int")
    )


def resolve_time(dt: datetime | None) -> datetime:
    """Return ``dt`` as a timezone-aware datetime (UTC if naive), or the current time if it is ``None``."""
    if dt is None:
        return datetime.now(timezone.utc)
    return dt if dt.tzinfo else dt.replace(tzinfo=timezone.utc)


def epoch_micros(dt: datetime) -> int:
    return (resolve_time(dt) - _EPOCH) // timedelta(microseconds=1)


def timestamp_literal(dt: datetime, minus: float = 0) -> Column:
    """Return a timestamp literal for ``dt``, optionally shifted back by ``minus`` microseconds."""
    return timestamp_micros(lit(epoch_micros(dt) - round(minus)))


def is_within_window(time_col: str, window_micros: float, as_of: datetime) -> Column:
    """Return whether ``time_col`` is in the window of ``window_micros`` ending at ``as_of``, bounds inclusive."""
    return col(time_col).between(
        timestamp_literal(as_of, minus=window_micros), timestamp_literal(as_of)
    )
