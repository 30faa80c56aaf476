"""Device timestamps and UTC calendar arithmetic, independent of the session time zone."""

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_MICROS = 60_000_000
HOUR_MICROS = 60 * MINUTE_MICROS
DAY_MICROS = 24 * HOUR_MICROS

INVALID_TIME_TEXT = "Invalid Date"

_ISO_DATETIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?"
_STANDARD_OFFSET_PATTERN = r"(Z|[+-](0\d|1[0-7]):[0-5]\d)\z"
# Spark cannot parse UTC offsets beyond 18 hours, so these are subtracted manually.
_EXTENDED_OFFSET_PATTERN = r"[+-](1[89]|2[0-3]):[0-5]\d\z"


def event_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with seconds and a UTC offset; return null for other input."""
    local_ts = F.regexp_replace(text, _EXTENDED_OFFSET_PATTERN, "Z").try_cast(
        "timestamp"
    )
    offset_minutes = (
        F.substring(text, -6, 6).try_cast("interval hour to minute").cast("long")
    )
    adjusted_ts = F.timestamp_micros(
        F.unix_micros(local_ts) - offset_minutes * MINUTE_MICROS
    )
    parsed_ts = F.when(
        text.rlike(_ISO_DATETIME_PATTERN + _STANDARD_OFFSET_PATTERN),
        text.try_cast("timestamp"),
    )
    return parsed_ts.when(
        text.rlike(_ISO_DATETIME_PATTERN + _EXTENDED_OFFSET_PATTERN), adjusted_ts
    )


def event_micros(text: Column) -> Column:
    return F.unix_micros(event_time(text))


def period_index(micros: Column, period_micros: int) -> Column:
    """Return the index of the epoch-aligned period containing `micros`; negative before 1970."""
    period = F.lit(period_micros)
    return F.call_function("div", micros - F.pmod(micros, period), period)


def utc_day(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(
        period_index(F.unix_micros(timestamp), DAY_MICROS).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_micros(
        period_index(F.unix_micros(timestamp), HOUR_MICROS) * HOUR_MICROS
    )


def utc_midnight(day: date) -> Column:
    return F.lit(datetime.combine(day, time.min, UTC))


def format_iso_timestamp(timestamp: Column) -> Column:
    """Like '2025-03-09T13:05:07.250000+00:00', without the fraction when it is zero."""
    return F.replace(
        _format_utc(timestamp, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"), F.lit(".000000")
    )


def format_card_timestamp(timestamp: Column) -> Column:
    """Like '3/9/2025, 1:05:07 PM', in UTC, as a status card shows it."""
    return F.coalesce(
        _format_utc(timestamp, "M/d/y, h:mm:ss a"), F.lit(INVALID_TIME_TEXT)
    )


def _format_utc(timestamp: Column, pattern: str) -> Column:
    """Format in UTC via `to_csv`, because `date_format` always uses the session time zone."""
    options = {"timeZone": "UTC", "timestampFormat": pattern, "sep": "|"}
    return F.when(timestamp.isNotNull(), F.to_csv(F.struct(timestamp), options))
