"""Epoch-based helpers for event time, UTC dates and timestamp strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 3_600
DAY = 86_400
MINUTES_PER_DAY = 1_440

# The last millisecond of year 9999.
MAX_EPOCH_MS = 253_402_300_799_999

# Supported trade timestamp resolutions, in milliseconds.
PRECISIONS = {"second": 1_000, "millisecond": 1}

DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP_PATTERN = (
    DATE_PATTERN + r"T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})"
)


def is_epoch_ms(epoch_ms: Column) -> Column:
    """Check whether epoch milliseconds fall within the years 1970 to 9999."""
    return epoch_ms.between(0, MAX_EPOCH_MS)


def truncate_millis(epoch_ms: Column, precision: str) -> Column:
    """Truncate epoch milliseconds to ``precision``."""
    if precision not in PRECISIONS:
        raise ValueError(
            f"precision must be one of {sorted(PRECISIONS)}, not {precision!r}"
        )
    return epoch_ms - F.pmod(epoch_ms, F.lit(PRECISIONS[precision]))


def event_time(epoch_ms: Column | str, precision: str = "second") -> Column:
    """Convert epoch milliseconds to a timestamp truncated to ``precision``; null outside the years 1970 to 9999."""
    epoch_ms = F.col(epoch_ms) if isinstance(epoch_ms, str) else epoch_ms
    return F.when(
        is_epoch_ms(epoch_ms), F.timestamp_millis(truncate_millis(epoch_ms, precision))
    )


def period_index(timestamp: Column | str, period_seconds: int | Column) -> Column:
    """Return the index of the epoch-aligned period containing the timestamp."""
    return F.floor(F.unix_seconds(timestamp) / period_seconds)


def period_start(timestamp: Column | str, period_seconds: int | Column) -> Column:
    """Return the start of the epoch-aligned period containing the timestamp."""
    return F.timestamp_seconds(period_index(timestamp, period_seconds) * period_seconds)


def minute_start(epoch_minute: Column) -> Column:
    """Convert minutes since the epoch to the timestamp at the start of that minute."""
    return F.timestamp_seconds(epoch_minute * MINUTE)


def minute_of_day(timestamp: Column | str, step: int = 1) -> Column:
    """Return the minutes since midnight UTC, rounded down to a multiple of ``step``."""
    minute = F.pmod(period_index(timestamp, MINUTE), F.lit(MINUTES_PER_DAY))
    return (minute - minute % step).cast("int")


def utc_date(timestamp: Column | str) -> Column:
    """Return the timestamp's date in UTC."""
    return F.date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def utc_text(timestamp: Column | str) -> Column:
    """Format the timestamp as ISO 8601 in UTC with second precision, e.g. ``2025-03-06T23:59:00Z``."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    utc_string = F.timestamp_add("SECOND", F.unix_seconds(timestamp), epoch).cast(
        "string"
    )
    return F.concat(F.replace(utc_string, F.lit(" "), F.lit("T")), F.lit("Z"))


def parse_date(text: Column) -> Column:
    """Parse a strict ``YYYY-MM-DD`` date; null if invalid. Year 0 is rejected."""
    return F.when(text.rlike(rf"\A(?!0000){DATE_PATTERN}\z"), text.try_cast("date"))


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with seconds and an explicit offset; null if invalid."""
    return F.when(text.rlike(rf"\A{_TIMESTAMP_PATTERN}\z"), text.try_cast("timestamp"))
