"""Time parsing, bucketing and formatting columns (all UTC)."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Minute-precision range bounds as job arguments: 2024-01-02-00-00.
MINUTE_FORMAT = "%Y-%m-%d-%H-%M"
# Labels of window starts in output tables.
WINDOW_LABEL_PATTERN = "yyyy-MM-dd-HH-mm"
WINDOW_START_PATTERN = "yyyy-MM-dd HH:mm:ss"
# Reading times inside lane messages: date, time and an optional fraction.
READING_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?$"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

MILLIS_PER_MINUTE = 60_000
MILLIS_PER_HOUR = 3_600_000
MILLIS_PER_DAY = 86_400_000
# Instants a Spark timestamp can hold: 64-bit microseconds, here in milliseconds.
MAX_MILLIS = (2**63 - 1) // 1000
MIN_MILLIS = -MAX_MILLIS


def parse_minute(text: str) -> int:
    """``yyyy-MM-dd-HH-mm`` (UTC) to epoch milliseconds, on the driver: bounds are
    job arguments, so they are folded into the plan as literals."""
    moment = datetime.strptime(text, MINUTE_FORMAT).replace(tzinfo=timezone.utc)
    return int(moment.timestamp()) * 1000


def millis_to_timestamp(millis: Column) -> Column:
    """Epoch milliseconds to a timestamp; null outside the representable range."""
    return F.when(millis.between(MIN_MILLIS, MAX_MILLIS), F.timestamp_millis(millis))


def bucket_start_millis(millis: Column, size_ms: int, offset_ms: int = 0) -> Column:
    """Start of the epoch-aligned ``[start, start + size)`` bucket holding ``millis``."""
    shifted = millis - F.lit(offset_ms)
    return F.floor(shifted / F.lit(size_ms)).cast("bigint") * F.lit(size_ms) + F.lit(offset_ms)


def bucket_number(millis: Column, size_ms: int) -> Column:
    """Which epoch-aligned bucket holds ``millis``, exact for every 64-bit time."""
    size = F.lit(size_ms)
    return F.call_function("div", millis, size) - (millis % size < 0).cast("bigint")


def parse_reading_time(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss[.fraction]`` in UTC to a timestamp, else null; of the
    fraction, microseconds count."""
    microseconds = F.regexp_replace(text, r"(\.[0-9]{6})[0-9]+$", "$1")
    return F.when(text.rlike(READING_TIME_TEXT), microseconds.try_cast("timestamp"))


def parse_date(text: Column) -> Column:
    """``yyyy-MM-dd`` to a date, else null (also for impossible days)."""
    return F.when(text.rlike(DATE_TEXT), text.try_cast("date"))


def window_label(start: Column) -> Column:
    return F.date_format(start, WINDOW_LABEL_PATTERN)


def window_start_text(start: Column) -> Column:
    return F.date_format(start, WINDOW_START_PATTERN)
