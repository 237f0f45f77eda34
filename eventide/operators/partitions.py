"""Partition ids for table layouts.

Day and integer-range layouts put every row in a named partition, with two
special partitions: ``__NULL__`` for a null key and ``__UNPARTITIONED__`` for a
key outside the allowed range. Ingestion-time layouts use the load day.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_PARTITION = "__NULL__"
UNPARTITIONED = "__UNPARTITIONED__"
DAY_ID_PATTERN = "yyyyMMdd"
INGESTION_TIME = "_PARTITIONTIME"


def day_partition_id(day: Column, start: date, end: date) -> Column:
    """``yyyyMMdd`` of ``day`` when ``start <= day < end``; else a special id."""
    in_range = (day >= F.lit(start)) & (day < F.lit(end))
    return (
        F.when(day.isNull(), F.lit(NULL_PARTITION))
        .when(in_range, F.date_format(day, DAY_ID_PATTERN))
        .otherwise(F.lit(UNPARTITIONED))
    )


def range_partition_id(value: Column, start: int, end: int, interval: int, null_id: bool = True) -> Column:
    """Decimal text of ``start + floor((value - start) / interval) * interval``
    for ``start <= value < end``; ``__UNPARTITIONED__`` outside the range and
    ``__NULL__`` for null."""
    if interval <= 0 or end <= start:
        raise ValueError("need start < end and a positive interval")
    low = F.lit(start) + F.floor((value - F.lit(start)) / F.lit(interval)).cast("bigint") * F.lit(interval)
    in_range = (value >= F.lit(start)) & (value < F.lit(end))
    out = F.when(in_range, low.cast("string")).otherwise(F.lit(UNPARTITIONED))
    return F.when(value.isNull(), F.lit(NULL_PARTITION)).otherwise(out) if null_id else out


def ingestion_day(load_time: Column) -> Column:
    """Load time truncated to its UTC day, as a timestamp at 00:00."""
    return F.date_trunc("day", load_time)
