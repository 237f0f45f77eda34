"""Window assignment, range bounds and per-window aggregates on built rows."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from eventide.operators.records import parse_admission_lines
from eventide.plans.admissions import admissions_per_window
from eventide.plans.lanes import windowed_sensor_speeds

BASE_MS = 1704067200000  # 2024-01-01 00:00 UTC


def test_hourly_admissions_bounds_and_repeats(spark):
    offsets = [-1, 0, 1, 3599999, 3600000, 3600000, 10800000, 14399999, 14400000]
    # Made-up admission lines, one per offset.
    lines = [(f"id{i},patient,40,{BASE_MS + off}",) for i, off in enumerate(offsets)]
    accepted = parse_admission_lines(spark.createDataFrame(lines, "value string")).accepted
    rows = admissions_per_window(accepted, "2024-01-01-00-00", "2024-01-01-04-00", 60).collect()
    got = sorted((r.hour_window, r.total_admissions, r.window_start) for r in rows)
    assert got == [
        ("2024-01-01-00-00", 2, "2024-01-01 00:00:00"),
        ("2024-01-01-01-00", 2, "2024-01-01 01:00:00"),
        ("2024-01-01-03-00", 2, "2024-01-01 03:00:00"),
    ]


def test_include_start_keeps_the_seam_row(spark):
    lines = [(f"a,b,1,{BASE_MS}",)]
    accepted = parse_admission_lines(spark.createDataFrame(lines, "value string")).accepted
    assert admissions_per_window(accepted, "2024-01-01-00-00", "2024-01-02-00-00", 60).count() == 0
    assert admissions_per_window(accepted, "2024-01-01-00-00", "2024-01-02-00-00", 60, include_start=True).count() == 1


def _reading(seconds, lane, speed):
    t = datetime(2024, 1, 1, tzinfo=timezone.utc) + timedelta(seconds=seconds)
    return (t, 32.75, -117.25, "H1", "N", lane, float(speed))


def test_sliding_window_means(spark):
    rows = [_reading(10, 1, 60), _reading(30, 1, 70), _reading(60, 1, 80), _reading(40, 2, 50)]
    readings = spark.createDataFrame(
        rows, "publish_time timestamp, latitude double, longitude double, highway string, direction string, lane bigint, speed double"
    )
    out = windowed_sensor_speeds(readings, 60_000, 30_000).select(
        "lane", (F.unix_seconds("window_start") - 1704067200).alias("start"), "speed"
    )
    got = sorted(tuple(r) for r in out.collect())
    assert got == [
        (1, -30, 60.0), (1, 0, 65.0), (1, 30, 75.0), (1, 60, 80.0),
        (2, 0, 50.0), (2, 30, 50.0),
    ]


def test_small_means_keep_their_digits(spark):
    from eventide.plans.lanes import sensor_speeds_by

    rows = [(1.0, 2.0, "h", "N", 1, speed) for speed in (1e-12, 3e-12)]
    readings = spark.createDataFrame(rows, "latitude double, longitude double, highway string, direction string, lane long, speed double")
    window = F.struct(F.lit(0).alias("start"), F.lit(1).alias("end")).alias("window")
    assert sensor_speeds_by(readings, window).first()["speed"] == 2e-12


def test_times_beyond_year_9999_keep_their_hours_apart(spark):
    from eventide.functions.times import millis_to_timestamp

    year_10000 = 253_402_300_800_000
    hours = spark.createDataFrame([(year_10000 + i * 3_600_000,) for i in range(2)], "ms long")
    assert hours.select(F.count_distinct(millis_to_timestamp(F.col("ms")))).first()[0] == 2


def test_reading_times_with_long_fractions(spark):
    from eventide.functions.times import parse_reading_time

    text = spark.createDataFrame([("2026-03-02 06:00:00.123456789012",)], "t string")
    assert text.select(parse_reading_time(F.col("t")).cast("string")).first()[0] == "2026-03-02 06:00:00.123456"
