"""Congestion episodes against a plain walk through each sensor's readings."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from eventide.plans.congestion import episodes, slow_runs

START = datetime(2026, 3, 1, 22)


def walked(readings):
    found = []
    by_sensor = defaultdict(lambda: defaultdict(list))
    for lane, minute, speed in readings:
        by_sensor[lane][minute].append(speed)
    for lane, moments in by_sensor.items():
        run = []
        for minute in [*sorted(moments), None]:
            if minute is not None and max(moments[minute]) < 30:
                run.append(minute)
            elif run:
                speeds = [s for m in run for s in moments[m]]
                found.append((f"45.0,0.0,H,N,{lane}", run[0], run[-1], len(speeds), min(speeds), round(sum(speeds) / len(speeds), 9)))
                run = []
    return sorted(found)


# Readings made up for the test: (lane, minute after 22:00, speed).
DAY = 24 * 60
CASES = {
    "over midnight and a day of silence": [(1, 100, 10), (1, 119, 12), (1, 121, 14), (1, 2 * DAY + 5, 8), (1, 2 * DAY + 6, 50)],
    "a free day between": [(1, 100, 10), (1, DAY, 60), (1, DAY + 1, 20), (1, DAY + 2, 60), (1, 2 * DAY, 10)],
    "a wholly free day between": [(1, 100, 10), (1, DAY, 60), (1, 2 * DAY, 10)],
    "equal times": [(1, 5, 10), (1, 5, 40), (1, 6, 10), (1, 7, 29.9), (1, 7, 1), (1, 8, 30), (2, 5, 1)],
    "all slow for days": [(3, i * 300, 5 + i % 7) for i in range(40)],
    "never slow": [(4, i, 30) for i in range(5)],
    "many": [(i % 3, i * 7 % 9000, (i * i) % 47) for i in range(6000)],
}


@pytest.mark.parametrize("name", CASES)
def test_episodes_equal_a_plain_walk(spark, name):
    readings = CASES[name]
    rows = [(START + timedelta(minutes=m), 45.0, -0.0 if m % 2 else 0.0, "H", "N", lane, float(speed)) for lane, m, speed in readings]
    schema = "timestamp timestamp, latitude double, longitude double, highway string, direction string, lane long, speed double"
    found = episodes(slow_runs(spark.createDataFrame(rows, schema).repartition(4))).collect()
    minutes = [[(t - START).total_seconds() / 60 for t in (r.episode_start, r.episode_end)] for r in found]
    assert sorted((r.sensorId, *m, r.readings, r.min_speed, round(r.mean_speed, 9)) for r, m in zip(found, minutes)) == walked(readings)
