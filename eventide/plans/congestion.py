"""Congestion episodes: when traffic at a lane sensor was slow, and how slow.

An episode is a longest run of slow moments in the order of reading time. A
Python table function walks through the readings of one sensor and day and
returns the day's runs, of which there may be none or many. Runs that touch
midnight are then joined to those of the sensor's next day with readings, so an
episode may last for weeks, yet no task ever holds more than one day of a sensor.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.operators.records import distinct_messages, parse_lane_messages
from eventide.plans.lanes import CLASSIFIED_LANE_MESSAGES_SQL, lane_messages, with_sensor_id
from eventide.session import run_folder, use_utc

SLOW_BELOW = 30.0
RUNS = (
    "sensorId string, day long, first_us long, last_us long, readings long, min_speed double, total_speed double, "
    "from_start boolean, to_end boolean"
)


class SlowRuns:
    """Runs of slow moments among one sensor's readings of one day, given in time
    order. Readings of the same time form one moment, slow if all of them are.

    ``from_start`` and ``to_end`` tell whether a run holds the day's first and last
    moment. A day that begins and ends with free traffic also returns a row
    without times, so that the days around it aren't joined."""

    def __init__(self) -> None:
        self.moment: list | None = None  # time, readings, least, greatest and total speed
        self.run: list | None = None  # first and last time, readings, least and total speed, from_start
        self.moments = 0
        self.touches_border = False
        self.key: tuple = ()

    def _settle(self) -> Iterator[tuple]:
        """Add the finished moment to the run, or end the run before it."""
        time, readings, least, greatest, total = self.moment
        self.moments += 1
        if greatest >= SLOW_BELOW:
            if self.run:
                yield (*self.run, False)
            self.run = None
        elif self.run:
            first, _, held, lowest, speeds, from_start = self.run
            self.run = [first, time, held + readings, min(lowest, least), speeds + total, from_start]
        else:
            self.run = [time, time, readings, least, total, self.moments == 1]

    def _table(self, runs: list[tuple]) -> pa.Table:
        self.touches_border |= any(run[-1] or run[-2] for run in runs)
        schema = pa.schema([
            ("sensorId", pa.string()), ("day", pa.int64()), ("first_us", pa.int64()), ("last_us", pa.int64()), ("readings", pa.int64()),
            ("min_speed", pa.float64()), ("total_speed", pa.float64()), ("from_start", pa.bool_()), ("to_end", pa.bool_()),
        ])
        return pa.Table.from_pylist([dict(zip(schema.names, (*self.key, *run))) for run in runs], schema=schema)

    def eval(self, readings: pa.RecordBatch) -> Iterator[pa.Table]:
        self.key = readings["sensorId"][0].as_py(), readings["day"][0].as_py()
        done: list[tuple] = []
        for time, speed in zip(readings["time_us"].to_pylist(), readings["speed"].to_pylist()):
            if self.moment and self.moment[0] == time:
                _, held, least, greatest, total = self.moment
                self.moment = [time, held + 1, min(least, speed), max(greatest, speed), total + speed]
                continue
            if self.moment:
                done += self._settle()
            self.moment = [time, 1, speed, speed, speed]
        if done:
            yield self._table(done)

    def terminate(self) -> Iterator[pa.Table]:
        done = [*self._settle()] if self.moment else []
        if self.run:
            done.append((*self.run, True))
        if done:
            yield self._table(done)
        if self.moment and not self.touches_border:
            yield self._table([(None, None, 0, None, None, False, False)])


def slow_runs(readings: DataFrame) -> DataFrame:
    """``SlowRuns`` of every sensor and UTC day."""
    day = F.unix_date(F.to_date("timestamp")).cast("bigint")
    rows = with_sensor_id(readings).select("sensorId", day.alias("day"), F.unix_micros("timestamp").alias("time_us"), "speed")
    find_runs = F.arrow_udtf(SlowRuns, returnType=RUNS)
    return find_runs(rows.asTable().partitionBy("sensorId", "day").orderBy("time_us"))


def episodes(runs: DataFrame) -> DataFrame:
    """Runs that meet at midnight joined to one episode. Only the runs at a day's
    borders are compared, a few rows per sensor and day; all others are episodes
    as they are."""
    at_border = F.col("from_start") | F.col("to_end") | F.col("first_us").isNull()
    in_order = Window.partitionBy("sensorId").orderBy("day", "first_us")
    goes_on = F.col("from_start") & F.coalesce(F.lag("to_end").over(in_order), F.lit(False))
    joined = (
        runs.filter(at_border)
        .withColumn("starts", (~goes_on).cast("int"))
        .withColumn("episode", F.sum("starts").over(in_order))
        .groupBy("sensorId", "episode")
        .agg(*[how(name).alias(name) for name, how in (
            ("first_us", F.min), ("last_us", F.max), ("readings", F.sum), ("min_speed", F.min), ("total_speed", F.sum)
        )])
        .filter("first_us is not null")
        .drop("episode")
    )
    found = joined.unionByName(runs.filter(~at_border).select(*joined.columns))
    return found.select(
        "sensorId",
        F.timestamp_micros("first_us").alias("episode_start"),
        F.timestamp_micros("last_us").alias("episode_end"),
        "readings",
        "min_speed",
        (F.col("total_speed") / F.col("readings")).alias("mean_speed"),
    )


def congestion_episodes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every time that a lane sensor measured nothing but speeds below 30."""
    use_utc(spark)
    readings = distinct_messages(parse_lane_messages(lane_messages(spark, tables_dir)).accepted)
    folder = run_folder(spark, "congestion_episodes")
    slow_runs(readings).write.parquet(folder)
    return episodes(spark.read.parquet(folder))


CONGESTION_EPISODES_SQL = CLASSIFIED_LANE_MESSAGES_SQL + """
, moments AS (SELECT sensor_id, ts, count(*) AS n, min(speed) AS low, sum(speed) AS total, max(speed) < 30 AS slow FROM readings GROUP BY ALL),
runs AS (SELECT *, count(*) FILTER (NOT slow) OVER (PARTITION BY sensor_id ORDER BY ts) AS run FROM moments)
SELECT sensor_id AS sensorId, min(ts) AS episode_start, max(ts) AS episode_end, CAST(sum(n) AS BIGINT) AS readings,
       min(low) AS min_speed, sum(total) / sum(n) AS mean_speed
FROM runs WHERE slow GROUP BY sensor_id, run"""
