"""Lane-sensor jobs over topic messages: typed readings and their rejects,
sliding-window mean speeds per sensor and per highway, hourly speed
statistics, and a clustered store of readings.

Messages may be redelivered; a message id counts once. Copies are exact, so
the plan drops them with one aggregate on the id (pre-combined map-side)
after parsing, on the narrow typed rows. Windows default to 60 s every 30 s
on publish time: 60 minutes of traffic replayed 60 times faster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.numbers import finite_double_sql as _dec_sql
from eventide.functions.numbers import shortest_decimal
from eventide.operators.records import (
    READING_COLUMNS,
    SENSOR_COLUMNS,
    distinct_messages,
    parse_lane_messages,
)
from eventide.operators.windows import scaled_window_millis, time_window, window_bounds
from eventide.session import run_folder, use_utc
from eventide.sources.tables import read_parquet_table

DEFAULT_AVERAGING_MINUTES = 60.0
DEFAULT_SPEEDUP = 60.0
CLUSTER_COLUMNS = ("highway", "direction", "lane")
OUTPUT_COLUMNS = ("timestamp", *SENSOR_COLUMNS, "speed", "sensorId")


def lane_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_parquet_table(spark, tables_dir, "lane_messages")


def sensor_id() -> Column:
    """``latitude,longitude,highway,direction,lane`` with numbers in shortest
    round-trip decimal form."""
    place = [shortest_decimal(F.col(c)) for c in ("latitude", "longitude")]
    return F.concat_ws(",", *[F.coalesce(p, F.lit("")) for p in (*place, "highway", "direction", F.col("lane").cast("string"))])


def with_sensor_id(readings: DataFrame) -> DataFrame:
    """Adds ``sensorId`` as a key to group by: 0.0 and -0.0 are one place."""
    return readings.withColumns({c: F.col(c) + F.lit(0.0) for c in ("latitude", "longitude")}).withColumn("sensorId", sensor_id())


def valid_readings(messages: DataFrame) -> DataFrame:
    """One typed reading per distinct valid message id."""
    return distinct_messages(parse_lane_messages(messages).accepted)


def invalid_messages(messages: DataFrame) -> DataFrame:
    """One row per distinct message id whose payload is not a valid reading."""
    return distinct_messages(parse_lane_messages(messages).rejected)


def windowed_sensor_speeds(
    readings: DataFrame,
    size_ms: int,
    slide_ms: int,
    time_col: str = "publish_time",
) -> DataFrame:
    """Mean speed and reading count per sensor and sliding window."""
    return sensor_speeds_by(readings, time_window(time_col, size_ms, slide_ms))


def sensor_speeds_by(readings: DataFrame, window: Column | str) -> DataFrame:
    per_window = readings.groupBy(window, *SENSOR_COLUMNS).agg(
        F.avg("speed").alias("speed"), F.count(F.lit(1)).alias("readings")
    )
    return window_bounds(per_window)


def speed_rows(windowed: DataFrame, stamp: Column) -> DataFrame:
    """Output rows of the speeds table: a stamp, the sensor fields, the mean
    speed and the sensor id."""
    return windowed.select(stamp.alias("timestamp"), *SENSOR_COLUMNS, "speed", sensor_id().alias("sensorId"))


def default_window_millis() -> tuple[int, int]:
    return scaled_window_millis(DEFAULT_AVERAGING_MINUTES, DEFAULT_SPEEDUP)


# --- jobs over a folder of tables ------------------------------------------


def parse_lane_readings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed readings, one per distinct valid message id."""
    use_utc(spark)
    return valid_readings(lane_messages(spark, tables_dir)).select("message_id", "publish_time", *READING_COLUMNS)


def lane_message_rejects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages whose payload is not a valid reading, one per message id."""
    use_utc(spark)
    return invalid_messages(lane_messages(spark, tables_dir)).select("message_id", "publish_time", "value")


def average_speeds_backfill_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sliding-window mean speed per sensor over stored messages, stamped with
    the window end so that a rerun gives the same rows."""
    use_utc(spark)
    size_ms, slide_ms = default_window_millis()
    windowed = windowed_sensor_speeds(valid_readings(lane_messages(spark, tables_dir)), size_ms, slide_ms)
    return speed_rows(windowed, F.col("window_end"))


def scaled_average_speeds_job(
    spark: SparkSession, tables_dir: str, averaging_minutes: float = 60.0, speedup: float = 30.0
) -> DataFrame:
    """Mean speed per sensor over windows sized for a replay speed-up."""
    use_utc(spark)
    size_ms, slide_ms = scaled_window_millis(averaging_minutes, speedup)
    windowed = windowed_sensor_speeds(valid_readings(lane_messages(spark, tables_dir)), size_ms, slide_ms)
    return windowed.select(sensor_id().alias("sensorId"), "window_start", "window_end", "speed", "readings")


def highway_average_speeds_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean speed per highway and direction over all lanes, per sliding window."""
    use_utc(spark)
    size_ms, slide_ms = default_window_millis()
    # Copies are removed from the columns in use only, which is what is shuffled.
    accepted = parse_lane_messages(lane_messages(spark, tables_dir)).accepted
    readings = distinct_messages(accepted.select("message_id", "publish_time", "highway", "direction", "speed"))
    per_window = readings.groupBy("highway", "direction", time_window("publish_time", size_ms, slide_ms)).agg(
        F.avg("speed").alias("speed"), F.count(F.lit(1)).alias("readings")
    )
    return window_bounds(per_window).select(
        "highway", "direction", "window_start", "window_end", "speed", "readings"
    )


def hourly_sensor_speeds_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, min and max speed per sensor per UTC hour of the reading time."""
    use_utc(spark)
    readings = valid_readings(lane_messages(spark, tables_dir))
    hourly = readings.groupBy(*SENSOR_COLUMNS, F.date_trunc("hour", "timestamp").alias("window_start")).agg(
        F.avg("speed").alias("speed"),
        F.min("speed").alias("min_speed"),
        F.max("speed").alias("max_speed"),
        F.count(F.lit(1)).alias("readings"),
    )
    return hourly.select(sensor_id().alias("sensorId"), "window_start", "speed", "min_speed", "max_speed", "readings")


# Percentiles are off by at most one rank in this many.
PERCENTILE_ACCURACY = 10_000


def reading_delay_percentiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many seconds readings take to reach the topic, per highway and hour
    of publishing, to choose the delay that a stream should allow."""
    use_utc(spark)
    accepted = parse_lane_messages(lane_messages(spark, tables_dir)).accepted
    readings = distinct_messages(accepted.select("message_id", "publish_time", "highway", "timestamp"))
    delay = F.unix_micros("publish_time") - F.unix_micros("timestamp")
    hourly = readings.groupBy("highway", F.date_trunc("hour", "publish_time").alias("window_start")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.percentile_approx(delay, [0.5, 0.95, 0.99], PERCENTILE_ACCURACY).alias("p"),
        F.max(delay).alias("longest"),
    )
    places = [(F.get("p", i) / 1e6).alias(name) for i, name in enumerate(("p50", "p95", "p99"))]
    return hourly.select("highway", "window_start", "readings", *places, (F.col("longest") / 1e6).alias("max_delay"))


# Rows per clustered file; a task writing a wide range rolls over to a new
# (still sorted, narrower) file instead of growing one without bound.
CLUSTER_FILE_ROWS = 5_000_000


def cluster_readings(readings: DataFrame, output_dir: str) -> None:
    """Write readings so each file is sorted by highway, direction and lane.

    Range partitioning on the cluster columns gives every file a narrow
    min/max span, so filters on them skip files and row groups. The message id
    is the last range key: a hot sensor is split over several ranges instead
    of landing in one task. The number of ranges follows the session's
    shuffle partitions, and files are capped in rows."""
    keys = [*CLUSTER_COLUMNS, "message_id"]
    clustered = readings.repartitionByRange(*keys).sortWithinPartitions(*keys)
    clustered.write.option("maxRecordsPerFile", CLUSTER_FILE_ROWS).parquet(output_dir)


def cluster_lane_readings_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Distinct valid readings stored clustered by highway, direction, lane; read back."""
    use_utc(spark)
    output_dir = output_dir or run_folder(spark, "cluster_lane_readings")
    readings = valid_readings(lane_messages(spark, tables_dir)).select("message_id", "publish_time", *READING_COLUMNS)
    cluster_readings(readings, output_dir)
    return spark.read.parquet(output_dir)


# --- reference SQL (DuckDB, over a view named lane_messages) --------------


CLASSIFIED_LANE_MESSAGES_SQL = f"""
WITH messages AS (SELECT DISTINCT message_id, publish_time, value FROM lane_messages),
split AS (SELECT *, string_split(value, ',') AS f FROM messages),
typed AS (
  SELECT message_id, make_timestamp(epoch_us(publish_time)) AS publish_time, value,
         CASE WHEN regexp_full_match(f[1], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(?:\\.[0-9]+)?')
              THEN TRY_CAST(f[1] AS TIMESTAMP) END AS ts,
         {_dec_sql('f[2]')} AS latitude, {_dec_sql('f[3]')} AS longitude, f[4] AS highway, f[5] AS direction,
         CASE WHEN regexp_full_match(f[6], '[+-]?[0-9]+') THEN TRY_CAST(f[6] AS BIGINT) END AS lane,
         {_dec_sql('f[7]')} AS speed
  FROM split),
classified AS (
  SELECT *, coalesce(ts IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
                     AND lane IS NOT NULL AND speed IS NOT NULL, false) AS ok
  FROM typed),
readings AS (
  SELECT *, epoch_us(publish_time) AS publish_us,
         concat_ws(',', CAST(latitude AS VARCHAR), CAST(longitude AS VARCHAR), highway, direction,
                   CAST(lane AS VARCHAR)) AS sensor_id
  FROM classified WHERE ok)
"""


def _sliding(size_ms: int, slide_ms: int) -> str:
    """Readings repeated once per window holding their publish time."""
    windows = -(-size_ms // slide_ms)
    return f"""(SELECT r.*, (publish_us // {slide_ms * 1000} - k) * {slide_ms} AS ws
       FROM readings r, range(0, {windows + 1}) t(k))
  WHERE publish_us >= ws * 1000 AND publish_us < (ws + {size_ms}) * 1000"""


PARSE_LANE_READINGS_SQL = CLASSIFIED_LANE_MESSAGES_SQL + """
SELECT message_id, publish_time, ts AS timestamp, latitude, longitude, highway, direction, lane, speed
FROM readings"""
LANE_MESSAGE_REJECTS_SQL = CLASSIFIED_LANE_MESSAGES_SQL + """
SELECT message_id, publish_time, value FROM classified WHERE NOT ok"""
AVERAGE_SPEEDS_BACKFILL_SQL = CLASSIFIED_LANE_MESSAGES_SQL + f"""
SELECT epoch_ms(ws + 60000) AS timestamp, latitude, longitude, highway, direction, lane,
       avg(speed) AS speed, sensor_id AS sensorId
FROM {_sliding(60_000, 30_000)}
GROUP BY ws, latitude, longitude, highway, direction, lane, sensor_id"""
SENSOR_WINDOW_SPEEDS_SQL = CLASSIFIED_LANE_MESSAGES_SQL + f"""
SELECT sensor_id AS sensorId, epoch_ms(ws) AS window_start, epoch_ms(ws + 60000) AS window_end,
       avg(speed) AS speed
FROM {_sliding(60_000, 30_000)}
GROUP BY ws, sensor_id"""
SCALED_AVERAGE_SPEEDS_SQL = CLASSIFIED_LANE_MESSAGES_SQL + f"""
SELECT sensor_id AS sensorId, epoch_ms(ws) AS window_start, epoch_ms(ws + 120000) AS window_end,
       avg(speed) AS speed, count(*) AS readings
FROM {_sliding(120_000, 60_000)}
GROUP BY ws, sensor_id"""
HIGHWAY_AVERAGE_SPEEDS_SQL = CLASSIFIED_LANE_MESSAGES_SQL + f"""
SELECT highway, direction, epoch_ms(ws) AS window_start, epoch_ms(ws + 60000) AS window_end,
       avg(speed) AS speed, count(*) AS readings
FROM {_sliding(60_000, 30_000)}
GROUP BY highway, direction, ws"""
HOURLY_SENSOR_SPEEDS_SQL = CLASSIFIED_LANE_MESSAGES_SQL + f"""
SELECT sensor_id AS sensorId, date_trunc('hour', ts) AS window_start, avg(speed) AS speed,
       min(speed) AS min_speed, max(speed) AS max_speed, count(*) AS readings
FROM readings GROUP BY sensor_id, date_trunc('hour', ts)"""
SENSOR_MESSAGE_COUNTS_SQL = CLASSIFIED_LANE_MESSAGES_SQL + """
SELECT sensor_id AS sensorId, epoch_ms(publish_us // 60000000 * 60000) AS window_start,
       count(*) AS messages
FROM readings GROUP BY ALL"""
DISTINCT_MESSAGES_SQL = """
SELECT DISTINCT message_id, make_timestamp(epoch_us(publish_time)) AS publish_time, value FROM lane_messages"""
READING_DELAYS_SQL = CLASSIFIED_LANE_MESSAGES_SQL + """
SELECT highway, date_trunc('hour', publish_time) AS window_start, list((publish_us - epoch_us(ts)) / 1e6 ORDER BY publish_us - epoch_us(ts)) AS delays
FROM readings GROUP BY ALL"""
BLOCKED_LANES_SQL = CLASSIFIED_LANE_MESSAGES_SQL + f"""
, speeds AS (SELECT ws, latitude, longitude, highway, direction, lane, sensor_id, avg(speed) AS speed FROM {_sliding(60_000, 30_000)} GROUP BY ALL)
SELECT epoch_ms(a.ws) AS window_start, a.sensor_id AS sensorId, b.sensor_id AS neighbour_id, a.speed, b.speed AS neighbour_speed
FROM speeds a JOIN speeds b USING (ws, latitude, longitude, highway, direction)
WHERE abs(a.lane - b.lane) = 1 AND a.speed < b.speed / 2"""
LATEST_READINGS_SQL = CLASSIFIED_LANE_MESSAGES_SQL + """
SELECT sensor_id AS sensorId, latitude, longitude, highway, direction, lane, ts AS timestamp, publish_time, speed
FROM readings QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY ts DESC, publish_time DESC, message_id DESC) = 1"""
