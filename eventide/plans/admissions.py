"""Hospital-admission jobs: admissions per fixed window within a time range,
per day and age band, and the line-quality views.

Range bounds are strict on both sides, compared on the integer milliseconds
of each line, so the filter runs before any timestamp is built. Windows are
epoch-aligned buckets computed by arithmetic; empty windows give no row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.csv import csv_fields_sql as _csv_sql
from eventide.functions.numbers import strict_integer_sql as _int_sql
from eventide.functions.times import (
    MILLIS_PER_MINUTE,
    bucket_start_millis,
    millis_to_timestamp,
    parse_minute,
    window_label,
    window_start_text,
)
from eventide.operators.partitions import range_partition_id
from eventide.operators.records import ACCEPTED, parse_admission_lines
from eventide.operators.schema import TableSchema
from eventide.session import run_folder, run_suffix, shared_root, use_utc
from eventide.sinks.tables import CREATE_NEVER, WRITE_APPEND, WRITE_TRUNCATE, write_table
from eventide.sources.tables import TableRef, read_parquet_table, read_table

DEFAULT_START = "1970-01-01-00-00"
DEFAULT_STOP = "2100-01-01-00-00"
DEFAULT_WINDOW_MINUTES = 60
ADMISSIONS_TABLE_SCHEMA = TableSchema.of(
    ("hour_window", "STRING"), ("total_admissions", "INTEGER"), ("window_start", "STRING")
)
REGISTER_SCHEMA = TableSchema.of(
    ("id", "STRING", "REQUIRED"), ("name", "STRING"), ("age", "INTEGER"), ("admission_timestamp", "DOUBLE"), ("lines", "INTEGER")
)
QUARANTINE_SCHEMA = TableSchema.of(
    ("file_name", "STRING"), ("line_no", "INTEGER"), ("id", "STRING"), ("name", "STRING"), ("age", "INTEGER"), ("admission_timestamp", "DOUBLE")
)
# Age bands as integer-range partitions: [0, 110) in steps of 10.
AGE_BAND_START, AGE_BAND_END, AGE_BAND_STEP = 0, 110, 10


def admission_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_parquet_table(spark, tables_dir, "admission_lines")


def admissions_per_window(
    accepted: DataFrame,
    start: str = DEFAULT_START,
    stop: str = DEFAULT_STOP,
    window_minutes: int = DEFAULT_WINDOW_MINUTES,
    include_start: bool = False,
) -> DataFrame:
    """Count accepted admissions strictly between ``start`` and ``stop``
    (``yyyy-MM-dd-HH-mm``, UTC) per epoch-aligned window of ``window_minutes``.

    ``include_start`` keeps a row exactly on ``start``, so back-to-back ranges
    do not lose the row on their seam."""
    if window_minutes <= 0:
        raise ValueError("window_minutes must be positive")
    start_ms, stop_ms = parse_minute(start), parse_minute(stop)
    size_ms = window_minutes * MILLIS_PER_MINUTE
    after_start = F.col("event_ms") >= start_ms if include_start else F.col("event_ms") > start_ms
    kept = accepted.where(after_start & (F.col("event_ms") < stop_ms))
    counts = kept.groupBy(bucket_start_millis(F.col("event_ms"), size_ms).alias("start_ms")).agg(
        F.count(F.lit(1)).alias("total_admissions")
    )
    start_ts = millis_to_timestamp(F.col("start_ms"))
    return counts.select(
        window_label(start_ts).alias("hour_window"),
        F.col("total_admissions"),
        window_start_text(start_ts).alias("window_start"),
    )


def hourly_admissions(
    spark: SparkSession,
    lines: DataFrame,
    target: TableRef,
    start: str = DEFAULT_START,
    stop: str = DEFAULT_STOP,
    window_minutes: int = DEFAULT_WINDOW_MINUTES,
) -> DataFrame:
    """Admissions per window appended to ``target``, which must already exist
    (a missing table or dataset fails the job). Returns the appended rows.

    The counts (one row per window) are checkpointed to the shared folder
    first, so the append and the returned rows read them instead of parsing
    the lines again."""
    use_utc(spark)
    shared_root(spark)
    parsed = parse_admission_lines(lines)
    counts = admissions_per_window(parsed.accepted, start, stop, window_minutes).checkpoint(eager=True)
    write_table(counts, target, ADMISSIONS_TABLE_SCHEMA, create=CREATE_NEVER, write=WRITE_APPEND)
    parsed.log_rejected(target.name)
    return counts


def register_admissions(lines: DataFrame, register: TableRef, quarantine: TableRef) -> DataFrame:
    """Replace ``register`` by one row per admission id whose accepted lines agree
    in name, age and time, and ``quarantine`` by all lines of the other ids and of
    the empty one. Returns the register.

    Ids are compared by the least and greatest of each value, so an id with very
    many lines is combined before the shuffle."""
    spark = lines.sparkSession
    use_utc(spark)
    folder = run_folder(spark, "admission_register")
    parsed = parse_admission_lines(lines)
    parsed.accepted.select(*QUARANTINE_SCHEMA.names).write.parquet(f"{folder}/lines")
    parsed.log_rejected(register.name)
    accepted = spark.read.parquet(f"{folder}/lines")

    values = ["name", "age", "admission_timestamp"]
    bounds = [bound(v).alias(f"{name}_{v}") for v in values for name, bound in (("least", F.min), ("greatest", F.max))]
    agrees = F.lit(True)
    for v in values:
        agrees = agrees & (F.col(f"least_{v}") == F.col(f"greatest_{v}"))
    ids = accepted.filter("id != ''").groupBy("id").agg(F.count(F.lit(1)).alias("lines"), *bounds).withColumn("agrees", agrees)
    ids.write.parquet(f"{folder}/ids")
    ids = spark.read.parquet(f"{folder}/ids")

    held_back = accepted.join(ids.filter("not agrees"), "id", "left_semi").unionByName(accepted.filter("id = ''"))
    write_table(held_back, quarantine, QUARANTINE_SCHEMA, write=WRITE_TRUNCATE)
    clean = ids.filter("agrees").select("id", *[F.col(f"least_{v}").alias(v) for v in values], "lines")
    write_table(clean, register, REGISTER_SCHEMA, write=WRITE_TRUNCATE)
    return read_table(spark, register)


# --- jobs over a folder of tables ------------------------------------------


def admission_register_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    database = f"hospital_{run_suffix()}"
    tables = [TableRef("eventide", database, name) for name in ("admission_register", "admission_quarantine")]
    return register_admissions(admission_lines(spark, tables_dir), *tables)


def parse_admissions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed admission records of every accepted line, repeats kept."""
    use_utc(spark)
    accepted = parse_admission_lines(admission_lines(spark, tables_dir)).accepted
    return accepted.select("id", "name", "age", "admission_timestamp")


def admission_line_rejects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected admission lines with file and line number, exactly as read."""
    use_utc(spark)
    return parse_admission_lines(admission_lines(spark, tables_dir)).rejected.select("file_name", "line_no", "value")


def daily_admissions_in_range_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Admissions per UTC day of the week 2026-03-08 to 2026-03-15, bounds excluded."""
    use_utc(spark)
    accepted = parse_admission_lines(admission_lines(spark, tables_dir)).accepted
    return admissions_per_window(accepted, "2026-03-08-00-00", "2026-03-15-00-00", 1440)


def admission_parse_counts_by_file_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, accepted and rejected admission lines per file, to watch the
    quality of each export."""
    use_utc(spark)
    classified = parse_admission_lines(admission_lines(spark, tables_dir)).classified
    return classified.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col(ACCEPTED)).alias("accepted"),
        F.count_if(~F.col(ACCEPTED)).alias("rejected"),
    )


def daily_admissions_by_age_band_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Admissions per UTC day and ten-year age band (``__UNPARTITIONED__`` for
    ages outside [0, 110))."""
    use_utc(spark)
    accepted = parse_admission_lines(admission_lines(spark, tables_dir)).accepted
    banded = accepted.select(
        F.to_date(millis_to_timestamp(F.col("event_ms"))).alias("admission_date"),
        range_partition_id(F.col("age"), AGE_BAND_START, AGE_BAND_END, AGE_BAND_STEP).alias("age_band"),
    )
    return banded.groupBy("admission_date", "age_band").agg(F.count(F.lit(1)).alias("admissions"))


# --- reference SQL (DuckDB, over a view named admission_lines) ------------


CLASSIFIED_ADMISSION_LINES_SQL = f"""
WITH split AS (SELECT file_name, line_no, value, {_csv_sql('value')} AS f FROM admission_lines),
typed AS (
  SELECT file_name, line_no, value, f[1] AS id, f[2] AS name,
         {_int_sql('f[3]')} AS age, {_int_sql('f[4]')} AS ms
  FROM split),
classified AS (SELECT *, age IS NOT NULL AND ms IS NOT NULL AS ok FROM typed),
accepted AS (SELECT * FROM classified WHERE ok)
"""


def admissions_per_window_sql(start_ms: int, stop_ms: int, size_ms: int) -> str:
    return CLASSIFIED_ADMISSION_LINES_SQL + f"""
SELECT strftime(epoch_ms(w), '%Y-%m-%d-%H-%M') AS hour_window, count(*) AS total_admissions,
       strftime(epoch_ms(w), '%Y-%m-%d %H:%M:%S') AS window_start
FROM (SELECT CAST(floor(ms / {size_ms}.0) AS BIGINT) * {size_ms} AS w FROM accepted
      WHERE ms > {start_ms} AND ms < {stop_ms})
GROUP BY w"""


HOURLY_ADMISSIONS_SQL = admissions_per_window_sql(parse_minute(DEFAULT_START), parse_minute(DEFAULT_STOP), 3_600_000)
DAILY_ADMISSIONS_IN_RANGE_SQL = admissions_per_window_sql(
    parse_minute("2026-03-08-00-00"), parse_minute("2026-03-15-00-00"), 86_400_000
)
DAILY_ADMISSIONS_BY_AGE_BAND_SQL = CLASSIFIED_ADMISSION_LINES_SQL + """
SELECT CAST(epoch_ms(ms) AS DATE) AS admission_date,
       CASE WHEN age >= 0 AND age < 110 THEN CAST(CAST(floor(age / 10.0) AS BIGINT) * 10 AS VARCHAR)
            ELSE '__UNPARTITIONED__' END AS age_band,
       count(*) AS admissions
FROM accepted GROUP BY ALL"""
ADMISSIONS_SQL = CLASSIFIED_ADMISSION_LINES_SQL + """
SELECT id, name, age, CAST(ms AS DOUBLE) / 1000.0 AS admission_timestamp FROM accepted"""
ADMISSION_LINE_REJECTS_SQL = CLASSIFIED_ADMISSION_LINES_SQL + """
SELECT file_name, line_no, value FROM classified WHERE NOT ok"""
ADMISSION_PARSE_COUNTS_SQL = CLASSIFIED_ADMISSION_LINES_SQL + """
SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE ok) AS accepted,
       count(*) FILTER (WHERE NOT ok) AS rejected
FROM classified GROUP BY file_name"""

ADMISSION_REGISTER_SQL = CLASSIFIED_ADMISSION_LINES_SQL + """
SELECT id, min(name) AS name, min(age) AS age, CAST(min(ms) AS DOUBLE) / 1000.0 AS admission_timestamp, count(*) AS lines
FROM accepted WHERE id <> '' GROUP BY id HAVING min(name) = max(name) AND min(age) = max(age) AND min(ms) = max(ms)"""
