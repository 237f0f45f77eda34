"""Ward-census jobs: totals per hospital and day, the latest report per ward
and day, table and query sources, exports, partitioned layouts and keyed
round trips.

Functions named ``*_job`` take ``(spark, tables_dir)`` and read the
``ward_census`` Parquet table of that folder.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.operators.aggregates import latest_per_key
from eventide.operators.partitions import (
    INGESTION_TIME,
    day_partition_id,
    ingestion_day,
    range_partition_id,
)
from eventide.session import run_folder, run_suffix, use_utc
from eventide.sinks.export import (
    export_csv,
    export_parquet_shards,
    export_sequence_files,
    import_sequence_files,
    read_exported_csv,
)
from eventide.sinks.layout import write_partitioned_files
from eventide.sinks.tables import insert_select
from eventide.sources.tables import TableRef, read_parquet_table, read_query, register_folder_tables

CENSUS_SCHEMA = T.StructType(
    [
        T.StructField("report_id", T.LongType()),
        T.StructField("ward_id", T.LongType()),
        T.StructField("hospital", T.StringType()),
        T.StructField("count_date", T.DateType()),
        T.StructField("patient_count", T.LongType()),
        T.StructField("recorded_at", T.TimestampType()),
    ]
)
CENSUS_COLUMNS = [f.name for f in CENSUS_SCHEMA.fields]
# Days that get their own partition; others go to __UNPARTITIONED__.
DAY_PARTITION_START, DAY_PARTITION_END = date(2025, 1, 1), date(2027, 1, 1)
# Integer-range partitions of patient_count: [0, 100) in steps of 10.
COUNT_RANGE_START, COUNT_RANGE_END, COUNT_RANGE_STEP = 0, 100, 10
SHARD_MAX_ROWS = 5_000
# Levels of the monthly report by the columns left out, one bit each.
REPORT_LEVELS = {0b000: "ward", 0b001: "hospital", 0b011: "month", 0b111: "all"}
PATIENT_COUNT_QUERY = "SELECT patient_count FROM ward_census"


def ward_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_parquet_table(spark, tables_dir, "ward_census").select(*CENSUS_COLUMNS)


def daily_totals(census: DataFrame) -> DataFrame:
    """Reports and summed patients per exact hospital string and count date."""
    return census.groupBy("hospital", "count_date").agg(
        F.count(F.lit(1)).alias("reports"), F.sum("patient_count").alias("patients")
    )


def monthly_totals(census: DataFrame) -> DataFrame:
    """Reports and summed patients per calendar month of count_date."""
    return census.groupBy(F.trunc("count_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("reports"), F.sum("patient_count").alias("patients")
    )


def latest_reports(census: DataFrame) -> DataFrame:
    """Per ward and day, the report recorded last (ties: the greatest report id)."""
    latest = latest_per_key(census, ["ward_id", "count_date"], ["recorded_at", "report_id"])
    return latest.select("ward_id", "count_date", "report_id", "hospital", "patient_count", "recorded_at")


def with_day_partition(census: DataFrame) -> DataFrame:
    return census.withColumn(
        "partition_id", day_partition_id(F.col("count_date"), DAY_PARTITION_START, DAY_PARTITION_END)
    )


def write_day_partitioned(census: DataFrame, folder: str) -> None:
    """One partition per day and the two special ones. Each holds a directory
    per ``count_date``, so that a filter on the date itself selects what is
    read, also among the dates outside the daily range."""
    write_partitioned_files(with_day_partition(census), folder, "partition_id", "count_date")


def read_day_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    """A folder written by :func:`write_day_partitioned`."""
    schema = T.StructType(CENSUS_SCHEMA.fields + [T.StructField("partition_id", T.StringType())])
    return spark.read.schema(schema).parquet(folder).select(*schema.names)


def restatements_per_hospital(census: DataFrame) -> DataFrame:
    """Per hospital: dated ward-days, their reports, and the reports beyond the
    first of each ward-day. A hospital spelt with other case or spaces is the
    same one; reports without a date restate nothing and are left out."""
    name = F.trim(F.regexp_replace(F.upper("hospital"), " +", " "))
    per_day = census.filter("count_date is not null").groupBy("ward_id", "count_date").agg(
        F.min(name).alias("hospital"), F.count(F.lit(1)).alias("n")
    )
    return per_day.groupBy("hospital").agg(
        F.count(F.lit(1)).alias("ward_days"),
        F.sum("n").alias("reports"),
        F.sum(F.col("n") - 1).alias("restatements"),
    )


def monthly_report(latest: DataFrame) -> DataFrame:
    """Patient-days per ward, hospital and month, per hospital and month, per month,
    and overall: one ``rollup``, whose grouping id tells subtotals from groups of
    reports without a date. Hospital names that differ in case or spaces are one."""
    name = F.trim(F.regexp_replace(F.lower("hospital"), r"(?U)\s+", " "))
    usable = F.coalesce(F.col("patient_count") >= 0, F.lit(False))
    rows = latest.select(F.to_date(F.trunc("count_date", "month")).alias("month"), name.alias("hospital"), "ward_id", "patient_count")
    totals = rows.rollup("month", "hospital", "ward_id").agg(
        F.grouping_id().alias("left_out"),
        F.sum(F.when(usable, F.col("patient_count"))).alias("patient_days"),
        F.count_if(usable).alias("ward_days"),
        F.count_if(~usable).alias("missing_days"),
    )
    level = F.element_at(F.create_map(*[F.lit(v) for pair in REPORT_LEVELS.items() for v in pair]), F.col("left_out").cast("int"))
    return totals.select(level.alias("level"), "month", "hospital", "ward_id", "patient_days", "ward_days", "missing_days")


# --- jobs over a folder of tables ------------------------------------------


def census_daily_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return daily_totals(ward_census(spark, tables_dir))


def census_latest_per_ward_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return latest_reports(ward_census(spark, tables_dir))


def census_monthly_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly occupancy with subtotals, from each ward-day's current report."""
    use_utc(spark)
    return monthly_report(latest_reports(ward_census(spark, tables_dir)))


def census_restatements_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each hospital's census reports restate an earlier report."""
    use_utc(spark)
    return restatements_per_hospital(ward_census(spark, tables_dir))


def ward_weekly_occupancy_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patients per ward and day, and their mean over the seven days that end
    there. Only a ward-day's current report counts; days without a usable count
    are left out of the mean."""
    use_utc(spark)
    current = latest_reports(ward_census(spark, tables_dir).filter("count_date is not null")).filter("patient_count >= 0")
    week = Window.partitionBy("ward_id").orderBy(F.unix_date("count_date")).rangeBetween(-6, 0)
    return current.select(
        "ward_id", "count_date", "patient_count", F.avg("patient_count").over(week).alias("mean_patients"), F.count("*").over(week).alias("days")
    )


def patient_counts_from_query_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """patient_count of every row returned by a SQL query used as the source."""
    use_utc(spark)
    register_folder_tables(spark, tables_dir, ["ward_census"])
    return read_query(spark, PATIENT_COUNT_QUERY).select("patient_count")


def export_census_csv_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Census exported as header-led CSV files, read back with the table's schema."""
    use_utc(spark)
    folder = run_folder(spark, "export_census_csv")
    export_csv(ward_census(spark, tables_dir), folder)
    return read_exported_csv(spark, folder, CENSUS_SCHEMA)


def export_census_shards_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Census exported as Parquet shards of at most 5,000 rows, read back."""
    use_utc(spark)
    folder = run_folder(spark, "export_census_shards")
    export_parquet_shards(ward_census(spark, tables_dir), folder, SHARD_MAX_ROWS)
    return spark.read.schema(CENSUS_SCHEMA).parquet(folder)


def partition_by_ingestion_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Census partitioned by load day (``_PARTITIONTIME``), read back."""
    use_utc(spark)
    folder = run_folder(spark, "partition_by_ingestion")
    census = ward_census(spark, tables_dir).withColumn(INGESTION_TIME, ingestion_day(F.col("recorded_at")))
    write_partitioned_files(census, folder, INGESTION_TIME)
    schema = T.StructType(CENSUS_SCHEMA.fields + [T.StructField(INGESTION_TIME, T.TimestampType())])
    return spark.read.schema(schema).parquet(folder)


def partition_by_date_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Census in one partition per count_date day plus the two special ones."""
    use_utc(spark)
    folder = run_folder(spark, "partition_by_date")
    write_day_partitioned(ward_census(spark, tables_dir), folder)
    return read_day_partitioned(spark, folder)


def partition_by_range_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Census in integer-range partitions of patient_count, ids read back as text."""
    use_utc(spark)
    folder = run_folder(spark, "partition_by_range")
    census = ward_census(spark, tables_dir).withColumn(
        "partition_id",
        range_partition_id(F.col("patient_count"), COUNT_RANGE_START, COUNT_RANGE_END, COUNT_RANGE_STEP),
    )
    write_partitioned_files(census, folder, "partition_id")
    schema = T.StructType(CENSUS_SCHEMA.fields + [T.StructField("partition_id", T.StringType())])
    return spark.read.schema(schema).parquet(folder)


def keyed_export_import_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the census keyed by report_id to Parquet files and import them
    into a new table bucketed and sorted on the key."""
    use_utc(spark)
    folder = run_folder(spark, "keyed_export_import")
    ward_census(spark, tables_dir).write.parquet(folder)
    target = TableRef("eventide", f"import_{run_suffix()}", "ward_census")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{target.database}`")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    imported = spark.read.schema(CENSUS_SCHEMA).parquet(folder)
    # Each task writes one bucket; else every task would write a file of each.
    imported = imported.repartition(buckets, "report_id")
    imported.write.bucketBy(buckets, "report_id").sortBy("report_id").format("parquet").saveAsTable(target.name)
    return spark.table(target.name)


def keyed_sequence_file_roundtrip_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the census as key/value sequence files and import them into a new table."""
    use_utc(spark)
    folder = run_folder(spark, "keyed_sequence_files")
    export_sequence_files(ward_census(spark, tables_dir), "report_id", folder)
    target = TableRef("eventide", f"import_{run_suffix()}", "ward_census")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{target.database}`")
    import_sequence_files(spark, folder, "report_id", CENSUS_SCHEMA).write.format("parquet").saveAsTable(target.name)
    return spark.table(target.name)


def bulk_insert_recorded_since(spark: SparkSession, target: TableRef, source_view: str, since: str) -> DataFrame:
    """Add every row of ``source_view`` recorded at or after ``since`` to
    ``target`` with one INSERT ... SELECT; returns the table afterwards."""
    use_utc(spark)
    insert_select(spark, target, f"SELECT * FROM {source_view} WHERE recorded_at >= TIMESTAMP '{since}'")
    return spark.table(target.name)


# --- reference SQL (DuckDB, over a view named ward_census) ----------------

_CENSUS_ROWS_SQL = """report_id, ward_id, hospital, count_date, patient_count,
       make_timestamp(epoch_us(recorded_at)) AS recorded_at"""
CENSUS_ROWS_SQL = f"SELECT {_CENSUS_ROWS_SQL} FROM ward_census"
CENSUS_DAILY_TOTALS_SQL = """
SELECT hospital, count_date, count(*) AS reports, CAST(sum(patient_count) AS BIGINT) AS patients
FROM ward_census GROUP BY hospital, count_date"""
CENSUS_MONTHLY_TOTALS_SQL = """
SELECT CAST(date_trunc('month', count_date) AS DATE) AS month, count(*) AS reports,
       CAST(sum(patient_count) AS BIGINT) AS patients
FROM ward_census GROUP BY 1"""
CENSUS_LATEST_PER_WARD_DAY_SQL = """
SELECT ward_id, count_date, report_id, hospital, patient_count, make_timestamp(epoch_us(recorded_at)) AS recorded_at
FROM (SELECT *, row_number() OVER (PARTITION BY ward_id, count_date ORDER BY recorded_at DESC, report_id DESC) AS rn
      FROM ward_census)
WHERE rn = 1"""
PATIENT_COUNTS_SQL = "SELECT patient_count FROM ward_census"
CENSUS_BY_INGESTION_DAY_SQL = f"""
SELECT {_CENSUS_ROWS_SQL},
       make_timestamp(CAST(floor(epoch_us(recorded_at) / 86400000000.0) AS BIGINT) * 86400000000) AS _PARTITIONTIME
FROM ward_census"""
CENSUS_BY_DAY_PARTITION_SQL = f"""
SELECT {_CENSUS_ROWS_SQL},
       CASE WHEN count_date IS NULL THEN '__NULL__'
            WHEN count_date >= DATE '2025-01-01' AND count_date < DATE '2027-01-01' THEN strftime(count_date, '%Y%m%d')
            ELSE '__UNPARTITIONED__' END AS partition_id
FROM ward_census"""
CENSUS_BY_COUNT_RANGE_SQL = f"""
SELECT {_CENSUS_ROWS_SQL},
       CASE WHEN patient_count IS NULL THEN '__NULL__'
            WHEN patient_count >= 0 AND patient_count < 100
            THEN CAST(CAST(floor(patient_count / 10.0) AS BIGINT) * 10 AS VARCHAR)
            ELSE '__UNPARTITIONED__' END AS partition_id
FROM ward_census"""
CENSUS_WITHOUT_DAY_SQL = f"""
SELECT {_CENSUS_ROWS_SQL} FROM ward_census
WHERE count_date IS NULL OR count_date <> DATE '2026-01-01'"""
CENSUS_FEBRUARY_2026_SQL = f"""
SELECT {_CENSUS_ROWS_SQL} FROM ward_census
WHERE count_date BETWEEN DATE '2026-02-01' AND DATE '2026-02-28'"""
CENSUS_RESTATEMENTS_SQL = """
SELECT hospital, count(*) AS ward_days, CAST(sum(n) AS BIGINT) AS reports, CAST(sum(n - 1) AS BIGINT) AS restatements
FROM (SELECT min(trim(regexp_replace(upper(hospital), ' +', ' ', 'g'))) AS hospital, count(*) AS n
      FROM ward_census WHERE count_date IS NOT NULL GROUP BY ward_id, count_date)
GROUP BY hospital"""
WARD_WEEKLY_OCCUPANCY_SQL = f"""
WITH counts AS (SELECT ward_id, count_date, patient_count FROM ({CENSUS_LATEST_PER_WARD_DAY_SQL}) WHERE count_date IS NOT NULL AND patient_count >= 0)
SELECT a.ward_id, a.count_date, a.patient_count, avg(b.patient_count) AS mean_patients, count(*) AS days
FROM counts a JOIN counts b ON a.ward_id = b.ward_id AND b.count_date BETWEEN a.count_date - 6 AND a.count_date
GROUP BY ALL"""

CENSUS_MONTHLY_REPORT_SQL = f"""
WITH reports AS (
  SELECT CAST(date_trunc('month', count_date) AS DATE) AS month, lower(trim(regexp_replace(hospital, '\\s+', ' ', 'g'))) AS hospital, ward_id, patient_count
  FROM ({CENSUS_LATEST_PER_WARD_DAY_SQL}))
SELECT CASE GROUPING(month, hospital, ward_id) WHEN 0 THEN 'ward' WHEN 1 THEN 'hospital' WHEN 3 THEN 'month' ELSE 'all' END AS level,
       month, hospital, ward_id, CAST(sum(patient_count) FILTER (patient_count >= 0) AS BIGINT) AS patient_days,
       count(*) FILTER (patient_count >= 0) AS ward_days, count(*) FILTER (patient_count IS NULL OR patient_count < 0) AS missing_days
FROM reports GROUP BY ROLLUP (month, hospital, ward_id)"""
