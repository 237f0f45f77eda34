"""Patient-table writes under a declared schema with REQUIRED fields.

Batches apply in ascending ``batch_id``, each under the table's create and write
dispositions (:mod:`eventide.sinks.tables`). A batch with a null in a REQUIRED
field fails alone and leaves the table unchanged; so does a batch refused by
write-if-empty. One aggregate finds the batches that pass, and one write stores
the rows that are left standing in the end, however many batches there are.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.names import name_key
from eventide.operators.records import parse_admission_lines
from eventide.operators.schema import TableSchema, required_field_report
from eventide.session import run_suffix, use_utc
from eventide.sinks.tables import (
    CREATE_IF_NEEDED,
    CREATE_NEVER,
    WRITE_APPEND,
    WRITE_EMPTY,
    WRITE_TRUNCATE,
    table_exists,
    write_table,
)
from eventide.sources.tables import TableRef, read_parquet_table, read_table

PATIENT_SCHEMA = TableSchema.of(("patient_name", "STRING", "REQUIRED"), ("age", "INTEGER", "REQUIRED"))


@dataclass
class BatchOutcome:
    batch_id: int
    written: bool
    error: str | None = None


def patient_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_parquet_table(spark, tables_dir, "patient_batches")


def required_check(batches: DataFrame, schema: TableSchema = PATIENT_SCHEMA) -> DataFrame:
    """Per batch: rows, null names, null ages and whether it passes."""
    report = required_field_report(batches, schema, ["batch_id"])
    return report.select(
        "batch_id",
        "rows",
        F.col("null_patient_name").alias("null_names"),
        F.col("null_age").alias("null_ages"),
        "passes",
    )


def write_batches(
    batches: DataFrame,
    target: TableRef,
    create: str,
    write: str,
    schema: TableSchema = PATIENT_SCHEMA,
) -> list[BatchOutcome]:
    """Bring ``target`` to the state that applying each batch in ascending
    ``batch_id`` would leave; returns what happened to every batch.

    A batch with a REQUIRED null, or refused by write-if-empty, changes nothing
    and the job goes on. A missing table under create-never, or any other
    failure, stops the job before the table has changed. Rows without a
    ``batch_id`` belong to no batch."""
    spark = batches.sparkSession
    report = required_field_report(batches.where("batch_id is not null"), schema, ["batch_id"])
    passes = {row.batch_id: row.passes for row in report.select("batch_id", "passes").collect()}
    passing = sorted(batch_id for batch_id, passed in passes.items() if passed)
    if write == WRITE_EMPTY:
        has_rows = table_exists(spark, target) and not read_table(spark, target).isEmpty()
        accepted = [] if has_rows else passing[:1]
    else:
        accepted = passing
    standing = accepted[-1:] if write == WRITE_TRUNCATE else accepted
    rows = batches.where(F.col("batch_id").isin(standing)).select(*schema.names)
    # Without a batch to write, the table is still created or found missing.
    write_table(rows, target, schema, create=create, write=write if standing else WRITE_APPEND)

    written = set(accepted)

    def outcome(batch_id: int) -> BatchOutcome:
        if not passes[batch_id]:
            return BatchOutcome(batch_id, False, f"batch {batch_id} has a null in a REQUIRED field")
        if batch_id not in written:
            return BatchOutcome(batch_id, False, f"table {target.name} already has rows")
        return BatchOutcome(batch_id, True)

    return [outcome(batch_id) for batch_id in sorted(passes)]


# --- jobs over a folder of tables ------------------------------------------


def patient_admissions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Admissions of each patient in the batches, matched by :func:`name_key`.

    Both tables are first reduced to their distinct spellings, so a name that
    occurs very often is normalised once per task and joined once."""
    use_utc(spark)
    patients = patient_batches(spark, tables_dir).select("patient_name").distinct()
    lines = parse_admission_lines(read_parquet_table(spark, tables_dir, "admission_lines")).accepted
    spellings = lines.groupBy("name").agg(F.count("*").alias("n"), F.min("event_ms").alias("first_ms"), F.max("event_ms").alias("last_ms"))
    admitted = spellings.groupBy(name_key(F.col("name")).alias("name")).agg(
        F.sum("n").alias("admissions"), F.min("first_ms").alias("first_admission"), F.max("last_ms").alias("last_admission")
    )
    names = patients.select(name_key(F.col("patient_name")).alias("name")).distinct().filter("name <> ''")
    return names.join(admitted, "name", "left").fillna(0, ["admissions"])


def patients_required_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return required_check(patient_batches(spark, tables_dir))


def write_patients_job(spark: SparkSession, tables_dir: str, target: TableRef | None = None) -> DataFrame:
    """Every batch replaces the table's rows (table created when missing)."""
    use_utc(spark)
    target = target or TableRef("eventide", f"hospital_{run_suffix()}", "patients")
    write_batches(patient_batches(spark, tables_dir), target, CREATE_IF_NEEDED, WRITE_TRUNCATE)
    return read_table(spark, target)


def write_empty_patients_job(spark: SparkSession, tables_dir: str, target: TableRef | None = None) -> DataFrame:
    """Batches written only while the table is empty (table created when missing)."""
    use_utc(spark)
    target = target or TableRef("eventide", f"hospital_{run_suffix()}", "patients")
    write_batches(patient_batches(spark, tables_dir), target, CREATE_IF_NEEDED, WRITE_EMPTY)
    return read_table(spark, target)


def append_patients(spark: SparkSession, batches: DataFrame, target: TableRef) -> DataFrame:
    """Append every batch to an existing table; a missing table fails the job
    and nothing is created."""
    use_utc(spark)
    write_batches(batches, target, CREATE_NEVER, WRITE_APPEND)
    return read_table(spark, target)


# --- reference SQL (DuckDB, over a view named patient_batches) -------------

_PASSING_BATCHES_SQL = """
SELECT batch_id FROM patient_batches GROUP BY batch_id
HAVING count(*) FILTER (WHERE patient_name IS NULL OR age IS NULL) = 0"""
PATIENTS_REQUIRED_CHECK_SQL = """
SELECT batch_id, count(*) AS rows, count(*) FILTER (WHERE patient_name IS NULL) AS null_names,
       count(*) FILTER (WHERE age IS NULL) AS null_ages,
       count(*) FILTER (WHERE patient_name IS NULL OR age IS NULL) = 0 AS passes
FROM patient_batches GROUP BY batch_id"""
LAST_PASSING_BATCH_SQL = f"""
SELECT patient_name, age FROM patient_batches
WHERE batch_id = (SELECT max(batch_id) FROM ({_PASSING_BATCHES_SQL}))"""
FIRST_PASSING_BATCH_SQL = f"""
SELECT patient_name, age FROM patient_batches
WHERE batch_id = (SELECT min(batch_id) FROM ({_PASSING_BATCHES_SQL}))"""
ALL_PASSING_BATCHES_SQL = f"""
SELECT patient_name, age FROM patient_batches WHERE batch_id IN ({_PASSING_BATCHES_SQL})"""
