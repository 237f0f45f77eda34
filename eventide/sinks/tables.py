"""Writing rows to catalog tables under create and write dispositions.

Create: ``if_needed`` makes a missing table from the declared schema (and fails
without one); ``never`` fails when the table is missing.
Write: ``truncate`` replaces the rows, ``append`` adds to them, ``empty``
writes only into a table without rows.

A write that fails leaves the table as it was. Rows are conformed to the
schema, with REQUIRED fields checked inside the job, so a null fails the job
that carries it. An append or write-if-empty goes straight into the table:
its files become visible only when the whole job commits. A truncating write
puts the new rows into a folder of their own and then points the table there:
whatever fails before that last step, the table still has its old rows. The
folder of the old rows is left as it is, also for readers that still use it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.operators.schema import TableSchema, conform
from eventide.session import run_suffix, shared_root
from eventide.sources.tables import TableRef

CREATE_IF_NEEDED = "if_needed"
CREATE_NEVER = "never"
WRITE_TRUNCATE = "truncate"
WRITE_APPEND = "append"
WRITE_EMPTY = "empty"


class TableMissingError(RuntimeError):
    """The target table does not exist and may not be created."""


class TableNotEmptyError(RuntimeError):
    """A write-if-empty found rows in the target table."""


def table_exists(spark: SparkSession, ref: TableRef) -> bool:
    return spark.catalog.databaseExists(ref.database) and spark.catalog.tableExists(f"{ref.database}.{ref.table}")


def ensure_dataset(spark: SparkSession, ref: TableRef) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{ref.database}`")


def table_location(spark: SparkSession, ref: TableRef) -> str:
    """Where a table created by this library keeps its files: under the shared
    root, so appended rows outlive the session that made them even when the
    catalog does not. Once its rows are replaced, only the catalog knows where
    a table is."""
    return f"{shared_root(spark)}/warehouse/{ref.database}/{ref.table}"


def create_table(spark: SparkSession, ref: TableRef, schema: TableSchema, partitioned_by: list[str] | None = None) -> None:
    """Create an empty Parquet table with the declared columns (or register
    the table again over files an earlier session left at its location)."""
    ensure_dataset(spark, ref)
    columns = ", ".join(f"`{f.name}` {f.spark_type.simpleString()}" for f in schema.fields)
    parts = f" PARTITIONED BY ({', '.join(partitioned_by)})" if partitioned_by else ""
    location = table_location(spark, ref)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {ref.name} ({columns}) USING parquet{parts} LOCATION '{location}'")


def write_table(
    df: DataFrame,
    ref: TableRef,
    schema: TableSchema | None = None,
    create: str = CREATE_IF_NEEDED,
    write: str = WRITE_APPEND,
) -> None:
    """Write ``df`` to ``ref`` under the given dispositions (see module doc)."""
    spark = df.sparkSession
    if write not in (WRITE_TRUNCATE, WRITE_APPEND, WRITE_EMPTY):
        raise ValueError(f"unknown write disposition {write!r}")
    if not table_exists(spark, ref):
        if create == CREATE_NEVER:
            raise TableMissingError(f"table {ref.name} does not exist")
        if schema is None:
            raise TableMissingError(f"table {ref.name} does not exist and no schema was given")
        create_table(spark, ref, schema)
    target = spark.table(ref.name)
    declared = schema or TableSchema.of(*[(f.name, f.dataType.simpleString().upper()) for f in target.schema.fields])
    if write == WRITE_EMPTY and not target.isEmpty():
        raise TableNotEmptyError(f"table {ref.name} already has rows")
    rows = conform(df, declared)
    if write == WRITE_TRUNCATE:
        replace_rows(rows.select(*target.columns), ref)
    else:
        rows.select(*target.columns).write.insertInto(ref.name, overwrite=False)


def replace_rows(rows: DataFrame, ref: TableRef) -> None:
    """Write ``rows`` once, then make them the contents of an unpartitioned table."""
    spark = rows.sparkSession
    if any(column.isPartition for column in spark.catalog.listColumns(f"{ref.database}.{ref.table}")):
        raise ValueError(f"{ref.name} is partitioned; replace its partitions instead")
    location = f"{table_location(spark, ref)}_{run_suffix()}"
    rows.write.parquet(location)
    spark.sql(f"ALTER TABLE {ref.name} SET LOCATION '{location}'")
    spark.catalog.refreshTable(ref.name)


def insert_select(spark: SparkSession, ref: TableRef, select_sql: str) -> None:
    """Insert the rows of one SELECT into an existing table in one statement;
    existing rows stay."""
    if not table_exists(spark, ref):
        raise TableMissingError(f"table {ref.name} does not exist")
    spark.sql(f"INSERT INTO {ref.name} {select_sql}")
