"""Partitioned and clustered table layouts.

Partitioned writes first rebalance the rows on the partition column (the
``rebalance`` hint): adaptive execution hashes rows to tasks by partition
value, then splits oversized shuffle partitions and merges small ones to the
advisory size. Each table partition gets a few files of a sensible size
instead of one small file per input task, and a hot partition (a third of the
rows on one day) is written by several tasks instead of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.sources.tables import TableRef


def rebalanced(df: DataFrame, partition_column: str) -> DataFrame:
    """Rows grouped into write tasks by partition value, sized by adaptive
    execution."""
    return df.hint("rebalance", partition_column)


def write_partitioned_files(df: DataFrame, folder: str, partition_column: str, *within: str) -> None:
    """Parquet files under ``<folder>/<column>=<value>/`` directories, with a
    level for each further column ``within`` them."""
    df.hint("rebalance", partition_column, *within).write.partitionBy(partition_column, *within).parquet(folder)


def save_partitioned_table(df: DataFrame, ref: TableRef, partition_column: str) -> None:
    """A catalog table partitioned by ``partition_column`` (created or replaced)."""
    df.sparkSession.sql(f"CREATE DATABASE IF NOT EXISTS `{ref.database}`")
    writer = rebalanced(df, partition_column).write.mode("overwrite").format("parquet")
    writer.partitionBy(partition_column).saveAsTable(ref.name)


def drop_partition(spark: SparkSession, ref: TableRef, column: str, value: str) -> None:
    """Delete one partition; no other partition is read or rewritten."""
    spark.sql(f"ALTER TABLE {ref.name} DROP IF EXISTS PARTITION (`{column}` = '{value}')")


def replace_partition(df: DataFrame, ref: TableRef, column: str, value: str) -> None:
    """Replace the rows of one partition with ``df`` (which lacks ``column``);
    a static-partition overwrite rewrites that partition only."""
    spark = df.sparkSession
    view = f"_replacement_{abs(hash((ref.name, value)))}"
    target_columns = [c for c in spark.table(ref.name).columns if c != column]
    df.select(*target_columns).createOrReplaceTempView(view)
    spark.sql(
        f"INSERT OVERWRITE TABLE {ref.name} PARTITION (`{column}` = '{value}') "
        f"SELECT {', '.join(f'`{c}`' for c in target_columns)} FROM {view}"
    )
    spark.catalog.dropTempView(view)
