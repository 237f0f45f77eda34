"""Querying files in place: external tables and key=value directory layouts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def define_external_table(
    spark: SparkSession,
    name: str,
    location: str,
    fmt: str = "parquet",
    schema: T.StructType | None = None,
    options: dict[str, str] | None = None,
    temporary: bool = False,
) -> DataFrame:
    """Define a table over files at ``location`` without copying them.

    A permanent table is a catalog entry (``CREATE TABLE ... USING fmt
    LOCATION``) that outlives the session when the catalog is persistent; a
    temporary one is a session view. Formats: parquet, orc, csv, json, text,
    and avro when its package is on the class path."""
    reader = spark.read.format(fmt).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    if temporary:
        df = reader.load(location)
        df.createOrReplaceTempView(name)
        return df
    columns = f"({', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in schema.fields)}) " if schema else ""
    opts = "".join(f", '{k}' '{v}'" for k, v in (options or {}).items())
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} {columns}USING {fmt} OPTIONS (path '{location}'{opts})")
    return spark.table(name)


def scan_date_partitions(
    spark: SparkSession,
    location: str,
    schema: T.StructType,
    partition_column: str,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Read a ``<column>=yyyy-MM-dd`` directory layout with the partition
    column typed as DATE and keep ``start <= column <= end``. The filter is on
    the partition column itself, so only directories in range are listed."""
    df = spark.read.schema(schema).option("basePath", location).parquet(location)
    column = F.col(partition_column)
    if start is not None:
        df = df.where(column >= F.lit(start))
    if end is not None:
        df = df.where(column <= F.lit(end))
    return df
