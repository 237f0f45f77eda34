"""Literal rows as a source, typed by a declared table schema."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from eventide.operators.schema import TableSchema, conform


def create_rows(spark: SparkSession, rows: Iterable[Mapping[str, object]], schema: TableSchema) -> DataFrame:
    """A DataFrame of ``rows`` (one mapping per row, keyed by field name) in
    the declared columns; a missing key is null, and a null in a REQUIRED
    field fails the job that evaluates the rows."""
    names = schema.names
    loose = schema.struct()
    for field in loose.fields:
        field.nullable = True
    df = spark.createDataFrame([tuple(row.get(n) for n in names) for row in rows], loose)
    return conform(df, schema)
