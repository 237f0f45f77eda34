"""Running SQL inside an external relational database.

The query text is sent to the database as is (the ``query`` option), so the
database does the work and only its result crosses the connection. For a large
result, give a table and a numeric partition column instead: Spark then opens
``num_partitions`` connections, each reading one range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_external_query(
    spark: SparkSession, url: str, sql: str, properties: dict[str, str] | None = None
) -> DataFrame:
    """The result of ``sql`` run in the database at ``url`` (a JDBC URL)."""
    return spark.read.format("jdbc").option("url", url).option("query", sql).options(**(properties or {})).load()


def read_external_table(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str,
    lower_bound: int,
    upper_bound: int,
    num_partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """A database table read in ``num_partitions`` parallel ranges of
    ``partition_column``; filters and projections are pushed to the database."""
    return (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("partitionColumn", partition_column)
        .option("lowerBound", str(lower_bound))
        .option("upperBound", str(upper_bound))
        .option("numPartitions", str(num_partitions))
        .options(**(properties or {}))
        .load()
    )
