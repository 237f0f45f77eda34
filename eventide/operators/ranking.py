"""Ranks over a whole table without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.session import run_folder


def value_ranks(rows: DataFrame, value: str) -> DataFrame:
    """Per distinct ``value``: ``above`` and ``up_to``, the rows with a greater value
    and those with an equal or smaller one, and ``all_rows``.

    Equal values are counted before anything is sorted. The counts are then
    partitioned by range: a first pass over the partitions tells each how many rows
    lie in those before it, so every partition ranks its own values."""
    spark = rows.sparkSession
    folder = run_folder(spark, "value_ranks")
    counts = rows.groupBy(value).agg(F.count(F.lit(1)).alias("n"))
    counts.repartitionByRange(value).withColumn("part", F.spark_partition_id()).write.parquet(folder)
    counts = spark.read.parquet(folder)

    # One row per partition.
    parts = counts.groupBy("part").agg(F.sum("n").alias("held"))
    in_order = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(
        "part", F.coalesce(F.sum("held").over(in_order), F.lit(0)).alias("before"), F.sum("held").over(Window.partitionBy()).alias("all_rows")
    )
    within = Window.partitionBy("part").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    up_to = F.col("before") + F.sum("n").over(within)
    return counts.join(offsets, "part").select(value, (F.col("all_rows") - up_to).alias("above"), up_to.alias("up_to"), "all_rows")
