"""Text-file sources: one row per line of every file matching a path or glob."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_text_lines(spark: SparkSession, pattern: str, with_file_name: bool = False) -> DataFrame:
    """Lines of all files matching ``pattern`` as ``value``; no header handling.

    Files are split across tasks, so a few huge files still read in parallel.
    ``with_file_name`` adds the path each line came from."""
    lines = spark.read.text(pattern)
    if with_file_name:
        lines = lines.withColumn("file_name", F.col("_metadata.file_path"))
    return lines
