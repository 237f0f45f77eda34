"""Text-file sink: one line per row, sharded over tasks, no order promised."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_text_lines(df: DataFrame, folder: str, column: str = "value") -> None:
    """Write one line per row of ``column`` into files under ``folder``."""
    df.select(column).write.mode("errorifexists").text(folder)
