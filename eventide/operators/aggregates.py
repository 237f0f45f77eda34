"""Aggregations per key and per window.

All are built-in aggregate functions, so Spark plans a partial aggregate
before the shuffle and a final one after it: a hot key (one user or sensor
with a large share of the rows) is pre-combined on every map task and costs
one row per task in the exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EXACT_SUM = "decimal(38,0)"


def exact_sum(values: Column) -> Column:
    """Sum of 64-bit integers that cannot overflow: 38 decimal digits hold the
    sum of more than 10^19 maximal values."""
    return F.sum(values.cast(EXACT_SUM))


def sum_per_key(df: DataFrame, keys: list[str] | str, value: str = "score", alias: str = "total_score") -> DataFrame:
    """Exact sum of ``value`` per key, as ``decimal(38,0)``."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*keys).agg(exact_sum(F.col(value)).alias(alias))


def as_bigint(total: Column) -> Column:
    """A total in a 64-bit column; fails loudly rather than wrap on overflow."""
    return total.cast("bigint")


def latest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The row with the greatest ``order`` tuple per key, all columns unchanged.

    One aggregate of ``max(struct(order..., rest...))``. A struct buffer makes
    it a sort aggregate, but a partial one: each task keeps one row per key
    before the shuffle, so a key holding a third of the rows costs one row per
    task in the exchange, where a window ranking would send all of them to one
    task."""
    rest = [c for c in df.columns if c not in keys and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order + rest])).alias("_best")
    picked = df.groupBy(*keys).agg(best)
    return picked.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in order + rest]).select(*df.columns)
