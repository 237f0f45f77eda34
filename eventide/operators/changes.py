"""What changed between two states of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ADDED, REMOVED, CHANGED = "added", "removed", "changed"


def table_changes(before: DataFrame, after: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key whose row isn't the same in both states: ``keys, change``,
    and each other column as it was (``old_...``) and as it is.

    Keys are unique within a state; missing values equal each other. Both states
    are grouped together, so each row is shuffled once and none is sought."""
    values = [c for c in before.columns if c not in keys]

    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(*keys, F.struct(*values).alias(name))

    both = side(before, "old").unionByName(side(after, "new"), allowMissingColumns=True)
    pairs = both.groupBy(*keys).agg(F.max("old").alias("old"), F.max("new").alias("new")).filter(~F.col("old").eqNullSafe(F.col("new")))
    change = F.when(F.col("old").isNull(), ADDED).when(F.col("new").isNull(), REMOVED).otherwise(CHANGED)
    columns = [F.col(f"{state}.{c}").alias(f"{prefix}{c}") for c in values for state, prefix in (("old", "old_"), ("new", ""))]
    return pairs.select(*keys, change.alias("change"), *columns)


def apply_changes(before: DataFrame, changes: DataFrame, keys: list[str]) -> DataFrame:
    """The state after ``changes``."""
    same_key = [before[k].eqNullSafe(changes[k]) for k in keys]
    kept = before.join(changes, same_key, "left_anti")
    return kept.unionByName(changes.filter(F.col("change") != REMOVED).select(*before.columns))
