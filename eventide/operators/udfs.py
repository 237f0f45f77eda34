"""User code over DataFrames: row maps, filters, flat maps and per-key combines.

Prefer Spark column expressions; these helpers are for logic that only exists
as Python. All of them move rows in Arrow batches (pandas UDFs), never one row
at a time.

``combine_per_key`` takes an associative, commutative reducer and applies it
the way a combiner does: first per key inside each partition, then per key
over the partial results. A hot key therefore never has all its rows in one
task; the second step sees about one row per key and input partition, a batch
at a time.
Reducers Spark knows (``sum``, ``min``, ``max``, ``count``) run as built-in
aggregates instead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Partial results that a task holds before it passes them on.
KEYS_PER_TASK = 100_000
BUILT_IN_REDUCERS = {"sum": F.sum, "min": F.min, "max": F.max, "count": F.count}


def map_rows(column: Column, fn: Callable[[pd.Series], pd.Series], return_type: T.DataType | str) -> Column:
    """Exactly one output value per input value, computed batch-wise."""
    return F.pandas_udf(fn, return_type)(column)


def filter_rows(df: DataFrame, predicate: Callable[[pd.Series], pd.Series], column: str) -> DataFrame:
    """Rows whose ``column`` satisfies a vectorized Python predicate."""
    keep = F.pandas_udf(predicate, T.BooleanType())(F.col(column))
    return df.where(keep)


def flat_map(
    df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: T.StructType | str
) -> DataFrame:
    """Zero or more output rows per input row: ``fn`` maps each Arrow batch of
    input rows to a frame of output rows with ``schema``."""

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield fn(frame)

    return df.mapInPandas(batches, schema)


def combine_per_key(
    df: DataFrame,
    key: str,
    value: str,
    reducer: str | Callable[[pd.Series], object],
    value_type: str = "bigint",
    alias: str | None = None,
    merge: Callable[[pd.Series], object] | None = None,
) -> DataFrame:
    """Reduce ``value`` per ``key`` with ``reducer`` (a built-in name, or an
    associative Python function of a Series).

    A reducer whose results aren't of the kind of the values, such as a summary of
    them, comes with ``merge``, which combines several results into one."""
    alias = alias or value
    if isinstance(reducer, str):
        return df.groupBy(key).agg(BUILT_IN_REDUCERS[reducer](value).alias(alias))
    schema = f"{key} {df.schema[key].dataType.simpleString()}, {alias} {value_type}"
    merge = merge or reducer

    def results(keys: list, values: list) -> pd.DataFrame:
        keys = [None if pd.isna(k) else k for k in keys]
        return pd.DataFrame({key: pd.Series(keys, dtype=object), alias: pd.Series(values, dtype=object)})

    def per_key(frame: pd.DataFrame, column: str, reduce: Callable[[pd.Series], object]) -> pd.DataFrame:
        found = [(k, reduce(values)) for k, values in frame.groupby(key, dropna=False)[column]]
        return results([k for k, _ in found], [result for _, result in found])

    def partial(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: pd.DataFrame | None = None
        for frame in frames:
            reduced = per_key(frame, value, reducer)
            held = reduced if held is None else per_key(pd.concat([held, reduced]), alias, merge)
            if len(held) >= KEYS_PER_TASK:
                yield held
                held = None
        if held is not None:
            yield held

    def final(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list = []
        for frame in frames:
            found = frame[key].iloc[:1]
            held = [merge(pd.Series([*held, *frame[alias]], dtype=object))]
        yield results(found.to_list(), held)

    partials = df.select(key, value).mapInPandas(partial, schema)
    return partials.groupBy(key).applyInPandas(final, schema)
