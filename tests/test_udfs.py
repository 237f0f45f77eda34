"""User-code helpers against the built-in operators they stand in for."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from eventide.operators.records import parse_game_lines
from eventide.operators.udfs import combine_per_key, filter_rows, flat_map, map_rows


def _events(spark, data_dir):
    return parse_game_lines(spark.read.parquet(f"{data_dir}/sf0.01/game_lines.parquet")).accepted


def test_python_reducer_matches_builtin_sum(spark, data_dir):
    events = _events(spark, data_dir).repartition(6)
    expected = {r.team: r.score for r in combine_per_key(events, "team", "score", "sum").collect()}
    got = {r.team: r.score for r in combine_per_key(events, "team", "score", lambda s: int(s.sum()), "bigint").collect()}
    assert got == expected


def test_map_filter_and_flat_map(spark):
    df = spark.createDataFrame([("a b",), ("",), ("c",)], "text string")
    upper = df.select(map_rows(F.col("text"), lambda s: s.str.upper(), "string").alias("t"))
    assert sorted(r.t for r in upper.collect()) == ["", "A B", "C"]
    non_empty = filter_rows(df, lambda s: s.str.len() > 0, "text")
    assert non_empty.count() == 2

    def words(frame: pd.DataFrame) -> pd.DataFrame:
        exploded = frame["text"].str.split().explode().dropna()
        return pd.DataFrame({"word": exploded.astype(str)})

    assert sorted(r.word for r in flat_map(df, words, "word string").collect()) == ["a", "b", "c"]
