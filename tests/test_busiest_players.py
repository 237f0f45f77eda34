"""Busiest players against exact counts."""

from __future__ import annotations

from collections import Counter

import pandas as pd

from eventide.operators.frequent import FrequentValues
from eventide.operators.udfs import combine_per_key
from eventide.plans import game


def test_summaries_keep_their_error_bound_however_they_are_merged():
    values = [f"u{i * i % 997 % (i % 50 + 1)}" for i in range(20_000)]
    exact, summary = Counter(values), FrequentValues(counters=20)
    parts = [summary.count(pd.Series(values[at:at + 700])) for at in range(0, len(values), 700)]
    left = summary.merge(pd.Series([summary.merge(pd.Series(parts[:9])), *parts[9:]]))
    right = summary.merge(pd.Series([*parts[20:], summary.merge(pd.Series(parts[:20]))]))
    for merged in (left, right):
        assert merged["rows"] == len(values) and len(merged["counts"]) <= 20
        for value, n in exact.items():
            assert n - len(values) / 21 <= merged["counts"].get(value, 0) <= n


def test_every_busy_player_is_found(spark, data_dir):
    for folder, summary in (("sf0.01", FrequentValues()), ("sf0.001", FrequentValues(counters=1_000))):
        path = f"{data_dir}/{folder}"
        lines = game.parse_game_lines(game.game_lines(spark, path)).accepted.selectExpr("floor(event_ms / 3600000) as hour", "user")
        exact = Counter((r.hour, r.user) for r in lines.collect())
        hours = Counter()
        for (hour, _), n in exact.items():
            hours[hour] += n
        found = {(int(r.window_start.timestamp()) // 3600, r.user): r for r in game.busiest_players_hourly_job(spark, path, summary=summary).collect()}
        assert {key for key, n in exact.items() if n > hours[key[0]] / 100} <= set(found)
        for key, row in found.items():
            n = hours[key[0]]
            assert row.hour_events == n and exact[key] > n / 125 and abs(row.events - exact[key]) <= n / 500


def test_python_reducer_over_missing_keys(spark):
    rows = spark.createDataFrame([(None, 1), ("a", 2), (None, 3), ("a", 5)], "k string, v long").repartition(3)
    assert sorted(map(tuple, combine_per_key(rows, "k", "v", lambda s: int(s.sum())).collect()), key=str) == [("a", 7), (None, 4)]
