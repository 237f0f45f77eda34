"""Landed counts beside the report valid at the time, and what a merge changed."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
import pytest
from eventide.operators.changes import apply_changes, table_changes
from eventide.operators.ranking import value_ranks


def states(spark, *tables):
    return [spark.createDataFrame(rows, "k string, d date, v long, w string") for rows in tables]


def test_changes_lead_from_one_state_to_the_other(spark):
    day = dt.date(2026, 3, 1)
    before, after = states(
        spark,
        [("a", day, 1, "x"), ("b", day, 2, None), ("c", None, 3, "x"), (None, day, 4, "x"), ("d", day, None, None)],
        [("a", day, 1, "x"), ("b", day, 2, "y"), ("c", day, 3, "x"), (None, day, None, "x"), ("d", day, None, None), ("e", None, None, None)],
    )
    changes = table_changes(before, after, ["k", "d"])
    assert {(r.k, r.d): (r.change, r.old_v, r.v, r.old_w, r.w) for r in changes.collect()} == {
        ("b", day): ("changed", 2, 2, None, "y"), ("c", None): ("removed", 3, None, "x", None), ("c", day): ("added", None, 3, None, "x"),
        (None, day): ("changed", 4, None, "x", "x"), ("e", None): ("added", None, None, None, None),
    }
    assert sorted(apply_changes(before, changes, ["k", "d"]).collect(), key=str) == sorted(after.collect(), key=str)
    assert table_changes(before, before, ["k", "d"]).count() == 0


def test_ranks_where_most_values_are_equal(spark):
    values = [7] * 500 + [i * i % 83 for i in range(300)]
    ranks = {r.v: (r.above, r.up_to, r.all_rows) for r in value_ranks(spark.createDataFrame([(v,) for v in values], "v long"), "v").collect()}
    assert ranks == {v: (sum(o > v for o in values), sum(o <= v for o in values), len(values)) for v in set(values)}
