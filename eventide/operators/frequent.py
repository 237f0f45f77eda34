"""Frequent values from a summary of fixed size.

The summary holds a limited number of values with their counts. Where more turn
up, the count of the first one too many is taken off all and what falls to zero is
forgotten. Summaries of any parts of the data can be merged, in any order. A
count is never too high, and too low by at most one part in ``counters + 1`` of
all rows, so no value with a greater share can be missing."""

from __future__ import annotations

import heapq
from collections import Counter
from dataclasses import dataclass

import pandas as pd

SUMMARY = "struct<rows: bigint, counts: map<string, bigint>>"


@dataclass(frozen=True)
class FrequentValues:
    counters: int = 1_000

    def count(self, values: pd.Series) -> dict:
        return self._fit(len(values), Counter(values.to_list()))

    def merge(self, summaries: pd.Series) -> dict:
        counts: Counter = Counter()
        for summary in summaries:
            counts.update(dict(summary["counts"]))
        return self._fit(sum(int(summary["rows"]) for summary in summaries), counts)

    def _fit(self, rows: int, counts: Counter) -> dict:
        if len(counts) > self.counters:
            spare = heapq.nlargest(self.counters + 1, counts.values())[-1]
            counts = {value: n - spare for value, n in counts.items() if n > spare}
        return {"rows": rows, "counts": dict(counts)}
