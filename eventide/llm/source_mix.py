"""Mix sources to target weights, with documents that belong to several sources.

Documents are summed up by membership pattern (the set of sources they belong
to). Each source has a quota of words; a minimum-cost flow routes the words of
the patterns to the quotas, where every further repeat of a pattern costs more
than the one before, so nothing is repeated while something unused would do.
Within a pattern, a seeded order decides which documents are taken once more
than the rest; the last of them is taken in part, so that quotas are met.
"""

from __future__ import annotations

import json
from collections import deque
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.texts import count_words, documents, stored, text_key, whole_text

#: Bits of the seeded order left to resolve after each search for a cut.
SEARCH_SHIFTS = (51, 39, 0)


@dataclass(frozen=True)
class Mix:
    """Weights go to the sources in order of code points (a missing source
    last), repeating. Patterns are solved on the driver, hence their limit."""

    weights: tuple[int, ...] = (5, 2, 1)
    #: Words the mix takes, as a share of all words.
    share: float = 1.5
    max_repeats: int = 2
    seed: int = 42
    max_patterns: int = 100_000


@dataclass(frozen=True)
class Quota:
    size: int
    target: float


def source_quotas(sizes: dict[str | None, int], total: int, mix: Mix) -> dict[str | None, Quota]:
    """Share the mix's words by weight; what exceeds a source's repeats is
    shared again among the others."""
    order = sorted(sizes, key=lambda name: (name is None, name or ""))
    weights = {name: mix.weights[i % len(mix.weights)] for i, name in enumerate(order)}
    caps = {name: float(mix.max_repeats * sizes[name]) for name in order}
    targets: dict[str | None, float] = {}
    left, open_sources = mix.share * total, list(order)
    while open_sources:
        unit = left / sum(weights[name] for name in open_sources)
        full = [name for name in open_sources if unit * weights[name] > caps[name]]
        if not full:
            targets |= {name: unit * weights[name] for name in open_sources}
            break
        targets |= {name: caps[name] for name in full}
        left -= sum(caps[name] for name in full)
        open_sources = [name for name in open_sources if name not in full]
    return {name: Quota(sizes[name], targets[name]) for name in order}


def route(patterns: dict[str, int], quotas: dict[str | None, Quota], max_repeats: int) -> dict[str, int]:
    """Words taken from each pattern (a JSON list of sources) at least cost.

    Each round offers every pattern once more and sends its words along the
    shortest augmenting paths; a later round never undoes an earlier one, so
    cheap repeats are used up first."""
    members = {pattern: json.loads(pattern) for pattern in patterns}
    sent: dict[str | None, dict[str, int]] = {name: {} for name in quotas}
    room = {name: round(quota.target) for name, quota in quotas.items()}
    taken = dict.fromkeys(patterns, 0)

    def path_to_room(pattern: str) -> list[tuple[str, str | None]]:
        came: dict[str | None, tuple[str, str | None] | None] = {}
        waiting, seen = deque([(pattern, None)]), {pattern}
        while waiting:
            at, through = waiting.popleft()
            for name in members[at]:
                if name in came:
                    continue
                came[name] = (at, through)
                if room[name] > 0:
                    path = [(at, name)]
                    while path[0][0] != pattern:
                        previous = came[path[0][1]][1]
                        path.insert(0, (came[previous][0], previous))
                    return path
                for other, words in sent[name].items():
                    if words > 0 and other not in seen:
                        seen.add(other)
                        waiting.append((other, name))
        return []

    for _ in range(max_repeats):
        for pattern, size in patterns.items():
            spare = size
            while spare > 0 and (path := path_to_room(pattern)):
                moved = [sent[name][after[0]] for (_, name), after in zip(path, path[1:])]
                words = min([spare, room[path[-1][1]], *moved])
                for (at, name), after in zip(path, [*path[1:], None]):
                    sent[name][at] = sent[name].get(at, 0) + words
                    if after:
                        sent[name][after[0]] -= words
                room[path[-1][1]] -= words
                taken[pattern] += words
                spare -= words
    return taken


def mix_rows(docs: DataFrame, sources: Column, mix: Mix) -> DataFrame:
    """``docs`` as struct ``document`` with its ``pattern``, ``size`` in words
    and place ``at`` in the seeded order."""
    order = F.shiftrightunsigned(F.xxhash64(F.lit(mix.seed), "doc_id", text_key(whole_text())), 1)
    return docs.select(
        F.struct("*").alias("document"),
        F.to_json(F.sort_array(F.array_distinct(sources)), {"ignoreNullFields": "false"}).alias("pattern"),
        count_words(whole_text()).alias("size"),
        order.alias("at"),
    )


def cuts(sized: DataFrame, needs: DataFrame) -> DataFrame:
    """``pattern, cut, part``: in each pattern the documents before ``cut``, and
    ``part`` words of the one at it, have the ``need``ed words in sum.

    The search adds up sizes by ever finer ranges of the order, so no task sorts
    a whole source."""
    narrowed = sized.join(F.broadcast(needs), "pattern")
    for shift in SEARCH_SHIFTS:
        ranges = narrowed.groupBy("pattern", F.shiftright("at", shift).alias("cut")).agg(
            F.sum("size").alias("words"), F.count("*").alias("ties"), F.first("need").alias("need")
        )
        before = F.sum("words").over(Window.partitionBy("pattern").orderBy("cut")) - F.col("words")
        found = ranges.withColumn("before", before).filter("before < need and need <= before + words")
        found = stored(found.select("pattern", "cut", (F.col("need") - F.col("before")).alias("need"), "ties"), "source_mix")
        narrowed = sized.join(F.broadcast(found), "pattern").filter(F.shiftright("at", shift) == F.col("cut")).drop("cut", "ties")
    return found.select("pattern", "cut", F.floor(F.col("need") / F.col("ties")).alias("part"))


@dataclass(frozen=True)
class MixPlan:
    """``patterns`` has a row per pattern: whole ``copies`` of each document,
    then the ``cut`` and ``part`` of the last, incomplete round."""

    quotas: dict[str | None, Quota]
    patterns: DataFrame

    def taken(self, rows: DataFrame) -> DataFrame:
        """Add ``taken``, the words the mix takes of each row."""
        last = F.when(F.col("at") < F.col("cut"), F.col("size")).when(F.col("at") == F.col("cut"), F.col("part")).otherwise(0)
        joined = rows.join(F.broadcast(self.patterns), "pattern", "left")
        return joined.withColumn("taken", F.coalesce(F.col("copies") * F.col("size") + last, F.lit(0)).cast("bigint")).drop("copies", "cut", "part")


def plan_mix(sized: DataFrame, mix: Mix) -> MixPlan:
    """Plan for rows with ``pattern``, ``size`` and ``at``."""
    spark = sized.sparkSession
    rows = sized.groupBy("pattern").agg(F.sum("size").alias("size")).limit(mix.max_patterns + 1).collect()
    if len(rows) > mix.max_patterns:
        raise ValueError(f"over {mix.max_patterns} combinations of sources; group the sources first")
    patterns = {row["pattern"]: row["size"] for row in sorted(rows)}
    sizes: dict[str | None, int] = {}
    for pattern, size in patterns.items():
        for name in json.loads(pattern):
            sizes[name] = sizes.get(name, 0) + size
    quotas = source_quotas(sizes, sum(patterns.values()), mix)
    taken = route(patterns, quotas, mix.max_repeats)
    steps = [(p, taken[p] // size, taken[p] % size) for p, size in patterns.items() if size]
    plan = spark.createDataFrame(steps, "pattern string, copies long, need long")
    found = cuts(sized, plan.filter("need > 0").select("pattern", "need"))
    return MixPlan(quotas, stored(plan.drop("need").join(found, "pattern", "left"), "source_mix"))


def mix_sources_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id, source, size, source_size, target, taken``: what the mix takes
    of each document, with the size and target of its source."""
    mix = Mix()
    docs = documents(spark, tables_dir).select("doc_id", "text", "source")
    rows = mix_rows(docs, F.array("source"), mix)
    sized = stored(rows.select("document.doc_id", "document.source", "pattern", "size", "at"), "source_mix")
    plan = plan_mix(sized, mix)
    quotas = spark.createDataFrame([(name, q.size, q.target) for name, q in plan.quotas.items()], "name string, source_size long, target double")
    taken = plan.taken(sized)
    return taken.join(F.broadcast(quotas), taken["source"].eqNullSafe(quotas["name"]), "left").select(
        "doc_id", "source", "size", "source_size", "target", "taken"
    )
