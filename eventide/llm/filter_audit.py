"""What each quality filter removes, whichever filters run before it.

A filter's worth depends on its place: what an earlier filter took can't be
removed again. Every document gets a mask of the filters it fails; all orders of
the filters follow from the number of documents per mask, so the texts are read
once however many orders there are.

One filter drops repeats of a text, which takes a look at all documents. A
counting Bloom filter spares most of them the shuffle: every task counts the
hashes of its documents, the counts are merged, and a document that meets a
counter of one is the only one with its text. The others are compared by the
SHA-256 of their whole text. The filter can only err by sending a unique text
along, so the result is exact at any filter size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations, permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.texts import SPACE, documents, stored, whole_text
from eventide.sources.tables import read_parquet_table

#: Counters in one block of the Bloom filter; a text counts in two of one block.
BLOCK = 1 << 18
#: Where in the hash the two places start; the block is named by the lowest bits.
PLACES = (28, 46)
COUNTERS_PER_ROW = 16
#: 128 MB of one bit each, which is what the executors receive.
MAX_BLOCKS = 1 << 12
#: Hashes that a task counts at once.
HASHES_AT_ONCE = 1 << 20

COPY = "E"


def text_failures(text: Column) -> dict[str, Column]:
    """By filter, whether a text fails it: too short, too repetitive, too many
    capitals, or with symbols that prose rarely has."""
    words = F.array_remove(F.split(text, f"[{SPACE}]+"), "")
    n_words, n_distinct = (F.size(w).cast("bigint") for w in (words, F.array_distinct(words)))
    return {
        "A": n_words < 50,
        "B": n_distinct * 100 < n_words * 65,
        "C": F.regexp_count(text, F.lit("[A-Z]")).cast("bigint") * 100 > F.length(text).cast("bigint") * 5,
        "D": text.rlike("[#$%&*|]"),
    }


def count_hashes(batches: Iterator[pa.RecordBatch], blocks: int) -> Iterator[pa.RecordBatch]:
    """One row per block of the filter: the places met, each as twice its number,
    plus one if met more than once."""

    def counted(hashes: np.ndarray) -> pa.RecordBatch:
        block = (hashes & np.uint64(blocks - 1)) * np.uint64(BLOCK)
        met = np.concatenate([block + ((hashes >> np.uint64(at)) & np.uint64(BLOCK - 1)) for at in PLACES])
        met, times = np.unique(met, return_counts=True)
        found, starts = np.unique(met // np.uint64(BLOCK), return_index=True)
        places = ((met % np.uint64(BLOCK)) * np.uint64(2) + (times > 1)).astype(np.uint32)
        parts = [part.tobytes() for part in np.split(places, starts[1:])]
        return pa.RecordBatch.from_arrays([pa.array(found.astype(np.int64)), pa.array(parts, pa.binary())], ["block", "places"])

    held: list[np.ndarray] = []
    for batch in batches:
        held.append(batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64))
        if sum(map(len, held)) >= HASHES_AT_ONCE:
            yield counted(np.concatenate(held))
            held = []
    if sum(map(len, held)):
        yield counted(np.concatenate(held))


def merge_counts(table: pa.Table) -> pa.Table:
    """The counts of one block, merged: a bit for every place met more than once."""
    once, more = np.zeros(BLOCK, dtype=bool), np.zeros(BLOCK, dtype=bool)
    for part in table["places"]:
        met = np.frombuffer(part.as_buffer(), dtype=np.uint32)
        at = met >> 1
        more[at] |= once[at] | (met & 1).astype(bool)
        once[at] = True
    bits = np.packbits(more, bitorder="little").view(np.int64)
    return pa.table({"block": table["block"].slice(0, 1), "bits": pa.array([bits], pa.list_(pa.int64()))})


def mark_suspects(rows: DataFrame) -> DataFrame:
    """``rows`` with a boolean ``suspect``: false only if no other row has the
    same ``hash``."""
    blocks = min(MAX_BLOCKS, 1 << (rows.count() * COUNTERS_PER_ROW // BLOCK).bit_length())
    counts = rows.select("hash").mapInArrow(lambda batches: count_hashes(batches, blocks), "block long, places binary")
    sketch = stored(counts.groupBy("block").applyInArrow(merge_counts, "block long, bits array<long>"), "filter_audit")
    places = [F.shiftrightunsigned("hash", at).bitwiseAND(F.lit(BLOCK - 1)).cast("int") for at in PLACES]
    met_again = [F.getbit(F.get("bits", F.shiftright(at, 6)), at.bitwiseAND(F.lit(63))) == 1 for at in places]
    placed = rows.withColumn("block", F.col("hash").bitwiseAND(F.lit(blocks - 1)))
    marked = placed.join(F.broadcast(sketch), "block")
    return marked.select(*rows.columns, (met_again[0] & met_again[1]).alias("suspect"))


def failure_masks(docs: DataFrame) -> DataFrame:
    """``doc_id, part, mask`` per document row: its source (empty if missing) and
    one bit per filter that it fails, filter A being the lowest.

    A document is a copy if a smaller ``doc_id`` has the same text; a missing id
    comes after all others. Repeated rows share their id, so they aren't copies
    of each other. A missing text is an empty one."""
    text = whole_text()
    failures = text_failures(text)
    mask = sum((failed.cast("int") * (1 << bit) for bit, failed in enumerate(failures.values())), F.lit(0))
    digest = F.unhex(F.sha2(text.cast("binary"), 256))
    part = F.coalesce(F.col("source").cast("string"), F.lit(""))
    read = stored(docs.select("doc_id", part.alias("part"), mask.alias("mask"), digest.alias("digest")), "filter_audit")

    marked = mark_suspects(read.withColumn("hash", F.xxhash64("digest")))
    suspects = marked.filter("suspect")
    first = suspects.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    # Joined by text and id, the copies of one text are spread over all tasks.
    first = stored(first, "filter_audit").withColumn("first", F.lit(True))
    same = (suspects["digest"] == first["digest"]) & suspects["doc_id"].eqNullSafe(first["doc_id"])
    is_copy = F.col("first").isNull().cast("int") * (1 << len(failures))
    compared = suspects.join(first, same, "left").select(suspects["doc_id"], "part", (F.col("mask") + is_copy).alias("mask"))
    return marked.filter("not suspect").select("doc_id", "part", "mask").unionByName(compared)


def count_masks(masks: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, mask, n, good, toxic``: documents per mask, and how many of them
    are labelled good or toxic. Of several labels of a document any one counts."""
    marks = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    marks = marks.filter("good = 1 or toxic = 1")
    sums = [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("good", "toxic")]
    return masks.join(marks, "doc_id", "left").groupBy("part", "mask").agg(F.count(F.lit(1)).alias("n"), *sums)


def effects(counts: DataFrame, filters: str) -> DataFrame:
    """Per part, filter and set of filters before it, what the filter does there,
    and the filter's removals summed over all orders (``shapley``)."""
    n = len(filters)
    places = [
        F.struct(F.lit(1 << at).alias("bit"), F.lit(sum(1 << b for b in before)).alias("before"),
                 F.lit(math.factorial(size) * math.factorial(n - 1 - size)).alias("orders"))
        for at in range(n)
        for size in range(n)
        for before in combinations([b for b in range(n) if b != at], size)
    ]
    mask, bit, before = F.col("mask"), F.col("place.bit"), F.col("place.before")
    fails, gone = mask.bitwiseAND(bit) != 0, mask.bitwiseAND(before) != 0

    def total(condition: Column, what: str = "n") -> Column:
        return F.sum(F.when(condition, F.col(what)).otherwise(0))

    found = counts.withColumn("place", F.explode(F.array(*places))).groupBy("part", "place").agg(
        total(~fails & ~gone).alias("kept"),
        total(fails & ~gone).alias("removed"),
        total(fails & gone).alias("redundant"),
        total(mask == bit).alias("unique_fails"),
        total(fails & ~gone, "good").alias("good_lost"),
        total(fails & ~gone, "toxic").alias("toxic_lost"),
    )
    of_filter = Window.partitionBy("part", "place.bit")
    shapley = F.sum(F.col("removed") * F.col("place.orders")).over(of_filter)
    return found.select("part", "place.bit", "place.before", *found.columns[2:], shapley.alias("shapley"))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per part, order of the filters and step: ``part, filter_order,
    step, kept, removed, redundant, unique_fails, good_lost, toxic_lost, shapley``.

    No documents give no rows. Labels of unknown documents play no part."""
    filters = "".join(text_failures(F.lit(""))) + COPY
    steps = [
        ("".join(order), step + 1, 1 << filters.index(name), sum(1 << filters.index(other) for other in order[:step]))
        for order in permutations(filters)
        for step, name in enumerate(order)
    ]
    orders = docs.sparkSession.createDataFrame(steps, "filter_order string, step int, bit int, before int")
    counts = stored(count_masks(failure_masks(docs), labels), "filter_audit")
    return effects(counts, filters).join(F.broadcast(orders), ["bit", "before"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"
    )


def audit_filters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit_filters(documents(spark, tables_dir), read_parquet_table(spark, tables_dir, "labels"))
