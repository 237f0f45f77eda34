"""Near-duplicates by SimHash, found by meeting in the middle.

Two fingerprints that differ in at most ``2 r`` bits have a value in common
that is at most ``r`` bits from either. So every fingerprint emits all values
within ``r`` bits of its own, and only fingerprints that emit the same value are
compared. For an odd distance ``2 r + 1`` the fingerprint is cut into three
blocks and emitted three times, with one block blanked: some blank hides at
least one of the differing bits, and the rest differ in at most ``2 r``.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.components import connected_components
from eventide.llm.texts import documents, stored, text_key, whole_text

BITS = 64
#: Shingles whose bits are counted at a time.
CHUNK = 1 << 16
#: Fingerprints that share a value are compared pair by pair up to this number,
#: and by spreading from one to the next beyond it.
SMALL_GROUP = 16


def simhash(text: bytes, shingle_words: int) -> int:
    """Bit ``i`` is 1 if it is set in over half the hashes of the text's word
    shingles, repeats included. A text without words gives 0."""
    words = text.lower().split()
    if not words:
        return 0
    joined, size = b" ".join(words), min(shingle_words, len(words))
    starts = [0, *accumulate(len(word) + 1 for word in words)]
    ends = starts[size:]
    digest = xxhash.xxh64_intdigest
    counts = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(ends), CHUNK):
        hashes = np.array([digest(joined[a : b - 1], 42) for a, b in zip(starts[at : at + CHUNK], ends[at : at + CHUNK])], dtype="<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    set_bits = (2 * counts > len(ends)).astype(np.uint8)
    return int.from_bytes(np.packbits(set_bits, bitorder="little").tobytes(), "little", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id, text_key, fingerprint`` (a signed long) of every document row;
    a missing text counts as empty."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(2).cast(pa.binary())
            found = pa.array([simhash(text.as_py(), shingle_words) for text in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), found], ["doc_id", "text_key", "fingerprint"])

    texts = docs.select(F.col("doc_id").cast("bigint"), text_key(whole_text()).alias("text_key"), whole_text().alias("text"))
    return texts.mapInArrow(compute, "doc_id long, text_key long, fingerprint long")


def signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def variants(distance: int) -> list[tuple[int, int]]:
    """Pairs ``(keep, flip)``: a fingerprint emits ``(fingerprint & keep) ^ flip``."""
    everything = (1 << BITS) - 1
    if distance % 2:
        cuts = [round(i * BITS / 3) for i in range(4)]
        keeps = [everything ^ ((1 << b) - (1 << a)) for a, b in zip(cuts, cuts[1:])]
    else:
        keeps = [everything]
    pairs = []
    for keep in keeps:
        bits = [1 << i for i in range(BITS) if keep >> i & 1]
        pairs += [(keep, sum(flips)) for n in range(distance // 2 + 1) for flips in combinations(bits, n)]
    return pairs


def spread(group: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect what is connected within ``group``: from each value
    to those still unreached within ``distance`` bits."""
    left, frontier = group[1:], [group[0]]
    while len(left):
        at = frontier.pop()
        near = np.bitwise_count(left ^ at) <= distance
        if near.any():
            found, left = left[near], left[~near]
            yield np.full(len(found), at), found
            frontier.extend(found)
        if not frontier and len(left):
            frontier, left = [left[0]], left[1:]


def links_in_groups(emitted: np.ndarray, values: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Verified links among the fingerprints of each group of equal ``emitted``."""
    edges = np.flatnonzero(np.diff(emitted)) + 1
    starts, ends = np.r_[0, edges], np.r_[edges, len(emitted)]
    sizes = ends - starts
    left, right = [np.empty(0, np.uint64)], [np.empty(0, np.uint64)]
    for start, end in zip(starts[sizes > SMALL_GROUP], ends[sizes > SMALL_GROUP]):
        for a, b in spread(values[start:end], distance):
            left.append(a)
            right.append(b)
    small = np.repeat((sizes > 1) & (sizes <= SMALL_GROUP), sizes)
    emitted, values = emitted[small], values[small]
    for apart in range(1, SMALL_GROUP):
        pairs = np.flatnonzero(emitted[:-apart] == emitted[apart:])
        if not len(pairs):
            break
        a, b = values[pairs], values[pairs + apart]
        close = np.bitwise_count(a ^ b) <= distance
        left.append(a[close])
        right.append(b[close])
    return np.concatenate(left), np.concatenate(right)


def spanning_links(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """From rows sorted by emitted value: links between fingerprints within
    ``distance`` bits, without those that close a ring within this task."""
    parents: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parents.setdefault(x, x)) != x:
            parents[x] = x = parents[up]
        return x

    def connect(emitted: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        a, b = links_in_groups(emitted, values, distance)
        fresh = []
        for x, y in np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)], axis=1), axis=0).view(np.int64).tolist():
            if (low := root(x)) != (high := root(y)):
                parents[high] = low
                fresh.append((x, y))
        return pa.RecordBatch.from_arrays([pa.array([pair[i] for pair in fresh], pa.int64()) for i in (0, 1)], ["a", "b"])

    held = [np.empty(0, np.int64), np.empty(0, np.uint64)]
    for batch in batches:
        new = batch.column(0).to_numpy(zero_copy_only=False), batch.column(1).to_numpy(zero_copy_only=False).view(np.uint64)
        emitted, values = (np.concatenate(pair) for pair in zip(held, new))
        if not len(emitted):
            continue
        whole = np.searchsorted(emitted, emitted[-1])  # the last group may go on in the next batch
        held = [emitted[whole:], values[whole:]]
        if whole:
            yield connect(emitted[:whole], values[:whole])
    if len(held[0]):
        yield connect(*held)


def near_duplicate_links(distinct: DataFrame, distance: int = 3) -> DataFrame:
    """``a, b``: pairs of distinct ``fingerprint`` values within ``distance``
    bits, enough of them to connect all that are connected."""
    emitted = F.transform(
        F.array(*[F.struct(F.lit(signed(keep)).alias("keep"), F.lit(signed(flip)).alias("flip")) for keep, flip in variants(distance)]),
        lambda v: F.col("fingerprint").bitwiseAND(v["keep"]).bitwiseXOR(v["flip"]),
    )
    # Each fingerprint becomes over a hundred rows. A stated number of tasks keeps
    # adaptive execution from leaving that to a few, as it does with small input.
    # Rows dealt by the plain column would count as dealt already, hence its hash.
    tasks = int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread_out = distinct.select("fingerprint").repartition(tasks, F.xxhash64("fingerprint"))
    rows = spread_out.select(F.explode(emitted).alias("emitted"), "fingerprint").repartition("emitted").sortWithinPartitions("emitted")
    return rows.mapInArrow(lambda batches: spanning_links(batches, distance), "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, distance: int = 3) -> DataFrame:
    """``doc_id, text_key, fingerprint, root, component_id`` of every document row.

    ``component_id`` is the smallest id that a chain of fingerprints within
    ``distance`` bits of each other reaches; missing ids are passed over, and it
    is missing if no row of the group has one. ``root``, the group's smallest
    fingerprint, tells all groups apart."""
    hashed = stored(fingerprints(docs, shingle_words), "simhash")
    distinct = hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(near_duplicate_links(distinct, distance))
    rooted = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    rooted = stored(rooted, "simhash")
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return hashed.join(rooted.join(smallest, "root").select("fingerprint", "root", "component_id"), "fingerprint").select(
        "doc_id", "text_key", "fingerprint", "root", "component_id"
    )


def as_hex(fingerprint: Column) -> Column:
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    found = near_duplicates(documents(spark, tables_dir))
    return found.select("doc_id", as_hex(F.col("fingerprint")).alias("fingerprint"), "component_id")
