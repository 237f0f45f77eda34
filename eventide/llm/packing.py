"""Pack documents into training sequences of several permitted lengths.

Best fit, largest first: a document goes where the least room is left over. If
no open sequence has room, a new one is opened. Its length depends on what is still
to be packed: each permitted length is filled in thought, and the one that costs
least per word packed is taken, counting a fixed cost per sequence and attention
that grows with the square of its length. In the end each sequence shrinks to the
shortest permitted length that holds its contents. Should a single length have cost
less than the mix, it is used instead.

Of equal documents each is packed; the order of rows decides ties. A missing text
has no words.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.texts import count_words, documents, stored, whole_text

PACKED = "doc_id long, piece long, start long, length long, sequence long, offset long, capacity long"


@dataclass(frozen=True)
class Sequences:
    lengths: tuple[int, ...] = (512, 1024, 2048, 4096, 8192)
    #: Cost of a sequence besides its length, in words.
    fixed_cost: float = 256.0
    #: Length at which attention costs as much as everything else.
    attention_scale: float = 65536.0
    #: Pieces packed together; only their last sequences stay part empty.
    group_pieces: int = 50_000

    def cost(self, length: int) -> float:
        return self.fixed_cost + length + length * length / self.attention_scale


class Remaining:
    """The lengths of the pieces still to be packed."""

    def __init__(self, lengths: list[int]) -> None:
        self.counts = Counter(lengths)
        self.present = sum(1 << length for length in self.counts)

    def remove(self, length: int) -> None:
        self.counts[length] -= 1
        if not self.counts[length]:
            self.present ^= 1 << length

    def fill(self, room: int) -> int:
        """Words that a sequence of ``room`` words would get, largest pieces first."""
        left, below = room, room + 1
        while fitting := self.present & ((1 << min(left + 1, below)) - 1):
            below = fitting.bit_length() - 1
            left -= below * min(self.counts[below], left // below)
        return room - left


def best_fit(lengths: list[int], sequences: Sequences, only: int | None = None) -> tuple[list[int], list[int], list[int]]:
    """For pieces given largest first: sequence and offset of each, and the final
    capacity of every sequence. Pieces may not exceed the longest length. With
    ``only``, all sequences are opened at that length."""
    permitted = sorted(sequences.lengths)
    holding = lambda words: permitted[bisect_left(permitted, words)]
    left_over = Remaining(lengths)
    by_room: dict[int, list[int]] = {}
    rooms = 0  # bit r is set if some sequence has room for r more words
    filled: list[int] = []
    places, offsets = [], []

    def cost_per_word(capacity: int) -> float:
        words = left_over.fill(capacity)
        return sequences.cost(holding(words)) / words

    for length in lengths:
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            at, room = len(filled), only or min((c for c in permitted if c >= length), key=cost_per_word)
            filled.append(0)
        left_over.remove(length)
        places.append(at)
        offsets.append(filled[at])
        filled[at] += length
        if left := room - length:
            by_room.setdefault(left, []).append(at)
            rooms |= 1 << left
    return places, offsets, [holding(words) for words in filled]


def cheapest_fit(lengths: list[int], sequences: Sequences) -> tuple[list[int], list[int], list[int]]:
    """The mix of lengths, or the single length that costs less."""
    single = [length for length in sorted(sequences.lengths) if lengths and length >= lengths[0]]
    ways = [best_fit(lengths, sequences, only) for only in (None, *single)]
    return min(ways, key=lambda way: sum(map(sequences.cost, way[2])))


def pack_documents(docs: DataFrame, sequences: Sequences = Sequences()) -> DataFrame:
    """``doc_id, piece, start, length, sequence, offset, capacity``.

    Each document row appears once, or once per piece if it exceeds the longest
    length: words ``start`` to ``start + length`` of it lie at ``offset`` of
    ``sequence``. A document without words has one row and no sequence."""
    longest = max(sequences.lengths)
    sized = stored(
        docs.select(F.col("doc_id").cast("bigint"), count_words(whole_text()).alias("words"), F.monotonically_increasing_id().alias("row")), "packing"
    )
    n_pieces = F.greatest(F.ceil(F.col("words") / longest), F.lit(1))
    groups = max(1, -(-(sized.agg(F.sum(n_pieces)).first()[0] or 0) // sequences.group_pieces))
    start = F.col("piece") * longest
    pieces = (
        sized.withColumn("piece", F.explode(F.sequence(F.lit(0), n_pieces - 1)))
        .withColumn("start", start)
        .withColumn("length", F.least(F.lit(longest), F.col("words") - start))
        .withColumn("group", F.pmod(F.xxhash64("row", "piece"), F.lit(groups)))
    )

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), ("row", "ascending"), ("piece", "ascending")])
        lengths = [n for n in table["length"].to_pylist() if n]
        places, offsets, capacities = cheapest_fit(lengths, sequences)
        none = [None] * (table.num_rows - len(lengths))
        first = table["group"][0].as_py() << 32
        found = {
            "sequence": [first + at for at in places] + none,
            "offset": offsets + none,
            "capacity": np.array(capacities, dtype=np.int64)[places].tolist() + none,
        }
        columns = [table[name] for name in ("doc_id", "piece", "start", "length")] + [pa.array(c, pa.int64()) for c in found.values()]
        return pa.table(columns, names=["doc_id", "piece", "start", "length", *found])

    return pieces.groupBy("group").applyInArrow(pack, PACKED)


def pack_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pack_documents(documents(spark, tables_dir))
