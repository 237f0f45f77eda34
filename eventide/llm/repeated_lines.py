"""Lines that many documents share are dropped from all of them.

Lines travel as hashes, range-partitioned and sorted by hash, document and
position, and stream through each task once. The first occurrences of a line
wait until enough documents hold it; after that its lines are marked as they
pass. A very common line may fill several partitions: what is undecided at a
partition's edges is settled from the counts of both sides. The result is a
compressed bitmap per document. Only texts that lose a line are shuffled to meet
their bitmaps; the others pass straight through.

Of repeated rows each gets the same result, and they count as one document. Texts
are read whole whatever their length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.llm.membership import mark_possible_members
from eventide.llm.texts import documents, same_document, stored, text_key, whole_text

#: Occurrences held until their line proves frequent; more are settled afterwards.
MOST_WAITING = 50_000
LINES = "doc_id long, text_key long, position int, line binary"


def line_key(line: bytes) -> bytes:
    """What makes two lines equal: the line without outer white space, A-Z as
    lower case."""
    return line.strip().lower()


def hashed_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each line that is not blank."""
    for batch in batches:
        ids, keys, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2).cast(pa.binary()).to_pylist()
        for doc_id, key, text in zip(ids, keys, texts):
            rows = [(at, xxhash.xxh3_128_digest(k)) for at, line in enumerate(text.split(b"\n")) if (k := line_key(line))]
            for start in range(0, len(rows), 100_000):
                part = rows[start : start + 100_000]
                columns = [[doc_id] * len(part), [key] * len(part), [r[0] for r in part], [r[1] for r in part]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.binary()))],
                    ["doc_id", "text_key", "position", "line"],
                )


def mark_frequent(batches: Iterator[pa.RecordBatch], min_documents: int) -> Iterator[pa.RecordBatch]:
    """Stream sorted lines; yield those known to be frequent (``line`` null),
    those to be settled with other partitions (``line`` set), and for the lines to
    be settled how many documents hold them here (``n_documents`` set)."""
    out: list[tuple] = []

    def rows() -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(column.to_pylist() for column in batch.columns))

    def flush() -> pa.RecordBatch:
        columns = list(zip(*out))
        out.clear()
        types = (pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "text_key", "position", "line", "n_documents"])

    def edge(line: bytes, n: int, waiting: list[tuple]) -> None:
        out.extend((*row, line, None) for row in waiting)
        out.append((None, None, None, line, n))

    n_runs = 0
    for line, occurrences in groupby(rows(), key=lambda row: row[3]):
        n_runs, waiting, n, previous, unsettled = n_runs + 1, [], 0, None, False
        for doc_id, key, position, _ in occurrences:
            if (doc_id, key) != previous:
                previous, n = (doc_id, key), n + 1
            if n < min_documents:
                waiting.append((doc_id, key, position))
                if len(waiting) == MOST_WAITING:  # a text may repeat a line without end
                    out.extend((*row, line, None) for row in waiting)
                    waiting.clear()
                    unsettled = True
                    yield flush()
                continue
            out.extend((*row, None, None) for row in waiting)
            waiting.clear()
            out.append((doc_id, key, position, None, None))
            if len(out) >= 50_000:
                yield flush()
        if counted := n_runs == 1 or unsettled:
            edge(line, n, waiting)
    if n_runs and not counted:
        edge(line, n, waiting)
    if out:
        yield flush()


def pack(dropped: list[int]) -> bytes:
    """One bit per line up to the last dropped one, 1 for those that stay,
    compressed. Whatever follows stays too."""
    keep = np.ones((max(dropped) // 8 + 1) * 8, dtype=np.uint8)
    keep[dropped] = 0
    return zlib.compress(np.packbits(keep).tobytes())


def unpack(bitmap: bytes) -> np.ndarray:
    return np.unpackbits(np.frombuffer(zlib.decompress(bitmap), dtype=np.uint8))


def keep_bitmaps(docs: DataFrame, min_documents: int = 10) -> DataFrame:
    """``doc_id, text_key, n_dropped, bitmap`` of each document that loses a
    line, because at least ``min_documents`` documents hold it.

    Blank lines stay. Rows equal in id and text count as one document."""
    texts = docs.select(F.col("doc_id").cast("bigint"), text_key(whole_text()).alias("text_key"), whole_text().alias("text"))
    lines = stored(texts.mapInArrow(hashed_lines, LINES), "repeated_lines")
    ordered = lines.repartitionByRange("line", "doc_id", "text_key").sortWithinPartitions("line", "doc_id", "text_key", "position")
    marked = stored(
        ordered.mapInArrow(lambda batches: mark_frequent(batches, min_documents), f"{LINES}, n_documents long"), "repeated_lines"
    )
    edges = marked.filter("n_documents is not null").groupBy("line").agg(F.sum("n_documents").alias("n")).filter(F.col("n") >= min_documents)
    lines_of = marked.filter("n_documents is null")
    settled = lines_of.filter("line is not null").join(edges, "line", "left_semi")
    dropped = lines_of.filter("line is null").select("doc_id", "text_key", "position").unionByName(settled.select("doc_id", "text_key", "position"))

    @F.pandas_udf("binary")
    def packed(positions: pd.Series) -> pd.Series:
        return positions.map(pack)

    grouped = dropped.groupBy("doc_id", "text_key").agg(F.collect_set("position").alias("positions"))
    return grouped.select("doc_id", "text_key", F.size("positions").cast("bigint").alias("n_dropped"), packed("positions").alias("bitmap"))


@F.pandas_udf(T.StringType())
def kept_lines(texts: pd.Series, bitmaps: pd.Series) -> pd.Series:
    """The text without its dropped lines."""

    def apply(text: str, bitmap: bytes | None) -> str:
        if bitmap is None:
            return text
        lines = text.split("\n")
        keep = unpack(bitmap)
        return "\n".join(line for i, line in enumerate(lines) if i >= len(keep) or keep[i])

    return pd.Series([apply(*pair) for pair in zip(texts, bitmaps)], dtype=object)


def without_repeated_lines(docs: DataFrame, text: Column, min_documents: int = 10) -> DataFrame:
    """``docs`` as struct ``document``, with ``n_lines``, ``n_dropped`` and the
    remaining ``kept_text``."""
    bitmaps = stored(keep_bitmaps(docs, min_documents), "repeated_lines")
    rows = docs.select(F.struct("*").alias("document"), "doc_id", text_key(text).alias("text_key"), text.alias("text"))
    marked = mark_possible_members(rows, bitmaps, F.xxhash64(F.col("doc_id").cast("bigint"), "text_key"))
    losing = marked.filter("member")
    joined = losing.join(bitmaps.hint("shuffle_hash"), same_document(losing, bitmaps), "left")
    n_lines = (F.regexp_count("text", F.lit("\n")) + 1).cast("bigint").alias("n_lines")
    n_dropped = F.coalesce("n_dropped", F.lit(0).cast("bigint")).alias("n_dropped")
    changed = joined.select("document", n_lines, n_dropped, kept_lines("text", "bitmap").alias("kept_text"))
    whole = marked.filter("not member").select("document", n_lines, F.lit(0).cast("bigint").alias("n_dropped"), F.col("text").alias("kept_text"))
    return changed.unionByName(whole)


def repeated_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = documents(spark, tables_dir).select("doc_id", "text")
    kept = without_repeated_lines(docs, whole_text())
    return kept.select("document.doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


REPEATED_LINES_SQL = """
WITH lines AS (
  SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
         generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS position
  FROM documents
), keyed AS (
  SELECT *, translate(regexp_replace(line, '^[\\x20\\x09-\\x0D]+|[\\x20\\x09-\\x0D]+$', '', 'g'),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
  FROM lines
), frequent AS (
  SELECT key FROM keyed WHERE key <> '' GROUP BY key HAVING count(DISTINCT doc_id) >= 10
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (key IN (FROM frequent)) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (key NOT IN (FROM frequent)), '')) AS kept_sha256
FROM keyed GROUP BY doc_id
"""
