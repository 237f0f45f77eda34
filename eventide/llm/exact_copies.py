"""Exact duplicates: a Bloom filter of repeated hashes decides which rows shuffle.

Texts are equal when they agree after each run of white space is replaced by
one space. The first pass marks, in a blocked Bloom filter, the bits that two
or more rows set. In the second pass only rows whose bits are all marked are
grouped by their hash; every other row is unique and passes straight through.
The filter can only err by sending a unique row to the grouping, so the result
is exact at any filter size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.texts import SPACE, documents, stored, whole_text

BLOCK_BITS = 1 << 15

#: Runs of white space that are not already a single space.
UNEVEN_SPACE = rf"[\x09-\x0D][{SPACE}]*|\x20[{SPACE}]+"


def even_spaces(text: Column) -> Column:
    return F.regexp_replace(text, UNEVEN_SPACE, " ")


def mark_possible_repeats(rows: DataFrame, column: str, bits_per_row: int = 16, max_filter_mb: int = 256) -> DataFrame:
    """``rows`` with a boolean ``repeated``: false only if no other row has the
    same value of ``column``.

    The broadcast filter takes ``bits_per_row`` bits a row and at most
    ``max_filter_mb``. Beyond that size more unique rows are marked."""
    wanted = max(1, rows.count() * bits_per_row // BLOCK_BITS)
    blocks = min(1 << wanted.bit_length(), max_filter_mb * (1 << 23) // BLOCK_BITS)
    hashed = F.xxhash64(column)
    placed = rows.withColumn("_block", F.pmod(hashed, F.lit(blocks))).withColumn(
        "_bits", F.array(*[F.shiftrightunsigned(hashed, at) % BLOCK_BITS for at in (34, 49)])
    )
    shared = placed.select("_block", F.explode("_bits").alias("bit")).groupBy("_block", "bit").count().filter("count > 1")
    bitmaps = shared.groupBy("_block").agg(F.bitmap_construct_agg("bit").alias("_bitmap"))

    tests = [
        f"(conv(hex(substring(_bitmap, cast(_bits[{i}] div 8 as int) + 1, 1)), 16, 10) div shiftleft(1, cast(_bits[{i}] % 8 as int))) % 2 = 1"
        for i in (0, 1)
    ]
    marked = placed.join(F.broadcast(bitmaps), "_block", "left")
    return marked.select(*rows.columns, F.coalesce(F.expr(" and ".join(tests)), F.lit(False)).alias("repeated"))


def exact_copies(docs: DataFrame) -> DataFrame:
    """One row per document row: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Of equal texts the row with the smallest id is kept (missing ids last), and
    one only, also among rows that repeat an id. A missing text equals an empty
    one. ``text_sha256`` is the digest of the text with even spaces."""
    digest = F.unhex(F.sha2(even_spaces(whole_text()).cast("binary"), 256))
    hashed = stored(docs.select("doc_id", digest.alias("digest"), F.monotonically_increasing_id().alias("row")), "exact_copies")
    marked = mark_possible_repeats(hashed, "digest")
    suspects = marked.filter("repeated")
    groups = suspects.groupBy("digest").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "row")).alias("first"),
        F.count("*").alias("group_size"),
    )
    groups = stored(groups, "exact_copies")  # the join may then split the rows of a large group
    sha = F.lower(F.hex("digest")).alias("text_sha256")
    grouped = suspects.join(groups, "digest").select(
        "doc_id", F.col("first.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("first.row")).alias("kept"), sha
    )
    alone = marked.filter(~F.col("repeated")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("bigint").alias("group_size"), F.lit(True).alias("kept"), sha
    )
    return alone.unionByName(grouped)


def exact_copies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exact_copies(documents(spark, tables_dir))


EXACT_COPIES_SQL = """
WITH texts AS (
  SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\\x20\\x09-\\x0D]+', ' ', 'g')) AS text_sha256 FROM documents
)
SELECT doc_id,
       min(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept,
       text_sha256
FROM texts WINDOW same AS (PARTITION BY text_sha256)
"""
