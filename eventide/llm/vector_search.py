"""The exact best matches of query vectors among all vectors, by inner product.

Queries are taken in slabs of a fixed size, which every task holds while its
share of the vectors streams by. Each batch of vectors and each tile of the slab
give one matrix product, from which only the best of every query are kept. Each
task ends with one short list per query. A tree of merges joins the lists of a few
tasks at a time until one is left, so no merge grows with the number of tasks. The
vectors themselves are never shuffled, and memory doesn't grow with their number.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.texts import stored
from eventide.llm.vectors import matrix, whole_numbers
from eventide.session import run_folder
from eventide.sources.tables import read_parquet_table

#: Queries held by a task at once: 16 MB of 64 components.
SLAB = 65_536
#: Queries in one matrix product, whose lists also travel together.
TILE = 1_024
#: Lists merged at once.
FAN_IN = 16
#: The lists of one tile's queries over one share of the vectors, end to end.
LISTS = "tile long, share long, query_ids array<long>, vec_ids array<long>, scores array<long>"
#: Marks a place in a list that no vector has taken yet.
NONE = np.iinfo(np.int64).min


def products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products: floating point is used where it can't round."""
    greatest = float(np.abs(queries).max()) * float(np.abs(vectors).max()) * queries.shape[1]
    if greatest >= 2.0**63:
        raise OverflowError("components are too large for 64-bit inner products")
    kind = np.float32 if greatest < 2**24 else np.float64 if greatest < 2**53 else np.int64
    return queries.astype(kind) @ vectors.astype(kind).T


def best_of_tile(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Per row the ``k`` greatest scores and their columns, the smaller column
    first among equal scores. Overwrites ``scores``."""
    rows = np.arange(len(scores))
    best, columns = (np.empty((len(scores), min(k, scores.shape[1])), dtype=np.int64) for _ in range(2))
    for place in range(best.shape[1]):
        columns[:, place] = at = scores.argmax(axis=1)
        best[:, place] = scores[rows, at]
        scores[rows, at] = NONE
    return best, columns


def best_of_lists(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Per row the ``k`` greatest scores and their ids, the smaller id first among
    equal scores."""
    # ~score is -score - 1, which unlike -score exists for every score
    best = np.lexsort((ids, ~scores), axis=1)[:, :k]
    return np.take_along_axis(scores, best, 1), np.take_along_axis(ids, best, 1)


def best_in_share(batches: Iterator[pa.RecordBatch], slab: Broadcast, first_tile: int, k: int) -> Iterator[pa.RecordBatch]:
    """The best ``k`` of each query among the vectors of one task, as ``LISTS``."""
    query_rows, query_ids, queries = slab.value
    scores, ids = np.full((len(queries), k), NONE), np.zeros((len(queries), k), dtype=np.int64)
    tiles = [slice(start, start + TILE) for start in range(0, len(queries), TILE)]
    for batch in batches:
        if not batch.num_rows:
            continue
        vec_ids, rows = (batch[name].to_numpy(zero_copy_only=False) for name in ("vec_id", "row"))
        in_order = np.argsort(vec_ids, kind="stable")
        vec_ids, rows = vec_ids[in_order], rows[in_order]
        vectors = matrix(batch["vector"], queries.shape[1])[in_order]
        for tile in tiles:
            tile_scores = products(queries[tile], vectors)
            _, asking, itself = np.intersect1d(query_rows[tile], rows, assume_unique=True, return_indices=True)
            tile_scores[asking, itself] = NONE
            found, columns = best_of_tile(tile_scores, k)
            both, both_ids = np.hstack([scores[tile], found]), np.hstack([ids[tile], vec_ids[columns]])
            scores[tile], ids[tile] = best_of_lists(both, both_ids, k)
    share = TaskContext.get().partitionId()
    for number, tile in enumerate(tiles, start=first_tile):
        row = {"tile": number, "share": share, "query_ids": query_ids[tile], "vec_ids": ids[tile].ravel(), "scores": scores[tile].ravel()}
        yield pa.RecordBatch.from_pylist([row])


def merge_lists(lists: pa.Table, k: int) -> pa.Table:
    """Several lists of the same queries, merged into one."""
    queries = len(lists["query_ids"][0])

    def side_by_side(name: str) -> np.ndarray:
        values = lists[name].combine_chunks().flatten().to_numpy()
        return values.reshape(len(lists), queries, k).swapaxes(0, 1).reshape(queries, -1)

    scores, ids = best_of_lists(side_by_side("scores"), side_by_side("vec_ids"), k)
    merged = {name: lists[name][0].as_py() for name in ("tile", "share", "query_ids")}
    return pa.Table.from_pylist([merged | {"vec_ids": ids.ravel(), "scores": scores.ravel()}])


def merge_shares(lists: DataFrame, k: int, fan_in: int = FAN_IN) -> DataFrame:
    """One list per query: each level of the tree merges those of ``fan_in``
    neighbouring shares."""
    while (lists.agg(F.max("share")).first()[0] or 0) > 0:
        groups = lists.withColumn("share", F.floor(F.col("share") / fan_in)).groupBy("tile", "share")
        lists = stored(groups.applyInArrow(lambda group: merge_lists(group, k), LISTS), "vector_search")
    return lists


def slabs(queries: DataFrame, size: int, components: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Row numbers, ids and vectors of ``size`` queries at a time; at least one slab."""
    held: list = []

    def arrays() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rows, ids, vectors = zip(*held) if held else ((), (), ())
        return np.array(rows, np.int64), np.array(ids, np.int64), np.array(vectors, np.int32).reshape(-1, components)

    some = False
    for row in queries.select("row", "vec_id", "vector").toLocalIterator():
        held.append(row)
        if len(held) == size:
            yield arrays()
            held, some = [], True
    if held or not some:
        yield arrays()


def best_matches(
    embeddings: DataFrame, asks: Column, k: int = 5, scale: int = 256, components: int = 64, slab_size: int = SLAB, fan_in: int = FAN_IN
) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each row where ``asks`` holds, the
    ``k`` other rows with the greatest inner product, or all if there are fewer.

    Equal scores go by the smaller ``vec_id``. Rows without an id take no part,
    nor do vectors with missing or infinite components or another number of
    them. Of rows that repeat an id each is a query and a match of its own."""
    spark = embeddings.sparkSession
    row = F.monotonically_increasing_id().alias("row")
    vectors = whole_numbers(embeddings.filter("vec_id is not null"), scale, components, asks.alias("asks"), row)
    vectors = stored(vectors, "vector_search")
    folder = run_folder(spark, "vector_search")
    shares = vectors.select("row", "vec_id", "vector")
    first_tile = 0
    for slab in slabs(vectors.filter("asks"), slab_size, components):
        held = spark.sparkContext.broadcast(slab)
        found = shares.mapInArrow(lambda batches: best_in_share(batches, held, first_tile, k), LISTS)
        found.write.mode("append").parquet(folder)
        held.destroy()
        first_tile += math.ceil(slab_size / TILE)
    lists = merge_shares(spark.read.schema(LISTS).parquet(folder), k, fan_in)
    places = lists.select("query_ids", F.posexplode(F.arrays_zip("vec_ids", "scores")).alias("place", "match"))
    return places.filter(F.col("match.scores") != int(NONE)).select(
        F.get("query_ids", F.floor(F.col("place") / k).cast("int")).alias("query_id"),
        (F.col("place") % k + 1).alias("rank"),
        F.col("match.vec_ids").alias("vec_id"),
        F.col("match.scores").alias("score"),
    )


def nearest_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fiftieth vector against all."""
    return best_matches(read_parquet_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)
