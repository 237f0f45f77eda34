"""k-means over whole-number vectors, with few distances computed.

Each vector keeps a lower bound of its distance to all centroids but its own. As
long as its own centroid is nearer than that bound, no other needs a look. When
centroids move, the bound has to give way. The usual allowance is the longest
move. Here the sphere around a cluster's vectors limits it: seen from a
centroid's old place, all of the cluster lies within a cone, and a move shortens
distances only by its part along that cone. A centroid that moves sideways or
away costs the bound little or nothing.

Centroids are exact (floors of whole sums over whole counts), so the result
doesn't depend on how vectors are spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.texts import Handover
from eventide.llm.vectors import matrix, whole_numbers
from eventide.sources.tables import read_parquet_table

#: What a batch reports per cluster besides the sums of its components.
COUNT, INERTIA, FARTHEST, SUMS = range(4)
ASSIGNED = "vec_id long, vector array<int>, cluster int, distance long, bound double, totals array<long>"
#: Bounds are doubles; a vector this near to its bound is looked at exactly.
ROUNDING = 1e-9
#: Squared distances must fit 64 bits.
LARGEST_DISTANCE = 2.0**62


@dataclass(frozen=True)
class KMeans:
    clusters: int = 8
    rounds: int = 10
    scale: int = 1024
    components: int = 64
    seed: str = "3:"


def cone_drift(center: np.ndarray, radius: float, old: np.ndarray, new: np.ndarray) -> float:
    """How much nearer a centroid moving from ``old`` to ``new`` can get to any
    vector in the sphere. Negative if it moves away from all of them.

    For a vector in direction u from ``old``, the distance shrinks by at most the
    part of the move along u. The plane through ``center`` and both places holds
    the u closest to the move."""
    move, sight = new - old, center - old
    length, away = np.linalg.norm(move), np.linalg.norm(sight)
    if length == 0 or away <= radius:
        return float(length)
    angle = np.arccos(np.clip(move @ sight / (length * away), -1, 1)) - np.arcsin(radius / away)
    return float(length * np.cos(max(angle, 0)))


def loosening(centers: np.ndarray, radii: np.ndarray, moved: np.ndarray) -> np.ndarray:
    """Per cluster, how far the bounds of its vectors must come down."""
    old, new = centers.astype(float), moved.astype(float)
    drifts = [
        [cone_drift(old[i], radii[i], old[j], new[j]) for j in range(len(old)) if j != i] or [0.0] for i in range(len(old))
    ]
    return np.array([max(row) for row in drifts])


def nearest(vectors: np.ndarray, own: np.ndarray, bound: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, ...]:
    """``cluster, distance, bound, looked``: squared distances to the nearest
    centroid (the smaller number among equals), and which vectors were compared
    with every centroid."""

    def squared(these: np.ndarray, centers: np.ndarray) -> np.ndarray:
        apart = these - centers
        return (apart * apart).sum(axis=1)

    distance = squared(vectors, centroids[own])
    looked = np.sqrt(distance) * (1 + ROUNDING) >= bound * (1 - ROUNDING)
    own, bound = own.copy(), bound.copy()
    if looked.any():
        unsure = vectors[looked]
        all_distances = np.stack([squared(unsure, center) for center in centroids], axis=1)
        own[looked] = first = all_distances.argmin(axis=1)
        distance[looked] = all_distances[np.arange(len(unsure)), first]
        if len(centroids) > 1:
            bound[looked] = np.sqrt(np.partition(all_distances, 1, axis=1)[:, 1])
        else:
            bound[looked] = np.inf
    return own, distance, bound, looked


def batch_totals(vectors: np.ndarray, own: np.ndarray, distance: np.ndarray, clusters: int) -> np.ndarray:
    totals = np.zeros((clusters, SUMS + vectors.shape[1]), dtype=np.int64)
    for cluster in np.unique(own):
        members = own == cluster
        totals[cluster, :SUMS] = members.sum(), distance[members].sum(), distance[members].max()
        totals[cluster, SUMS:] = vectors[members].sum(axis=0)
    return totals


def assign(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, allowance: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Give every vector to its nearest centroid. The first row of each batch
    carries the batch's totals."""
    farthest_apart = 4.0 * float(np.abs(centroids).max()) ** 2 * centroids.shape[1]
    for batch in batches:
        if not batch.num_rows:
            continue
        vectors = matrix(batch["vector"], centroids.shape[1])
        if max(farthest_apart, 4.0 * float(np.abs(vectors).max()) ** 2 * centroids.shape[1]) > LARGEST_DISTANCE:
            raise OverflowError("components are too large for 64-bit squared distances")
        own = batch["cluster"].to_numpy(zero_copy_only=False).astype(np.int64)
        bound = batch["bound"].to_numpy(zero_copy_only=False) - allowance[own]
        own, distance, bound, _ = nearest(vectors, own, bound, centroids)
        totals = batch_totals(vectors, own, distance, len(centroids)).ravel()
        yield pa.RecordBatch.from_arrays(
            [
                batch["vec_id"], batch["vector"], pa.array(own, pa.int32()), pa.array(distance), pa.array(bound),
                pa.array([totals] + [None] * (len(own) - 1), pa.list_(pa.int64())),
            ],
            names=["vec_id", "vector", "cluster", "distance", "bound", "totals"],
        )


def gather_totals(assigned: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The batches' totals summed up, one row per cluster; of ``FARTHEST`` the greatest."""
    width = SUMS + centroids.shape[1]
    entries = assigned.filter("totals is not null").select(F.posexplode("totals").alias("at", "value"))
    totals = np.zeros(len(centroids) * width, dtype=np.int64)
    for at, total, greatest in entries.groupBy("at").agg(F.sum("value"), F.max("value")).collect():
        totals[at] = greatest if at % width == FARTHEST else total
    return totals.reshape(-1, width)


def first_centroids(vectors: DataFrame, means: KMeans) -> np.ndarray:
    """The vectors whose ids have the smallest hashes; without an id they come last."""
    hashed = F.sha2(F.concat(F.lit(means.seed), F.col("vec_id").cast("string")).cast("binary"), 256)
    chosen = vectors.orderBy(hashed.asc_nulls_last(), "vector").limit(means.clusters).select("vector").collect()
    return np.array([row.vector for row in chosen], dtype=np.int64).reshape(-1, means.components)


def cluster_vectors(embeddings: DataFrame, means: KMeans = KMeans()) -> DataFrame:
    """``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256``
    per vector row, repeated ones too.

    ``distance`` is squared; inertia is its sum over the cluster and over all.
    Vectors with missing or infinite components, or another number of them,
    have no row. With fewer vectors than clusters each starts one; equal vectors
    all go to the first of their centroids."""
    rounds = Handover(embeddings.sparkSession, "clusters")
    unassigned = [F.lit(0).alias("cluster"), F.lit(float("-inf")).alias("bound")]
    vectors = rounds.store(whole_numbers(embeddings, means.scale, means.components, *unassigned))
    centroids = first_centroids(vectors, means)
    if not len(centroids):
        return _with_clusters(vectors.withColumn("distance", F.lit(0).cast("bigint")), [], centroids)

    allowance = np.zeros(len(centroids))
    for turn in range(means.rounds + 1):
        held = vectors.select("vec_id", "vector", "cluster", "bound")
        vectors = rounds.store(held.mapInArrow(lambda batches: assign(batches, centroids, allowance), ASSIGNED))
        totals = gather_totals(vectors, centroids)
        if turn < means.rounds:
            counts = totals[:, COUNT, None]
            moved = np.where(counts > 0, totals[:, SUMS:] // np.maximum(counts, 1), centroids)
            allowance = loosening(centroids, np.sqrt(totals[:, FARTHEST]) * (1 + ROUNDING), moved)
            centroids = moved
    return _with_clusters(vectors, totals[:, INERTIA].tolist(), centroids)


def _with_clusters(vectors: DataFrame, inertia: list[int], centroids: np.ndarray) -> DataFrame:
    digests = [hashlib.sha256(",".join(map(str, center)).encode()).hexdigest() for center in centroids.tolist()]

    def of_cluster(values: list, kind: str) -> Column:
        return F.get(F.array(*map(F.lit, values)).cast(f"array<{kind}>"), F.col("cluster"))

    return vectors.select(
        "vec_id", "cluster", "distance",
        of_cluster(inertia, "bigint").alias("cluster_inertia"),
        F.lit(sum(inertia)).cast("bigint").alias("inertia"),
        of_cluster(digests, "string").alias("centroid_sha256"),
    )


def cluster_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cluster_vectors(read_parquet_table(spark, tables_dir, "embeddings"))
