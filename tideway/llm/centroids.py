"""Centroid clustering of embeddings in whole numbers, with distances from lookup tables.

Every component becomes an integer, so centroids, distances and sums are exact
and don't depend on how the rows are partitioned. In each round a task tabulates
the squared difference of every integer that occurs in a dimension to every
centroid; a vector's distances are then table rows gathered and summed. Only
sums, counts and centroids leave the tasks, a row for each cluster and task.

Vectors of another length, or with a NULL or non-finite component, are left
out. Rows that repeat an id count as vectors of their own. A row without an id
is clustered, but never starts a centroid unless too few rows have one. With
fewer vectors than centroids, each vector starts one. An empty table gives an
empty one. Squared distances have to fit a 64-bit integer: components up to a
million do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CLUSTERS = 16
DIMENSIONS = 64
ROUNDS = 3
SCALE = 64
SEED = 1
_ROWS = 4096  # vectors that a task holds as integers at a time


def _usable(vector: Column, dimensions: int) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (F.size(vector) == dimensions) & finite


def _integers(part: pa.RecordBatch, dimensions: int, scale: int) -> np.ndarray:
    flat = part.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(scale * flat).astype(np.int64).reshape(-1, dimensions)


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each vector's nearest centroid; the smaller number wins a tie."""
    total = np.zeros((len(vectors), len(centroids)), np.int64)
    for d in range(vectors.shape[1]):
        column = vectors[:, d]
        low, high = int(column.min()), int(column.max())
        if high - low < 4 * _ROWS:
            values, at = np.arange(low, high + 1), column - low
        else:
            values, at = np.unique(column, return_inverse=True)
        table = (values[:, None] - centroids[None, :, d]) ** 2
        total += table[at]
    cluster = total.argmin(axis=1)
    return cluster, total[np.arange(len(vectors)), cluster]


def _assign(vectors: DataFrame, centroids: np.ndarray, scale: int) -> DataFrame:
    """(id, cluster, distance) of every vector."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, _ROWS) for i in range(0, batch.num_rows, _ROWS)):
                cluster, distance = nearest(_integers(part, centroids.shape[1], scale), centroids)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(cluster, pa.int32()), pa.array(distance, pa.int64())], names=["id", "cluster", "distance"]
                )

    return vectors.mapInArrow(run, f"id {vectors.schema['id'].dataType.simpleString()}, cluster int, distance long")


def _totals(vectors: DataFrame, centroids: np.ndarray, scale: int) -> dict[int, tuple[int, int, list[int]]]:
    """Per non-empty cluster: number of vectors, summed distance, and summed components."""
    count, dimensions = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((count, dimensions + 2), np.int64)
        for batch in batches:
            for part in (batch.slice(i, _ROWS) for i in range(0, batch.num_rows, _ROWS)):
                rows = _integers(part, dimensions, scale)
                cluster, distance = nearest(rows, centroids)
                for c in np.unique(cluster):
                    here = cluster == c
                    sums[c] += [np.count_nonzero(here), distance[here].sum(), *rows[here].sum(axis=0)]
        yield pa.RecordBatch.from_arrays([pa.array(range(count), pa.int32()), pa.array(sums.tolist(), pa.list_(pa.int64()))], names=["cluster", "sums"])

    parts = vectors.mapInArrow(run, "cluster int, sums array<long>").where(F.col("sums")[0] > 0)
    added = parts.groupBy("cluster").agg(*[F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(dimensions + 2)])
    return {r[0]: (r[1], r[2], list(r[3:])) for r in added.collect()}  # at most one row for each centroid


def cluster_vectors(
    table: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, dimensions: int = DIMENSIONS, scale: int = SCALE,
    seed: int = SEED, id_col: str = "vec_id", vector_col: str = "embedding",
) -> tuple[DataFrame, DataFrame]:
    """Each vector's (id, `cluster`, `distance`), and a row for each cluster.

    That row holds `cluster`, `centroid`, `size`, `inertia` (summed distance)
    and `total_inertia`, the sum over all clusters.

    The vectors whose seeded id hashes are smallest start as centroids. A
    round assigns every vector to its nearest centroid and moves each
    centroid to the floored mean of its vectors; a centroid without vectors
    stays. After the last round the vectors are assigned once more.
    """
    vectors = table.select(table[id_col].alias("id"), table[vector_col].alias("vector")).where(_usable(F.col("vector"), dimensions))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = vectors.orderBy(order.asc_nulls_last(), "vector").limit(clusters).select("vector").collect()
    centroids = np.array([[int(np.floor(scale * float(x))) for x in r[0]] for r in first], np.int64).reshape(-1, dimensions)
    totals: dict = {}
    for last in [False] * rounds + [True]:
        totals = _totals(vectors, centroids, scale) if len(centroids) else {}
        for c, (count, _, sums) in ({} if last else totals).items():
            centroids[c] = [s // count for s in sums]
    total = sum(t[1] for t in totals.values())
    ends = [(c, x.tolist(), *totals.get(c, (0, 0))[:2], total) for c, x in enumerate(centroids)]
    schema = "cluster int, centroid array<long>, size long, inertia long, total_inertia long"
    found = _assign(vectors, centroids, scale) if ends else vectors.select("id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance"))
    return found.withColumnRenamed("id", id_col), table.sparkSession.createDataFrame(ends, schema)


def clustered_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's cluster and distance, with the inertia of its cluster and of all, and its centroid's checksum."""
    found, clusters = cluster_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    ends = clusters.select(
        "cluster", F.col("inertia").alias("cluster_inertia"), F.col("total_inertia").alias("inertia"),
        F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"),
    )
    return found.join(F.broadcast(ends), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
