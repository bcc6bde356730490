"""Exact k-means over integer vectors, searched from coarse to fine Walsh-Hadamard coefficients.

Vectors and centroids are transformed once per step.  The transform keeps
distances (times the number of components) and gathers most of a smooth
vector's length in its first coefficients.  The search adds up squared
differences coefficient by coefficient, in groups.  A centroid whose partial sum
already exceeds the whole distance to the best first guess is dropped; those
left are finished, so the result is exact.

Spark holds the vectors; only centroids and sums over clusters reach the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.frames import stored
from marketlens.session import ship_package

SIZE = 64
#: Ends of the groups of coefficients that the search adds at once.
STEPS = (4, 8, 16, 32, SIZE)
#: Integer components are held within this magnitude, so that distances fit 64 bits.
LARGEST = 1 << 24


def _basis() -> np.ndarray:
    """Walsh functions as rows, ordered by their number of sign changes."""
    rows = np.ones((1, 1), np.int64)
    while len(rows) < SIZE:
        rows = np.block([[rows, rows], [rows, -rows]])
    return rows[np.argsort((np.diff(rows) != 0).sum(1))]


BASIS = _basis()


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of, and squared distance to, the nearest centroid of each vector; both sides are transformed."""
    first = ((vectors[:, None, : STEPS[0]] - centroids[None, :, : STEPS[0]]) ** 2).sum(2)
    limit = ((vectors - centroids[first.argmin(1)]) ** 2).sum(1)
    rows, numbers = np.nonzero(first <= limit[:, None])
    so_far = first[rows, numbers]
    for a, b in zip(STEPS, STEPS[1:]):
        so_far = so_far + ((vectors[rows, a:b] - centroids[numbers, a:b]) ** 2).sum(1)
        left = so_far <= limit[rows]
        rows, numbers, so_far = rows[left], numbers[left], so_far[left]
    finished = np.full(first.shape, np.iinfo(np.int64).max)
    finished[rows, numbers] = so_far
    return finished.argmin(1), finished.min(1) // SIZE


def _coefficients(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.int32).reshape(-1, SIZE).astype(np.int64)


def _transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            values = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, SIZE)
            integers = np.clip(np.floor(np.clip(values, -LARGEST, LARGEST) * 1024), -LARGEST, LARGEST).astype(np.int64)
            rows = (integers @ BASIS.T).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([r.tobytes() for r in rows], pa.binary())], names=["vec_id", "coefficients"])


def _sums(centroids: np.ndarray):
    """Sums of the coefficients over each cluster, and its number of vectors at position ``SIZE``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(centroids), SIZE + 1), np.int64)
        for batch in batches:
            if batch.num_rows:
                vectors = _coefficients(batch.column(0))
                number, _ = nearest(vectors, centroids)
                for c in np.unique(number):
                    total[c] += np.append(vectors[number == c].sum(0), (number == c).sum())
        cluster, position = np.nonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array(cluster, pa.int32()), pa.array(position, pa.int32()), pa.array(total[cluster, position])], names=["cluster", "position", "total"]
        )

    return run


def _assign(centroids: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                number, distance = nearest(_coefficients(batch.column(1)), centroids)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(number, pa.int32()), pa.array(distance)], names=["vec_id", "cluster", "distance"])

    return run


def cluster_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, seed: int = 3) -> DataFrame:
    """Clusters of ``vectors`` (vec_id, embedding, any others): vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256.

    Vectors with exactly 64 components, all finite, take part; other rows are
    left out.  A component x counts as floor(1024 x), held within +-2^24.
    The first centroids are the vectors with the smallest SHA-256 of
    "seed:vec_id", equal ids by their components, null ids last.  Each round
    assigns all vectors, ties to the smaller number, and moves every centroid to
    the rounded-down mean of its vectors; one without vectors stays.  Rounds
    end early once nothing moves.  Fewer vectors than ``clusters`` give fewer
    clusters; no vectors give no rows.  Repeated rows each count.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    values = F.col("embedding").cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where((F.size("embedding") == SIZE) & finite).select(F.col("vec_id").cast("long").alias("vec_id"), values.alias("embedding"))
    points = stored(usable.mapInArrow(_transform, "vec_id long, coefficients binary"), "coefficients")

    order = [F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256).asc_nulls_last(), "coefficients"]
    first = [r.coefficients for r in points.orderBy(*order).limit(clusters).collect()]
    centroids = np.array([np.frombuffer(x, np.int32) for x in first], np.int64).reshape(-1, SIZE)
    # the basis is orthogonal, so its transpose undoes the transform but for the factor SIZE
    components = centroids @ BASIS // SIZE
    for _ in range(rounds if first else 0):
        found = points.select("coefficients").mapInArrow(_sums(centroids), "cluster int, position int, total long")
        total = np.zeros((len(first), SIZE + 1), object)
        for r in found.groupBy("cluster", "position").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect():
            total[r.cluster, r.position] = int(r.total)
        moved = components.copy()
        for c in np.flatnonzero(total[:, SIZE]):
            moved[c] = (total[c, :SIZE] @ BASIS.astype(object)) // (SIZE * total[c, SIZE])
        if (moved == components).all():
            break
        components, centroids = moved, moved @ BASIS.T

    if not first:
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
    assigned = stored(points.mapInArrow(_assign(centroids), "vec_id long, cluster int, distance long"), "clusters")
    inertia = {r.cluster: int(r.total) for r in assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    fits = lambda total: total if total < 1 << 63 else None
    digest = lambda c: hashlib.sha256(",".join(map(str, components[c].tolist())).encode()).hexdigest()
    rows = [(c, fits(total), fits(sum(inertia.values())), digest(c)) for c, total in inertia.items()]
    facts = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(facts), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark, root: str) -> DataFrame:
    """All ``embeddings`` in eight clusters."""
    return cluster_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
