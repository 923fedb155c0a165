"""Clusters of vectors around centroids, with exact integer distances read from tables.

Components are turned into integers, of which few different ones occur in a dimension.  Each round
tabulates, per dimension, the squared difference between every occurring integer and every centroid.
The distances of many vectors are then gathered from these tables and summed.  All figures are whole
numbers, so results do not depend on how Spark splits the vectors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenledger.llm.tables import stored

#: Larger integers count as this one, so that sums of squares fit 64 bits.
LARGEST = 1 << 27


def _as_integers(size: int, scale: int):
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pc.equal(pc.fill_null(pc.list_value_length(batch.column("vector")), -1), size))
            values = batch.column("vector").flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
            usable = np.isfinite(values).all(axis=1)
            cells = np.clip(np.floor(values[usable] * scale), -LARGEST, LARGEST).astype(np.int32)
            ids = batch.column("vec_id").filter(pa.array(usable))
            yield pa.RecordBatch.from_arrays([ids, pa.array([row.tobytes() for row in cells], pa.binary())], ["vec_id", "cells"])

    return convert


def _matrix(cells: pa.Array, size: int) -> np.ndarray:
    return np.frombuffer(b"".join(cells.to_pylist()), dtype=np.int32).reshape(-1, size).astype(np.int64)


def nearest(cells: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each row (the smallest of equals), and its squared distance."""
    total = np.zeros((len(cells), len(centroids)), dtype=np.int64)
    for column, centers in zip(cells.T, centroids.T, strict=True):
        low, high = column.min(initial=LARGEST), column.max(initial=-LARGEST)
        if high - low < len(column):
            values, at = np.arange(low, high + 1), column - low
        else:  # widely spread: only the integers that occur
            values, at = np.unique(column, return_inverse=True)
        total += ((values[:, None] - centers) ** 2)[at]
    cluster = total.argmin(axis=1)
    return cluster, total[np.arange(len(cells)), cluster]


def _sums(centroids: np.ndarray):
    """Per task, the number of vectors of each cluster and the sums of their components."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(len(centroids), dtype=np.int64), np.zeros_like(centroids)
        for batch in batches:
            cells = _matrix(batch.column("cells"), centroids.shape[1])
            cluster, _ = nearest(cells, centroids)
            counts += np.bincount(cluster, minlength=len(centroids))
            np.add.at(sums, cluster, cells)
        full = np.flatnonzero(counts)
        columns = [pa.array(full, pa.int32()), pa.array(counts[full]), pa.array(sums[full].tolist(), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["cluster", "n", "sums"])

    return add


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Centroids in the middle of their vectors, rounded down; those without vectors stay."""
    sums = vectors.select("cells").mapInArrow(_sums(centroids), "cluster int, n long, sums array<long>")
    means = (
        sums.select("cluster", "n", F.posexplode("sums").alias("dimension", "part"))
        .groupBy("cluster", "dimension")
        .agg(F.sum("part").alias("total"), F.sum("n").alias("n"))
    )
    moved = centroids.copy()
    for row in means.collect():  # one row per centroid and dimension
        moved[row.cluster, row.dimension] = row.total // row.n
    return moved


def cluster_vectors(
    vectors: DataFrame, k: int = 40, rounds: int = 5, size: int = 64, scale: int = 256, salt: str = "2", id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """One row per usable vector: ``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256``.

    Vectors of another size than ``size``, and those with a null, infinite or undefined component, are left out.
    Component ``x`` becomes ``floor(scale * x)``.  The first centroids are the ``k`` vectors whose
    ``salt:vec_id`` has the smallest SHA-256 (of all, if there are fewer); repeated vectors may give equal ones, of
    which the first takes all.  ``distance`` is squared, and summed over the cluster and over all vectors in the next
    columns.  ``centroid_sha256`` is the digest of the final centroid's components, joined by commas.
    """
    spark = vectors.sparkSession
    given = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
    usable = stored(given.mapInArrow(_as_integers(size, scale), "vec_id long, cells binary"))
    name = F.sha2(F.concat(F.lit(f"{salt}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = usable.orderBy(name, "cells").limit(k).collect()
    centroids = np.array([np.frombuffer(row.cells, dtype=np.int32) for row in first], dtype=np.int64).reshape(-1, size)
    for _ in range(rounds if first else 0):
        centroids = _moved(usable, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = nearest(_matrix(batch.column("cells"), size), centroids)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(cluster, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    assigned = stored(usable.mapInArrow(assign, "vec_id long, cluster int, distance long"))
    inertia = {row.cluster: row.inertia for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in centroids.tolist()]
    about = [(cluster, own, sum(inertia.values()), digests[cluster]) for cluster, own in inertia.items()]
    clusters = spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
