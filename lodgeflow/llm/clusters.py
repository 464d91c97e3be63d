"""Clusters of vectors around centroids, with distances looked up in tables of single components.

Components are whole numbers of few different values.  So each round tabulates
the squared difference between every value that occurs in a dimension and every
centroid, and a vector's distances are sums of entries of these tables.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.llm.tables import stored
from lodgeflow.llm.vectors import whole_matrix, whole_vectors


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid, the smallest number if several are, and its squared distance."""
    distance = np.zeros((len(vectors), len(centroids)), np.int64)
    for component, centre in zip(vectors.T, centroids.T):
        values, code = np.unique(component, return_inverse=True)
        table = (values[:, None] - centre) ** 2
        distance += table[code]
    cluster = distance.argmin(axis=1)
    return cluster, distance[np.arange(len(vectors)), cluster]


def _sums(centroids: np.ndarray):
    """Turns a task's vectors into one row for each cluster: how many there are and their sum."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
        for batch in batches:
            vectors = whole_matrix(batch.column(0), centroids.shape[1])
            cluster, _ = nearest(vectors, centroids)
            for i in np.unique(cluster).tolist():
                count[i] += (cluster == i).sum()
                total[i] += vectors[cluster == i].sum(axis=0)
        used = np.flatnonzero(count)
        columns = [pa.array(used.astype(np.int32)), pa.array(count[used]), pa.array(total[used].tolist(), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, names=["cluster", "count", "total"])

    return run


def _assigned(centroids: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = nearest(whole_matrix(batch.column(1), centroids.shape[1]), centroids)
            columns = [batch.column(0), pa.array(cluster.astype(np.int32)), pa.array(distance)]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "cluster", "distance"])

    return run


def cluster_vectors(
    rows: DataFrame, clusters: int = 16, rounds: int = 3, scale: int = 64, width: int = 64,
    id_col: str = "vec_id", vector_col: str = "embedding",
) -> DataFrame:
    """Every vector's cluster after ``rounds`` rounds, by squared distance between whole numbers.

    Components count as ``scale`` times their value, rounded down.  The first
    centroids are the vectors with the smallest SHA-256 of ``1:<id>``, the
    smaller vector first among equal ids.  A round moves each centroid to the
    mean of its vectors, rounded down; one without vectors stays.

    Returns ``id_col``, ``cluster`` from 0, the squared ``distance``, its sum
    over the cluster and over all vectors as ``cluster_inertia`` and
    ``inertia``, and ``centroid``, an array.  Repeated rows count each time.
    Vectors of another length than ``width``, null ones and those with
    components that are null, not finite or beyond 2^22 after scaling take no
    part; neither do rows without an id.  Fewer vectors than ``clusters`` make
    as many clusters as there are, none make an empty table.
    """
    kept = rows.where(F.col(id_col).isNotNull() & (F.size(vector_col) == width))
    kept = stored(whole_vectors(kept, id_col, vector_col, scale), "cluster_vectors")
    order = F.sha2(F.concat(F.lit("1:"), F.col("id").cast("string")), 256)
    first = kept.orderBy(order, "vector").limit(clusters).select("vector").collect()
    centroids = np.array([r.vector for r in first], np.int64).reshape(len(first), width)
    for _ in range(rounds if first else 0):
        sums = kept.select("vector").mapInArrow(_sums(centroids), "cluster int, count long, total array<long>")
        totals = [F.sum(F.col("total")[i]) for i in range(width)]
        moved = sums.groupBy("cluster").agg(F.sum("count"), F.array(*totals)).collect()
        centroids = centroids.copy()
        for cluster, count, total in moved:
            centroids[cluster] = np.array(total) // count
    assigned = kept.mapInArrow(_assigned(centroids), f"id {kept.schema['id'].dataType.simpleString()}, cluster int, distance long") if first else (
        kept.select("id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance"))
    )
    assigned = stored(assigned, "cluster_assignments")
    inertia = dict(map(tuple, assigned.groupBy("cluster").agg(F.sum("distance")).collect()))
    by_cluster = [F.struct(
        F.lit(inertia.get(i, 0)).cast("long").alias("inertia"), F.lit(c.tolist()).cast("array<long>").alias("centroid"),
    ) for i, c in enumerate(centroids)] or [F.lit(None).cast("struct<inertia: bigint, centroid: array<bigint>>")]
    return assigned.withColumn("c", F.array(*by_cluster)[F.col("cluster")]).select(
        F.col("id").alias(id_col), "cluster", "distance", F.col("c.inertia").alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("long").alias("inertia"), F.col("c.centroid").alias("centroid"),
    )
