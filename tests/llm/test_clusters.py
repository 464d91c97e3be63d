"""Clusters of vectors, against plain rounds over small tables made up for the test."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from lodgeflow.llm.clusters import cluster_vectors, nearest

ODD = [None, [], [0.5], [1.0, None, 0.0, 0.0], [float("nan"), 1.0, 0.0, 0.0], [float("inf"), 1.0, 0.0, 0.0], [3e38, 0.0, 0.0, 0.0]]


def plain(ids, values, clusters, rounds):
    whole = np.floor(values * 64).astype(int)
    order = sorted(range(len(ids)), key=lambda i: (hashlib.sha256(f"1:{ids[i]}".encode()).hexdigest(), whole[i].tolist()))
    centroids = [whole[i].tolist() for i in order[:clusters]]
    for step in range(rounds + 1):
        distance = ((whole[:, None] - np.array(centroids)) ** 2).sum(axis=2)
        own = distance.argmin(axis=1)
        if step < rounds:
            for c in set(own.tolist()):
                centroids[c] = [int(s) // int((own == c).sum()) for s in whole[own == c].sum(axis=0)]
    least = distance.min(axis=1)
    return sorted(
        (ids[i], int(own[i]), int(least[i]), int(least[own == own[i]].sum()), int(least.sum()), centroids[own[i]]) for i in range(len(ids))
    )


@pytest.mark.parametrize("count, clusters", [(300, 7), (4, 7)])
def test_equal_to_plain_rounds(spark, count, clusters):
    rng = np.random.default_rng(count)
    values = np.round(rng.normal(size=(count, 4)), 2)
    values[: count // 3] = values[0]
    ids = [i // 2 if i < 20 else i for i in range(count)]
    rows = [(i, v.tolist(), "x", 1) for i, v in zip(ids, values)] + [(900 + i, v, "x", 1) for i, v in enumerate(ODD)] + [(None, [0.0] * 4, "x", 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, id string, cluster int")
    got = cluster_vectors(table, clusters, width=4).collect()
    assert sorted(tuple(r) for r in got) == plain(ids, values, clusters, 3)


def test_no_vectors(spark):
    table = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    assert cluster_vectors(table).count() == 0


def test_ties_go_to_the_smaller_number():
    cluster, distance = nearest(np.array([[0, 0], [2, 2]]), np.array([[1, 1], [1, 1], [2, 2]]))
    assert cluster.tolist() == [0, 2] and distance.tolist() == [2, 0]
