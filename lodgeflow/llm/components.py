"""Connected components of a link table, inside one task and across all of them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.llm.tables import stored


def local_components(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nodes of the links ``a[i]``–``b[i]`` and the smallest node each can reach.

    Labels take the smallest label across every link and then that label's own
    label, until nothing changes.
    """
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = at[: len(a)], at[len(a):]
    label = np.arange(len(nodes))
    while True:
        least = np.minimum(label[x], label[y])
        new = label.copy()
        # Labels themselves are hooked too, so whole trees move at once.
        for to in (x, y, label[x], label[y]):
            np.minimum.at(new, to, least)
        new = new[new]
        if np.array_equal(new, label):
            return nodes, nodes[label]
        label = new


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has long columns ``a`` and ``b``; links with a null end or from a
    node to itself count for nothing.  The result has ``node`` and
    ``component``, one row for each linked node.

    Large-star and small-star steps alternate until the links stop changing;
    then every node points straight at its component's smallest node.  Each
    step joins a stored table of smallest neighbours, so adaptive execution
    can split a node with very many links over tasks.
    """
    links = stored(
        links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "component_links",
    )
    before = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or now[0] == 0:
            break
        before = now
        links = _small_star(_large_star(links))
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour, or to the node."""
    ends = links.select(F.col("b").alias("node"), F.col("b").alias("to")).union(links.select("a", "b"))
    least = stored(ends.groupBy("node").agg(F.min("to").alias("least")), "component_least")
    moved = links.join(least, links["b"] == least["node"]).select("a", F.col("least").alias("b"))
    return stored(moved.distinct(), "component_links")


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = stored(links.groupBy("a").agg(F.min("b").alias("least")), "component_least")
    moved = links.join(least, "a").where("b != least").select("b", "least")
    return stored(moved.union(least).toDF("a", "b").distinct(), "component_links")
