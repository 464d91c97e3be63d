"""Near-duplicate vectors by tiled comparison along principal axes.

Vectors are turned so that their leading coordinates hold most of their
length.  Two tiles are compared coordinate block by coordinate block: the
product so far plus the product of what is left of both lengths bounds each
cosine, and a pair is dropped once that bound is below the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.llm.components import connected_components, local_components
from lodgeflow.llm.tables import parallelism, stored
from lodgeflow.llm.vectors import packed, same_width, unpacked, usable

BLOCK_ROWS = 8192
TILE_ROWS = 512

# Leading coordinates multiplied before pairs are dropped, as parts of all.
STEPS = (0.125, 0.25, 0.5)

# Rounding of partial products; pairs this close to the bound are multiplied in full.
_SLACK = 1e-6


def near_duplicate_vectors(
    rows: DataFrame, threshold: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Every vector with its near-duplicates counted and grouped.

    Returns ``id_col``, ``n_links`` (other vectors with a cosine of
    ``threshold`` or more), ``component_id`` (the smallest id reachable over
    such links, its own included) and ``kept`` (whether that is its own).

    Vectors that are null, zero or hold null or non-finite components link with
    nothing.  Shorter vectors count as ending in zeros.  Rows that repeat an id
    count as one vector for the grouping.  Every pair of blocks is one unit of
    work; it returns link counts and one link to each group's smallest vector,
    so a large group is never written out pair by pair.
    """
    spark = rows.sparkSession
    vectors = usable(rows, id_col, vector_col).where(F.exists("vector", lambda x: x != 0))
    blocks = packed(vectors, "near_vectors", BLOCK_ROWS)
    axes = principal_axes(blocks)
    last = blocks.agg(F.max("block")).first()[0] or 0
    left = blocks.select(
        F.col("block").alias("a"), F.col("ids").alias("a_ids"), F.col("vectors").alias("a_vectors"),
        F.explode(F.sequence(F.col("block"), F.lit(last).cast("long"))).alias("block"),
    )
    pairs = left.join(blocks, "block").repartition(parallelism(spark), F.xxhash64("a", "block"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*batch.columns):
                a_ids, a, b_ids, b, same = (x.as_py() for x in row)
                found = linked(*unpacked(a_ids, a), *unpacked(b_ids, b), axes, threshold, same)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], names=["id", "links", "least"])

    found = stored(
        pairs.select("a_ids", "a_vectors", "ids", "vectors", F.expr("a = block")).mapInArrow(run, "id long, links long, least long"),
        "vector_links",
    )
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("least").alias("b")))
    facts = counts.join(groups, counts["id"] == groups["node"], "left").select("id", "links", "component")
    component = F.coalesce("component", F.col(id_col).cast("long"))
    return rows.select(id_col).join(facts, F.col(id_col).cast("long") == F.col("id"), "left").select(
        id_col, F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        (component == F.col(id_col)).alias("kept"),
    )


def principal_axes(blocks: DataFrame) -> np.ndarray:
    """The axes along which unit vectors spread most, first to last.

    Each block sends the sum of its vectors' products of coordinates.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((0, 0))
        for batch in batches:
            for ids, vectors in zip(*batch.columns):
                unit = _unit(unpacked(ids.as_py(), vectors.as_py())[1])
                total = _added(total, unit.T @ unit)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["products"])

    # One small matrix for each task comes back.
    total = np.zeros((0, 0))
    for row in blocks.select("ids", "vectors").mapInArrow(run, "products binary").toLocalIterator():
        part = np.frombuffer(row["products"])
        side = int(len(part) ** 0.5)
        total = _added(total, part.reshape(side, side))
    return np.linalg.eigh(total)[1][:, ::-1]


def _added(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    side = max(len(a), len(b))
    return np.pad(a, (0, side - len(a))) + np.pad(b, (0, side - len(b)))


def _unit(vectors: np.ndarray) -> np.ndarray:
    """The vectors at length 1; scaling first keeps very long and very short ones exact."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def linked(
    a_ids: np.ndarray, a: np.ndarray, b_ids: np.ndarray, b: np.ndarray, axes: np.ndarray, threshold: float, same: bool
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids with links between the two blocks, their numbers of links, and the smallest id of their group there."""
    a, b = _unit(same_width(a, axes.T)[0]), _unit(same_width(b, axes.T)[0])
    a_turned, b_turned = a @ axes, b @ axes
    a_order, b_order = np.argsort(a_turned[:, 0]), np.argsort(b_turned[:, 0])
    a_ids, a, a_turned, b_ids, b, b_turned = a_ids[a_order], a[a_order], a_turned[a_order], b_ids[b_order], b[b_order], b_turned[b_order]
    cuts = [max(1, round(part * len(axes))) for part in STEPS]
    a_rest, b_rest = (np.stack([np.linalg.norm(x[:, cut:], axis=1) for cut in cuts]) for x in (a_turned, b_turned))
    a_lead, b_lead = a_turned.astype(np.float32), b_turned.astype(np.float32)
    a_links, b_links = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    # Unit vectors at this distance or more along one axis are too far apart.
    far = np.sqrt(max(0.0, 2 - 2 * threshold)) + _SLACK
    ends: list[tuple[np.ndarray, np.ndarray]] = []
    for i in range(0, len(a), TILE_ROWS):
        rows = slice(i, i + TILE_ROWS)
        low, high = a_turned[rows][0, 0] - far, a_turned[rows][-1, 0] + far
        start = i if same else 0
        for j in range(start, len(b), TILE_ROWS):
            columns = slice(j, j + TILE_ROWS)
            if b_turned[columns][-1, 0] < low or b_turned[columns][0, 0] > high:
                continue
            bound = a_lead[rows, : cuts[0]] @ b_lead[columns, : cuts[0]].T
            left, right = np.nonzero(bound >= threshold - _SLACK - np.outer(a_rest[0, rows], b_rest[0, columns]).astype(np.float32))
            if len(left) > TILE_ROWS * TILE_ROWS // 8:
                # A dense tile: multiplying it in full costs less than following its pairs.
                hit = a[rows] @ b[columns].T >= threshold
            else:
                hit = _followed(a, b, a_lead, b_lead, a_rest, b_rest, cuts, left + i, right + j, threshold, (i, j), (len(a[rows]), len(b[columns])))
            if same and i == j:
                hit = np.triu(hit, 1)
            if hit.any():
                a_links[rows] += hit.sum(axis=1)
                b_links[columns] += hit.sum(axis=0)
                ends.append(_tile_forest(hit, a_ids[rows], b_ids[columns]))
    if not ends:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    nodes, least = local_components(np.concatenate([x for x, _ in ends]), np.concatenate([y for _, y in ends]))
    ids, at = np.unique(np.concatenate([a_ids, b_ids]), return_inverse=True)
    links = np.bincount(at, np.concatenate([a_links, b_links]), len(ids)).astype(np.int64)
    return nodes, links[np.searchsorted(ids, nodes)], least


def _followed(
    a: np.ndarray, b: np.ndarray, a_lead: np.ndarray, b_lead: np.ndarray, a_rest: np.ndarray, b_rest: np.ndarray,
    cuts: list[int], left: np.ndarray, right: np.ndarray, threshold: float, corner: tuple[int, int], shape: tuple[int, int],
) -> np.ndarray:
    """Which pairs of a tile reach the threshold, more coordinates being added only to pairs that still can."""
    for step in range(1, len(cuts)):
        lead = np.einsum("ij,ij->i", a_lead[left, : cuts[step]], b_lead[right, : cuts[step]])
        may = lead + a_rest[step, left] * b_rest[step, right] >= threshold - _SLACK
        left, right = left[may], right[may]
    sure = np.einsum("ij,ij->i", a[left], b[right]) >= threshold
    hit = np.zeros(shape, bool)
    hit[left[sure] - corner[0], right[sure] - corner[1]] = True
    return hit


def _tile_forest(hit: np.ndarray, a_ids: np.ndarray, b_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One link from every linked vector of a tile to the smallest id of its group in the tile."""
    rows, columns = np.flatnonzero(hit.any(axis=1)), np.flatnonzero(hit.any(axis=0))
    hit = hit[np.ix_(rows, columns)]
    most = np.iinfo(np.int64).max
    a_label, b_label = a_ids[rows], b_ids[columns]
    while True:
        new_a = np.minimum(a_label, np.where(hit, b_label, most).min(axis=1))
        new_b = np.minimum(b_label, np.where(hit, new_a[:, None], most).min(axis=0))
        if np.array_equal(new_a, a_label) and np.array_equal(new_b, b_label):
            return np.concatenate([a_ids[rows], b_ids[columns]]), np.concatenate([a_label, b_label])
        a_label, b_label = new_a, new_b
