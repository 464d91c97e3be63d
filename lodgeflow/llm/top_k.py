"""Exact top-k search by inner product over vectors bucketed by length.

Candidates stand in buckets of similar length, the longest first.  A query's
worst result so far and a bucket's greatest length give the cosine that a
better result there needs at least.  A bucket that cannot reach it is skipped;
in others that threshold prunes candidates by their length or, when it is high
enough, by the query's largest coordinate.  Only what is left is multiplied.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgeflow.llm.tables import dealt
from lodgeflow.llm.vectors import packed, same_width, unpacked, usable

QUERY_ROWS = 1024
CANDIDATE_ROWS = 16_384
BUCKET_ROWS = 1024

# From this cosine threshold on, one coordinate tells enough to be looked at first.
COORDINATE_THRESHOLD = 0.7

# Lengths and bounds are rounded up by this part, so rounding never prunes a result.
_SLACK = 1 + 1e-9


def top_k(
    queries: DataFrame, candidates: DataFrame, k: int, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Each query's ``k`` candidates with the highest inner product.

    Returns ``query_id``, ``rank`` from 1, ``id`` and ``score``; equal scores
    are ranked by smaller id.  A candidate with the query's own id is left out,
    and a query with fewer candidates gets all.  Products of whole numbers are
    exact below 2**53.

    Rows without an id, and vectors that are null or hold null or non-finite
    components, take no part.  Shorter vectors count as ending in zeros.  Both
    sides are cut into blocks.  The queries' blocks go to every block of
    candidates, which itself moves only once.
    """
    asked = packed(usable(queries, id_col, vector_col), "queries", QUERY_ROWS)
    blocks = packed(usable(candidates, id_col, vector_col), "candidates", CANDIDATE_ROWS)
    last = blocks.agg(F.max("block")).first()[0] or 0
    left = asked.select(
        F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors"),
        F.explode(F.sequence(F.lit(0), F.lit(last).cast("long"))).alias("block"),
    )
    # The queries are copied for each block, so they outgrow what their files' size tells.
    pairs = dealt(left).join(blocks, "block")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*batch.columns):
                q_ids, q, c_ids, c = (x.as_py() for x in row)
                query, found, score = best_products(*unpacked(q_ids, q), *unpacked(c_ids, c), k)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(query), pa.array(found), pa.array(score)], names=["query_id", "id", "score"]
                )

    found = pairs.select("query_ids", "query_vectors", "ids", "vectors").mapInArrow(run, "query_id long, id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def best_products(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query ids, candidate ids and scores of each query's best ``k`` among the vectors."""
    queries, vectors = same_width(queries, vectors)
    lengths = np.linalg.norm(vectors, axis=1)
    order = np.lexsort((ids, -lengths))
    ids, vectors, lengths = ids[order], vectors[order], lengths[order] * _SLACK
    query_lengths = np.linalg.norm(queries, axis=1) * _SLACK
    largest = np.argmax(np.abs(queries), axis=1)
    best = [(np.empty(0), np.empty(0, np.int64))] * len(queries)
    worst = np.full(len(queries), -np.inf)
    for start in range(0, len(ids), BUCKET_ROWS):
        bucket = slice(start, start + BUCKET_ROWS)
        reach = query_lengths * lengths[start]
        threshold = np.where(reach > 0, worst / np.where(reach > 0, reach, 1), np.where(worst > 0, np.inf, -np.inf))
        by_length = np.flatnonzero(threshold < COORDINATE_THRESHOLD)
        # What is too short for a query stands at the bucket's end.
        needed = np.where(query_lengths > 0, worst / np.where(query_lengths > 0, query_lengths, 1), -np.inf)[by_length]
        long_enough = np.searchsorted(-lengths[bucket], -needed, side="right")
        products = queries[by_length] @ vectors[bucket][: long_enough.max(initial=0)].T
        for row, q in enumerate(by_length):
            n = long_enough[row]
            _keep(best, worst, q, products[row, :n], ids[bucket][:n], query_ids[q], k)
        for q in np.flatnonzero((threshold >= COORDINATE_THRESHOLD) & (threshold <= 1)):
            near = start + _near_coordinate(queries[q], vectors[bucket], lengths[bucket], largest[q], threshold[q])
            _keep(best, worst, q, vectors[near] @ queries[q], ids[near], query_ids[q], k)
    return (
        np.repeat(query_ids, [len(scores) for scores, _ in best]),
        np.concatenate([found for _, found in best] or [np.empty(0, np.int64)]),
        np.concatenate([scores for scores, _ in best] or [np.empty(0)]),
    )


def _keep(best: list, worst: np.ndarray, q: int, scores: np.ndarray, ids: np.ndarray, own: int, k: int) -> None:
    """Merge a query's new scores into its best ``k``; ties go to the smaller id."""
    new = (scores >= worst[q]) & (ids != own)
    if not new.any():
        return
    scores, ids = np.concatenate([best[q][0], scores[new]]), np.concatenate([best[q][1], ids[new]])
    first = np.lexsort((ids, -scores))[:k]
    best[q] = scores[first], ids[first]
    if len(first) == k:
        worst[q] = scores[first[-1]]


def _near_coordinate(query: np.ndarray, vectors: np.ndarray, lengths: np.ndarray, at: int, threshold: float) -> np.ndarray:
    """Vectors whose coordinate ``at`` allows a cosine of ``threshold`` with the query.

    For unit vectors the product of one coordinate and of the rest bounds the
    cosine, which leaves an interval for the vector's coordinate.  It reaches
    the end when a vector along the coordinate's axis is near enough itself.
    """
    own = query[at] / np.linalg.norm(query)
    spread = np.sqrt(max(0.0, 1 - threshold**2) * max(0.0, 1 - own**2)) + 1e-9
    unit = vectors[:, at] / np.where(lengths > 0, lengths, 1)
    low = -np.inf if own <= -threshold else threshold * own - spread
    high = np.inf if own >= threshold else threshold * own + spread
    return np.flatnonzero((unit >= low) & (unit <= high))
