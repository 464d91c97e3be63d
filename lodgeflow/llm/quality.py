"""Document quality by nearest-neighbour voting among labelled documents.

A text is described by how its characters follow each other: letters by case,
digits, blanks, and each mark by itself.  A singular value decomposition of
labelled documents turns these counts into short latent vectors.  A document's
score is the vote of its nearest labelled documents, weighted by cosine.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeflow.llm.sampling import labelled_sample
from lodgeflow.llm.tables import stored
from lodgeflow.llm.words import text_pieces

# Buckets for the counts of character triples.
TERMS = 2048

# Length of a latent vector.
TOPICS = 48

# Labelled documents that vote on each document, and documents compared at once.
NEIGHBOURS = 15
BLOCK_ROWS = 1024


@cache
def _classes() -> np.ndarray:
    """Each code point's class: letters by case, digits, white space, ASCII marks one by one, the rest."""
    kinds = {"Lu": 1, "Lt": 1, "Nd": 2, "Nl": 2, "No": 2, "Zs": 3, "Zl": 4, "Zp": 4}
    classes = np.full(sys.maxunicode + 1, 5, np.int64)
    for code in range(sys.maxunicode + 1):
        category = unicodedata.category(chr(code))
        classes[code] = kinds.get(category, 0 if category[0] in "LM" else 5)
    marks = [c for c in range(33, 127) if not chr(c).isalnum()]
    classes[marks] = np.arange(6, 6 + len(marks))
    classes[[9, 10, 11, 12, 13]] = [3, 4, 4, 4, 4]
    return classes


def term_counts(text: str | None) -> np.ndarray:
    """How often each bucket's character triples occur, on a logarithmic scale."""
    counts = np.zeros(TERMS)
    for piece in text_pieces(text):
        kind = _classes()[np.frombuffer(f"\n{piece}\n".encode("utf-32-le", "surrogatepass"), np.uint32)]
        counts += np.bincount((kind[:-2] * 1009 + kind[1:-1] * 97 + kind[2:]) % TERMS, minlength=TERMS)
    return np.log1p(counts)


@dataclass(frozen=True)
class LabelledVectors:
    """Unit latent vectors of labelled documents, their labels, and how to make such vectors."""

    vectors: np.ndarray
    labels: np.ndarray
    weights: np.ndarray
    topics: np.ndarray

    def latent(self, counts: np.ndarray) -> np.ndarray:
        vectors = (counts * self.weights) @ self.topics
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def fit_quality(
    docs: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id", text_col: str = "text",
    per_label: int = 1_500,
) -> LabelledVectors:
    """Latent vectors of about ``per_label`` documents of each label, 0 or 1.

    ``labels`` has the documents' ids and labels; null ones teach nothing.  The
    driver receives the term counts of the chosen documents only.
    """
    chosen = stored(labelled_sample(labels.select(id_col, label_col), label_col, id_col, per_label), "quality_sample")
    # The sample's size is bounded, so it can go to every task that reads documents.
    sample = docs.select(id_col, text_col).join(F.broadcast(chosen), id_col)

    @F.arrow_udf("binary")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array([term_counts(t.as_py()).astype(np.float32).tobytes() for t in texts], pa.binary())

    rows = sample.select(F.col(label_col).cast("double"), count(F.col(text_col).cast("string"))).collect()
    if not rows:
        return LabelledVectors(np.zeros((0, TOPICS)), np.zeros(0), np.ones(TERMS), np.zeros((TERMS, TOPICS)))
    rows.sort(key=lambda row: (row[0], row[1]))
    counts = np.stack([np.frombuffer(row[1], np.float32) for row in rows])
    weights = np.log((1 + len(rows)) / (1 + (counts > 0).sum(axis=0))) + 1
    _, axes = np.linalg.eigh((counts * weights).T @ (counts * weights))
    fitted = LabelledVectors(np.empty(0), np.array([row[0] for row in rows]), weights, axes[:, ::-1][:, :TOPICS])
    return LabelledVectors(fitted.latent(counts), fitted.labels, fitted.weights, fitted.topics)


def vote(labelled: LabelledVectors, vectors: np.ndarray) -> np.ndarray:
    """For each vector the part of its neighbours' cosines that stands for label 1."""
    if not len(labelled.vectors):
        return np.full(len(vectors), 0.5)
    cosines = vectors @ labelled.vectors.T
    k = min(NEIGHBOURS, cosines.shape[1])
    nearest = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
    similar = np.maximum(np.take_along_axis(cosines, nearest, axis=1), 1e-9)
    return np.clip((similar * labelled.labels[nearest]).sum(axis=1) / similar.sum(axis=1), 0, 1)


def quality_of(labelled: LabelledVectors, text: Column) -> Column:
    """How likely each whole text has label 1, from 0 to 1.

    Null and empty texts count as an empty line.  Without labelled documents
    every score is 0.5.
    """

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            scores = [np.empty(0)]
            for start in range(0, len(batch), BLOCK_ROWS):
                block = np.stack([term_counts(t.as_py()) for t in batch[start: start + BLOCK_ROWS]])
                scores.append(vote(labelled, labelled.latent(block)))
            yield pa.array(np.concatenate(scores), pa.float64())

    return score(text.cast("string"))
