"""Vectors projected on their leading principal components, each scaled to variance one.

Means and covariances come from exact sums of whole numbers, so they are the
same however the rows lie.  ``eigen`` finds the components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.llm.eigen import leading_eigenpairs
from lodgeflow.llm.tables import stored
from lodgeflow.llm.vectors import whole_matrix, whole_vectors

# Numbers that a decimal column can hold.
_DECIMAL_END = 10**38


def _products(centre: np.ndarray):
    """Turns a task's vectors into how many there are, their sums and sums of products, less ``centre``.

    They are the entries of one matrix, numbered row by row, with the count
    first and the sums beside it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(centre) + 1,) * 2, object)
        for batch in batches:
            own = whole_matrix(batch.column(0), len(centre)) - centre
            own = np.column_stack([np.ones(len(own), np.int64), own])
            total = total + (own.T @ own)
        values = [pa.array(np.arange(total.size)), pa.array(total.ravel().tolist(), pa.decimal128(38, 0))]
        yield pa.RecordBatch.from_arrays(values, names=["entry", "value"])

    return run


def _summed(entries: DataFrame) -> np.ndarray:
    """The square matrix whose entries are summed over all tasks."""
    found = dict(map(tuple, entries.groupBy("entry").agg(F.sum("value")).collect()))
    side = round(len(found) ** 0.5)
    return np.array([found[i] for i in range(len(found))], object).reshape(side, side)


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns a task's vectors into their number and sums, entry by entry."""
    total = None
    for batch in batches:
        if batch.num_rows:
            own = whole_matrix(batch.column(0), len(batch.column(0)[0]))
            own = np.append(len(own), own.sum(axis=0))
            total = own if total is None else total + own
    if total is not None:
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["entry", "value"])


class Whitening:
    """A fit of ``count`` vectors with the given sums and covariance."""

    def __init__(self, count: int, sums: list[int], covariance: np.ndarray, components: int):
        self.count = count
        self.centre = np.array([s // max(1, count) for s in sums], np.int64)
        self.rest = np.array([s % max(1, count) for s in sums], np.int64)
        values, vectors = leading_eigenpairs(covariance, components)
        self.explained = [v / covariance.trace() for v in values.tolist()]
        self.axes = vectors / np.sqrt(values)

    def white(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.centre - self.rest / max(1, self.count)) @ self.axes

    def deviations(self, vectors: np.ndarray) -> list[int | None]:
        """The squared distance from each vector times ``count`` to the sums, exactly; null beyond 38 digits."""
        own, (high, low) = vectors - self.centre, np.divmod(self.rest, 1 << 20)
        squares = (own * own).sum(axis=1).astype(object)
        crossed = (own @ high).astype(object) * (1 << 20) + (own @ low)
        found = squares * self.count**2 - crossed * (2 * self.count) + sum(int(r) ** 2 for r in self.rest)
        return [d if d < _DECIMAL_END else None for d in found.tolist()]


def fit_whitening(vectors: DataFrame, components: int) -> Whitening:
    """The fit of a stored table with equally long arrays of whole numbers as ``vector``."""
    totals = dict(map(tuple, vectors.mapInArrow(_sums, "entry long, value long").groupBy("entry").agg(F.sum(F.col("value").cast("decimal(38,0)"))).collect()))
    count, sums = int(totals.pop(0, 0)), [int(totals[i]) for i in sorted(totals)]
    if not count:
        return Whitening(0, [0], np.zeros((1, 1)), components)
    centre = np.array([s // count for s in sums], np.int64)
    products = _summed(vectors.mapInArrow(_products(centre), "entry long, value decimal(38,0)"))
    rest = [int(r) for r in products[0, 1:]]
    # Centred on whole numbers, and made exact by what these differ from the means.
    covariance = np.array([
        [(count * int(p) - rest[i] * rest[j]) / count**2 for j, p in enumerate(row)] for i, row in enumerate(products[1:, 1:])
    ])
    return Whitening(count, sums, covariance, components)


def _identity_error(vectors: DataFrame, fit: Whitening) -> float:
    """The largest difference between the whitened vectors' covariance and the identity."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((fit.axes.shape[1] + 1,) * 2)
        for batch in batches:
            own = fit.white(whole_matrix(batch.column(0), len(fit.centre)))
            own = np.column_stack([np.ones(len(own)), own])
            total += own.T @ own
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["entry", "value"])

    total = _summed(vectors.mapInArrow(run, "entry long, value double")).astype(float) / fit.count
    means = total[0, 1:]
    return float(np.abs(total[1:, 1:] - np.outer(means, means) - np.eye(len(means))).max())


def whitened_vectors(
    rows: DataFrame, components: int = 16, scale: int = 64, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Every vector's place along the leading ``components``, one row for each of them, numbered from 1.

    Entries count as ``scale`` times their value, rounded down.  The fit takes
    each different vector once.  ``whitened`` is the place less the mean, in
    standard deviations; either direction of a component may be the positive
    one.  ``explained`` is the component's share of the variance, ``n`` the
    number of different vectors, ``deviation`` the squared distance between
    ``n`` times the vector and the sum of them all, and ``identity_error`` the
    largest difference between the whitened covariance and the identity.

    Vectors without variance along as many directions have fewer components,
    and equal ones none.  Null vectors and those with entries that are null,
    not finite or beyond 2^22 after scaling take no part.  Shorter vectors end
    in zeros.  Repeated rows and rows without an id keep their rows.
    """
    kept = stored(whole_vectors(rows, id_col, vector_col, scale), "whitening_vectors")
    width = kept.agg(F.max(F.size("vector"))).first()[0] or 1
    filled = F.concat("vector", F.array_repeat(F.lit(0), width - F.size("vector")))
    kept = kept.withColumn("vector", F.when(F.size("vector") < width, filled).otherwise(F.col("vector")))
    fitted = stored(kept.select("vector").distinct(), "whitening_fit")
    fit = fit_whitening(fitted, components)
    error = _identity_error(fitted, fit) if fit.explained else 0.0
    kind = kept.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = whole_matrix(batch.column(1), len(fit.centre))
            white = fit.white(own)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(own) + 1) * white.shape[1], pa.int32()), pa.array(white.ravel()))
            columns = [batch.column(0), pa.array(fit.deviations(own), pa.decimal128(38, 0)), lists]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "deviation", "whitened"])

    placed = kept.mapInArrow(run, f"id {kind}, deviation decimal(38,0), whitened array<double>") if fit.explained else (
        kept.select("id", F.lit(None).cast("decimal(38,0)").alias("deviation"), F.lit(None).cast("array<double>").alias("whitened"))
    )
    explained = F.array(*map(F.lit, fit.explained or [0.0]))
    return placed.select("id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        F.col("id").alias(id_col), (F.col("at") + 1).alias("component"), F.lit(fit.count).cast("long").alias("n"), "deviation", "whitened",
        explained[F.col("at")].alias("explained"), F.lit(error).alias("identity_error"),
    )
