"""Vectors packed into blocks, so that a task compares whole blocks of them."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.llm.tables import stored


def usable(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``vector`` of the rows that have an id and a vector of finite numbers only."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf)))
    rows = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    return rows.where(F.col("id").isNotNull() & F.col("vector").isNotNull() & finite)


def packed(rows: DataFrame, name: str, block_rows: int) -> DataFrame:
    """The rows of ``usable`` in blocks of about ``block_rows``, stored.

    A row has the number of its ``block``, its ``ids`` and its ``vectors`` in
    binary.  Ids are dealt to blocks by hash, so blocks are even however the
    vectors lie.
    """
    rows = stored(rows, name)
    blocks = max(1, math.ceil(rows.count() / block_rows))

    def pack(table: pa.Table) -> pa.Table:
        order = np.argsort(table.column("id").to_numpy(), kind="stable")
        vectors = matrix(table.column("vector").combine_chunks())[order]
        return pa.table({
            "block": table.column("block")[:1], "ids": pa.array([table.column("id").to_numpy()[order].tobytes()], pa.binary()),
            "vectors": pa.array([vectors.tobytes()], pa.binary()),
        })

    dealt = rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))
    return stored(dealt.groupBy("block").applyInArrow(pack, "block long, ids binary, vectors binary"), f"{name}_blocks")


def matrix(vectors: pa.ListArray) -> np.ndarray:
    """One row for each vector; shorter ones end in zeros."""
    lengths = vectors.value_lengths().to_numpy()
    out = np.zeros((len(vectors), max(1, lengths.max(initial=0))))
    out[np.arange(out.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return out


def unpacked(ids: bytes, vectors: bytes) -> tuple[np.ndarray, np.ndarray]:
    found = np.frombuffer(ids, np.int64)
    return found, np.frombuffer(vectors, np.float64).reshape(len(found), -1)


def same_width(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both sets with as many components, missing ones as zeros."""
    width = max(a.shape[1], b.shape[1])
    return np.pad(a, ((0, 0), (0, width - a.shape[1]))), np.pad(b, ((0, 0), (0, width - b.shape[1])))


# Whole numbers beyond this are left out, so that sums of squares stay exact.
WHOLE_LIMIT = 1 << 22


def whole_vectors(rows: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """``id`` and ``vector`` of whole numbers: each component times ``scale``, rounded down.

    Rows whose vector is null or holds nulls, other than finite numbers or
    numbers beyond ``WHOLE_LIMIT`` after scaling are left out.
    """
    scaled = F.transform(F.col(vector_col), lambda x: x.cast("double") * scale)
    rows = rows.select(F.col(id_col).alias("id"), scaled.alias("vector"))
    # A number that is not one compares as greater than all others.
    usable = F.forall("vector", lambda x: x.isNotNull() & (x < WHOLE_LIMIT) & (x >= -WHOLE_LIMIT))
    return rows.where(F.col("vector").isNotNull() & usable).withColumn("vector", F.transform("vector", lambda x: F.floor(x).cast("int")))


def whole_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """One row for each vector of ``width`` whole numbers."""
    return vectors.flatten().to_numpy().astype(np.int64).reshape(len(vectors), width)
