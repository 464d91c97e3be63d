"""Joins to lookups and to histories."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup_join(df: DataFrame, dim: DataFrame, condition: Column | str | Sequence[str], how: str = "left") -> DataFrame:
    """Left join to a lookup; Spark broadcasts it when its bytes allow."""
    return df.join(dim, condition, how)


def join_groups(rows: DataFrame, groups: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Each row with the columns of its group; null keys match each other.

    ``groups`` has other columns than ``rows`` beside the keys.
    """
    named = groups.withColumnsRenamed({k: f"__group_{k}" for k in keys})
    same = [F.col(k).eqNullSafe(F.col(f"__group_{k}")) for k in keys]
    return rows.join(named, same).drop(*[f"__group_{k}" for k in keys])


def point_in_time_join(
    fact: DataFrame,
    history: DataFrame,
    key: str,
    at: str,
    attributes: Sequence[str],
    fact_key: str | None = None,
) -> DataFrame:
    """Give each fact row the attributes of the history version valid at ``at``.

    A version is valid on ``valid_from <= at < valid_to`` (an open ``valid_to``
    never ends).  The join keeps the key equality, so it plans as a hash or
    sort-merge equi-join with the interval as a residual filter; adaptive
    execution splits a skewed fact key.  Histories have at most one version
    per key and instant, so every fact row comes out exactly once; rows with a
    NULL key or date, or no covering version, get NULL attributes.
    """
    fact_key = fact_key or key
    hist = history.select(
        F.col(key).alias("__h_key"),
        F.col("valid_from").alias("__h_from"),
        F.col("valid_to").alias("__h_to"),
        *[F.col(a).alias(f"__h_{a}") for a in attributes],
    )
    at_col = fact[at]
    cond = (
        (fact[fact_key] == hist["__h_key"])
        & (hist["__h_from"] <= at_col)
        & (hist["__h_to"].isNull() | (at_col < hist["__h_to"]))
    )
    joined = fact.join(hist, cond, "left")
    return joined.select(
        *[fact[c] for c in fact.columns],
        *[F.col(f"__h_{a}").alias(a) for a in attributes],
    )


def update_from(
    target: DataFrame, source: DataFrame, keys: Sequence[str], assignments: dict[str, Column]
) -> DataFrame:
    """Rows of ``target`` with columns overwritten where a ``source`` row matches
    on ``keys`` (an UPDATE ... FROM as a rewrite); other rows are unchanged.

    ``assignments`` maps a target column to an expression over the source's
    columns.  The source must be unique on ``keys``, so no row is multiplied.
    """
    src = source.select(
        *[F.col(k).alias(f"__u_{k}") for k in keys],
        F.lit(True).alias("__u_matched"),
        *[expr.alias(f"__u_set_{col}") for col, expr in assignments.items()],
    )
    cond = None
    for k in keys:
        eq = target[k] == src[f"__u_{k}"]
        cond = eq if cond is None else cond & eq
    joined = target.join(src, cond, "left")
    matched = F.col("__u_matched").isNotNull()
    return joined.select(
        *[
            F.when(matched, F.col(f"__u_set_{c}")).otherwise(target[c]).alias(c) if c in assignments else target[c]
            for c in target.columns
        ]
    )
