"""Type-2 (slowly changing dimension) history on plain DataFrames.

A history holds one version per key and ``updated_at`` instant with the
metadata columns ``scd_id``, ``updated_at``, ``valid_from`` and ``valid_to``.
Intervals are half open: a version is valid on ``valid_from <= t < valid_to``
and the latest version of a key has a NULL ``valid_to``.

Every step is a partitioned window or aggregation on the key, so the work of
one key never leaves its partition and no key is ever collected whole:
versions per key grow with the number of distinct dates, not rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

METADATA_COLUMNS = ("scd_id", "updated_at", "valid_from", "valid_to")


def one_version_per_instant(
    df: DataFrame, key: Sequence[str], at: str, attributes: Sequence[str]
) -> DataFrame:
    """Keep one row per (key, at): the least by ``attributes`` in order, NULLs first.

    ``min`` over a struct compares fields left to right with NULLs first; it
    is a partial (map-side) aggregate, so a hot key is combined before the
    shuffle instead of landing whole on one task.
    """
    picked = df.groupBy(*key, at).agg(F.min(F.struct(*attributes)).alias("__v"))
    return picked.select(*key, at, *[F.col(f"__v.{a}").alias(a) for a in attributes])


def version_id(key: Sequence[str], at: str) -> Column:
    """The ``scd_id`` of a version, which its key and instant give."""
    return F.md5(
        F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in key],
                    F.col(at).cast("string"))
    )


def with_validity(
    versions: DataFrame, key: Sequence[str], at: str, grace_months: int = 0
) -> DataFrame:
    """Add the history metadata: valid from ``at`` until the key's next ``at``.

    ``grace_months`` pushes each end date that many calendar months later
    (clamped to month end), which makes consecutive versions overlap.
    """
    w = Window.partitionBy(*key).orderBy(F.col(at))
    nxt = F.lead(F.col(at)).over(w)
    valid_to = F.add_months(nxt, grace_months) if grace_months else nxt
    return versions.select(
        *versions.columns,
        version_id(key, at).alias("scd_id"),
        F.col(at).alias("updated_at"),
        F.col(at).alias("valid_from"),
        valid_to.alias("valid_to"),
    )


def build_history(
    df: DataFrame, key: Sequence[str], at: str, attributes: Sequence[str]
) -> DataFrame:
    """One-shot history: one version per key and instant, with validity."""
    return with_validity(one_version_per_instant(df, key, at, attributes), key, at)


def merge_timestamp(
    history: DataFrame, batch: DataFrame, key: Sequence[str], at: str
) -> DataFrame:
    """Merge a batch of versions into a history by the timestamp rule.

    Keys absent from the history take all their batch rows.  For a known key,
    only batch rows strictly later than the key's latest ``valid_from`` are
    added; rows on or before it are ignored.  Keys absent from the batch keep
    their versions.  Validity is then recomputed for every key.
    """
    latest = history.groupBy(*key).agg(F.max("valid_from").alias("__latest"))
    fresh = batch.join(latest, list(key), "left").where(
        F.col("__latest").isNull() | (F.col(at) > F.col("__latest"))
    ).drop("__latest")
    base_cols = [c for c in history.columns if c not in METADATA_COLUMNS]
    merged = history.select(*base_cols).unionByName(fresh.select(*base_cols))
    return with_validity(merged, key, at)


def current_versions(history: DataFrame, key: Sequence[str]) -> DataFrame:
    """The open version of each key with its number of versions."""
    w = Window.partitionBy(*key)
    return history.withColumn("version_count", F.count(F.lit(1)).over(w)).where(
        F.col("valid_to").isNull()
    )


def as_of(history: DataFrame, instant) -> DataFrame:
    """The version of each key valid at ``instant`` (a date or date literal)."""
    t = F.lit(instant).cast("date") if not hasattr(instant, "_jc") else instant
    return history.where(
        (F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (t < F.col("valid_to")))
    )


def consecutive_changes(
    history: DataFrame, key: Sequence[str], order: str, compared: Sequence[str]
) -> DataFrame:
    """Consecutive version pairs per key where any compared column changed.

    Returns the key, the later version's ``order`` value and ``previous_<c>``
    and ``new_<c>`` for each compared column.  NULLs compare equal.
    """
    w = Window.partitionBy(*key).orderBy(F.col(order))
    prev = [F.lag(F.col(c)).over(w).alias(f"previous_{c}") for c in compared]
    has_prev = F.lag(F.lit(1)).over(w).isNotNull().alias("__has_prev")
    paired = history.select(*key, order, *compared, *prev, has_prev)
    changed = None
    for c in compared:
        diff = ~F.col(f"previous_{c}").eqNullSafe(F.col(c))
        changed = diff if changed is None else (changed | diff)
    return paired.where(F.col("__has_prev") & changed).select(
        *key,
        order,
        *[x for c in compared for x in (F.col(f"previous_{c}"), F.col(c).alias(f"new_{c}"))],
    )


def check_history(history: DataFrame, key: Sequence[str]) -> tuple[int, int]:
    """Count broken history laws in one pass: keys without exactly one open
    version, and versions overlapping their successor."""
    w = Window.partitionBy(*key).orderBy("valid_from")
    flagged = history.select(
        *key,
        F.col("valid_to").isNull().cast("int").alias("__open"),
        (F.col("valid_to") > F.lead("valid_from").over(w)).cast("int").alias("__overlap"),
    )
    per_key = flagged.groupBy(*key).agg(
        F.sum("__open").alias("__open"), F.coalesce(F.sum("__overlap"), F.lit(0)).alias("__overlap")
    )
    row = per_key.agg(
        F.count(F.when(F.col("__open") != 1, F.lit(1))).alias("bad_keys"),
        F.coalesce(F.sum("__overlap"), F.lit(0)).alias("overlaps"),
    ).first()
    return int(row["bad_keys"]), int(row["overlaps"])


def assert_history_valid(history: DataFrame, key: Sequence[str]) -> None:
    """Raise when a key has not exactly one open version or versions overlap."""
    bad_keys, overlaps = check_history(history, key)
    if bad_keys or overlaps:
        raise ValueError(
            f"history broken: {bad_keys} keys without exactly one open version, "
            f"{overlaps} overlapping versions"
        )
