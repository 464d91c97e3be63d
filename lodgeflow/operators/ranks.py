"""Exact values at chosen ranks of many groups, some of them very large.

``F.median`` holds every distinct value of a group in one task.  Here a sketch
of each group first names two bounds around each wanted rank, exact counts say
where the rank lies, and only the values between those bounds are put in order.
The sketch decides how few values remain, never which one is returned.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgeflow.operators.joins import join_groups

# Bounds lie on this many percentiles of equal distance; about three steps' values remain between them.
STEPS = 1000
SKETCH_ACCURACY = 10 * STEPS


def values_at_ranks(
    rows: DataFrame, keys: Sequence[str], value: str, ranks: Mapping[str, Callable[[Column], Column]]
) -> DataFrame:
    """One row per group of ``keys`` with a column for each of ``ranks``.

    A rank counts from 1 at the least value and is stated as an expression of
    the group's number of values, such as ``lambda n: n`` for the largest.
    Null values are left out, and a group without any other has no row; null
    keys form groups.  ``rows`` is read three times and should be stored.
    """
    present = rows.where(F.col(value).isNotNull()).select(*keys, F.col(value).cast("double").alias("__value"))
    percentiles = F.array(*[F.lit(i / STEPS) for i in range(STEPS + 1)])
    groups = present.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("__n"),
        F.percentile_approx("__value", percentiles, SKETCH_ACCURACY).alias("__grid"),
    )
    n = F.col("__n")
    wanted = groups.select(
        *keys, "__grid", "__n",
        F.explode(F.array(*[
            F.struct(F.lit(name).alias("name"), rank(n).cast("long").alias("rank")) for name, rank in ranks.items()
        ])).alias("__wanted"),
    )
    step = F.floor(F.col("__wanted.rank") * STEPS / n).cast("int")
    bounded = wanted.select(
        *keys, F.col("__wanted.name").alias("__name"), F.col("__wanted.rank").alias("__rank"),
        F.get("__grid", F.greatest(step - 1, F.lit(0))).alias("__low"),
        F.get("__grid", F.least(step + 2, F.lit(STEPS))).alias("__high"),
    )
    part = F.when(F.col("__value") < F.col("__low"), 0).when(F.col("__value") <= F.col("__high"), 1).otherwise(2)
    placed = join_groups(present, bounded, keys).withColumn("__part", part)

    group = [*keys, "__name"]
    through = F.sum("__count").over(Window.partitionBy(*group).orderBy("__part"))
    parts = (
        placed.groupBy(*group, "__rank", "__part").agg(F.count(F.lit(1)).alias("__count"))
        .withColumn("__before", through - F.col("__count"))
        .where((F.col("__before") < F.col("__rank")) & (F.col("__rank") <= F.col("__before") + F.col("__count")))
        .select(*group, "__part", (F.col("__rank") - F.col("__before")).alias("__place"))
    )
    through = F.sum("__count").over(Window.partitionBy(*group).orderBy("__value"))
    found = (
        join_groups(placed, parts, [*group, "__part"])
        .groupBy(*group, "__place", "__value").agg(F.count(F.lit(1)).alias("__count"))
        .withColumn("__before", through - F.col("__count"))
        .where((F.col("__before") < F.col("__place")) & (F.col("__place") <= F.col("__before") + F.col("__count")))
    )
    return found.groupBy(*keys).agg(
        *[F.max(F.when(F.col("__name") == name, F.col("__value"))).alias(name) for name in ranks]
    )


def group_medians(rows: DataFrame, keys: Sequence[str], value: str, name: str = "median") -> DataFrame:
    """The exact median of each group: the middle value, or the mean of the two middle ones."""
    middle = values_at_ranks(
        rows, keys, value,
        {"__lower": lambda n: F.floor((n + 1) / 2), "__upper": lambda n: F.floor(n / 2) + 1},
    )
    return middle.select(*keys, ((F.col("__lower") + F.col("__upper")) / 2).alias(name))
