"""Whole-column statistics used to fill missing values."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def column_medians(df: DataFrame, columns: Iterable[str], prefix: str = "") -> DataFrame:
    """One row with the exact, interpolated median of each column.

    ``F.median`` keeps a value-to-count map per group and merges the partial
    maps, so its memory grows with the number of distinct values, not rows.
    A column with no values gives NULL.
    """
    return df.agg(*[F.median(F.col(c).cast("double")).alias(prefix + c) for c in columns])


def fill_statistics(df: DataFrame, medians: Iterable[str], means: Iterable[str]) -> DataFrame:
    """One row: exact medians of some columns and means of others, in one pass."""
    aggs = [F.median(F.col(c).cast("double")).alias(c) for c in medians]
    aggs += [F.avg(F.col(c).cast("double")).alias(c) for c in means]
    return df.agg(*aggs)


def statistics_row(stats: DataFrame) -> dict:
    """Fetch a one-row statistics frame as a dict of Python scalars.

    Only the single aggregated row reaches the driver; the values then enter
    the plan as literals, the way ``DataFrame.fillna`` takes its fill values.
    """
    row = stats.first()
    return row.asDict() if row is not None else {c: None for c in stats.columns}


def fill_missing(df: DataFrame, values: dict, cast: str = "double") -> DataFrame:
    """Replace NULLs in each named column by its fill value (cast to ``cast``).

    A column whose fill value is itself NULL stays NULL.
    """
    return df.select(
        *[
            F.coalesce(F.col(c).cast(cast), F.lit(values[c]).cast(cast)).alias(c)
            if c in values else F.col(c)
            for c in df.columns
        ]
    )


def correlation(x: str, y: str):
    """Pearson correlation over complete pairs; NULL for fewer than two pairs or
    zero variance (where ``F.corr`` would divide by zero)."""
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))
