"""Guarded arithmetic for rates and changes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_ratio(num: Column, den: Column, scale: float = 1.0) -> Column:
    """num / den as a double times scale; NULL when den is 0 or NULL."""
    return F.try_divide(num.cast("double"), F.nullif(den.cast("double"), F.lit(0.0))) * F.lit(scale)


def pct_change(current: Column, previous: Column) -> Column:
    """100 * (current - previous) / previous; NULL when previous is NULL or 0."""
    return safe_ratio(current - previous, previous, 100.0)
