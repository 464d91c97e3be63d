"""Bounded samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(rows: DataFrame, label_col: str, id_col: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each label, chosen by a hash of ``id_col``.

    A row is taken when its hash falls below its label's share, so the same
    rows come again in a rerun and no label is gathered in one task.  Rows
    with a null label are left out.
    """
    shares = {
        r[label_col]: min(1.0, per_label / r["count"])
        for r in rows.where(F.col(label_col).isNotNull()).groupBy(label_col).count().collect()
    }
    position = F.pmod(F.xxhash64(F.col(id_col).cast("string")), F.lit(1_000_000)) / 1_000_000
    taken = F.lit(False)
    for label, share in shares.items():
        taken = taken | ((F.col(label_col) == F.lit(label)) & (position < share))
    return rows.where(taken)
