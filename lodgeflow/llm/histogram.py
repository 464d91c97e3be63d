"""Weighted quantiles of a whole-number key, found by refining a histogram."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Keys are whole numbers from 0 to below this.
KEY_END = 1 << 62

# Parts into which a round divides each interval that holds a boundary.
PROBES = 1 << 8


def boundaries(rows: DataFrame, key: str, weight: str, below: Sequence[float], tolerance: float = 0) -> list[int]:
    """For each wanted weight, the key below which the rows weigh that much.

    Every round counts the exact weight between candidate boundaries in one
    pass over ``rows`` and keeps, for each wanted weight, the part in which it
    is reached.  It ends when what lies below misses the wanted weight by at
    most ``tolerance``, or when only one key is left: the rows of that key stay
    together, above the boundary.  A round sends at most ``PROBES`` rows for
    each boundary to the driver.
    """
    found = [(0, KEY_END, 0)] * len(below)
    while True:
        open_parts = sorted({
            (start, end) for (start, end, held), want in zip(found, below) if end - start > 1 and want - held > tolerance
        })
        if not open_parts:
            return [start for start, _, _ in found]
        part = F.lit(None).cast("long")
        for i, (start, end) in enumerate(open_parts):
            inside = (F.col(key) >= start) & (F.col(key) < end)
            part = F.when(inside, i * PROBES + F.expr(f"({key} - {start}L) div {_width(start, end)}L")).otherwise(part)
        counted = rows.select(part.alias("part"), weight).where("part IS NOT NULL").groupBy("part").agg(F.sum(weight))
        weights = dict(map(tuple, counted.collect()))
        for n, ((start, end, held), want) in enumerate(zip(found, below)):
            if (start, end) not in open_parts or want - held <= tolerance:
                continue
            width, first = _width(start, end), open_parts.index((start, end)) * PROBES
            for i in range(PROBES):
                more = weights.get(first + i, 0)
                if held + more > want or i == PROBES - 1:
                    found[n] = (start + i * width, min(end, start + (i + 1) * width), held)
                    break
                held += more


def _width(start: int, end: int) -> int:
    return -(-(end - start) // PROBES)
