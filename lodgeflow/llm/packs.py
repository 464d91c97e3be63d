"""Columns of whole numbers packed into binary values, for rows that would cost more than what they hold."""

from __future__ import annotations

import numpy as np


def planes(values: np.ndarray) -> bytes:
    """The steps between values, byte by byte, so that small ones compress well."""
    steps = np.diff(values, prepend=values.dtype.type(0))
    return steps.view(np.uint8).reshape(len(values), -1).T.tobytes()


def from_planes(data: bytes, kind: type) -> np.ndarray:
    """The values that ``planes`` packed."""
    rows = np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.cumsum(np.ascontiguousarray(rows.T).view(kind).ravel(), dtype=kind)
