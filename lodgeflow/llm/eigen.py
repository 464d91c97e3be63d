"""The leading eigenvectors of a symmetric matrix, isolated one by one by counting eigenvalues."""

from __future__ import annotations

import numpy as np

# Below this part of a matrix's largest entry, a number is rounding error.
TINY = 1e-14

# Where a single pivot keeps the remaining entries small (Bunch and Parlett).
_PIVOT = (1 + 17**0.5) / 8


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues are greater than ``shift``.

    By Sylvester's law of inertia there are as many as positive blocks in the
    LDLᵀ decomposition of the shifted matrix.  Its pivots are the largest
    entries left; a pivot of two rows has one eigenvalue of each sign.
    """
    rest = matrix - shift * np.eye(len(matrix))
    tiny = TINY * TINY * max(1.0, np.abs(rest).max(initial=0))
    above = 0
    while len(rest):
        i = int(np.abs(rest.diagonal()).argmax())
        off = np.abs(np.triu(rest, 1))
        j, k = np.unravel_index(int(off.argmax()), off.shape)
        pivot = [i] if abs(rest[i, i]) >= _PIVOT * off[j, k] else [int(j), int(k)]
        block = rest[np.ix_(pivot, pivot)]
        if np.abs(block).max() <= tiny:
            break
        above += 1 if len(pivot) == 2 else int(block[0, 0] > 0)
        others = np.delete(np.arange(len(rest)), pivot)
        side = rest[np.ix_(others, pivot)]
        rest = rest[np.ix_(others, others)] - side @ np.linalg.solve(block, side.T)
        rest = (rest + rest.T) / 2
    return above


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``count`` largest eigenvalues above rounding error, falling, and their unit vectors in columns.

    For each number, intervals are halved until counts show that they hold that
    eigenvalue alone.  Rayleigh quotient iteration then triples the correct
    digits in every step; a result outside the interval belongs to another
    eigenvalue, and halving goes on.  Eigenvalues too close to be told apart
    get vectors at right angles to each other.
    """
    scale = float(np.abs(matrix).sum(axis=1).max(initial=0))
    floor = scale * TINY * len(matrix)
    values, vectors = [], np.empty((len(matrix), 0))
    known: dict[float, int] = {}

    def above(shift: float) -> int:
        if shift not in known:
            known[shift] = eigenvalues_above(matrix, shift)
        return known[shift]

    for number in range(1, min(count, above(floor) if scale else 0) + 1):
        low = max((s for s, n in known.items() if n >= number), default=floor)
        high = min((s for s, n in known.items() if n < number), default=2 * scale)
        while True:
            alone = above(low) == number and above(high) == number - 1
            close = high - low <= 4 * TINY * scale
            if alone or close:
                value, vector = _refined(matrix, (low + high) / 2, vectors, scale)
                if close or low < value <= high:
                    break
            middle = (low + high) / 2
            low, high = (middle, high) if above(middle) >= number else (low, middle)
        values.append(value)
        vectors = np.column_stack([vectors, vector])
    return np.array(values), vectors


def _refined(matrix: np.ndarray, value: float, found: np.ndarray, scale: float) -> tuple[float, np.ndarray]:
    """An eigenvalue near ``value`` and its vector, at right angles to those found before."""
    vector = np.random.default_rng(len(found.T)).normal(size=len(matrix))
    best, best_error = (value, vector), np.inf
    for step in range(30):
        try:
            vector = np.linalg.solve(matrix - value * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:
            value += TINY * scale
            continue
        for _ in range(2):
            vector = vector / np.linalg.norm(vector)
            vector = vector - found @ (found.T @ vector)
        vector = vector / np.linalg.norm(vector)
        # The first steps only turn the vector towards the eigenvalue that was isolated.
        quotient = float(vector @ matrix @ vector)
        error = float(np.linalg.norm(matrix @ vector - quotient * vector))
        if error >= best_error / 2 and step > 3:
            break
        if error < best_error:
            best, best_error = (quotient, vector), error
        if step > 0:
            value = quotient
    return best
