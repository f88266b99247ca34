"""Functions that run inside Python workers on Arrow batches.

They depend only on NumPy and pandas, and this module is pickled by value,
so executors can run them without the package being installed there.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

_SEED_MASK = (1 << 64) - 1
# Random numbers that are held in memory together, in bytes: few enough for the processor's cache.
_BLOCK = 1 << 18


def _finer_cells(cells: np.ndarray, parts: int, side: int, last: int) -> tuple[int, np.ndarray]:
    """Cut cells into ``parts`` x ``parts`` each, of which ``side`` span the circle's radius.

    The new cells are numbered: first those inside the circle, then those outside,
    then those that it crosses.  Returns how many lie inside, and the ``last`` cells,
    among them all crossed ones.
    """
    x, y = (cells[:, :, None] * parts + np.indices((parts, parts)).reshape(2, 1, -1)).reshape(2, -1)
    inside, outside = (x + 1) ** 2 + (y + 1) ** 2 <= side**2, x**2 + y**2 >= side**2
    order = np.argsort(np.select([inside, outside], [0, 1], 2), kind="stable")
    return int(np.count_nonzero(inside)), np.stack([x, y])[:, order[-last:]]


# A random byte names one of 16 x 16 cells; the circle crosses 31 of them.
_INSIDE, _EDGE = _finer_cells(np.zeros((2, 1), dtype=np.int64), 16, 16, 32)
# On those 32, 16 random bits name one of 32 x 32 x 32 finer cells, each by two numbers; it crosses 1,023.
_FINE_INSIDE, _FINE_EDGE = _finer_cells(_EDGE, 32, 512, 1024)


def hits_in_touching_circle(rng: np.random.Generator, trials: int) -> int:
    """Hits among uniform points of a square, in the circle that touches its sides.

    Only the distances from the centre count, so points are drawn in a quarter of
    the square.  Each trial draws a byte that names the cell of its point.  That tells
    a hit from a miss unless the circle may cross the cell.  One trial in eight
    falls on such cells and draws a finer cell there, and of these one in 32 draws a
    point with all its digits.  All cells are equally likely, so the points stay uniform.
    """
    hits = edge = fine_edge = 0
    for start in range(0, trials, _BLOCK):
        m = min(_BLOCK, trials - start)
        cells = rng.bit_generator.random_raw(-(-m // 8)).view(np.uint8)[:m]
        hits += np.count_nonzero(cells < _INSIDE)
        edge += np.count_nonzero(cells >= 256 - 32)
    for start in range(0, edge, _BLOCK // 2):
        m = min(_BLOCK // 2, edge - start)
        cells = rng.integers(1 << 64, size=-(-m // 4), dtype=np.uint64).view(np.uint16)[:m]
        hits += np.count_nonzero(cells < 2 * _FINE_INSIDE)
        fine_edge += np.count_nonzero(cells >= 2 * (32768 - 1024))
    x, y = _FINE_EDGE[:, rng.integers(1024, size=fine_edge)] + rng.random((2, fine_edge))
    return hits + np.count_nonzero(x * x + y * y < 512**2)


def count_fresh_hits(
    base: pd.Series,
    key: pd.Series,
    slice_: pd.Series,
    trials: pd.Series,
    low: pd.Series,
    high: pd.Series,
    radius: pd.Series,
) -> pd.Series:
    """Hits among ``trials`` fresh uniform points in [low, high)^2, one count per row.

    Each row seeds its own generator from (base, key, slice), so the row's
    points are independent of every other row's and a retried task redraws
    the same points.
    """
    if key.isna().any() or slice_.isna().any():
        raise ValueError("a row without key or slice has no draws")
    out = np.zeros(len(key), dtype=np.int64)
    rows = zip(*(column.tolist() for column in (base, key, slice_, trials, low, high, radius)))
    for i, (call, k, part, m, lo, hi, r) in enumerate(rows):
        rng = np.random.Generator(np.random.SFC64([int(v) & _SEED_MASK for v in (call, k, part)]))
        if -lo == hi == r:
            out[i] = hits_in_touching_circle(rng, int(m))
        else:
            x, y = (rng.random(int(m)) * (hi - lo) + lo for _ in range(2))
            out[i] = np.count_nonzero(x * x + y * y < r * r)
    return pd.Series(out)
