"""Distances and nearest-centroid selection as column expressions.

A centroid set is small (k rows) and is passed as a Python list of
``(cid, cx, cy)`` tuples. The nearest centroid of a point is a projection
over the points, so assigning points never joins or shuffles them.

The comparison against all k centroids runs as an Arrow-batched pandas UDF:
each batch of points becomes a (batch x k) NumPy distance matrix and one
``argmin`` per row. Written as a built-in expression instead, k distance
terms form one very wide expression whose literals change at every k-means
step, so every step pays for building and compiling it again, and under
whole-stage code generation the fused method exceeds the JVM's JIT limit.
NumPy evaluates exactly the same IEEE double operations, ``(x-cx)*(x-cx) +
(y-cy)*(y-cy)`` and a correctly rounded square root, so the results are
bit for bit those of SQL.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

Centroid = tuple[int, float, float]

# Rows per block when forming the (rows x k) distance matrix, bounding the
# matrix at about 32 MB whatever k is.
_MATRIX_CELLS = 4_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _ordered(centroids: Sequence[Centroid]) -> list[Centroid]:
    if not centroids:
        raise ValueError("the centroid set is empty")
    return sorted(((int(c), float(x), float(y)) for c, x, y in centroids), key=lambda t: t[0])


def _make_block_kernel():
    # Built inside a function so that Spark ships the kernel to Python
    # workers by value: workers need NumPy, not this package.
    _cells = _MATRIX_CELLS

    def nearest_in_block(x: np.ndarray, y: np.ndarray, ids: np.ndarray, cx: np.ndarray,
                         cy: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(cid, distance, squared distance) of the nearest centroid for each
        point. Centroids are ordered by id, and ``argmin`` returns the first
        minimum, so among equal distances the smallest id wins."""
        n = len(x)
        best = np.empty(n, dtype=np.int64)
        dist = np.empty(n, dtype=np.float64)
        square = np.empty(n, dtype=np.float64)
        step = max(1, _cells // max(1, len(ids)))
        for lo in range(0, n, step):
            hi = min(n, lo + step)
            dx = x[lo:hi, None] - cx[None, :]
            dy = y[lo:hi, None] - cy[None, :]
            sq = dx * dx + dy * dy
            d = np.sqrt(sq)
            pos = np.argmin(d, axis=1)
            rows = np.arange(hi - lo)
            best[lo:hi] = ids[pos]
            dist[lo:hi] = d[rows, pos]
            square[lo:hi] = sq[rows, pos]
        return best, dist, square

    return nearest_in_block


nearest_in_block = _make_block_kernel()


def nearest_struct(centroids: Sequence[Centroid], x: Column | str = "x", y: Column | str = "y") -> Column:
    """A struct (cid, distance, squared) for the nearest centroid of each
    point. Points must have finite coordinates."""
    cs = _ordered(centroids)
    ids = np.array([c[0] for c in cs], dtype=np.int64)
    cx = np.array([c[1] for c in cs], dtype=np.float64)
    cy = np.array([c[2] for c in cs], dtype=np.float64)

    kernel = nearest_in_block

    @F.pandas_udf("cid bigint, distance double, squared double")
    def nearest_centroid(xs: pd.Series, ys: pd.Series) -> pd.DataFrame:
        best, dist, square = kernel(xs.to_numpy(dtype=np.float64), ys.to_numpy(dtype=np.float64), ids, cx, cy)
        return pd.DataFrame({"cid": best, "distance": dist, "squared": square})

    return nearest_centroid(_col(x), _col(y))


def nearest(centroids: Sequence[Centroid], x: Column | str = "x", y: Column | str = "y") -> tuple[Column, Column]:
    """(cid, distance) of the nearest centroid; ties go to the smaller cid."""
    s = nearest_struct(centroids, x, y)
    return s.getField("cid"), s.getField("distance")


def nearest_with_squared(centroids: Sequence[Centroid], x: Column | str = "x",
                         y: Column | str = "y") -> tuple[Column, Column]:
    """(cid, squared distance) of the nearest centroid, chosen as in
    :func:`nearest`."""
    s = nearest_struct(centroids, x, y)
    return s.getField("cid"), s.getField("squared")


def distances_to_all(centroids: Sequence[Centroid], x: Column | str = "x",
                     y: Column | str = "y") -> tuple[list[int], Column]:
    """(cids, distances): the centroid ids in cid order and an array column
    holding the distance of each point to each of them, in that order."""
    cs = _ordered(centroids)
    cx = np.array([c[1] for c in cs], dtype=np.float64)
    cy = np.array([c[2] for c in cs], dtype=np.float64)

    @F.pandas_udf("array<double>")
    def centroid_distances(xs: pd.Series, ys: pd.Series) -> pd.Series:
        xv = xs.to_numpy(dtype=np.float64)[:, None]
        yv = ys.to_numpy(dtype=np.float64)[:, None]
        dx = xv - cx[None, :]
        dy = yv - cy[None, :]
        return pd.Series(list(np.sqrt(dx * dx + dy * dy)))

    return [c[0] for c in cs], centroid_distances(_col(x), _col(y))
