"""Ring-crossing and hole-placement checks for polygons, as an Arrow-batched pandas UDF.

All shapes of a batch are checked together: numpy first keeps only edge pairs whose boxes
meet (usually about as many as there are edges), then runs the orientation tests on those.
Pairs are listed in pieces of bounded size, so a shape with thousands of vertices needs no
more memory.  The UDF sees one shape per row as flat coordinate arrays, so Spark still
partitions and schedules the work.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from tessera.functions.pairs import pieces, spread

# Ship this module's code with the UDF, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _orient(ax, ay, bx, by, cx, cy):
    return (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)


def _in_box(x1, y1, x2, y2, px, py):
    return (
        (px >= np.minimum(x1, x2)) & (px <= np.maximum(x1, x2))
        & (py >= np.minimum(y1, y2)) & (py <= np.maximum(y1, y2))
    )


def _segments_meet(ax1, ay1, ax2, ay2, bx1, by1, bx2, by2):
    d1 = _orient(bx1, by1, bx2, by2, ax1, ay1)
    d2 = _orient(bx1, by1, bx2, by2, ax2, ay2)
    d3 = _orient(ax1, ay1, ax2, ay2, bx1, by1)
    d4 = _orient(ax1, ay1, ax2, ay2, bx2, by2)
    proper = (((d1 > 0) & (d2 < 0)) | ((d1 < 0) & (d2 > 0))) & (
        ((d3 > 0) & (d4 < 0)) | ((d3 < 0) & (d4 > 0))
    )
    touch = (
        ((d1 == 0) & _in_box(bx1, by1, bx2, by2, ax1, ay1))
        | ((d2 == 0) & _in_box(bx1, by1, bx2, by2, ax2, ay2))
        | ((d3 == 0) & _in_box(ax1, ay1, ax2, ay2, bx1, by1))
        | ((d4 == 0) & _in_box(ax1, ay1, ax2, ay2, bx2, by2))
    )
    return proper | touch


def _self_meeting(xs, ys, ring_sizes, part_rings) -> np.ndarray:
    """Whether edges of a part cross or touch where they should not, for many parts that stand one after another."""
    last = np.cumsum(ring_sizes) - 1
    starts = np.ones(len(xs), bool)
    starts[last] = False
    v = np.flatnonzero(starts)
    x1, y1, x2, y2 = xs[v], ys[v], xs[v + 1], ys[v + 1]
    edges = ring_sizes - 1
    ring = np.repeat(np.arange(len(edges)), edges)
    idx, cnt = np.arange(len(v)) - (np.cumsum(edges) - edges)[ring], edges[ring]
    ring_part = np.repeat(np.arange(len(part_rings)), part_rings)
    part = ring_part[ring]
    ends = np.cumsum(np.bincount(ring_part, edges, len(part_rings)).astype(int))
    lox, hix = np.minimum(x1, x2), np.maximum(x1, x2)
    loy, hiy = np.minimum(y1, y2), np.maximum(y1, y2)
    out = np.zeros(len(part_rings), bool)
    later = ends[part] - 1 - np.arange(len(v))
    for piece in pieces(later):
        # Every edge with the later ones of its part.
        ia, ib = spread(np.arange(piece.start, piece.stop) + 1, later[piece])
        ia += piece.start
        near = (lox[ia] <= hix[ib]) & (lox[ib] <= hix[ia])
        ia, ib = ia[near], ib[near]
        near = (loy[ia] <= hiy[ib]) & (loy[ib] <= hiy[ia])
        ia, ib = ia[near], ib[near]
        same = ring[ia] == ring[ib]
        follows = same & (idx[ib] == idx[ia] + 1)
        wraps = same & (idx[ia] == 0) & (idx[ib] == cnt[ia] - 1) & (cnt[ia] > 2)
        fold_follow = (_orient(x1[ia], y1[ia], x2[ia], y2[ia], x2[ib], y2[ib]) == 0) & (
            (x1[ia] - x2[ia]) * (x2[ib] - x2[ia]) + (y1[ia] - y2[ia]) * (y2[ib] - y2[ia]) > 0
        )
        fold_wrap = (_orient(x1[ib], y1[ib], x2[ib], y2[ib], x2[ia], y2[ia]) == 0) & (
            (x1[ib] - x1[ia]) * (x2[ia] - x1[ia]) + (y1[ib] - y1[ia]) * (y2[ia] - y1[ia]) > 0
        )
        meets = _segments_meet(x1[ia], y1[ia], x2[ia], y2[ia], x1[ib], y1[ib], x2[ib], y2[ib])
        out[part[ia[np.where(follows, fold_follow, np.where(wraps, fold_wrap, meets))]]] = True
    return out


def _inside_ring(px, py, rx, ry) -> bool:
    x1, y1, x2, y2 = rx[:-1], ry[:-1], rx[1:], ry[1:]
    c = (x2 - x1) * (py - y1) - (y2 - y1) * (px - x1)
    flips = ((y1 > py) != (y2 > py)) & ((c > 0) == (y2 > y1))
    return bool(np.count_nonzero(flips) % 2 == 1)


def shape_problems(xs, ys, ring_sizes, part_rings) -> list[str | None]:
    """For many shapes, reason text for a crossing ring or a misplaced hole, None where the shape is valid."""
    out: list[str | None] = [None] * len(xs)
    given = [i for i, values in enumerate(zip(xs, ys, ring_sizes, part_rings, strict=True)) if all(v is not None and len(v) for v in values)]
    if not given:
        return out
    x, y = (np.concatenate([c[i] for i in given]).astype(float) for c in (xs, ys))
    sizes, rings = (np.concatenate([c[i] for i in given]).astype(int) for c in (ring_sizes, part_rings))
    shape = np.repeat(given, [len(part_rings[i]) for i in given])
    crossed = _self_meeting(x, y, sizes, rings)
    ring_at = np.cumsum(rings) - rings
    vertex_at = np.cumsum(sizes) - sizes
    # The first part with a problem names it.
    for k in np.flatnonzero(crossed | (rings > 1)):
        if out[shape[k]] is not None:
            continue
        if crossed[k]:
            out[shape[k]] = "shape: ring edges cross or touch"
            continue
        shell, *holes = vertex_at[ring_at[k] : ring_at[k] + rings[k]]
        of_shell = slice(shell, shell + sizes[ring_at[k]])
        if not all(_inside_ring(x[o], y[o], x[of_shell], y[of_shell]) for o in holes):
            out[shape[k]] = "shape: hole outside its shell"
    return out


def polygon_shape_problem(xs, ys, ring_sizes, part_rings) -> str | None:
    """``shape_problems`` of one shape."""
    return shape_problems([xs], [ys], [ring_sizes], [part_rings])[0]


@pandas_udf(StringType())
def _shape_problem_udf(xs: pd.Series, ys: pd.Series, rs: pd.Series, ps: pd.Series) -> pd.Series:
    return pd.Series(shape_problems(*(c.to_numpy() for c in (xs, ys, rs, ps))), dtype=object)


def shape_problem(parts: Column) -> Column:
    """Column: crossing-ring / hole reason for a parsed polygon whose rings are closed.

    Pass null ``parts`` for rows already rejected: Spark evaluates a Python UDF for every
    row of its input, so the caller nulls the argument rather than relying on ``when``.
    """
    verts = F.flatten(F.flatten(parts))
    return _shape_problem_udf(
        F.transform(verts, lambda v: v["x"]),
        F.transform(verts, lambda v: v["y"]),
        F.transform(F.flatten(parts), lambda r: F.size(r)),
        F.transform(parts, lambda p: F.size(p)),
    )
