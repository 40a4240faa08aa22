"""Least distance between shapes given as edge lists, with numpy.

A pair of shapes with m and n edges has m * n edge pairs, most of them far apart.  The distance
between two vertices bounds the answer from above, and an edge whose box lies farther than that
from the other shape's box can't take part in it, so only a few edges are compared in full.
"""

from __future__ import annotations

import numpy as np

#: Edge pairs compared at a time.
_PAIRS = 1 << 18


def _point_edge_dist2(px, py, e):
    """Squared distances from points (rows) to edges (columns)."""
    x1, y1, x2, y2 = e.T
    dx, dy = x2 - x1, y2 - y1
    length2 = dx * dx + dy * dy
    t = ((px[:, None] - x1) * dx + (py[:, None] - y1) * dy) / np.where(length2 > 0, length2, 1.0)
    t = np.clip(np.where(length2 > 0, t, 0.0), 0.0, 1.0)
    qx, qy = np.where(t == 1, x2, x1 + t * dx), np.where(t == 1, y2, y1 + t * dy)
    return (px[:, None] - qx) ** 2 + (py[:, None] - qy) ** 2


def _side(e, px, py):
    """On which side of the edges (columns) the points (rows) lie; 0 on their lines."""
    x1, y1, x2, y2 = e.T
    return np.sign((x2 - x1) * (py[:, None] - y1) - (y2 - y1) * (px[:, None] - x1))


def _near(edges, other, most):
    """Edges whose box comes within ``most`` (squared, with room for rounding) of the other shape's box."""
    xs, ys, ox, oy = edges[:, ::2], edges[:, 1::2], other[:, ::2], other[:, 1::2]
    gx = np.maximum(0, np.maximum(ox.min() - xs.max(axis=1), xs.min(axis=1) - ox.max()))
    gy = np.maximum(0, np.maximum(oy.min() - ys.max(axis=1), ys.min(axis=1) - oy.max()))
    return edges[np.sqrt(gx * gx + gy * gy) <= np.sqrt(most) * (1 + 1e-12) + 1e-12]


def edges_dist2(a: np.ndarray, b: np.ndarray) -> float:
    """Squared least distance between two sets of edges (rows ``x1, y1, x2, y2``); 0 when they meet."""
    vertex = b[((b[:, :2] - a[0, :2]) ** 2).sum(axis=1).argmin(), :2]
    best = float(((a[:, :2] - vertex) ** 2).sum(axis=1).min())
    a = _near(a, b, best)
    b = _near(b, a, best)
    step = max(1, _PAIRS // len(b))
    for start in range(0, len(a), step):
        part = a[start : start + step]
        ends = [_point_edge_dist2(part[:, i], part[:, i + 1], b).min() for i in (0, 2)]
        ends += [_point_edge_dist2(b[:, i], b[:, i + 1], part).min() for i in (0, 2)]
        best = min(best, *map(float, ends))
        # Touching edges have a distance of 0 by now; what is left are edges that cross.
        across = _side(b, part[:, 0], part[:, 1]) * _side(b, part[:, 2], part[:, 3]) < 0
        if best == 0 or (across & (_side(part, b[:, 0], b[:, 1]) * _side(part, b[:, 2], b[:, 3]) < 0).T).any():
            return 0.0
    return best
