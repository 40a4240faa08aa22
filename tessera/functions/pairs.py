"""Exact tests on many pairs of shapes at a time, with numpy.

A ``Shapes`` holds the edges of many shapes in one table.  Each function takes two of them and two arrays that name
the pairs by row.  Pairs are spread to pairs of edges in pieces of bounded size, so memory stays small however many
edges a shape has.  The formulas are those of ``tessera.functions.geometry`` and ``tessera.functions.distance``.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from tessera.functions.covering import parts_cover
from tessera.functions.overlap import overlap_area

# Ship this module's code with the tasks, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Rows spread at a time.
_ROWS = 1 << 18
#: Points this near to an edge, in degrees, count as on it: cut points are rounded.
_TOUCH = 1e-11
#: Edges farther away than this, in degrees, leave a shape undivided.
_BESIDE = 1e-9
#: Edges, or boxes, under one box.
_FAN = 8


class Shapes:
    """Edges ``x1, y1, x2, y2`` of many shapes, the number of edges of each part and of parts of each shape, and boxes."""

    def __init__(self, edges: np.ndarray, part_sizes: np.ndarray, n_parts: np.ndarray, box: np.ndarray):
        self.x1, self.y1, self.x2, self.y2 = np.ascontiguousarray(edges.T)
        self.part_n, self.part_at = part_sizes, np.cumsum(part_sizes) - part_sizes
        self.parts_n, self.parts_at = n_parts, np.cumsum(n_parts) - n_parts
        ends = np.concatenate([[0], np.cumsum(part_sizes)])
        self.at, self.n = ends[self.parts_at], ends[self.parts_at + n_parts] - ends[self.parts_at]
        self.xmin, self.ymin, self.xmax, self.ymax = np.ascontiguousarray(box.T)
        self.low_x, self.high_x = np.minimum(self.x1, self.x2), np.maximum(self.x1, self.x2)
        self.low_y, self.high_y = np.minimum(self.y1, self.y2), np.maximum(self.y1, self.y2)
        self.levels = [Boxes(self.low_x, self.low_y, self.high_x, self.high_y, np.arange(len(self.x1)))]
        self.top_n = part_sizes
        while self.top_n.max(initial=0) > _FAN:
            self.levels.append(self.levels[-1].above(self.top_n))
            self.top_n = -(-self.top_n // _FAN)
        self.top_at = np.cumsum(self.top_n) - self.top_n

    def edges(self, row: int) -> np.ndarray:
        at = slice(self.at[row], self.at[row] + self.n[row])
        return np.column_stack([self.x1[at], self.y1[at], self.x2[at], self.y2[at]])

    def part_edges(self, row: int) -> list[np.ndarray]:
        sizes = self.part_n[self.parts_at[row] : self.parts_at[row] + self.parts_n[row]]
        return np.split(self.edges(row), np.cumsum(sizes)[:-1])


class Boxes:
    """Boxes around runs of consecutive edges, the first edge of each, and the boxes below it that it holds."""

    def __init__(self, low_x, low_y, high_x, high_y, first, at=None, n=None):
        self.low_x, self.low_y, self.high_x, self.high_y = low_x, low_y, high_x, high_y
        self.first, self.at, self.n = first, at, n

    def above(self, part_n: np.ndarray) -> Boxes:
        """Boxes around ``_FAN`` of these each; none holds edges of two parts."""
        part, place = spread(np.zeros(len(part_n), int), -(-part_n // _FAN))
        at = (np.cumsum(part_n) - part_n)[part] + place * _FAN
        low = [np.minimum.reduceat(v, at) for v in (self.low_x, self.low_y)]
        high = [np.maximum.reduceat(v, at) for v in (self.high_x, self.high_y)]
        return Boxes(*low, *high, self.first[at], at, np.minimum(part_n[part] - place * _FAN, _FAN))


def spread(at: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For runs ``at .. at + n``: the run that each element belongs to, and the element."""
    run = np.repeat(np.arange(len(n)), n)
    return run, np.arange(len(run)) + (at - (np.cumsum(n) - n))[run]


def pieces(n: np.ndarray, most: int = _ROWS) -> Iterator[slice]:
    """Slices of consecutive runs with about ``most`` elements in all, one run at least."""
    ends, start = np.cumsum(n), 0
    while start < len(n):
        stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + most, "right")))
        yield slice(start, stop)
        start = stop


def _edges(s: Shapes, owner: np.ndarray, part: np.ndarray, passes: Callable) -> tuple[np.ndarray, np.ndarray]:
    """``owner, edge`` for the edges of parts for which ``passes(owner, low_x, low_y, high_x, high_y)`` holds.

    It has to hold for a box around edges wherever it holds for one of them, so most edges are never looked at.
    """
    run, k = spread(s.top_at[part], s.top_n[part])
    run = owner[run]
    for level in reversed(s.levels):
        keep = np.flatnonzero(passes(run, level.low_x[k], level.low_y[k], level.high_x[k], level.high_y[k]))
        run, k = run[keep], k[keep]
        if level.at is not None:
            again, k = spread(level.at[k], level.n[k])
            run = run[again]
    return run, k


def _orient(ax, ay, bx, by, cx, cy):
    return (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)


def _in_polygon(s: Shapes, rows: np.ndarray, px: np.ndarray, py: np.ndarray) -> np.ndarray:
    """Whether each point lies in the closed polygon of its row; parts count one by one."""
    out = np.zeros(len(rows), bool)
    inside = np.flatnonzero((px >= s.xmin[rows]) & (px <= s.xmax[rows]) & (py >= s.ymin[rows]) & (py <= s.ymax[rows]))
    owner, part = spread(s.parts_at[rows[inside]], s.parts_n[rows[inside]])
    owner = inside[owner]
    for piece in pieces(s.part_n[part], 4 * _ROWS):
        x, y = px[owner[piece]], py[owner[piece]]
        # Edges that a ray to the right may meet.
        run, e = _edges(s, np.arange(len(x)), part[piece], lambda r, x0, y0, x1, y1: (y[r] >= y0) & (y[r] <= y1) & (x[r] <= x1))
        point = owner[piece][run]
        x, y, x1, y1, x2, y2 = px[point], py[point], s.x1[e], s.y1[e], s.x2[e], s.y2[e]
        c = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
        on = (c == 0) & (x >= s.low_x[e]) & (x <= s.high_x[e])
        flips = ((y1 > y) != (y2 > y)) & ((c > 0) == (y2 > y1))
        odd = np.bincount(run[flips], minlength=len(part[piece])) % 2 == 1
        out[owner[piece][odd]] = True
        out[point[on]] = True
    return out


def anchored(a: Shapes, i: np.ndarray, b: Shapes, j: np.ndarray) -> np.ndarray:
    """Whether the first vertex of some part of ``a`` lies in the closed polygon ``b``."""
    owner, part = spread(a.parts_at[i], a.parts_n[i])
    first = a.part_at[part]
    out = np.zeros(len(i), bool)
    out[owner[_in_polygon(b, j[owner], a.x1[first], a.y1[first])]] = True
    return out


def _near(a: Shapes, i: np.ndarray, b: Shapes, j: np.ndarray, reach=None) -> tuple[np.ndarray, np.ndarray]:
    """Pair and edge, for edges of ``a`` whose box meets the box of ``b`` or comes within ``reach`` of it."""
    owner, part = spread(a.parts_at[i], a.parts_n[i])
    x0, y0, x1, y1 = b.xmin[j], b.ymin[j], b.xmax[j], b.ymax[j]
    if reach is None:
        return _edges(a, owner, part, lambda p, ax0, ay0, ax1, ay1: (ax0 <= x1[p]) & (ax1 >= x0[p]) & (ay0 <= y1[p]) & (ay1 >= y0[p]))
    return _edges(a, owner, part, lambda p, *box: _gap(*box, x0[p], y0[p], x1[p], y1[p]) <= reach[p])


def _next_to(s: Shapes, rows: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """For each row an edge whose first vertex is near a point, if not always the nearest."""
    owner, part = spread(s.parts_at[rows], s.parts_n[rows])
    run, k = spread(s.top_at[part], s.top_n[part])
    run, chosen = owner[run], np.empty(len(rows), int)
    for level in reversed(s.levels):
        first = level.first[k]
        away, best = (s.x1[first] - x[run]) ** 2 + (s.y1[first] - y[run]) ** 2, np.full(len(rows), np.inf)
        _lower(best, run, away)
        nearest = away == best[run]
        chosen[run[nearest]] = k[nearest]
        if level.at is not None:
            run, k = spread(level.at[chosen], level.n[chosen])
    return chosen


def _gap(ax0, ay0, ax1, ay1, bx0, by0, bx1, by1):
    gx, gy = np.maximum(0, np.maximum(bx0 - ax1, ax0 - bx1)), np.maximum(0, np.maximum(by0 - ay1, ay0 - by1))
    return np.sqrt(gx * gx + gy * gy)


def box_gap(a: Shapes, i: np.ndarray, b: Shapes, j: np.ndarray) -> np.ndarray:
    """Distance of the boxes, never above that of the shapes."""
    return _gap(a.xmin[i], a.ymin[i], a.xmax[i], a.ymax[i], b.xmin[j], b.ymin[j], b.xmax[j], b.ymax[j])


def anchor_gap(a: Shapes, i: np.ndarray, b: Shapes, j: np.ndarray) -> np.ndarray:
    """Distance of the first vertices, never below that of the shapes."""
    p, q = a.at[i], b.at[j]
    return np.sqrt((a.x1[p] - b.x1[q]) ** 2 + (a.y1[p] - b.y1[q]) ** 2)


def _edge_pairs(n: int, left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]):
    """``pair, edge, edge`` for all edges of the two sides that belong to one pair, in pieces."""
    (pair, e), (other, f) = left, right
    count = np.bincount(other, minlength=n)
    at = np.cumsum(count) - count
    for piece in pieces(count[pair]):
        run, k = spread(at[pair[piece]], count[pair[piece]])
        yield pair[piece][run], e[piece][run], f[k]


def _crossing(a: Shapes, e: np.ndarray, b: Shapes, f: np.ndarray, touching: bool) -> np.ndarray:
    """Whether edges cross at a point inside both or, if asked for, share any point."""
    ax1, ay1, ax2, ay2, bx1, by1, bx2, by2 = a.x1[e], a.y1[e], a.x2[e], a.y2[e], b.x1[f], b.y1[f], b.x2[f], b.y2[f]
    d1, d2 = _orient(bx1, by1, bx2, by2, ax1, ay1), _orient(bx1, by1, bx2, by2, ax2, ay2)
    d3, d4 = _orient(ax1, ay1, ax2, ay2, bx1, by1), _orient(ax1, ay1, ax2, ay2, bx2, by2)
    hit = (np.sign(d1) * np.sign(d2) < 0) & (np.sign(d3) * np.sign(d4) < 0)
    if touching:
        for d, s, g, x, y in ((d1, b, f, ax1, ay1), (d2, b, f, ax2, ay2), (d3, a, e, bx1, by1), (d4, a, e, bx2, by2)):
            hit |= (d == 0) & (x >= s.low_x[g]) & (x <= s.high_x[g]) & (y >= s.low_y[g]) & (y <= s.high_y[g])
    return hit


def meet(a: Shapes, i: np.ndarray, b: Shapes, j: np.ndarray, a_kind: str, b_kind: str) -> np.ndarray:
    """Whether the closed shapes of each pair share a point."""
    out = np.zeros(len(i), bool)
    if b_kind == "polygon":
        out = anchored(a, i, b, j)
    if a_kind == "polygon":
        rest = np.flatnonzero(~out)
        out[rest] = anchored(b, j[rest], a, i[rest])
    if "polygon" in (a_kind, b_kind) and "point" in (a_kind, b_kind):
        return out
    rest = np.flatnonzero(~out)
    for piece in pieces(a.n[i[rest]] + b.n[j[rest]], 4 * _ROWS):
        some = rest[piece]
        for pair, e, f in _edge_pairs(len(some), _near(a, i[some], b, j[some]), _near(b, j[some], a, i[some])):
            # One direction after the other: most edges are apart in the first.
            for low, high, other_low, other_high in ((a.low_x, a.high_x, b.low_x, b.high_x), (a.low_y, a.high_y, b.low_y, b.high_y)):
                close = np.flatnonzero((low[e] <= other_high[f]) & (other_low[f] <= high[e]))
                pair, e, f = pair[close], e[close], f[close]
            out[some[pair[_crossing(a, e, b, f, touching=True)]]] = True
    return out


def _point_edge_dist2(px, py, x1, y1, x2, y2):
    dx, dy = x2 - x1, y2 - y1
    length2 = dx * dx + dy * dy
    t = ((px - x1) * dx + (py - y1) * dy) / np.where(length2 > 0, length2, 1.0)
    t = np.clip(np.where(length2 > 0, t, 0.0), 0.0, 1.0)
    qx, qy = np.where(t == 1, x2, x1 + t * dx), np.where(t == 1, y2, y1 + t * dy)
    return (px - qx) ** 2 + (py - qy) ** 2


def _lower(best: np.ndarray, pair: np.ndarray, value: np.ndarray) -> None:
    """Lower ``best`` to the least value of each pair; pairs stand together."""
    if len(pair):
        first = np.flatnonzero(np.diff(pair, prepend=-1))
        best[pair[first]] = np.minimum(best[pair[first]], np.minimum.reduceat(value, first))


def dist2(a: Shapes, i: np.ndarray, b: Shapes, j: np.ndarray, a_kind: str, b_kind: str) -> np.ndarray:
    """Squared least distance of the closed shapes of each pair, 0 where they meet."""
    out = np.full(len(i), np.inf)
    if b_kind == "polygon":
        out[anchored(a, i, b, j)] = 0.0
    if a_kind == "polygon":
        rest = np.flatnonzero(out > 0)
        out[rest[anchored(b, j[rest], a, i[rest])]] = 0.0
    rest = np.flatnonzero(out > 0)
    for piece in pieces(a.n[i[rest]] + b.n[j[rest]]):
        some = rest[piece]
        p, q = i[some], j[some]
        # The distance of two vertices bounds the answer: that of b next to the first of a, and that of a next to it.
        f = _next_to(b, q, a.x1[a.at[p]], a.y1[a.at[p]])
        e = _next_to(a, p, b.x1[f], b.y1[f])
        best = (a.x1[e] - b.x1[f]) ** 2 + (a.y1[e] - b.y1[f]) ** 2
        reach = np.sqrt(best) * (1 + 1e-12) + 1e-12
        for pair, e, f in _edge_pairs(len(some), _near(a, p, b, q, reach), _near(b, q, a, p, reach)):
            gap = _gap(a.low_x[e], a.low_y[e], a.high_x[e], a.high_y[e], b.low_x[f], b.low_y[f], b.high_x[f], b.high_y[f])
            near = np.flatnonzero(gap <= reach[pair])
            pair, e, f, touching = pair[near], e[near], f[near], np.flatnonzero(gap[near] == 0)
            one, two = (a.x1[e], a.y1[e], a.x2[e], a.y2[e]), (b.x1[f], b.y1[f], b.x2[f], b.y2[f])
            least = np.minimum(_point_edge_dist2(*one[:2], *two), _point_edge_dist2(*two[:2], *one))
            # In a ring every vertex is the first of some edge, on a line the last one is not.
            if a_kind == "line":
                least = np.minimum(least, _point_edge_dist2(*one[2:], *two))
            if b_kind == "line":
                least = np.minimum(least, _point_edge_dist2(*two[2:], *one))
            least[touching[_crossing(a, e[touching], b, f[touching], touching=False)]] = 0.0
            _lower(best, pair, least)
        out[some] = best
    return out


def _kept(hit: Callable, a: Shapes, i: np.ndarray, b: Shapes, j: np.ndarray):
    keep = hit(a, i, b, j)
    return i[keep], j[keep], None


def meeting(a_kind: str, b_kind: str) -> Callable:
    """The pairs that share a point."""
    return lambda a, i, b, j: _kept(lambda *pairs: meet(*pairs, a_kind, b_kind), a, i, b, j)


def within(d: float, a_kind: str, b_kind: str) -> Callable:
    """The pairs at distance ``<= d``; their distances are measured only where the first vertices and the boxes leave it open."""

    def near(a, i, b, j):
        out = anchor_gap(a, i, b, j) <= d * (1 - 1e-9)
        rest = np.flatnonzero(~out & (box_gap(a, i, b, j) <= d * (1 + 1e-12) + 1e-12))
        out[rest] = dist2(a, i[rest], b, j[rest], a_kind, b_kind) <= d * d
        return out

    return lambda a, i, b, j: _kept(near, a, i, b, j)


def measured(d: float | None, a_kind: str, b_kind: str) -> Callable:
    """The pairs at distance ``<= d``, or all, with their squared distance."""

    def near(a, i, b, j):
        if d is not None:
            close = box_gap(a, i, b, j) <= d * (1 + 1e-12) + 1e-12
            i, j = i[close], j[close]
        value = dist2(a, i, b, j, a_kind, b_kind)
        keep = value <= (np.inf if d is None else d * d)
        return i[keep], j[keep], value[keep]

    return near


def _undivided(a: Shapes, i: np.ndarray, b: Shapes, j: np.ndarray) -> np.ndarray:
    """Whether no edge of ``b`` comes near the box of ``a``, so that each part of ``b`` holds all of ``a`` or nothing of it."""
    out = np.ones(len(i), bool)
    for piece in pieces(b.n[j], 4 * _ROWS):
        pair, _ = _near(b, j[piece], a, i[piece], np.full(len(i[piece]), _BESIDE))
        out[piece.start + pair] = False
    return out


def _outside(s: Shapes, rows: np.ndarray, px: np.ndarray, py: np.ndarray, touch: float) -> np.ndarray:
    """Whether each point lies outside the polygon of its row, and farther than ``touch`` from its edges."""
    out = ~_in_polygon(s, rows, px, py)
    rest = np.flatnonzero(out)
    x, y = px[rest], py[rest]
    owner, part = spread(s.parts_at[rows[rest]], s.parts_n[rows[rest]])
    run, f = _edges(s, owner, part, lambda r, x0, y0, x1, y1: _gap(x[r], y[r], x[r], y[r], x0, y0, x1, y1) <= 2 * touch)
    near = _point_edge_dist2(x[run], y[run], s.x1[f], s.y1[f], s.x2[f], s.y2[f]) <= touch * touch
    out[rest[run[near]]] = False
    return out


def shared_areas() -> Callable:
    """The polygons that meet and the area they share; a polygon wholly inside the other one is measured once."""

    def work(a, i, b, j):
        i, j, _ = meeting("polygon", "polygon")(a, i, b, j)
        value = np.full(len(i), np.nan)
        for s, rows, other, others in ((a, i, b, j), (b, j, a, i)):
            rest = np.flatnonzero(np.isnan(value))
            rest = rest[_undivided(s, rows[rest], other, others[rest])]
            once, place = np.unique(rows[rest], return_inverse=True)
            value[rest] = np.array([overlap_area(s.part_edges(row), s.part_edges(row)) for row in once], float)[place]
        for k in np.flatnonzero(np.isnan(value)):
            value[k] = overlap_area(a.part_edges(i[k]), b.part_edges(j[k]))
        return i, j, value

    return work


def lengths_inside() -> Callable:
    """The lines that meet polygons and their length inside; edges are cut where those of the polygon come near."""

    def inside(a, e, b, j):
        x1, y1, x2, y2 = a.x1[e], a.y1[e], a.x2[e], a.y2[e]
        dx, dy = x2 - x1, y2 - y1
        length2 = np.maximum(dx * dx + dy * dy, 1e-300)
        owner, part = spread(b.parts_at[j], b.parts_n[j])
        run, f = _edges(b, owner, part, lambda r, *box: _gap(a.low_x[e[r]], a.low_y[e[r]], a.high_x[e[r]], a.high_y[e[r]], *box) <= _BESIDE)
        px, py, ex, ey, fx, fy = x1[run], y1[run], dx[run], dy[run], b.x2[f] - b.x1[f], b.y2[f] - b.y1[f]
        with np.errstate(divide="ignore", invalid="ignore"):
            at = ((b.x1[f] - px) * fy - (b.y1[f] - py) * fx) / (ex * fy - ey * fx)
        # Where edges run along each other, the ends of the polygon's are the cuts.
        ends = [((x[f] - px) * ex + (y[f] - py) * ey) / length2[run] for x, y in ((b.x1, b.y1), (b.x2, b.y2))]
        every = np.arange(len(e))
        edge = np.concatenate([run, run, run, every, every])
        cut = np.clip(np.concatenate([np.where(np.isfinite(at), at, 0.0), *ends, np.zeros(len(e)), np.ones(len(e))]), 0, 1)
        by = np.lexsort((cut, edge))
        edge, cut = edge[by], cut[by]
        length = np.diff(cut) * np.sqrt(length2[edge[1:]])
        real = np.flatnonzero((edge[1:] == edge[:-1]) & (length > 10 * _TOUCH))
        edge, middle, length = edge[real], (cut[real] + cut[real + 1]) / 2, length[real]
        length[_outside(b, j[edge], x1[edge] + middle * dx[edge], y1[edge] + middle * dy[edge], _TOUCH)] = 0.0
        return np.bincount(edge, length, len(e))

    def work(a, i, b, j):
        i, j, _ = meeting("line", "polygon")(a, i, b, j)
        value = np.zeros(len(i))
        for piece in pieces(a.n[i]):
            pair, e = _near(a, i[piece], b, j[piece])
            value[piece] = np.bincount(pair, inside(a, e, b, j[piece][pair]), len(i[piece]))
        return i, j, value

    return work


def nearest(k: int, a_kind: str, b_kind: str) -> Callable:
    """For each row of ``a`` its ``k`` pairs first by (squared distance, order of ``b``)."""

    def first(i: np.ndarray, *order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        by = np.lexsort((*order[::-1], i))
        start = np.flatnonzero(np.diff(i[by], prepend=-1))
        return by, np.arange(len(by)) - np.repeat(start, np.diff(np.append(start, len(by))))

    def work(a, i, b, j):
        most = anchor_gap(a, i, b, j)
        by, place = first(i, most)
        limit = np.full(len(a.at), np.inf)
        limit[i[by[place == k - 1]]] = most[by[place == k - 1]]
        close = box_gap(a, i, b, j) <= limit[i] * (1 + 1e-12) + 1e-12
        i, j = i[close], j[close]
        value = dist2(a, i, b, j, a_kind, b_kind)
        by, place = first(i, value, b.order[j])
        by = by[place < k]
        return i[by], j[by], value[by]

    work.by_id = True
    return work


def ordered(inner: Callable) -> Callable:
    """What ``inner`` finds among the pairs whose left id is the smaller."""

    def work(a, i, b, j):
        up = (a.order[i] > 0) & (a.order[i] < b.order[j])
        return inner(a, i[up], b, j[up])

    work.by_id = True
    return work


def _roots(u: np.ndarray, v: np.ndarray, n: int) -> np.ndarray:
    """The least node that each of ``n`` nodes is linked to, itself included."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[u], root[v])
        before = root.copy()
        for end in (u, v):
            np.minimum.at(root, before[end], low)
        while (root != root[root]).any():
            root = root[root]
        if (root == before).all():
            return root


def linking(inner: Callable) -> Callable:
    """Few pairs that link all that the pairs found by ``inner`` link, at most two for each shape, where left ids are the smaller."""

    def work(a, i, b, j):
        i, j, _ = inner(a, i, b, j)
        nodes, place = np.unique(np.concatenate([a.order[i], b.order[j]]), return_inverse=True)
        u, v = place[: len(i)], place[len(i) :]
        root = _roots(u, v, len(nodes))
        # The least shape of a group is always on the left, so it can stand there for every one on the right.
        row = np.zeros(len(nodes), int)
        row[u] = i
        lefts, rights = np.unique(u, return_index=True)[1], np.unique(v, return_index=True)[1]
        return np.concatenate([i[lefts], row[root[v[rights]]]]), np.concatenate([j[lefts], j[rights]]), None

    work.by_id = True
    return work


def boxed(m: float, inner: Callable) -> Callable:
    """What ``inner`` finds among the pairs whose boxes meet once that of ``a`` is grown by exactly ``m``."""

    def work(a, i, b, j):
        close = (a.xmin[i] - m <= b.xmax[j]) & (b.xmin[j] <= a.xmax[i] + m) & (a.ymin[i] - m <= b.ymax[j]) & (b.ymin[j] <= a.ymax[i] + m)
        return inner(a, i[close], b, j[close])

    return work


def covered() -> Callable:
    """The pairs whose closed polygon ``a`` lies wholly in ``b``; several parts of ``b`` may cover it together.

    A vertex of ``a`` clearly outside ``b`` rules a pair out, the first one most of them.
    """

    def outside(a, e, b, j):
        return _outside(b, j, a.x1[e], a.y1[e], _BESIDE)

    def work(a, i, b, j):
        boxed = (a.xmin[i] >= b.xmin[j]) & (a.xmax[i] <= b.xmax[j]) & (a.ymin[i] >= b.ymin[j]) & (a.ymax[i] <= b.ymax[j])
        i, j = i[boxed], j[boxed]
        left = ~outside(a, a.at[i], b, j)
        i, j = i[left], j[left]
        whole = _undivided(a, i, b, j)
        inner, outer = i[whole], j[whole]
        i, j = i[~whole], j[~whole]
        keep = np.ones(len(i), bool)
        for piece in pieces(a.n[i]):
            pair, e = spread(a.at[i[piece]], a.n[i[piece]])
            keep[piece.start + pair[outside(a, e, b, j[piece][pair])]] = False
        i, j = i[keep], j[keep]
        keep = [all(parts_cover(b.part_edges(q), part) for part in a.part_edges(p)) for p, q in zip(i, j, strict=True)]
        keep = np.array(keep, bool)
        return np.concatenate([inner, i[keep]]), np.concatenate([outer, j[keep]]), None

    return work


def _side(rows: pa.Table) -> Shapes:
    rows = rows.combine_chunks()

    def flat(name: str) -> tuple[np.ndarray, np.ndarray]:
        lists = rows[name].combine_chunks()
        lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
        return lists.flatten().to_numpy(zero_copy_only=False), lists.value_lengths().to_numpy(zero_copy_only=False)

    (edges, _), (sizes, n_parts) = flat("edges"), flat("sizes")
    box = np.column_stack([rows[c].to_numpy() for c in ("xmin", "ymin", "xmax", "ymax")])
    return Shapes(edges.reshape(-1, 4), sizes.astype(np.int64), n_parts.astype(np.int64), box)


def _order(ids: pa.ChunkedArray) -> np.ndarray:
    """Place of each id among all, from 1, the same for equal ones; 0 for null."""
    table = pa.table({"id": ids})
    while any(pa.types.is_struct(c.type) for c in table.columns):
        table = table.flatten()
    ranks = [pc.rank(c, "ascending", null_placement="at_start", tiebreaker="dense").to_numpy().astype(int) - (c.null_count > 0) for c in table.columns]
    if len(ranks) == 1:
        return ranks[0]
    by = np.lexsort(ranks[::-1])
    out = np.empty(len(by), int)
    out[by] = np.cumsum(np.any([np.diff(r[by], prepend=-1) != 0 for r in ranks], axis=0))
    return out


def compare(work: Callable, names: list[str], side: float, factor: int) -> Callable:
    """A task that applies ``work`` to the pairs of shapes in each block whose boxes meet in the block's own cell.

    It returns the columns ``names``: ids, and the value if ``work`` gives one; or ``l_id, n``, the pairs counted by left id.
    """

    def task(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if left.num_rows and right.num_rows:
            right = right.take(pc.sort_indices(right["block"]))
            a, b = _side(left), _side(right)
            if getattr(work, "by_id", False):
                # Ids of one kind are placed together; those of different kinds are never compared.
                alike = left["id"].chunks if left["id"].type == right["id"].type else []
                order = _order(pa.chunked_array([*alike, *right["id"].chunks]))
                a.order, b.order = order[: -right.num_rows], order[-right.num_rows :]
            block, others = left["block"].to_numpy(), right["block"].to_numpy()
            m, cx, cy = (left[c].to_numpy() for c in ("_m", "_cx", "_cy"))
            width = side * float(factor) ** left["_lv"].to_numpy()
            x0, y0, x1, y1 = a.xmin - m, a.ymin - m, a.xmax + m, a.ymax + m
            at = np.searchsorted(others, block)
            n = np.searchsorted(others, block, "right") - at
            for piece in pieces(n, 4 * _ROWS):
                i, j = spread(at[piece], n[piece])
                i = i + piece.start
                meets = (x0[i] <= b.xmax[j]) & (b.xmin[j] <= x1[i])
                i, j = i[meets], j[meets]
                meets = (y0[i] <= b.ymax[j]) & (b.ymin[j] <= y1[i])
                i, j = i[meets], j[meets]
                here = np.floor((np.maximum(x0[i], b.xmin[j]) + 180.0) / width[i]) == cx[i]
                here &= np.floor((np.maximum(y0[i], b.ymin[j]) + 90.0) / width[i]) == cy[i]
                found.append(work(a, i[here], b, j[here]))
        i, j = (np.concatenate([np.empty(0, int), *[f[side] for f in found]]) for side in (0, 1))
        if names == ["l_id", "n"]:
            n = np.bincount(i, minlength=left.num_rows)
            return pa.table([left["id"].take(np.flatnonzero(n)), n[n > 0]], names)
        columns = [left["id"].take(i), right["id"].take(j)]
        if len(names) > 2:
            columns.append(np.concatenate([np.empty(0), *[f[2] for f in found]]))
        return pa.table(columns, names)

    return task
