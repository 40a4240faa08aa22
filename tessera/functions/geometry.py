"""Exact planar geometry as Spark column expressions (higher-order functions).

Shapes are plain columns: ``parts`` (part > ring > vertex, vertices ``struct<x,y>``) and
``pedges`` (per part, every ring edge or line segment as ``struct<x1,y1,x2,y2>``).
Points are one part holding one zero-length edge, so point, line and polygon tests
share one set of kernels.  All kernels use only products and sums of coordinates
(no division in the predicates), so boundary cases are decided the same way everywhere.

Conventions: closed sets.  A point on an outer or hole edge is in the polygon, a point
strictly inside a hole is not.  Parts of a multi-polygon are tested one by one, so two
overlapping parts never cancel each other.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# --------------------------------------------------------------------------- building


def ring_edges(ring: Column) -> Column:
    """Consecutive vertex pairs of one ring or line as edge structs (empty below 2 vertices)."""
    n = F.size(ring)
    return F.when(
        n >= 2,
        F.transform(
            F.sequence(F.lit(0), F.greatest(n - 2, F.lit(0))),
            lambda i: F.struct(
                ring[i]["x"].alias("x1"),
                ring[i]["y"].alias("y1"),
                ring[i + 1]["x"].alias("x2"),
                ring[i + 1]["y"].alias("y2"),
            ),
        ),
    ).otherwise(F.array().cast("array<struct<x1:double,y1:double,x2:double,y2:double>>"))


def part_edges(parts: Column) -> Column:
    """Per part, the edges of all its rings (polygons) or its segments (lines)."""
    return F.transform(parts, lambda p: F.flatten(F.transform(p, ring_edges)))


def point_parts(x: Column, y: Column) -> Column:
    return F.array(F.array(F.array(F.struct(x.alias("x"), y.alias("y")))))


def point_edges(x: Column, y: Column) -> Column:
    return F.array(
        F.array(F.struct(x.alias("x1"), y.alias("y1"), x.alias("x2"), y.alias("y2")))
    )


def box_parts(xmin: Column, ymin: Column, xmax: Column, ymax: Column) -> Column:
    """A closed axis-parallel box as a one-ring polygon."""

    def v(a: Column, b: Column) -> Column:
        return F.struct(a.alias("x"), b.alias("y"))

    return F.array(
        F.array(
            F.array(v(xmin, ymin), v(xmax, ymin), v(xmax, ymax), v(xmin, ymax), v(xmin, ymin))
        )
    )


def anchors(parts: Column) -> Column:
    """First vertex of every part: one point per connected piece of the shape."""
    return F.transform(parts, lambda p: p[0][0])


def shape(kind: str, parts: Column, pedges: Column, xmin, ymin, xmax, ymax) -> Column:
    """Pack a shape into one struct column, the unit carried through joins."""
    return F.struct(
        F.lit(kind).alias("kind"),
        pedges.alias("pedges"),
        anchors(parts).alias("anchors"),
        xmin.alias("xmin"),
        ymin.alias("ymin"),
        xmax.alias("xmax"),
        ymax.alias("ymax"),
    )


# --------------------------------------------------------------------------- primitives


def orient(ax, ay, bx, by, cx, cy) -> Column:
    """Twice the signed area of triangle a, b, c (>0 when c is left of a->b)."""
    return (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)


def _in_box(e: Column, px: Column, py: Column) -> Column:
    return (
        (px >= F.least(e["x1"], e["x2"]))
        & (px <= F.greatest(e["x1"], e["x2"]))
        & (py >= F.least(e["y1"], e["y2"]))
        & (py <= F.greatest(e["y1"], e["y2"]))
    )


def on_segment(e: Column, px: Column, py: Column) -> Column:
    """Point lies on the closed segment."""
    return (orient(e["x1"], e["y1"], e["x2"], e["y2"], px, py) == 0) & _in_box(e, px, py)


def segment_dist2(e: Column, px: Column, py: Column) -> Column:
    """Squared distance from a point to a closed segment."""
    dx, dy = e["x2"] - e["x1"], e["y2"] - e["y1"]
    length2 = dx * dx + dy * dy
    t = F.when(length2 > 0, ((px - e["x1"]) * dx + (py - e["y1"]) * dy) / length2).otherwise(F.lit(0.0))
    t = F.greatest(F.lit(0.0), F.least(F.lit(1.0), t))
    qx, qy = F.when(t == 1, e["x2"]).otherwise(e["x1"] + t * dx), F.when(t == 1, e["y2"]).otherwise(e["y1"] + t * dy)
    return (px - qx) * (px - qx) + (py - qy) * (py - qy)


def boxes_meet(a: Column, b: Column) -> Column:
    """Closed bounding boxes of two edges share a point."""
    return (
        (F.least(a["x1"], a["x2"]) <= F.greatest(b["x1"], b["x2"]))
        & (F.least(b["x1"], b["x2"]) <= F.greatest(a["x1"], a["x2"]))
        & (F.least(a["y1"], a["y2"]) <= F.greatest(b["y1"], b["y2"]))
        & (F.least(b["y1"], b["y2"]) <= F.greatest(a["y1"], a["y2"]))
    )


def _opposite(d1: Column, d2: Column) -> Column:
    return ((d1 > 0) & (d2 < 0)) | ((d1 < 0) & (d2 > 0))


def segments_meet(a: Column, b: Column) -> Column:
    """Closed segments share a point: proper crossing, touching, or collinear overlap."""
    d1 = orient(b["x1"], b["y1"], b["x2"], b["y2"], a["x1"], a["y1"])
    d2 = orient(b["x1"], b["y1"], b["x2"], b["y2"], a["x2"], a["y2"])
    d3 = orient(a["x1"], a["y1"], a["x2"], a["y2"], b["x1"], b["y1"])
    d4 = orient(a["x1"], a["y1"], a["x2"], a["y2"], b["x2"], b["y2"])
    proper = _opposite(d1, d2) & _opposite(d3, d4)
    touch = (
        ((d1 == 0) & _in_box(b, a["x1"], a["y1"]))
        | ((d2 == 0) & _in_box(b, a["x2"], a["y2"]))
        | ((d3 == 0) & _in_box(a, b["x1"], b["y1"]))
        | ((d4 == 0) & _in_box(a, b["x2"], b["y2"]))
    )
    return boxes_meet(a, b) & (proper | touch)


def segments_cross(a: Column, b: Column) -> Column:
    """Segments cross at one point interior to both (no touching, no overlap)."""
    d1 = orient(b["x1"], b["y1"], b["x2"], b["y2"], a["x1"], a["y1"])
    d2 = orient(b["x1"], b["y1"], b["x2"], b["y2"], a["x2"], a["y2"])
    d3 = orient(a["x1"], a["y1"], a["x2"], a["y2"], b["x1"], b["y1"])
    d4 = orient(a["x1"], a["y1"], a["x2"], a["y2"], b["x2"], b["y2"])
    return boxes_meet(a, b) & _opposite(d1, d2) & _opposite(d3, d4)


# --------------------------------------------------------------------------- point in shape


def _pip_state(edges: Column, px: Column, py: Column) -> Column:
    """Even-odd over one part's edges in one pass: 0 outside, 1 inside, 2 on an edge."""

    def step(acc: Column, e: Column) -> Column:
        y1, y2 = e["y1"], e["y2"]
        c = (e["x2"] - e["x1"]) * (py - y1) - (y2 - y1) * (px - e["x1"])
        on = (c == 0) & _in_box(e, px, py)
        flips = ((y1 > py) != (y2 > py)) & ((c > 0) == (y2 > y1))
        return (
            F.when(acc == 2, acc)
            .when((py < F.least(y1, y2)) | (py > F.greatest(y1, y2)), acc)
            .when(on, F.lit(2))
            .when(flips, 1 - acc)
            .otherwise(acc)
        )

    return F.aggregate(edges, F.lit(0), step)


def point_in_polygon(pedges: Column, px: Column, py: Column) -> Column:
    """Point in the closed polygon (edges count, hole interiors do not)."""
    return F.exists(pedges, lambda pe: _pip_state(pe, px, py) > 0)


def point_in_interior(pedges: Column, px: Column, py: Column) -> Column:
    """Point strictly inside the polygon: not on any edge, not in a hole."""
    return F.exists(pedges, lambda pe: _pip_state(pe, px, py) == 1)


def point_on_lines(pedges: Column, px: Column, py: Column) -> Column:
    """Point on some segment of a line shape."""
    return F.exists(F.flatten(pedges), lambda e: on_segment(e, px, py))


# --------------------------------------------------------------------------- shape vs shape


def _edges_near(g: Column, other: Column, margin: float | Column = 0.0) -> Column:
    """Edges of ``g`` whose box meets the (grown) box of ``other``."""
    m = margin if isinstance(margin, Column) else F.lit(float(margin))
    return F.filter(
        F.flatten(g["pedges"]),
        lambda e: (F.least(e["x1"], e["x2"]) <= other["xmax"] + m)
        & (F.greatest(e["x1"], e["x2"]) >= other["xmin"] - m)
        & (F.least(e["y1"], e["y2"]) <= other["ymax"] + m)
        & (F.greatest(e["y1"], e["y2"]) >= other["ymin"] - m),
    )


def shapes_meet(a: Column, b: Column, a_polygon: bool, b_polygon: bool) -> Column:
    """Closed shapes share a point.

    Either some edge of one meets some edge of the other, or, with no boundary contact,
    a whole part of one lies inside the other polygon, which its first vertex decides.
    """
    ea = _edges_near(a, b)
    eb = _edges_near(b, a)
    hit = F.exists(ea, lambda x: F.exists(eb, lambda y: segments_meet(x, y)))
    out = hit
    if b_polygon:
        out = out | F.exists(a["anchors"], lambda p: point_in_polygon(b["pedges"], p["x"], p["y"]))
    if a_polygon:
        out = out | F.exists(b["anchors"], lambda p: point_in_polygon(a["pedges"], p["x"], p["y"]))
    return out


# --------------------------------------------------------------------------- measures


def ring_area2(ring: Column) -> Column:
    """Twice the signed shoelace area of a closed ring, relative to its first vertex."""
    x0 = ring[0]["x"]
    y0 = ring[0]["y"]
    return F.aggregate(
        ring_edges(ring),
        F.lit(0.0),
        lambda acc, e: acc + (e["x1"] - x0) * (e["y2"] - y0) - (e["x2"] - x0) * (e["y1"] - y0),
    )


def polygon_area(parts: Column) -> Column:
    """Shell areas minus hole areas, in squared coordinate units."""
    return F.aggregate(
        parts,
        F.lit(0.0),
        lambda acc, p: acc
        + F.abs(ring_area2(p[0])) / 2
        - F.aggregate(F.slice(p, 2, F.greatest(F.size(p) - 1, F.lit(0))), F.lit(0.0),
                      lambda a2, r: a2 + F.abs(ring_area2(r)) / 2),
    )


def lines_length(pedges: Column) -> Column:
    """Sum of segment lengths."""
    return F.aggregate(
        F.flatten(pedges),
        F.lit(0.0),
        lambda acc, e: acc + F.sqrt((e["x2"] - e["x1"]) ** 2 + (e["y2"] - e["y1"]) ** 2),
    )


def extent(parts: Column) -> tuple[Column, Column, Column, Column]:
    """(xmin, ymin, xmax, ymax) over every vertex."""
    vs = F.flatten(F.flatten(parts))
    xs = F.transform(vs, lambda v: v["x"])
    ys = F.transform(vs, lambda v: v["y"])
    return F.array_min(xs), F.array_min(ys), F.array_max(xs), F.array_max(ys)


# --------------------------------------------------------------------------- validity


def polygon_ring_problem(parts: Column) -> Column:
    """Null when every ring is closed with at least four positions, else a reason."""
    rings = F.flatten(parts)
    unclosed = F.exists(
        rings,
        lambda r: (r[0]["x"] != r[F.size(r) - 1]["x"]) | (r[0]["y"] != r[F.size(r) - 1]["y"]),
    )
    few = F.exists(rings, lambda r: F.size(r) < 4)
    return (
        F.when(few, "shape: ring with fewer than four positions")
        .when(unclosed, "shape: ring not closed")
    )


def line_problem(parts: Column) -> Column:
    """Null for a valid line, else a reason."""
    return F.when(F.exists(parts, lambda p: F.size(p[0]) < 2), "shape: line part with one vertex")


def flat_edges(g: Column) -> Column:
    """All edges of a packed shape as one array ``x1, y1, x2, y2, x1, ...`` for numpy."""
    return F.flatten(F.transform(F.flatten(g["pedges"]), lambda e: F.array(e["x1"], e["y1"], e["x2"], e["y2"])))


def part_sizes(g: Column) -> Column:
    """Number of edges of each part of a packed shape."""
    return F.transform(g["pedges"], F.size)
