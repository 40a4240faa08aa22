"""Spatial joins: intersects, distance, covered-by and k-nearest-neighbour.

All joins share one plan shape: shapes meet in the blocks of ``blocks.block_join``, each candidate
pair once, and the exact tests of ``tessera.functions.pairs`` run on many pairs at a time.
Streams, which can't be counted first, use the cell join of ``grid.candidate_pairs`` and the kernels of
``tessera.functions.geometry``.  Inputs are ``(id, g)`` frames built by ``tessera.sources.layers.*_shapes``; the shape
kind ("point", "line", "polygon") is read from the data once per call, since it decides
which kernel runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import geometry as G
from tessera.functions import pairs as P
from tessera.functions.wkt import fence
from tessera.operators.blocks import block_join
from tessera.operators.grid import DEFAULT_SIDE, candidate_pairs
from tessera.session import parsed_once


def _poly(kind: str) -> bool:
    return kind == "polygon"


def meets(a: Column, b: Column, a_kind: str, b_kind: str) -> Column:
    """Exact closed-set intersection test for two packed shapes of known kinds."""
    if a_kind == "point" and b_kind == "point":
        return (a["xmin"] == b["xmin"]) & (a["ymin"] == b["ymin"])
    if a_kind == "point":
        px, py = a["xmin"], a["ymin"]
        if b_kind == "polygon":
            return G.point_in_polygon(b["pedges"], px, py)
        return G.point_on_lines(b["pedges"], px, py)
    if b_kind == "point":
        return meets(b, a, b_kind, a_kind)
    return G.shapes_meet(a, b, _poly(a_kind), _poly(b_kind))


def intersects_join(
    left: DataFrame, right: DataFrame, left_kind: str, right_kind: str, side: float = DEFAULT_SIDE
) -> DataFrame:
    """``(l_id, r_id)`` for every pair of closed shapes sharing a point, once each."""
    if left.isStreaming or right.isStreaming:  # blocks need counts of all rows
        cand = candidate_pairs(left, right, side=side)
        return cand.where(meets(F.col("l_g"), F.col("r_g"), left_kind, right_kind)).select("l_id", "r_id")
    return block_join(left, right, P.meeting(left_kind, right_kind), side=side)


def count_join(
    left: DataFrame, right: DataFrame, left_kind: str, right_kind: str, d: float = 0.0, side: float = DEFAULT_SIDE
) -> DataFrame:
    """``(id, n)``: how many right shapes lie at distance ``<= d`` of each left shape that has any; pairs are counted where they are found."""
    if d < 0:
        raise ValueError("distance must be >= 0")
    work = P.within(float(d), left_kind, right_kind) if d else P.meeting(left_kind, right_kind)
    found = block_join(left, right, work, "n long", float(d), side)
    return found.groupBy(F.col("l_id").alias("id")).agg(F.sum("n").alias("n"))


def within_join(
    left: DataFrame, right: DataFrame, left_kind: str, right_kind: str, d: float, side: float = DEFAULT_SIDE
) -> DataFrame:
    """``(l_id, r_id)`` for every pair at distance ``<= d``; cheaper than ``distance_join``, which measures each."""
    if d < 0:
        raise ValueError("distance must be >= 0")
    if d == 0:
        return intersects_join(left, right, left_kind, right_kind, side)
    return block_join(left, right, P.within(float(d), left_kind, right_kind), margin=float(d), side=side)


def overlap_join(left: DataFrame, right: DataFrame, side: float = DEFAULT_SIDE) -> DataFrame:
    """``(l_id, r_id, area)``: polygons that meet and the area they share, 0 where they only touch."""
    return block_join(left, right, P.shared_areas(), "area double", side=side)


def length_join(lines: DataFrame, polygons: DataFrame, side: float = DEFAULT_SIDE) -> DataFrame:
    """``(l_id, r_id, length)``: lines that meet polygons and their length inside, 0 where they only touch."""
    return block_join(lines, polygons, P.lengths_inside(), "length double", side=side)


def distance_join(
    left: DataFrame,
    right: DataFrame,
    left_kind: str,
    right_kind: str,
    d: float,
    side: float = DEFAULT_SIDE,
) -> DataFrame:
    """``(l_id, r_id, dist2)`` for every pair at distance ``<= d`` (0 when they meet)."""
    if d < 0:
        raise ValueError("distance must be >= 0")
    if d == 0:
        return intersects_join(left, right, left_kind, right_kind, side).withColumn("dist2", F.lit(0.0))
    return block_join(left, right, P.measured(float(d), left_kind, right_kind), "dist2 double", float(d), side)


def boxes_near_join(
    left: DataFrame, right: DataFrame, left_kind: str, right_kind: str, margin: float, side: float = DEFAULT_SIDE
) -> DataFrame:
    """``(l_id, r_id, dist2)`` for every pair whose extents meet once the left one is grown by ``margin``."""
    return block_join(left, right, P.boxed(margin, P.measured(None, left_kind, right_kind)), "dist2 double", margin, side)


def covered_by_join(inner: DataFrame, outer: DataFrame, side: float = DEFAULT_SIDE) -> DataFrame:
    """``(l_id, r_id)`` where the closed polygon ``l`` lies wholly in the closed polygon ``r``.

    Contact with the boundary is allowed, and several parts of ``r`` may cover ``l`` together.
    """
    return block_join(inner, outer, P.covered(), side=side)


def self_intersects_join(shapes: DataFrame, kind: str, side: float = DEFAULT_SIDE) -> DataFrame:
    """``(left_id, right_id)`` with ``left_id < right_id`` for distinct shapes that meet."""
    return block_join(shapes, shapes, P.ordered(P.meeting(kind, kind)), side=side).toDF("left_id", "right_id")


def self_links(shapes: DataFrame, kind: str, side: float = DEFAULT_SIDE) -> DataFrame:
    """``(left_id, right_id)``: links whose chains join the same shapes as those of ``self_intersects_join``.

    Every pair is tested, but crowded places, where nearly all shapes meet, give a few links per shape instead of all pairs.
    """
    return block_join(shapes, shapes, P.linking(P.ordered(P.meeting(kind, kind))), side=side).toDF("left_id", "right_id")


def nearest_segment_within(points: DataFrame, segments: DataFrame, d: float) -> DataFrame:
    """``id, segment, dist2``: for each point the segment first by (dist2, id), for points with one at distance ``<= d``."""
    if d < 0:
        raise ValueError("distance must be >= 0")
    pairs = candidate_pairs(points, segments, margin=float(d), side=max(8.0 * d, 1e-3), factor=16)
    dist2 = G.segment_dist2(F.col("r_g.pedges")[0][0], F.col("l_g.xmin"), F.col("l_g.ymin"))
    near = pairs.select(F.col("l_id").alias("id"), F.struct(fence(dist2).alias("dist2"), F.col("r_id").alias("segment")).alias("near"))
    best = near.where(F.col("near.dist2") <= F.lit(float(d) * float(d))).groupBy("id").agg(F.min("near").alias("near"))
    return best.select("id", "near.segment", "near.dist2")


#: Grids in which targets are counted; each has cells half as wide as the one before.
_KNN_LEVELS = 20


def _with_reach(queries: DataFrame, targets: DataFrame, k: int) -> DataFrame:
    """Add ``margin`` to queries (``id``, ``g``): a distance within which each has ``k`` targets.

    First vertices of the targets are counted in grids of ever smaller cells.  The smallest cell
    around a query's first vertex that holds ``k`` of them reaches no farther than its diagonal.
    Where there is none, the margin spans everything.
    """
    frame = queries.select("g.xmin", "g.ymin", "g.xmax", "g.ymax").union(targets.select("g.xmin", "g.ymin", "g.xmax", "g.ymax")).agg(
        F.min("xmin"), F.min("ymin"), F.max("xmax"), F.max("ymax")
    ).first()
    if frame[0] is None:
        return queries.withColumn("margin", F.lit(0.0))
    span = max(frame[2] - frame[0], frame[3] - frame[1], 1e-9) * (1 + 1e-9)

    def in_cells(df: DataFrame) -> DataFrame:
        width = F.lit(span) / F.pow(F.lit(2.0), F.col("level"))
        first = df.select("id", F.col("g.anchors")[0].alias("at"))
        return first.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(_KNN_LEVELS - 1)))).select(
            "id", "level", F.floor((F.col("at.x") - frame[0]) / width).alias("cx"), F.floor((F.col("at.y") - frame[1]) / width).alias("cy")
        )

    full = in_cells(targets).groupBy("level", "cx", "cy").agg(F.count("*").alias("n")).where(F.col("n") >= k)
    finest = in_cells(queries).join(full, ["level", "cx", "cy"]).groupBy("id").agg(F.max("level").alias("level"))
    reach = F.coalesce(F.lit(1.5 * span) / F.pow(F.lit(2.0), F.col("level")), F.lit(1.5 * span))
    return queries.join(finest, "id", "left").select("id", "g", reach.alias("margin"))


def knn_join(
    queries: DataFrame, targets: DataFrame, query_kind: str, target_kind: str, k: int, side: float = DEFAULT_SIDE
) -> DataFrame:
    """``(q_id, rank, t_id, dist2)``: for each query the ``k`` targets first by (dist2, id).

    Exact, in one join with a reach of its own for every query.  Each block keeps a query's ``k`` first
    targets, and the first of those from all its blocks are the answer, so few pairs leave the tasks.
    """
    if k < 1:
        raise ValueError("k must be >= 1")
    queries, targets = parsed_once(queries.select("id", "g")), parsed_once(targets.select("id", "g"))
    found = block_join(_with_reach(queries, targets, k), targets, P.nearest(k, query_kind, target_kind), "dist2 double", side=side)
    order = Window.partitionBy("l_id").orderBy("dist2", "r_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        F.col("l_id").alias("q_id"), "rank", F.col("r_id").alias("t_id"), "dist2"
    )
