"""Extents, profiles, window (range) queries, covering cells and z-order codes.

Window queries run as a cell join of the windows table against the layer's extents
(``grid.candidate_pairs``), so neither side has to fit in memory and the world window
costs one cell per row on the coarsest level rather than a full scan per window.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import geometry as G
from tessera.functions.covering import covers
from tessera.operators import grid


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# ----------------------------------------------------------------------------- extents


def layer_extent(boxes: DataFrame, name: str) -> DataFrame:
    """One row: layer name, row count and the extent over all rows (partial + final agg)."""
    return boxes.agg(
        F.lit(name).alias("layer"),
        F.count(F.lit(1)).alias("n_rows"),
        F.min("xmin").alias("xmin"),
        F.min("ymin").alias("ymin"),
        F.max("xmax").alias("xmax"),
        F.max("ymax").alias("ymax"),
    )


def layer_profile(boxes: DataFrame, name: str) -> DataFrame:
    """One row of shape statistics that guide the cell side: sizes and vertex counts."""
    return boxes.agg(
        F.lit(name).alias("layer"),
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(F.col("xmax") - F.col("xmin")).alias("mean_width"),
        F.avg(F.col("ymax") - F.col("ymin")).alias("mean_height"),
        F.avg("n_vertices").cast("double").alias("mean_vertices"),
        F.max("n_vertices").cast("int").alias("max_vertices"),
    )


def joint_extent(a: DataFrame, b: DataFrame) -> DataFrame:
    """One row: the extent covering the extents of two layers."""
    cols = ["xmin", "ymin", "xmax", "ymax"]
    both = a.select(*cols).unionByName(b.select(*cols))
    return both.agg(
        F.min("xmin").alias("xmin"), F.min("ymin").alias("ymin"),
        F.max("xmax").alias("xmax"), F.max("ymax").alias("ymax"),
    )


def extent_from_text(spark: SparkSession, text: str) -> DataFrame:
    """Extent given by hand as ``x0:y0:x1:y1``; malformed text raises ``ValueError``."""
    parts = text.split(":")
    if len(parts) != 4:
        raise ValueError(f"extent must be 'x0:y0:x1:y1', got {text!r}")
    try:
        vals = [float(p) for p in parts]
    except ValueError as exc:
        raise ValueError(f"extent must be four numbers, got {text!r}") from exc
    if not all(map(math.isfinite, vals)):
        raise ValueError(f"extent must be four finite numbers, got {text!r}")
    return spark.createDataFrame([tuple(vals)], "xmin double, ymin double, xmax double, ymax double")


# ----------------------------------------------------------------------------- windows


def _box_struct(x0, y0, x1, y1):
    return F.struct(x0.alias("xmin"), y0.alias("ymin"), x1.alias("xmax"), y1.alias("ymax"))


def point_boxes(points: DataFrame, id_col: str, x: str = "x", y: str = "y", extra: list[str] | None = None) -> DataFrame:
    """``(id, g, *extra)`` with ``g`` the degenerate box of each point."""
    px, py = F.col(x), F.col(y)
    return points.select(F.col(id_col).alias("id"), _box_struct(px, py, px, py).alias("g"), *(extra or []))


def extent_boxes(shapes: DataFrame, id_col: str, extra: list[str] | None = None) -> DataFrame:
    """``(id, g, *extra)`` with ``g`` the extent of each shape."""
    c = [F.col(k) for k in ("xmin", "ymin", "xmax", "ymax")]
    return shapes.select(F.col(id_col).alias("id"), _box_struct(*c).alias("g"), *(extra or []))


def _valid_windows(windows: DataFrame) -> DataFrame:
    w = windows.where(
        F.col("xmin").isNotNull() & F.col("ymin").isNotNull()
        & F.col("xmax").isNotNull() & F.col("ymax").isNotNull()
        & (F.col("xmin") <= F.col("xmax")) & (F.col("ymin") <= F.col("ymax"))
    )
    return w.select(F.col("window_id").alias("id"), _box_struct(*(F.col(k) for k in ("xmin", "ymin", "xmax", "ymax"))).alias("g"))


def windows_containing(windows: DataFrame, boxes: DataFrame) -> DataFrame:
    """``(window_id, id)`` for every row whose whole extent lies in the closed window.

    Rows with more columns than ``id, g`` keep them.  A window with a null bound or
    inverted bounds holds nothing.
    """
    extra = [c for c in boxes.columns if c not in ("id", "g")]
    cand = grid.candidate_pairs(_valid_windows(windows), boxes.select("id", "g"))
    inside = cand.where(
        (F.col("r_g.xmin") >= F.col("l_g.xmin")) & (F.col("r_g.xmax") <= F.col("l_g.xmax"))
        & (F.col("r_g.ymin") >= F.col("l_g.ymin")) & (F.col("r_g.ymax") <= F.col("l_g.ymax"))
    ).select(F.col("l_id").alias("window_id"), F.col("r_id").alias("id"))
    if extra:
        # The extra columns ride along by a join on the row id, not through the cells.
        inside = inside.join(boxes.select("id", *extra), "id")
    return inside


def window_counts(windows: DataFrame, boxes: DataFrame) -> DataFrame:
    """``(window_id, n_inside)`` for every window, zeros included."""
    counts = windows_containing(windows, boxes).groupBy("window_id").agg(F.count(F.lit(1)).alias("n"))
    return windows.select("window_id").join(counts, "window_id", "left").select(
        "window_id", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n_inside")
    )


def window_group_counts(windows: DataFrame, boxes: DataFrame, key: str) -> DataFrame:
    """``(window_id, key, n_inside)`` for every window and key value present inside it."""
    return (
        windows_containing(windows, boxes)
        .groupBy("window_id", key)
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_inside"))
    )


def with_share(counts: DataFrame, layer: DataFrame, keep_total: bool = False) -> DataFrame:
    """Add ``selection_pct = 100 * n_inside / rows of layer`` (a one-row total, joined)."""
    total = layer.agg(F.count(F.lit(1)).cast("bigint").alias("n_total"))
    out = counts.crossJoin(F.broadcast(total)).withColumn(
        "selection_pct",
        F.when(F.col("n_total") > 0, F.lit(100.0) * F.col("n_inside") / F.col("n_total")).otherwise(F.lit(0.0)),
    )
    cols = ["window_id", "n_inside"] + (["n_total"] if keep_total else []) + ["selection_pct"]
    return out.select(*cols)


# ----------------------------------------------------------------------------- cells


def cover_cells(shapes: DataFrame, side: float, relation: bool = False) -> DataFrame:
    """``(id, ix, iy[, relation])`` for every closed cell meeting the closed shape.

    Candidates are the cells meeting the extent (borders count for both neighbours);
    each is kept when the closed square meets the shape, tested as a polygon-polygon
    intersection against the cell's box.  ``relation`` is 'inside' when the whole cell
    lies in the shape, 'contains' when the whole shape lies in the cell, else 'crosses'.
    """
    if side <= 0:
        raise ValueError("side must be > 0")
    cand = grid.cover_cell_candidates(shapes.select("id", "g"), side)
    x0, y0, x1, y1 = grid.cell_box(F.col("ix"), F.col("iy"), side)
    parts = G.box_parts(x0, y0, x1, y1)
    cell = G.shape("polygon", parts, G.part_edges(parts), x0, y0, x1, y1)
    cand = cand.withColumn("cell", cell)
    kept = cand.where(G.shapes_meet(F.col("g"), F.col("cell"), True, True))
    if not relation:
        return kept.select("id", "ix", "iy")
    g, c = F.col("g"), F.col("cell")
    # The cell lies in the shape when its corners are in the shape, no shape edge
    # properly crosses the cell border and no shape vertex is strictly inside the cell.
    corners = F.flatten(c["pedges"])
    cell_inside = (
        F.forall(corners, lambda e: G.point_in_polygon(g["pedges"], e["x1"], e["y1"]))
        & ~F.exists(F.flatten(g["pedges"]), lambda e: (
            (e["x1"] > c["xmin"]) & (e["x1"] < c["xmax"]) & (e["y1"] > c["ymin"]) & (e["y1"] < c["ymax"])
        ))
        & ~F.exists(F.flatten(g["pedges"]), lambda e: F.exists(corners, lambda k: G.segments_cross(e, k)))
    )
    # Several parts may hold a cell together, or one part a cell that another one's edges cross.
    many = F.size(g["pedges"]) > 1
    cell_inside = F.when(many, covers(F.when(many, g), c)).otherwise(cell_inside)
    shape_in_cell = (
        (g["xmin"] >= c["xmin"]) & (g["xmax"] <= c["xmax"]) & (g["ymin"] >= c["ymin"]) & (g["ymax"] <= c["ymax"])
    )
    rel = F.when(cell_inside, "inside").when(shape_in_cell, "contains").otherwise("crosses")
    return kept.select("id", "ix", "iy", rel.alias("relation"))


def interleave_bits(ix, iy, bits: int):
    """Z-order code: bit i of ``ix`` to bit 2i, bit i of ``iy`` to bit 2i+1."""
    code = F.lit(0).cast("long")
    for i in range(bits + 1):  # a point at the upper border has index 2**bits
        bx = F.shiftright(ix, i).bitwiseAND(F.lit(1))
        by = F.shiftright(iy, i).bitwiseAND(F.lit(1))
        code = code.bitwiseOR(F.shiftleft(bx, 2 * i)).bitwiseOR(F.shiftleft(by, 2 * i + 1))
    return code


def zorder(points: DataFrame, id_col: str, bits: int = 16, x: str = "x", y: str = "y") -> DataFrame:
    """``(id, ix, iy, zcode)`` on the grid of side ``360 / 2**bits``."""
    side = 360.0 / (2**bits)
    ix = F.floor((F.col(x) + F.lit(180.0)) / F.lit(side))
    iy = F.floor((F.col(y) + F.lit(90.0)) / F.lit(side))
    df = points.select(F.col(id_col), ix.alias("ix"), iy.alias("iy"))
    return df.withColumn("zcode", interleave_bits(F.col("ix"), F.col("iy"), bits))
