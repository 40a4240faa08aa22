"""Grid cells and the multi-level cell join that produces spatial candidate pairs.

Cells are squares of side ``s`` anchored at (-180, -90): cell ``(ix, iy)`` is
``[ix*s-180, (ix+1)*s-180] x [iy*s-90, (iy+1)*s-90]``.

Candidate join.  Every shape gets an *own level*: the finest of ``levels`` grids
(side ``side * factor**L``) on which its extent covers at most ``cap`` cells, so a
continent-sized lake never explodes into millions of rows and a building never sits in
a huge cell.  A pair ``(a, b)`` is compared on level ``max(own(a), own(b))`` only:

* left rows are emitted on their own level with tag 0 and on every coarser level with
  tag 1;
* right rows are emitted on their own level with tags 0 and 1 and on every coarser level
  with tag 0.

An equi-join on ``(level, tag, cx, cy)`` then pairs left-owns-the-level rows with right
rows of any finer-or-equal level, and left visitors only with right rows that own the
level, so no pair of small shapes is ever compared inside a coarse cell.  Within a level
a pair is kept only in the cell holding the lower-left corner of the intersection of
the two extents (the reference point), so every pair appears once without a
``distinct``.  This is one shuffle per join; AQE's skew-join split handles hot cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_SIDE = 0.05
DEFAULT_LEVELS = 4
DEFAULT_FACTOR = 8
DEFAULT_CAP = 16


def cell_index(v: Column, origin: float, side: Column | float) -> Column:
    """Index of the half-open cell holding coordinate ``v``."""
    return F.floor((v - F.lit(origin)) / side)


def cell_range_closed(lo: Column, hi: Column, origin: float, side: float) -> tuple[Column, Column]:
    """First and last index of the cells that may meet ``[lo, hi]``, with one to spare on either side.

    A quotient at a cell border may be rounded either way; an exact test has to decide.
    """
    return cell_index(lo, origin, F.lit(side)) - 1, cell_index(hi, origin, F.lit(side)) + 1


def _level_side(level: Column, side: float, factor: int) -> Column:
    return F.lit(side) * F.pow(F.lit(float(factor)), level)


def _own_level(x0: Column, y0: Column, x1: Column, y1: Column, m: Column, side: float,
               levels: int, factor: int, cap: int) -> Column:
    own = F.lit(levels - 1)
    for lv in reversed(range(levels - 1)):
        s = F.lit(side * factor**lv)
        nx = cell_index(x1 + m, -180.0, s) - cell_index(x0 - m, -180.0, s) + 1
        ny = cell_index(y1 + m, -90.0, s) - cell_index(y0 - m, -90.0, s) + 1
        own = F.when(nx * ny <= cap, F.lit(lv)).otherwise(own)
    return own


def _explode_cells(df: DataFrame, side: float, factor: int) -> DataFrame:
    m = F.col("_m")
    s = _level_side(F.col("_lv"), side, factor)
    return df.withColumn(
        "_cx",
        F.explode(F.sequence(cell_index(F.col("_x0") - m, -180.0, s), cell_index(F.col("_x1") + m, -180.0, s))),
    ).withColumn(
        "_cy",
        F.explode(F.sequence(cell_index(F.col("_y0") - m, -90.0, s), cell_index(F.col("_y1") + m, -90.0, s))),
    )


def own_level(side: float, levels: int, factor: int, cap: int) -> Column:
    """The finest level on which the extent ``_x0, _y0, _x1, _y1``, grown by ``_m``, covers at most ``cap`` cells."""
    return _own_level(F.col("_x0"), F.col("_y0"), F.col("_x1"), F.col("_y1"), F.col("_m"), side, levels, factor, cap)


def cell_rows(df: DataFrame, visits: bool, side: float, levels: int, factor: int) -> DataFrame:
    """A row for every level, tag and cell ``_lv, _tag, _cx, _cy`` in which a shape takes part.

    ``df`` has the extent ``_x0, _y0, _x1, _y1``, its margin ``_m`` and the shape's ``own_level`` as ``_own``.  The left side of a join ``visits`` coarser levels
    under another tag than its own; the right side owns its level under both.
    """
    df = df.withColumn("_lv", F.explode(F.sequence(F.col("_own"), F.lit(levels - 1))))
    at_home = F.col("_lv") == F.col("_own")
    if visits:
        df = df.withColumn("_tag", F.when(at_home, 0).otherwise(1))
    else:
        df = df.withColumn("_tag", F.explode(F.when(at_home, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))))
    return _explode_cells(df, side, factor).drop("_own")


def room(margin: Column) -> Column:
    """A margin with room for rounding, so that no pair at just that distance is lost."""
    return F.when(margin > 0, margin * (1 + 1e-12) + 1e-12).otherwise(F.lit(0.0))


def candidate_pairs(
    left: DataFrame,
    right: DataFrame,
    margin: float = 0.0,
    side: float = DEFAULT_SIDE,
    levels: int = DEFAULT_LEVELS,
    factor: int = DEFAULT_FACTOR,
    cap: int = DEFAULT_CAP,
) -> DataFrame:
    """Pairs whose extents meet, the left extent grown by a margin; each pair once.

    The margin is the left row's own if ``left`` has a column ``margin``, else ``margin``; it gets
    room for rounding, so that no pair at just that distance is lost.

    ``left`` and ``right`` hold ``id`` and ``g`` (a shape struct with ``xmin, ymin,
    xmax, ymax``).  Returns ``l_id, l_g, r_id, r_g``.  Rows with a null extent never
    pair.  The output does not depend on ``side``, ``levels``, ``factor`` or ``cap``.
    """
    # The shape travels as top-level columns and is rebuilt after the join: nested
    # field pruning through the explode would otherwise lose struct fields.
    def prep(df: DataFrame, side_name: str, grow: Column) -> tuple[DataFrame, list[str]]:
        fields = df.schema["g"].dataType.fieldNames()
        g = F.col("g")
        out = df.select(
            F.col("id").alias(f"{side_name}_id"),
            *[g[f].alias(f"{side_name}__{f}") for f in fields],
            g["xmin"].alias("_x0"), g["ymin"].alias("_y0"), g["xmax"].alias("_x1"), g["ymax"].alias("_y1"),
            room(grow).alias("_m"),
        ).where(F.col("_x0").isNotNull() & F.col("_y0").isNotNull())
        out = out.withColumn("_own", own_level(side, levels, factor, cap))
        return cell_rows(out, side_name == "l", side, levels, factor), fields

    lft, lfields = prep(left, "l", F.col("margin") if "margin" in left.columns else F.lit(float(margin)))
    rgt, rfields = prep(right, "r", F.lit(0.0))
    rgt = rgt.drop("_m")

    m = lft["_m"]
    ax0, ay0, ax1, ay1 = lft["_x0"] - m, lft["_y0"] - m, lft["_x1"] + m, lft["_y1"] + m
    bx0, by0, bx1, by1 = rgt["_x0"], rgt["_y0"], rgt["_x1"], rgt["_y1"]
    overlap = (ax0 <= bx1) & (bx0 <= ax1) & (ay0 <= by1) & (by0 <= ay1)
    s = _level_side(lft["_lv"], side, factor)
    ref_x = cell_index(F.greatest(ax0, bx0), -180.0, s)
    ref_y = cell_index(F.greatest(ay0, by0), -90.0, s)
    joined = lft.join(
        rgt,
        (lft["_lv"] == rgt["_lv"])
        & (lft["_tag"] == rgt["_tag"])
        & (lft["_cx"] == rgt["_cx"])
        & (lft["_cy"] == rgt["_cy"])
        & overlap
        & (ref_x == lft["_cx"])
        & (ref_y == lft["_cy"]),
    )
    return joined.select(
        "l_id",
        F.struct(*[F.col(f"l__{f}").alias(f) for f in lfields]).alias("l_g"),
        "r_id",
        F.struct(*[F.col(f"r__{f}").alias(f) for f in rfields]).alias("r_g"),
    )


def cover_cell_candidates(shapes: DataFrame, side: float) -> DataFrame:
    """``id, g, ix, iy`` for every closed cell of side ``side`` meeting the shape's extent."""
    g = F.col("g")
    x0, x1 = cell_range_closed(g["xmin"], g["xmax"], -180.0, side)
    y0, y1 = cell_range_closed(g["ymin"], g["ymax"], -90.0, side)
    return (
        shapes.withColumn("ix", F.explode(F.sequence(x0, x1)))
        .withColumn("iy", F.explode(F.sequence(y0, y1)))
    )


def cell_box(ix: Column, iy: Column, side: float) -> tuple[Column, Column, Column, Column]:
    """Closed square of cell ``(ix, iy)``."""
    s = F.lit(side)
    return (
        ix * s - F.lit(180.0),
        iy * s - F.lit(90.0),
        (ix + 1) * s - F.lit(180.0),
        (iy + 1) * s - F.lit(90.0),
    )
