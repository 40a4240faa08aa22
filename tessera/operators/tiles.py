"""Tilings of a frame: fixed n-by-n grids, sort tiles, median halves and cuts by cost.

A fixed tiling is the grid ``[xmin + tx*w, xmin + (tx+1)*w] x [ymin + ty*h, ymin + (ty+1)*h]``
over a one-row frame.  Shapes are placed on tiles by exploding each extent to the short
range of tile indexes it can touch and keeping the tiles whose closed box it meets; the
per-tile counts are then an ordinary partial aggregate, so no shape is compared with
every tile.
"""

from __future__ import annotations

from functools import reduce
from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.grid import candidate_pairs, cell_index
from tessera.session import cut_lineage


def frame_values(frame: DataFrame) -> tuple[float, float, float, float]:
    """The four bounds of a one-row frame (an aggregate, so one small row)."""
    row = frame.select("xmin", "ymin", "xmax", "ymax").first()
    if row is None or any(v is None for v in row):
        raise ValueError("the frame is empty")
    return float(row[0]), float(row[1]), float(row[2]), float(row[3])


def _bounds(t: str, lo: float, step: float) -> tuple:
    return F.lit(lo) + F.col(t) * F.lit(step), F.lit(lo) + (F.col(t) + 1) * F.lit(step)


def tile_grid(spark: SparkSession, frame: tuple[float, float, float, float], n: int) -> DataFrame:
    """All ``n*n`` tiles with their closed bounds; ``n*n`` rows made by ``range``."""
    x0, y0, x1, y1 = frame
    w, h = (x1 - x0) / n, (y1 - y0) / n
    t = spark.range(n * n).select(
        (F.col("id") % n).cast("int").alias("tx"), (F.col("id") / n).cast("int").alias("ty")
    )
    bx0, bx1 = _bounds("tx", x0, w)
    by0, by1 = _bounds("ty", y0, h)
    return t.select("tx", "ty", bx0.alias("xmin"), by0.alias("ymin"), bx1.alias("xmax"), by1.alias("ymax"))


def _index_range(lo: str, hi: str, origin: float, step: float, n: int):
    """Tile indexes that may meet ``[lo, hi]``, one extra on each side for rounding."""
    if step <= 0:
        return F.lit(0), F.lit(n - 1)
    first = F.greatest(F.lit(0), F.floor((F.col(lo) - F.lit(origin)) / F.lit(step)).cast("int") - 1)
    last = F.least(F.lit(n - 1), F.floor((F.col(hi) - F.lit(origin)) / F.lit(step)).cast("int") + 1)
    return first, last


def assign_to_tiles(boxes: DataFrame, id_col: str, frame: tuple[float, float, float, float], n: int) -> DataFrame:
    """``(id_col, tx, ty)`` for every row whose extent meets a closed tile."""
    x0, y0, x1, y1 = frame
    w, h = (x1 - x0) / n, (y1 - y0) / n
    fx, lx = _index_range("xmin", "xmax", x0, w, n)
    fy, ly = _index_range("ymin", "ymax", y0, h, n)
    df = boxes.where(F.col("xmin").isNotNull() & F.col("ymin").isNotNull()).select(
        id_col, "xmin", "ymin", "xmax", "ymax", fx.alias("_fx"), lx.alias("_lx"), fy.alias("_fy"), ly.alias("_ly")
    )
    df = df.where((F.col("_fx") <= F.col("_lx")) & (F.col("_fy") <= F.col("_ly")))
    df = df.withColumn("tx", F.explode(F.sequence("_fx", "_lx"))).withColumn("ty", F.explode(F.sequence("_fy", "_ly")))
    bx0, bx1 = _bounds("tx", x0, w)
    by0, by1 = _bounds("ty", y0, h)
    meets = (F.col("xmin") <= bx1) & (F.col("xmax") >= bx0) & (F.col("ymin") <= by1) & (F.col("ymax") >= by0)
    return df.where(meets).select(id_col, F.col("tx").cast("int").alias("tx"), F.col("ty").cast("int").alias("ty"))


def tile_counts(spark: SparkSession, boxes: DataFrame, frame: tuple[float, float, float, float], n: int) -> DataFrame:
    """Every tile with ``n_shapes``, the rows of ``boxes`` whose extent meets it."""
    placed = assign_to_tiles(boxes.withColumn("_row", F.lit(1)), "_row", frame, n)
    counts = placed.groupBy("tx", "ty").agg(F.count(F.lit(1)).alias("_n"))
    return tile_grid(spark, frame, n).join(counts, ["tx", "ty"], "left").select(
        "tx", "ty", "xmin", "ymin", "xmax", "ymax", F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("n_shapes")
    )


def sort_tile_partitions(spark: SparkSession, shapes: DataFrame, s: int, accuracy: int = 10_000) -> DataFrame:
    """Sort-tile partitions of the centres of ``shapes``' extents: ``s`` strips by x, each cut into ``s`` tiles by y.

    Cut points are approximate quantiles (a mergeable sketch, no global sort): ``s - 1``
    x cuts come to the driver, and the ``s - 1`` y cuts of each strip are one aggregate
    row per strip, joined back as a table of ``s`` rows.  A centre on a cut belongs to
    the lower strip or tile.  Returns ``tile_id, xmin, ymin, xmax, ymax, n_centres`` for
    all ``s * s`` tiles; the tiles cover the joint extent without overlapping interiors.
    """
    if s < 1:
        raise ValueError("s must be >= 1")
    # The centres are read three times (extent, x cuts, placement): materialise them once.
    pts = cut_lineage(shapes.select(
        ((F.col("xmin") + F.col("xmax")) / 2).alias("cx"), ((F.col("ymin") + F.col("ymax")) / 2).alias("cy"),
        "xmin", "ymin", "xmax", "ymax",
    ))
    x0, y0, x1, y1 = frame_values(pts.agg(
        F.min("xmin").alias("xmin"), F.min("ymin").alias("ymin"), F.max("xmax").alias("xmax"), F.max("ymax").alias("ymax")))
    fracs = [i / s for i in range(1, s)]
    xcuts = [float(v) for v in pts.approxQuantile("cx", fracs, 1.0 / accuracy)] if fracs else []
    xcol = F.array(*[F.lit(v) for v in xcuts]) if xcuts else F.array().cast("array<double>")

    def below(cuts, v):
        return F.size(F.filter(cuts, lambda c: c < v))

    placed = pts.select("cx", "cy", below(xcol, F.col("cx")).alias("strip"))
    ycuts = (
        placed.groupBy("strip").agg(F.percentile_approx("cy", fracs, accuracy).alias("ycuts"))
        if fracs else placed.select("strip").distinct().withColumn("ycuts", F.array().cast("array<double>"))
    )
    counted = placed.join(F.broadcast(ycuts), "strip").select(
        "strip", below(F.col("ycuts"), F.col("cy")).alias("tile")
    ).groupBy("strip", "tile").agg(F.count(F.lit(1)).alias("_n"))
    grid = spark.range(s * s).select((F.col("id") / s).cast("int").alias("strip"), (F.col("id") % s).cast("int").alias("tile"))
    # Bounds: strip i spans x cut i-1 .. i; tile j spans the strip's y cut j-1 .. j; frame edges at the ends.
    xs = F.array(F.lit(x0), *[F.lit(v) for v in xcuts], F.lit(x1))
    ys = F.concat(F.array(F.lit(y0)), F.coalesce(F.col("ycuts"), F.array_repeat(F.lit(y1), s - 1)), F.array(F.lit(y1)))
    out = grid.join(F.broadcast(ycuts), "strip", "left").join(counted, ["strip", "tile"], "left")
    return out.select(
        (F.col("strip").cast("bigint") * s + F.col("tile")).alias("tile_id"),
        F.element_at(xs, F.col("strip") + 1).alias("xmin"), F.element_at(ys, F.col("tile") + 1).alias("ymin"),
        F.element_at(xs, F.col("strip") + 2).alias("xmax"), F.element_at(ys, F.col("tile") + 2).alias("ymax"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("n_centres"),
    )


# ----------------------------------------------------------------------------- median halves

#: Tiles are halved this often at most.
MAX_DEPTH = 32
_BUCKETS = 1024
_BOX = ["xmin", "ymin", "xmax", "ymax"]


def lower_medians(values: DataFrame) -> DataFrame:
    """``tile, median``: the exact lower median of the finite ``v`` of each ``tile``.

    The range that holds the median is cut into buckets, and the bucket with the middle row becomes
    the next range, until one value is left.  Only bucket counts are shuffled, so a tile that holds
    most rows is no burden to any task.
    """
    left = values.groupBy("tile").agg(
        F.min("v").alias("lo"), F.max("v").alias("hi"), F.ceil(F.count("*") / 2).alias("place"))
    share = (F.col("v") - F.col("lo")) / F.nullif(F.col("hi") - F.col("lo"), F.lit(0.0))
    bucket = F.coalesce(F.least(F.lit(_BUCKETS - 1), F.floor(share * _BUCKETS)), F.lit(0))
    below = F.coalesce(
        F.sum("n").over(Window.partitionBy("tile").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    while True:
        counts = (
            values.join(left, "tile").where("v between lo and hi").groupBy("tile", "place", bucket.alias("bucket"))
            .agg(F.count("*").alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi"))
        )
        left = cut_lineage(counts.withColumn("below", below).where("place > below and place <= below + n").select(
            "tile", "lo", "hi", (F.col("place") - F.col("below")).alias("place")))
        if left.where("lo < hi").isEmpty():
            return left.select("tile", F.col("lo").alias("median"))


def _half(cut: DataFrame, bit: int, count: str, ends: list[str]) -> DataFrame:
    """One half of every cut tile: of its two ``ends``, the one on the cut axis moves to the median."""
    moved = [F.when(F.col("by_x") == (end[0] == "x"), F.col("median")).otherwise(F.col(end)).alias(end) for end in ends]
    kept = [end for end in _BOX if end not in ends]
    half = cut.select((F.col("tile") * 2 + bit).alias("tile"), *moved, *kept, F.col(count).alias("n_centres"))
    return half.select("tile", *_BOX, "n_centres")


def _parted(centres: DataFrame, crowded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cut tiles at the median of their centres across the longer side, x when equal.

    Returns the centres in them with ``upper``, their half, and the tiles with ``by_x``, ``median``, ``n_lower`` and ``n_upper``.
    """
    crowded = crowded.withColumn("by_x", F.col("xmax") - F.col("xmin") >= F.col("ymax") - F.col("ymin"))
    open_centres = centres.join(crowded.select("tile", "by_x"), "tile").withColumn(
        "v", F.when(F.col("by_x"), F.col("cx")).otherwise(F.col("cy")))
    upper = F.col("v") > F.col("median")
    placed = cut_lineage(open_centres.join(lower_medians(open_centres), "tile").select(
        "tile", "median", upper.alias("upper"), "cx", "cy"))
    halves = placed.groupBy("tile", "median").agg(
        F.count_if(~F.col("upper")).alias("n_lower"), F.count_if("upper").alias("n_upper"))
    return placed, crowded.join(halves, "tile")


def median_split_tiles(shapes: DataFrame, max_rows: int = 1000) -> DataFrame:
    """Halve crowded tiles until each holds at most ``max_rows`` centres of the shapes' extents.

    A tile is cut across its longer side (x when equal) at the lower median of its centres; those on
    the cut belong to the lower half.  Tiles whose centres can't be parted stay whole.  Returns
    ``xmin, ymin, xmax, ymax, depth, n_centres`` per tile, and no row without shapes.  All tiles of one
    depth are halved together, and centres leave the work once their tile is small enough.
    """
    if max_rows < 1:
        raise ValueError("max_rows must be >= 1")
    centres = cut_lineage(shapes.where("xmin is not null and ymin is not null").select(
        F.lit(1).cast("long").alias("tile"), ((F.col("xmin") + F.col("xmax")) / 2).alias("cx"),
        ((F.col("ymin") + F.col("ymax")) / 2).alias("cy")))
    tiles = centres.groupBy("tile").agg(
        F.min("cx").alias("xmin"), F.min("cy").alias("ymin"), F.max("cx").alias("xmax"), F.max("cy").alias("ymax"),
        F.count("*").alias("n_centres"))
    done = []
    for depth in range(MAX_DEPTH + 1):
        tiles = cut_lineage(tiles)
        crowded = tiles.where(F.col("n_centres") > (max_rows if depth < MAX_DEPTH else F.lit(2**62)))
        small = tiles.join(crowded.select("tile"), "tile", "left_anti")
        done.append(small.select(*_BOX, F.lit(depth).alias("depth"), "n_centres"))
        if crowded.isEmpty():
            break
        placed, cut = _parted(centres, crowded)
        done.append(cut.where("n_upper = 0").select(*_BOX, F.lit(depth).alias("depth"), "n_centres"))
        cut = cut.where("n_upper > 0")
        tiles = _half(cut, 0, "n_lower", ["xmax", "ymax"]).union(_half(cut, 1, "n_upper", ["xmin", "ymin"]))
        centres = placed.select((F.col("tile") * 2 + F.col("upper").cast("long")).alias("tile"), "cx", "cy")
    return reduce(DataFrame.union, done)


#: Tiles with at most so many centres are halved within one task.
_TASK_ROWS = 200_000
_HALVED = "tile string, xmin double, ymin double, xmax double, ymax double, by_x boolean, median double, n_lower bigint, n_upper bigint"


def _fullest(tiles: dict[str, tuple], n: int) -> list[str]:
    """The first ``n`` names of ``tiles`` (bounds and number of centres), the fullest first, then by ``xmin`` and ``ymin``."""
    return sorted(tiles, key=lambda t: (-tiles[t][4], *tiles[t][:2]))[:n]


def _halves(tile: str, box: tuple, by_x: bool, median: float, counts: tuple[int, int]) -> dict[str, tuple]:
    """The halves of a tile; each is named as the whole with one more digit."""
    lower, upper = list(box), list(box)
    lower[2 if by_x else 3] = upper[0 if by_x else 1] = median
    return {f"{tile}0": (*lower, counts[0]), f"{tile}1": (*upper, counts[1])}


def _halve_in_task(tile: str, box: tuple, points: np.ndarray, most: int) -> list[tuple]:
    """The ``most`` fullest tiles that halving ``tile`` again and again parts, with how each is cut."""
    out, todo = [], [(-len(points), *box[:2], tile, box, points)]
    while todo and len(out) < most:
        *_, name, box, inside = heappop(todo)
        by_x = box[2] - box[0] >= box[3] - box[1]
        values, middle = inside[:, 0 if by_x else 1], (len(inside) + 1) // 2 - 1
        median = float(np.partition(values, middle)[middle])
        parts = inside[values <= median], inside[values > median]
        if not len(parts[1]):
            continue
        out.append((name, *box, by_x, median, *map(len, parts)))
        for (half, (*bounds, n)), part in zip(_halves(name, box, by_x, median, tuple(map(len, parts))).items(), parts, strict=True):
            if n > 1:
                heappush(todo, (-n, *bounds[:2], half, tuple(bounds), part))
    return out


def balanced_tiles(shapes: DataFrame, frame: tuple[float, float, float, float], n: int) -> DataFrame:
    """Cut ``frame`` into ``n`` tiles, always halving the one that holds most centres of the shapes' extents.

    A tile is halved as by ``median_split_tiles``; of equally full tiles the one with the least ``xmin``, then ``ymin``
    comes first.  Tiles whose centres can't be parted stay whole, so there may be fewer than ``n``.  Returns ``tile``, a
    number from 0, ``xmin, ymin, xmax, ymax`` and ``n_centres``.

    How a tile is halved doesn't depend on the others, and halves hold fewer centres than the whole.  So the tiles to
    halve are the ``n - 1`` fullest of all that can be parted.  Large ones are halved by all tasks together, the
    rest by one task each.  The driver holds only tiles, a small multiple of ``n``.
    """
    if n < 1:
        raise ValueError("n must be >= 1")
    spark = shapes.sparkSession
    centres = cut_lineage(shapes.where("xmin is not null and ymin is not null").select(
        F.lit("0").alias("tile"), ((F.col("xmin") + F.col("xmax")) / 2).alias("cx"), ((F.col("ymin") + F.col("ymax")) / 2).alias("cy")))
    todo = {"0": (*frame, centres.count())}
    found, halved = dict(todo), {}

    def note(rows) -> None:
        for r in rows:
            todo.pop(r.tile, None)
            if r.n_upper:
                halved[r.tile] = (r.xmin, r.ymin, r.xmax, r.ymax, r.n_lower + r.n_upper)
                halves = _halves(r.tile, halved[r.tile][:4], r.by_x, r.median, (r.n_lower, r.n_upper))
                found.update(halves)
                todo.update(halves)

    while large := [t for t in _fullest(todo | halved, n - 1) if t in todo and todo[t][4] > _TASK_ROWS]:
        tiles = spark.createDataFrame([(t, *todo[t][:4]) for t in large], "tile string, xmin double, ymin double, xmax double, ymax double")
        placed, cut = _parted(centres, tiles)
        note(cut.collect())
        moved = placed.select(F.concat("tile", F.col("upper").cast("int").cast("string")).alias("tile"), "cx", "cy")
        centres = cut_lineage(centres.join(F.broadcast(tiles.select("tile")), "tile", "left_anti").union(moved))

    small = {t: todo[t][:4] for t in todo if n > 1 < todo[t][4] <= _TASK_ROWS}

    def halve(name: tuple[str], rows: pd.DataFrame) -> pd.DataFrame:
        cuts = _halve_in_task(name[0], small[name[0]], rows[["cx", "cy"]].to_numpy(), n - 1)
        return pd.DataFrame(cuts, columns=_HALVED.replace(",", "").split()[::2])

    if small:
        cuts = centres.where(F.col("tile").isin(*small)).groupBy("tile").applyInPandas(halve, _HALVED)
        note(cuts.orderBy(F.desc(F.col("n_lower") + F.col("n_upper")), "xmin", "ymin").limit(n - 1).collect())
    chosen = set(_fullest(halved, n - 1))
    leaves = sorted(found[t] for t in found if t not in chosen and (t == "0" or t[:-1] in chosen))
    return spark.createDataFrame([(i, *t) for i, t in enumerate(leaves)], f"tile int, {', '.join(f'{c} double' for c in _BOX)}, n_centres bigint")


def shapes_per_tile(shapes: DataFrame, tiles: DataFrame) -> DataFrame:
    """Every shape with each ``tile`` whose closed box its extent meets; all columns of the shapes are kept."""
    rows = shapes.select(F.lit(0).alias("id"), F.struct(*shapes.columns).alias("g"))
    boxes = tiles.select(F.col("tile").alias("id"), F.struct(*_BOX).alias("g"))
    return candidate_pairs(rows, boxes).select(F.col("r_id").alias("tile"), "l_g.*")


# ----------------------------------------------------------------------------- cost tiles

#: Cells in the largest frame whose counts are cut on the driver.
MAX_CELLS = 50_000_000


def cost_split_tiles(shapes: DataFrame, side: float = 1.0, max_cost: float | None = None) -> DataFrame:
    """Cut the frame of the shapes along cell borders until no tile costs more than ``max_cost``.

    A cell costs the number of shapes whose extent is centred in it, and ``max_cost`` is by default ten
    times the mean of the cells in use.  A tile that costs more and is longer than one cell is cut across its
    longer side (x when equal) where its halves differ least, at the lowest such border.  Returns
    ``xmin, ymin, xmax, ymax, cost`` per tile, and no row without shapes.  Spark counts the shapes; the cuts
    need only the counts, whose number depends on ``side`` and is limited to ``MAX_CELLS``.
    """
    if side <= 0:
        raise ValueError("side must be > 0")
    if 360.0 / side * 180.0 / side > MAX_CELLS:
        raise ValueError(f"side {side} gives more than {MAX_CELLS} cells")
    cells = shapes.where("xmin is not null and ymin is not null").groupBy(
        cell_index((F.col("xmin") + F.col("xmax")) / 2, -180.0, F.lit(side)).alias("ix"),
        cell_index((F.col("ymin") + F.col("ymax")) / 2, -90.0, F.lit(side)).alias("iy"),
    ).agg(F.count("*").alias("n")).toPandas()
    schema = "xmin double, ymin double, xmax double, ymax double, cost bigint"
    if cells.empty:
        return shapes.sparkSession.createDataFrame([], schema)
    left, low = int(cells.ix.min()), int(cells.iy.min())
    grid = np.zeros((int(cells.ix.max()) - left + 1, int(cells.iy.max()) - low + 1), np.int64)
    grid[cells.ix - left, cells.iy - low] = cells.n
    most = 10.0 * cells.n.mean() if max_cost is None else max_cost
    out, todo = [], [(0, 0, *grid.shape)]
    while todo:
        x0, y0, x1, y1 = todo.pop()
        tile = grid[x0:x1, y0:y1]
        cost, by_x = int(tile.sum()), x1 - x0 >= y1 - y0
        if cost <= most or max(tile.shape) == 1:
            bounds = [(left + x0) * side - 180.0, (low + y0) * side - 90.0, (left + x1) * side - 180.0, (low + y1) * side - 90.0]
            out.append((*bounds, cost))
            continue
        lower = np.cumsum(tile.sum(axis=1 if by_x else 0))[:-1]
        at = int(np.argmin(np.abs(2 * lower - cost))) + 1
        todo += [(x0, y0, x0 + at, y1), (x0 + at, y0, x1, y1)] if by_x else [(x0, y0, x1, y0 + at), (x0, y0 + at, x1, y1)]
    return shapes.sparkSession.createDataFrame(out, schema)


# ----------------------------------------------------------------------------- web map tiles

#: Latitude at which the square web map ends.
MAP_EDGE = 85.05112878


def heat_tiles(points: DataFrame, who: str, max_zoom: int) -> DataFrame:
    """``zoom, tile_x, tile_y, n_fixes, n_devices`` for each Web Mercator tile with a point, from zoom 0 on.

    ``points`` has ``lon``, ``lat`` and ``who``, whose distinct values are counted.  Points are counted per finest
    tile and ``who`` first; coarser tiles are made from these counts, as each holds four tiles of the next level.
    """
    n = 1 << max_zoom
    lat = F.radians(F.greatest(F.lit(-MAP_EDGE), F.least(F.lit(MAP_EDGE), F.col("lat"))))
    x = F.floor((F.col("lon") + 180.0) / 360.0 * n)
    y = F.floor((1.0 - F.log(F.tan(lat) + 1.0 / F.cos(lat)) / F.lit(np.pi)) / 2.0 * n)

    def within(v):
        return F.greatest(F.lit(0), F.least(F.lit(n - 1), v)).cast("int")

    finest = points.groupBy(within(x).alias("x"), within(y).alias("y"), who).agg(F.count("*").alias("n"))
    levels = finest.withColumn("zoom", F.explode(F.sequence(F.lit(0), F.lit(max_zoom))))
    tile = [F.expr(f"shiftright({v}, {max_zoom} - zoom)").alias(f"tile_{v}") for v in ("x", "y")]
    per_device = levels.groupBy("zoom", *tile, who).agg(F.sum("n").alias("n"))
    return per_device.groupBy("zoom", "tile_x", "tile_y").agg(F.sum("n").alias("n_fixes"), F.count("*").alias("n_devices"))
