"""Loaders for the raw layers: parse, validate, and split into accepted rows and a quarantine.

Every loader takes the raw DataFrame as read from storage and returns a ``Loaded``
pair of lazy DataFrames.  The accepted side keeps the geometry as plain columns
(``parts``, ``pedges`` and the extent ``xmin, ymin, xmax, ymax``) next to the
layer's attributes; the rejected side keeps the original text and a ``reason``.
Both sides parse the text when they are read; a loader called with ``settle``, a function that stores
a DataFrame and returns the stored one, parses it once.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import geometry as G
from tessera.functions import mending as M
from tessera.functions import validity as V
from tessera.functions import wkt as W


Settle = Callable[[DataFrame], DataFrame]


def _lazily(df: DataFrame) -> DataFrame:
    return df


@dataclass
class Loaded:
    """Accepted rows and the quarantine of one layer."""

    accepted: DataFrame
    rejected: DataFrame


def clean_label(c: Column) -> Column:
    """Trim white space and lower-case a category-like label (null stays null)."""
    return F.lower(W.trim_ws(c))


def _with_polygon_columns(df: DataFrame, text_col: str) -> DataFrame:
    df = W.parse_wkt(df, text_col, W.POLYGON_KINDS, out="_g")
    df = df.withColumn("_r1", F.coalesce(F.col("_g_reason"), G.polygon_ring_problem(F.col("_g_parts"))))
    df = df.withColumn(
        "reason",
        W.fence(
            F.coalesce(
                F.col("_r1"),
                V.shape_problem(F.when(F.col("_r1").isNull(), F.col("_g_parts"))),
            )
        ),
    )
    df = df.withColumn("parts", F.when(F.col("reason").isNull(), F.col("_g_parts")))
    return df.drop("_g_reason", "_g_parts", "_r1")


def _shape_columns(df: DataFrame, polygon: bool) -> DataFrame:
    parts = F.col("parts")
    xmin, ymin, xmax, ymax = G.extent(parts)
    df = (
        df.withColumn("pedges", G.part_edges(parts))
        .withColumn("n_parts", F.size(parts))
        .withColumn("n_vertices", F.aggregate(F.flatten(parts), F.lit(0), lambda a, r: a + F.size(r)))
        .withColumn("xmin", xmin)
        .withColumn("ymin", ymin)
        .withColumn("xmax", xmax)
        .withColumn("ymax", ymax)
    )
    if polygon:
        df = df.withColumn(
            "n_holes", F.aggregate(parts, F.lit(0), lambda a, p: a + F.size(p) - 1)
        ).withColumn("area", G.polygon_area(parts))
    else:
        df = df.withColumn("n_holes", F.lit(0)).withColumn("length", G.lines_length(F.col("pedges")))
    return df


def parse_polygon_layer(raw: DataFrame, text_col: str = "wkt") -> DataFrame:
    """All rows with ``reason`` (null = accepted) and, for accepted rows, shape columns."""
    return _with_polygon_columns(raw, text_col)


def split_polygons(parsed: DataFrame, id_col: str, text_col: str, keep: list[Column]) -> Loaded:
    ok = _shape_columns(parsed.where(F.col("reason").isNull()), polygon=True)
    accepted = ok.select(
        F.col(id_col),
        "n_parts", "n_holes", "n_vertices", "xmin", "ymin", "xmax", "ymax", "area",
        *keep, "parts", "pedges",
    )
    rejected = parsed.where(F.col("reason").isNotNull()).select(id_col, text_col, "reason")
    return Loaded(accepted, rejected)


def load_parks(raw: DataFrame, settle: Settle = _lazily) -> Loaded:
    """Parks: POLYGON / MULTIPOLYGON text checked by the polygon rules; ``kind`` cleaned."""
    parsed = settle(parse_polygon_layer(raw, "wkt"))
    return split_polygons(parsed, "park_id", "wkt", [clean_label(F.col("kind")).alias("kind")])


def load_lakes(raw: DataFrame, settle: Settle = _lazily) -> Loaded:
    """Lakes: the park rules applied to ``lakes.wkt``; name and depth kept unchanged."""
    parsed = settle(parse_polygon_layer(raw, "wkt"))
    return split_polygons(parsed, "lake_id", "wkt", [F.col("name"), F.col("max_depth_m")])


def mend_polygons(raw: DataFrame, id_col: str, settle: Settle = _lazily) -> Loaded:
    """A polygon layer in which shapes rejected only for their rings are mended; ``mended`` tells them, ``wkt`` is the shape's text.

    A mended shape has to pass the same checks as all others, so its text can be loaded like any other.
    """
    as_given = split_polygons(settle(parse_polygon_layer(raw.select(id_col, "wkt"))), id_col, "wkt", [F.col("wkt"), F.lit(False).alias("mended")])
    faulty = W.parse_wkt(as_given.rejected, "wkt", W.POLYGON_KINDS, out="_m")
    of_rings = faulty.where(F.col("_m_reason").isNull())
    mended = of_rings.select(id_col, F.col("wkt").alias("given"), F.col("reason").alias("fault"), M.mended_wkt(F.col("_m_parts")).alias("wkt"))
    again = settle(parse_polygon_layer(mended))
    better = split_polygons(again, id_col, "wkt", [F.col("wkt"), F.lit(True).alias("mended")])
    lost = again.where(F.col("reason").isNotNull()).select(id_col, F.col("given").alias("wkt"), F.col("fault").alias("reason"))
    rejected = faulty.where(F.col("_m_reason").isNotNull()).select(id_col, "wkt", "reason").unionByName(lost)
    return Loaded(as_given.accepted.unionByName(better.accepted), rejected)


def load_roads(raw: DataFrame, settle: Settle = _lazily) -> Loaded:
    """Roads: LINESTRING / MULTILINESTRING text; at least two vertices per part."""
    df = W.parse_wkt(raw, "wkt", W.LINE_KINDS, out="_g")
    df = df.withColumn("reason", W.fence(F.coalesce(F.col("_g_reason"), G.line_problem(F.col("_g_parts")))))
    df = df.withColumn("parts", F.when(F.col("reason").isNull(), F.col("_g_parts"))).drop("_g_reason", "_g_parts")
    df = settle(df)
    ok = _shape_columns(df.where(F.col("reason").isNull()), polygon=False)
    accepted = ok.select(
        "road_id", "n_parts", "n_vertices", "xmin", "ymin", "xmax", "ymax", "length",
        clean_label(F.col("road_class")).alias("road_class"), "lanes", "parts", "pedges",
    )
    rejected = df.where(F.col("reason").isNotNull()).select("road_id", "wkt", "reason")
    return Loaded(accepted, rejected)


def load_pois(raw: DataFrame, settle: Settle = _lazily) -> Loaded:
    """Pois: POINT text with two finite numbers; category trimmed and lower-cased."""
    df = settle(W.parse_wkt(raw, "wkt", W.POINT_KINDS, out="_p"))
    v = F.col("_p_parts")[0][0][0]
    accepted = df.where(F.col("_p_reason").isNull()).select(
        "poi_id",
        v["x"].alias("x"),
        v["y"].alias("y"),
        clean_label(F.col("category")).alias("category"),
        "name",
        "updated_at",
    )
    rejected = df.where(F.col("_p_reason").isNotNull()).select(
        "poi_id", "updated_at", "wkt", F.col("_p_reason").alias("reason")
    )
    return Loaded(accepted, rejected)


def latest_versions(raw: DataFrame) -> DataFrame:
    """Raw poi rows reduced to the latest version per poi_id (any validity).

    ``max(struct(updated_at, ...))`` is a partial aggregate, so a poi with very many
    versions is combined map-side before the shuffle.
    """
    latest = raw.groupBy("poi_id").agg(
        F.max(F.struct("updated_at", "wkt", "category", "name")).alias("v")
    )
    return latest.select("poi_id", "v.wkt", "v.category", "v.name", "v.updated_at")


def poi_latest_versions(raw: DataFrame) -> DataFrame:
    """Current poi layer: each poi's latest version, kept only when that version is valid."""
    return load_pois(latest_versions(raw)).accepted


def merge_pois(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """The poi table after a batch of accepted changes, at most one per poi, with the ``action`` taken.

    A change that is newer than the stored row replaces it ('updated'), one for an unknown poi is added ('inserted')
    and all other rows stay as they are ('unchanged'), so a repeated merge changes nothing.
    """
    columns = [c for c in stored.columns if c != "poi_id"]
    old = stored.select("poi_id", F.struct(*columns).alias("old"))
    new = changes.select("poi_id", F.struct(*columns).alias("new"))
    action = (
        F.when(F.col("old").isNull(), "inserted")
        .when(F.col("new.updated_at") > F.col("old.updated_at"), "updated")
        .otherwise("unchanged")
    )
    merged = old.join(new, "poi_id", "full").withColumn("action", action)
    row = F.when(F.col("action") == "unchanged", F.col("old")).otherwise(F.col("new"))
    return merged.withColumn("row", row).select("poi_id", "row.*", "action")


def load_rect_lines(raw: DataFrame, settle: Settle = _lazily) -> Loaded:
    """Bare WKT rectangle lines with a stable row id; polygon rules; ``is_rect`` flag.

    The id is the line's position in its file (``_metadata.row_index``) combined with
    the file's rank among the input files, so it is unique and identical on a rerun over
    the same files, whatever the partitioning.
    """
    df = raw.select(
        "line",
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.row_index").alias("row_index"),
    )
    ranks = df.select("file_path").distinct().withColumn(
        "file_rank", F.dense_rank().over(Window.orderBy("file_path")) - 1
    )
    df = df.join(ranks, "file_path").withColumn(
        "rect_id", F.shiftleft(F.col("file_rank").cast("long"), 40) + F.col("row_index")
    )
    parsed = settle(parse_polygon_layer(df, "line"))
    ok = _shape_columns(parsed.where(F.col("reason").isNull()), polygon=True)
    ring = F.col("parts")[0][0]
    corners = F.slice(ring, 1, 4)
    is_rect = (
        (F.size(F.col("parts")) == 1)
        & (F.size(F.col("parts")[0]) == 1)
        & (F.size(ring) == 5)
        & F.forall(
            corners,
            lambda v: ((v["x"] == F.col("xmin")) | (v["x"] == F.col("xmax")))
            & ((v["y"] == F.col("ymin")) | (v["y"] == F.col("ymax"))),
        )
        & (F.size(F.array_distinct(corners)) == 4)
    )
    accepted = ok.select(
        "rect_id", "xmin", "ymin", "xmax", "ymax", is_rect.alias("is_rect"),
        "n_vertices", "parts", "pedges",
    )
    rejected = parsed.where(F.col("reason").isNotNull()).select("rect_id", "line", "reason")
    return Loaded(accepted, rejected)


def load_gps_points(raw: DataFrame, settle: Settle = _lazily) -> Loaded:
    """Fixes: ``lon,lat`` text with two finite numbers in range; repeated rows stay."""
    df = settle(raw.withColumn("_p", W.parse_lonlat(F.col("lonlat"))))
    accepted = df.where(F.col("_p.reason").isNull()).select(
        "point_id", "device_id", "observed_at", "received_at",
        F.col("_p.lon").alias("lon"), F.col("_p.lat").alias("lat"),
    )
    rejected = df.where(F.col("_p.reason").isNotNull()).select(
        "point_id", "device_id", "lonlat", F.col("_p.reason").alias("reason")
    )
    return Loaded(accepted, rejected)


def distinct_fixes(raw: DataFrame) -> DataFrame:
    """Accepted fixes, one per point_id (resent copies are identical rows)."""
    return load_gps_points(raw.dropDuplicates(["point_id"])).accepted


def distinct_roads(raw: DataFrame) -> DataFrame:
    """Accepted roads, one per road_id (repeated rows are copies)."""
    return load_roads(raw.dropDuplicates(["road_id"])).accepted


# --------------------------------------------------------------------------- shapes


def polygon_shapes(accepted: DataFrame, id_col: str) -> DataFrame:
    """(id, g) with ``g`` the packed polygon shape used by joins."""
    return accepted.select(
        F.col(id_col).alias("id"),
        G.shape("polygon", F.col("parts"), F.col("pedges"), F.col("xmin"), F.col("ymin"), F.col("xmax"), F.col("ymax")).alias("g"),
    )


def line_shapes(accepted: DataFrame, id_col: str) -> DataFrame:
    return accepted.select(
        F.col(id_col).alias("id"),
        G.shape("line", F.col("parts"), F.col("pedges"), F.col("xmin"), F.col("ymin"), F.col("xmax"), F.col("ymax")).alias("g"),
    )


def point_shapes(points: DataFrame, id_col: str, x: str = "x", y: str = "y") -> DataFrame:
    px, py = F.col(x), F.col(y)
    return points.select(
        F.col(id_col).alias("id"),
        G.shape("point", G.point_parts(px, py), G.point_edges(px, py), px, py, px, py).alias("g"),
    )


def segment_shapes(roads: DataFrame) -> DataFrame:
    """Every straight segment of the accepted roads as a line of its own; the id holds ``road_id`` and its place in the road."""
    edges = roads.select("road_id", F.posexplode(F.flatten("pedges")).alias("place", "e"))
    x1, y1, x2, y2 = (F.col(f"e.{c}") for c in ("x1", "y1", "x2", "y2"))
    ends = F.array(F.struct(x1.alias("x"), y1.alias("y")), F.struct(x2.alias("x"), y2.alias("y")))
    return edges.select(
        F.struct("road_id", "place").alias("id"),
        G.shape("line", F.array(F.array(ends)), F.array(F.array("e")), F.least(x1, x2), F.least(y1, y2), F.greatest(x1, x2), F.greatest(y1, y2)).alias("g"),
    )


def box_shapes(boxes: DataFrame, id_col: str) -> DataFrame:
    """Extent boxes (xmin..ymax columns) as closed polygon shapes."""
    x0, y0, x1, y1 = (F.col(c) for c in ("xmin", "ymin", "xmax", "ymax"))
    parts = G.box_parts(x0, y0, x1, y1)
    return boxes.select(
        F.col(id_col).alias("id"),
        G.shape("polygon", parts, G.part_edges(parts), x0, y0, x1, y1).alias("g"),
    )
