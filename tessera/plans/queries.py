"""Query functions over a folder of raw layer tables.

Each public function takes ``(spark, data_dir)``, reads the raw Parquet tables it needs
from ``data_dir`` and returns a DataFrame.  Loaders and join jobs store their result, and the rows
they reject with a reason, below ``out_dir`` (by default the session's shared folder), in place of what
an earlier run stored there, and return the written table.  A few others run small jobs while they are planned: extents,
tilings and nearest-neighbour joins.  The loaders of
``tessera.sources.layers`` parse and validate the WKT; the operators of
``tessera.operators`` do the spatial work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import geometry as G
from tessera.operators import joins, ranges, tiles
from tessera.operators.components import connected_components
from tessera.operators.grid import candidate_pairs
from tessera.operators.tracks import daily_distance, numbered, runs, utc_day
from tessera.session import parsed_once, stored, table
from tessera.sources import layers as L

# ----------------------------------------------------------------------------- layers


def current_pois(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.poi_latest_versions(table(spark, data_dir, "pois"))


def parks(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.load_parks(table(spark, data_dir, "parks")).accepted


def lakes(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.load_lakes(table(spark, data_dir, "lakes")).accepted


def roads(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.distinct_roads(table(spark, data_dir, "roads"))


def rect_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.load_rect_lines(table(spark, data_dir, "rect_lines")).accepted


def park_shapes(spark, data_dir):
    return L.polygon_shapes(parks(spark, data_dir), "park_id")


def lake_shapes(spark, data_dir):
    return L.polygon_shapes(lakes(spark, data_dir), "lake_id")


def road_shapes(spark, data_dir):
    return L.line_shapes(roads(spark, data_dir), "road_id")


def poi_shapes(spark, data_dir):
    return L.point_shapes(current_pois(spark, data_dir), "poi_id")


# ----------------------------------------------------------------------------- loaders


def _stored_layer(loaded: L.Loaded, name: str, out_dir: str | None) -> DataFrame:
    """Write a layer's rejected and accepted rows; the parsed shapes stay out of the table."""
    stored(loaded.rejected, f"{name}_rejects", out_dir)
    return stored(loaded.accepted.drop("parts", "pedges"), name, out_dir)


def load_pois(spark, data_dir, out_dir: str | None = None):
    return _stored_layer(L.load_pois(table(spark, data_dir, "pois"), parsed_once), "pois", out_dir)


def load_poi_rejects(spark, data_dir):
    return L.load_pois(table(spark, data_dir, "pois")).rejected


def poi_latest_versions(spark, data_dir):
    return current_pois(spark, data_dir)


def load_roads(spark, data_dir, out_dir: str | None = None):
    return _stored_layer(L.load_roads(table(spark, data_dir, "roads"), parsed_once), "roads", out_dir)


def load_parks(spark, data_dir, out_dir: str | None = None):
    return _stored_layer(L.load_parks(table(spark, data_dir, "parks"), parsed_once), "parks", out_dir)


def load_park_rejects(spark, data_dir):
    return L.load_parks(table(spark, data_dir, "parks")).rejected


def load_lakes(spark, data_dir, out_dir: str | None = None):
    return _stored_layer(L.load_lakes(table(spark, data_dir, "lakes"), parsed_once), "lakes", out_dir)


def load_rect_lines(spark, data_dir, out_dir: str | None = None):
    written = _stored_layer(L.load_rect_lines(table(spark, data_dir, "rect_lines"), parsed_once), "rect_lines", out_dir)
    return written.select("rect_id", "xmin", "ymin", "xmax", "ymax", "is_rect")


def load_gps_points(spark, data_dir, out_dir: str | None = None):
    return _stored_layer(L.load_gps_points(table(spark, data_dir, "gps_points"), parsed_once), "gps_points", out_dir)


def load_gps_rejects(spark, data_dir):
    return L.load_gps_points(table(spark, data_dir, "gps_points")).rejected


# ----------------------------------------------------------------------------- profiles


def _all_layer_extents(spark, data_dir, with_points: bool = True) -> dict[str, DataFrame]:
    out = {}
    if with_points:
        gps = L.load_gps_points(table(spark, data_dir, "gps_points")).accepted
        out["gps_points"] = gps.select(
            F.col("lon").alias("xmin"), F.col("lat").alias("ymin"),
            F.col("lon").alias("xmax"), F.col("lat").alias("ymax"), F.lit(1).alias("n_vertices"),
        )
    pois = L.load_pois(table(spark, data_dir, "pois")).accepted
    out["pois"] = pois.select(
        F.col("x").alias("xmin"), F.col("y").alias("ymin"), F.col("x").alias("xmax"), F.col("y").alias("ymax"),
        F.lit(1).alias("n_vertices"),
    )
    cols = ["xmin", "ymin", "xmax", "ymax", "n_vertices"]
    out["roads"] = L.load_roads(table(spark, data_dir, "roads")).accepted.select(*cols)
    out["parks"] = parks(spark, data_dir).select(*cols)
    out["lakes"] = lakes(spark, data_dir).select(*cols)
    out["rect_lines"] = rect_lines(spark, data_dir).select(*cols)
    return out


def layer_extent(spark, data_dir):
    frames = _all_layer_extents(spark, data_dir)
    return ranges.union_all([ranges.layer_extent(df, name) for name, df in frames.items()])


def layer_profile(spark, data_dir):
    frames = _all_layer_extents(spark, data_dir, with_points=False)
    return ranges.union_all([ranges.layer_profile(df, name) for name, df in frames.items()])


def joint_extent(spark, data_dir, extent: str | None = None):
    if extent is not None:
        return ranges.extent_from_text(spark, extent)
    return ranges.joint_extent(parks(spark, data_dir), lakes(spark, data_dir))


# ----------------------------------------------------------------------------- windows


def _windows(spark, data_dir):
    return table(spark, data_dir, "windows")


def window_points(spark, data_dir):
    pois = current_pois(spark, data_dir)
    return ranges.window_counts(_windows(spark, data_dir), ranges.point_boxes(pois, "poi_id"))


def window_polygons(spark, data_dir):
    return ranges.window_counts(_windows(spark, data_dir), ranges.extent_boxes(parks(spark, data_dir), "park_id"))


def window_lines(spark, data_dir):
    return ranges.window_counts(_windows(spark, data_dir), ranges.extent_boxes(roads(spark, data_dir), "road_id"))


def window_rects(spark, data_dir):
    return ranges.window_counts(_windows(spark, data_dir), ranges.extent_boxes(rect_lines(spark, data_dir), "rect_id"))


def window_selectivity(spark, data_dir):
    pois = current_pois(spark, data_dir)
    counts = ranges.window_counts(_windows(spark, data_dir), ranges.point_boxes(pois, "poi_id"))
    return ranges.with_share(counts, pois, keep_total=True)


def window_categories(spark, data_dir):
    pois = current_pois(spark, data_dir)
    return ranges.window_group_counts(
        _windows(spark, data_dir), ranges.point_boxes(pois, "poi_id", extra=["category"]), "category"
    ).withColumnRenamed("n_inside", "n_pois")


def window_range_job(spark, data_dir):
    wins = _windows(spark, data_dir)
    layers = {
        "pois": ranges.point_boxes(current_pois(spark, data_dir), "poi_id"),
        "parks": ranges.extent_boxes(parks(spark, data_dir), "park_id"),
        "roads": ranges.extent_boxes(roads(spark, data_dir), "road_id"),
        "rect_lines": ranges.extent_boxes(rect_lines(spark, data_dir), "rect_id"),
    }
    parts = []
    for name, boxes in layers.items():
        counts = ranges.with_share(ranges.window_counts(wins, boxes), boxes)
        parts.append(counts.select("window_id", F.lit(name).alias("layer"), "n_inside", "selection_pct"))
    return ranges.union_all(parts)


# ----------------------------------------------------------------------------- joins


def _store_rejects(job: str, loaded: dict[str, L.Loaded], out_dir: str | None) -> None:
    """Store the rows that a job's layers reject, and how many rows of each layer it accepts and rejects."""
    counts = []
    for layer, rows in loaded.items():
        rejected = stored(rows.rejected, f"{job}_{layer}_rejects", out_dir)
        n = [df.agg(F.count("*").alias("n")) for df in (rows.accepted, rejected)]
        counts.append(n[0].crossJoin(n[1]).toDF("n_accepted", "n_rejected").select(F.lit(layer).alias("layer"), "n_accepted", "n_rejected"))
    stored(ranges.union_all(counts), f"{job}_report", out_dir)


def _load(spark, data_dir, *layers: str) -> dict[str, L.Loaded]:
    """The given layers, each parsed once."""
    loaders = {"parks": L.load_parks, "lakes": L.load_lakes, "roads": L.load_roads, "pois": L.load_pois, "gps_points": L.load_gps_points}
    return {layer: loaders[layer](table(spark, data_dir, layer), parsed_once) for layer in layers}


def _parks_pois(spark, data_dir):
    pairs = joins.intersects_join(poi_shapes(spark, data_dir), park_shapes(spark, data_dir), "point", "polygon")
    return pairs.select(F.col("r_id").alias("park_id"), F.col("l_id").alias("poi_id"))


def parks_pois_join_job(spark, data_dir, out_dir: str | None = None):
    loaded = _load(spark, data_dir, "parks", "pois")
    _store_rejects("parks_pois", loaded, out_dir)
    pairs = joins.intersects_join(poi_shapes(spark, data_dir), L.polygon_shapes(loaded["parks"].accepted, "park_id"), "point", "polygon")
    return stored(pairs.select(F.col("r_id").alias("park_id"), F.col("l_id").alias("poi_id")), "parks_pois", out_dir)


def parks_lakes_join_job(spark, data_dir, out_dir: str | None = None):
    loaded = _load(spark, data_dir, "parks", "lakes")
    _store_rejects("parks_lakes", loaded, out_dir)
    pairs = joins.intersects_join(
        L.polygon_shapes(loaded["parks"].accepted, "park_id"), L.polygon_shapes(loaded["lakes"].accepted, "lake_id"), "polygon", "polygon")
    return stored(pairs.select(F.col("l_id").alias("park_id"), F.col("r_id").alias("lake_id")), "parks_lakes", out_dir)


def parks_roads_join_job(spark, data_dir, out_dir: str | None = None):
    loaded = _load(spark, data_dir, "parks", "roads")
    _store_rejects("parks_roads", loaded, out_dir)
    # Repeated rows of a road are copies; dropped here, the text isn't parsed again.
    road_rows = loaded["roads"].accepted.select("road_id", "xmin", "ymin", "xmax", "ymax", "parts", "pedges").dropDuplicates(["road_id"])
    pairs = joins.intersects_join(
        L.line_shapes(road_rows, "road_id"), L.polygon_shapes(loaded["parks"].accepted, "park_id"), "line", "polygon")
    return stored(pairs.select(F.col("r_id").alias("park_id"), F.col("l_id").alias("road_id")), "parks_roads", out_dir)


def fixes_in_parks_job(spark, data_dir, out_dir: str | None = None):
    loaded = _load(spark, data_dir, "parks", "gps_points")
    _store_rejects("fixes_in_parks", loaded, out_dir)
    # The device travels through the join as part of the id, so the fixes are read once.
    fixes = loaded["gps_points"].accepted.select("point_id", "device_id", "lon", "lat").distinct()
    fixes = fixes.withColumn("fix", F.struct("point_id", "device_id"))
    pairs = joins.intersects_join(
        L.point_shapes(fixes, "fix", "lon", "lat"), L.polygon_shapes(loaded["parks"].accepted, "park_id"), "point", "polygon")
    counts = pairs.groupBy(F.col("r_id").alias("park_id")).agg(
        F.count("l_id").alias("n_fixes"), F.countDistinct("l_id.device_id").alias("n_devices")
    )
    return stored(counts, "fixes_in_parks", out_dir)


def _within(park_rows: DataFrame, lake_rows: DataFrame, d: float) -> DataFrame:
    shapes = L.polygon_shapes(park_rows, "park_id"), L.polygon_shapes(lake_rows, "lake_id")
    pairs = joins.distance_join(*shapes, "polygon", "polygon", d)
    return pairs.select(F.col("l_id").alias("park_id"), F.col("r_id").alias("lake_id"), "dist2")


def _parks_lakes_within(spark, data_dir, d: float):
    return _within(parks(spark, data_dir), lakes(spark, data_dir), d)


def parks_lakes_distance_join_job(spark, data_dir, d: float = 0.1, out_dir: str | None = None):
    loaded = _load(spark, data_dir, "parks", "lakes")
    _store_rejects("parks_lakes_distance", loaded, out_dir)
    return stored(_within(loaded["parks"].accepted, loaded["lakes"].accepted, d), "parks_lakes_distance", out_dir)


def buffered_range_join_job(spark, data_dir, r: float = 0.1):
    """Parks and lakes that meet once both are grown by ``r``: those at most ``2 * r`` apart."""
    if r < 0:
        raise ValueError("distance must be >= 0")
    pairs = joins.within_join(park_shapes(spark, data_dir), lake_shapes(spark, data_dir), "polygon", "polygon", 2.0 * r)
    return pairs.toDF("park_id", "lake_id")


def distance_join_zero(spark, data_dir):
    return _parks_lakes_within(spark, data_dir, 0.0)


def _per_lake_counts(spark, data_dir, others: DataFrame, kind: str, name: str, d: float = 0.0) -> DataFrame:
    counts = joins.count_join(lake_shapes(spark, data_dir), others, "polygon", kind, d).toDF("lake_id", name)
    ids = lakes(spark, data_dir).select("lake_id")
    return ids.join(counts, "lake_id", "left").select("lake_id", F.coalesce(F.col(name), F.lit(0)).alias(name))


def batch_range_query_job(spark, data_dir):
    return _per_lake_counts(spark, data_dir, park_shapes(spark, data_dir), "polygon", "n_parks")


def batch_distance_query_job(spark, data_dir, d: float = 1.0):
    return _per_lake_counts(spark, data_dir, park_shapes(spark, data_dir), "polygon", "n_parks", d)


def batch_knn_query_job(spark, data_dir, k: int = 10):
    res = joins.knn_join(lake_shapes(spark, data_dir), park_shapes(spark, data_dir), "polygon", "polygon", k)
    return res.select(F.col("q_id").alias("lake_id"), "rank", F.col("t_id").alias("park_id"), "dist2")


def knn_parks_per_poi(spark, data_dir, k: int = 3):
    res = joins.knn_join(poi_shapes(spark, data_dir), park_shapes(spark, data_dir), "point", "polygon", k)
    return res.select(F.col("q_id").alias("poi_id"), "rank", F.col("t_id").alias("park_id"), "dist2")


def nearest_lake_per_park(spark, data_dir):
    res = joins.knn_join(park_shapes(spark, data_dir), lake_shapes(spark, data_dir), "polygon", "polygon", 1)
    return res.select(F.col("q_id").alias("park_id"), F.col("t_id").alias("lake_id"), "dist2")


def nearest_road_per_poi(spark, data_dir):
    # By segment: a long road's extent and first vertex say little about its distance.
    res = joins.knn_join(poi_shapes(spark, data_dir), L.segment_shapes(roads(spark, data_dir)), "point", "line", 1)
    return res.select(F.col("q_id").alias("poi_id"), F.col("t_id.road_id").alias("road_id"), "dist2")


def count_per_query(spark, data_dir):
    per = _per_lake_counts(spark, data_dir, poi_shapes(spark, data_dir), "point", "n_pois")
    total = per.agg(F.lit(None).cast("bigint").alias("lake_id"), F.sum("n_pois").cast("bigint").alias("n_pois"))
    return per.unionByName(total)


def join_point_point(spark, data_dir):
    pois = current_pois(spark, data_dir).select("poi_id", "x", "y")
    a = pois.select(F.col("poi_id").alias("left_id"), "x", "y")
    b = pois.select(F.col("poi_id").alias("right_id"), "x", "y")
    # An equi-join on the coordinates: no cells needed for exact point equality.
    return a.join(b, ["x", "y"]).where(F.col("left_id") < F.col("right_id")).select("left_id", "right_id")


def join_point_line(spark, data_dir):
    pairs = joins.intersects_join(poi_shapes(spark, data_dir), road_shapes(spark, data_dir), "point", "line")
    return pairs.select(F.col("l_id").alias("poi_id"), F.col("r_id").alias("road_id"))


def join_line_line(spark, data_dir):
    return joins.self_intersects_join(road_shapes(spark, data_dir), "line")


def join_line_polygon(spark, data_dir):
    pairs = joins.intersects_join(road_shapes(spark, data_dir), lake_shapes(spark, data_dir), "line", "polygon")
    return pairs.select(F.col("l_id").alias("road_id"), F.col("r_id").alias("lake_id"))


def join_polygon_polygon(spark, data_dir):
    return joins.self_intersects_join(park_shapes(spark, data_dir), "polygon")


def join_grouped_matches(spark, data_dir):
    pairs = _parks_pois(spark, data_dir)
    return pairs.groupBy("park_id").agg(
        F.array_sort(F.collect_list("poi_id")).alias("poi_ids")
    ).withColumn("n_pois", F.size("poi_ids").cast("bigint"))


def join_covered_by(spark, data_dir):
    pairs = joins.covered_by_join(lake_shapes(spark, data_dir), park_shapes(spark, data_dir))
    return pairs.select(F.col("l_id").alias("lake_id"), F.col("r_id").alias("park_id"))


# ----------------------------------------------------------------------------- cells


def cover_cells(spark, data_dir, side: float = 0.05):
    return ranges.cover_cells(park_shapes(spark, data_dir), side).select(
        F.col("id").alias("park_id"), "ix", "iy"
    )


def cell_relation(spark, data_dir, side: float = 0.05):
    return ranges.cover_cells(park_shapes(spark, data_dir), side, relation=True).select(
        F.col("id").alias("park_id"), "ix", "iy", "relation"
    )


def zorder_codes(spark, data_dir, bits: int = 16):
    pois = current_pois(spark, data_dir)
    return ranges.zorder(pois, "poi_id", bits)



# ----------------------------------------------------------------------------- rectangles


def _rect_boxes(spark, data_dir):
    return L.box_shapes(rect_lines(spark, data_dir), "rect_id")


def _count_per(pairs: DataFrame, key: str, out_key: str, name: str) -> DataFrame:
    return pairs.groupBy(F.col(key).alias(out_key)).agg(F.count(F.lit(1)).cast("bigint").alias(name))


def join_point_rect(spark, data_dir):
    # For a point against a closed box, extents meeting is the exact test.
    pairs = candidate_pairs(poi_shapes(spark, data_dir), _rect_boxes(spark, data_dir))
    return _count_per(pairs, "l_id", "poi_id", "n_rects")


def join_line_rect(spark, data_dir):
    return joins.count_join(road_shapes(spark, data_dir), _rect_boxes(spark, data_dir), "line", "polygon").toDF("road_id", "n_rects")


def rects_parks_join_job(spark, data_dir):
    return joins.count_join(park_shapes(spark, data_dir), _rect_boxes(spark, data_dir), "polygon", "polygon").toDF("park_id", "n_rects")


def join_rect_rect(spark, data_dir):
    rects = rect_lines(spark, data_dir).groupBy("xmin", "ymin", "xmax", "ymax").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_copies"), F.min("rect_id").alias("rid")
    )
    boxes = ranges.extent_boxes(rects, "rid")
    # Closed boxes meet exactly when their extents overlap; each unordered pair of
    # distinct rectangles is kept once and counted for both of its rectangles.
    pairs = candidate_pairs(boxes, boxes).where(F.col("l_id") < F.col("r_id"))
    ends = pairs.select(F.col("l_g").alias("b")).unionByName(pairs.select(F.col("r_g").alias("b")))
    meeting = ends.groupBy(
        F.col("b.xmin").alias("xmin"), F.col("b.ymin").alias("ymin"), F.col("b.xmax").alias("xmax"), F.col("b.ymax").alias("ymax")
    ).agg(F.count(F.lit(1)).alias("_m"))
    return rects.join(meeting, ["xmin", "ymin", "xmax", "ymax"], "left").select(
        "xmin", "ymin", "xmax", "ymax", "n_copies", F.coalesce(F.col("_m"), F.lit(0)).cast("bigint").alias("n_meeting")
    )


# ----------------------------------------------------------------------------- pairs and probes


def poi_distance_join(spark, data_dir, d: float = 0.0005):
    if d < 0:
        raise ValueError("distance must be >= 0")
    pts = current_pois(spark, data_dir).select(
        F.col("poi_id").alias("id"), F.struct(F.col("x").alias("xmin"), F.col("y").alias("ymin"),
                                              F.col("x").alias("xmax"), F.col("y").alias("ymax")).alias("g")
    )
    # Cells a few distances wide keep the comparisons near the number of pairs found.
    cand = candidate_pairs(pts, pts, margin=float(d), side=max(4.0 * d, 1e-4)).where(F.col("l_id") < F.col("r_id"))
    d2 = (F.col("l_g.xmin") - F.col("r_g.xmin")) ** 2 + (F.col("l_g.ymin") - F.col("r_g.ymin")) ** 2
    return cand.select(F.col("l_id").alias("left_id"), F.col("r_id").alias("right_id"), d2.alias("dist2")).where(
        F.col("dist2") <= F.lit(float(d) * float(d))
    )


def cell_candidate_pairs(spark, data_dir, side: float = 0.25):
    """Park and road pairs sharing a grid cell of ``side`` degrees, each pair once.

    Both layers are exploded to the cells their extents span; a pair is kept only in
    the lower-left cell of the overlap of its two cell ranges, so no ``distinct`` is needed.
    """
    def cells(df, id_col, tag):
        ix0 = F.floor((F.col("xmin") + 180.0) / side)
        ix1 = F.floor((F.col("xmax") + 180.0) / side)
        iy0 = F.floor((F.col("ymin") + 90.0) / side)
        iy1 = F.floor((F.col("ymax") + 90.0) / side)
        out = df.select(F.col(id_col).alias(f"{tag}_id"), ix0.alias(f"{tag}_x0"), iy0.alias(f"{tag}_y0"),
                        ix1.alias(f"{tag}_x1"), iy1.alias(f"{tag}_y1"))
        return out.withColumn("cx", F.explode(F.sequence(f"{tag}_x0", f"{tag}_x1"))).withColumn(
            "cy", F.explode(F.sequence(f"{tag}_y0", f"{tag}_y1")))

    p = cells(parks(spark, data_dir), "park_id", "p")
    r = cells(roads(spark, data_dir), "road_id", "r")
    j = p.join(r, ["cx", "cy"])
    first = (F.col("cx") == F.greatest("p_x0", "r_x0")) & (F.col("cy") == F.greatest("p_y0", "r_y0"))
    return j.where(first).select(F.col("p_id").alias("park_id"), F.col("r_id").alias("road_id"))


def park_probe_job(spark, data_dir, probe: str = "POINT (8.5 53.2)"):
    checked = L.load_pois(spark.createDataFrame(
        [(0, probe, None, None, None)], "poi_id long, wkt string, category string, name string, updated_at timestamp"
    ))
    got = checked.accepted.select("x", "y").first()
    if got is None:
        why = checked.rejected.select("reason").first()
        raise ValueError(f"probe point not accepted: {why[0] if why else 'unknown'}")
    px, py = float(got[0]), float(got[1])
    pk = parks(spark, data_dir).where(
        (F.col("xmin") <= px) & (F.col("xmax") >= px) & (F.col("ymin") <= py) & (F.col("ymax") >= py)
    )
    return pk.where(G.point_in_interior(F.col("pedges"), F.lit(px), F.lit(py))).select("park_id")


def min_distance_pairs(spark, data_dir, margin: float = 0.05):
    if margin < 0:
        raise ValueError("margin must be >= 0")
    # Both extents grown by ``margin`` overlap exactly when one grown by 2*margin meets the other.
    pairs = joins.boxes_near_join(park_shapes(spark, data_dir), lake_shapes(spark, data_dir), "polygon", "polygon", 2.0 * margin)
    return pairs.toDF("park_id", "lake_id", "dist2")


def poi_density_per_park(spark, data_dir):
    counts = _parks_pois(spark, data_dir).groupBy("park_id").agg(F.count(F.lit(1)).alias("_n"))
    pk = parks(spark, data_dir).select("park_id", "area")
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    return pk.join(counts, "park_id", "left").select("park_id", "area", n.alias("n_pois"), (n / F.col("area")).alias("density"))


# ----------------------------------------------------------------------------- tiles


def fixed_tiles(spark, data_dir, n: int = 32):
    frame = tiles.frame_values(joint_extent(spark, data_dir))
    boxes = parks(spark, data_dir).select("xmin", "ymin", "xmax", "ymax").unionByName(
        lakes(spark, data_dir).select("xmin", "ymin", "xmax", "ymax"))
    return tiles.tile_counts(spark, boxes, frame, n)


def assign_tiles(spark, data_dir, n: int = 32):
    frame = tiles.frame_values(joint_extent(spark, data_dir))
    return tiles.assign_to_tiles(lakes(spark, data_dir).select("lake_id", "xmin", "ymin", "xmax", "ymax"), "lake_id", frame, n)


# ----------------------------------------------------------------------------- fixes


def _fixes(spark, data_dir):
    return L.distinct_fixes(table(spark, data_dir, "gps_points"))


def window_fix_counts(spark, data_dir):
    fixes = _fixes(spark, data_dir).select(
        "point_id", "device_id", "lon", "lat", utc_day(F.col("observed_at")).alias("day"))
    boxes = ranges.point_boxes(fixes, "point_id", "lon", "lat", extra=["device_id", "day"])
    inside = ranges.windows_containing(_windows(spark, data_dir), boxes)
    return inside.groupBy("window_id", "day").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_fixes"), F.countDistinct("device_id").cast("bigint").alias("n_devices")
    )


def hot_cell_report(spark, data_dir, side: float = 0.1, top: int = 20):
    fixes = _fixes(spark, data_dir)
    cells = fixes.select(
        F.floor((F.col("lon") + 180.0) / side).alias("ix"), F.floor((F.col("lat") + 90.0) / side).alias("iy"), "device_id")
    # Per-cell distinct devices: (cell, device) first, so a hot cell is pre-combined map-side.
    per_dev = cells.groupBy("ix", "iy", "device_id").agg(F.count(F.lit(1)).alias("_k"))
    per_cell = per_dev.groupBy("ix", "iy").agg(
        F.sum("_k").cast("bigint").alias("n_fixes"), F.count(F.lit(1)).cast("bigint").alias("n_devices"))
    best = per_cell.orderBy(F.desc("n_fixes"), "ix", "iy").limit(top)
    total = fixes.agg(F.count(F.lit(1)).alias("_all"))
    ranked = best.crossJoin(F.broadcast(total)).withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("n_fixes"), "ix", "iy")).cast("int"))
    return ranked.select("rank", F.col("ix").cast("bigint").alias("ix"), F.col("iy").cast("bigint").alias("iy"),
                         "n_fixes", "n_devices", (F.col("n_fixes") / F.col("_all")).alias("share"))


def device_daily_distance(spark, data_dir):
    return daily_distance(_fixes(spark, data_dir))


def layer_quality_report(spark, data_dir):
    raw = {n: table(spark, data_dir, n) for n in ("gps_points", "pois", "roads", "parks", "lakes", "rect_lines")}
    accepted = {
        "gps_points": L.load_gps_points(raw["gps_points"]).accepted,
        "pois": L.load_pois(raw["pois"]).accepted,
        "roads": L.load_roads(raw["roads"]).accepted,
        "parks": L.load_parks(raw["parks"]).accepted,
        "lakes": L.load_lakes(raw["lakes"]).accepted,
        "rect_lines": L.load_rect_lines(raw["rect_lines"]).accepted,
    }
    parts = []
    for name, df in raw.items():
        # Repeats: rows per distinct full row minus one, summed (a partial aggregate).
        reps = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_c")).agg(
            F.count(F.lit(1)).alias("_d"), F.sum("_c").alias("_n"))
        acc = accepted[name].agg(F.count(F.lit(1)).alias("_a"))
        parts.append(reps.crossJoin(acc).select(
            F.lit(name).alias("layer"),
            F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("n_input"),
            F.col("_a").cast("bigint").alias("n_accepted"),
            (F.coalesce(F.col("_n"), F.lit(0)) - F.col("_a")).cast("bigint").alias("n_rejected"),
            (F.coalesce(F.col("_n"), F.lit(0)) - F.col("_d")).cast("bigint").alias("n_repeated"),
        ))
    return ranges.union_all(parts)


# ----------------------------------------------------------------------------- history and estimates


def poi_moves(spark, data_dir):
    """Pois whose first and latest valid versions differ in time: how far they moved."""
    acc = L.load_pois(table(spark, data_dir, "pois")).accepted
    v = F.struct("updated_at", "x", "y", "name")
    per = acc.groupBy("poi_id").agg(
        F.countDistinct("updated_at").alias("n_versions"), F.min(v).alias("a"), F.max(v).alias("b")
    ).where(F.col("n_versions") >= 2)
    return per.select(
        "poi_id", F.col("n_versions").cast("bigint").alias("n_versions"),
        F.col("a.updated_at").alias("first_at"), F.col("b.updated_at").alias("last_at"),
        ((F.col("b.x") - F.col("a.x")) ** 2 + (F.col("b.y") - F.col("a.y")) ** 2).alias("moved_dist2"),
        (~F.col("a.name").eqNullSafe(F.col("b.name"))).alias("renamed"),
    )


def approx_devices_per_cell(spark, data_dir, rsd: float = 0.01):
    """Distinct devices per one-degree cell by HyperLogLog++ sketches (mergeable, map-side)."""
    fixes = L.load_gps_points(table(spark, data_dir, "gps_points")).accepted
    return fixes.groupBy(
        F.floor(F.col("lon") + 180.0).alias("ix"), F.floor(F.col("lat") + 90.0).alias("iy")
    ).agg(F.approx_count_distinct("device_id", rsd).cast("bigint").alias("n_devices_est"))


def approx_delay_quantiles(spark, data_dir, accuracy: int = 10_000):
    """Median, 95th and 99th percentile of arrival delay (seconds) per UTC day, by quantile sketches."""
    fixes = table(spark, data_dir, "gps_points").dropDuplicates(["point_id"])  # a bad position has a delay too
    delay = (F.unix_micros("received_at") - F.unix_micros("observed_at")) / F.lit(1e6)
    q = fixes.groupBy(utc_day(F.col("observed_at")).alias("day")).agg(
        F.percentile_approx(delay, [0.5, 0.95, 0.99], accuracy).alias("q")
    )
    return q.select("day", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99"))


def approx_window_selectivity(spark, data_dir):
    """Selection percentage per window, from all current pois: one pass answers every window."""
    pois = current_pois(spark, data_dir)
    counts = ranges.window_counts(_windows(spark, data_dir), ranges.point_boxes(pois, "poi_id"))
    return ranges.with_share(counts, pois).select("window_id", "selection_pct")


def knn_pois_per_fix_window(spark, data_dir, window_id: int = 10, k: int = 5):
    """For each fix inside one query window, its ``k`` nearest current pois."""
    win = _windows(spark, data_dir).where(F.col("window_id") == window_id)
    fixes = _fixes(spark, data_dir)
    boxes = ranges.point_boxes(fixes, "point_id", "lon", "lat")
    inside = ranges.windows_containing(win, boxes).select(F.col("id").alias("point_id"))
    pts = L.point_shapes(fixes.join(inside, "point_id", "left_semi"), "point_id", "lon", "lat")
    res = joins.knn_join(pts, poi_shapes(spark, data_dir), "point", "point", k)
    return res.select(F.col("q_id").alias("point_id"), "rank", F.col("t_id").alias("poi_id"), "dist2")


def park_visits(spark, data_dir):
    """Runs of a device's consecutive fixes inside one park.

    Every fix gets its position in the order of devices and times; a visit is a run of positions without a gap.
    The position travels through the join as part of the id, so the fixes are read once.
    """
    fixes = numbered(_fixes(spark, data_dir), ["device_id", "observed_at", "point_id"])
    # As a number, the time is the same in every session time zone.
    fixes = fixes.withColumn("fix", F.struct("device_id", "pos", F.unix_micros("observed_at").alias("at")))
    pairs = joins.intersects_join(L.point_shapes(fixes, "fix", "lon", "lat"), park_shapes(spark, data_dir), "point", "polygon")
    hits = pairs.select("l_id.device_id", "l_id.pos", F.timestamp_micros("l_id.at").alias("observed_at"), F.col("r_id").alias("park_id"))
    return runs(hits, ["device_id", "park_id"])


def sort_tiles(spark, data_dir, s: int = 32):
    """Sort-tile partitions of park centres: about equal counts per tile, for partitioning a layer."""
    return tiles.sort_tile_partitions(spark, parks(spark, data_dir).select("xmin", "ymin", "xmax", "ymax"), s)


def split_tiles(spark, data_dir, max_rows: int = 1000):
    """Tiles of at most ``max_rows`` park centres each, by halving crowded ones at the median."""
    return tiles.median_split_tiles(parks(spark, data_dir), max_rows)


def cost_split_tiles(spark, data_dir, side: float = 1.0, max_cost: float | None = None):
    """Tiles along grid lines, cut until none holds too many park centres."""
    return tiles.cost_split_tiles(parks(spark, data_dir), side, max_cost)


def overlapping_park_groups(spark, data_dir):
    """Parks linked through chains of intersecting parks, with the least id and the size of their group."""
    park_rows = _load(spark, data_dir, "parks")["parks"].accepted
    ids = park_rows.select("park_id")
    roots = connected_components(joins.self_links(L.polygon_shapes(park_rows, "park_id"), "polygon"))
    member = ids.join(roots, ids.park_id == roots.node, "left").select("park_id", F.coalesce("root", "park_id").alias("group_id"))
    sizes = member.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return member.join(sizes, "group_id").select("park_id", "group_id", "group_size")


def road_length_in_parks(spark, data_dir):
    """Length of each road inside each park that it meets."""
    pairs = joins.length_join(road_shapes(spark, data_dir), park_shapes(spark, data_dir))
    return pairs.select(F.col("r_id").alias("park_id"), F.col("l_id").alias("road_id"), F.col("length").alias("inside_length"))


def park_lake_overlap_area(spark, data_dir):
    """Area that each park shares with each lake that it meets, never more than either has."""
    loaded = _load(spark, data_dir, "parks", "lakes")
    park_rows, lake_rows = loaded["parks"].accepted, loaded["lakes"].accepted
    pairs = joins.overlap_join(L.polygon_shapes(park_rows, "park_id"), L.polygon_shapes(lake_rows, "lake_id"))
    pairs = pairs.select(F.col("l_id").alias("park_id"), F.col("r_id").alias("lake_id"), F.col("area").alias("shared"))
    areas = pairs.join(park_rows.select("park_id", F.col("area").alias("park_area")), "park_id").join(
        lake_rows.select("lake_id", F.col("area").alias("lake_area")), "lake_id")
    return areas.select("park_id", "lake_id", F.least("shared", "park_area", "lake_area").alias("overlap_area"))


# ----------------------------------------------------------------------------- stored tables


def merge_poi_updates(spark, data_dir, cutoff: str = "2026-03-01 00:00:00+00:00", out_dir: str | None = None):
    """Merge the poi changes from ``cutoff`` on into the table of the pois before it.

    The table before the merge, the rejected changes and the merged table are written, each to a new
    folder; a run that stops half-way leaves the table before it as it was.
    """
    raw = table(spark, data_dir, "pois")
    new = F.col("updated_at") >= F.lit(cutoff).cast("timestamp")
    before = stored(L.poi_latest_versions(raw.where(~new)), "pois_before", out_dir)
    changes = L.load_pois(L.latest_versions(raw.where(new)))
    stored(changes.rejected, "poi_change_rejects", out_dir)
    return stored(L.merge_pois(before, changes.accepted), "pois_merged", out_dir)


def tile_partitioned_write(spark, data_dir, side: float = 10.0, out_dir: str | None = None):
    """The current pois as a table in one folder per coarse tile, so that a window reads only its tiles.

    Rows are ordered by tile and position over all tasks: a crowded tile is spread over several files, each
    with a narrow range of ``x`` that readers can skip by.
    """
    def tile(v: str, origin: float):
        return F.floor((F.col(v) - origin) / side).cast("int")

    pois = current_pois(spark, data_dir).select(
        "poi_id", tile("x", -180.0).alias("tile_x"), tile("y", -90.0).alias("tile_y"), "x", "y")
    order = ["tile_x", "tile_y", "x", "y"]
    pois = pois.repartitionByRange(*order).sortWithinPartitions(*order)
    return stored(pois, "pois_by_tile", out_dir, ["tile_x", "tile_y"]).select(pois.columns)


def heat_tiles_job(spark, data_dir, max_zoom: int = 12, out_dir: str | None = None):
    """Fixes and devices per web map tile at every zoom level, written in one folder per level."""
    counts = tiles.heat_tiles(_fixes(spark, data_dir), "device_id", max_zoom)
    written = stored(counts, "heat_tiles", out_dir, ["zoom"])
    return written.select("zoom", "tile_x", "tile_y", "n_fixes", "n_devices")
