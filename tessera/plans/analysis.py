"""Analyses over the spatial layers: grown shapes, encounters, clusters, land cover, traffic and upkeep of stored pairs.

Every public function takes ``(spark, data_dir)`` like those of ``tessera.plans.queries``.  Jobs store their result
and the rows that they reject below ``out_dir``, by default the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.growing import grown_wkt
from tessera.operators import joins, network, ranges, tiles
from tessera.operators.clusters import density_clusters
from tessera.operators.encounters import encounters
from tessera.operators.hotspots import hot_spots
from tessera.operators.nearby import best_sites, colocation, labels_near
from tessera.operators.overlay import covered_cells
from tessera.operators.tracks import utc_day
from tessera.plans import queries as Q
from tessera.session import current, cut_lineage, parsed_once, stored, table
from tessera.sources import layers as L


def _fixes(spark, data_dir, job: str, out_dir: str | None) -> DataFrame:
    """Accepted fixes, one per ``point_id``; rejected rows are stored with a reason."""
    loaded = L.load_gps_points(table(spark, data_dir, "gps_points"), parsed_once)
    stored(loaded.rejected, f"{job}_gps_points_rejects", out_dir)
    return loaded.accepted.dropDuplicates(["point_id"])


def buffer_geometries(spark, data_dir, radius: float = 0.01):
    """Every park grown by ``radius`` degrees, as WKT text."""
    if radius < 0:
        raise ValueError("radius must be >= 0")
    return Q.parks(spark, data_dir).select("park_id", grown_wkt(F.col("parts"), radius).alias("wkt"))


def device_encounters_job(spark, data_dir, d: float = 0.002, minutes: float = 10.0, out_dir: str | None = None):
    """Pairs of devices with fixes within ``d`` degrees and ``minutes`` of each other."""
    fixes = _fixes(spark, data_dir, "device_encounters", out_dir)
    return stored(encounters(fixes, d, 60 * minutes), "device_encounters", out_dir)


def poi_clusters_job(spark, data_dir, eps: float = 0.005, min_pois: int = 5, out_dir: str | None = None):
    """Each current poi's part in the density clusters of all pois."""
    pois = Q.current_pois(spark, data_dir).select(F.col("poi_id").alias("id"), "x", "y")
    return stored(density_clusters(pois, eps, min_pois).withColumnRenamed("id", "poi_id"), "poi_clusters", out_dir)


def water_cover_job(spark, data_dir, side: float = 1.0, out_dir: str | None = None):
    """The share of each grid cell under water; spots that several lakes hold count once."""
    loaded = L.load_lakes(table(spark, data_dir, "lakes"), parsed_once)
    stored(loaded.rejected, "water_cover_lakes_rejects", out_dir)
    touched = ranges.cover_cells(L.polygon_shapes(loaded.accepted, "lake_id"), side).groupBy("ix", "iy").agg(F.count("*").alias("n_lakes"))
    cells = touched.join(covered_cells(loaded.accepted.select("parts"), side), ["ix", "iy"], "left")
    area = F.least(F.coalesce("area", F.lit(0.0)), F.lit(side * side))
    return stored(cells.select("ix", "iy", "n_lakes", area.alias("water_area"), (area / (side * side)).alias("water_share")), "water_cover", out_dir)


def fix_hotspots_job(spark, data_dir, side: float = 0.1, out_dir: str | None = None):
    """How far the traffic around each cell and day stands out from the average."""
    if side <= 0:
        raise ValueError("side must be > 0")
    fixes = _fixes(spark, data_dir, "fix_hotspots", out_dir).select(
        F.floor((F.col("lon") + 180.0) / side).alias("ix"), F.floor((F.col("lat") + 90.0) / side).alias("iy"),
        F.unix_date(utc_day(F.col("observed_at"))).alias("day"))
    cells = hot_spots(fixes.groupBy("ix", "iy", "day").agg(F.count("*").alias("n_fixes")), ["ix", "iy", "day"], "n_fixes")
    return stored(cells.select("ix", "iy", F.date_from_unix_date("day").alias("day"), "n_fixes", "z"), "fix_hotspots", out_dir)


def road_traffic_job(spark, data_dir, d: float = 0.001, out_dir: str | None = None):
    """Fixes and devices per road and day; fixes farther than ``d`` degrees from every road share one row a day."""
    roads = L.load_roads(table(spark, data_dir, "roads"), parsed_once)
    stored(roads.rejected, "road_traffic_roads_rejects", out_dir)
    fixes = _fixes(spark, data_dir, "road_traffic", out_dir)
    # Parked devices repeat their position, so each position looks for its road once.
    stays = cut_lineage(fixes.groupBy("lon", "lat", utc_day(F.col("observed_at")).alias("day"), "device_id").agg(F.count("*").alias("n")))
    places = ranges.point_boxes(stays.select("lon", "lat").distinct().withColumn("at", F.struct("lon", "lat")), "at", "lon", "lat")
    found = joins.nearest_segment_within(places, L.segment_shapes(roads.accepted), d)
    found = found.select("id.lon", "id.lat", F.col("segment.road_id").alias("road_id"))
    traffic = stays.join(found, ["lon", "lat"], "left").groupBy("road_id", "day").agg(
        F.sum("n").alias("n_fixes"), F.countDistinct("device_id").alias("n_devices"))
    return stored(traffic, "road_traffic", out_dir)


def road_distance_job(spark, data_dir, category: str = "clinic", out_dir: str | None = None):
    """For every current poi, the poi of ``category`` that is nearest along the roads, and how far it is."""
    roads = L.load_roads(table(spark, data_dir, "roads"), parsed_once)
    stored(roads.rejected, "road_distance_roads_rejects", out_dir)
    segments = cut_lineage(network.chain_segments(roads.accepted.dropDuplicates(["road_id"])))
    pois = Q.current_pois(spark, data_dir).select("poi_id", "x", "y", F.coalesce(F.col("category") == category, F.lit(False)).alias("is_target"))
    placed = pois.join(Q.nearest_road_per_poi(spark, data_dir), "poi_id").withColumnRenamed("poi_id", "id")
    entries = network.entry_points(placed, segments).join(pois.select(F.col("poi_id").alias("id"), "is_target"), "id")
    found = network.nearest_by_road(entries, network.junctions(segments)).toDF("poi_id", "target_id", "road_distance")
    return stored(pois.select("poi_id").join(found, "poi_id", "left"), "road_distance", out_dir)


def shared_tiles_job(spark, data_dir, n: int = 750, out_dir: str | None = None):
    """Parks and lakes on one tiling of ``n`` tiles with about equally many parks each.

    Both layers are stored in one folder per tile (``parks_by_tile``, ``lakes_by_tile``), a shape in every tile that it
    meets, so a join between them reads matching tiles only.  Shapes in a crowded tile are spread over several files.
    """
    layers = {"parks": L.load_parks(table(spark, data_dir, "parks"), parsed_once), "lakes": L.load_lakes(table(spark, data_dir, "lakes"), parsed_once)}
    for name, loaded in layers.items():
        stored(loaded.rejected, f"shared_tiles_{name}_rejects", out_dir)
    frame = ranges.joint_extent(*(loaded.accepted for loaded in layers.values())).select("xmin", "ymin", "xmax", "ymax").first()
    columns = "xmin double, ymin double, xmax double, ymax double, n_centres bigint, n_parks bigint, n_lakes bigint"
    if frame is None or frame[0] is None:
        return stored(spark.createDataFrame([], columns), "shared_tiles", out_dir)
    found = tiles.balanced_tiles(layers["parks"].accepted, tuple(frame), n)
    for name, loaded in layers.items():
        rows = tiles.shapes_per_tile(loaded.accepted.drop("pedges"), found)
        rows = rows.repartitionByRange("tile", "xmin", "ymin").sortWithinPartitions("tile", "xmin", "ymin")
        counts = stored(rows, f"{name}_by_tile", out_dir, ["tile"]).groupBy("tile").agg(F.count("*").alias(f"n_{name}"))
        found = found.join(counts, "tile", "left").fillna(0, [f"n_{name}"])
    return stored(found.drop("tile"), "shared_tiles", out_dir)


def mend_shapes_job(spark, data_dir, out_dir: str | None = None):
    """Parks and lakes with unclosed or crossing rings mended, next to those that were right, as text ready to be loaded."""
    layers = []
    for name, key in (("parks", "park_id"), ("lakes", "lake_id")):
        loaded = L.mend_polygons(table(spark, data_dir, name), key, parsed_once)
        stored(loaded.rejected, f"mended_{name}_rejects", out_dir)
        layers.append(loaded.accepted.select(F.lit(name).alias("layer"), F.col(key).alias("shape_id"), "mended", "area", "xmin", "ymin", "xmax", "ymax", "wkt"))
    return stored(ranges.union_all(layers), "mended_shapes", out_dir)


def category_colocation_job(spark, data_dir, d: float = 0.005, out_dir: str | None = None):
    """For every two poi categories, how often the first has the second nearby, compared with pois in general."""
    pois = Q.current_pois(spark, data_dir).where(F.col("category") != "")
    return stored(colocation(pois.select("category", "x", "y"), d), "category_colocation", out_dir)


def site_selection_job(spark, data_dir, category: str = "parking", d: float = 0.01, k: int = 20, out_dir: str | None = None):
    """The ``k`` pois of one category that together come within ``d`` of most devices, in the order of what they add."""
    devices = _fixes(spark, data_dir, "site_selection", out_dir).select(F.col("device_id").alias("label"), F.col("lon").alias("x"), F.col("lat").alias("y"))
    pois = cut_lineage(Q.current_pois(spark, data_dir).where(F.col("category") == category).select("poi_id", "x", "y"))
    reached = pois.join(labels_near(pois, devices, d), ["x", "y"]).select(F.col("poi_id").alias("site"), F.col("label").alias("visitor"))
    sites = spark.createDataFrame(best_sites(reached, k), "rank int, poi_id long, n_devices long, n_new long")
    everyone = devices.agg(F.countDistinct("label").alias("everyone"))
    # At most k rows, so one task can sum them up.
    share = F.sum("n_new").over(Window.orderBy("rank")) / F.col("everyone")
    return stored(sites.crossJoin(everyone).select("rank", "poi_id", "n_devices", "n_new", share.alias("reached_share")), "chosen_sites", out_dir)


def tile_balance_report(spark, data_dir):
    """Parks per tile in each of five tilings, with ``crowding``, their number over the tiling's mean.

    A park counts where its extent's centre lies; one on a border of the fixed grid belongs to the lower tile.
    """
    box = ["xmin", "ymin", "xmax", "ymax"]
    park_rows = parsed_once(Q.parks(spark, data_dir).select("park_id", *box))
    frame = tiles.frame_values(ranges.joint_extent(park_rows, Q.lakes(spark, data_dir)))
    x, y = (F.col("xmin") + F.col("xmax")) / 2, (F.col("ymin") + F.col("ymax")) / 2
    centres = park_rows.select("park_id", x.alias("xmin"), y.alias("ymin"), x.alias("xmax"), y.alias("ymax"))
    lowest = tiles.assign_to_tiles(centres, "park_id", frame, 32).groupBy("park_id").agg(F.min(F.struct("tx", "ty")).alias("tile"))
    fixed = tiles.tile_grid(spark, frame, 32).join(lowest.groupBy("tile.tx", "tile.ty").agg(F.count("*").alias("n")), ["tx", "ty"], "left")
    tilings = {
        "fixed": (fixed, F.coalesce("n", F.lit(0))), "sort": (tiles.sort_tile_partitions(spark, park_rows, 32), F.col("n_centres")),
        "split": (tiles.median_split_tiles(park_rows), F.col("n_centres")), "cost": (tiles.cost_split_tiles(park_rows), F.col("cost")),
        "shared": (tiles.balanced_tiles(park_rows, frame, 750), F.col("n_centres")),
    }
    rows = ranges.union_all([df.select(F.lit(name).alias("tiling"), *box, n.cast("long").alias("n_rows")) for name, (df, n) in tilings.items()])
    rows = cut_lineage(rows)
    means = rows.groupBy("tiling").agg(F.nullif(F.avg("n_rows"), F.lit(0.0)).alias("mean"))
    return rows.join(means, "tiling").select("tiling", *box, "n_rows", (F.col("n_rows") / F.col("mean")).alias("crowding"))


def changed_pairs(pairs: DataFrame, changed: DataFrame, now: DataFrame) -> DataFrame:
    """``park_id, poi_id, change`` after the pois in ``changed`` (``poi_id``) have come to lie in the parks of ``now``.

    Only pairs of changed pois are looked at.  Applied to pairs that are already current, nothing changes.
    """
    before = pairs.join(changed.select("poi_id").distinct(), "poi_id", "left_semi").select("park_id", "poi_id", F.lit(True).alias("old"))
    both = before.join(now.select("park_id", "poi_id", F.lit(True).alias("new")), ["park_id", "poi_id"], "full")
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
    return both.select("park_id", "poi_id", change.alias("change")).where(F.col("change").isNotNull())


def refresh_pairs(spark, park_rows: DataFrame, changes: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Bring the stored table ``park_poi_pairs`` up to date after a batch of raw poi rows; return the pairs that changed.

    Changes whose latest version is rejected are stored with a reason, and their pois lose their pairs.  The new table
    replaces the old one in one step, so a run that stops half-way can simply be run again.
    """
    loaded = L.load_pois(L.latest_versions(changes), parsed_once)
    stored(loaded.rejected, "park_poi_changes_rejects", out_dir)
    now = joins.intersects_join(L.point_shapes(loaded.accepted, "poi_id"), L.polygon_shapes(park_rows, "park_id"), "point", "polygon")
    now = now.select(F.col("r_id").alias("park_id"), F.col("l_id").alias("poi_id"))
    pairs = current(spark, "park_poi_pairs", out_dir)
    change = stored(changed_pairs(pairs, changes, now), "park_poi_changes", out_dir)
    gone, new = (change.where(F.col("change") == c).drop("change") for c in ("removed", "added"))
    stored(pairs.join(gone, ["park_id", "poi_id"], "left_anti").unionByName(new), "park_poi_pairs", out_dir)
    return change


def refresh_park_poi_pairs_job(spark, data_dir, cutoff: str = "2026-03-01 00:00:00+00:00", out_dir: str | None = None):
    """The park and poi pairs that appear and vanish with the poi changes from ``cutoff`` on.

    The pairs before ``cutoff`` are stored first, then only the changed pois are joined again.
    """
    raw, park_rows = table(spark, data_dir, "pois"), Q.parks(spark, data_dir)
    new = F.col("updated_at") >= F.lit(cutoff).cast("timestamp")
    pois = L.point_shapes(L.poi_latest_versions(raw.where(~new)), "poi_id")
    before = joins.intersects_join(pois, L.polygon_shapes(park_rows, "park_id"), "point", "polygon")
    stored(before.select(F.col("r_id").alias("park_id"), F.col("l_id").alias("poi_id")), "park_poi_pairs", out_dir)
    return refresh_pairs(spark, park_rows, raw.where(new), out_dir)
