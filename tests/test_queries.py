"""Queries over small made-up layers, compared with plain loops over all rows and pairs."""

import random
from collections import Counter
from datetime import date, datetime, timezone
from itertools import combinations, product

import pytest

from tessera.plans import analysis as A
from tessera.plans import queries as Q
from tessera.session import current


def _edges(shape):
    return [e for ring in shape for e in (zip(ring, ring[1:], strict=False) if len(ring) > 1 else [(ring[0], ring[0])])]


def _side(a, b, p):
    return (b[0] - a[0]) * (p[1] - a[1]) - (b[1] - a[1]) * (p[0] - a[0])


def _on(a, b, p):
    return _side(a, b, p) == 0 and min(a[0], b[0]) <= p[0] <= max(a[0], b[0]) and min(a[1], b[1]) <= p[1] <= max(a[1], b[1])


def _cross(a, b, c, d):
    touch = _on(a, b, c) or _on(a, b, d) or _on(c, d, a) or _on(c, d, b)
    return touch or (_side(a, b, c) * _side(a, b, d) < 0 and _side(c, d, a) * _side(c, d, b) < 0)


def _holds(shape, p):
    inside = False
    for a, b in _edges(shape):
        if (a[1] > p[1]) != (b[1] > p[1]):
            inside ^= a[0] + (p[1] - a[1]) * (b[0] - a[0]) / (b[1] - a[1]) > p[0]
    return inside


def _meet(a, b):
    """Closed shapes share a point; shapes are lists of rings, lines or points, and only polygons are closed rings."""
    if any(_cross(*e, *f) for e in _edges(a) for f in _edges(b)):
        return True
    return any(len(x[0]) > 3 and x[0][0] == x[0][-1] and _holds(x, y[0][0]) for x, y in ((a, b), (b, a)))


def _text(kind, shape):
    rings = ["(" + ", ".join(f"{x} {y}" for x, y in ring) + ")" for ring in shape]
    return f"{kind} {rings[0]}" if kind != "POLYGON" else f"POLYGON ({', '.join(rings)})"


def _spot(n=12):
    return random.randint(0, n), random.randint(0, n)


def _polygon():
    x, y = _spot(9)
    w, h = random.randint(1, 4), random.randint(1, 4)
    if random.random() < 0.5:
        return [[(x, y), (x + w, y), (x, y + h), (x, y)]]
    box = [[(x, y), (x + w, y), (x + w, y + h), (x, y + h), (x, y)]]
    return box + ([[(x + 1, y + 1), (x + 1, y + h - 1), (x + w - 1, y + h - 1), (x + w - 1, y + 1), (x + 1, y + 1)]] if min(w, h) > 2 else [])


def _rectangle():
    x, y = _spot(10)
    w, h = random.randint(1, 3), random.randint(1, 3)
    return [[(x, y), (x + w, y), (x + w, y + h), (x, y + h), (x, y)]]


@pytest.fixture(scope="module")
def world(spark, tmp_path_factory):
    """The layers as plain shapes, and a folder with their raw tables."""
    random.seed(8)
    home = tmp_path_factory.mktemp("world")
    day = datetime(2026, 1, 5, tzinfo=timezone.utc)
    layers = {
        "pois": {i: [[_spot()]] for i in range(40)}, "parks": {i: _polygon() for i in range(100, 125)}, "lakes": {i: _polygon() for i in range(200, 220)},
        "roads": {i: [[_spot() for _ in range(random.randint(2, 5))]] for i in range(300, 330)}, "rects": {i: _rectangle() for i in range(25)},
    }
    layers["roads"] = {i: s for i, s in layers["roads"].items() if all(a != b for a, b in _edges(s))}
    windows = [(0, 0.0, 0.0, 12.0, 12.0), (1, 1.0, 1.0, 11.0, 12.0), (2, 4.0, 4.0, 4.0, 4.0), (3, 9.0, 0.0, 1.0, 12.0), (4, 0.0, 9.0, 12.0, 1.0), (5, None, 0.0, 12.0, 12.0),
               (6, -180.0, -90.0, 180.0, 90.0)]
    tables = {
        "pois": ([(i, _text("POINT", s), random.choice(["cafe", "bank"]), "", day) for i, s in layers["pois"].items()], "poi_id long, wkt string, category string, name string, updated_at timestamp"),
        "parks": ([(i, _text("POLYGON", s), "", "", None) for i, s in layers["parks"].items()] + [(199, "POLYGON EMPTY", "", "", None)], "park_id long, wkt string, name string, kind string, opened_on date"),
        "lakes": ([(i, _text("POLYGON", s), "", 1.0) for i, s in layers["lakes"].items()], "lake_id long, wkt string, name string, max_depth_m double"),
        "roads": ([(i, _text("LINESTRING", s), "", "", 1) for i, s in layers["roads"].items()] * 2, "road_id long, wkt string, road_class string, name string, lanes int"),
        "rect_lines": ([(_text("POLYGON", s),) for s in layers["rects"].values()], "line string"),
        "windows": ([(*w, "") for w in windows], "window_id long, xmin double, ymin double, xmax double, ymax double, label string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(home / f"{name}.parquet"))
    return layers, windows, str(home)


def _rows(df):
    return sorted(map(tuple, df.collect()))


def _pairs(a, b):
    return [(i, j) for (i, x), (j, y) in product(a.items(), b.items()) if _meet(x, y)]


@pytest.mark.parametrize(("query", "layer"), [("window_points", "pois"), ("window_polygons", "parks"), ("window_lines", "roads"), ("window_rects", "rects")])
def test_windows_count_what_lies_within(spark, world, query, layer):
    layers, windows, home = world
    want = []
    for w, *box in windows:
        ok = None not in box and box[0] <= box[2] and box[1] <= box[3]
        want.append((w, sum(ok and all(box[0] <= x <= box[2] and box[1] <= y <= box[3] for ring in s for x, y in ring) for s in layers[layer].values())))
    assert _rows(getattr(Q, query)(spark, home)) == want and want[-1][1] == len(layers[layer]) > want[1][1] > 0


@pytest.mark.parametrize(("query", "a", "b"), [
    ("parks_lakes_join_job", "parks", "lakes"), ("parks_roads_join_job", "parks", "roads"), ("parks_pois_join_job", "parks", "pois"),
    ("join_point_line", "pois", "roads"), ("join_line_polygon", "roads", "lakes"),
])
def test_joins_equal_all_pairs(spark, world, query, a, b):
    layers, _, home = world
    want = _pairs(layers[a], layers[b])
    assert _rows(getattr(Q, query)(spark, home)) == want != []


@pytest.mark.parametrize(("query", "layer"), [("join_line_line", "roads"), ("join_polygon_polygon", "parks"), ("join_point_point", "pois")])
def test_self_joins_equal_all_pairs(spark, world, query, layer):
    layers, _, home = world
    want = [(i, j) for (i, x), (j, y) in combinations(layers[layer].items(), 2) if _meet(x, y)]
    assert _rows(getattr(Q, query)(spark, home)) == want != []


@pytest.mark.parametrize(("query", "layer"), [("join_point_rect", "pois"), ("join_line_rect", "roads"), ("rects_parks_join_job", "parks"), ("batch_range_query_job", "lakes")])
def test_counts_per_shape_equal_all_pairs(spark, world, query, layer):
    layers, _, home = world
    counts = Counter(i for i, _ in _pairs(layers[layer], layers["parks" if layer == "lakes" else "rects"]))
    want = [(i, counts[i]) for i in layers[layer] if counts[i] or layer == "lakes"]
    assert _rows(getattr(Q, query)(spark, home)) == want != []


def test_rectangles_meet_each_other(spark, world):
    layers, _, home = world
    boxes = Counter((float(s[0][0][0]), float(s[0][0][1]), float(s[0][2][0]), float(s[0][2][1])) for s in layers["rects"].values())
    want = sorted((*a, n, sum(a != b and a[0] <= b[2] and b[0] <= a[2] and a[1] <= b[3] and b[1] <= a[3] for b in boxes)) for a, n in boxes.items())
    assert _rows(Q.join_rect_rect(spark, home)) == want


def test_lists_and_totals(spark, world):
    layers, _, home = world
    inside = {}
    for i, j in _pairs(layers["parks"], layers["pois"]):
        inside.setdefault(i, []).append(j)
    assert {r.park_id: (r.poi_ids, r.n_pois) for r in Q.join_grouped_matches(spark, home).collect()} == {i: (j, len(j)) for i, j in inside.items()}
    per_lake = Counter(i for i, _ in _pairs(layers["lakes"], layers["pois"]))
    got = {r.lake_id: r.n_pois for r in Q.count_per_query(spark, home).collect()}
    assert got == {**{i: per_lake[i] for i in layers["lakes"]}, None: sum(per_lake.values())}


def _dist2(p, shape):
    best = []
    for a, b in _edges(shape):
        d = (b[0] - a[0], b[1] - a[1])
        t = max(0.0, min(1.0, ((p[0] - a[0]) * d[0] + (p[1] - a[1]) * d[1]) / (d[0] ** 2 + d[1] ** 2)))
        best.append((p[0] - a[0] - t * d[0]) ** 2 + (p[1] - a[1] - t * d[1]) ** 2)
    return min(best)


def test_nearest_road_of_each_poi(spark, world):
    layers, _, home = world
    for r in Q.nearest_road_per_poi(spark, home).collect():
        dist2 = {i: _dist2(layers["pois"][r.poi_id][0][0], s) for i, s in layers["roads"].items()}
        assert r.dist2 == pytest.approx(min(dist2.values()), abs=1e-12) and dist2[r.road_id] == pytest.approx(r.dist2, abs=1e-12)


def test_traffic_adds_up_and_goes_to_the_nearest_road(spark, world, tmp_path):
    layers, _, home = world
    random.seed(9)
    fixes = [(i, i % 7, datetime(2026, 5, 1 + i % 3, 12, tzinfo=timezone.utc), None, f"{random.randint(0, 48) / 4 + 1 / 7},{random.randint(0, 48) / 4}") for i in range(150)]
    fixes += [fixes[0], (999, 1, fixes[0][2], None, "0;0")]
    spark.createDataFrame(fixes, "point_id long, device_id long, observed_at timestamp, received_at timestamp, lonlat string").write.parquet(str(tmp_path / "gps_points.parquet"))
    spark.read.parquet(f"{home}/roads.parquet").write.parquet(str(tmp_path / "roads.parquet"))
    want = {}
    for _, device, at, _, text in fixes[:150]:
        near = min((_dist2(tuple(map(float, text.split(","))), s), i) for i, s in layers["roads"].items())
        want.setdefault((near[1] if near[0] <= 0.25 else None, at.date()), []).append(device)
    out = str(tmp_path / "out")
    got = {(r.road_id, r.day): (r.n_fixes, r.n_devices) for r in A.road_traffic_job(spark, str(tmp_path), d=0.5, out_dir=out).collect()}
    assert got == {k: (len(v), len(set(v))) for k, v in want.items()}
    assert (None, date(2026, 5, 1)) in got and current(spark, "road_traffic_gps_points_rejects", out).count() == 1


def test_refreshed_pairs_equal_a_new_join(spark, world, tmp_path):
    layers, _, home = world
    random.seed(10)
    late = datetime(2026, 4, 1, tzinfo=timezone.utc)
    moved = [(i, _text("POINT", [[_spot()]]), "x", "", late) for i in range(15)] + [(15, "POINT EMPTY", "x", "", late), (16, _text("POINT", layers["pois"][16]), "x", "new name", late)]
    old = spark.read.parquet(f"{home}/pois.parquet")
    old.union(spark.createDataFrame(moved, old.schema)).write.parquet(str(tmp_path / "pois.parquet"))
    spark.read.parquet(f"{home}/parks.parquet").write.parquet(str(tmp_path / "parks.parquet"))
    out = str(tmp_path / "out")
    changes = {(r.park_id, r.poi_id): r.change for r in A.refresh_park_poi_pairs_job(spark, str(tmp_path), out_dir=out).collect()}
    before, after = set(_pairs(layers["parks"], layers["pois"])), set(_rows(Q.parks_pois_join_job(spark, str(tmp_path))))
    assert changes == {**dict.fromkeys(after - before, "added"), **dict.fromkeys(before - after, "removed")} != {}
    assert set(_rows(current(spark, "park_poi_pairs", out))) == after
    # A second run of the same batch finds nothing left to do.
    rows = spark.createDataFrame(moved, old.schema)
    assert A.refresh_pairs(spark, Q.parks(spark, str(tmp_path)), rows, out).count() == 0
    assert set(_rows(current(spark, "park_poi_pairs", out))) == after
    assert current(spark, "park_poi_changes_rejects", out).count() == 1


def test_joined_shapes_share_a_tile(spark, world, tmp_path):
    _, _, home = world
    out = str(tmp_path / "out")
    tiles = A.shared_tiles_job(spark, home, n=7, out_dir=out).collect()
    parks, lakes = (current(spark, f"{name}_by_tile", out) for name in ("parks", "lakes"))
    assert len(tiles) == 7 and sum(t.n_centres for t in tiles) == parks.select("park_id").distinct().count() == Q.parks(spark, home).count()
    assert sum(t.n_parks for t in tiles) == parks.count() and sum(t.n_lakes for t in tiles) == lakes.count()
    together = parks.join(lakes, "tile").select("park_id", "lake_id")
    assert set(_rows(Q.parks_lakes_join_job(spark, home))) <= set(_rows(together))


def test_every_tiling_counts_each_park_once(spark, world):
    _, _, home = world
    rows, n_parks = A.tile_balance_report(spark, home).collect(), Q.parks(spark, home).count()
    for tiling in ("fixed", "sort", "split", "cost", "shared"):
        own = [r for r in rows if r.tiling == tiling]
        assert sum(r.n_rows for r in own) == n_parks and sum(r.crowding for r in own) == pytest.approx(len(own))
