from pyspark.sql import functions as F

from tessera.functions import wkt as W
from tessera.functions.validity import shape_problems
from tessera.sources import layers as L


def _pois(spark, texts):
    rows = [(i, t, " Cafe", "n", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "poi_id bigint, wkt string, category string, name string, updated_at timestamp")


def test_point_text_accepted_and_rejected(spark):
    good = ["POINT (1 2)", "point(1 2)", "  POINT( 1.5e2 -2 )\r\n", "POINT (+1.25 2)"]
    bad = [None, "", "POINT EMPTY", "POINT Z (1 2 3)", "POINT (1)", "POINT (1 2", "garbage", "POINT (1 2 3)", "POINT (1e999 2)"]
    loaded = L.load_pois(_pois(spark, good + bad))
    acc = {r.poi_id: (r.x, r.y) for r in loaded.accepted.collect()}
    assert acc == {0: (1.0, 2.0), 1: (1.0, 2.0), 2: (150.0, -2.0), 3: (1.25, 2.0)}
    rej = {r.poi_id: r.reason for r in loaded.rejected.collect()}
    assert set(rej) == set(range(len(good), len(good) + len(bad)))
    assert all(v is not None for v in rej.values())
    cats = {r.category for r in loaded.accepted.collect()}
    assert cats == {"cafe"}


def test_polygon_rules(spark):
    texts = [
        "POLYGON ((0 0, 4 0, 4 4, 0 4, 0 0), (1 1, 2 1, 2 2, 1 2, 1 1))",  # square with hole
        "MULTIPOLYGON (((0 0, 1 0, 1 1, 0 0)), ((5 5, 6 5, 6 6, 5 5)))",
        "POLYGON ((0 0, 4 0, 4 4, 0 4))",  # not closed
        "POLYGON ((0 0, 4 4, 4 0, 0 4, 0 0))",  # bow-tie
        "POLYGON ((0 0, 1 0, 0 0))",  # three positions
        "POLYGON ((0 0, 4 0, 4 4, 0 4, 0 0), (5 5, 6 5, 6 6, 5 5))",  # hole outside
        "POLYGON EMPTY",
    ]
    raw = spark.createDataFrame(
        [(i, t, "x", " City Park ", None) for i, t in enumerate(texts)],
        "park_id bigint, wkt string, name string, kind string, opened_on date",
    )
    loaded = L.load_parks(raw)
    acc = {r.park_id: r for r in loaded.accepted.collect()}
    assert set(acc) == {0, 1}
    assert acc[0].area == 15.0 and acc[0].n_holes == 1 and acc[0].n_vertices == 10
    assert acc[1].n_parts == 2 and acc[1].area == 1.0
    assert acc[0].kind == "city park"
    rej = {r.park_id for r in loaded.rejected.collect()}
    assert rej == {2, 3, 4, 5, 6}


def test_lonlat(spark):
    texts = ["1.5,2", " 3 , 4 ", "0,0", "200,1", "NaN,NaN", "1;2", "1,2,3", None, "", "1e1,2"]
    df = spark.createDataFrame([(t,) for t in texts], "s string").select(W.parse_lonlat(F.col("s")).alias("p"))
    got = [(r.p.lon, r.p.lat, r.p.reason is None) for r in df.collect()]
    ok = [g[:2] for g in got if g[2]]
    assert ok == [(1.5, 2.0), (3.0, 4.0), (0.0, 0.0), (10.0, 2.0)]


def test_sound_positions_get_the_answer_of_the_full_search(spark):
    texts = ["1.5,2", " 3 ,\t4 ", "-180,90", "180.1,0", "1e1,-2E0", "1e999,2", ".5,1", "1,2\n", "1 ,2,", "nan,1", "5", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    short, full = (df.select(f(F.col("s")).alias("p")).select("p.*").collect() for f in (W.parse_lonlat, W._judged))
    assert short == full and sum(r.reason is None for r in short) == 5


def test_shapes_of_a_batch_are_checked_apart():
    square, bow, far = [(0, 0), (4, 0), (4, 4), (0, 4), (0, 0)], [(0, 0), (4, 4), (4, 0), (0, 4), (0, 0)], [(5, 5), (6, 5), (6, 6), (5, 5)]
    shapes = [[[square]], [[bow]], None, [[square, far]], [[far], [square, far], [bow]], [[square], [square]]]
    rings = [shape and [ring for part in shape for ring in part] for shape in shapes]
    x, y = ([r and [v[k] for ring in r for v in ring] for r in rings] for k in (0, 1))
    found = shape_problems(x, y, [r and [len(ring) for ring in r] for r in rings], [s and [len(part) for part in s] for s in shapes])
    crossing, outside = "shape: ring edges cross or touch", "shape: hole outside its shell"
    assert found == [None, crossing, None, outside, outside, None]
