import random

from pyspark.sql import functions as F

from tessera.functions import geometry as G
from tessera.operators import grid, joins
from tessera.sources import layers as L


def _boxes(spark, n, seed, id0):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # Coordinates on a 1/8 grid so that touching boxes occur and arithmetic is exact.
        x = rnd.randint(-80, 80) / 8
        y = rnd.randint(-80, 80) / 8
        w = rnd.choice([0, 1, 2, 8, 40, 200]) / 8
        h = rnd.choice([0, 1, 2, 8, 40]) / 8
        rows.append((id0 + i, x, y, x + w, y + h))
    df = spark.createDataFrame(rows, "bid bigint, xmin double, ymin double, xmax double, ymax double")
    return L.box_shapes(df, "bid"), rows


def _brute(a_rows, b_rows, margin=0.0):
    out = set()
    for a in a_rows:
        for b in b_rows:
            if a[1] - margin <= b[3] and b[1] <= a[3] + margin and a[2] - margin <= b[4] and b[2] <= a[4] + margin:
                out.add((a[0], b[0]))
    return out


def test_candidate_pairs_match_brute_force_for_any_cell_size(spark):
    a, a_rows = _boxes(spark, 120, 1, 0)
    b, b_rows = _boxes(spark, 150, 2, 1000)
    want = _brute(a_rows, b_rows)
    for side in (0.05, 0.5, 3.0):
        got = grid.candidate_pairs(a, b, side=side, cap=4).select("l_id", "r_id").collect()
        pairs = [(r.l_id, r.r_id) for r in got]
        assert len(pairs) == len(set(pairs)), "each pair once"
        assert set(pairs) == want


def test_box_intersects_equals_box_overlap(spark):
    a, a_rows = _boxes(spark, 60, 3, 0)
    b, b_rows = _boxes(spark, 60, 4, 1000)
    got = {(r.l_id, r.r_id) for r in joins.intersects_join(a, b, "polygon", "polygon").collect()}
    assert got == _brute(a_rows, b_rows)


def test_point_in_polygon_boundaries(spark):
    parks = spark.createDataFrame(
        [(1, "POLYGON ((0 0, 8 0, 8 8, 0 8, 0 0), (2 2, 4 2, 4 4, 2 4, 2 2))", None, None, None)],
        "park_id bigint, wkt string, name string, kind string, opened_on date",
    )
    shapes = L.polygon_shapes(L.load_parks(parks).accepted, "park_id")
    pts = [(10, 1.0, 1.0), (11, 0.0, 5.0), (12, 8.0, 8.0), (13, 3.0, 3.0), (14, 2.0, 3.0), (15, 9.0, 1.0), (16, 4.0, 4.0)]
    pdf = L.point_shapes(spark.createDataFrame(pts, "pid bigint, x double, y double"), "pid")
    got = {r.l_id for r in joins.intersects_join(pdf, shapes, "point", "polygon").collect()}
    # inside, outer edge, outer vertex, hole edge and hole vertex count; in hole and outside do not
    assert got == {10, 11, 12, 14, 16}


def test_distance_join_and_knn_match_brute_force(spark):
    rnd = random.Random(7)
    q = [(i, rnd.randint(-400, 400) / 8, rnd.randint(-200, 200) / 8) for i in range(40)]
    t = [(100 + i, rnd.randint(-400, 400) / 8, rnd.randint(-200, 200) / 8) for i in range(60)]
    qd = L.point_shapes(spark.createDataFrame(q, "id bigint, x double, y double"), "id")
    td = L.point_shapes(spark.createDataFrame(t, "id bigint, x double, y double"), "id")
    d = 5.0
    got = {(r.l_id, r.r_id): r.dist2 for r in joins.distance_join(qd, td, "point", "point", d).collect()}
    want = {}
    for a in q:
        for b in t:
            dd = (a[1] - b[1]) ** 2 + (a[2] - b[2]) ** 2
            if dd <= d * d:
                want[(a[0], b[0])] = dd
    assert got == want
    k = 3
    res = joins.knn_join(qd, td, "point", "point", k).collect()
    got_knn = {(r.q_id, r.rank): (r.t_id, r.dist2) for r in res}
    for a in q:
        ranked = sorted(((a[1] - b[1]) ** 2 + (a[2] - b[2]) ** 2, b[0]) for b in t)[:k]
        for i, (dd, tid) in enumerate(ranked, start=1):
            assert got_knn[(a[0], i)] == (tid, dd)
    assert len(got_knn) == len(q) * k


def test_segment_kernels(spark):
    df = spark.createDataFrame([(0.0,)], "z double")
    e = lambda x1, y1, x2, y2: F.struct(F.lit(x1).alias("x1"), F.lit(y1).alias("y1"), F.lit(x2).alias("x2"), F.lit(y2).alias("y2"))
    row = df.select(
        G.segments_meet(e(0.0, 0.0, 2.0, 2.0), e(0.0, 2.0, 2.0, 0.0)).alias("cross"),
        G.segments_meet(e(0.0, 0.0, 1.0, 0.0), e(1.0, 0.0, 1.0, 5.0)).alias("touch"),
        G.segments_meet(e(0.0, 0.0, 1.0, 0.0), e(2.0, 0.0, 3.0, 0.0)).alias("apart"),
        G.segments_meet(e(0.0, 0.0, 2.0, 0.0), e(1.0, 0.0, 3.0, 0.0)).alias("overlap"),
    ).first()
    assert row.cross and row.touch and not row.apart and row.overlap


def test_knn_of_polygons_matches_box_gaps(spark):
    # Closed boxes: the least distance is the gap between them, so brute force is exact.
    # Large boxes make first-vertex distances loose bounds; nested boxes have distance 0.
    a, a_rows = _boxes(spark, 60, 11, 0)
    b, b_rows = _boxes(spark, 90, 12, 1000)
    k = 4

    def gap2(p, q):
        gx = max(0.0, q[1] - p[3], p[1] - q[3])
        gy = max(0.0, q[2] - p[4], p[2] - q[4])
        return gx * gx + gy * gy

    got = {(r.q_id, r.rank): (r.t_id, r.dist2) for r in joins.knn_join(a, b, "polygon", "polygon", k).collect()}
    assert len(got) == len(a_rows) * k
    for p in a_rows:
        ranked = sorted((gap2(p, q), q[0]) for q in b_rows)[:k]
        for i, (dd, tid) in enumerate(ranked, start=1):
            got_id, got_d = got[(p[0], i)]
            assert (got_id, round(got_d, 9)) == (tid, round(dd, 9))
