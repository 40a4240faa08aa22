"""Distances and nearest neighbours against plain versions over all pairs."""

import numpy as np
import pytest

from tessera.functions.distance import edges_dist2
from tessera.operators.joins import distance_join, knn_join
from tessera.sources import layers as L


def _ring(rng, x, y, size):
    n = rng.integers(5, 12)
    turns = (np.arange(n) + rng.uniform(0, 0.8, n)) * 2 * np.pi / n
    reach = rng.uniform(0.3, 1, len(turns)) * size
    points = [(float(x + r * np.cos(t)), float(y + r * np.sin(t))) for t, r in zip(turns, reach)]
    return [*points, points[0]]


def _wkt(ring):
    return "POLYGON ((" + ", ".join(f"{x!r} {y!r}" for x, y in ring) + "))"


def _shapes(spark, rings):
    raw = spark.createDataFrame([(i, _wkt(r), None) for i, r in enumerate(rings)], "park_id long, wkt string, kind string")
    return L.polygon_shapes(L.load_parks(raw).accepted, "park_id")


def _inside(ring, x, y):
    odd = False
    for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
        if (y1 > y) != (y2 > y) and x < (x2 - x1) * (y - y1) / (y2 - y1) + x1:
            odd = not odd
    return odd


def _point_edge(p, a, b):
    p, a, b = map(np.array, (p, a, b))
    t = np.clip((p - a) @ (b - a) / max((b - a) @ (b - a), 1e-300), 0, 1)
    return float(((p - a - t * (b - a)) ** 2).sum())


def _plain_dist2(r, s):
    if _inside(r, *s[0]) or _inside(s, *r[0]):
        return 0.0
    cross = lambda o, a, b: (a[0] - o[0]) * (b[1] - o[1]) - (a[1] - o[1]) * (b[0] - o[0])
    best = float("inf")
    for a, b in zip(r, r[1:]):
        for c, d in zip(s, s[1:]):
            if cross(a, b, c) * cross(a, b, d) < 0 and cross(c, d, a) * cross(c, d, b) < 0:
                return 0.0
            best = min(best, _point_edge(a, c, d), _point_edge(b, c, d), _point_edge(c, a, b), _point_edge(d, a, b))
    return best


@pytest.fixture(scope="module")
def layers():
    """Irregular shapes, two thirds of them crowded in one place."""
    rng = np.random.default_rng(1)

    def layer(n):
        crowded = rng.random(n) < 0.66
        xy = np.where(crowded[:, None], rng.normal((8, 53), 0.2, (n, 2)), rng.uniform((-50, -40), (60, 70), (n, 2)))
        return [_ring(rng, x, y, rng.choice([0.01, 0.05, 2.0], p=[0.6, 0.35, 0.05])) for x, y in xy]

    left, right = layer(50), layer(60)
    return left, right, np.array([[_plain_dist2(a, b) for b in right] for a in left])


def test_knn_join_equals_all_pairs(spark, layers):
    left, right, want = layers
    for k in (1, 4, 100):
        got = {(r.q_id, r["rank"]): (r.t_id, r.dist2) for r in knn_join(_shapes(spark, left), _shapes(spark, right), "polygon", "polygon", k).collect()}
        assert len(got) == len(left) * min(k, len(right))
        for i, row in enumerate(want):
            for rank, j in enumerate(sorted(range(len(right)), key=lambda j: (row[j], j))[:k], 1):
                assert got[i, rank][1] == pytest.approx(row[j], rel=1e-9, abs=1e-18)


def test_distance_join_equals_all_pairs(spark, layers):
    left, right, want = layers
    for d in (0.0, 0.05, 3.0):
        got = {(r.l_id, r.r_id) for r in distance_join(_shapes(spark, left), _shapes(spark, right), "polygon", "polygon", d).collect()}
        assert got == {(i, j) for i, j in zip(*np.nonzero(want <= d * d))}


def test_level_vertices_find_each_other(spark):
    park, near = [(1.603, 0.0), (0.603, 1.0), (0.603, -1.0), (1.603, 0.0)], [(3.603, 0.0), (4.603, 1.0), (4.603, -1.0), (3.603, 0.0)]
    far = [(x + 40, y) for x, y in near]
    got = knn_join(_shapes(spark, [park]), _shapes(spark, [near, far]), "polygon", "polygon", 1).collect()
    assert [(r.t_id, round(r.dist2, 9)) for r in got] == [(0, 4.0)]


def test_pair_at_just_the_distance(spark):
    square = lambda x: [(x, 0.0), (x + 1, 0.0), (x + 1, 1.0), (x, 1.0), (x, 0.0)]
    got = distance_join(_shapes(spark, [square(0.0)]), _shapes(spark, [square(1.5), square(1.75)]), "polygon", "polygon", 0.5)
    assert [(r.r_id, r.dist2) for r in got.collect()] == [(0, 0.25)]


def test_crossing_edges_have_no_distance():
    cross = np.array([[0.0, 0.0, 2.0, 2.0]]), np.array([[0.0, 2.0, 2.0, 0.0]])
    assert edges_dist2(*cross) == 0.0
