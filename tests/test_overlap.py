import math
import random

import pytest

from tessera.operators.joins import length_join, overlap_join
from tessera.sources import layers as L

SQUARE = "POLYGON ((0 0, 4 0, 4 4, 0 4, 0 0))"

#: Shapes, and the area that each shares with the square.
AREAS = [
    (SQUARE, 16),
    ("POLYGON ((4 0, 8 0, 8 4, 4 4, 4 0))", 0),
    ("POLYGON ((2 -1, 5 2, 2 5, -1 2, 2 -1))", 14),
    ("POLYGON ((-1 -1, 5 -1, 5 5, -1 5, -1 -1), (1 1, 5 1, 3 3, 1 1))", 12.5),
    ("MULTIPOLYGON (((0 0, 2 0, 2 2, 0 2, 0 0)), ((1 1, 3 1, 3 3, 1 3, 1 1)))", 7),
]


def _parks(spark, texts):
    raw = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "park_id long, wkt string, kind string")
    return L.polygon_shapes(L.load_parks(raw).accepted, "park_id")


def _roads(spark, texts):
    raw = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], "road_id long, wkt string, road_class string, lanes int")
    return L.line_shapes(L.load_roads(raw).accepted, "road_id")


def test_area_shared_with_a_square(spark):
    shapes = _parks(spark, [text for text, _ in AREAS])
    accepted = {r.id for r in shapes.select("id").collect()}
    got = {r.r_id: r.area for r in overlap_join(_parks(spark, [SQUARE]), shapes).collect()}
    assert got == pytest.approx({i: area for i, (_, area) in enumerate(AREAS) if i in accepted}) and len(accepted) >= 4


def test_area_and_length_near_those_of_sampled_points(spark):
    rnd = random.Random(8)

    def star(x, y):
        corners = [(x + r * math.cos(a), y + r * math.sin(a)) for a, r in ((i * math.pi / 6, rnd.uniform(0.5, 2)) for i in range(12))]
        return [*corners, corners[0]]

    def inside(p, ring):
        cuts = [a[0] + (p[1] - a[1]) / (b[1] - a[1]) * (b[0] - a[0]) for a, b in zip(ring, ring[1:]) if (a[1] > p[1]) != (b[1] > p[1])]
        return sum(c > p[0] for c in cuts) % 2 == 1

    def text(ring):
        return ", ".join(f"{x!r} {y!r}" for x, y in ring)

    a, b = star(0, 0), star(1, 0.5)
    (row,) = overlap_join(_parks(spark, [f"POLYGON (({text(a)}))"]), _parks(spark, [f"POLYGON (({text(b)}))"])).collect()
    grid = [(i / 100, j / 100) for i in range(-200, 200) for j in range(-200, 200)]
    assert row.area == pytest.approx(sum(inside(p, a) and inside(p, b) for p in grid) / 1e4, abs=0.03)
    (row,) = length_join(_roads(spark, ["LINESTRING (-3 0.1, 3 0.1)"]), _parks(spark, [f"POLYGON (({text(a)}))"])).collect()
    assert row.length == pytest.approx(sum(inside((i / 1000, 0.1), a) for i in range(-3000, 3000)) / 1000, abs=0.01)


def test_length_inside_a_square_with_a_hole(spark):
    park = _parks(spark, ["POLYGON ((0 0, 4 0, 4 4, 0 4, 0 0), (1 1, 3 1, 3 3, 1 3, 1 1))"])
    roads = {"LINESTRING (-1 2, 5 2)": 2, "LINESTRING (0 0, 4 0)": 4, "LINESTRING (-1 1, 1 -1)": 0, "LINESTRING (1 1, 3 1, 1 1)": 4}
    got = {r.l_id: r.length for r in length_join(_roads(spark, list(roads)), park).collect()}
    assert got == pytest.approx(dict(enumerate(roads.values())))
