from tessera.operators.joins import covered_by_join
from tessera.operators.ranges import cover_cells
from tessera.sources import layers as L


def _shapes(spark, texts):
    raw = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "park_id long, wkt string, kind string")
    return L.polygon_shapes(L.load_parks(raw).accepted, "park_id")


SQUARE = "POLYGON ((0 0, 4 0, 4 4, 0 4, 0 0))"


#: Parks, and whether each covers the square.
PARKS = [
    (SQUARE, True),
    ("POLYGON ((-1 -1, 5 -1, 5 5, -1 5, -1 -1))", True),
    ("POLYGON ((0 0, 4 0, 5 2, 4 4, 0 4, 0 0))", True),
    ("POLYGON ((-1 -1, 5 -1, 5 5, -1 5, -1 -1), (2 0, 4 2, 2 4, 0 2, 2 0))", False),  # a hole from edge to edge
    ("POLYGON ((-1 -1, 5 -1, 5 5, -1 5, -1 -1), (0 0, 4 0, 4 4, 0 4, 0 0))", False),  # just the hole
    ("POLYGON ((-1 -1, 5 -1, 5 5, -1 5, -1 -1), (1 1, 2 1, 2 2, 1 2, 1 1))", False),
    ("POLYGON ((-1 -1, 6 -1, 6 5, -1 5, -1 -1), (4 0, 5 0, 5 4, 4 4, 4 0))", True),  # a hole beside it
    ("POLYGON ((0 0, 1 0, 2 1, 3 0, 4 0, 4 4, 0 4, 0 0))", False),  # an edge leaves and comes back at vertices
    ("MULTIPOLYGON (((-1 -1, 5 -1, 5 5, -1 5, -1 -1)), ((3 3, 9 3, 9 9, 3 9, 3 3)))", True),
    ("MULTIPOLYGON (((-9 0, -8 0, -8 1, -9 0)), ((7 7, 9 7, 9 9, 7 9, 7 7)))", False),
]


def test_square_in_parks(spark):
    parks = _shapes(spark, [outer for outer, _ in PARKS])
    assert parks.count() == len(PARKS)
    got = {r.r_id for r in covered_by_join(_shapes(spark, [SQUARE]), parks).collect()}
    assert got == {i for i, (_, covered) in enumerate(PARKS) if covered}


def test_cells_at_a_border_count(spark):
    park = _shapes(spark, ["POLYGON ((-179.94 -89.99, -179.9 -89.99, -179.9 -89.96, -179.94 -89.96, -179.94 -89.99))"])
    assert sorted((r.ix, r.iy) for r in cover_cells(park, 0.05).collect()) == [(1, 0), (2, 0)]


def _square(x0, y0, x1, y1):
    corners = [(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]
    return f"(({', '.join(f'{x} {y}' for x, y in corners)}))"


def test_parts_that_overlap_or_adjoin_cover_together(spark):
    parks = {
        1: f"MULTIPOLYGON ({_square(0, 0, 2, 3)}, {_square(1, 0, 3, 3)})",  # overlap
        2: f"MULTIPOLYGON ({_square(0, 0, 1.5, 3)}, {_square(1.5, 0, 3, 3)})",  # adjoin
        3: f"MULTIPOLYGON ({_square(0, 0, 1.4, 3)}, {_square(1.5, 0, 3, 3)})",  # leave a gap
        4: "MULTIPOLYGON (((0 0, 3 0, 3 3, 0 3, 0 0), (1.2 1.2, 1.2 1.8, 1.8 1.8, 1.8 1.2, 1.2 1.2)), " + _square(1.1, 1.1, 1.9, 1.9) + ")",  # a part fills the hole
        5: "MULTIPOLYGON (((0 0, 3 0, 3 3, 0 3, 0 0), (1.2 1.2, 1.2 1.8, 1.8 1.8, 1.8 1.2, 1.2 1.2)), " + _square(1.1, 1.1, 1.5, 1.9) + ")",  # half of it
    }
    rows = L.load_parks(spark.createDataFrame([(i, w, None) for i, w in parks.items()], "park_id long, wkt string, kind string"))
    assert rows.rejected.count() == 0
    shapes = L.polygon_shapes(rows.accepted, "park_id")
    lake = L.load_lakes(spark.createDataFrame([(9, f"POLYGON {_square(0.5, 0.5, 2.5, 2.5)}", None, None)], "lake_id long, wkt string, name string, max_depth_m double"))
    pairs = covered_by_join(L.polygon_shapes(lake.accepted, "lake_id"), shapes)
    assert {r.r_id for r in pairs.collect()} == {1, 2, 4}
    # The cell from (1, 1) to (2, 2).
    cells = {r.id: r.relation for r in cover_cells(shapes, 1.0, relation=True).where("ix = 181 and iy = 91").collect()}
    assert cells == {1: "inside", 2: "inside", 3: "crosses", 4: "inside", 5: "crosses"}
