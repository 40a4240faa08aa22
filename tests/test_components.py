from tessera.operators.components import connected_components
from tessera.operators.joins import self_intersects_join, self_links
from tessera.sources.layers import box_shapes


def test_groups_of_a_path_a_star_a_loop_and_repeated_links(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, 100 + i) for i in range(1, 9)] + [(200, 201), (201, 202), (202, 200)]
    links += [(5, 4), (5, 5), (300, 300)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = dict.fromkeys(range(1, 41), 1) | dict.fromkeys(range(100, 109), 100) | dict.fromkeys(range(200, 203), 200)
    assert got == want


def test_crowded_shapes_are_grouped_by_few_links(spark):
    # Two heaps of squares, and one square that touches another at a corner.
    spots = [(n, n % 2 * 5 + n / 1000) for n in range(200)] + [(200, 9.0), (201, 10.0)]
    boxes = spark.createDataFrame([(n, x, x, x + 1, x + 1) for n, x in spots], "id long, xmin double, ymin double, xmax double, ymax double")
    shapes = box_shapes(boxes, "id")
    links, pairs = self_links(shapes, "polygon"), self_intersects_join(shapes, "polygon")
    groups = {tuple(r) for r in connected_components(links).collect()}
    assert groups == {tuple(r) for r in connected_components(pairs).collect()} == {(n, n % 2) for n in range(200)} | {(200, 200), (201, 200)}
    assert links.count() < pairs.count() / 5
