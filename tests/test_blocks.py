import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.functions import pairs as P
from tessera.operators import blocks, joins
from tessera.sources import layers as L


def _squares(spark, seed, n):
    """Made-up squares, many in one cell and a few that span many."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        x, y, w = rnd.uniform(0, 0.1), rnd.uniform(0, 0.1), 3.0 if i % 20 == 0 else rnd.uniform(0.001, 0.02)
        rows.append((i, x, y, x + w, y + w))
    return rows, L.box_shapes(spark.createDataFrame(rows, "id long, xmin double, ymin double, xmax double, ymax double"), "id")


def _gap2(a, b):
    return sum(max(0.0, b[k] - a[k + 2], a[k] - b[k + 2]) ** 2 for k in (1, 2))


@pytest.mark.parametrize("size", [7, 4096])
def test_crowded_cells_lose_and_repeat_no_pair_however_they_are_cut(spark, monkeypatch, size):
    monkeypatch.setattr(blocks, "_SHAPES", size)
    (a, left), (b, right) = _squares(spark, 1, 80), _squares(spark, 2, 60)

    def expected(d):
        return {(p[0], q[0]) for p in a for q in b if _gap2(p, q) <= d * d}

    got = [tuple(r) for r in joins.within_join(left, right, "polygon", "polygon", 0.01).collect()]
    assert len(got) == len(set(got)) and set(got) == expected(0.01)
    # A square inside another one shares no edge with it.
    counts = {r.id: r.n for r in joins.count_join(left, right, "polygon", "polygon").collect()}
    assert counts == Counter(p for p, _ in expected(0))
    found = {(r.q_id, r["rank"]): r.t_id for r in joins.knn_join(left, right, "polygon", "polygon", 3).collect()}
    near = {p[0]: sorted((_gap2(p, q), q[0]) for q in b)[:3] for p in a}
    assert set(found) == {(p, rank) for p in near for rank in (1, 2, 3)}
    zeros = {(p, n + 1): t for p, best in near.items() for n, (d2, t) in enumerate(best) if d2 == 0}
    assert zeros.items() <= found.items()


def _made_up_shapes(rings):
    edges = [np.column_stack([r[:-1], r[1:]]) for r in rings]
    sizes = np.array([len(e) for e in edges])
    box = np.array([[*r.min(axis=0), *r.max(axis=0)] for r in rings])
    return P.Shapes(np.concatenate(edges), sizes, np.ones(len(rings), int), box)


def test_points_are_compared_with_few_edges_of_a_long_line(monkeypatch):
    steps = np.linspace(0, 60, 3001)
    line = _made_up_shapes([np.column_stack([steps, np.sin(steps)])])
    at = np.concatenate([[[steps[k], np.sin(steps[k])] for k in range(0, 3000, 50)], np.column_stack([np.linspace(1, 59, 140), np.zeros(140)])])
    points = _made_up_shapes([np.array([p, p]) for p in at])
    looked_at, spread = [], P.spread
    monkeypatch.setattr(P, "spread", lambda at, n: looked_at.append(int(np.sum(n))) or spread(at, n))
    met = P.meet(points, np.arange(200), line, np.zeros(200, int), "point", "line")
    assert met[:60].all() and not met[60:].any()
    assert sum(looked_at) < 200 * 3000 / 10


def test_edges_apart_are_not_tested_for_crossing(monkeypatch):
    turn = np.linspace(0, 2 * np.pi, 41)
    ring = np.column_stack([np.cos(turn), np.sin(turn)])
    ring[-1] = ring[0]
    a, b = _made_up_shapes([ring]), _made_up_shapes([ring + [2.5, 0], ring + [1.5, 0], ring * 0.5])
    tested, crossing = [], P._crossing
    monkeypatch.setattr(P, "_crossing", lambda a, e, b, f, touching: tested.append(len(e)) or crossing(a, e, b, f, touching))
    one, none = np.zeros(1, int), np.zeros(2, int)
    assert P.dist2(a, one, b, one, "polygon", "polygon") == pytest.approx([0.25])
    assert sum(tested) == 0
    assert P.dist2(a, none, b, np.array([1, 2]), "polygon", "polygon").tolist() == [0, 0]


def test_length_of_a_long_line_looks_at_few_edges_of_a_long_ring(monkeypatch):
    steps, turn = np.linspace(-2, 2, 1001), np.linspace(0, 2 * np.pi, 1001)
    line = _made_up_shapes([np.column_stack([steps, np.zeros(1001)])])
    ring = _made_up_shapes([np.column_stack([np.cos(turn), np.sin(turn)])])
    looked_at, spread = [], P.spread
    monkeypatch.setattr(P, "spread", lambda at, n: looked_at.append(int(np.sum(n))) or spread(at, n))
    _, _, length = P.lengths_inside()(line, np.zeros(1, int), ring, np.zeros(1, int))
    assert length == pytest.approx([2.0])
    assert sum(looked_at) < 1000 * 1000 / 10


def test_polygon_away_from_the_edges_of_another_is_covered_without_cutting_edges(monkeypatch):
    square = np.array([[0, 0], [1, 0], [1, 1], [0, 1], [0, 0]], float)
    a, b = _made_up_shapes([square * 0.1 + 0.5, square * 0.1 + 2]), _made_up_shapes([square])
    monkeypatch.setattr(P, "parts_cover", lambda *parts: pytest.fail("edges were cut"))
    i, j, _ = P.covered()(a, np.arange(2), b, np.zeros(2, int))
    assert (i.tolist(), j.tolist()) == ([0], [0])


def test_polygon_inside_many_others_is_measured_once(monkeypatch):
    square = np.array([[0, 0], [1, 0], [1, 1], [0, 1], [0, 0]], float)
    a, b = _made_up_shapes([square * 0.1 + 0.5]), _made_up_shapes([square * (1 + k) for k in range(30)])
    measured, area = [], P.overlap_area
    monkeypatch.setattr(P, "overlap_area", lambda *shapes: measured.append(1) or area(*shapes))
    _, _, shared = P.shared_areas()(a, np.zeros(30, int), b, np.arange(30))
    assert shared == pytest.approx([0.01] * 30) and len(measured) == 1


def test_one_crowded_cell_is_shared_by_several_tasks(spark):
    points = L.point_shapes(spark.range(2000).selectExpr("id", "0.01 + id / 1e6 x", "0.01D y"), "id")
    tasks = joins.intersects_join(points, points, "point", "point").groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) > 1 and sum(n for _, n in tasks) == 2000


def test_layer_joined_with_itself_is_written_once(spark, monkeypatch):
    a, shapes = _squares(spark, 3, 50)
    written, packed = [], blocks._packed
    monkeypatch.setattr(blocks, "_packed", lambda *args: written.append(1) or packed(*args))
    pairs = [tuple(r) for r in joins.self_intersects_join(shapes, "polygon").collect()]
    assert sorted(pairs) == [(p[0], q[0]) for p in a for q in a if p[0] < q[0] and _gap2(p, q) == 0]
    assert len(written) == 1
