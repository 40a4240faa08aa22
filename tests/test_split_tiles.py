import random
from collections import Counter

import pytest

from tessera.operators import tiles


def _boxes(spark, seed, n=400):
    rnd = random.Random(seed)
    # Half of the centres crowd into one small area, and many are equal.
    spots = [(rnd.uniform(10, 11), rnd.uniform(50, 51)) if i % 2 else (rnd.randint(-20, 20), rnd.randint(-9, 9)) for i in range(n)]
    rows = [(x - 0.25, y - 0.5, x + 0.25, y + 0.5) for x, y in spots]
    centres = [((r[0] + r[2]) / 2, (r[1] + r[3]) / 2) for r in rows]
    return spark.createDataFrame([*rows, (None,) * 4], "xmin double, ymin double, xmax double, ymax double"), centres


def _halve(points, box, depth, most):
    axis = 0 if box[2] - box[0] >= box[3] - box[1] else 1
    middle = sorted(p[axis] for p in points)[(len(points) + 1) // 2 - 1]
    upper = [p for p in points if p[axis] > middle]
    if len(points) <= most or not upper:
        return [(*box, depth, len(points))]
    low, high = list(box), list(box)
    low[axis + 2] = high[axis] = middle
    lower = [p for p in points if p[axis] <= middle]
    return _halve(lower, low, depth + 1, most) + _halve(upper, high, depth + 1, most)


def test_median_halves_equal_a_plain_recursion(spark):
    df, centres = _boxes(spark, 1)
    xs, ys = zip(*centres, strict=True)
    want = _halve(centres, (min(xs), min(ys), max(xs), max(ys)), 0, 60)
    assert sorted(map(tuple, tiles.median_split_tiles(df, 60).collect())) == sorted(want)


def test_equal_centres_stay_in_one_tile(spark):
    df = spark.createDataFrame([(1.0, 1.0, 2.0, 2.0)] * 5, "xmin double, ymin double, xmax double, ymax double")
    assert [tuple(r) for r in tiles.median_split_tiles(df, 2).collect()] == [(1.5, 1.5, 1.5, 1.5, 0, 5)]
    assert tiles.median_split_tiles(df.limit(0), 2).isEmpty()
    assert tiles.cost_split_tiles(df.limit(0)).isEmpty()


def _balanced(points, frame, n):
    tiles, whole = [(frame, points)], []
    while tiles and len(tiles) + len(whole) < n:
        tiles.sort(key=lambda t: (-len(t[1]), t[0]))
        box, inside = tiles.pop(0)
        halves = _halve(inside, box, 0, len(inside) - 1) if len(inside) > 1 else []
        if len(halves) < 2:
            whole.append((box, inside))
            continue
        axis = 0 if box[2] - box[0] >= box[3] - box[1] else 1
        middle = sorted(p[axis] for p in inside)[(len(inside) + 1) // 2 - 1]
        low, high = list(box), list(box)
        low[axis + 2] = high[axis] = middle
        tiles += [(tuple(low), [p for p in inside if p[axis] <= middle]), (tuple(high), [p for p in inside if p[axis] > middle])]
    return sorted((*box, len(inside)) for box, inside in tiles + whole)


@pytest.mark.parametrize(("n", "task_rows"), [(1, 1000), (2, 1000), (23, 1000), (23, 30), (5000, 1000)])
def test_balanced_tiles_equal_plain_halving(spark, monkeypatch, n, task_rows):
    monkeypatch.setattr(tiles, "_TASK_ROWS", task_rows)
    df, centres = _boxes(spark, 3, 150)
    frame = (-30.0, -20.0, 25.0, 60.0)
    got = tiles.balanced_tiles(df, frame, n)
    assert [tuple(r)[1:] for r in got.orderBy("tile").collect()] == _balanced(centres, frame, n)
    assert n == 5000 or got.count() == n
    assert [tuple(r) for r in tiles.balanced_tiles(df.limit(0), frame, n).collect()] == [(0, *frame, 0)]


def test_shapes_lie_in_every_tile_that_they_meet(spark):
    df, _ = _boxes(spark, 4, 60)
    cut = tiles.balanced_tiles(df, (-30.0, -20.0, 25.0, 60.0), 12)
    got = Counter(tuple(r) for r in tiles.shapes_per_tile(df, cut).collect())
    boxes = [tuple(r) for r in df.collect() if r.xmin is not None]
    want = Counter((t.tile, *b) for t in cut.collect() for b in boxes if b[0] <= t.xmax and b[2] >= t.xmin and b[1] <= t.ymax and b[3] >= t.ymin)
    assert got == want


def _cut(cells, box, most):
    inside = [c for c in cells if box[0] <= c[0] < box[2] and box[1] <= c[1] < box[3]]
    axis = 0 if box[2] - box[0] >= box[3] - box[1] else 1
    if len(inside) <= most or box[axis + 2] - box[axis] <= 1:
        return [(*map(float, box), len(inside))]
    at = min(range(box[axis] + 1, box[axis + 2]), key=lambda b: (abs(2 * sum(c[axis] < b for c in inside) - len(inside)), b))
    low, high = list(box), list(box)
    low[axis + 2] = high[axis] = at
    return _cut(cells, low, most) + _cut(cells, high, most)


def test_cost_tiles_equal_a_plain_recursion(spark):
    df, centres = _boxes(spark, 2)
    cells = [(int(x // 1), int(y // 1)) for x, y in centres]
    xs, ys = zip(*cells, strict=True)
    want = _cut(cells, (min(xs), min(ys), max(xs) + 1, max(ys) + 1), 25)
    assert sorted(map(tuple, tiles.cost_split_tiles(df, 1.0, 25).collect())) == sorted(want)


def test_each_heat_tile_is_the_sum_of_the_four_below(spark):
    rnd = random.Random(4)
    rows = [(rnd.randint(1, 9), rnd.uniform(-180, 180), rnd.uniform(-90, 90)) for _ in range(500)] + [(1, 180.0, 90.0), (2, 0.0, -90.0)]
    points = spark.createDataFrame(rows, "device_id long, lon double, lat double")
    got = {(r.zoom, r.tile_x, r.tile_y): (r.n_fixes, r.n_devices) for r in tiles.heat_tiles(points, "device_id", 5).collect()}
    assert got[(0, 0, 0)] == (len(rows), 9)
    assert got[(1, 1, 0)][0] == sum(x >= 0 and y > 0 for _, x, y in rows)
    for (z, x, y), (n, devices) in got.items():
        below = [got.get((z + 1, 2 * x + i, 2 * y + j), (0, 0)) for i in (0, 1) for j in (0, 1)]
        if z < 5:
            assert n == sum(b[0] for b in below) and max(b[1] for b in below) <= devices <= sum(b[1] for b in below)
