import random
from collections import Counter

import numpy as np
import pytest
from tessera.operators.hotspots import hot_spots


def _text(*rings):
    return [[[{"x": float(x), "y": float(y)} for x, y in ring] for ring in rings]]


def _box(x0, y0, x1, y1, turn=1):
    return [(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)][::turn]


SCHEMA = "parts array<array<array<struct<x:double,y:double>>>>"


def test_scores_equal_the_plain_formula(spark):
    random.seed(3)
    counts = Counter((random.randint(0, 5), random.randint(0, 5), random.randint(0, 3)) for _ in range(200))
    counts[2, 2, 2] += 40
    cells = spark.createDataFrame([(*k, c) for k, c in counts.items()], "x long, y long, t int, n long")
    n, m = len(counts), sum(counts.values()) / len(counts)
    s = (sum(c * c for c in counts.values()) / n - m * m) ** 0.5
    for r in hot_spots(cells, ["x", "y", "t"], "n").collect():
        block = [c for k, c in counts.items() if all(abs(a - b) <= 1 for a, b in zip(k, r[:3], strict=True))]
        w = len(block)
        assert r.z == pytest.approx((sum(block) - m * w) / (s * ((n * w - w * w) / (n - 1)) ** 0.5))
    assert [r.z for r in hot_spots(cells.limit(1), ["x", "y", "t"], "n").collect()] == [None]
    assert hot_spots(cells.limit(0), ["x", "y", "t"], "n").count() == 0
