import math
import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest

from tessera.operators.clusters import density_clusters
from tessera.operators.encounters import encounters


def _fixes():
    random.seed(1)
    start = datetime(2026, 5, 1, 23, 30, tzinfo=timezone.utc)
    rows = []
    for device in range(12):
        x, y = random.uniform(-0.01, 0.01), random.uniform(-0.01, 0.01)
        for _ in range(60):
            if random.random() < 0.3:  # else it stays parked
                x, y = x + random.uniform(-0.004, 0.004), y + random.uniform(-0.004, 0.004)
            rows.append((device, start + timedelta(seconds=random.randrange(0, 7200, 30)), x, y))
    parked = [(20 + i, start + timedelta(seconds=s), 0.5, 0.5) for i in (0, 1) for s in range(0, 3000, 7)]
    return rows + parked


@pytest.mark.parametrize(("d", "seconds"), [(0.002, 600), (0.02, 60), (0.0, 0)])
def test_encounters_equal_all_pairs_of_fixes(spark, d, seconds):
    rows = _fixes()
    want = defaultdict(list)
    for a in rows:
        for b in rows:
            if a[0] < b[0] and (a[2] - b[2]) ** 2 + (a[3] - b[3]) ** 2 <= d * d and abs((a[1] - b[1]).total_seconds()) <= seconds:
                want[a[0], b[0]].append((a[1], b[1]))
    df = spark.createDataFrame(rows, "device_id long, observed_at timestamp, lon double, lat double")
    got = {(r.left_id, r.right_id): (r.n_meetings, r.first_at.timestamp(), r.last_at.timestamp()) for r in encounters(df, d, seconds).collect()}
    assert len(got) > 0
    assert got == {
        k: (len(v), min(min(p) for p in v).timestamp(), max(max(p) for p in v).timestamp()) for k, v in want.items()}


@pytest.mark.parametrize(("eps", "min_points"), [(0.5, 4), (1.3, 6), (0.2, 1)])
def test_clusters_equal_plain_search(spark, eps, min_points):
    random.seed(2)
    points = [(random.gauss(cx, s), random.gauss(cy, s)) for cx, cy, s, n in [(0, 0, 0.4, 60), (3, 1, 0.6, 60), (-4, 2, 2, 60)] for _ in range(n)]
    points += [(5 * math.cos(a / 9), 5 * math.sin(a / 9)) for a in range(50)] + [(8.0, 8.0)] * 7 + [(8.0, 8.0 + eps)]
    ids = random.sample(range(1000), len(points))
    near = {i: [j for j, q in zip(ids, points, strict=True) if (p[0] - q[0]) ** 2 + (p[1] - q[1]) ** 2 <= eps * eps] for i, p in zip(ids, points, strict=True)}
    at = dict(zip(ids, points, strict=True))
    core = {i for i in ids if len(near[i]) >= min_points}
    cluster = {}
    for i in sorted(core):
        reach = [i] if i not in cluster else []
        while reach:
            j = reach.pop()
            if j not in cluster:
                cluster[j] = i
                reach += [k for k in near[j] if k in core]
    want = {}
    for i in ids:
        cores = [((at[i][0] - at[j][0]) ** 2 + (at[i][1] - at[j][1]) ** 2, j) for j in near[i] if j in core]
        want[i] = ("core", cluster[i]) if i in core else ("border", cluster[min(cores)[1]]) if cores else ("noise", None)
    df = spark.createDataFrame([(i, *p) for i, p in at.items()], "id long, x double, y double").repartition(3)
    assert {r.id: (r.role, r.cluster_id) for r in density_clusters(df, eps, min_points).collect()} == want
