import datetime as dt
import math
import random

from tessera.operators import tiles, tracks

UTC = dt.timezone.utc


def _fix_rows(seed):
    rnd = random.Random(seed)
    rows = []
    pid = 0
    base = dt.datetime(2026, 5, 1, 22, 0, tzinfo=UTC)
    # Device 1 is hot (most rows, spread over many range partitions); device 2 has one
    # fix per day; device 3 has equal timestamps, ordered by point_id.
    for dev, n in ((1, 3000), (2, 3), (3, 6)):
        for i in range(n):
            pid += 1
            if dev == 2:
                t = base + dt.timedelta(days=i)
            elif dev == 3:
                t = base + dt.timedelta(hours=3 * (i // 2))
            else:
                t = base + dt.timedelta(seconds=rnd.randint(0, 4 * 3600))
            rows.append((pid, dev, t, rnd.uniform(-1, 1), rnd.uniform(-1, 1)))
    rnd.shuffle(rows)
    return rows


def _brute_daily(rows):
    groups = {}
    for pid, dev, t, x, y in rows:
        groups.setdefault((dev, t.astimezone(UTC).date()), []).append((t, pid, x, y))
    out = {}
    for key, fixes in groups.items():
        fixes.sort()
        dist = sum(math.hypot(b[2] - a[2], b[3] - a[3]) for a, b in zip(fixes, fixes[1:]))
        out[key] = (len(fixes), dist, fixes[0][0], fixes[-1][0])
    return out


def test_daily_distance_matches_ordered_walk_with_a_hot_device(spark):
    rows = _fix_rows(7)
    df = spark.createDataFrame(rows, "point_id long, device_id long, observed_at timestamp, lon double, lat double")
    old_tz = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = tracks.daily_distance(df.repartition(5)).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old_tz)
    want = _brute_daily(rows)
    assert len(got) == len(want)
    for r in got:
        n, dist, first, last = want[(r.device_id, r.day)]
        assert r.n_fixes == n
        assert math.isclose(r.distance, dist, rel_tol=1e-9, abs_tol=1e-12)
        assert r.first_at.replace(tzinfo=None) == first.astimezone().replace(tzinfo=None)
        assert r.last_at.replace(tzinfo=None) == last.astimezone().replace(tzinfo=None)


def test_tiles_count_closed_boxes_like_brute_force(spark):
    rnd = random.Random(3)
    boxes = []
    for i in range(300):
        # Quarter-unit corners put many edges exactly on tile lines (tiles are 1 unit wide).
        x = rnd.randint(0, 32) / 4
        y = rnd.randint(0, 32) / 4
        boxes.append((i, x, y, x + rnd.choice([0, 0.25, 1, 3]), y + rnd.choice([0, 0.5, 2])))
    df = spark.createDataFrame(boxes, "bid long, xmin double, ymin double, xmax double, ymax double")
    frame, n = (0.0, 0.0, 8.0, 8.0), 8
    got = {(r.tx, r.ty): r.n_shapes for r in tiles.tile_counts(spark, df, frame, n).collect()}
    assert len(got) == n * n
    placed = {(r.bid, r.tx, r.ty) for r in tiles.assign_to_tiles(df, "bid", frame, n).collect()}
    for tx in range(n):
        for ty in range(n):
            hit = {b[0] for b in boxes if b[1] <= tx + 1 and b[3] >= tx and b[2] <= ty + 1 and b[4] >= ty}
            assert got[(tx, ty)] == len(hit)
            assert {p[0] for p in placed if p[1:] == (tx, ty)} == hit


def test_runs_across_blocks_equal_an_ordered_walk(spark):
    rnd = random.Random(5)
    start = dt.datetime(2026, 5, 1, tzinfo=UTC)
    rows = [(i, 1 if i < 150 else 2, start + dt.timedelta(minutes=i)) for i in range(200)]
    shuffled = rnd.sample(rows, len(rows))
    fixes = tracks.numbered(spark.createDataFrame(shuffled, "point_id long, device_id long, observed_at timestamp"), ["device_id", "observed_at"])
    assert {r.point_id: r.pos for r in fixes.collect()} == {i: i for i in range(200)}
    inside = {i for i in range(200) if 20 <= i < 75 or i > 140 or rnd.random() < 0.4}
    want, last = [], None
    for i, device, _ in rows:
        if i in inside:
            if last == (device, i - 1):
                want[-1][1] += 1
            else:
                want.append([device, 1])
            last = (device, i)
    got = tracks.runs(fixes.where(fixes.point_id.isin(inside)), ["device_id"], block=8).orderBy("device_id", "start_at")
    assert [[r.device_id, r.n_fixes] for r in got.collect()] == want
