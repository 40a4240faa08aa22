import datetime as dt
from tessera.sources.layers import merge_pois

START = dt.datetime(2026, 5, 1, 12, tzinfo=dt.timezone.utc)
FIX = "point_id long, device_id long, observed_at timestamp, received_at timestamp, lonlat string"


def _fix(point, device, observed, received, lonlat="1.5,2.5"):
    return point, device, START + dt.timedelta(minutes=observed), START + dt.timedelta(minutes=received), lonlat


#: Made-up fixes in two deliveries: copies within and across them, a late one and a broken position.
FIRST = [_fix(1, 7, 0, 1), _fix(1, 7, 0, 1), _fix(2, 7, 30, 31), _fix(3, 8, 5, 40, "north")]
SECOND = [_fix(2, 7, 30, 31), _fix(4, 7, 10, 90), _fix(5, 8, 100, 95, "3,4")]


def _run_twice(spark, tmp_path, query):
    """The result after each delivery and after a run without news."""
    source, path, results = str(tmp_path / "gps_points.parquet"), str(tmp_path / "out"), []
    for rows in (FIRST, SECOND, None):
        if rows:
            spark.createDataFrame(rows, FIX).coalesce(1).write.mode("append").parquet(source)
        results.append(sorted(map(tuple, query(spark, str(tmp_path), path).collect())))
    assert results[1] == results[2]
    return results[:2]


def test_repeated_merge_changes_nothing(spark):
    poi = "poi_id long, x double, y double, updated_at timestamp"
    old = spark.createDataFrame([(1, 0.0, 0.0, START), (2, 0.0, 0.0, START)], poi)
    new = spark.createDataFrame([(2, 5.0, 5.0, START + dt.timedelta(1)), (3, 6.0, 6.0, START)], poi)
    once = merge_pois(old, new)
    assert {r.poi_id: (r.x, r.action) for r in once.collect()} == {1: (0.0, "unchanged"), 2: (5.0, "updated"), 3: (6.0, "inserted")}
    again = merge_pois(once.drop("action"), new)
    assert {r.action for r in again.collect()} == {"unchanged"}
    assert sorted(map(tuple, again.drop("action").collect())) == sorted(map(tuple, once.drop("action").collect()))
