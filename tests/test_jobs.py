from datetime import datetime, timedelta, timezone

from tessera.plans import queries as Q
from tessera.sources import layers as L

SQUARE = "POLYGON ((0 0, 2 0, 2 2, 0 2, 0 0))"


def _parks(spark, folder):
    spark.createDataFrame([(1, SQUARE, None)], "park_id long, wkt string, kind string").write.parquet(f"{folder}/parks.parquet")


def test_parks_and_roads_are_parsed_once_and_copies_of_a_road_count_once(spark, tmp_path, monkeypatch):
    _parks(spark, tmp_path)
    rows = [(7, "LINESTRING (1 1, 3 3)", None, None)] * 2 + [(8, "LINESTRING (5 5, 6 6)", None, None), (9, "LINESTRING (1 1)", None, None)]
    spark.createDataFrame(rows, "road_id long, wkt string, road_class string, lanes int").write.parquet(f"{tmp_path}/roads.parquet")
    parsed, load = [], L.load_roads
    monkeypatch.setattr(L, "load_roads", lambda *a: parsed.append(1) or load(*a))
    pairs = Q.parks_roads_join_job(spark, str(tmp_path), out_dir=f"{tmp_path}/out").collect()
    assert [tuple(r) for r in pairs] == [(1, 7)]
    assert len(parsed) == 1


def test_park_visits_are_the_same_in_every_session_time_zone(spark, tmp_path):
    _parks(spark, tmp_path)
    start = datetime(2026, 5, 1, tzinfo=timezone.utc)
    # Made-up fixes: two inside the park, one outside, one inside again.
    rows = [(n, 5, start + timedelta(minutes=n), start, at) for n, at in enumerate(["1,1", "1,1.5", "9,9", "2,2"])]
    schema = "point_id long, device_id long, observed_at timestamp, received_at timestamp, lonlat string"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/gps_points.parquet")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Etc/UTC", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            visits = Q.park_visits(spark, str(tmp_path)).selectExpr("device_id", "park_id", "unix_seconds(start_at)", "unix_seconds(end_at)", "n_fixes")
            t = int(start.timestamp())
            assert sorted(map(tuple, visits.collect())) == [(5, 1, t, t + 60, 2), (5, 1, t + 180, t + 180, 1)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
