import os

import duckdb

from tessera.plans import queries as Q
from tessera.plans import reference_sql as S


def _duck(data_dir, *tables):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    return con


def test_poi_distance_join_matches_sql(spark, small_dir):
    got = sorted((r.left_id, r.right_id) for r in Q.poi_distance_join(spark, small_dir).collect())
    want = sorted((int(a), int(b)) for a, b, _ in _duck(small_dir, "pois").execute(S.POI_DISTANCE_PAIRS).fetchall())
    assert got == want


def test_join_point_point_is_poi_distance_join_at_zero(spark, small_dir):
    same = Q.join_point_point(spark, small_dir).collect()
    at_zero = Q.poi_distance_join(spark, small_dir, 0.0).collect()
    assert sorted((r.left_id, r.right_id) for r in same) == sorted((r.left_id, r.right_id) for r in at_zero)
