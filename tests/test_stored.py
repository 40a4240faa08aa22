import os

import pytest

from tessera.plans import queries as Q
from tessera.session import current, stored, table


@pytest.mark.parametrize("name", ["pois", "parks", "lakes", "roads", "rect_lines", "gps_points"])
def test_loaders_store_every_row_once(spark, small_dir, tmp_path, name):
    total = table(spark, small_dir, name).count()
    for _ in range(2):  # the second run replaces what the first one stored
        got = getattr(Q, f"load_{name}")(spark, small_dir, str(tmp_path))
        accepted, rejected = (current(spark, n, str(tmp_path)) for n in (name, f"{name}_rejects"))
        assert rejected.where("reason is null").count() == 0
        assert got.count() == accepted.count() and accepted.count() + rejected.count() == total


def test_join_job_stores_its_pairs_and_counts(spark, data_root, tmp_path):
    small_dir = os.path.join(data_root, "sf0.01")
    got = {tuple(r) for r in Q.parks_lakes_join_job(spark, small_dir, str(tmp_path)).collect()}
    assert {tuple(r) for r in current(spark, "parks_lakes", str(tmp_path)).collect()} == got != set()
    zero = Q.distance_join_zero(spark, small_dir).select("park_id", "lake_id")
    assert {tuple(r) for r in zero.collect()} == got
    for r in current(spark, "parks_lakes_report", str(tmp_path)).collect():
        assert r.n_accepted + r.n_rejected == table(spark, small_dir, r.layer).count() and r.n_rejected > 0


def test_a_run_that_stops_leaves_the_old_table(spark, tmp_path):
    stored(spark.range(3), "t", str(tmp_path))
    with pytest.raises(Exception, match="stop"):
        stored(spark.range(5).selectExpr("if(id = 4, raise_error('stop'), id) as id"), "t", str(tmp_path))
    assert current(spark, "t", str(tmp_path)).count() == 3


def test_window_selectivity_comes_from_all_pois(spark, small_dir):
    exact = {r.window_id: r.selection_pct for r in Q.window_selectivity(spark, small_dir).collect()}
    assert {r.window_id: r.selection_pct for r in Q.approx_window_selectivity(spark, small_dir).collect()} == exact
