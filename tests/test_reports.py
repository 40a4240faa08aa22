import os

import pandas as pd

from tessera.plans import queries as Q


def test_layer_quality_report_balances_and_counts_repeats(spark, small_dir):
    rep = {r.layer: r for r in Q.layer_quality_report(spark, small_dir).collect()}
    assert set(rep) == {"gps_points", "pois", "roads", "parks", "lakes", "rect_lines"}
    for name, r in rep.items():
        raw = pd.read_parquet(os.path.join(small_dir, name + ".parquet"))
        assert r.n_input == len(raw)
        assert r.n_accepted + r.n_rejected == r.n_input
        assert r.n_repeated == int(raw.astype(str).duplicated().sum())


def test_hot_cell_report_ranks_cells_of_distinct_fixes(spark, small_dir):
    fixes = Q.load_gps_points(spark, small_dir).toPandas().drop_duplicates("point_id")
    fixes["ix"] = ((fixes.lon + 180.0) / 0.1).apply(lambda v: int(v // 1))
    fixes["iy"] = ((fixes.lat + 90.0) / 0.1).apply(lambda v: int(v // 1))
    cells = fixes.groupby(["ix", "iy"]).agg(n_fixes=("point_id", "size"), n_devices=("device_id", "nunique")).reset_index()
    cells = cells.sort_values(["n_fixes", "ix", "iy"], ascending=[False, True, True]).head(20)
    got = Q.hot_cell_report(spark, small_dir).orderBy("rank").collect()
    assert [r.rank for r in got] == list(range(1, len(cells) + 1))
    assert [(r.ix, r.iy, r.n_fixes, r.n_devices) for r in got] == [tuple(int(v) for v in t) for t in cells.itertuples(index=False)]
    assert abs(got[0].share - cells.iloc[0].n_fixes / len(fixes)) < 1e-12
