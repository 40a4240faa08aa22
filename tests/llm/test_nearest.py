import numpy as np

from tessera.llm.nearest import nearest_vectors


def _plain(ids, vectors, query, k):
    scores = (vectors * vectors[query]).sum(axis=1)
    others = [i for i in range(len(ids)) if i != query]
    return [(int(ids[i]), scores[i]) for i in sorted(others, key=lambda i: (-scores[i], ids[i]))[:k]]


def test_recall_and_order(spark):
    rng = np.random.default_rng(8)
    vectors = rng.standard_normal((3000, 24)) * rng.uniform(0.2, 2, (3000, 1))
    vectors[1000:1400] = vectors[7]  # a large group of copies
    df = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, rank int")
    got = {}
    for r in nearest_vectors(df.repartition(5), "vec_id % 50 = 0", k=20).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    ids, found = np.arange(3000), 0
    assert sorted(got) == list(range(0, 3000, 50))
    for query, rows in got.items():
        rows.sort()
        assert [r[0] for r in rows] == list(range(1, 21)) and query not in [r[1] for r in rows]
        assert all(abs(s - vectors[i] @ vectors[query]) < 1e-12 * max(1, abs(s)) for _, i, s in rows)
        found += len({r[1] for r in rows} & {i for i, _ in _plain(ids, vectors, query, 20)})
    assert found >= 0.9 * 20 * len(got)
    assert [r[1] for r in got[1000]] == [7, *range(1001, 1020)]


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [
        (0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [2.0, 0.0]), (3, None), (4, [0.0, 0.0]), (5, [nan, 1.0]), (6, [inf, 1.0]),
        (7, [None, 1.0]), (8, [-1.0, 0.5]), (9, []), (10, [1.0]), (None, [1.0, 1.0]),
    ]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest_vectors(df, "true", k=5).orderBy("query_id", "rank").collect()
    assert [(r.vec_id, r.score) for r in got if r.query_id == 0] == [(1, 2.0), (2, 2.0), (8, -1.0)]
    assert {r.query_id for r in got} == {0, 1, 2, 8}
    assert nearest_vectors(df.where("false"), "true").count() == 0


def test_one_vector_with_a_component_too_many(spark):
    rows = [(i, [1.0, float(i)]) for i in range(6)] + [(6, [1.0, 1.0, 1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert {r.query_id for r in nearest_vectors(df, "true", k=5).collect()} == set(range(6))


def test_few_vectors_are_all_found(spark):
    rng = np.random.default_rng(5)
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rng.standard_normal((18, 24)))], "vec_id long, embedding array<double>")
    for chance in (0.85, 0.01):
        got = nearest_vectors(df, "true", k=20, chance=chance).collect()
        assert sorted((r.query_id, r["rank"]) for r in got) == [(i, rank) for i in range(18) for rank in range(1, 18)]
        assert len({(r.query_id, r.vec_id) for r in got}) == 18 * 17


def test_a_vector_alone(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0])], "vec_id long, embedding array<double>")
    assert nearest_vectors(df, "true").count() == 0
