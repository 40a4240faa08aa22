from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm.mixing import mix_sources
from tessera.llm.sharding import communication_matrix, draw_hypergeometric, shard_rows

DOCS = "doc_id long, text string, source string, size string, part string"


def _docs(spark, rows):
    """Documents with two columns whose names clash with those that the operators make."""
    return spark.createDataFrame([(*r, "x", "y") for r in rows], DOCS)


def _plain_targets(sizes, weights, passes):
    """Give shares by weight and reshare what is above a source's limit, until none is."""
    total, target, full = sum(sizes.values()), {}, set()
    while True:
        rest = total - sum(passes * sizes[s] for s in full)
        free = {s: weights[s] for s in sizes if s not in full}
        target = {s: passes * sizes[s] if s in full else rest * weights[s] / sum(free.values()) for s in sizes}
        above = {s for s in free if target[s] > passes * sizes[s]}
        if not above:
            return target
        full |= above


def test_mix_comes_near_its_targets(spark):
    rng = np.random.default_rng(1)
    rows, sources = [], ["a", "b", "c", "", None]
    for i in range(900):
        source = sources[0 if i % 3 == 0 else i % 5]
        rows.append((i, " ".join(["word"] * int(rng.integers(0, 40))), source))
    rows += [(900, None, "a"), (901, "", "b"), (902, " \t\n", None), (903, "tiny source", "d")]
    got = mix_sources(_docs(spark, rows), [5, 2, 1]).collect()
    assert len(got) == len(rows)
    source_of = {r[0]: r[2] for r in rows}
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in got:
        s = source_of[r.doc_id]
        assert r.size == len((rows[r.doc_id][1] or "").split()) and r.taken == r.size * r.copies and 0 <= r.copies <= 3
        sizes[s] += r.size
        taken[s] += r.taken
        target[s] = r.target
    order = sorted((s for s in sizes if s is not None)) + [None]
    want = _plain_targets(sizes, {s: [5, 2, 1][i % 3] for i, s in enumerate(order)}, 3)
    assert target == pytest.approx(want)
    assert all(abs(taken[s] - want[s]) <= 40 for s in sizes)
    again = mix_sources(_docs(spark, rows[::-1]).repartition(5), [5, 2, 1]).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, got))


def test_mix_of_nothing(spark):
    assert mix_sources(_docs(spark, []), [1]).count() == 0
    assert [r.taken for r in mix_sources(_docs(spark, [(1, None, None), (2, "", "a")]), [1]).collect()] == [0, 0]


def test_shards_are_even_and_shuffled(spark):
    rows = [(i, f"text {i}", "s") for i in range(1003)] + [(None, None, None)] * 3 + [(5, "text 5", "s")]
    df = _docs(spark, rows)
    got = shard_rows(df, 16).collect()
    slots = defaultdict(list)
    for r in got:
        slots[r["shard"]].append(r["slot"])
    assert sorted(slots) == list(range(16))
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sorted(str(r[:3]) for r in got) == sorted(map(str, rows))
    places = np.array([(r["shard"] * 63 + r["slot"], r["doc_id"]) for r in got if r["doc_id"] is not None])
    assert abs(np.corrcoef(places.T)[0, 1]) < 0.15
    again = shard_rows(df.repartition(7), 16).collect()
    assert sorted(map(str, again)) == sorted(map(str, got))
    assert shard_rows(df.where("false"), 16).count() == 0


def test_matrix_has_its_margins():
    sent, received = [5, 0, 17, 8], [10, 10, 10]
    matrix = np.array(communication_matrix(sent, received, 3))
    assert matrix.sum(axis=1).tolist() == sent and matrix.sum(axis=0).tolist() == received and (matrix >= 0).all()


@pytest.mark.parametrize("good,bad,drawn", [(30, 70, 20), (4, 3, 5), (2_000_000_000, 38_000_000_000, 1_000_000)])
def test_hypergeometric_draws(good, bad, drawn):
    rng = np.random.default_rng(2)
    draws = np.array([draw_hypergeometric(rng, good, bad, drawn) for _ in range(3000)])
    total = good + bad
    mean = drawn * good / total
    spread = (mean * (bad / total) * (total - drawn) / (total - 1)) ** 0.5
    assert abs(draws.mean() - mean) < 5 * spread / 3000**0.5
    assert draws.std() == pytest.approx(spread, rel=0.08)


def test_size_is_counted_by_ascii_space(spark):
    df = _docs(spark, [(1, "a\u00a0b c\x0bd\u2003e", "s")])
    assert mix_sources(df, [1]).select(F.col("size")).first()[0] == 3
