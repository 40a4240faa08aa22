"""Approximate nearest neighbours by inner product, with multiprobe p-stable hashing.

Vectors are hashed by a few Gaussian projections, each cut into intervals.  A neighbour with a given
inner product lies around a point on the query's own line, at a distance that follows from the
product, so its projections are spread normally around those of that point.  This gives the chance
of each bucket to hold it; buckets are visited in that order until the neighbour has been met with
the wanted chance.  Vectors and queries
travel in blocks by bucket, each pair of blocks is one matrix product, and what the tables find is
merged and ranked by the exact measure.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import erf, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.sampling import bounded_sample
from tessera.session import cut_lineage

#: Width of a projection's intervals, in lengths of the longest vector.
WIDTH = 1.5
#: Intervals looked at on either side of a query's own.
_REACH = 4
#: Found pairs that a task holds before it keeps only the best of each query.
_FOUND = 1 << 20
#: Vectors in a block where a query is compared with all of them.
_BLOCK = 1024
_BLOCKS = "place bigint, ids binary, vectors binary"
_PAIRS = "query_id bigint, vec_id bigint, score double"

_erf = np.vectorize(erf, otypes=[float])


class Buckets:
    """The hash tables: what they are drawn from, and which buckets hold or may hold a vector."""

    def __init__(self, size: int, longest: float, tables: int, projections: int, seed: int = 17):
        rng = np.random.default_rng(seed)
        self.size, self.tables, self._longest = size, tables, longest
        self._lines = rng.standard_normal((tables, size, projections)) / (WIDTH * longest)
        self._shifts = rng.random((tables, projections))
        self._keys = rng.integers(1, 1 << 62, projections) | 1

    def _place(self, table: int, cells: np.ndarray) -> np.ndarray:
        return (cells.astype(np.int64) * self._keys).sum(axis=-1) * self.tables + table

    def of(self, table: int, vectors: np.ndarray) -> np.ndarray:
        """The bucket of each vector."""
        return self._place(table, np.floor(vectors @ self._lines[table] + self._shifts[table]))

    def around(self, table: int, query: np.ndarray, product: float, chance: float) -> np.ndarray:
        """Buckets that hold, with the given chance, a neighbour of a query of length 1, likeliest first.

        The neighbour's inner product with the query is ``product`` or more.
        """
        product = max(product, 0.0)
        at = query * product @ self._lines[table] + self._shifts[table]
        spread = max(1 - (product / self._longest) ** 2, 1e-12) ** 0.5 / WIDTH
        own = np.floor(at)
        edges = own[:, None] + np.arange(-_REACH, _REACH + 2) - at[:, None]
        below = (1 + _erf(edges / (spread * sqrt(2)))) / 2
        lines = np.diff(below, axis=1)
        likeliest = lines.max(axis=1)
        least, complete = float(likeliest.prod()), False
        while not complete:
            # Only buckets with odds of ``least`` or more are listed, as there may be millions of others.
            least, complete = least / 128, True
            odds, cells = np.ones(1), np.zeros((1, 0), np.int64)
            for i, line in enumerate(lines):
                near = np.flatnonzero(line > 1e-4)
                joint = odds[:, None] * line[near]
                enough = joint * likeliest[i + 1 :].prod() >= least
                complete &= bool(enough.all())
                row, column = np.nonzero(enough)
                odds, cells = joint[row, column], np.column_stack([cells[row], own[i] + near[column] - _REACH])
            complete |= odds.sum() > chance
        order = np.argsort(-odds, kind="stable")
        enough = np.searchsorted(np.cumsum(odds[order]), chance) + 1
        return self._place(table, cells[order[:enough]])


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, size)


def _packed(ids: np.ndarray, vectors: np.ndarray, places: np.ndarray, rows: np.ndarray) -> pa.RecordBatch:
    """One row for each bucket, with the ids and vectors of the given rows that belong there."""
    order = np.lexsort((ids[rows], places))
    places, rows = places[order], rows[order]
    starts = np.flatnonzero(np.r_[True, places[1:] != places[:-1]]) if len(places) else np.empty(0, int)
    groups = np.split(rows, starts[1:]) if len(places) else []
    return pa.RecordBatch.from_pydict({
        "place": pa.array(places[starts], pa.int64()),
        "ids": pa.array([ids[g].tobytes() for g in groups], pa.binary()),
        "vectors": pa.array([vectors[g].tobytes() for g in groups], pa.binary()),
    })


def _without_spare_copies(ids: np.ndarray, vectors: np.ndarray, most: int) -> np.ndarray:
    """Rows without the copies of a vector that can't be among the nearest, as so many have smaller ids."""
    order = np.lexsort((ids, np.unique(vectors, axis=0, return_inverse=True)[1].ravel()))
    same = np.r_[False, (vectors[order[1:]] == vectors[order[:-1]]).all(axis=1)]
    place = np.arange(len(ids))
    rank = place - np.maximum.accumulate(np.where(same, 0, place))
    return order[rank < most]


def _best(found: list[np.ndarray], k: int) -> list[np.ndarray]:
    """The k best pairs of each query: query ids, vector ids and scores."""
    query, vec, score = map(np.concatenate, zip(*found, strict=True))
    order = np.lexsort((vec, -score, query))
    query, vec, score = query[order], vec[order], score[order]
    if not len(query):  # queries that met only themselves
        return [query, vec, score]
    new = np.r_[True, (query[1:] != query[:-1]) | (vec[1:] != vec[:-1])]  # both tables may find a pair
    query, vec, score = query[new], vec[new], score[new]
    place = np.arange(len(query))
    first = np.r_[True, query[1:] != query[:-1]]
    kept = place - np.maximum.accumulate(np.where(first, place, 0)) < k
    return [query[kept], vec[kept], score[kept]]


def nearest_vectors(
    df: DataFrame, is_query: str, key: str = "vec_id", vector: str = "embedding", k: int = 20,
    tables: int = 2, chance: float = 0.85, sample_rows: int = 2000,
) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each row that meets the condition ``is_query``.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the inner product of the vectors
    as they are, in double precision; ties go to the smaller id.  A query never finds its own id.
    Vectors that are null or zero, hold null or non-finite components, or have another number of
    components than most take no part, nor do null ids.  ``sample_rows`` vectors, picked by a hash of the id, tell how near
    a query's neighbours come; each of the ``tables`` then finds such a neighbour with the given ``chance``, so
    the two together find about 98 of 100, and nearer ones more surely.  A query that finds fewer than ``k``,
    or than there are, is compared with all vectors.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    usable = df.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"), F.expr(is_query).alias("asks")).where(
        F.col("id").isNotNull() & F.col(vector).isNotNull() & finite & F.exists(vector, lambda x: x != 0)
    )
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x))
    sizes = usable.groupBy(F.size("vector").alias("size")).agg(F.max(norm).alias("longest"), F.count("*").alias("rows"))
    commonest = sizes.orderBy(F.desc("rows"), F.desc("size")).first()
    if not commonest:
        return df.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    size, longest, rows = commonest
    usable = usable.where(F.size("vector") == size)
    sample = bounded_sample(usable.withColumn("_all", F.lit(0)), "_all", sample_rows, F.xxhash64("id", F.lit(13)))
    near = np.array([r["vector"] for r in sample], float)
    place = min(len(near), max(1, round(k * len(near) / rows)) + 1)
    buckets = Buckets(size, longest, tables, max(2, round(np.log2(rows) / 4)))
    shared = df.sparkSession.sparkContext.broadcast((buckets, near))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets, _ = shared.value
        for batch in batches:
            ids, vectors = batch.column(0).to_numpy(), _matrix(batch.column(1), buckets.size)
            rows = _without_spare_copies(ids, vectors, k + 1) if len(ids) else np.empty(0, int)
            for table in range(buckets.tables):
                yield _packed(ids, vectors, buckets.of(table, vectors[rows]), rows)

    def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets, near = shared.value
        for batch in batches:
            ids, vectors = batch.column(0).to_numpy(), _matrix(batch.column(1), buckets.size)
            if not len(ids):
                continue
            units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
            close = np.partition(units @ near.T, -place, axis=1)[:, -place]
            for table in range(buckets.tables):
                seen = [buckets.around(table, q, d, chance) for q, d in zip(units, close, strict=True)]
                rows = np.repeat(np.arange(len(ids)), list(map(len, seen)))
                yield _packed(ids, vectors, np.concatenate(seen), rows)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = [], 0

        def out():
            return pa.RecordBatch.from_arrays([pa.array(x) for x in _best(found, k)], ["query_id", "vec_id", "score"])

        for batch in batches:
            for asked, queries, ids, vectors in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                asked, ids = np.frombuffer(asked, np.int64), np.frombuffer(ids, np.int64)
                queries, vectors = np.frombuffer(queries).reshape(len(asked), -1), np.frombuffer(vectors).reshape(len(ids), -1)
                # Up to k + 1 copies may tie at the end of the best k, so twice as many are scored exactly.
                most = min(len(ids), 2 * k + 2)
                top = np.argpartition(-(queries @ vectors.T), most - 1, axis=1)[:, :most].ravel()
                row = np.repeat(np.arange(len(asked)), most)
                score = (queries[row] * vectors[top]).sum(axis=1)
                other = asked[row] != ids[top]
                found.append([asked[row][other], ids[top][other], score[other]])
                held += len(row)
                if held > _FOUND:
                    found = [_best(found, k)]
                    held = len(found[0][0])
                    if held > _FOUND // 2:
                        yield out()
                        found, held = [], 0
        if found:
            yield out()

    queries = usable.where("asks").select("id", "vector").mapInArrow(visits, _BLOCKS)
    queries = queries.toDF("place", "asked", "queries")
    pairs = queries.join(usable.select("id", "vector").mapInArrow(blocks, _BLOCKS), "place").drop("place")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")

    def ranked(found: DataFrame) -> DataFrame:
        places = found.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        return places.select("query_id", "rank", "vec_id", "score")

    near_ones = cut_lineage(ranked(pairs.mapInArrow(compare, _PAIRS)))
    full = near_ones.where(F.col("rank") == min(k, rows - 1)).select(F.col("query_id").alias("id"))
    short = cut_lineage(usable.where("asks").select("id", "vector").join(full, "id", "left_anti"))
    if short.isEmpty():
        return near_ones

    def cut(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, vectors = batch.column(0).to_numpy(), _matrix(batch.column(1), size)
            rows = _without_spare_copies(ids, vectors, most) if len(ids) else np.empty(0, int)
            for start in range(0, len(rows), _BLOCK):
                part = rows[start : start + _BLOCK]
                yield _packed(ids, vectors, np.zeros(len(part), np.int64), part)

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return cut(batches, k + 1)

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return cut(batches, 1 << 62)  # every copy asks for itself

    asking = short.mapInArrow(asked, _BLOCKS).select(F.col("ids").alias("asked"), F.col("vectors").alias("queries"))
    every = usable.select("id", "vector").mapInArrow(whole, _BLOCKS).select("ids", "vectors")
    completed = ranked(asking.crossJoin(every).mapInArrow(compare, _PAIRS))
    return near_ones.join(short.select(F.col("id").alias("query_id")), "query_id", "left_anti").union(completed)
