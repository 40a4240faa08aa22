"""Centroid clustering of vectors in whole numbers, by expressions that run in the JVM.

Components are scaled and rounded down to integers, so sums are exact and don't depend on the order
of rows: equal input gives equal clusters on any cluster.  Each round is one scan with one small
aggregate; only the centroids, a fixed number of short rows, reach Spark's driver.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import cut_lineage

#: Components beyond this size, after scaling, count as this: squared distances then fit 64 bits.
LARGEST = 1 << 26


def _nearest(vector: str, centroids: list[list[int]]) -> Column:
    """``distance`` to and number (``cluster``) of the nearest centroid; ties go to the smaller number.

    The squared distance of x and c is x.x + (1, x).(c.c, -2c), which takes one product per component.
    """
    rows = [[sum(x * x for x in c), *(-2 * x for x in c)] for c in centroids]
    literal = F.from_json(F.lit(json.dumps(rows)), "array<array<bigint>>")  # becomes one literal when the query is planned

    def dot(a: Column, b: Column) -> Column:
        return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0).cast("long"), lambda total, x: total + x)

    with_one = F.concat(F.array(F.lit(1).cast("long")), vector)
    best = F.array_min(F.transform(literal, lambda c, i: F.struct(dot(with_one, c).alias("rest"), i.alias("cluster"))))
    return F.struct((dot(F.col(vector), F.col(vector)) + best["rest"]).alias("distance"), best["cluster"].alias("cluster"))


def cluster_vectors(
    df: DataFrame, key: str = "vec_id", vector: str = "embedding", size: int = 64, clusters: int = 40, rounds: int = 5,
    scale: int = 256, seed: int = 2,
) -> DataFrame:
    """Assign every vector to one of ``clusters`` centroids after ``rounds`` rounds of Lloyd's algorithm.

    Returns the key, ``cluster``, ``distance`` (squared), ``cluster_inertia`` and ``inertia`` (distance
    summed over the cluster and over all rows) and ``centroid``, the final one of the cluster.  A component x counts
    as floor(``scale`` * x).  Vectors with another number of components than ``size``, or with null or non-finite
    ones, take no part.  The first centroids are the vectors whose ``seed:key`` has the smallest SHA-256; of
    equal keys the smaller vector comes first, and null keys come last.  Repeated rows count
    as often as they occur.  With fewer vectors than ``clusters`` there are as many centroids as vectors.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(
        vector, lambda x: F.floor(F.greatest(F.lit(-float(LARGEST)), F.least(F.lit(float(LARGEST)), x.cast("double") * scale))))
    rows = df.where((F.size(vector) == size) & finite).select(F.col(key).alias(key), whole.alias("_vector"))
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")), 256)
    first = rows.orderBy(draw.asc_nulls_last(), "_vector").limit(clusters).select("_vector").collect()
    centroids = [r[0] for r in first]
    if not centroids:
        centroids = [[0] * size]
    for _ in range(rounds):
        found = rows.select("_vector", _nearest("_vector", centroids)["cluster"].alias("cluster"))
        sums = found.groupBy("cluster").agg(F.count("*"), *[F.sum(F.get("_vector", F.lit(i))) for i in range(size)])
        for cluster, count, *totals in sums.collect():
            centroids[cluster] = [total // count for total in totals]
    assigned = cut_lineage(rows.select(key, _nearest("_vector", centroids).alias("_near")).select(key, "_near.cluster", "_near.distance"))
    inertias = assigned.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia"))
    total = dict(inertias.collect())
    finals = df.sparkSession.createDataFrame(
        [(i, total.get(i), sum(v or 0 for v in total.values()), c) for i, c in enumerate(centroids)],
        "cluster int, cluster_inertia bigint, inertia bigint, centroid array<bigint>",
    )
    return assigned.join(F.broadcast(finals), "cluster").select(
        key, "cluster", "distance", "cluster_inertia", "inertia", "centroid")
