"""Density clusters of points: centres of any shape, their border, and noise."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.components import connected_components
from tessera.session import cut_lineage

#: Cells per side into which a cell is divided to choose points that speak for it.
_PARTS = 4


def _near(a: str, b: str, eps: float) -> Column:
    return _dist2(a, b) <= F.lit(eps * eps)


def _dist2(a: str, b: str) -> Column:
    return (F.col(f"{a}.x") - F.col(f"{b}.x")) ** 2 + (F.col(f"{a}.y") - F.col(f"{b}.y")) ** 2


def _around(points: DataFrame) -> DataFrame:
    """One row for each cell that can hold a neighbour, with the point as ``p``."""
    cells = points.select(F.struct("*").alias("p"))
    for c in ("cx", "cy"):
        cells = cells.withColumn(c, F.explode(F.sequence(F.col(f"p.{c}") - 2, F.col(f"p.{c}") + 2)))
    return cells


def density_clusters(points: DataFrame, eps: float, min_points: int) -> DataFrame:
    """``id, role, cluster_id`` for points ``id, x, y``.

    A point with at least ``min_points`` points within ``eps``, itself included, is 'core'; core points within ``eps`` of
    each other share a cluster, named by its least core id.  Other points near a core point are 'border' and join the
    nearest one, ties by id; the rest is 'noise' and has no cluster.

    All points of a grid cell whose diagonal is ``eps`` are neighbours, so a crowded cell is a core by its count
    alone and its pairs are never listed.  Points of other cells, fewer than ``min_points`` in each, look around.  Cells
    are linked through a few points that speak for them; only cells still apart after that are compared in full.
    """
    if eps <= 0 or min_points < 1:
        raise ValueError("eps must be > 0 and min_points >= 1")
    side = eps / 2**0.5 * (1 - 1e-9)
    points = cut_lineage(points.select("id", "x", "y", F.floor(F.col("x") / side).alias("cx"), F.floor(F.col("y") / side).alias("cy")))
    cells = points.groupBy("cx", "cy").agg(F.count("*").alias("n"))
    placed = points.join(cells, ["cx", "cy"])
    loose = placed.where(F.col("n") < min_points).drop("n")
    # Equal positions are counted once, with their number.
    places = points.groupBy("cx", "cy", "x", "y").agg(F.count("*").alias("n")).select("cx", "cy", F.struct("x", "y", "n").alias("q"))
    busy = _around(loose).join(places, ["cx", "cy"]).where(_near("p", "q", eps)).groupBy("p.id").agg(F.sum("q.n").alias("n"))
    sociable = loose.join(busy.where(F.col("n") >= min_points).select("id"), "id", "left_semi")
    core = cut_lineage(placed.where(F.col("n") >= min_points).select(points.columns).union(sociable.select(points.columns)))

    def node(c: str = "") -> Column:
        return F.struct(F.col(f"{c}cx").alias("cx"), F.col(f"{c}cy").alias("cy"))

    def links(some: DataFrame, others: DataFrame) -> DataFrame:
        """Neighbouring cells with points within reach."""
        q = others.select("cx", "cy", F.struct(*others.columns).alias("q"))
        pairs = _around(some).join(q, ["cx", "cy"]).where((node("p.") < node("q.")) & _near("p", "q", eps))
        return pairs.select(node("p.").alias("a"), node("q.").alias("b")).distinct()

    def grouped(found: DataFrame) -> DataFrame:
        """Every cell with core points and the group of cells that it is linked to."""
        roots = connected_components(found).select(F.col("node.cx").alias("cx"), F.col("node.cy").alias("cy"), "root")
        return core.select("cx", "cy").distinct().join(roots, ["cx", "cy"], "left").select("cx", "cy", F.coalesce("root", node()).alias("root"))

    spot = [F.floor(F.col(c) * _PARTS / side) for c in ("x", "y")]
    speakers = core.groupBy("cx", "cy", *spot).agg(F.min(F.struct("x", "y")).alias("v")).select("cx", "cy", "v.*")
    first = cut_lineage(links(speakers, speakers))
    groups = cut_lineage(grouped(first))
    # Neighbouring cells of different groups: their distinct positions are compared.
    others = groups.select("cx", "cy", F.col("root").alias("other"))
    apart = _around(groups).join(others, ["cx", "cy"]).where(F.col("p.root") != F.col("other")).select("p.cx", "p.cy").distinct()
    open_ones = core.join(apart, ["cx", "cy"], "left_semi").select("cx", "cy", "x", "y").distinct().join(groups, ["cx", "cy"])
    q = open_ones.select("cx", "cy", F.struct(*open_ones.columns).alias("q"))
    missed = _around(open_ones).join(q, ["cx", "cy"]).where((F.col("p.root") < F.col("q.root")) & _near("p", "q", eps))
    missed = missed.select(node("p.").alias("a"), node("q.").alias("b")).distinct()
    groups = cut_lineage(grouped(first.union(missed)))

    members = core.join(groups, ["cx", "cy"])
    names = members.groupBy("root").agg(F.min("id").alias("cluster_id"))
    cell_names = cut_lineage(groups.join(names, "root").select("cx", "cy", "cluster_id"))
    core_named = core.join(cell_names, ["cx", "cy"])
    rest = loose.join(core.select("id"), "id", "left_anti")
    q = core_named.select("cx", "cy", F.struct("id", "x", "y", "cluster_id").alias("q"))
    touching = _around(rest.select(points.columns)).join(q, ["cx", "cy"]).where(_near("p", "q", eps))
    nearest = touching.groupBy("p.id").agg(F.min(F.struct(_dist2("p", "q").alias("dist2"), "q.id", "q.cluster_id")).alias("near"))
    others = rest.select("id").join(nearest, "id", "left").select(
        "id", F.when(F.col("near").isNull(), "noise").otherwise("border").alias("role"), F.col("near.cluster_id").alias("cluster_id"))
    return core_named.select("id", F.lit("core").alias("role"), "cluster_id").union(others)
