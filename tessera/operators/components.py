"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import cut_lineage


def _pull_up(edges: DataFrame) -> DataFrame:
    """Tie each node's larger neighbours to the smallest node among itself and its neighbours."""
    both = edges.union(edges.select("b", "a")).toDF("node", "other")
    lowest = both.groupBy("node").agg(F.min("other").alias("low")).select("node", F.least("node", "low").alias("low"))
    return both.join(lowest, "node").where("other > node").select(F.col("other").alias("a"), F.col("low").alias("b"))


def _gather(edges: DataFrame) -> DataFrame:
    """Tie each node, and its smaller neighbours, to the smallest of these."""
    lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(lowest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(lowest.toDF("a", "b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``root``: every node that has a link, and its component's smallest node.

    ``links`` has two comparable id columns; direction, repeats and links of a node to itself
    don't matter.  Edges are rewired towards smaller nodes until each component is a star around
    its smallest one, which takes a number of passes logarithmic in its width.  Each pass is joins and
    partial aggregates on edge tables no larger than the first, checkpointed so that a lost
    executor costs one pass at most.
    """
    a, b = links.columns
    edges = cut_lineage(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
        .distinct()
    )
    mark = F.struct(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    before = edges.agg(mark).first()[0]
    while before[0]:
        edges = cut_lineage(_gather(_pull_up(edges)))
        after = edges.agg(mark).first()[0]
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )
