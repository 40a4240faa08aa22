"""Which labels have a point near each place, which kinds of places keep company, and where few sites reach most."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import cut_lineage

#: Cells along each side of a cell of the next coarser level.
_PARTS = 4
#: At this level every position is a cell of its own.
_FINEST = 6


def _square(low: Column, high: Column) -> Column:
    return F.greatest(F.lit(0.0), low, high) ** 2


def labels_near(places: DataFrame, labelled: DataFrame, d: float) -> DataFrame:
    """``x, y, label``, once each: the labels with a point at distance ``<= d`` of each position.

    ``places`` holds ``x, y`` and ``labelled`` holds ``label, x, y``.  Points are compared by the boxes around all that
    share a cell: a label is near all of a cell's places, near none, or both cells are divided.  So crowds are settled
    by a few boxes, and only places about ``d`` away from the label's nearest points are looked at closely.
    """
    if d < 0:
        raise ValueError("distance must be >= 0")
    side = max(d * (1 + 1e-6), 1e-7)
    places, labelled = cut_lineage(places.select("x", "y").distinct()), cut_lineage(labelled.select("label", "x", "y").distinct())

    def cell(level: int, *names: str) -> list[Column]:
        at = [F.col(c) if level == _FINEST else F.floor(F.col(c) / side * _PARTS**level).cast("double") for c in "xy"]
        return [c.alias(name) for c, name in zip(at, names, strict=True)]

    def boxes(df: DataFrame, level: int, s: str, wanted: DataFrame, *label: str) -> DataFrame:
        """Boxes around the points of each cell, for those whose coarser cell is still open."""
        above = [f"{s}x", f"{s}y", *label]
        df = df.select("*", *cell(max(level - 1, 0), *above[:2]), *cell(level, f"{s}cx", f"{s}cy"))
        inner = df.join(wanted.select(above).distinct(), above, "left_semi").groupBy(*above, f"{s}cx", f"{s}cy")
        return inner.agg(*[f(c).alias(f"{s}{name}{c}") for c in "xy" for name, f in (("low", F.min), ("high", F.max))])

    around = places.select(*cell(0, "ax", "ay")).distinct()
    for c in "xy":
        around = around.withColumn(f"b{c}", F.explode(F.array(*[F.col(f"a{c}") + i for i in (-1, 0, 1)])))
    still_open = cut_lineage(around.join(labelled.select("label", *cell(0, "bx", "by")).distinct(), ["bx", "by"]))

    gap = sum(_square(F.col(f"alow{c}") - F.col(f"bhigh{c}"), F.col(f"blow{c}") - F.col(f"ahigh{c}")) for c in "xy")
    reach = sum(_square(F.col(f"ahigh{c}") - F.col(f"blow{c}"), F.col(f"bhigh{c}") - F.col(f"alow{c}")) for c in "xy")
    limit = F.lit(float(d) * float(d))
    found = []
    for level in range(_FINEST + 1):
        pairs = still_open.join(boxes(places, level, "a", still_open), ["ax", "ay"])
        pairs = pairs.join(boxes(labelled, level, "b", still_open, "label"), ["bx", "by", "label"]).where(gap <= limit)
        pairs = pairs.select("label", *[F.col(f"{s}c{c}").alias(f"{s}{c}") for s in "ab" for c in "xy"], (reach <= limit).alias("near"))
        settled = F.max("near").over(Window.partitionBy("ax", "ay", "label"))
        pairs = cut_lineage(pairs.withColumn("settled", settled).where(F.col("near") | ~F.col("settled")))
        near = pairs.where("near").select("ax", "ay", "label").distinct()
        found.append(places.select("x", "y", *cell(level, "ax", "ay")).join(near, ["ax", "ay"]).select("x", "y", "label"))
        still_open = pairs.where("not near").drop("near", "settled")
        if still_open.isEmpty():
            break
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def colocation(points: DataFrame, d: float) -> DataFrame:
    """How often points ``x, y, category`` of one category have another within ``d``, against points in general.

    One row for every two categories, those that never meet included: ``category, other, n_pois, n_near, share, lift``.
    """
    counts = cut_lineage(points.groupBy("category", "x", "y").agg(F.count("*").alias("n")))
    near = labels_near(counts, counts.withColumnRenamed("category", "label"), d).withColumnRenamed("label", "other")
    met = counts.join(near, ["x", "y"]).where(F.col("category") != F.col("other")).groupBy("category", "other").agg(F.sum("n").alias("n_near"))
    sizes = cut_lineage(counts.groupBy("category").agg(F.sum("n").alias("n_pois")))
    pairs = sizes.join(sizes.select(F.col("category").alias("other")), F.col("category") != F.col("other"))
    pairs = pairs.join(met, ["category", "other"], "left").fillna(0, ["n_near"])
    usual = pairs.groupBy("other").agg((F.sum("n_near") / F.sum("n_pois")).alias("usual"))
    share = F.col("n_near") / F.col("n_pois")
    return pairs.join(usual, "other").select(
        "category", "other", "n_pois", "n_near", share.alias("share"), (share / F.nullif("usual", F.lit(0.0))).alias("lift"))


def best_sites(reached: DataFrame, k: int) -> list[tuple[int, int, int, int]]:
    """``rank, site, n, n_new`` of at most ``k`` sites, each reaching most of what those before it don't; ties by least site.

    ``reached`` holds ``site, visitor``, once each.  Each choice is one pass over it; only the chosen sites leave the executors.
    """
    if k < 1:
        raise ValueError("k must be >= 1")
    # Dealt anew, as every pass would otherwise read the many small partitions of a union.
    reached = cut_lineage(reached.repartition("visitor", "site"))
    chosen: list[tuple[int, int, int, int]] = []
    while len(chosen) < k:
        known = reached.where(F.col("site").isin([c[1] for c in chosen])).select("visitor").distinct().withColumn("known", F.lit(True))
        counts = reached.join(known, "visitor", "left").groupBy("site").agg(F.count("*").alias("n"), F.count_if(F.col("known").isNull()).alias("n_new"))
        best = counts.where("n_new > 0").orderBy(F.desc("n_new"), "site").first()
        if best is None:
            break
        chosen.append((len(chosen) + 1, *best))
    return chosen
