"""Exact spatial joins in blocks: shapes that share a cell meet in one task, and each shape travels once per block.

A candidate pair costs no row and no copy of its shapes.  Crowded cells are divided into blocks of bounded size, and
small blocks are put together, so that tasks have similar work however the shapes are spread.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.geometry import flat_edges, part_sizes
from tessera.functions.pairs import compare
from tessera.operators.grid import DEFAULT_CAP, DEFAULT_FACTOR, DEFAULT_LEVELS, DEFAULT_SIDE, cell_rows, own_level, room
from tessera.session import cut_lineage, parsed_once

#: Shapes of either side in a block: fewer where there would be too few blocks to keep all tasks busy.
_SHAPES, _FEW_SHAPES = 4096, 256
#: Shapes, and pairs of shapes, that are put together in one group of blocks.
_GROUP_SHAPES, _GROUP_PAIRS = 1 << 14, 1 << 24
_BOX = {"_x0": "xmin", "_y0": "ymin", "_x1": "xmax", "_y1": "ymax"}
_CELL = ["_lv", "_tag", "_cx", "_cy"]


def _packed(df: DataFrame, margin: float, side: float) -> DataFrame:
    """Shapes as flat arrays, written once and read for counting and for comparing."""
    g = F.col("g")
    m = F.col("margin") if "margin" in df.columns else F.lit(float(margin))
    flat = df.select("id", *[g[c].alias(x) for x, c in _BOX.items()], room(m).alias("_m"), flat_edges(g).alias("edges"), part_sizes(g).alias("sizes"))
    flat = flat.where(F.col("_x0").isNotNull() & F.col("_y0").isNotNull())
    return parsed_once(flat.withColumn("_own", own_level(side, DEFAULT_LEVELS, DEFAULT_FACTOR, DEFAULT_CAP)))


def block_join(
    left: DataFrame, right: DataFrame, work: Callable, values: str = "", margin: float = 0.0, side: float = DEFAULT_SIDE
) -> DataFrame:
    """What ``work`` (see ``tessera.functions.pairs``) finds among pairs whose extents meet, the left one grown by a margin.

    ``left`` and ``right`` hold ``id`` and ``g``; a column ``margin`` of ``left`` goes before the argument.  Returns ``l_id, r_id``
    and the column that ``values`` declares.  With ``n long`` the pairs are counted: ``l_id, n``, to be summed.
    """
    spark = left.sparkSession
    packed = _packed(left, margin, side)
    # A layer joined with itself is parsed and written once.
    alike = right is left and not margin and "margin" not in left.columns
    sides = packed, packed if alike else _packed(right, 0.0, side)

    def cells(df: DataFrame, visits: bool) -> DataFrame:
        return cell_rows(df, visits, side, DEFAULT_LEVELS, DEFAULT_FACTOR)

    counts = [cells(df.drop("edges", "sizes"), n == "a").groupBy(_CELL).agg(F.count("*").alias(n)) for df, n in zip(sides, "ab", strict=True)]
    blocks = cut_lineage(counts[0].join(counts[1], _CELL))
    n_tasks = max(2 * spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    pairs = blocks.agg(F.sum(F.col("a").cast("double") * F.col("b"))).first()[0] or 0.0
    most = min(_SHAPES, max(_FEW_SHAPES, int((pairs / (8 * n_tasks)) ** 0.5)))
    for n in "ab":
        blocks = blocks.withColumn(f"{n}_cuts", F.ceil(F.col(n) / most))
        blocks = blocks.withColumn(f"{n}_cut", F.explode(F.sequence(F.lit(0), F.col(f"{n}_cuts") - 1)))
    blocks = cut_lineage(blocks.withColumn("block", F.monotonically_increasing_id()))
    a, b = F.col("a") / F.col("a_cuts"), F.col("b") / F.col("b_cuts")
    shapes, pairs = blocks.agg(F.coalesce(F.sum(a + b), F.lit(0.0)), F.coalesce(F.sum(a * b), F.lit(0.0))).first()
    n_groups = max(4 * n_tasks, int(shapes / _GROUP_SHAPES), int(pairs / _GROUP_PAIRS))

    def dealt(df: DataFrame, n: str) -> DataFrame:
        at = blocks.select(*_CELL, f"{n}_cut", f"{n}_cuts", "block")
        rows = cells(df, n == "a").join(at, _CELL).where(F.pmod(F.xxhash64(*_BOX, "id"), F.col(f"{n}_cuts")) == F.col(f"{n}_cut"))
        rows = rows.withColumn("group", F.pmod(F.xxhash64("block"), F.lit(n_groups)))
        kept = {c: c for c in ["group", "block", "id", "edges", "sizes"] + (["_m", "_lv", "_cx", "_cy"] if n == "a" else [])} | _BOX
        # Named anew: both sides hold columns of the same table of blocks.
        return rows.select([F.col(c).alias(name) for c, name in kept.items()]).repartition(n_tasks, "group").groupBy("group")

    ids = [f"{s}_id {df.schema['id'].dataType.simpleString()}" for s, df in zip("lr", sides, strict=True)]
    schema = [ids[0], values] if values.startswith("n ") else [*ids, values] if values else ids
    task = compare(work, [c.split()[0] for c in schema], side, DEFAULT_FACTOR)
    return dealt(sides[0], "a").cogroup(dealt(sides[1], "b")).applyInArrow(task, ", ".join(schema))
