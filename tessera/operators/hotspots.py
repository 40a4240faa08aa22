"""Hot spots in space and time by the Getis-Ord Gi* score."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import cut_lineage


def hot_spots(cells: DataFrame, keys: list[str], count: str) -> DataFrame:
    """Add ``z``: how far the counts around each cell stand out from the average of all cells.

    A cell's block holds the existing cells whose integer ``keys`` each differ by at most 1 from its own.  Each cell
    hands its count to the 3 ** n cells around it, and these are added up before they are shuffled.
    ``z`` is null where all counts are equal or the block is the whole table.
    """
    cells = cut_lineage(cells)
    total = F.struct(F.count("*").alias("n"), F.avg(count).alias("mean"), F.avg(F.col(count).cast("double") * F.col(count)).alias("squares"))
    n, mean, squares = cells.agg(total).first()[0]
    if not n:
        return cells.withColumn("z", F.lit(None).cast("double"))
    spread = max(squares - mean * mean, 0.0) ** 0.5
    around = cells.select(*keys, count)
    for key in keys:
        around = around.withColumn(key, F.explode(F.sequence(F.col(key) - 1, F.col(key) + 1)))
    blocks = around.groupBy(*keys).agg(F.count("*").alias("_w"), F.sum(count).alias("_b"))
    w = F.col("_w").cast("double")
    divisor = spread * F.sqrt((n * w - w * w) / max(n - 1, 1))
    z = F.when(divisor > 0, (F.col("_b") - mean * w) / F.nullif(divisor, F.lit(0.0)))
    return cells.join(blocks, keys).withColumn("z", z).drop("_w", "_b")
