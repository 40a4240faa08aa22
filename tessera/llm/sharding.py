"""Deal documents to shards in uniformly shuffled order, with exact shard sizes.

A uniform shuffle over many machines needs no global sort: it is enough to draw how many rows go
from each part of the input to each part of the output (a hypergeometric communication matrix),
to permute each input part locally, to exchange the rows, and to permute each output part again.
As the matrix fixes the size of every output part in advance, each row's place follows from its
rank in its part.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Input parts, and output parts in all shards together.
PARTS = 256


def draw_hypergeometric(rng: np.random.Generator, good: int, bad: int, drawn: int) -> int:
    """How many of ``drawn`` items taken from ``good + bad`` are good, for populations of any size.

    Inverts the distribution around its mode: neighbouring probabilities have a simple ratio, and
    beyond twelve standard deviations nothing is left to double precision.
    """
    total = good + bad
    least, most = max(0, drawn - bad), min(good, drawn)
    if least == most:
        return least
    share = good / total
    spread = (drawn * share * (1 - share) * (total - drawn) / max(1, total - 1)) ** 0.5
    mode = min(most, max(least, int((drawn + 1) * ((good + 1) / (total + 2)))))
    reach = int(12 * spread) + 12
    k = np.arange(max(least, mode - reach), min(most, mode + reach), dtype=float)
    steps = np.log(good - k) + np.log(drawn - k) - np.log(k + 1) - np.log(bad - drawn + k + 1)
    chance = np.concatenate([[0.0], np.cumsum(steps)])
    chance = np.cumsum(np.exp(chance - chance.max()))
    return int(max(least, mode - reach) + np.searchsorted(chance, rng.random() * chance[-1], side="right"))


def communication_matrix(sent: list[int], received: list[int], seed: int) -> list[list[int]]:
    """Rows that each input part sends to each output part, as a uniform shuffle would have it."""
    rng = np.random.default_rng(seed)
    left, matrix = list(received), []
    for rows in sent:
        line, room = [], sum(left)
        for i, free in enumerate(left):
            n = draw_hypergeometric(rng, free, room - free, rows)
            line.append(n)
            room -= free
            rows -= n
            left[i] -= n
        matrix.append(line)
    return matrix


def _even(total: int, parts: int) -> list[int]:
    return [total // parts + (i < total % parts) for i in range(parts)]


def shard_rows(df: DataFrame, shards: int, key: str = "doc_id", seed: int = 11) -> DataFrame:
    """Add ``shard`` (0 to ``shards - 1``) and ``slot`` (gapless from 0 within the shard) to every row.

    Shard sizes differ by one row at most.  The order depends on the rows and the seed only, so
    reruns agree; rows that are equal in all columns are interchangeable, and a null key is a key
    like any other.  ``df`` should carry only the columns needed, as all of them are exchanged twice.
    An empty table stays empty.
    """
    parted = F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(PARTS))
    counts = dict(df.select(key).groupBy(parted.alias("p")).count().collect())
    sizes = _even(sum(counts.values()), shards)
    lanes = max(1, PARTS // shards)
    cells = [rows for size in sizes for rows in _even(size, lanes)]
    starts = [start for size in sizes for start in np.cumsum([0, *_even(size, lanes)[:-1]]).tolist()]
    matrix = communication_matrix([counts.get(p, 0) for p in range(PARTS)], cells, seed)
    upto = [np.cumsum(line).tolist() for line in matrix]

    # One row holds both tables, PARTS rows and columns at most: as a JSON text they need no Python on executors.
    spark = df.sparkSession
    plan = spark.range(1).select(
        F.posexplode(F.from_json(F.lit(json.dumps(upto)), "array<array<bigint>>")).alias("_part", "_upto")
    )
    everything = F.struct(*[df[c] for c in df.columns])
    shuffled = F.xxhash64(everything, F.lit(seed + 1))
    first = Window.partitionBy("_part").orderBy("_order", *[F.col(f"_row.`{c}`") for c in df.columns])
    sent = (
        df.select(parted.cast("int").alias("_part"), shuffled.alias("_order"), everything.alias("_row"))
        .withColumn("_rank", F.row_number().over(first))
        .join(F.broadcast(plan), "_part")
        .withColumn("_cell", F.size(F.filter("_upto", lambda n: n < F.col("_rank"))))
    )
    again = F.xxhash64("_row", F.lit(seed + 2))
    second = Window.partitionBy("_cell").orderBy(again, *[F.col(f"_row.`{c}`") for c in df.columns])
    begin = F.element_at(F.from_json(F.lit(json.dumps(starts)), "array<bigint>"), F.col("_cell") + 1)
    return sent.select("_cell", "_row").select(
        "_row.*",
        F.floor(F.col("_cell") / lanes).cast("int").alias("shard"),
        (begin + F.row_number().over(second) - 1).alias("slot"),
    )
