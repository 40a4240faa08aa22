"""Mix sources of documents to target weights by weighted fair queueing.

Each source queues its documents in shuffled order, again and again up to a number of passes.  A
copy's virtual finish time is the number of words its source has delivered so far, divided by the
source's target.  All copies are then ordered by virtual time and the order is cut where the total
budget is reached, at which point every source has delivered its target to within one document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import cut_lineage

#: Runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Parts that a source's queue, and the whole virtual time, are cut into for running totals.
PARTS = 1024


def word_count(text: str) -> Column:
    """Number of words in a text column; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def fair_targets(sources: DataFrame, passes: int) -> DataFrame:
    """Add ``target`` to a table of sources with their ``source_size`` and ``weight``.

    The targets add up to the size of all sources.  They follow the weights, except that none
    exceeds ``passes`` times its source; what is cut off goes to the others by weight, until none
    is above.  That level is found in one go: ordered by the level at which they fill up, the
    sources before the break are full and the others share the rest.  The table has one row for
    each source and is ordered as a whole.
    """
    most = F.col("source_size") * passes
    order = Window.orderBy(most / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    full = F.coalesce(F.sum(most).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sharing = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    levels = sources.withColumn("level", (F.sum("source_size").over(everything) - full) / sharing)
    fits = F.when(F.col("level") * F.col("weight") <= most, F.col("level"))
    level = F.coalesce(F.max(fits).over(everything), F.lit(float("inf")))
    return levels.withColumn("target", F.least(most.cast("double"), F.col("weight") * level)).drop("level")


def mix_sources(
    df: DataFrame, weights: list[float], key: str = "doc_id", text: str = "text", source: str = "source",
    passes: int = 3, seed: int = 7,
) -> DataFrame:
    """How often the mix takes each document, and how many words that makes.

    ``weights`` are dealt to the sources in code-point order, null last, over and over.  Returns one
    row per row of ``df``: the key, ``size`` (words; a null text has none), ``source_size`` and
    ``target`` of its source, ``virtual_time`` of its first copy, ``copies`` (0 to ``passes``) and
    ``taken`` (``size`` times ``copies``).

    Documents are taken whole.  One counts from the moment that half of it is delivered, so a
    source ends within about half a document of its target.  The shuffle depends on key and seed
    only, so reruns agree; equal rows are taken alike.  Where no document has a word, none is taken.
    """
    sized = cut_lineage(
        df.select(F.col(key).alias("id"), F.col(source).alias("source"), word_count(text).alias("size"))
        .withColumn("shuffled", F.xxhash64("id", F.lit(seed)))
        .withColumn("part", F.pmod("shuffled", F.lit(PARTS)))
    )
    # Queues are added up in parts, so that no source is put in order by one task.
    parts = sized.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    sources = parts.groupBy("source").agg(F.sum("part_size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    targets = fair_targets(sources.withColumn("weight", weight), passes)
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.withColumn("earlier", F.coalesce(F.sum("part_size").over(earlier), F.lit(0)))
    offsets = _join_null_safe(offsets, targets, ["source"]).drop("part_size", "weight")

    within = Window.partitionBy("source", "part").orderBy("shuffled", "id", "size")
    queue = _join_null_safe(sized, offsets, ["source", "part"]).withColumn(
        "delivered", F.col("earlier") + F.sum("size").over(within) - F.col("size") / 2
    )
    queue = cut_lineage(queue.select("id", "size", "source_size", "target", "delivered"))

    def time_of(turn: Column) -> Column:
        return (turn * F.col("source_size") + F.col("delivered")) / F.nullif("target", F.lit(0.0))

    turns = F.sequence(F.lit(0), F.lit(passes - 1))
    copies = queue.select("size", F.explode(F.transform(turns, time_of)).alias("time")).where("time is not null")
    end = _end_of_budget(copies, F.col("time"), queue)
    taken = F.size(F.filter(turns, lambda turn: time_of(turn) <= end))
    return queue.select(
        F.col("id").alias(key), "size", "source_size", "target", time_of(F.lit(0)).alias("virtual_time"),
        taken.alias("copies"), (taken * F.col("size")).cast("long").alias("taken"),
    )


def _end_of_budget(copies: DataFrame, time: Column, queue: DataFrame) -> float:
    """The virtual time at which the words of all copies, in order of time, reach the size of all documents."""
    budget = queue.agg(F.sum("size")).first()[0]
    if not budget:
        return -1.0
    # Ranges of virtual time hold about equal numbers of words; only the one that is cut is put in order.
    ranged = copies.withColumn("range", F.floor(time * PARTS))
    upto = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, 0)
    sums = ranged.groupBy("range").agg(F.sum("size").alias("words")).withColumn("upto", F.sum("words").over(upto))
    cut = sums.where(F.col("upto") >= budget).orderBy("range").first()
    before = cut["upto"] - cut["words"]
    running = F.sum("size").over(Window.orderBy("time").rangeBetween(Window.unboundedPreceding, 0))
    last = ranged.where(F.col("range") == cut["range"]).withColumn("upto", running)
    found = last.where(F.col("upto") - F.col("size") / 2 <= budget - before).agg(F.max("time")).first()[0]
    return cut["range"] / PARTS if found is None else found


def _join_null_safe(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
    right = right.withColumnsRenamed({c: f"_{c}" for c in on})
    return left.join(right, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in on]).drop(*[f"_{c}" for c in on])
