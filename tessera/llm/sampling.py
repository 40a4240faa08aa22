"""Bounded samples of labelled rows, for models that are fitted in one place."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F


def bounded_sample(df: DataFrame, label: str, per_label: int, order: Column) -> list[Row]:
    """At most ``per_label`` rows for each value of ``label``, those that come first by the hash ``order``.

    ``order`` is a 64-bit hash, so which rows are taken depends on the rows alone.  The rows of each
    label are counted first; then only about as many rows as needed leave the executors.  Rows of one label with the same
    hash, such as repeated ids, count as one example, so they can't flood the sample.
    """
    counts = {r[0]: r[1] for r in df.groupBy(label).count().collect()}
    share = F.lit(None).cast("double")
    for value, n in counts.items():
        share = F.when(F.col(label).eqNullSafe(F.lit(value)), min(1.0, 1.2 * (per_label + 50) / n)).otherwise(share)
    place = F.shiftrightunsigned(order, 11) / float(1 << 53)
    near = df.withColumn("_place", place).where(F.col("_place") <= share).dropDuplicates([label, "_place"])
    taken: dict = {}
    for row in sorted(near.collect(), key=lambda r: r["_place"]):
        rows = taken.setdefault(row[label], [])
        if len(rows) < per_label:
            rows.append(row)
    return [row for rows in taken.values() for row in rows]
