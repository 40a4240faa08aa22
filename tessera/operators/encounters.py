"""Pairs of moving things that come near each other at about the same time, counted without listing every meeting."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import LongType

# Ship this module's code with the UDF, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Time slots that share a join key.
_SLOTS = 8


@pandas_udf(LongType())
def _pairs_within(earlier: pd.Series, later: pd.Series, most: pd.Series) -> pd.Series:
    """Pairs of an earlier and a later time at most ``most`` apart; null where there are no times."""
    return pd.Series([
        None if a is None else int(np.searchsorted(np.sort(b), np.asarray(a) + t, "right").sum())
        for a, b, t in zip(earlier, later, most, strict=True)
    ], dtype="Int64")


def encounters(fixes: DataFrame, d: float, seconds: float) -> DataFrame:
    """``left_id, right_id, n_meetings, first_at, last_at`` for pairs of devices that met.

    ``fixes`` has ``device_id, observed_at, lon, lat``.  Two fixes meet when they are at most ``d`` apart and
    at most ``seconds`` apart in time.  Fixes of one device at one place within a time slot travel as one row; such stays in one
    slot all meet, and of two in neighbouring slots only their times need to be compared.  A device that
    reports its parking place a thousand times thus makes a few rows, and its meetings are multiplied out, not listed.
    """
    if d < 0 or seconds < 0:
        raise ValueError("distance and time must be >= 0")
    apart = round(seconds * 1_000_000)
    width = max(apart, 1)
    side = max(4.0 * d, 1e-4)
    reach = d * (1 + 1e-12) + 1e-12

    stays = fixes.select("device_id", "lon", "lat", F.unix_micros("observed_at").alias("at")).withColumn(
        "slot", F.floor(F.col("at") / width)
    ).groupBy("device_id", "lon", "lat", "slot").agg(
        F.count("*").alias("n"), F.min("at").alias("first"), F.max("at").alias("last"), F.collect_list("at").alias("times"))

    def cell(v: Column) -> Column:
        return F.floor(v / side)

    def named(side_name: str) -> list[Column]:
        return [F.col(c).alias(f"{side_name}_{c}") for c in stays.columns]

    left = stays.select(*named("l"), cell(F.col("lon")).alias("cx"), cell(F.col("lat")).alias("cy"), F.floor(F.col("slot") / _SLOTS).alias("span"))
    right = stays.select(*named("r"))
    for name, low, high in (
        ("cx", cell(F.col("r_lon") - reach), cell(F.col("r_lon") + reach)),
        ("cy", cell(F.col("r_lat") - reach), cell(F.col("r_lat") + reach)),
        ("span", F.floor((F.col("r_slot") - 1) / _SLOTS), F.floor((F.col("r_slot") + 1) / _SLOTS)),
    ):
        right = right.withColumn(name, F.explode(F.sequence(low, high)))
    near = (F.col("l_lon") - F.col("r_lon")) ** 2 + (F.col("l_lat") - F.col("r_lat")) ** 2 <= F.lit(float(d) * float(d))
    pairs = left.join(right, ["cx", "cy", "span"]).where(
        (F.col("l_device_id") < F.col("r_device_id")) & near & (F.abs(F.col("l_slot") - F.col("r_slot")) <= 1))

    # a is the earlier stay and b the later one.
    swap = F.col("l_slot") > F.col("r_slot")
    stay = ["n", "first", "last", "times"]
    a, b = (F.when(swap == order, F.struct(*[F.col(f"r_{c}").alias(c) for c in stay])).otherwise(
        F.struct(*[F.col(f"l_{c}").alias(c) for c in stay])) for order in (True, False))
    pairs = pairs.select(
        F.col("l_device_id").alias("left_id"), F.col("r_device_id").alias("right_id"), (F.col("l_slot") == F.col("r_slot")).alias("together"),
        a.alias("a"), b.alias("b"),
    ).where(F.col("together") | (F.col("b.first") - F.col("a.last") <= apart))
    every = F.col("together") | (F.col("b.last") - F.col("a.first") <= apart)
    some = _pairs_within(F.when(~every, F.col("a.times")), F.when(~every, F.col("b.times")), F.lit(apart))
    # Only times with a partner count for the first and last moment.
    first = F.when(every, F.least("a.first", "b.first")).otherwise(
        F.array_min(F.filter("a.times", lambda t: t >= F.col("b.first") - apart)))
    last = F.when(every, F.greatest("a.last", "b.last")).otherwise(
        F.array_max(F.filter("b.times", lambda t: t <= F.col("a.last") + apart)))
    met = pairs.select("left_id", "right_id", F.coalesce(some, F.col("a.n") * F.col("b.n")).alias("n"), first.alias("first"), last.alias("last"))
    return met.groupBy("left_id", "right_id").agg(
        F.sum("n").alias("n_meetings"), F.timestamp_micros(F.min("first")).alias("first_at"), F.timestamp_micros(F.max("last")).alias("last_at"))
