"""Per-device track measures over ordered fixes.

Consecutive-fix measures need the fixes of one device and day in time order.  A window
``partitionBy(device, day)`` would put a whole device-day into one task, and a single
busy device can hold a large share of all fixes.  Instead the fixes are range
partitioned on the full sort key, so a hot device-day is cut across several tasks; each
task walks its sorted slice once (Arrow batches, numpy) and emits one partial per
device-day it saw: fix count, inner distance and its first and last fix.  The partials
of one device-day (at most one per task) are stitched in task order by a grouped
aggregate, adding the step between one slice's last fix and the next slice's first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import cut_lineage

ORDER = ["device_id", "day", "observed_at", "point_id"]

PARTIAL_SCHEMA = (
    "device_id long, day date, slice long, n long, dist double, first_at timestamp, last_at timestamp, "
    "first_x double, first_y double, last_x double, last_y double"
)


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def _slice_groups(pdf: pd.DataFrame) -> pd.DataFrame:
    """Per device-day summary of one sorted batch."""
    dev = pdf["device_id"].to_numpy()
    day = pdf["day"].to_numpy()
    x = pdf["lon"].to_numpy(dtype="float64")
    y = pdf["lat"].to_numpy(dtype="float64")
    new = np.ones(len(pdf), dtype=bool)
    new[1:] = (dev[1:] != dev[:-1]) | (day[1:] != day[:-1])
    step = np.zeros(len(pdf))
    step[1:] = np.hypot(x[1:] - x[:-1], y[1:] - y[:-1])
    step[new] = 0.0
    gid = np.cumsum(new) - 1
    starts = np.flatnonzero(new)
    ends = np.append(starts[1:], len(pdf)) - 1
    return pd.DataFrame({
        "device_id": dev[starts],
        "day": day[starts],
        "n": np.bincount(gid).astype("int64"),
        "dist": np.bincount(gid, weights=step),
        "first_at": pdf["observed_at"].to_numpy()[starts],
        "last_at": pdf["observed_at"].to_numpy()[ends],
        "first_x": x[starts], "first_y": y[starts], "last_x": x[ends], "last_y": y[ends],
    })


def _merge(a: dict, b: dict) -> dict:
    """Join two summaries of one device-day, ``a`` before ``b``."""
    gap = float(np.hypot(b["first_x"] - a["last_x"], b["first_y"] - a["last_y"]))
    out = dict(a)
    out.update(n=a["n"] + b["n"], dist=a["dist"] + b["dist"] + gap,
               last_at=b["last_at"], last_x=b["last_x"], last_y=b["last_y"])
    return out


def _partials(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    part = TaskContext.get().partitionId()
    carry: dict | None = None
    for pdf in batches:
        if pdf.empty:
            continue
        rows = _slice_groups(pdf).to_dict("records")
        if carry is not None:
            if (rows[0]["device_id"], rows[0]["day"]) == (carry["device_id"], carry["day"]):
                rows[0] = _merge(carry, rows[0])
            else:
                rows.insert(0, carry)
        carry = rows.pop()
        if rows:
            yield pd.DataFrame(rows).assign(slice=part)
    if carry is not None:
        yield pd.DataFrame([carry]).assign(slice=part)


def daily_distance(fixes: DataFrame) -> DataFrame:
    """``device_id, day, n_fixes, distance, first_at, last_at`` from one row per fix.

    ``fixes`` holds ``point_id, device_id, observed_at, lon, lat``; the day is the UTC
    date of ``observed_at`` and fixes are ordered by ``(observed_at, point_id)``.
    """
    df = fixes.select("device_id", utc_day(F.col("observed_at")).alias("day"), "observed_at", "point_id", "lon", "lat")
    ordered = df.repartitionByRange(*ORDER).sortWithinPartitions(*ORDER)
    cols = PARTIAL_SCHEMA.split(", ")
    parts = ordered.mapInPandas(_partials, PARTIAL_SCHEMA).select(*[c.split(" ")[0] for c in cols])
    per = parts.groupBy("device_id", "day").agg(
        F.sort_array(F.collect_list(F.struct("slice", "dist", "first_x", "first_y", "last_x", "last_y"))).alias("p"),
        F.sum("n").alias("n_fixes"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
    )
    k = F.size("p")
    gaps = F.zip_with(
        F.slice("p", 1, k - 1), F.slice("p", 2, k - 1),
        lambda a, b: F.sqrt((b["first_x"] - a["last_x"]) ** 2 + (b["first_y"] - a["last_y"]) ** 2),
    )
    inner = F.aggregate(F.col("p"), F.lit(0.0), lambda acc, s: acc + s["dist"])
    total = F.aggregate(gaps, inner, lambda acc, g: acc + g)
    return per.select("device_id", "day", "n_fixes", total.alias("distance"), "first_at", "last_at")


def numbered(df: DataFrame, order: list[str]) -> DataFrame:
    """Add ``pos``, the gapless position of every row in the given order, counted from 0.

    Rows are range partitioned and numbered within their partition; each partition then starts where
    the ones before it end.  No task handles more than one range, however the rows are spread.
    """
    local = F.monotonically_increasing_id()  # partition number above 33 bits of row number
    rows = cut_lineage(df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", local))
    rows = rows.withColumn("_part", F.shiftright("_at", 33))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("_part").agg(F.count("*").alias("_n")).select(
        "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    row = F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    return rows.join(starts, "_part").withColumn("pos", F.col("_start") + row).drop("_at", "_part", "_start")


def runs(hits: DataFrame, keys: list[str], block: int = 1 << 16) -> DataFrame:
    """Maximal runs of consecutive ``pos`` per key: ``start_at``, ``end_at`` and ``n_fixes`` of each.

    ``hits`` has the keys, ``pos`` and ``observed_at``.  Runs are found within blocks of positions, so that a key
    with a large share of all rows is many small groups; only runs that touch a block's border are then joined up.
    """
    at_block = F.floor(F.col("pos") / block)
    order = Window.partitionBy(*keys, "_block").orderBy("pos")
    pieces = hits.withColumn("_block", at_block).withColumn("_run", F.col("pos") - F.row_number().over(order)).groupBy(
        *keys, "_block", "_run"
    ).agg(
        F.min("pos").alias("first"), F.max("pos").alias("last"), F.min("observed_at").alias("start_at"),
        F.max("observed_at").alias("end_at"), F.count("*").alias("n_fixes"),
    )
    at_border = (F.col("first") % block == 0) | (F.col("last") % block == block - 1)
    by_key = Window.partitionBy(*keys).orderBy("first")
    starts = F.coalesce(F.lag("last").over(by_key) != F.col("first") - 1, F.lit(True)).cast("int")
    joined = pieces.where(at_border).withColumn("_starts", starts).withColumn("_run", F.sum("_starts").over(by_key)).groupBy(
        *keys, "_run"
    ).agg(F.min("start_at").alias("start_at"), F.max("end_at").alias("end_at"), F.sum("n_fixes").alias("n_fixes"))
    columns = [*keys, "start_at", "end_at", "n_fixes"]
    return pieces.where(~at_border).select(columns).union(joined.select(columns))
