"""Session helpers: tables, lineage cuts and places for what jobs write.

Jobs write below ``spark.checkpoint.dir``, a folder that the whole cluster shares, unless they are
given another one.  A stored table has a folder with one subfolder for each version and a list of them.
A run writes a new version first and then adds it to the list, so readers see the old table or the new one, never a
half-written one, and a run that stops leaves the old one in place.
"""

from __future__ import annotations

import os
import re
import tempfile
import time
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder that ``spark.checkpoint.dir`` names.

    Where it is unset and all tasks run in this process, a new temporary folder is shared enough.
    """
    root = spark.conf.get(_CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="tessera-")
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str, out_dir: str | None = None) -> str:
    """A new folder for one table of one run, below ``out_dir`` or else the shared folder."""
    return f"{out_dir or checkpoint_root(spark) + '/tessera'}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str, out_dir: str | None = None, folders: list[str] | None = None) -> DataFrame:
    """Replace the stored table ``name`` by ``df``, in one folder per value of ``folders``, and return what was written."""
    spark = df.sparkSession
    home = _home(spark, name, out_dir)
    path = f"{home}/{uuid.uuid4().hex[:12]}"
    df.write.parquet(path, partitionBy=folders)
    columns = [f"{c.name} {c.dataType.simpleString()}" for c in df.schema]
    version = spark.range(1).select(F.lit(time.time_ns()).alias("version"), F.lit(path).alias("path"), F.lit(", ".join(columns)).alias("columns"))
    version.coalesce(1).write.mode("append").parquet(f"{home}/versions")
    return spark.read.schema(df.schema).parquet(path)


def current(spark: SparkSession, name: str, out_dir: str | None = None) -> DataFrame:
    """The stored table ``name`` as the last finished run left it."""
    latest = spark.read.parquet(f"{_home(spark, name, out_dir)}/versions").orderBy(F.desc("version")).first()
    return spark.read.schema(latest["columns"]).parquet(latest["path"])


def _home(spark: SparkSession, name: str, out_dir: str | None) -> str:
    return f"{out_dir or checkpoint_root(spark) + '/tessera'}/{name}"


def parsed_once(df: DataFrame) -> DataFrame:
    """Write rows that are costly to parse to a folder of this run, to be read as often as needed."""
    path = scratch_path(df.sparkSession, "parsed")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the reliable checkpoint folder and return the re-read plan.

    The frame is persisted first so that the checkpoint write does not compute it a
    second time; the cached copy is dropped once the checkpoint files exist.
    """
    checkpoint_root(df.sparkSession)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = kept.checkpoint(eager=True)
    kept.unpersist()
    return out


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))
