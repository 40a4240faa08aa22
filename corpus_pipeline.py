"""From raw documents to token ids: five stages, each over all that the one before has kept.

``STAGES`` lists the stages.  Each takes the session, the documents and the folder of the tables;
``run`` applies them in order, writing every stage's result to the shared folder that
``spark.checkpoint.dir`` names, so that a lost executor never costs more than one stage.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.byte_bpe import encode_texts
from tessera.llm.language_id import identify_languages
from tessera.llm.mixing import mix_sources
from tessera.llm.quality_rules import judge_quality
from tessera.llm.queries import RANK_FILE, SOURCE_WEIGHTS
from tessera.llm.simhash import near_duplicate_groups
from tessera.session import scratch_path, table


def _with_row_key(docs: DataFrame) -> DataFrame:
    """Add ``_row``, which only equal rows share; it is in order of the ids, null last.

    Ids may be null or repeated.  The key follows from the row alone, so it is the same whenever it is computed.
    """
    nulls = [F.col(c).isNull() for c in docs.columns]  # the hash passes over nulls
    return docs.withColumn("_row", F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", F.xxhash64(*docs.columns, *nulls).alias("hash")))


def _keep(rows: DataFrame, chosen: DataFrame) -> DataFrame:
    """Rows whose key is among the chosen ones."""
    return rows.join(chosen.select("_row").distinct(), "_row", "left_semi")


def _filter(docs: DataFrame, judge: Callable[..., DataFrame], condition: str) -> DataFrame:
    """Rows whose text an operator judges to meet the condition; they pass through it whole, without a shuffle."""
    carried = {f"_doc_{i}": c for i, c in enumerate(docs.columns)}
    judged = judge(_with_row_key(docs), key="_row", keep=carried)
    return judged.where(condition).select([F.col(name).alias(c) for name, c in carried.items()])


def language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a language: null texts, and texts without a letter.

    Repeated rows are judged alike, nulls in other columns don't matter, and an empty table stays empty.
    """
    return _filter(docs, partial(identify_languages, learn_from=_with_row_key(docs)), "lang_pred <> 'und'")


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that break a quality rule, null and empty texts among them.

    Repeated rows are judged alike, nulls in other columns don't matter, and an empty table stays empty.
    """
    return _filter(docs, judge_quality, "kept")


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the smallest id; a null id comes last.

    Null and empty texts form one group, and of repeated rows one stays.
    """
    rows = _with_row_key(docs)
    groups = near_duplicate_groups(rows, key="_row", width=3, max_bits=3)
    return _keep(rows, groups.where("_row = component_id")).dropDuplicates(["_row"]).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take documents by the weights of their sources; one that is taken several times is repeated.

    Documents without a source form a source of their own.  Texts without words are not taken.
    """
    rows = _with_row_key(docs)
    taken = mix_sources(rows, SOURCE_WEIGHTS, key="_row").groupBy("_row").agg(F.max("copies").alias("_copies"))
    chosen = rows.join(taken.where("_copies > 0"), "_row")
    return chosen.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, with digests of the ids and of the text they decode to."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))


STAGES = [
    ("language", language),
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("mix", mix),
    ("tokens", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the last one's result."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
