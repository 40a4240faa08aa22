"""The operators applied to whole tables: ``documents``, ``labels``, ``pages`` and ``embeddings``.

Every function takes a session and the folder of the tables and returns one DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.byte_bpe import encode_texts
from tessera.llm.clustering import cluster_vectors
from tessera.llm.html_text import extract_main_text
from tessera.llm.language_id import identify_languages
from tessera.llm.manifest import dataset_manifest, fold, leaf_hash, proof
from tessera.llm.mixing import mix_sources
from tessera.llm.nearest import nearest_vectors
from tessera.llm.packing import pack_documents
from tessera.llm.quality_classifier import score_quality
from tessera.llm.quality_rules import judge_quality
from tessera.llm.sharding import shard_rows
from tessera.llm.simhash import near_duplicate_groups
from tessera.llm.url_filter import filter_urls, url_path
from tessera.session import table

#: Weights of the sources, dealt in the order of their names.
SOURCE_WEIGHTS = [5, 2, 1]
SHARDS = 16
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
RANK_FILE = "byte_bpe_50k.tiktoken"


def held_out(key: str = "doc_id") -> Column:
    """A third of the documents, which no model learns from."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 3 == 1, F.lit(False))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the training mix takes from each document, with the sources near their weights."""
    return mix_sources(table(spark, data_dir, "documents"), SOURCE_WEIGHTS)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in one of 16 equally long shards, in uniformly shuffled order."""
    sized = table(spark, data_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32("text").alias("text_crc32"),
    )
    return shard_rows(sized, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return near_duplicate_groups(table(spark, data_dir, "documents"), width=3, max_bits=3)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to crawl each page's url, by rules and by the quality of the documents under its path.

    A page's path ends in the id of its document, which may have a quality label.
    """
    pages = table(spark, data_dir, "pages").select("page_id", "url")
    labels = table(spark, data_dir, "labels").select("doc_id", (F.col("quality") == 0).alias("bad"))
    document = F.regexp_extract(url_path("url"), r"/([0-9]{1,18})(?:\.[a-z]+|/)?$", 1)
    labelled = pages.select("url", F.nullif(document, F.lit("")).cast("long").alias("doc_id")).join(labels, "doc_id", "left")
    return filter_urls(pages, labelled, URL_RULES)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labels outside the held-out third."""
    documents = table(spark, data_dir, "documents")
    labels = table(spark, data_dir, "labels").where(~held_out())
    return score_quality(documents, labels).select("doc_id", held_out().alias("held_out"), "score", "predicted")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document's text and whether it passes the quality rules."""
    return judge_quality(table(spark, data_dir, "documents"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, by inner product."""
    return nearest_vectors(table(spark, data_dir, "embeddings"), "vec_id % 20 = 0", k=20)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return extract_main_text(table(spark, data_dir, "pages"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learnt from those outside the held-out third that name theirs."""
    documents = table(spark, data_dir, "documents")
    found = identify_languages(documents, documents.where(~held_out()))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def token_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and digests of every document's tokens, and of the text that they decode to.

    The rank file lies in ``tokenizer_dir``, by default the folder named by ``TOKENIZER_DIR``.
    """
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    return encode_texts(table(spark, data_dir, "documents"), ranks, with_ids=False)


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of every document lies in the training sequences of 2048 tokens."""
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    pieces = pack_documents(table(spark, data_dir, "documents"), ranks, size=2048, end_id=1)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every embedding, with how compact each of the 40 clusters is."""
    found = cluster_vectors(table(spark, data_dir, "embeddings"), size=64, clusters=40, rounds=5)
    return found.select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia",
        F.sha2(F.array_join(F.transform("centroid", lambda x: x.cast("string")), ","), 256).alias("centroid_sha256"))


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's hash, its proof against the dataset's root, and whether a received copy passes.

    The received copies stand for a careless transfer: half of the documents lost their line breaks.
    """
    documents = table(spark, data_dir, "documents")
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    damaged = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.lit(False))
    received = F.when(damaged, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    documents = documents.withColumn("received_leaf", leaf_hash([*map(F.col, columns[:-1]), received]))
    found = dataset_manifest(documents, columns, keep=["received_leaf"])
    found = found.withColumn("folded_root", fold(F.col("received_leaf"), F.col("witness")))
    return found.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(proof(F.col("witness")), 256).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"))
