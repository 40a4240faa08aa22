import corpus_pipeline
from pyspark.sql import functions as F


def test_every_stage_keeps_what_it_should(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    odd = spark.createDataFrame([(-1, None, None, None, 0), (-2, "", "", "", 0), (-3, "12 34", None, "src1", 5)], docs.schema)
    columns, kept = docs.columns, docs.union(odd)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept, stage(spark, kept, small_dir).cache()
        assert kept.columns == columns
        assert kept.select("doc_id").distinct().join(before, "doc_id", "left_anti").count() == 0, name
        assert kept.where("doc_id < 0").count() == 0
    tokens = corpus_pipeline.STAGES[-1][1](spark, kept, small_dir)
    assert tokens.count() == kept.count() > 0
    text = kept.select("doc_id", F.sha2(F.col("text").cast("binary"), 256).alias("sha")).distinct()
    assert tokens.join(text, "doc_id").where("sha <> decoded_sha256").count() == 0


def test_filters_move_no_texts(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:2]:
        plan = stage(spark, docs, small_dir)._jdf.queryExecution().executedPlan().toString()
        assert "MapInArrow" in plan and "Exchange" not in plan, name


def test_empty_corpus(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").where("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, small_dir).count() == 0


def test_null_and_repeated_ids(spark, small_dir):
    """The texts are made up for this test."""
    schema = spark.read.parquet(f"{small_dir}/documents.parquet").schema
    texts = [" ".join(f"{chr(97 + i)}{chr(97 + j)}word" for j in range(20)) for i in range(6)]
    rows = [(None if i < 3 else 7, t, "en", "src1", len(t)) for i, t in enumerate(texts)]
    bad = [(None, "too short", "en", "src1", 9), (7, "12 34", "en", "src1", 5)]
    docs = spark.createDataFrame(rows + bad + rows[:1] + rows[-1:], schema)
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, small_dir).cache()
    assert sorted(r.text for r in docs.collect()) == texts
