"""The stages one after another."""

import corpus_pipeline


def test_each_stage_keeps_the_columns_and_fewer_rows(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = corpus_pipeline.stored(stage(spark, docs, sf0001), "test_stage")
        assert left.columns == docs.columns and 0 < left.count() <= docs.count()
        assert left.join(docs, "doc_id", "left_anti").isEmpty()
        docs = left
    packed = corpus_pipeline.training_sequences(spark, docs, sf0001)
    assert packed.select("doc_id").distinct().count() == docs.count()


def test_empty_table(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf0001).count() == 0
