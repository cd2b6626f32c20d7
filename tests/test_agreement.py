"""DataFrame forms agree with their MLlib counterparts."""

import numpy as np
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import RegexTokenizer, StringIndexer
from pyspark.sql import functions as F

from sentimill.functions import text as T
from sentimill.functions.vectors import to_array
from sentimill.jobs.terms import kept_tokenized
from sentimill.operators import features as fx
from sentimill.operators import metrics
from sentimill.operators.corpus import kept_rows, label_index
from sentimill.sources import tables


def test_tokenize_matches_regex_tokenizer(spark, odd):
    df = kept_rows(tables.reviews(spark, odd)).select("review_id", T.clean_text("review").alias("clean"))
    ml = RegexTokenizer(inputCol="clean", outputCol="ml", pattern="\\W").transform(df)
    out = ml.select("ml", T.tokenize("clean").alias("ours"))
    assert out.where(F.col("ml") != F.col("ours")).count() == 0


def test_label_index_matches_string_indexer(spark, sf001):
    kept = kept_rows(tables.reviews(spark, sf001))
    model = StringIndexer(inputCol="sentiment", outputCol="label", stringOrderType="frequencyDesc").fit(kept)
    ours = {r.sentiment: r.label for r in label_index(kept).collect()}
    assert ours == {s: float(i) for i, s in enumerate(model.labels)}


def test_embedding_matches_word2vec_transform(spark, sf0001):
    tokenized = kept_tokenized(spark, sf0001)
    model = fx.fit_word_vectors(tokenized, "tokens", fx.Word2VecSettings(vector_size=16, num_partitions=1))
    model.setInputCol("tokens").setOutputCol("ml")
    ml = model.transform(tokenized.select("review_id", "ingested_at", "tokens"))
    ours = fx.embed_with_table(tokenized, fx.word_vector_table(model), ("review_id", "ingested_at"))
    a = {(r.review_id, r.ingested_at): np.array(r.ml) for r in ml.select("review_id", "ingested_at", to_array("ml").alias("ml")).collect()}
    b = {(r.review_id, r.ingested_at): np.array(r.embedding) for r in ours.collect()}
    assert a.keys() == b.keys()
    assert max(np.abs(a[k] - b[k]).max() for k in a) < 1e-6


def test_metrics_match_evaluator(spark):
    rng = np.random.default_rng(5)
    # made-up labels and predictions over three classes
    pairs = [(float(a), float(b)) for a, b in zip(rng.integers(0, 3, 500), rng.integers(0, 3, 500))]
    df = spark.createDataFrame(pairs, "label double, prediction double")
    f1 = MulticlassClassificationEvaluator(metricName="f1").evaluate(df)
    acc = MulticlassClassificationEvaluator(metricName="accuracy").evaluate(df)
    assert abs(metrics.weighted_f1(df).first()[0] - f1) < 1e-12
    assert abs(metrics.accuracy(df).first().accuracy_pct - 100 * acc) < 1e-9


def test_model_cleaning_stage_matches_column_functions(spark, odd):
    from pyspark.ml import PipelineModel

    from sentimill.plans.featurize import text_stages

    df = tables.reviews(spark, odd).where(F.col("review").isNotNull()).select("review_id", "review")
    staged = PipelineModel(text_stages("review", "tokens")).transform(df)
    out = staged.select("tokens", T.standard_tokens("review").alias("ours"))
    assert out.where(F.col("tokens") != F.col("ours")).count() == 0
