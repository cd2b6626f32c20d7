"""Trials, exports and film reports: counts against SQL, and the laws their
results obey."""

from datetime import datetime, timezone

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from oracle import duck, duck_rows, spark_rows
from sentimill.functions import text as T
from sentimill.jobs import  models
from sentimill.jobs.terms import EXPLODED_CTES
from sentimill.operators import split
from sentimill.operators.corpus import kept_rows
from sentimill.plans import experiments as trials
from sentimill.plans.evaluate import score_text
from sentimill.plans.featurize import text_stages
from sentimill.sources import tables

KEPT_ROWS = "SELECT count(*) FROM reviews WHERE review IS NOT NULL AND sentiment IS NOT NULL"


def test_safe_cleaning_stage_matches_column_functions(spark, odd):
    df = tables.reviews(spark, odd).where(F.col("review").isNotNull()).select("review")
    staged = PipelineModel(text_stages("review", "tokens", cleaning="safe")).transform(df)
    ours = T.remove_stop_words(T.split_spaces(T.clean_text_safe("review")))
    assert staged.where(F.col("tokens") != ours).count() == 0


def test_explain_weights(spark, sf001):
    out = models.explain_weights(spark, sf001)
    labels = models.featurized(spark, sf001, ("hashed_tf",)).labels
    assert out.count() == 250 * len(labels)
    words = out.select("bucket", "word", "word_share").where("word IS NOT NULL").distinct()
    expected = f"""
        WITH {EXPLODED_CTES}, n AS (SELECT bucket, t, count(*) n FROM ex JOIN b USING (t) GROUP BY ALL)
        SELECT bucket, t, n::DOUBLE / sum(n) OVER (PARTITION BY bucket) FROM n
        QUALIFY row_number() OVER (PARTITION BY bucket ORDER BY n DESC, t) = 1"""
    assert spark_rows(words) == duck_rows(duck(sf001), expected)
    coefficients = {(r.class_index, r.feature_index): r.weight for r in models.model_coefficients(spark, sf001).collect()}
    many = len(labels) > 2
    for r in out.collect():
        k = labels.index(r.sentiment)
        weight = coefficients[k if many else 0, r.bucket]
        assert r.weight == (weight if many or k else -weight)


def test_film_sentiment(spark, sf001):
    out = models.film_sentiment(spark, sf001)
    expected = """
        WITH latest AS (SELECT * FROM reviews QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) = 1)
        SELECT f.film_id, f.title, count(*) FILTER (WHERE sentiment = 'positive'), count(*) FILTER (WHERE sentiment = 'negative')
        FROM films f LEFT JOIN latest USING (film_id) GROUP BY ALL"""
    assert spark_rows(out.drop("predicted_positive", "predicted_negative", "positive_share")) == duck_rows(duck(sf001), expected)
    scored = dict(duck(sf001).execute(
        "SELECT film_id, count(DISTINCT review_id) FROM incoming_reviews WHERE review IS NOT NULL GROUP BY film_id").fetchall())
    for r in out.collect():
        assert r.predicted_positive + r.predicted_negative <= scored.get(r.film_id, 0)
        positive, negative = r.labelled_positive + r.predicted_positive, r.labelled_negative + r.predicted_negative
        assert r.positive_share == (positive / (positive + negative) if positive + negative else None)


def test_contenders_shuffle_each_text_once(spark, scratch):
    day = lambda d: datetime(2026, 6, d, tzinfo=timezone.utc)
    # made-up reviews in several versions
    texts = [(k, day(d), f"{word} film {d}", c) for k in range(40) for d, word, c in ((1, "good", "positive"), (20, "bad", "negative"))]
    texts += [(k, day(1), "dull film", "negative") for k in range(40, 80)] + [(k, day(20), None, "positive") for k in range(80, 90)]
    reviews = spark.createDataFrame(texts, "review_id long, ingested_at timestamp, review string, sentiment string")
    live, candidate = trials.train_contenders(reviews, day(10), f"{scratch}/out")
    assert live.n_test == candidate.n_test and live.n_train == candidate.n_train
    assert candidate.n_train + candidate.n_test == 80
    # Only negative reviews are left today, so there is nothing to tell apart.
    assert live.model_path and candidate.model_path is None
    latest = spark.read.parquet(f"{scratch}/out/latest")
    assert latest.count() == 90
    assert latest.where("before IS NOT NULL AND since IS NOT NULL").count() == 40
