"""Curated training data, label audits, drift, and trials with more data and other
settings: exact parts against SQL, and the laws their results obey."""

import datetime as dt

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from oracle import assert_same
from sentimill.jobs import models, terms
from sentimill.operators.curation import curate
from sentimill.operators.terms import monthly_drift
from sentimill.plans import experiments as plans
from sentimill.plans.evaluate import score_text
from sentimill.sources import tables
from sentimill.sources.sinks import publish_split

KEPT = "review IS NOT NULL AND sentiment IS NOT NULL"
REVIEWS = "review_id long, ingested_at timestamp, review string, sentiment string"
EARLY, LATE = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)


def majority_pct(rows):
    counts = {}
    for r in rows:
        counts[r] = counts.get(r, 0) + 1
    return 100 * max(counts.values()) / len(rows)


def test_curate_reasons(spark):
    # made up: one review for each reason, and what repair does and does not reach
    cases = [
        ("good film", " Positive\r\n", "positive", None), ("good film", "\tNEGATIVE", "negative", None),
        ("good film", None, None, "no_class"), (None, " \n", " \n", "no_class"),
        ("good film", "neutral", "neutral", "unknown_class"), ("good film", "positive ", "positive ", "unknown_class"),
        (None, "Positive", "Positive", "no_text"), ("", "positive", "positive", "no_words"), ("It was <br />!", "positive ", "positive ", "no_words"),
    ]
    rows = [(i, LATE, text, given) for i, (text, given, _, _) in enumerate(cases)]
    older = [(2, EARLY, "good film", "positive")]  # never stands in for the unusable latest version
    out = {r.review_id: r for r in curate(spark.createDataFrame([*rows, *older, *rows], REVIEWS)).collect()}
    assert [(out[i].sentiment, out[i].reason) for i in range(len(cases))] == [c[2:] for c in cases]


def test_split_tables(spark, scratch):
    df = spark.createDataFrame([(1, None), (2, "no_text")], "review_id long, reason string")
    usable, quarantined = publish_split(df, f"{scratch}/split")
    publish_split(df.where("false"), f"{scratch}/split")
    assert usable.collect() == [(1,)] and quarantined.collect() == [(2, "no_text")]
    usable, quarantined = publish_split(df.where("false"), f"{scratch}/split")
    assert usable.count() == quarantined.count() == 0


def test_audit_without_a_second_class(spark, scratch):
    one_text = spark.createDataFrame([(1, "good", "positive"), (2, "good", "negative")], "review_id long, review string, sentiment string")
    out = plans.audit_labels(one_text, f"{scratch}/audit").collect()
    assert {tuple(r) for r in out} == {(1, "positive", None, None), (2, "negative", None, None)}
    assert plans.audit_labels(one_text.where("false"), f"{scratch}/empty").count() == 0


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_incoming_drift(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same(terms.incoming_drift(spark, data_dir), terms.INCOMING_DRIFT_SQL, data_dir)


def test_drift_bounds(spark):
    row = lambda when, *tokens: (when, list(tokens))
    schema = "received_at timestamp, tokens array<string>"
    corpus = spark.createDataFrame([(["film", "plot", "film"],)], "tokens array<string>")
    arriving = spark.createDataFrame([row(EARLY, "plot", "film", "film"), row(EARLY, "film", "film", "plot"), row(LATE, "unheard"), row(dt.datetime(2025, 3, 1))], schema)
    out = monthly_drift(corpus, arriving).orderBy("month").collect()
    assert [tuple(r)[1:] for r in out] == [(2, 6, 0.0, 0.0), (1, 1, 100.0, 1.0), (1, 0, None, None)]
    nothing = monthly_drift(corpus.where("false"), arriving).orderBy("month").collect()
    assert [tuple(r)[1:] for r in nothing] == [(2, 6, 100.0, None), (1, 1, 100.0, None), (1, 0, None, None)]


def test_learning_curve_with_one_class(spark):
    from pyspark.ml.linalg import Vectors

    rows = [(i, 0.0, Vectors.dense([float(i)])) for i in range(40)]
    given = spark.createDataFrame(rows, ["review_id", "label", "features"])
    for df, n in ((given, 40), (given.where("false"), 0)):
        out = plans.learning_curve(df).collect()
        assert {(r.train_accuracy_pct, r.test_accuracy_pct) for r in out} == {(None, None)}
        assert out[-1].n_rows + out[-1].n_test == n


def test_tune_pipeline(spark, sf001, scratch):
    tokens = spark.read.parquet(models.featurized(spark, sf001, ("hashed_tf",)).tokens_path)
    rows = plans.tune_features(tokens, scratch + "/tuned", (64, 250), (0.0, 0.1)).collect()
    assert {(r.n_buckets, r.reg_param) for r in rows} == {(w, p) for w in (64, 250) for p in (0.0, 0.1)}
    chosen = [r for r in rows if r.chosen]
    assert len(chosen) == 1 and chosen[0].mean_f1 == max(r.mean_f1 for r in rows)
    assert {(r.n_buckets, r.reg_param) for r in rows if r.accuracy_pct is not None} == {tuple(chosen[0])[:2], (250, 0.0)}
    model = PipelineModel.load(f"{scratch}/tuned/model")
    test = tables.reviews(spark, sf001).where(KEPT).where(plans.split.side("review_id") == "test")
    right = score_text(model, test, ("sentiment",)).agg(F.avg((F.col("sentiment") == F.col("predicted_sentiment")).cast("int"))).first()[0]
    assert 100 * right == pytest.approx(chosen[0].accuracy_pct)
