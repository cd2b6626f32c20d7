import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from oracle import assert_same, duck
from sentimill.jobs import corpus, models
from sentimill.operators import split
from sentimill.plans import evaluate as ev


@pytest.mark.parametrize(
    "job,sql",
    [
        (models.featurize_corpus, models.FEATURIZE_CORPUS_SQL),
        (models.featurize_tfidf_set, models.FEATURIZE_TFIDF_SET_SQL),
        (models.read_label_partition, models.READ_LABEL_PARTITION_SQL),
        (models.partitioned_feature_write, models.PARTITIONED_FEATURE_WRITE_SQL),
        (models.run_audit, models.RUN_AUDIT_SQL),
        (corpus.format_score, corpus.FORMAT_SCORE_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001, places=5)


def _majority_share(rows):
    labels = [r.label for r in rows]
    return max(labels.count(x) for x in set(labels)) / len(labels)


def test_train_evaluate_laws(spark, sf001):
    row = models.train_evaluate(spark, sf001).first()
    kept = duck(sf001).execute(
        "SELECT count(*) FROM reviews WHERE review IS NOT NULL AND sentiment IS NOT NULL").fetchall()[0][0]
    assert row.n_train + row.n_test == kept
    test_rows = models.batch_predict(spark, sf001).collect()
    assert len(test_rows) == row.n_test
    assert row.accuracy_pct > 100 * _majority_share(test_rows)
    assert row.result == str(row.accuracy_pct)[:5]


def test_grid_and_coefficients(spark, sf001):
    grid = models.grid_search(spark, sf001).collect()
    assert sorted(r.max_iter for r in grid) == [10, 15, 20]
    chosen = [r for r in grid if r.chosen]
    assert len(chosen) == 1
    best = max(r.mean_f1 for r in grid)
    assert chosen[0].mean_f1 == best
    assert chosen[0].max_iter == min(r.max_iter for r in grid if r.mean_f1 == best)
    assert all(0 <= r.mean_f1 <= 1 for r in grid)

    coef = models.model_coefficients(spark, sf001).collect()
    classes = {r.class_index for r in coef}
    n_classes = len(models.featurized(spark, sf001, ("hashed_tf",)).labels)
    assert len(coef) == len(classes) * 251
    assert classes == ({0} if n_classes == 2 else set(range(n_classes)))


def test_single_fit_separates_its_train_rows(spark, sf001):
    coef = models.logistic_regression_fit(spark, sf001).collect()
    n_classes = len(models.featurized(spark, sf001, ("hashed_tf",)).labels)
    assert [(r.class_index, r.feature_index) for r in coef] == [(k, j) for k in range(n_classes) for j in range(-1, 250)]
    weights = np.array([r.weight for r in coef]).reshape(n_classes, 251)
    train = models._hashed_rows(spark, sf001).where(split.side("review_id") == "train").select("label", "features").collect()
    right = [r.label == np.argmax(weights[:, 0] + weights[:, 1:] @ r.features.toArray()) for r in train]
    assert np.mean(right) > _majority_share(train)


def test_coefficients_reproduce_predictions(spark, sf001):
    coef = models.model_coefficients(spark, sf001).collect()
    k = 1 + max(r.class_index for r in coef)
    w = np.zeros((k, 250))
    b = np.zeros(k)
    for r in coef:
        if r.feature_index < 0:
            b[r.class_index] = r.weight
        else:
            w[r.class_index, r.feature_index] = r.weight
    test = models._test_rows(spark, sf001).select("review_id", "ingested_at", "features").collect()
    pred = {(r.review_id, r.ingested_at): r.prediction for r in models.batch_predict(spark, sf001).collect()}
    for r in test:
        x = r.features.toArray()
        margins = w @ x + b
        p = float(margins[0] > 0) if k == 1 else float(np.argmax(margins))
        assert p == pred[(r.review_id, r.ingested_at)]


def test_batch_predict_and_misclassified(spark, sf001):
    rows = models.batch_predict(spark, sf001).collect()
    k = len(models.featurized(spark, sf001, ("hashed_tf",)).labels)
    assert all(1.0 / k - 1e-12 <= r.probability <= 1.0 for r in rows)
    acc = models.train_evaluate(spark, sf001).first()
    wrong = models.misclassified_reviews(spark, sf001).collect()
    assert len(wrong) == round(acc.n_test * (100 - acc.accuracy_pct) / 100)
    assert all(r.predicted_sentiment != r.sentiment for r in wrong)


def test_training_rows_are_dealt_evenly_to_bounded_partitions(spark):
    rows = spark.range(0, 1000, 1, 2)
    for given in (rows, rows.repartition(40)):
        sizes = ev.training_layout(given, 1000, 100).groupBy(F.spark_partition_id()).count().collect()
        assert len(sizes) == 10 and max(r["count"] for r in sizes) <= 110


def test_large_fits_run_alone(spark):
    cores = spark.sparkContext.defaultParallelism
    assert ev.fits_at_once(spark, 0, 3) == ev.fits_at_once(spark, ev.TRAIN_ROWS_PER_PARTITION, 3) == 3
    assert ev.fits_at_once(spark, 100 * cores * ev.TRAIN_ROWS_PER_PARTITION, 3) == 1


def test_model_round_trip(spark, sf001):
    rows = models.model_round_trip(spark, sf001).collect()
    assert rows and all(r.prediction == r.reloaded_prediction for r in rows)


def test_score_new_reviews(spark, sf001):
    rows = models.score_new_reviews(spark, sf001).collect()
    ids = [r.review_id for r in rows]
    assert len(ids) == len(set(ids))
    expected = duck(sf001).execute(
        "SELECT count(DISTINCT review_id) FROM incoming_reviews WHERE review IS NOT NULL").fetchall()[0][0]
    assert len(ids) == expected
    labels = set(models.featurized(spark, sf001, ("hashed_tf",)).labels)
    assert all(r.predicted_sentiment in labels for r in rows)


def test_word2vec_set_laws(spark, sf001):
    rows = models.w2v_features(spark, sf001).collect()
    m = np.array([r.features for r in rows])
    assert m.shape[1] == 250
    assert (m >= 0).all() and (m <= 1).all()
    for j in range(250):
        col = m[:, j]
        if col.max() != col.min():
            assert math.isclose(col.min(), 0.0, abs_tol=1e-12) and math.isclose(col.max(), 1.0, abs_tol=1e-9)


def test_compare_feature_sets(spark, sf001):
    rows = {r.feature_set: r for r in models.compare_feature_sets(spark, sf001).collect()}
    assert set(rows) == {"hashed_tf", "tfidf", "word2vec"}
    assert len({(r.n_train, r.n_test) for r in rows.values()}) == 1
    majority = 100 * _majority_share(models.batch_predict(spark, sf001).collect())
    assert rows["hashed_tf"].accuracy_pct > majority
    assert rows["tfidf"].accuracy_pct > majority


def test_metrics_hand_case(spark):
    from sentimill.operators import metrics

    pairs = [(0.0, 0.0)] * 3 + [(0.0, 1.0), (1.0, 1.0)] + [(1.0, 0.0)] * 2
    df = spark.createDataFrame(pairs, "label double, prediction double")
    assert round(metrics.weighted_f1(df).first()[0], 6) == 0.552381
    acc = metrics.accuracy(df).first()
    assert (acc.n, acc.correct, acc.result) == (7, 4, "57.14")
    assert round(acc.accuracy_pct, 6) == 57.142857
    cm = {(r.label, r.prediction): r.rows for r in metrics.confusion_matrix(df).collect()}
    assert cm == {(0.0, 0.0): 3, (0.0, 1.0): 1, (1.0, 1.0): 1, (1.0, 0.0): 2}


def test_format_score_hand_cases(spark):
    from sentimill.functions.formatting import format_score

    values = [2 / 3 * 100, 1.0 * 100, 0.5 * 100, 0.57 * 100, 0.0, 0.0005, 57.142857142857146]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(format_score("v")).collect()]
    assert got == ["66.66", "100.0", "50.0", "56.99", "0.0", "0.000", "57.14"]


def test_rating_class_disagreement(spark, sf001):
    assert_same(corpus.rating_class_disagreement(spark, sf001), corpus.RATING_CLASS_DISAGREEMENT_SQL, sf001)


def test_film_accuracy_adds_up(spark, sf001):
    rows = models.film_accuracy(spark, sf001).collect()
    wrong = models.misclassified_reviews(spark, sf001).collect()
    test = duck(sf001).execute(
        "SELECT count(*) FROM reviews WHERE review IS NOT NULL AND sentiment IS NOT NULL AND film_id IS NOT NULL "
        "AND ('0x' || substr(md5('11:' || CAST(review_id AS VARCHAR)), 1, 8))::BIGINT % 100 >= 70").fetchall()[0][0]
    assert sum(r.n_test for r in rows) == test
    wrong_ids = {(r.review_id, r.ingested_at) for r in wrong}
    assert sum(r.n_test - r.correct for r in rows) <= len(wrong)
    assert all(0 <= r.accuracy_pct <= 100 for r in rows)
    assert wrong_ids


def test_stored_run_facts_and_coefficients(spark, sf001):
    f = models.featurized(spark, sf001, ("hashed_tf",))
    facts = {(r.stage, r.metric): r.value for r in spark.read.parquet(f.audit_path).collect()}
    assert facts[("read", "rows")] >= facts[("drop", "rows")] > 0
    outcome = models.hashed_training(spark, sf001)
    stored = spark.read.parquet(outcome.model_path + "_coefficients").count()
    assert stored == models.model_coefficients(spark, sf001).count()


def test_drift_by_ingest_lag(spark, sf001):
    assert_same(corpus.drift_by_ingest_lag(spark, sf001), corpus.DRIFT_BY_INGEST_LAG_SQL, sf001)


def test_score_distribution_adds_up(spark, sf001):
    bins = models.score_distribution(spark, sf001).collect()
    scored = models.score_new_reviews(spark, sf001).count()
    assert sum(r.reviews for r in bins) == scored
    assert all(0.0 <= r.bin_start <= 0.9 for r in bins)


def test_train_scoped_sets_match_train_scoped_weights(spark, sf001, scratch):
    from sentimill.functions.vectors import to_array
    from sentimill.jobs import features
    from sentimill.plans.featurize import featurize
    from sentimill.sources import tables

    out = featurize(spark, tables.reviews(spark, sf001), f"{scratch}/scoped", ("tfidf",), fit_scope="train")
    stored = spark.read.parquet(out.set_paths["tfidf"])
    pairs = F.arrays_zip(to_array("rawfeatures").alias("c"), to_array("features").alias("w"))
    got = stored.select("review_id", "ingested_at", F.posexplode(pairs).alias("bucket", "v")).where("v.c != 0")
    got = {(r.review_id, r.ingested_at, r.bucket): round(r.v.w, 9) for r in got.collect()}
    want = {(r.review_id, r.ingested_at, r.bucket): round(r.tfidf, 9)
            for r in features.featurize_train_scoped(spark, sf001).collect()}
    assert got == want
