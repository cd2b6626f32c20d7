"""Physical-plan properties and a learning check."""

import inspect

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from sentimill.jobs import corpus, features, ingest, terms, text, upserts

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

# Lazy jobs (no stored output, no fitting) whose plans can be inspected
# without running them.
LAZY_JOBS = [
    fn
    for module in (corpus, text, terms, ingest)
    for name, fn in inspect.getmembers(module, inspect.isfunction)
    if fn.__module__ == module.__name__ and not name.startswith("_")
    and list(inspect.signature(fn).parameters) == ["spark", "data_dir"]
    and name not in ("ingest_csv_deliveries",)
] + [features.hashed_tf, features.train_test_split, features.cv_fold_assignment]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", LAZY_JOBS, ids=lambda f: f.__name__)
def test_no_python_in_row_path(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_embedding_moves_no_tokens(spark, sf001):
    """Adding up rows of a matrix is work for NumPy: one Arrow function in place of a
    row for every token, which would have to be shuffled to its vector."""
    plan = _plan(features.document_embedding(spark, sf001))
    assert plan.count("ArrowEvalPython") == 1
    assert "Generate" not in plan and "Join" not in plan and "hashpartitioning" not in plan


def test_null_profile_reads_once(spark, sf001):
    plan = _plan(corpus.null_profile(spark, sf001))
    assert plan.count("FileScan") == 1


def test_filters_and_columns_reach_the_scan(spark, sf001):
    plan = _plan(corpus.class_balance(spark, sf001))
    assert "PushedFilters: [IsNotNull(review), IsNotNull(sentiment)]" in plan
    assert "ReadSchema: struct<review:string,sentiment:string>" in plan


def test_label_read_prunes_partitions(spark, sf001):
    from sentimill.jobs import models

    plan = _plan(models.read_label_partition(spark, sf001, 1.0))
    assert "PartitionFilters: [isnotnull(label" in plan and "(label#" in plan


def test_top_terms_limit_before_shuffle(spark, sf001):
    plan = _plan(terms.top_terms_per_class(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def _newton_logistic(x, y, iters=50):
    """Unpenalised logistic regression with intercept by Newton's method."""
    xb = np.hstack([np.ones((x.shape[0], 1)), x])
    w = np.zeros(xb.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-xb @ w))
        grad = xb.T @ (p - y)
        hess = xb.T @ (xb * (p * (1 - p))[:, None])
        w -= np.linalg.solve(hess, grad)
    return w


def test_logistic_regression_matches_newton(spark):
    from sentimill.plans.evaluate import logistic_regression

    rng = np.random.default_rng(3)
    # made-up, non-separable two-feature data for the test
    x = rng.normal(size=(400, 2))
    y = (x @ np.array([1.5, -2.0]) + 0.3 + rng.logistic(size=400) > 0).astype(float)
    df = spark.createDataFrame([(float(t), Vectors.dense(r)) for t, r in zip(y, x)], ["label", "features"])
    model = logistic_regression().estimator.fit(df)
    w = _newton_logistic(x, y)
    assert np.allclose(model.intercept, w[0], atol=1e-3)
    assert np.allclose(model.coefficients.toArray(), w[1:], atol=1e-3)


def test_keyed_merge_matches_sql_after_replays(spark, odd):
    from oracle import assert_same

    assert_same(upserts.corpus_upsert(spark, odd), upserts.CORPUS_UPSERT_SQL, odd)


def test_spread_leaves_wide_inputs_alone(spark):
    from sentimill.sources.tables import spread

    narrow = spark.range(100).coalesce(1)
    wide = spark.range(100).repartition(spark.sparkContext.defaultParallelism * 2)
    assert spread(narrow).rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert spread(wide) is wide


def test_broadcast_only_within_bound(spark):
    from sentimill.sources.tables import broadcast_if_bounded

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = spark.range(1000).withColumnRenamed("id", "k")
        small = spark.range(10).withColumnRenamed("id", "k")
        within = _plan(big.join(broadcast_if_bounded(small, 10), "k"))
        beyond = _plan(big.join(broadcast_if_bounded(small, 9), "k"))
        assert "BroadcastExchange" in within
        assert "BroadcastExchange" not in beyond and "SortMergeJoin" in beyond
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
