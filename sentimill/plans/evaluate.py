"""Train, tune and evaluate classifiers on stored feature sets.

For each feature set: split rows by review id (the same test rows for every
set), tune the classifier by cross-validated weighted F1 over key-based
folds, refit the best setting on all train rows, score the test rows, save
the tuned model together with its text featurizer and label decoder as one
``PipelineModel``, and report held-out accuracy.

Only model-sized values reach the driver: grid scores, coefficients, counts
and the accuracy row.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentimill.functions.formatting import format_score
from sentimill.functions.vectors import to_array
from sentimill.operators import split
from sentimill.operators.metrics import accuracy
from sentimill.plans.featurize import label_decoder

KEY = ("review_id", "ingested_at")


@dataclass
class ClassifierSpec:
    """An estimator and the grid it is tuned over."""

    name: str
    estimator: Estimator
    grid: list
    grid_param: object = None


def logistic_regression(max_iters: Sequence[int] = (10, 15, 20), max_iter: int = 100) -> ClassifierSpec:
    """Unpenalised logistic regression with intercept and internal
    standardisation, binomial for two labels and multinomial above; tuned
    over ``maxIter``."""
    lr = LogisticRegression(
        featuresCol="features", labelCol="label", regParam=0.0, elasticNetParam=0.0,
        fitIntercept=True, standardization=True, tol=1e-6, maxIter=max_iter, threshold=0.5, family="auto",
    )
    grid = ParamGridBuilder().addGrid(lr.maxIter, list(max_iters)).build()
    return ClassifierSpec("LogisticRegression", lr, grid, lr.maxIter)


def naive_bayes(smoothing: Sequence[float] = (0.5, 1.0, 2.0)) -> ClassifierSpec:
    """Multinomial naive Bayes tuned over its smoothing. Features may not be
    negative, which holds for all stored feature sets."""
    nb = NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial")
    return ClassifierSpec("NaiveBayes", nb, ParamGridBuilder().addGrid(nb.smoothing, list(smoothing)).build(), nb.smoothing)


@dataclass
class TrainOutcome:
    feature_set: str
    classifier: str
    n_train: int
    n_test: int
    accuracy_pct: float
    model_path: str
    cv_model: object
    grid_scores: list = field(default_factory=list)

    @property
    def best_model(self):
        return self.cv_model.bestModel


# Rows per partition of a training set. Each optimizer iteration is one
# pass over the cached rows; for a small set, many tiny partitions cost more
# in task scheduling and tree-aggregation stages than in computing.
TRAIN_ROWS_PER_PARTITION = 50_000


def training_layout(df: DataFrame, n_rows: int, rows_per_partition: int = TRAIN_ROWS_PER_PARTITION) -> DataFrame:
    """About ``rows_per_partition`` rows in each partition, however many of them the
    stored files give one task. Only a set in too few partitions is shuffled."""
    target = max(1, math.ceil(n_rows / rows_per_partition))
    return df.repartition(target) if target > df.rdd.getNumPartitions() else df.coalesce(target)


def fits_at_once(spark: SparkSession, n_rows: int, most: int) -> int:
    """How many fits on ``n_rows`` rows to run side by side, up to ``most``.

    Small fits fill each other's gaps. Each holds its own copy of its rows in memory,
    though, so those that keep all cores busy for several rounds of tasks run alone."""
    partitions = max(1, math.ceil(n_rows / TRAIN_ROWS_PER_PARTITION))
    return max(1, min(most, 4 * spark.sparkContext.defaultParallelism // partitions))


def fit_once(train: DataFrame, estimator: Estimator | None = None):
    """One fit without tuning, by default of unpenalised logistic regression
    with at most 100 iterations. The rows are persisted meanwhile."""
    train = training_layout(train, train.count()).persist()
    try:
        return (estimator or logistic_regression().estimator).fit(train)
    finally:
        train.unpersist()


def tune(train: DataFrame, spec: ClassifierSpec, n_folds: int = 2, parallelism: int = 3, seed: int = 11):
    """Cross-validate ``spec`` over the ``fold`` column (rows of one review
    share a fold) by weighted F1 and refit the best setting on all rows."""
    evaluator = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction", metricName="f1")
    cv = CrossValidator(
        estimator=spec.estimator, estimatorParamMaps=spec.grid, evaluator=evaluator,
        numFolds=n_folds, foldCol="fold", parallelism=parallelism, seed=seed,
    )
    return cv.fit(train)


def parameter_name(spec: ClassifierSpec) -> str:
    """The tuned parameter's name in snake case."""
    return re.sub("([A-Z])", r"_\1", spec.grid_param.name).lower() if spec.grid_param is not None else "setting"


def grid_table(spark: SparkSession, spec: ClassifierSpec, cv_model) -> DataFrame:
    """One row per grid setting: its value under the parameter's name, mean F1 over folds and whether
    it was chosen (the first best, so the smallest value among equals)."""
    scores = list(cv_model.avgMetrics)
    best = max(range(len(scores)), key=lambda i: (scores[i], -i))
    rows = []
    for i, pm in enumerate(spec.grid):
        value = pm[spec.grid_param] if spec.grid_param is not None else i
        rows.append((value, float(scores[i]), i == best))
    kinds = {type(r[0]) for r in rows}
    kind = "int" if kinds == {int} else "double" if kinds <= {int, float} else "string"
    cast = {"int": int, "double": float, "string": str}[kind]
    return spark.createDataFrame([(cast(v), *r) for v, *r in rows], f"{parameter_name(spec)} {kind}, mean_f1 double, chosen boolean")


def coefficient_table(spark: SparkSession, model) -> DataFrame:
    """Coefficients as ``(class_index, feature_index, weight)``; intercepts
    use feature_index -1. A binomial model has class_index 0 only."""
    matrix = model.coefficientMatrix.toArray()
    intercepts = model.interceptVector.toArray()
    rows = []
    for k in range(matrix.shape[0]):
        rows.append((k, -1, float(intercepts[k])))
        rows.extend((k, j, float(matrix[k, j])) for j in range(matrix.shape[1]))
    return spark.createDataFrame(rows, "class_index int, feature_index int, weight double")


def class_weights(spark: SparkSession, model, labels: Sequence[str], num_features: int) -> DataFrame:
    """What each bucket adds to each class, as ``(sentiment, bucket, weight)``.
    A binomial model's one row of coefficients speaks for the second class and,
    negated, for the first."""
    matrix = model.coefficientMatrix.toArray()
    if len(matrix) == 1:
        matrix = [-matrix[0], matrix[0]]
    # Adding zero turns a negative zero into zero.
    rows = [(name, j, float(weights[j]) + 0.0) for name, weights in zip(labels, matrix) for j in range(num_features)]
    return spark.createDataFrame(rows, "sentiment string, bucket int, weight double")


def with_probability(pred: DataFrame) -> DataFrame:
    """The probability of the predicted label (the largest one)."""
    return pred.withColumn("probability", F.array_max(to_array("probability")))


def train_evaluate(
    spark: SparkSession,
    features: DataFrame,
    feature_set: str,
    spec: ClassifierSpec,
    model_root: str,
    featurizer_path: str | None = None,
    labels: list[str] | None = None,
    n_folds: int = 2,
    train_pct: int = 70,
    parallelism: int = 3,
    side: Column | None = None,
) -> TrainOutcome:
    """Tune, refit, score and save one classifier on one feature set.

    ``features`` holds ``review_id, label, features``. ``side`` tells 'train'
    from 'test' rows, by default by review id. The training rows are
    persisted for the grid search (each fit reads them once per iteration)
    and released at the end. The saved model is ``<classifier>_<set>`` under
    ``model_root``: the text featurizer stages (when ``featurizer_path`` is
    given), the tuned classifier and the label decoder; it may not exist yet. A linear model's
    coefficients are stored beside it as ``<classifier>_<set>_coefficients``.
    """
    side = split.side("review_id", train_pct) if side is None else side
    rows = features.select("label", "features", side.alias("side"), split.fold("review_id", n_folds).alias("fold"))
    counts = rows.agg(F.count_if(F.col("side") == "train").alias("tr"), F.count_if(F.col("side") == "test").alias("te")).first()
    train = rows.where(F.col("side") == "train").select("label", "features", "fold")
    train = training_layout(train, int(counts.tr)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        cv_model = tune(train, spec, n_folds, fits_at_once(spark, int(counts.tr), parallelism))
    finally:
        train.unpersist()
    test = rows.where(F.col("side") == "test")
    acc = accuracy(cv_model.bestModel.transform(test)).first()

    stages = []
    if featurizer_path:
        stages.extend(PipelineModel.load(featurizer_path).stages)
    stages.append(cv_model.bestModel)
    if labels:
        stages.append(label_decoder(labels))
    model_path = f"{model_root}/{spec.name}_{feature_set}"
    PipelineModel(stages).save(model_path)
    if hasattr(cv_model.bestModel, "coefficientMatrix"):
        coefficient_table(spark, cv_model.bestModel).write.parquet(f"{model_path}_coefficients")
    return TrainOutcome(
        feature_set=feature_set, classifier=spec.name, n_train=int(counts.tr), n_test=int(counts.te),
        accuracy_pct=float(acc.accuracy_pct) if acc.accuracy_pct is not None else float("nan"),
        model_path=model_path, cv_model=cv_model, grid_scores=list(cv_model.avgMetrics),
    )


def result_table(spark: SparkSession, outcomes: Sequence[TrainOutcome]) -> DataFrame:
    """The comparison table: one row per feature set and classifier."""
    rows = [(o.feature_set, o.classifier, o.n_train, o.n_test, o.accuracy_pct) for o in outcomes]
    df = spark.createDataFrame(rows, "feature_set string, classifier string, n_train bigint, n_test bigint, accuracy_pct double")
    return df.withColumn("result", format_score("accuracy_pct"))


def compare_feature_sets(
    spark: SparkSession,
    set_paths: dict[str, str],
    model_root: str,
    specs: Sequence[ClassifierSpec] | None = None,
    featurizer_paths: dict[str, str] | None = None,
    labels: list[str] | None = None,
    concurrency: int = 3,
) -> tuple[DataFrame, list[TrainOutcome]]:
    """Run ``train_evaluate`` for every stored feature set and classifier
    and return the comparison table.

    The (set, classifier) runs are independent, so up to ``concurrency`` of
    them are submitted from driver threads at once (fewer for large sets, see
    ``fits_at_once``); every fit is still a distributed job, and the scheduler
    interleaves their stages so small iterations of one run fill the gaps of another. Results keep the order
    of ``set_paths`` and ``specs``.
    """
    specs = list(specs or [logistic_regression()])
    runs = [(name, path, spec) for name, path in set_paths.items() for spec in specs]

    def one(run):
        name, path, spec = run
        return train_evaluate(spark, spark.read.parquet(path), name, spec, model_root,
                              (featurizer_paths or {}).get(name), labels)

    largest = max((spark.read.parquet(path).count() for path in set_paths.values()), default=0)
    with ThreadPoolExecutor(max_workers=fits_at_once(spark, largest, min(concurrency, len(runs)))) as pool:
        outcomes = list(pool.map(one, runs))
    return result_table(spark, outcomes), outcomes


def score_text(model: PipelineModel, df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Score raw text with a saved text-to-label model: the predicted class
    string and its probability (the largest over labels)."""
    pred = with_probability(model.transform(df))
    return pred.select(*keep, "predicted_sentiment", "probability")
