"""Trials around the classifier: over time, with more data, other settings, cleaning or
splits, a retrained model against the one in service, and the labels themselves."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentimill.functions.formatting import format_score
from sentimill.functions.text import standard_tokens
from sentimill.functions.vectors import to_array
from sentimill.operators import features as fx
from sentimill.operators import split
from sentimill.operators.corpus import kept_rows, utc_date
from sentimill.operators.metrics import accuracy
from sentimill.operators.terms import token_occurrences
from sentimill.plans import evaluate as ev
from sentimill.plans.featurize import featurize, label_decoder, text_stages
from sentimill.sources.sinks import serve_model
from sentimill.sources.tables import spread


def backtest(reviews: DataFrame, out: str, concurrency: int = 3) -> DataFrame:
    """For each UTC quarter with reviews, the accuracy on them of a classifier
    that knew only reviews written and ingested before the quarter.

    Hashed counts are stored once under ``out``, in a folder for each quarter in
    which rows became known, so a fit reads only the folders before its own.
    Accuracy is null where fewer than two classes were known.
    """
    spark = reviews.sparkSession
    quarter = lambda ts: F.trunc(utc_date(ts), "quarter")
    kept = spread(kept_rows(reviews.select("submitted_at", "ingested_at", "review", "sentiment")))
    rows = kept.select(
        quarter("submitted_at").alias("quarter"), quarter(F.greatest("submitted_at", "ingested_at")).alias("known"),
        "sentiment", standard_tokens("review").alias("tokens"),
    )
    fx.hashing_tf("tokens", "features").transform(rows).drop("tokens").write.mode("overwrite").partitionBy("known").parquet(out)
    rows = spark.read.parquet(out)

    def score(tested: dict) -> tuple:
        train = rows.where(F.col("known") < F.lit(tested["quarter"])).select("sentiment", "features")
        indexer = fx.label_indexer().fit(train)
        pct = None
        if len(indexer.labels) > 1:
            model = ev.fit_once(indexer.transform(train).select("label", "features"))
            predicted = label_decoder(list(indexer.labels)).transform(model.transform(rows.where(F.col("quarter") == F.lit(tested["quarter"]))))
            pct = accuracy(predicted, "sentiment", "predicted_sentiment").first().accuracy_pct
        return tested["quarter"], train.count(), tested["n_test"], 100.0 * tested["majority"] / tested["n_test"], pct

    per_class = rows.groupBy("quarter", "sentiment").agg(F.count(F.lit(1)).alias("n"))
    tested = per_class.groupBy("quarter").agg(F.sum("n").alias("n_test"), F.max("n").alias("majority")).orderBy("quarter")
    with ThreadPoolExecutor(max_workers=concurrency) as pool:
        results = list(pool.map(score, [r.asDict() for r in tested.collect()]))  # one row per quarter
    return spark.createDataFrame(results, "quarter date, n_train bigint, n_test bigint, majority_pct double, accuracy_pct double")


def compare_cleanings(reviews: DataFrame, out: str, cleanings: dict[str, str]) -> DataFrame:
    """Vocabulary and held-out accuracy on hashed counts for each way to clean
    the text; ``cleanings`` gives them names. Each saved model cleans new text
    its own way."""
    spark = reviews.sparkSession
    rows = []
    for name, cleaning in cleanings.items():
        sets = featurize(spark, reviews, f"{out}/{name}", ("hashed_tf",), cleaning=cleaning)
        words = token_occurrences(spark.read.parquet(sets.tokens_path)).agg(
            F.coalesce(F.sum("occurrences"), F.lit(0)), F.count(F.lit(1))
        ).first()
        o = ev.train_evaluate(spark, spark.read.parquet(sets.set_paths["hashed_tf"]), "hashed_tf", ev.logistic_regression(),
                              f"{out}/{name}/classifiers", sets.featurizer_paths["hashed_tf"], sets.labels)
        rows.append((name, *words, o.n_train, o.n_test, o.accuracy_pct))
    columns = "cleaning string, n_tokens bigint, n_words bigint, n_train bigint, n_test bigint, accuracy_pct double"
    return spark.createDataFrame(rows, columns).withColumn("result", format_score("accuracy_pct"))


def compare_splits(features: DataFrame, out: str, train_share: float = 0.7, seed: int = 11) -> DataFrame:
    """Held-out accuracy when whole reviews are held out, and when every row is
    drawn on its own, so that versions and copies of one review can be on both
    sides. ``shared_test_rows`` counts the test rows that have such a twin."""
    spark = features.sparkSession
    drawn = F.when(F.rand(seed) < train_share, "train").otherwise("test")
    rows = features.select("review_id", "label", "features", split.side("review_id").alias("by_review"), drawn.alias("random"))
    # Stored, so that every later read sees the same draw.
    rows.write.mode("overwrite").parquet(f"{out}/rows")
    rows = spark.read.parquet(f"{out}/rows")
    results = []
    for method in ("by_review", "random"):
        o = ev.train_evaluate(spark, rows, method, ev.logistic_regression(), f"{out}/models", side=F.col(method))
        sides = rows.groupBy("review_id").agg(*(F.count_if(F.col(method) == s).alias(s) for s in ("train", "test")))
        shared = sides.where("train > 0").agg(F.coalesce(F.sum("test"), F.lit(0))).first()[0]
        results.append((method, o.n_train, o.n_test, shared, o.accuracy_pct))
    return spark.createDataFrame(results, "method string, n_train bigint, n_test bigint, shared_test_rows bigint, accuracy_pct double")


@dataclass
class Contender:
    """A model trained for a place in service, and how it did on the held-out reviews
    of today. Without two classes to learn from there is no model and no accuracy."""

    name: str
    n_train: int
    n_test: int
    accuracy_pct: float | None
    model_path: str | None


def train_contenders(reviews: DataFrame, as_of: datetime, out: str) -> tuple[Contender, Contender]:
    """Train on the corpus as it stood at ``as_of`` ('live') and as it is now
    ('candidate'), and score both on the held-out reviews of today. ``out`` is a new folder.

    The latest versions of both times are found in one pass and stored, so each text is
    shuffled once, however often it is read afterwards."""
    spark = reviews.sparkSession
    texts = reviews.select("review_id", "ingested_at", "review", "sentiment")
    early, row = F.col("ingested_at") < F.lit(as_of), F.struct(*texts.columns)
    texts.groupBy("review_id").agg(
        F.max_by(row, F.when(early, F.col("ingested_at"))).alias("before"),
        F.max_by(row, F.when(~early, F.col("ingested_at"))).alias("since"),
    ).drop("review_id").write.parquet(f"{out}/latest")
    latest = spark.read.parquet(f"{out}/latest")
    then = latest.where(F.col("before").isNotNull()).select("before.*")
    now = latest.select(F.coalesce("since", "before").alias("row")).select("row.*")
    test = kept_rows(now).where(split.side("review_id") == "test")
    results = []
    for name, corpus in (("live", then), ("candidate", now)):
        train = corpus.where(split.side("review_id") == "train")
        n_train, n_classes = kept_rows(train).agg(F.count(F.lit(1)), F.count_distinct("sentiment")).first()
        if n_classes < 2:
            results.append(Contender(name, n_train, test.count(), None, None))
            continue
        sets = featurize(spark, train, f"{out}/{name}", ("hashed_tf",))
        o = ev.train_evaluate(spark, spark.read.parquet(sets.set_paths["hashed_tf"]), "hashed_tf", ev.logistic_regression(),
                              f"{out}/{name}/classifiers", sets.featurizer_paths["hashed_tf"], sets.labels, side=F.lit("train"))
        scored = ev.score_text(PipelineModel.load(o.model_path), test, ("sentiment",))
        score = accuracy(scored, "sentiment", "predicted_sentiment").first()
        results.append(Contender(name, o.n_train, score.n, score.accuracy_pct, o.model_path))
    return tuple(results)


def promote(spark: SparkSession, live: Contender, candidate: Contender, service: str) -> DataFrame:
    """Put the better model, the candidate if equal, into ``service`` (see
    ``sinks.serve_model``). The live one goes there first, for a return to it."""
    better = live.model_path is None or (candidate.accuracy_pct or 0.0) >= (live.accuracy_pct or 0.0)
    for model_path in (live.model_path, candidate.model_path if better else None):
        if model_path:
            serve_model(spark, model_path, service)
    table = [(c.name, c.n_train, c.n_test, c.accuracy_pct, served) for c, served in ((live, not better), (candidate, better))]
    return spark.createDataFrame(table, "model string, n_train bigint, n_test bigint, accuracy_pct double, in_service boolean")


def preview_promotion(incoming: DataFrame, live: Contender, candidate: Contender) -> DataFrame:
    """For each film, how many unlabelled reviews the two models class differently, and
    how many each finds positive. A null film is a group of its own. Where there is no
    model, it predicts nothing, which differs from any class.

    Both models score a review where it lies; only its key, film and the two classes
    are shuffled, to count each review once."""
    rows = incoming.select("review_id", "film_id", "review").where(F.col("review").isNotNull())
    for c in (live, candidate):
        if c.model_path:
            rows = PipelineModel.load(c.model_path).transform(rows).select(*rows.columns, F.col("predicted_sentiment").alias(c.name))
        else:
            rows = rows.withColumn(c.name, F.lit(None).cast("string"))
    once = rows.drop("review").dropDuplicates(["review_id"])
    return once.groupBy("film_id").agg(
        F.count(F.lit(1)).alias("scored"),
        F.count_if(~F.col(live.name).eqNullSafe(F.col(candidate.name))).alias("changed"),
        *(F.count_if(F.col(c.name) == "positive").alias(f"{c.name}_positive") for c in (live, candidate)),
    )


def learning_curve(features: DataFrame, train_pcts: Sequence[int] = (10, 25, 50, 100), concurrency: int = 4) -> DataFrame:
    """Accuracy on the rows used and on all test rows of models trained on growing parts of the
    train side; null where the rows used have fewer than two classes.

    ``features`` holds ``review_id, label, features``. Reviews come in the order of a hash of
    their key, so each part contains the smaller ones and no review is divided. The ends of
    the parts are quantiles of that hash, found in one aggregation without a sort."""
    spark = features.sparkSession
    rows = features.select("label", "features", "review_id", F.xxhash64("review_id").alias("place"), split.side("review_id").alias("side"))
    train = rows.where(F.col("side") == "train")
    shares = [pct / 100 for pct in train_pcts]
    # A relative error of 0.001% of the reviews; exact for up to 100,000.
    ends = train.select("place").distinct().agg(F.percentile_approx("place", shares, 100_000)).first()[0] or [0] * len(shares)

    def score(pct: int, end: int) -> tuple:
        part = train if pct == 100 else train.where(F.col("place") <= end)
        n_reviews, n_rows, n_classes = part.agg(
            F.count_distinct("review_id"), F.count(F.lit(1)), F.count_distinct("label")
        ).first()
        test = rows.where(F.col("side") == "test")
        if n_classes < 2:
            return pct, n_reviews, n_rows, test.count(), None, None
        model = ev.fit_once(part.select("label", "features"))
        on_part, on_test = (accuracy(model.transform(r)).first() for r in (part, test))
        return pct, n_reviews, n_rows, on_test.n, on_part.accuracy_pct, on_test.accuracy_pct

    with ThreadPoolExecutor(max_workers=concurrency) as pool:
        results = list(pool.map(score, train_pcts, ends))
    columns = "train_pct int, n_reviews bigint, n_rows bigint, n_test bigint, train_accuracy_pct double, test_accuracy_pct double"
    return spark.createDataFrame(results, columns)


def tune_features(tokens: DataFrame, out: str, widths: Sequence[int] = (250, 1000, 4000), penalties: Sequence[float] = (0.0, 0.01, 0.1),
                  standard: tuple[int, float] = (250, 0.0), concurrency: int = 3) -> DataFrame:
    """Mean weighted F1 over two folds of the train rows for each hash width and L2 penalty,
    and the held-out accuracy of the best pair and of the ``standard`` one. Ties go to fewer
    buckets, then to the smaller penalty.

    ``tokens`` holds ``review_id, sentiment, tokens``. Classes are numbered by the train rows, so
    test rows have no part in the choice. The chosen model, which scores raw text, is saved
    as ``<out>/model``."""
    spark = tokens.sparkSession
    rows = tokens.select("sentiment", "tokens", split.side("review_id").alias("side"), split.fold("review_id").alias("fold"))
    train, test = (rows.where(F.col("side") == s) for s in ("train", "test"))
    indexer = fx.label_indexer().fit(train.select("sentiment"))
    decoder = label_decoder(list(indexer.labels))
    spec = ev.logistic_regression()
    lr = spec.estimator
    grid = [{lr.regParam: float(p)} for p in sorted(penalties)]

    def hashed(width: int) -> DataFrame:
        return fx.hashing_tf("tokens", "features", width).transform(indexer.transform(train)).select("label", "features", "fold")

    def search(width: int):
        part = ev.training_layout(hashed(width), n_train).persist()
        try:
            return ev.tune(part, ev.ClassifierSpec(spec.name, lr, grid, lr.regParam), parallelism=ev.fits_at_once(spark, n_train, 3))
        finally:
            part.unpersist()

    def score(width: int, model) -> float | None:
        predicted = decoder.transform(model.transform(fx.hashing_tf("tokens", "features", width).transform(test)))
        return accuracy(predicted, "sentiment", "predicted_sentiment").first().accuracy_pct

    n_train, widths = train.count(), sorted(widths)
    with ThreadPoolExecutor(max_workers=ev.fits_at_once(spark, n_train, concurrency)) as pool:
        searches = dict(zip(widths, pool.map(search, widths)))
    f1 = {(w, g[lr.regParam]): float(m) for w in widths for g, m in zip(grid, searches[w].avgMetrics)}
    best = max(f1, key=lambda setting: (f1[setting], -setting[0], -setting[1]))
    # Each search ends with a fit of its best setting on all train rows.
    model = searches[best[0]].bestModel
    PipelineModel([*text_stages(), fx.hashing_tf("tokens", "features", best[0]), model, decoder]).save(f"{out}/model")
    scores = {best: score(best[0], model)}
    if standard in f1 and standard != best:
        scores[standard] = score(standard[0], ev.fit_once(hashed(standard[0]), lr.copy({lr.regParam: standard[1]})))
    table = [(*setting, f1[setting], setting == best, scores.get(setting)) for setting in f1]
    return spark.createDataFrame(table, "n_buckets int, reg_param double, mean_f1 double, chosen boolean, accuracy_pct double")


def learn_from_incoming(features: DataFrame, incoming: DataFrame, labelled: ev.TrainOutcome, out: str, featurizer_path: str,
                        labels: list[str], confidence: float = 0.9) -> DataFrame:
    """Train once more with the unlabelled reviews of which the ``labelled`` model is sure, taken
    with the class that it predicts, and compare both models on the same test rows.

    ``features`` are the rows that ``labelled`` was trained and tested on. The saved model hashes the
    incoming texts the same way, so its output is the new training rows. They are stored under
    ``out``, and the new model beside them."""
    spark = features.sparkSession
    texts = incoming.select("review_id", "review").where(F.col("review").isNotNull())
    scored = ev.with_probability(PipelineModel.load(labelled.model_path).transform(texts)).where(F.col("probability") >= confidence)
    added = scored.select("review_id", F.col("prediction").alias("label"), "features").dropDuplicates(["review_id"])
    added.write.parquet(f"{out}/added")
    added = spark.read.parquet(f"{out}/added")
    known = features.select("review_id", "label", "features", split.side("review_id").alias("given_side"))
    extended = ev.train_evaluate(
        spark, known.unionByName(added.withColumn("given_side", F.lit("train"))), "extended", ev.logistic_regression(), f"{out}/models",
        featurizer_path, labels, side=F.col("given_side"),
    )
    n_added = extended.n_train - labelled.n_train
    table = [("labelled", labelled.n_train, 0, labelled.n_test, labelled.accuracy_pct),
             ("extended", labelled.n_train, n_added, extended.n_test, extended.accuracy_pct)]
    return spark.createDataFrame(table, "model string, n_labelled bigint, n_added bigint, n_test bigint, accuracy_pct double")


def audit_labels(usable: DataFrame, out: str) -> DataFrame:
    """Judge each labelled review by a model that never saw its text: ``review_id, sentiment,
    predicted_sentiment, given_probability``. A low probability of the given class marks a doubtful label.

    A hash of the text puts each review into one of two parts; a part is judged by the model of the
    other one, and by none (nulls) if that has fewer than two classes. Hashed counts are stored
    once under ``out``, a folder for each part."""
    spark = usable.sparkSession
    rows = spread(usable).select("review_id", "sentiment", split.key_bucket("review", "audit", 2).alias("part"), standard_tokens("review").alias("tokens"))
    hashed = fx.hashing_tf("tokens", "features").transform(rows).drop("tokens")
    hashed.write.partitionBy("part").parquet(f"{out}/features")
    hashed = spark.read.schema(hashed.schema).parquet(f"{out}/features")

    def judge(part: int) -> DataFrame:
        judged, others = hashed.where(F.col("part") == part), hashed.where(F.col("part") == 1 - part)
        indexer = fx.label_indexer().fit(others.select("sentiment"))
        labels = list(indexer.labels)
        if len(labels) < 2:
            nothing = {"predicted_sentiment": F.lit(None).cast("string"), "given_probability": F.lit(None).cast("double")}
            return judged.select("review_id", "sentiment").withColumns(nothing)
        model = ev.fit_once(indexer.transform(others).select("label", "features"))
        place = F.array_position(F.array(*map(F.lit, labels)), F.col("sentiment")).cast("int")
        given = F.when(place > 0, F.get(to_array("probability"), place - 1)).otherwise(0.0)
        return label_decoder(labels).transform(model.transform(judged)).select(
            "review_id", "sentiment", "predicted_sentiment", given.alias("given_probability")
        )

    with ThreadPoolExecutor(max_workers=2) as pool:
        first, second = pool.map(judge, (0, 1))
    return first.unionByName(second)
