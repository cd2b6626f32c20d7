"""Feature-set, training and scoring jobs, each ``fn(spark, data_dir)``.

Stored outputs (token table, feature sets, models, score tables) go under
the shared folder named by ``spark.checkpoint.dir``. Each is a new folder or a new
version, so a result stays readable when its job runs again.
Within one Spark application the featurized sets and the tuned hashed-count
model are built once for each state of the input files and reused by the jobs
that read them; new, changed or removed files lead to new ones.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentimill.functions.vectors import to_array, vector_entries
from sentimill.jobs.features import idf_ctes
from sentimill.jobs.sqltext import KEPT, KEPT_TOKENS_CTE
from sentimill.jobs.terms import EXPLODED_CTES
from sentimill.operators import split
from sentimill.operators.corpus import CLASSES, kept_rows
from sentimill.operators.features import NUM_FEATURES
from sentimill.operators.terms import leading_words
from sentimill.operators.upsert import latest_per_key
from sentimill.plans import evaluate as ev
from sentimill.plans.featurize import FEATURE_SETS, FeaturizeOutput, audit_facts, featurize
from sentimill.plans.run import labelled_texts, run
from sentimill.session import work_dir
from sentimill.sources import tables
from sentimill.sources.sinks import publish_table, publish_verified, read_partition
from sentimill.sources.tables import broadcast_if_bounded

KEY = ("review_id", "ingested_at")
_BUILT: dict = {}


def once(spark: SparkSession, key: tuple, build):
    """What ``build`` returns, built on the first call with ``key`` in this application."""
    k = (spark.sparkContext.applicationId, *key)
    if k not in _BUILT:
        _BUILT[k] = build()
    return _BUILT[k]


def corpus_state(spark: SparkSession, data_dir: str) -> str:
    """A digest of the names, sizes and times of the corpus files."""
    facts = ("file_path", "file_size", "file_modification_time")
    files = tables.reviews(spark, data_dir).select(*(F.col(f"_metadata.{f}") for f in facts)).distinct()
    state = files.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*facts).cast("decimal(38,0)"))).first()
    return f"{state[0]}:{state[1]}"


def featurized(spark: SparkSession, data_dir: str, sets: tuple[str, ...] = FEATURE_SETS) -> FeaturizeOutput:
    """The stored feature sets of the corpus under ``data_dir``."""
    state = corpus_state(spark, data_dir)

    def build():
        out = work_dir(spark, "corpus-" + "+".join(sets), data_dir, unique=True)
        return featurize(spark, tables.reviews(spark, data_dir), out, sets)
    return once(spark, ("featurize", data_dir, state, sets), build)


def hashed_training(spark: SparkSession, data_dir: str) -> ev.TrainOutcome:
    """Logistic regression tuned on the hashed-count set."""
    state = corpus_state(spark, data_dir)

    def build():
        f = featurized(spark, data_dir, ("hashed_tf",))
        models = work_dir(spark, "models-hashed_tf", data_dir, unique=True)
        feats = spark.read.parquet(f.set_paths["hashed_tf"])
        return ev.train_evaluate(spark, feats, "hashed_tf", ev.logistic_regression(), models,
                                 f.featurizer_paths["hashed_tf"], f.labels)
    return once(spark, ("train", data_dir, state), build)


def _hashed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(featurized(spark, data_dir, ("hashed_tf",)).set_paths["hashed_tf"])


def _test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _hashed_rows(spark, data_dir).where(split.side("review_id") == "test")


def featurize_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all three feature sets; return the hashed-count set as
    (row, bucket, count) entries read back from storage."""
    f = featurized(spark, data_dir)
    stored = spark.read.parquet(f.set_paths["hashed_tf"])
    return vector_entries(stored, "features", (*KEY, "label"), "bucket", "count")


def featurize_tfidf_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the TF-IDF set; return its non-zero counts with their weights."""
    f = featurized(spark, data_dir, ("tfidf",))
    stored = spark.read.parquet(f.set_paths["tfidf"])
    pairs = F.arrays_zip(to_array("rawfeatures").alias("count"), to_array("features").alias("tfidf"))
    exploded = stored.select(*KEY, "label", F.posexplode(pairs).alias("bucket", "v"))
    return exploded.where(F.col("v.count") != 0).select(*KEY, "label", "bucket", "v.count", "v.tfidf")


def w2v_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the word-vector set; return it with the class and label."""
    f = featurized(spark, data_dir, ("word2vec",))
    stored = spark.read.parquet(f.set_paths["word2vec"])
    return stored.select(*KEY, "sentiment", "label", to_array("features").alias("features"))


def partitioned_feature_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the hashed-count set partitioned by label, read it back and check the
    rows per label against the source before it takes the place of earlier output;
    returns the read-back counts."""
    rows = _hashed_rows(spark, data_dir).select(*KEY, "label", "features")
    return publish_verified(rows, work_dir(spark, "partitioned_feature_write", data_dir), "label")


def read_label_partition(spark: SparkSession, data_dir: str, label: float = 0.0) -> DataFrame:
    """Rows stored under one label of the hashed-count set, read through
    partition pruning, with their token count."""
    path = featurized(spark, data_dir, ("hashed_tf",)).set_paths["hashed_tf"]
    rows = read_partition(spark, path, "label", float(label))
    n_tokens = F.aggregate(to_array("features"), F.lit(0.0), lambda acc, x: acc + x)
    return rows.select(*KEY, "label", n_tokens.alias("n_tokens"))


def train_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tuned logistic regression on the hashed-count set: held-out accuracy."""
    return ev.result_table(spark, [hashed_training(spark, data_dir)])


def grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-fold cross-validated weighted F1 per maxIter setting."""
    return ev.grid_table(spark, ev.logistic_regression(), hashed_training(spark, data_dir).cv_model)


def model_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients and intercepts of the tuned model."""
    return ev.coefficient_table(spark, hashed_training(spark, data_dir).best_model)


def explain_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tuned model's weight of each hash bucket for each class, with the
    bucket's most frequent word and how much of the bucket that word is."""
    f = featurized(spark, data_dir, ("hashed_tf",))
    weights = ev.class_weights(spark, hashed_training(spark, data_dir).best_model, f.labels, NUM_FEATURES)
    words = broadcast_if_bounded(leading_words(spark.read.parquet(f.tokens_path), NUM_FEATURES), NUM_FEATURES)
    return weights.join(words, "bucket", "left").select("sentiment", "bucket", "weight", "word", "word_share")


def logistic_regression_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One unpenalised fit (at most 100 iterations) on the train rows."""
    train = _hashed_rows(spark, data_dir).where(split.side("review_id") == "train").select("label", "features")
    return ev.coefficient_table(spark, ev.fit_once(train))


def batch_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows scored by the tuned model."""
    model = hashed_training(spark, data_dir).best_model
    pred = ev.with_probability(model.transform(_test_rows(spark, data_dir)))
    return pred.select(*KEY, "label", "prediction", "probability")


def misclassified_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out reviews the saved model gets wrong, with their text. The
    saved model scores raw text itself (cleaning and hashing included)."""
    model = PipelineModel.load(hashed_training(spark, data_dir).model_path)
    kept = kept_rows(tables.reviews(spark, data_dir).select(*KEY, "sentiment", "review"))
    test = kept.where(split.side("review_id") == "test")
    scored = ev.score_text(model, test, (*KEY, "sentiment", "review"))
    wrong = scored.where(F.col("predicted_sentiment") != F.col("sentiment"))
    return wrong.select(*KEY, "sentiment", "predicted_sentiment", "probability", "review")


def model_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the tuned classifier, load it back and score the test rows with
    both copies in one pass."""
    model = hashed_training(spark, data_dir).best_model
    path = work_dir(spark, "model_round_trip", data_dir, unique=True)
    model.save(path)
    loaded = LogisticRegressionModel.load(path)
    first = model.copy().setPredictionCol("prediction").setProbabilityCol("__p1").setRawPredictionCol("__r1")
    second = loaded.setPredictionCol("reloaded_prediction").setProbabilityCol("__p2").setRawPredictionCol("__r2")
    scored = second.transform(first.transform(_test_rows(spark, data_dir)))
    return scored.select(*KEY, "prediction", "reloaded_prediction")


def score_new_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score unlabelled incoming reviews with the saved model (cleaning
    included) and store one prediction per review id.

    Rows are scored where they lie and only the small score rows are
    de-duplicated, so no review text is shuffled.
    """
    model = PipelineModel.load(hashed_training(spark, data_dir).model_path)
    incoming = tables.incoming_reviews(spark, data_dir).select("review_id", "review").where(F.col("review").isNotNull())
    scored = ev.score_text(model, incoming, ("review_id",)).dropDuplicates(["review_id"])
    return publish_table(scored, work_dir(spark, "score_new_reviews", data_dir))


def film_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy of the saved hashed-count model per film, to find
    films whose reviews the classifier handles badly. Test rows are scored
    where they lie and aggregated per film before meeting the catalogue."""
    model = PipelineModel.load(hashed_training(spark, data_dir).model_path)
    kept = kept_rows(tables.reviews(spark, data_dir).select(*KEY, "film_id", "sentiment", "review"))
    test = kept.where((split.side("review_id") == "test") & F.col("film_id").isNotNull())
    scored = ev.score_text(model, test, ("film_id", "sentiment"))
    per_film = scored.groupBy("film_id").agg(
        F.count(F.lit(1)).alias("n_test"),
        F.count_if(F.col("predicted_sentiment") == F.col("sentiment")).alias("correct"),
    )
    films = broadcast_if_bounded(tables.films(spark, data_dir).select("film_id", "title"), 1_000_000)
    joined = per_film.join(films, "film_id", "left")
    return joined.select(
        "film_id", "title", "n_test", "correct", (F.col("correct") / F.col("n_test") * 100.0).alias("accuracy_pct")
    )


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How confident the saved model is on incoming reviews: scored reviews
    per predicted class and probability tenth (0.5 to 0.6, ..., 0.9 to 1.0
    for two classes), to watch confidence drift over deliveries."""
    scored = score_new_reviews(spark, data_dir)
    bin_start = F.least(F.floor(F.col("probability") * 10), F.lit(9)) / 10.0
    return scored.groupBy("predicted_sentiment", bin_start.alias("bin_start")).agg(
        F.count(F.lit(1)).alias("reviews")
    )


def feature_set_comparison(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    """Where the comparison table and the tuned models of all feature sets are stored."""
    state = corpus_state(spark, data_dir)

    def build():
        f = featurized(spark, data_dir)
        models = work_dir(spark, "models", data_dir, unique=True)
        table, _ = ev.compare_feature_sets(spark, f.set_paths, models, None, f.featurizer_paths, f.labels)
        target = work_dir(spark, "compare_feature_sets", data_dir, unique=True)
        table.write.parquet(target)
        return target, models
    return once(spark, ("compare", data_dir, state), build)


def compare_feature_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy of the tuned classifier on each feature set."""
    return spark.read.parquet(feature_set_comparison(spark, data_dir)[0])


def film_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each film was received: the classes of its labelled reviews, latest
    versions only, and those that the best saved model predicts for its
    unlabelled ones."""
    table, models = feature_set_comparison(spark, data_dir)
    best = spark.read.parquet(table).orderBy(F.col("accuracy_pct").desc(), "feature_set").first()
    model = PipelineModel.load(f"{models}/{best.classifier}_{best.feature_set}")
    incoming = tables.incoming_reviews(spark, data_dir).select("review_id", "film_id", "review").where(F.col("review").isNotNull())
    predicted = ev.score_text(model, incoming, ("review_id", "film_id")).dropDuplicates(["review_id"])
    labelled = latest_per_key(tables.reviews(spark, data_dir).select(*KEY, "film_id", "sentiment"))
    classes = labelled.select("film_id", F.lit("labelled").alias("origin"), "sentiment").unionByName(
        predicted.select("film_id", F.lit("predicted").alias("origin"), F.col("predicted_sentiment").alias("sentiment"))
    )
    names = [f"{origin}_{c}" for origin in ("labelled", "predicted") for c in CLASSES]
    wanted = F.concat_ws("_", "origin", "sentiment")
    per_film = classes.where(F.col("film_id").isNotNull()).groupBy("film_id").agg(*(F.count_if(wanted == n).alias(n) for n in names))
    films = tables.films(spark, data_dir).select("film_id", "title").join(per_film, "film_id", "left").fillna(0, subset=names)
    positive = F.col("labelled_positive") + F.col("predicted_positive")
    negative = F.col("labelled_negative") + F.col("predicted_negative")
    return films.withColumn("positive_share", F.try_divide(positive, positive + negative))


def run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run facts as a table: rows read, nulls, rows kept, class sizes."""
    return audit_facts(tables.reviews(spark, data_dir).select("review", "sentiment"))


# DuckDB statements for the exact parts of the jobs above. The label of a
# class is its rank by descending rows, ties by string, from 0.0.
LABELS_CTE = f"""lab AS (
  SELECT sentiment, count(*) AS n,
         CAST(row_number() OVER (ORDER BY count(*) DESC, sentiment ASC) - 1 AS DOUBLE) AS label
  FROM reviews WHERE {KEPT} GROUP BY sentiment)"""

FEATURIZE_CORPUS_SQL = f"""
WITH {EXPLODED_CTES}, {LABELS_CTE}
SELECT ex.review_id, ex.ingested_at, lab.label, bucket, CAST(count(*) AS DOUBLE) AS count
FROM ex JOIN b USING (t) JOIN lab USING (sentiment)
GROUP BY rk, ex.review_id, ex.ingested_at, lab.label, bucket
"""

FEATURIZE_TFIDF_SET_SQL = f"""
WITH {idf_ctes()}, {LABELS_CTE}
SELECT c.review_id, c.ingested_at, lab.label, c.bucket, c.count, c.count * w.idf AS tfidf
FROM c JOIN w USING (bucket) JOIN k USING (rk) JOIN lab ON lab.sentiment = k.sentiment
"""

READ_LABEL_PARTITION_SQL = f"""
WITH {KEPT_TOKENS_CTE}, {LABELS_CTE}
SELECT review_id, ingested_at, label, CAST(len(tokens) AS DOUBLE) AS n_tokens
FROM kept JOIN lab USING (sentiment) WHERE label = 0.0
"""

PARTITIONED_FEATURE_WRITE_SQL = f"WITH {LABELS_CTE} SELECT label, n AS \"rows\" FROM lab"

RUN_AUDIT_SQL = f"""
WITH a AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE review IS NULL) AS nt,
         count(*) FILTER (WHERE sentiment IS NULL) AS nc,
         count(*) FILTER (WHERE {KEPT}) AS kept,
         count(*) FILTER (WHERE {KEPT} AND sentiment = 'positive') AS pos,
         count(*) FILTER (WHERE {KEPT} AND sentiment = 'negative') AS neg
  FROM reviews)
SELECT 'read' AS stage, 'rows' AS metric, CAST(n AS DOUBLE) AS value FROM a
UNION ALL SELECT 'profile', 'nulls:review', CAST(nt AS DOUBLE) FROM a WHERE nt > 0
UNION ALL SELECT 'profile', 'null_pct:review', nt * 100.0::DOUBLE / n FROM a WHERE nt > 0
UNION ALL SELECT 'profile', 'nulls:sentiment', CAST(nc AS DOUBLE) FROM a WHERE nc > 0
UNION ALL SELECT 'profile', 'null_pct:sentiment', nc * 100.0::DOUBLE / n FROM a WHERE nc > 0
UNION ALL SELECT 'drop', 'rows', CAST(kept AS DOUBLE) FROM a
UNION ALL SELECT 'balance', 'positive', CAST(pos AS DOUBLE) FROM a
UNION ALL SELECT 'balance', 'negative', CAST(neg AS DOUBLE) FROM a
"""


def classify_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training job on another table: how well each feature set tells a
    document's language."""
    docs = labelled_texts(tables.read_table(spark, data_dir, "documents"), "text", "lang", "doc_id", None)
    root = work_dir(spark, "classify_documents", data_dir, unique=True)
    sets = featurize(spark, docs, f"{root}/data")
    table, _ = ev.compare_feature_sets(spark, sets.set_paths, f"{root}/models", None, sets.featurizer_paths, sets.labels)
    return table


def end_to_end_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole job from the raw corpus location: feature sets, saved
    models, the comparison table and the run facts, all stored."""
    root = work_dir(spark, "end_to_end_run", data_dir)
    return run(spark, tables.table_path(data_dir, "reviews"), f"{root}/data", f"{root}/models", f"{root}/results")
