"""Prepare and featurize a labelled corpus into stored feature sets.

Flow: kept rows -> label index -> standard tokens, written once as a token
table in the shared folder (this cuts the lineage and lets the three feature
sets and any later statistics reuse the tokens) -> for each feature set, fit
its stages on the token table, write the set as Parquet partitioned by label
and save a text-to-features ``PipelineModel`` so new text can be scored with
the same cleaning, hashing and fitted weights.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.ml.feature import IndexToString, SQLTransformer, StopWordsRemover, StringIndexerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentimill.functions.text import (
    NOT_ASCII_LETTER_OR_SPACE, NOT_LETTER_RUN, SELF_CLOSING_MARKUP, SPACE_RUN, STOP_WORDS, TAG,
)
from sentimill.operators import features as fx
from sentimill.operators import split
from sentimill.operators.corpus import CLASSES
from sentimill.operators.word_vectors import WordVectors
from sentimill.session import remove_folder
from sentimill.sources.sinks import write_partitioned
from sentimill.sources.tables import spread

FEATURE_SETS = ("hashed_tf", "tfidf", "word2vec")
KEY = ("review_id", "ingested_at")

# The cleanings of functions.text as Spark SQL for a SQLTransformer, so that a
# saved model carries its own; {c} is the text column.
CLEANING_SQL = {
    "standard": (
        f"lower(regexp_replace(regexp_replace(CASE WHEN instr({{c}}, '/>') > 0 THEN regexp_replace({{c}}, r'{SELF_CLOSING_MARKUP}', '') "
        f"ELSE {{c}} END, r'{NOT_ASCII_LETTER_OR_SPACE}', ''), r'{SPACE_RUN}', ' '))"
    ),
    "safe": f"trim(lower(regexp_replace(replace(regexp_replace({{c}}, r'{TAG}', ' '), char(39), ''), r'{NOT_LETTER_RUN}', ' ')))",
}


def text_stages(text_col: str = "review", tokens_col: str = "tokens", words_col: str = "words", cleaning: str = "standard") -> list:
    """Transformers from raw text to tokens: clean and split into ``words``
    (SQLTransformer), then drop stop words into ``tokens`` (StopWordsRemover).

    A null text gives no words (never null), because the stop-word stage cannot
    take a null and Spark may evaluate it before a null filter."""
    cleaned = CLEANING_SQL[cleaning].replace("{c}", text_col)
    words = f"coalesce(filter(split({cleaned}, ' '), w -> w <> ''), array())"
    sql = SQLTransformer(statement=f"SELECT *, {words} AS {words_col} FROM __THIS__")
    stop = StopWordsRemover(inputCol=words_col, outputCol=tokens_col, stopWords=list(STOP_WORDS), caseSensitive=False)
    return [sql, stop]


@dataclass
class FeaturizeOutput:
    """Where a featurize run stored its outputs."""

    root: str
    tokens_path: str
    set_paths: dict[str, str] = field(default_factory=dict)
    featurizer_paths: dict[str, str] = field(default_factory=dict)
    labels: list[str] = field(default_factory=list)
    label_model_path: str = ""
    audit_path: str = ""

    @classmethod
    def at(cls, root: str, sets: Sequence[str]) -> FeaturizeOutput:
        """The outputs of a finished run that built ``sets`` under ``root``."""
        label_model = f"{root}/models/label_index"
        return cls(
            root, f"{root}/tokens/complete=true", {s: f"{root}/sets/{s}" for s in sets}, {s: f"{root}/featurizers/{s}" for s in sets},
            list(StringIndexerModel.load(label_model).labels), label_model, f"{root}/run_audit",
        )


def audit_facts(reviews: DataFrame, text_col: str = "review", class_col: str = "sentiment", has_text: Column | None = None) -> DataFrame:
    """The run facts, as ``(stage, metric, value)`` rows
    from one scan: rows read, nulls and null percent of the text and class
    columns (only when present), rows kept, and the two class sizes.
    ``has_text`` tells where a text was, by default from the text itself."""
    has_text = F.col(text_col).isNotNull() if has_text is None else has_text
    kept = has_text & F.col(class_col).isNotNull()
    agg = reviews.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(~has_text).alias("n_text"),
        F.count_if(F.col(class_col).isNull()).alias("n_class"),
        F.count_if(kept).alias("kept"),
        *[F.count_if(kept & (F.col(class_col) == c)).alias(f"c_{c}") for c in CLASSES],
    )
    entries = [("read", "rows", F.col("n"), F.lit(True))]
    for col, nulls in ((text_col, "n_text"), (class_col, "n_class")):
        entries.append(("profile", f"nulls:{col}", F.col(nulls), F.col(nulls) > 0))
        entries.append(("profile", f"null_pct:{col}", F.try_divide(F.col(nulls) * 100.0, F.col("n")), F.col(nulls) > 0))
    entries.append(("drop", "rows", F.col("kept"), F.lit(True)))
    for c in CLASSES:
        entries.append(("balance", c, F.col(f"c_{c}"), F.lit(True)))
    structs = [
        F.struct(F.lit(s).alias("stage"), F.lit(m).alias("metric"), v.cast("double").alias("value"), keep.alias("keep"))
        for s, m, v, keep in entries
    ]
    return agg.select(F.inline(F.array(*structs))).where("keep").drop("keep")


def write_token_table(reviews: DataFrame, out: str, text_col: str = "review", class_col: str = "sentiment",
                      extra: tuple[str, ...] = (), cleaning: str = "standard") -> tuple[str, DataFrame]:
    """Tokenize the corpus and write the token table ``(review_id, ingested_at,
    <class>, tokens, has_text, ...)``. Returns the path of its complete rows and the run facts.

    The raw text is read once, here. Rows without text or class are stored apart and
    without tokens, so the facts come from two small columns of what was written."""
    rows = spread(reviews.select(*KEY, text_col, class_col, *extra)).withColumns(
        {"has_text": F.col(text_col).isNotNull(), "complete": F.col(text_col).isNotNull() & F.col(class_col).isNotNull()}
    )
    tokenized = PipelineModel(text_stages(text_col, "tokens", cleaning=cleaning)).transform(rows).drop(text_col, "words")
    tokenized = tokenized.withColumn("tokens", F.when(F.col("complete"), F.col("tokens")))
    path = f"{out}/tokens"
    tokenized.write.partitionBy("complete").parquet(path)
    stored = reviews.sparkSession.read.schema(tokenized.schema).parquet(path)
    return f"{path}/complete=true", audit_facts(stored, text_col, class_col, F.col("has_text"))


def featurize(
    spark: SparkSession,
    reviews: DataFrame,
    out: str,
    sets: tuple[str, ...] = FEATURE_SETS,
    fit_scope: str = "all",
    w2v: fx.Word2VecSettings | None = None,
    num_features: int = fx.NUM_FEATURES,
    cleaning: str = "standard",
) -> FeaturizeOutput:
    """Build the requested feature sets from raw reviews and store them in the new
    folder ``out``.

    ``fit_scope="all"`` fits IDF, word vectors and the scaler on every kept
    row (the default); ``"train"`` fits them on the train side of
    the review-id split only, so held-out rows never shape the features.
    ``cleaning`` is "standard" or "safe" (see ``functions.text``).
    Each stored set holds ``review_id, ingested_at, sentiment, features``
    (plus ``rawfeatures`` for TF-IDF) under ``label=<value>`` folders; the
    run facts (rows read, nulls, rows kept, class sizes) are stored too.
    """
    if fit_scope not in ("all", "train"):
        raise ValueError(f"fit_scope must be 'all' or 'train', not {fit_scope!r}")
    tokens_path, facts = write_token_table(reviews, out, cleaning=cleaning)
    facts.write.parquet(f"{out}/run_audit")
    stored = spark.read.parquet(tokens_path)
    # The label order is fitted on the stored class column (a narrow
    # columnar read), not on the raw text a second time.
    indexer = fx.label_indexer("sentiment", "label").fit(stored.select("sentiment"))
    indexer.save(f"{out}/models/label_index")

    tokens = indexer.transform(stored)
    fit_rows = tokens if fit_scope == "all" else tokens.where(split.side("review_id") == "train")
    base = list(KEY) + ["sentiment", "label"]
    for name in sets:
        if name == "hashed_tf":
            stages = [fx.hashing_tf("tokens", "features", num_features)]
            cols = ["features"]
        elif name == "tfidf":
            tf = fx.hashing_tf("tokens", "rawfeatures", num_features)
            idf = fx.fit_idf(tf.transform(fit_rows).select("rawfeatures"), "rawfeatures", "features")
            stages = [tf, idf]
            cols = ["rawfeatures", "features"]
        elif name == "word2vec":
            model = fx.fit_word_vectors(fit_rows, "tokens", w2v or fx.Word2VecSettings())
            model.setInputCol("tokens").setOutputCol("embedding")
            scaler = fx.fit_min_max(model.transform(fit_rows.select("tokens")), "embedding", "features")
            stages = [model, scaler]
            cols = ["features"]
        else:
            raise ValueError(f"unknown feature set {name!r}")
        featurizer = PipelineModel(stages)
        write_partitioned(featurizer.transform(tokens).select(*base, *cols), f"{out}/sets/{name}", "label")
        PipelineModel(text_stages("review", "tokens", cleaning=cleaning) + stages).save(f"{out}/featurizers/{name}")
        if isinstance(stages[0], WordVectors):
            remove_folder(spark, stages[0].path)  # the saved featurizer has its own copy
    return FeaturizeOutput.at(out, sets)


def label_decoder(labels: list[str], prediction_col: str = "prediction",
                  out: str = "predicted_sentiment") -> IndexToString:
    """Predicted label index back to its class string."""
    return IndexToString(inputCol=prediction_col, outputCol=out, labels=labels)
