"""Feature operators: hashed term frequencies, IDF, TF-IDF, word vectors,
document embeddings and min-max scaling.

Fitted state (IDF weights, scaler ranges, label order) comes from stock MLlib
estimators, the word vectors of large corpora from ``word_vectors``, so the fitted stages can be saved in a
``PipelineModel`` and score new text later. Per-row work is narrow; the fits
are tree aggregations whose results are model-sized.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import IDF, HashingTF, MinMaxScaler, StringIndexer, Word2Vec
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentimill.functions.vectors import to_array, to_vector, vector_entries
from sentimill.operators.word_vectors import SkipGram
from sentimill.sources.tables import broadcast_if_bounded, has_at_most

NUM_FEATURES = 250
# Tokens from which one task of a word-vector fit learns.
TOKENS_PER_TASK = 2_000_000
# MLlib learns the vectors of at most so many tokens, and holds at most so many values of them
# on the driver. Beyond, each task has enough text to learn well from noise words.
MLLIB_TOKENS, MLLIB_VALUES = 4_000_000, 10_000_000


@dataclass(frozen=True)
class Word2VecSettings:
    """Skip-gram settings: 250 dimensions, minimum count 5, window 5, one pass."""

    vector_size: int = 250
    min_count: int = 5
    window_size: int = 5
    max_iter: int = 1
    step_size: float = 0.025
    max_sentence_length: int = 1000
    # Least number of training partitions. The vectors depend on it, so it follows
    # the size of the corpus, not that of the cluster. More average more models.
    num_partitions: int = 8
    seed: int = 11

    def estimator(self, input_col: str, output_col: str) -> Word2Vec:
        return Word2Vec(
            vectorSize=self.vector_size, minCount=self.min_count, windowSize=self.window_size,
            maxIter=self.max_iter, stepSize=self.step_size, maxSentenceLength=self.max_sentence_length,
            numPartitions=self.num_partitions, seed=self.seed,
            inputCol=input_col, outputCol=output_col,
        )


def label_indexer(class_col: str = "sentiment", label_col: str = "label") -> StringIndexer:
    """Classes numbered from 0.0 by descending frequency, ties by string."""
    return StringIndexer(inputCol=class_col, outputCol=label_col, stringOrderType="frequencyDesc")


def hashing_tf(tokens_col: str = "tokens", out: str = "features", num_features: int = NUM_FEATURES) -> HashingTF:
    return HashingTF(inputCol=tokens_col, outputCol=out, numFeatures=num_features)


def hashed_counts(tokenized: DataFrame, keep: tuple[str, ...], tokens_col: str = "tokens",
                  num_features: int = NUM_FEATURES) -> DataFrame:
    """One row per (row, bucket) with a non-zero token count; a row without
    tokens gives no rows. Collisions add up."""
    vec = hashing_tf(tokens_col, "__tf", num_features).transform(tokenized)
    return vector_entries(vec, "__tf", keep, "bucket", "count")


def fit_idf(vectors: DataFrame, vec_col: str, out: str = "tfidf"):
    """MLlib IDF: ``ln((N + 1) / (doc_freq + 1))`` per bucket, N counting
    every row (rows without tokens included)."""
    return IDF(inputCol=vec_col, outputCol=out, minDocFreq=0).fit(vectors)


def idf_table(spark: SparkSession, idf_model) -> DataFrame:
    """The fitted weights as ``(bucket, doc_freq, idf)``, one row per bucket.
    Model-sized: one row per hash bucket."""
    doc_freq = list(idf_model.docFreq)
    weights = idf_model.idf.toArray().tolist()
    rows = [(i, int(doc_freq[i]), float(weights[i])) for i in range(len(weights))]
    return spark.createDataFrame(rows, "bucket int, doc_freq bigint, idf double")


def tfidf_entries(counts: DataFrame, weights: DataFrame, num_features: int = NUM_FEATURES) -> DataFrame:
    """Weight (row, bucket, count) entries by their bucket's idf. The weight
    table has one row per bucket, so its broadcast size is fixed by
    ``num_features``; a zero weight still gives a row."""
    w = broadcast_if_bounded(weights.select("bucket", "idf"), num_features)
    return counts.join(w, "bucket").withColumn("tfidf", F.col("count") * F.col("idf")).drop("idf")


def _shared_words(tokenized: DataFrame, tokens_col: str, vectors: DataFrame, most: int, known: DataFrame | None) -> tuple[pa.Table, bool]:
    """At most ``most`` rows of ``vectors`` as Arrow, and whether these are all. They are the
    words with the highest ``count`` in ``known``, by default those that ``tokenized`` has most often."""
    if has_at_most(vectors, most):
        return vectors.toArrow(), True
    if known is None:
        counts = tokenized.select(F.explode(tokens_col).alias("word")).groupBy("word").count()
        known = counts.join(vectors.select("word"), "word", "left_semi")
    frequent = known.orderBy(F.col("count").desc(), "word").limit(most).select("word")
    return vectors.join(F.broadcast(frequent), "word", "left_semi").toArrow(), False


def _add_vectors(shared: pa.Table, dim: int, spark: SparkSession, mean: bool):
    """A column function from tokens to the sum (or mean) of the vectors of those in
    ``shared``, and the other tokens. The table lies in memory once as one matrix."""
    matrix = shared["vector"].combine_chunks().flatten().to_numpy().reshape(-1, dim)
    sent = spark.sparkContext.broadcast((shared["word"].combine_chunks(), matrix))

    @F.arrow_udf("struct<vector array<double>, others array<string>>")
    def add(tokens: pa.Array) -> pa.Array:
        words, matrix = sent.value
        flat, ends = tokens.flatten(), np.concatenate([[0], np.cumsum(tokens.value_lengths().to_numpy())])
        at = pc.index_in(flat, value_set=words)
        known = at.is_valid().to_numpy(zero_copy_only=False)
        places = at.fill_null(0).to_numpy()
        sums = np.zeros((len(tokens), dim))
        for row, (a, b) in enumerate(zip(ends[:-1], ends[1:])):
            if a < b:
                sums[row] = matrix[places[a:b][known[a:b]]].sum(axis=0, dtype=np.float64) / (b - a if mean else 1)
        starts = pa.array(np.arange(len(tokens) + 1, dtype=np.int32) * dim)
        others_before = pa.array(np.concatenate([[0], np.cumsum(~known)])[ends].astype(np.int32))
        others = pa.ListArray.from_arrays(others_before, flat.filter(pa.array(~known)))
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(starts, sums.ravel()), others], ["vector", "others"])

    return add


def embed_with_table(tokenized: DataFrame, vectors: DataFrame, keep: tuple[str, ...],
                     tokens_col: str = "tokens", out: str = "embedding", word_col: str = "word",
                     vector_col: str = "vector", count_col: str | None = None, max_broadcast_bytes: int = 256 << 20) -> DataFrame:
    """Mean word vector of each row from a (word, vector) table, counting
    unknown tokens in the divisor; a row with no tokens or none known gets
    zeros. One output row per input row (a multiset stays a multiset).

    Up to ``max_broadcast_bytes`` of word vectors go to every worker as one matrix,
    and rows are embedded where they lie. Of a larger table these are the words that
    occur most, in the rows or by the table's ``count_col``. Only the other tokens are then exploded and joined with the table; as
    the frequent ones are gone, no word gathers many rows in one task. MLlib's
    ``Summarizer`` adds up their vectors, partially within each task.
    """
    words = vectors.select(F.col(word_col).alias("word"), F.col(vector_col).alias("vector"))
    dim = words.agg(F.max(F.size("vector"))).first()[0]
    if dim is None:
        raise ValueError("the word-vector table is empty")
    tokens = F.coalesce(F.col(tokens_col), F.array().cast("array<string>"))
    # A row of the table is at most one number per dimension plus the word.
    width = 4 if words.schema["vector"].dataType.elementType.typeName() == "float" else 8
    known = vectors.select(F.col(word_col).alias("word"), F.col(count_col).alias("count")) if count_col else None
    shared, all_words = _shared_words(tokenized, tokens_col, words, max(1, max_broadcast_bytes // (width * dim + 64)), known)
    add = _add_vectors(shared, dim, tokenized.sparkSession, mean=all_words)
    if all_words:
        return tokenized.select(*keep, add(tokens)["vector"].alias(out))
    zero = F.array_repeat(F.lit(0.0), dim)
    rows = tokenized.select(F.struct(*keep, F.size(tokens).alias("__n")).alias("__kept"), add(tokens).alias("__known"))
    rows = rows.withColumn("__row", F.monotonically_increasing_id())
    # The sum of the frequent words is one item, with the row's columns. Each other token is a further one.
    kept_type, nothing = rows.schema["__kept"].dataType, F.lit(None)
    item = lambda token, vector, kept: F.struct(
        token.cast("string").alias("token"), vector.cast("array<double>").alias("vector"), kept.cast(kept_type).alias("kept")
    )
    items = F.concat(
        F.array(item(nothing, F.col("__known.vector"), F.col("__kept"))), F.transform("__known.others", lambda t: item(t, nothing, nothing))
    )
    exploded = rows.select("__row", F.explode(items).alias("__item"))
    table = words.select(F.col("word").alias("__token"), F.col("vector").cast("array<double>").alias("__vec"), F.lit(0).alias("__place"))
    # Items without a token match nothing. A place of their own keeps them from gathering in one task.
    place = F.when(F.col("__item.token").isNull(), F.col("__row")).otherwise(0)
    token = F.coalesce("__item.token", F.lit(""))
    joined = exploded.join(table, (token == F.col("__token")) & (place == F.col("__place")), "left")
    sums = joined.groupBy("__row").agg(
        F.first("__item.kept", ignorenulls=True).alias("__kept"),
        Summarizer.sum(to_vector(F.coalesce("__item.vector", "__vec", zero))).alias("__sum"),
    )
    n = F.col("__kept.__n")
    mean = F.when(n > 0, F.transform(to_array("__sum"), lambda x: x / n)).otherwise(zero)
    return sums.select(*(F.col("__kept")[c].alias(c) for c in keep), mean.alias(out))


def fit_min_max(df: DataFrame, vec_col: str, out: str):
    """MLlib MinMaxScaler to [0, 1]; a constant dimension maps to 0.5."""
    return MinMaxScaler(inputCol=vec_col, outputCol=out, min=0.0, max=1.0).fit(df)


def min_max_scale_arrays(df: DataFrame, array_col: str, out: str, keep: tuple[str, ...]) -> DataFrame:
    """Scale an ``array<double>`` column per dimension over all rows."""
    vec = df.select(*keep, to_vector(array_col).alias("__v"))
    model = fit_min_max(vec, "__v", "__scaled")
    return model.transform(vec).select(*keep, to_array("__scaled").alias(out))


def fit_word_vectors(tokenized: DataFrame, tokens_col: str = "tokens",
                     settings: Word2VecSettings = Word2VecSettings()):
    """Train skip-gram word vectors. Raises on an empty vocabulary.

    MLlib keeps the vocabulary and the vectors on the driver and in every task, so it gets
    small corpora only. Those of others never come together in one place (see ``word_vectors``).
    ``settings.num_partitions`` grows with the corpus, so that no task learns from many more
    than ``TOKENS_PER_TASK`` tokens.
    """
    counts = tokenized.select(F.explode(tokens_col).alias("word")).groupBy("word").count()
    words, tokens = counts.where(F.col("count") >= settings.min_count).agg(F.count(F.lit(1)), F.coalesce(F.sum("count"), F.lit(0))).first()
    settings = replace(settings, num_partitions=max(settings.num_partitions, math.ceil(tokens / TOKENS_PER_TASK)))
    small = tokens <= MLLIB_TOKENS and words * settings.vector_size <= MLLIB_VALUES
    estimator = settings.estimator(tokens_col, "__w2v") if small else SkipGram(settings, tokens_col, "__w2v")
    return estimator.fit(tokenized.select(tokens_col))


def word_vector_table(model) -> DataFrame:
    """The fitted vectors as ``(word, vector array<double>)``."""
    return model.getVectors().select("word", to_array("vector").alias("vector"))
