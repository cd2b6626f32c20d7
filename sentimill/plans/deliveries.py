"""Features that follow a corpus as it is delivered, file by file.

A new delivery is cleaned, tokenized and hashed alone and stored as a part of its own
(``sources.versions``), together with what the fitted values need from it: rows per
class, the number of rows with each hash bucket, and the range of each embedding
dimension. These add up over deliveries, so IDF weights, label order and scaling are
those of a fit on the whole corpus without reading it again.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.linalg import Vectors
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentimill.functions.vectors import to_array, to_vector
from sentimill.operators import features as fx
from sentimill.operators.corpus import kept_rows
from sentimill.plans.featurize import KEY, text_stages
from sentimill.sources import versions
from sentimill.sources.tables import broadcast_if_bounded, spread

# Names of delivery files that may go to every worker.
MAX_BROADCAST_FILES = 1_000_000


def add_delivery(spark: SparkSession, store: str, reviews: DataFrame, vectors: DataFrame, file_col: str = "source_file") -> int:
    """Add the rows of all files in ``reviews`` that ``store`` does not have yet, and
    return how many files that were. ``vectors`` is the (word, vector) table for the
    embeddings, the same one each time.

    The delivery counts once it is complete. A repeated one changes nothing, and one
    that broke off can simply be given again. One writer at a time."""
    known = _statistics(spark, store)
    if known is not None:
        files = broadcast_if_bounded(known.select(F.col("file").alias("__file")).distinct(), MAX_BROADCAST_FILES)
        reviews = reviews.join(files, F.col(file_col).eqNullSafe(F.col("__file")), "left_anti")
    added = []

    def write(folder: str) -> None:
        # Files without any complete row are remembered, too.
        rows = spread(reviews.select(*KEY, F.col(file_col).alias("file"), "review", "sentiment"))
        tokens = PipelineModel([*text_stages(), fx.hashing_tf("tokens", "counts")]).transform(rows)
        keep = (*KEY, "file", "sentiment", "counts", "complete")
        complete = F.col("review").isNotNull() & F.col("sentiment").isNotNull()
        tokens = tokens.withColumn("complete", complete)
        fx.embed_with_table(tokens, vectors, keep).write.parquet(f"{folder}/rows")
        _count(spark.read.parquet(f"{folder}/rows")).write.parquet(f"{folder}/statistics")
        added.append(spark.read.parquet(f"{folder}/statistics").select("file").distinct().count())

    def merge(folders: list[str], folder: str) -> None:
        for table in ("rows", "statistics"):
            spark.read.parquet(*(f"{f}/{table}" for f in folders)).write.parquet(f"{folder}/{table}")

    if not reviews.isEmpty():
        versions.append(spark, store, write)
        versions.merge_small(spark, store, merge)
    return sum(added)


def _count(rows: DataFrame) -> DataFrame:
    """What a full fit needs to know of each file and class."""
    rows = rows.withColumns({"__v": to_vector("embedding"), "sentiment": F.when(F.col("complete"), F.col("sentiment"))})
    one = rows.groupBy("file", "sentiment").agg(
        F.count(F.lit(1)).alias("rows"), Summarizer.numNonZeros(F.col("counts")).alias("with_bucket"),
        Summarizer.min(F.col("__v")).alias("low"), Summarizer.max(F.col("__v")).alias("high"),
    )
    return one.select("file", "sentiment", "rows", *(to_array(c).alias(c) for c in ("with_bucket", "low", "high")))


def _parts(spark: SparkSession, store: str, table: str) -> list[str]:
    return [f"{v.folder}/{table}" for v in versions.live(spark, store)]


def _statistics(spark: SparkSession, store: str) -> DataFrame | None:
    parts = _parts(spark, store, "statistics")
    return spark.read.parquet(*parts) if parts else None


class Fitted:
    """Fitted values of everything in a store: ``labels`` by descending rows, the
    ``idf`` weight of each bucket, and the ``low`` and ``high`` of each dimension."""

    def __init__(self, spark: SparkSession, store: str) -> None:
        kept = _statistics(spark, store).where("sentiment IS NOT NULL")
        classes = kept.groupBy("sentiment").agg(F.sum("rows").alias("n")).orderBy(F.desc("n"), "sentiment").collect()
        self.labels, n = [r.sentiment for r in classes], sum(r.n for r in classes)
        total = kept.agg(
            Summarizer.sum(to_vector("with_bucket")).alias("found"), Summarizer.min(to_vector("low")).alias("low"),
            Summarizer.max(to_vector("high")).alias("high"),
        ).first()
        self.idf = [math.log((n + 1) / (found + 1)) for found in total.found]
        self.low, self.high = np.array(total.low), np.array(total.high)

    def tfidf(self, input_col: str = "counts", output_col: str = "tfidf") -> ElementwiseProduct:
        """Weights hashed counts. Behind ``text_stages`` and the hashing it makes a
        featurizer for new text."""
        return ElementwiseProduct(scalingVec=Vectors.dense(self.idf), inputCol=input_col, outputCol=output_col)


def current_features(spark: SparkSession, store: str) -> DataFrame:
    """All complete rows delivered so far: key, ``file, sentiment, label, counts, tfidf,
    scaled``, weighted and scaled by what is known now."""
    fitted = Fitted(spark, store)
    rows = kept_rows(spark.read.parquet(*_parts(spark, store, "rows")).where("complete"), ("sentiment",))
    label = F.array_position(F.lit(fitted.labels), F.col("sentiment")) - 1
    ranges = F.lit(np.stack([fitted.low, fitted.high], axis=1).ravel().tolist())
    pair = lambda i: (F.get(ranges, 2 * i), F.get(ranges, 2 * i + 1))
    scale = lambda x, low, high: F.when(high == low, F.lit(0.5)).otherwise((x - low) / (high - low))
    rows = fitted.tfidf().transform(rows.withColumn("label", label.cast("double")))
    return rows.select(*KEY, "file", "sentiment", "label", "counts", "tfidf", F.transform("embedding", lambda x, i: scale(x, *pair(i))).alias("scaled"))
