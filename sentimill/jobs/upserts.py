"""Keyed corpus maintenance, each ``fn(spark, data_dir)``: the current
corpus (latest version of every review) and feature tables kept current
delivery by delivery."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentimill.functions.text import standard_tokens
from sentimill.functions.vectors import to_array, vector_entries
from sentimill.jobs.models import FEATURIZE_TFIDF_SET_SQL
from sentimill.jobs.sqltext import KEPT, bucket_sql, tokens_sql
from sentimill.operators import features as fx
from sentimill.operators.upsert import delivery_batches, merge_latest, read_latest
from sentimill.plans import deliveries
from sentimill.session import work_dir
from sentimill.sources import tables


def apply_deliveries(spark: SparkSession, reviews: DataFrame, table_path: str,
                     prepare: Callable[[DataFrame], DataFrame], n_batches: int = 2) -> None:
    """Merge the corpus's delivery files into the keyed table in order of
    arrival. Files that wait are merged together, here in ``n_batches`` groups:
    a merge writes only what it brings, and neither grouping nor order nor
    repeats change the result."""
    numbered = reviews.join(delivery_batches(reviews, n_batches), "source_file")
    for b in range(n_batches):
        merge_latest(spark, table_path, prepare(numbered.where(F.col("batch") == b).drop("batch")))


def corpus_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current corpus: one row per review id, its latest version."""
    reviews = tables.reviews(spark, data_dir)
    target = work_dir(spark, "corpus_upsert", data_dir, unique=True)
    apply_deliveries(spark, reviews, target, lambda d: d.select(*tables.REVIEW_COLUMNS))
    return read_latest(spark, target).select(*tables.REVIEW_COLUMNS)


LATEST_CTE = "latest AS (SELECT * FROM reviews QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) = 1)"

CORPUS_UPSERT_SQL = f"WITH {LATEST_CTE} SELECT * FROM latest"


def featurize_delivery(delivery: DataFrame) -> DataFrame:
    """Hashed counts of the delivered versions; only these rows are
    featurized. A version without text or class keeps an empty vector and
    ``complete = false`` so that it still replaces older versions."""
    complete = F.col("review").isNotNull() & F.col("sentiment").isNotNull()
    rows = delivery.select(
        "review_id", "ingested_at", "sentiment", complete.alias("complete"),
        F.coalesce(standard_tokens("review"), F.array().cast("array<string>")).alias("tokens"),
    )
    return fx.hashing_tf("tokens", "features").transform(rows).drop("tokens")


def incremental_featurize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashed counts of the latest version of every review, maintained by
    merging one delivery group at a time."""
    reviews = tables.reviews(spark, data_dir)
    target = work_dir(spark, "incremental_featurize", data_dir)
    apply_deliveries(spark, reviews, target, featurize_delivery)
    stored = read_latest(spark, target).where("complete")
    return vector_entries(stored, "features", ("review_id", "sentiment"), "bucket", "count")


INCREMENTAL_FEATURIZE_SQL = f"""
WITH {LATEST_CTE},
kept AS (SELECT review_id, sentiment, {tokens_sql('review')} AS tokens FROM latest WHERE {KEPT}),
ex AS (SELECT review_id, sentiment, unnest(tokens) AS t FROM kept),
vocab AS (SELECT DISTINCT t FROM ex),
b AS ({bucket_sql('vocab')})
SELECT review_id, sentiment, bucket, CAST(count(*) AS DOUBLE) AS count
FROM ex JOIN b USING (t) GROUP BY review_id, sentiment, bucket
"""


def featurize_by_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF of all complete rows, kept current as files arrive: the later half of
    the files is featurized alone, and the weights are those of the whole corpus."""
    reviews = tables.reviews(spark, data_dir)
    store = work_dir(spark, "featurize_by_delivery", data_dir)
    numbered = reviews.join(delivery_batches(reviews, 2), "source_file")
    for batch in (0, 1):
        deliveries.add_delivery(spark, store, numbered.where(F.col("batch") == batch), tables.word_vectors(spark, data_dir))
    pairs = F.arrays_zip(to_array("counts").alias("count"), to_array("tfidf").alias("tfidf"))
    rows = deliveries.current_features(spark, store).select("review_id", "ingested_at", "label", F.posexplode(pairs).alias("bucket", "v"))
    return rows.where("v.count <> 0").select("review_id", "ingested_at", "label", "bucket", "v.count", "v.tfidf")


FEATURIZE_BY_DELIVERY_SQL = FEATURIZE_TFIDF_SET_SQL
