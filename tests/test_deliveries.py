"""Features kept current by delivery against a fit on the whole corpus."""

import pytest
from pyspark.sql import functions as F

from oracle import assert_same, spark_rows
from sentimill.functions.vectors import to_array
from sentimill.jobs import features, upserts
from sentimill.plans import deliveries
from sentimill.plans.featurize import text_stages
from sentimill.sources import tables


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_weights_equal_a_full_fit(spark, request, which):
    data_dir = request.getfixturevalue(which)
    for _ in range(2):  # the second time, all files are known
        assert_same(upserts.featurize_by_delivery(spark, data_dir), upserts.FEATURIZE_BY_DELIVERY_SQL, data_dir)


def test_each_file_is_tokenized_once(spark, sf0001, scratch):
    reviews, vectors = tables.reviews(spark, sf0001), tables.word_vectors(spark, sf0001)
    ranked = reviews.groupBy("source_file").count().orderBy(F.desc("count"), "source_file").limit(3).collect()
    files = [r.source_file for r in ranked]
    store = f"{scratch}/store"
    rest = reviews.where(~F.col("source_file").isin(files))
    assert deliveries.add_delivery(spark, store, rest, vectors) == rest.select("source_file").distinct().count()
    read = []

    def watched(rows):
        """The rows whose text is cleaned, seen by an error that names no known file."""
        seen = [r.source_file for r in ranked[len(read) :]]
        return rows.withColumn("review", F.when(F.col("source_file").isin(seen) | F.col("review").isNull(), F.col("review")).otherwise(F.raise_error(F.lit("read again"))))

    for n in range(3):
        given = reviews.where(F.col("source_file").isin(files[: n + 1]) | ~F.col("source_file").isin(files))
        assert deliveries.add_delivery(spark, store, watched(given), vectors) == 1
        read.append(files[n])
    assert deliveries.add_delivery(spark, store, reviews, vectors) == 0
    found = deliveries.current_features(spark, store)
    assert spark_rows(found.select("review_id", "ingested_at", "scaled")) == spark_rows(features.minmax_scale(spark, sf0001))


def test_a_featurizer_for_new_text(spark, sf0001, scratch):
    from pyspark.ml import PipelineModel

    from sentimill.operators.features import hashing_tf

    reviews, vectors, store = tables.reviews(spark, sf0001), tables.word_vectors(spark, sf0001), f"{scratch}/store"
    deliveries.add_delivery(spark, store, reviews, vectors)
    model = PipelineModel([*text_stages(), hashing_tf("tokens", "counts"), deliveries.Fitted(spark, store).tfidf()])
    model.save(f"{scratch}/featurizer")
    again = PipelineModel.load(f"{scratch}/featurizer").transform(reviews.where("review IS NOT NULL AND sentiment IS NOT NULL"))
    stored = deliveries.current_features(spark, store)
    pick = lambda df: spark_rows(df.select("review_id", "ingested_at", to_array("tfidf").alias("v")))
    assert pick(again) == pick(stored)
