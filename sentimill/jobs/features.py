"""Feature reports over the kept corpus, each ``fn(spark, data_dir)``:
hashed counts, IDF weights, TF-IDF, splits and folds, embeddings from the
word-vector table, and trained word vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentimill.jobs.sqltext import KEPT, KEPT_TOKENS_CTE
from sentimill.jobs.terms import EXPLODED_CTES, kept_tokenized
from sentimill.operators import features as fx
from sentimill.operators import split
from sentimill.session import work_dir
from sentimill.sources import tables
from sentimill.sources.sinks import publish_table

KEY = ("review_id", "ingested_at")


def _tf_vectors(spark: SparkSession, data_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    tokenized = kept_tokenized(spark, data_dir, extra)
    return fx.hashing_tf("tokens", "tf", fx.NUM_FEATURES).transform(tokenized)


def hashed_tf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts per row and hash bucket (250 buckets)."""
    return fx.hashed_counts(kept_tokenized(spark, data_dir), KEY)


HASHED_TF_SQL = f"""
WITH {EXPLODED_CTES}
SELECT review_id, ingested_at, bucket, CAST(count(*) AS DOUBLE) AS count
FROM ex JOIN b USING (t) GROUP BY rk, review_id, ingested_at, bucket
"""


def idf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inverse document frequency per bucket over all kept rows."""
    vectors = _tf_vectors(spark, data_dir)
    return fx.idf_table(spark, fx.fit_idf(vectors.select("tf"), "tf"))


def idf_ctes(where: str = "TRUE") -> str:
    return f"""{EXPLODED_CTES},
n AS (SELECT count(*) AS n FROM k WHERE {where}),
d AS (SELECT bucket, count(DISTINCT rk) AS doc_freq FROM ex JOIN b USING (t) JOIN k USING (rk)
      WHERE {where} GROUP BY bucket),
w AS (SELECT CAST(r.range AS INTEGER) AS bucket, coalesce(d.doc_freq, 0) AS doc_freq,
             ln((n.n + 1)::DOUBLE / (coalesce(d.doc_freq, 0) + 1)::DOUBLE) AS idf
      FROM range(250) r CROSS JOIN n LEFT JOIN d ON d.bucket = r.range),
c AS (SELECT rk, ex.review_id, ex.ingested_at, bucket, CAST(count(*) AS DOUBLE) AS count
      FROM ex JOIN b USING (t) GROUP BY rk, ex.review_id, ex.ingested_at, bucket)"""


IDF_WEIGHTS_SQL = f"WITH {idf_ctes()} SELECT bucket, doc_freq, idf FROM w"


def tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts weighted by their bucket's idf; no length normalisation."""
    tokenized = kept_tokenized(spark, data_dir)
    vectors = fx.hashing_tf("tokens", "tf").transform(tokenized)
    weights = fx.idf_table(spark, fx.fit_idf(vectors.select("tf"), "tf"))
    counts = fx.hashed_counts(tokenized, KEY)
    return fx.tfidf_entries(counts, weights).select(*KEY, "bucket", "count", "tfidf")


TFIDF_SQL = f"""
WITH {idf_ctes()}
SELECT review_id, ingested_at, bucket, count, count * idf AS tfidf FROM c JOIN w USING (bucket)
"""


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """About 70/30 train/test sides that depend only on review_id."""
    kept = tables.reviews(spark, data_dir).where(F.col("review").isNotNull() & F.col("sentiment").isNotNull())
    return kept.select(*KEY, split.side("review_id").alias("side"))


TRAIN_TEST_SPLIT_SQL = f"SELECT review_id, ingested_at, {split.side_sql('review_id')} AS side FROM reviews WHERE {KEPT}"


def cv_fold_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two folds over the train rows, drawn from review_id independently of
    the side."""
    sides = train_test_split(spark, data_dir)
    return sides.where(F.col("side") == "train").select(*KEY, split.fold("review_id").alias("fold"))


CV_FOLD_ASSIGNMENT_SQL = (
    f"SELECT review_id, ingested_at, {split.fold_sql('review_id')} AS fold FROM reviews "
    f"WHERE {KEPT} AND {split.side_sql('review_id')} = 'train'"
)


def featurize_train_scoped(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF with weights fitted on train rows only; test rows are weighted
    by the train fit and never shape it."""
    tokenized = kept_tokenized(spark, data_dir).withColumn("side", split.side("review_id"))
    vectors = fx.hashing_tf("tokens", "tf").transform(tokenized)
    model = fx.fit_idf(vectors.where(F.col("side") == "train").select("tf"), "tf")
    weights = fx.idf_table(spark, model)
    counts = fx.hashed_counts(tokenized, (*KEY, "side"))
    return fx.tfidf_entries(counts, weights).select(*KEY, "side", "bucket", "count", "tfidf")


FEATURIZE_TRAIN_SCOPED_SQL = f"""
WITH {idf_ctes(split.side_sql('k.review_id') + " = 'train'")}
SELECT c.review_id, c.ingested_at, {split.side_sql('c.review_id')} AS side, bucket, count, count * idf AS tfidf
FROM c JOIN w USING (bucket)
"""


def document_embedding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean word vector per kept row from the word-vector table."""
    tokenized = kept_tokenized(spark, data_dir)
    return fx.embed_with_table(tokenized, tables.word_vectors(spark, data_dir), KEY)


EMBEDDING_CTES = f"""{KEPT_TOKENS_CTE},
k AS (SELECT row_number() OVER () AS rk, review_id, ingested_at, tokens FROM kept),
ex AS (SELECT rk, unnest(tokens) AS t FROM k),
j AS (SELECT ex.rk, wv.vector FROM ex JOIN word_vectors wv ON ex.t = wv.word),
e AS (SELECT rk, unnest(range(len(vector))) AS i, unnest(vector) AS v FROM j),
s AS (SELECT rk, i, sum(CAST(v AS DOUBLE)) AS s FROM e GROUP BY rk, i),
agg AS (SELECT rk, list(s ORDER BY i) AS sums FROM s GROUP BY rk),
emb AS (SELECT k.rk, k.review_id, k.ingested_at,
          CASE WHEN agg.sums IS NULL THEN list_transform(range(250), lambda i: 0.0::DOUBLE)
               ELSE list_transform(agg.sums, lambda x: x / len(k.tokens)) END AS embedding
        FROM k LEFT JOIN agg USING (rk))"""

DOCUMENT_EMBEDDING_SQL = f"WITH {EMBEDDING_CTES} SELECT review_id, ingested_at, embedding FROM emb"


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings rescaled per dimension to [0, 1] over all kept rows.

    The embeddings are written once to the shared folder and read back, so
    fitting the ranges and scaling do not compute them twice."""
    stored = publish_table(document_embedding(spark, data_dir), work_dir(spark, "document_embedding", data_dir))
    return fx.min_max_scale_arrays(stored, "embedding", "scaled", KEY)


MINMAX_SCALE_SQL = f"""
WITH {EMBEDDING_CTES},
ee AS (SELECT rk, unnest(range(len(embedding))) AS i, unnest(embedding) AS x FROM emb),
mm AS (SELECT i, min(x) AS mn, max(x) AS mx FROM ee GROUP BY i),
sc AS (SELECT rk, list(CASE WHEN mm.mx = mm.mn THEN 0.5 ELSE (x - mm.mn) / (mm.mx - mm.mn) END ORDER BY ee.i)
              AS scaled FROM ee JOIN mm USING (i) GROUP BY rk)
SELECT emb.review_id, emb.ingested_at, sc.scaled FROM emb JOIN sc USING (rk)
"""


def fit_word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """250-dimensional skip-gram vectors for words seen at least five times."""
    model = fx.fit_word_vectors(kept_tokenized(spark, data_dir), "tokens", fx.Word2VecSettings())
    return fx.word_vector_table(model)
