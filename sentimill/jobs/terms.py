"""Token statistics over the kept corpus, each ``fn(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentimill.functions.text import standard_tokens
from sentimill.jobs.sqltext import KEPT_TOKENS_CTE, bucket_sql, tokens_sql
from sentimill.operators import terms as ops
from sentimill.operators.corpus import kept_rows
from sentimill.sources import tables


def kept_tokenized(spark: SparkSession, data_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Kept review rows (text and class present) with their standard tokens."""
    cols = ("review_id", "ingested_at", "sentiment", *extra)
    kept = kept_rows(tables.reviews(spark, data_dir).select(*dict.fromkeys(cols + ("review",))))
    return tables.spread(kept).select(*cols, standard_tokens("review").alias("tokens"))


# Kept rows with a row number (so repeats stay distinct), their exploded
# tokens, and the hash bucket of every distinct token.
EXPLODED_CTES = f"""{KEPT_TOKENS_CTE},
k AS (SELECT row_number() OVER () AS rk, * FROM kept),
ex AS (SELECT rk, review_id, ingested_at, sentiment, unnest(tokens) AS t FROM k),
vocab AS (SELECT DISTINCT t FROM ex),
b AS ({bucket_sql('vocab')})"""


def word_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens occurring at least five times: the words that get a vector."""
    return ops.vocabulary(kept_tokenized(spark, data_dir), min_count=5)


WORD_VOCABULARY_SQL = f"""
WITH {KEPT_TOKENS_CTE}, ex AS (SELECT unnest(tokens) AS t FROM kept)
SELECT t AS word, count(*) AS occurrences FROM ex GROUP BY t HAVING count(*) >= 5
"""


def top_terms_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most frequent tokens of positive and of negative rows."""
    return ops.top_terms_per_class(kept_tokenized(spark, data_dir), k=20)


TOP_TERMS_PER_CLASS_SQL = f"""
WITH {KEPT_TOKENS_CTE},
ex AS (SELECT sentiment, unnest(tokens) AS t FROM kept WHERE sentiment IN ('positive', 'negative')),
occ AS (SELECT sentiment, t, count(*) AS occurrences FROM ex GROUP BY sentiment, t),
ranked AS (SELECT sentiment, CAST(row_number() OVER (PARTITION BY sentiment ORDER BY occurrences DESC, t ASC)
                                  AS INTEGER) AS rank, t AS token, occurrences FROM occ)
SELECT * FROM ranked WHERE rank <= 20
"""


def bucket_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct words and occurrences per hash bucket (250 buckets)."""
    return ops.bucket_collisions(kept_tokenized(spark, data_dir), num_features=250)


BUCKET_COLLISIONS_SQL = f"""
WITH {EXPLODED_CTES}
SELECT bucket, count(DISTINCT t) AS n_words, count(*) AS n_tokens
FROM ex JOIN b USING (t) GROUP BY bucket
"""


def oov_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of token occurrences without a vector in the word-vector table."""
    return ops.oov_rate(kept_tokenized(spark, data_dir), tables.word_vectors(spark, data_dir))


OOV_RATE_SQL = f"""
WITH {KEPT_TOKENS_CTE},
tot AS (SELECT sentiment, CAST(sum(len(tokens)) AS BIGINT) AS tokens FROM kept GROUP BY sentiment),
ex AS (SELECT sentiment, unnest(tokens) AS t FROM kept),
kn AS (SELECT sentiment, count(*) AS known FROM ex WHERE t IN (SELECT word FROM word_vectors) GROUP BY sentiment)
SELECT tot.sentiment, tot.tokens, CAST(coalesce(kn.known, 0) AS BIGINT) AS known,
       CASE WHEN tot.tokens > 0 THEN (tot.tokens - coalesce(kn.known, 0)) * 100.0::DOUBLE / tot.tokens END AS oov_pct
FROM tot LEFT JOIN kn USING (sentiment)
"""


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct tokens (HyperLogLog++, 1% rsd)."""
    return ops.approx_vocabulary_size(kept_tokenized(spark, data_dir))


def approx_token_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of tokens per kept row."""
    return ops.approx_token_length_quantiles(kept_tokenized(spark, data_dir))


def approx_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most frequent tokens of the kept corpus."""
    return ops.top_terms(kept_tokenized(spark, data_dir), k=20).select(
        F.col("rank").cast("int").alias("rank"), "token", "occurrences"
    )


# Exact figures the estimates are checked against in tests.
EXACT_VOCABULARY_SIZE_SQL = f"""
WITH {KEPT_TOKENS_CTE}, ex AS (SELECT unnest(tokens) AS t FROM kept)
SELECT count(DISTINCT t) AS distinct_tokens FROM ex
"""

EXACT_TOKEN_COUNTS_SQL = f"WITH {KEPT_TOKENS_CTE} SELECT len(tokens) AS n FROM kept"

EXACT_TOKEN_OCCURRENCES_SQL = f"""
WITH {KEPT_TOKENS_CTE}, ex AS (SELECT unnest(tokens) AS t FROM kept)
SELECT t AS token, count(*) AS occurrences FROM ex GROUP BY t
"""


def oov_by_film(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of token occurrences without a word vector per film (null film
    ids form their own group), to see whose vocabulary the word-vector
    table misses."""
    tokenized = kept_tokenized(spark, data_dir, ("film_id",))
    return ops.oov_rate(tokenized, tables.word_vectors(spark, data_dir), class_col="film_id")


OOV_BY_FILM_SQL = f"""
WITH {KEPT_TOKENS_CTE},
tot AS (SELECT film_id, CAST(sum(len(tokens)) AS BIGINT) AS tokens FROM kept GROUP BY film_id),
ex AS (SELECT film_id, unnest(tokens) AS t FROM kept),
kn AS (SELECT film_id, count(*) AS known FROM ex WHERE t IN (SELECT word FROM word_vectors) GROUP BY film_id)
SELECT tot.film_id, tot.tokens, CAST(coalesce(kn.known, 0) AS BIGINT) AS known,
       CASE WHEN tot.tokens > 0 THEN (tot.tokens - coalesce(kn.known, 0)) * 100.0::DOUBLE / tot.tokens END AS oov_pct
FROM tot LEFT JOIN kn ON tot.film_id IS NOT DISTINCT FROM kn.film_id
"""


def incoming_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month by month, how far the words of arriving reviews stray from the corpus."""
    incoming = tables.incoming_reviews(spark, data_dir).select("review_id", "received_at", "review").where(F.col("review").isNotNull())
    tokens = tables.spread(incoming).select("review_id", "received_at", standard_tokens("review").alias("tokens"))
    return ops.monthly_drift(kept_tokenized(spark, data_dir), tokens.dropDuplicates(["review_id"]))


INCOMING_DRIFT_SQL = f"""
WITH {KEPT_TOKENS_CTE},
arrived AS (
  SELECT review_id, CAST(date_trunc('month', received_at) AS DATE) AS month, {tokens_sql('review')} AS tokens
  FROM incoming_reviews WHERE review IS NOT NULL QUALIFY row_number() OVER (PARTITION BY review_id) = 1),
c AS (SELECT unnest(tokens) AS t FROM kept),
a AS (SELECT month, unnest(tokens) AS t FROM arrived),
vocab AS (SELECT t FROM c UNION SELECT t FROM a),
b AS ({bucket_sql('vocab')}),
cb AS (SELECT bucket, count(*)::DOUBLE / sum(count(*)) OVER () AS share FROM c JOIN b USING (t) GROUP BY bucket),
ab AS (SELECT month, bucket, count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY month) AS share FROM a JOIN b USING (t) GROUP BY month, bucket),
grid AS (SELECT month, bucket FROM (SELECT DISTINCT month FROM ab), range(250) r(bucket)),
apart AS (
  SELECT month, sum(abs(coalesce(ab.share, 0) - coalesce(cb.share, 0))) / 2 AS divergence
  FROM grid LEFT JOIN ab USING (month, bucket) LEFT JOIN cb USING (bucket) GROUP BY month),
known AS (SELECT DISTINCT t, true AS seen FROM c),
n AS (SELECT month, count(*) AS tokens, count(*) FILTER (WHERE seen IS NULL) AS unseen FROM a LEFT JOIN known USING (t) GROUP BY month),
m AS (SELECT month, count(*) AS reviews FROM arrived GROUP BY month)
SELECT month, reviews, coalesce(tokens, 0) AS tokens, unseen * 100.0::DOUBLE / tokens AS unseen_pct,
       CASE WHEN EXISTS (SELECT 1 FROM known) THEN divergence END AS divergence
FROM m LEFT JOIN n USING (month) LEFT JOIN apart USING (month)
"""
