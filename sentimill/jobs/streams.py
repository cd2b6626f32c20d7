"""Streaming jobs over the review tables, each ``fn(spark, data_dir)``.

Each job reads its table as a file stream, runs the streaming query until
all available input is processed (``availableNow``) and returns the stored
result. The checkpoint and the output live under the shared folder and are
keyed by the job, the input location and the application, so a rerun in
the same application resumes from the checkpoint: input already processed
is neither skipped nor repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentimill.jobs.models import hashed_training
from sentimill.jobs.sqltext import bucket_sql, tokens_sql
from sentimill.operators.upsert import read_latest
from sentimill.session import work_dir
from sentimill.sources import tables
from sentimill.sources.csv_lines import read_raw
from sentimill.streaming import streams as st


def _root(spark: SparkSession, job: str, data_dir: str) -> str:
    """Checkpoint and output of one stream, per input and per application
    (see ``work_dir``): a rerun inside the application resumes from the
    checkpoint, a new application starts a fresh stream."""
    return work_dir(spark, job, data_dir)


def _paths(spark: SparkSession, job: str, data_dir: str) -> tuple[str, str]:
    root = _root(spark, job, data_dir)
    return f"{root}/out", f"{root}/checkpoint"


def _finish(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_upsert_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current corpus maintained from the review stream."""
    out, cp = _paths(spark, "stream_upsert_corpus", data_dir)
    stream = st.read_table_stream(spark, tables.table_path(data_dir, "reviews"))
    _finish(st.upsert_corpus(stream, out, cp))
    return read_latest(spark, out).select(*tables.REVIEW_COLUMNS)


def stream_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running class counts per submission day, late rows included."""
    out, cp = _paths(spark, "stream_class_counts", data_dir)
    stream = st.read_table_stream(spark, tables.table_path(data_dir, "reviews"))
    _finish(st.class_counts_per_day(stream, out, cp))
    return spark.read.parquet(out).select("day", "sentiment", "rows")


def stream_hashed_tf_incoming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashed counts of each arriving review, once per review id."""
    out, cp = _paths(spark, "stream_hashed_tf_incoming", data_dir)
    stream = st.read_table_stream(spark, tables.table_path(data_dir, "incoming_reviews"))
    _finish(st.hashed_counts_incoming(stream, out, cp))
    return spark.read.parquet(out).select("review_id", "bucket", "count")


def stream_score_incoming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each arriving review scored once by the saved hashed-count model."""
    model_path = hashed_training(spark, data_dir).model_path
    out, cp = _paths(spark, "stream_score_incoming", data_dir)
    stream = st.read_table_stream(spark, tables.table_path(data_dir, "incoming_reviews"))
    _finish(st.score_incoming(stream, model_path, out, cp))
    return spark.read.parquet(out).select("review_id", "predicted_sentiment", "probability")


def stream_reviews_per_film(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running distinct reviews per film over the arriving reviews."""
    out, cp = _paths(spark, "stream_reviews_per_film", data_dir)
    stream = st.read_table_stream(spark, tables.table_path(data_dir, "incoming_reviews"))
    _finish(st.reviews_per_film(stream, out, cp))
    return spark.read.parquet(out).select("film_id", "reviews", "last_received_at")


def stream_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running null counts of film and text over distinct arriving reviews."""
    out, cp = _paths(spark, "stream_null_profile", data_dir)
    stream = st.read_table_stream(spark, tables.table_path(data_dir, "incoming_reviews"))
    _finish(st.null_counts(stream, out, cp))
    return st.null_profile_table(spark.read.parquet(out))


def stream_ingest_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export files ingested as they land; malformed records quarantined."""
    root = _root(spark, "stream_ingest_csv", data_dir)
    raw, quarantine, cp = f"{root}/raw_reviews", f"{root}/quarantine", f"{root}/checkpoint"
    stream = st.read_table_stream(spark, tables.table_path(data_dir, "csv_lines"))
    _finish(st.ingest_files(stream, raw, quarantine, cp))
    return read_raw(spark, raw)


STREAM_UPSERT_CORPUS_SQL = (
    "SELECT * FROM reviews QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) = 1"
)

STREAM_CLASS_COUNTS_SQL = """
SELECT CAST(submitted_at AT TIME ZONE 'UTC' AS DATE) AS day, sentiment, count(*) AS "rows"
FROM reviews WHERE review IS NOT NULL AND sentiment IN ('positive', 'negative')
GROUP BY 1, 2
"""

STREAM_REVIEWS_PER_FILM_SQL = """
WITH once AS (SELECT DISTINCT * FROM incoming_reviews)
SELECT film_id, count(*) AS reviews, max(received_at) AS last_received_at FROM once GROUP BY film_id
"""

STREAM_NULL_PROFILE_SQL = """
WITH once AS (SELECT DISTINCT * FROM incoming_reviews),
a AS (SELECT count(*) AS n, count(*) FILTER (WHERE film_id IS NULL) AS f,
             count(*) FILTER (WHERE review IS NULL) AS r FROM once)
SELECT 'film_id' AS column_name, n AS reviews, f AS null_count, f * 100.0::DOUBLE / n AS null_pct FROM a
UNION ALL
SELECT 'review', n, r, r * 100.0::DOUBLE / n FROM a
"""

STREAM_HASHED_TF_INCOMING_SQL = f"""
WITH once AS (SELECT DISTINCT review_id, review FROM incoming_reviews WHERE review IS NOT NULL),
ex AS (SELECT review_id, unnest({tokens_sql('review')}) AS t FROM once),
vocab AS (SELECT DISTINCT t FROM ex),
b AS ({bucket_sql('vocab')})
SELECT review_id, bucket, CAST(count(*) AS DOUBLE) AS count FROM ex JOIN b USING (t) GROUP BY review_id, bucket
"""
