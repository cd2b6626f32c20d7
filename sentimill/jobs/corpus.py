"""Corpus reports over the review tables, each ``fn(spark, data_dir)``.

Each job reads the Parquet tables under ``data_dir`` and returns a lazy
DataFrame. The ``*_SQL`` constants state the same result in DuckDB SQL over
views named after the tables; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentimill.functions import formatting
from sentimill.functions.text import clean_text, split_spaces
from sentimill.jobs.sqltext import KEPT, words_sql
from sentimill.operators import corpus as ops
from sentimill.sources import tables


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows as read and after dropping rows with a null review or class."""
    return ops.row_count(tables.reviews(spark, data_dir).select("review", "sentiment"))


ROW_COUNT_SQL = f"""
SELECT 'read' AS stage, count(*) AS "rows" FROM reviews
UNION ALL
SELECT 'after_null_drop' AS stage, count(*) AS "rows" FROM reviews WHERE {KEPT}
"""


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count and percentage per column of the corpus that has nulls."""
    return ops.null_profile(tables.reviews(spark, data_dir))


def _null_union(columns: list[str]) -> str:
    parts = []
    for i, c in enumerate(columns):
        parts.append(
            f"SELECT '{c}' AS column_name, CAST({i + 1} AS INTEGER) AS position, "
            f"count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
            f"100.0::DOUBLE * count(*) FILTER (WHERE {c} IS NULL) / count(*) AS null_pct FROM reviews"
        )
    return "SELECT * FROM (\n" + "\nUNION ALL\n".join(parts) + "\n) WHERE null_count > 0"


NULL_PROFILE_SQL = _null_union(list(tables.REVIEW_COLUMNS))


PROFILED_COLUMNS = ("film_id", "review", "sentiment", "rating")


def null_profile_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null counts per delivery file for film, text, class and rating."""
    return ops.null_profile_by_group(tables.reviews(spark, data_dir), "source_file", PROFILED_COLUMNS)


NULL_PROFILE_BY_FILE_SQL = "SELECT * FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT source_file, '{c}' AS column_name, count(*) AS \"rows\", "
    f"count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
    f"100.0::DOUBLE * count(*) FILTER (WHERE {c} IS NULL) / count(*) AS null_pct "
    f"FROM reviews GROUP BY source_file"
    for c in PROFILED_COLUMNS
) + "\n) WHERE null_count > 0"


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every corpus row with no null in any column."""
    return ops.drop_incomplete(tables.reviews(spark, data_dir))


DROP_INCOMPLETE_SQL = "SELECT * FROM reviews WHERE " + " AND ".join(
    f"{c} IS NOT NULL" for c in tables.REVIEW_COLUMNS
)


def _kept(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.kept_rows(tables.reviews(spark, data_dir))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept rows whose class is exactly 'positive' or 'negative'."""
    return ops.class_balance(_kept(spark, data_dir))


CLASS_BALANCE_SQL = f"""
SELECT 'positive' AS sentiment, count(*) FILTER (WHERE sentiment = 'positive') AS "rows" FROM reviews WHERE {KEPT}
UNION ALL
SELECT 'negative' AS sentiment, count(*) FILTER (WHERE sentiment = 'negative') AS "rows" FROM reviews WHERE {KEPT}
"""


def class_balance_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class sizes per UTC month of submission, to watch drift."""
    return ops.class_balance_by_period(_kept(spark, data_dir), "submitted_at", "month")


CLASS_BALANCE_BY_MONTH_SQL = f"""
SELECT CAST(date_trunc('month', submitted_at AT TIME ZONE 'UTC') AS DATE) AS month,
       count(*) AS "rows",
       count(*) FILTER (WHERE sentiment = 'positive') AS positive,
       count(*) FILTER (WHERE sentiment = 'negative') AS negative,
       count(*) - count(*) FILTER (WHERE sentiment = 'positive')
                - count(*) FILTER (WHERE sentiment = 'negative') AS other
FROM reviews WHERE {KEPT}
GROUP BY 1
"""


def class_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct class values among kept rows."""
    return ops.class_count(_kept(spark, data_dir))


CLASS_COUNT_SQL = f"SELECT count(DISTINCT sentiment) AS n_classes FROM reviews WHERE {KEPT}"


def label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class values numbered by descending frequency, as the label."""
    return ops.label_index(_kept(spark, data_dir))


LABEL_INDEX_SQL = f"""
SELECT sentiment, count(*) AS "rows",
       CAST(row_number() OVER (ORDER BY count(*) DESC, sentiment ASC) - 1 AS DOUBLE) AS label
FROM reviews WHERE {KEPT}
GROUP BY sentiment
"""


def repeated_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeats, multi-version reviews, class changes, shared texts."""
    return ops.repeated_rows_report(tables.reviews(spark, data_dir))


REPEATED_ROWS_REPORT_SQL = """
SELECT 'rows' AS metric, count(*) AS value FROM reviews
UNION ALL SELECT 'distinct_rows', count(*) FROM (SELECT DISTINCT * FROM reviews)
UNION ALL SELECT 'review_ids', count(DISTINCT review_id) FROM reviews
UNION ALL SELECT 'multi_version_ids', count(*) FROM
  (SELECT review_id FROM reviews GROUP BY review_id HAVING count(DISTINCT ingested_at) > 1)
UNION ALL SELECT 'class_changed_ids', count(*) FROM
  (SELECT review_id FROM reviews GROUP BY review_id
   HAVING count(DISTINCT sentiment) + max(CASE WHEN sentiment IS NULL THEN 1 ELSE 0 END) > 1)
UNION ALL SELECT 'shared_texts', count(*) FROM
  (SELECT review FROM reviews WHERE review IS NOT NULL GROUP BY review HAVING count(DISTINCT review_id) > 1)
"""


def reviews_per_film(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per film id (null and unknown ids included) with share and rank."""
    return ops.rows_per_key(
        tables.reviews(spark, data_dir).select("film_id"), tables.films(spark, data_dir), "film_id"
    )


REVIEWS_PER_FILM_SQL = """
WITH per AS (SELECT film_id, count(*) AS n FROM reviews GROUP BY film_id),
tot AS (SELECT sum(n) AS total FROM per),
known AS (SELECT DISTINCT film_id FROM films)
SELECT per.film_id, per.n AS "rows", known.film_id IS NOT NULL AS in_catalogue,
       per.n::DOUBLE / tot.total AS share,
       CAST(row_number() OVER (ORDER BY per.n DESC, per.film_id ASC NULLS LAST) AS INTEGER) AS rank
FROM per CROSS JOIN tot LEFT JOIN known ON per.film_id = known.film_id
"""


def film_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class balance per catalogued film with its share of the corpus."""
    kept = _kept(spark, data_dir).select("film_id", "sentiment")
    return ops.class_balance_per_key(kept, tables.films(spark, data_dir), "film_id", ("title",))


FILM_CLASS_BALANCE_SQL = f"""
WITH per AS (
  SELECT r.film_id, f.title, count(*) AS n,
         count(*) FILTER (WHERE r.sentiment = 'positive') AS positive,
         count(*) FILTER (WHERE r.sentiment = 'negative') AS negative
  FROM reviews r JOIN films f ON r.film_id = f.film_id
  WHERE r.review IS NOT NULL AND r.sentiment IS NOT NULL
  GROUP BY r.film_id, f.title)
SELECT film_id, title, n AS "rows", positive, negative, n::DOUBLE / sum(n) OVER () AS share_of_corpus
FROM per
"""


def review_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length in characters and in tokens (before stop words) per class."""
    kept = _kept(spark, data_dir).select("review", "sentiment")
    return ops.length_profile(kept, "review", split_spaces(clean_text("review")))


REVIEW_LENGTH_PROFILE_SQL = f"""
WITH k AS (SELECT sentiment, length(review) AS chars, len({words_sql('review')}) AS toks
           FROM reviews WHERE {KEPT})
SELECT sentiment, count(*) AS "rows", avg(chars) AS mean_chars, CAST(max(chars) AS BIGINT) AS max_chars,
       avg(toks) AS mean_tokens, CAST(max(toks) AS BIGINT) AS max_tokens
FROM k GROUP BY sentiment
"""


def format_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of positive rows per film as a percentage, printed the way the
    accuracy is printed (five characters, truncated)."""
    rows = tables.reviews(spark, data_dir).select("film_id", "sentiment").where(
        F.col("film_id").isNotNull() & F.col("sentiment").isin(list(ops.CLASSES))
    )
    per_film = rows.groupBy("film_id").agg(
        (F.count_if(F.col("sentiment") == "positive") / F.count(F.lit(1)) * 100.0).alias("positive_pct")
    )
    return per_film.withColumn("result", formatting.format_score("positive_pct"))


FORMAT_SCORE_SQL = """
WITH p AS (
  SELECT film_id, CAST(count(*) FILTER (WHERE sentiment = 'positive') AS DOUBLE) / count(*) * 100 AS positive_pct
  FROM reviews WHERE film_id IS NOT NULL AND sentiment IN ('positive', 'negative') GROUP BY film_id)
SELECT film_id, positive_pct, substr(CAST(positive_pct AS VARCHAR), 1, 5) AS result FROM p
"""


def rating_class_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery file: rows with a class of 'positive' or 'negative' and
    a rating, and how many of them disagree (positive with rating 5 or
    less, negative with rating 6 or more). A file with many disagreements
    probably carries mislabelled or shifted columns."""
    rows = tables.reviews(spark, data_dir).select("source_file", "sentiment", "rating").where(
        F.col("sentiment").isin(list(ops.CLASSES)) & F.col("rating").isNotNull()
    )
    disagree = ((F.col("sentiment") == "positive") & (F.col("rating") <= 5)) | (
        (F.col("sentiment") == "negative") & (F.col("rating") >= 6)
    )
    per_file = rows.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rated"), F.count_if(disagree).alias("disagree")
    )
    return per_file.withColumn("disagree_pct", F.col("disagree") * 100.0 / F.col("rated"))


RATING_CLASS_DISAGREEMENT_SQL = """
SELECT source_file, count(*) AS rated,
       count(*) FILTER (WHERE (sentiment = 'positive' AND rating <= 5) OR (sentiment = 'negative' AND rating >= 6))
         AS disagree,
       count(*) FILTER (WHERE (sentiment = 'positive' AND rating <= 5) OR (sentiment = 'negative' AND rating >= 6))
         * 100.0::DOUBLE / count(*) AS disagree_pct
FROM reviews WHERE sentiment IN ('positive', 'negative') AND rating IS NOT NULL
GROUP BY source_file
"""


LATE_AFTER_DAYS = 7


def drift_by_ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class balance per UTC month of submission, split into rows ingested
    on time and rows ingested more than a week after submission: late
    deliveries that lean to one class bias a model trained on what arrived
    first."""
    kept = _kept(spark, data_dir).select("sentiment", "submitted_at", "ingested_at")
    lag = F.unix_micros("ingested_at") - F.unix_micros("submitted_at")
    late = lag > F.lit(LATE_AFTER_DAYS * 86_400_000_000)
    month = F.trunc(ops.utc_date("submitted_at"), "month")
    per = kept.groupBy(month.alias("month"), late.alias("late")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("sentiment") == "positive").alias("positive"),
        F.count_if(F.col("sentiment") == "negative").alias("negative"),
    )
    named = F.col("positive") + F.col("negative")
    return per.withColumn("positive_share", F.when(named > 0, F.col("positive") / named))


DRIFT_BY_INGEST_LAG_SQL = f"""
SELECT CAST(date_trunc('month', submitted_at AT TIME ZONE 'UTC') AS DATE) AS month,
       (epoch_us(ingested_at) - epoch_us(submitted_at)) > {LATE_AFTER_DAYS} * 86400000000 AS late,
       count(*) AS "rows",
       count(*) FILTER (WHERE sentiment = 'positive') AS positive,
       count(*) FILTER (WHERE sentiment = 'negative') AS negative,
       CASE WHEN count(*) FILTER (WHERE sentiment IN ('positive', 'negative')) > 0
            THEN CAST(count(*) FILTER (WHERE sentiment = 'positive') AS DOUBLE)
                 / count(*) FILTER (WHERE sentiment IN ('positive', 'negative')) END AS positive_share
FROM reviews WHERE {KEPT}
GROUP BY 1, 2
"""


def delivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each delivery file brought: new reviews, later versions, changed
    texts and classes, and repeats."""
    return ops.delivery_changes(tables.reviews(spark, data_dir))


DELIVERY_CHANGES_SQL = """
WITH versions AS (
    SELECT source_file, review_id, ingested_at, first(review) AS review, first(sentiment) AS sentiment, count(*) AS n
    FROM reviews GROUP BY source_file, review_id, ingested_at
), compared AS (
    SELECT *, lag(review_id) OVER w IS NOT NULL AS known,
           review IS DISTINCT FROM lag(review) OVER w AS new_text, sentiment IS DISTINCT FROM lag(sentiment) OVER w AS new_class
    FROM versions WINDOW w AS (PARTITION BY review_id ORDER BY ingested_at, source_file)
)
SELECT source_file, CAST(sum(n) AS BIGINT) AS "rows", CAST(sum(n) - count(*) AS BIGINT) AS repeated_rows,
       count(*) FILTER (WHERE NOT known) AS new_reviews, count(*) FILTER (WHERE known) AS redelivered,
       count(*) FILTER (WHERE known AND new_text) AS text_changed, count(*) FILTER (WHERE known AND new_class) AS class_changed
FROM compared GROUP BY source_file
"""
