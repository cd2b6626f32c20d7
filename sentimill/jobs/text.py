"""Text cleaning and tokenizing reports, each ``fn(spark, data_dir)``.

The cleaning steps run over every review row (a null text stays null);
tokenizing runs over kept rows (text and class present). All of it is
narrow: no shuffle, one pass, code-generated expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentimill.functions import text as T
from sentimill.jobs.sqltext import KEPT, clean_sql, tokens_sql
from sentimill.operators.corpus import kept_rows
from sentimill.sources import tables


def _per_row(spark: SparkSession, data_dir: str, fn) -> DataFrame:
    df = tables.spread(tables.reviews(spark, data_dir).select("review_id", "ingested_at", "review"))
    return df.select("review_id", "ingested_at", fn(F.col("review")).alias("review"))


def _per_row_sql(expr: str) -> str:
    return f"SELECT review_id, ingested_at, {expr} AS review FROM reviews"


def strip_markup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedy per-line removal of self-closing markup."""
    return _per_row(spark, data_dir, T.strip_markup)


STRIP_MARKUP_SQL = _per_row_sql("regexp_replace(review, '<[^\\n\\r]*/>', '', 'g')")


def keep_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only ASCII letters and spaces survive."""
    return _per_row(spark, data_dir, T.keep_letters)


KEEP_LETTERS_SQL = _per_row_sql("regexp_replace(review, '[^A-Za-z ]+', '', 'g')")


def collapse_spaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of spaces become one space; nothing is trimmed."""
    return _per_row(spark, data_dir, T.collapse_spaces)


COLLAPSE_SPACES_SQL = _per_row_sql("regexp_replace(review, ' {2,}', ' ', 'g')")


def lowercase_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unicode lower case of the raw text."""
    return _per_row(spark, data_dir, T.lowercase)


LOWERCASE_TEXT_SQL = _per_row_sql("lower(review)")


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The standard cleaning: markup, letters, spaces, lower case."""
    return _per_row(spark, data_dir, T.clean_text)


CLEAN_TEXT_SQL = _per_row_sql(clean_sql("review"))


def clean_text_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaning that keeps word boundaries and accented letters."""
    return _per_row(spark, data_dir, T.clean_text_safe)


CLEAN_TEXT_SAFE_SQL = _per_row_sql(
    "trim(lower(regexp_replace(regexp_replace(regexp_replace(review, "
    "'</?[A-Za-z!][^>]*>', ' ', 'g'), '''', '', 'g'), '[^\\p{L}]+', ' ', 'g')), ' ')"
)


def _kept_tokens(spark: SparkSession, data_dir: str, tokens: Column, name: str) -> DataFrame:
    kept = kept_rows(tables.reviews(spark, data_dir).select("review_id", "ingested_at", "review", "sentiment"))
    return tables.spread(kept).select("review_id", "ingested_at", tokens.alias(name))


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned text split at non-word characters (the standard tokenizer)."""
    return _kept_tokens(spark, data_dir, T.tokenize(T.clean_text("review")), "words")


TOKENIZE_SQL = (
    f"SELECT review_id, ingested_at, list_filter(regexp_split_to_array({clean_sql('review')}, '\\W'), "
    f"lambda x: x <> '') AS words FROM reviews WHERE {KEPT}"
)


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens without English stop words, order and repeats kept."""
    words = T.split_spaces(T.clean_text("review"))
    return _kept_tokens(spark, data_dir, T.remove_stop_words(words), "filtered")


REMOVE_STOP_WORDS_SQL = f"SELECT review_id, ingested_at, {tokens_sql('review')} AS filtered FROM reviews WHERE {KEPT}"
