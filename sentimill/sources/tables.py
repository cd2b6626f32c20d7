"""Readers for the Parquet tables a job works on, and size-checked broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column order of the labelled review table, as delivered.
REVIEW_COLUMNS = (
    "review_id", "film_id", "review", "sentiment", "rating",
    "submitted_at", "ingested_at", "source_file",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A Parquet table ``<data_dir>/<name>.parquet``.

    Only the columns a caller selects are read, and filters on them are
    pushed into the scan, because the plan stays declarative.
    """
    return spark.read.parquet(table_path(data_dir, name))


def reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reviews")


def films(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "films")


def incoming_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "incoming_reviews")


def csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "csv_lines")


def word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "word_vectors")


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` holds at most ``max_rows`` rows.

    Runs ``limit(max_rows + 1).count()``, which stops reading as soon as the
    bound is exceeded, so the check is cheap even on a huge input.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_bounded(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast only after proving it has at most
    ``max_rows`` rows; otherwise leave the join strategy to the planner
    (a shuffled sort-merge or hash join)."""
    return F.broadcast(df) if has_at_most(df, max_rows) else df


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a narrow input over the cluster before heavy per-row work.

    A small table stored as one Parquet row group is read by one task, so
    tokenizing or exploding it would run on one core. When ``df`` has fewer
    partitions than the session's default parallelism it is repartitioned
    round-robin to that parallelism; a large input (many splits) is left
    untouched, so at scale this adds no shuffle.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
