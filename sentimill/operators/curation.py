"""Clean two-class training data from delivered reviews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentimill.functions.text import standard_tokens
from sentimill.operators.corpus import CLASSES
from sentimill.operators.upsert import latest_per_key
from sentimill.sources.tables import spread


def repaired_class(c: Column | str) -> Column:
    """A class without spaces, tabs and line breaks at its ends and with A-Z in
    lower case."""
    trimmed = F.btrim(F.col(c) if isinstance(c, str) else c, F.lit(" \t\r\n"))
    return F.translate(trimmed, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def curate(reviews: DataFrame, classes: Sequence[str] = CLASSES) -> DataFrame:
    """The latest version of each review, with the reason why it cannot be trained on:
    ``review_id, review, sentiment, reason``.

    ``reason`` is the first that holds of ``no_class``, ``unknown_class``, ``no_text``
    and ``no_words`` (nothing is left after cleaning and stop words), or null for a usable
    review. Only usable reviews have their class repaired. An older version never stands
    in for an unusable one."""
    latest = latest_per_key(spread(reviews.select("review_id", "ingested_at", "review", "sentiment")))
    rows = latest.withColumn("__class", repaired_class("sentiment"))
    reason = (
        F.when(F.coalesce("__class", F.lit("")) == "", "no_class")
        .when(~F.col("__class").isin(list(classes)), "unknown_class")
        .when(F.col("review").isNull(), "no_text")
        .when(F.size(standard_tokens("review")) == 0, "no_words")
    )
    sentiment = F.when(F.col("reason").isNull(), F.col("__class")).otherwise(F.col("sentiment"))
    return rows.withColumn("reason", reason).select("review_id", "review", sentiment.alias("sentiment"), "reason")
