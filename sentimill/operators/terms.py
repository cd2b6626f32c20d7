"""Token statistics over a tokenized corpus: occurrences, vocabulary,
per-class top terms, hash-bucket collisions, out-of-vocabulary rates and
cheap estimates.

Every count is a ``groupBy`` on the exploded tokens. Spark aggregates
partially inside each task before the shuffle, so even a token that makes up
a third of all occurrences moves as one partial count per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sentimill.functions.vectors import token_bucket
from sentimill.operators.corpus import CLASSES, utc_date
from sentimill.sources.tables import broadcast_if_bounded


def token_occurrences(tokenized: DataFrame, tokens_col: str = "tokens", by: Sequence[str] = ()) -> DataFrame:
    """Occurrences per token (and per ``by`` columns), repeats counted."""
    exploded = tokenized.select(*by, F.explode(tokens_col).alias("token"))
    return exploded.groupBy(*by, "token").agg(F.count(F.lit(1)).alias("occurrences"))


def vocabulary(tokenized: DataFrame, min_count: int = 5, tokens_col: str = "tokens") -> DataFrame:
    """Tokens seen at least ``min_count`` times: the words that receive a
    word vector."""
    occ = token_occurrences(tokenized, tokens_col)
    return occ.where(F.col("occurrences") >= min_count).select(F.col("token").alias("word"), "occurrences")


def top_terms_per_class(tokenized: DataFrame, k: int = 20, class_col: str = "sentiment",
                        classes: Sequence[str] = CLASSES, tokens_col: str = "tokens") -> DataFrame:
    """The ``k`` most frequent tokens of each named class, ties by token.

    ``row_number() <= k`` lets Spark insert a per-task group limit before
    the shuffle, so only ``k`` candidates per class and task are moved.
    """
    occ = token_occurrences(tokenized.where(F.col(class_col).isin(list(classes))), tokens_col, (class_col,))
    w = Window.partitionBy(class_col).orderBy(F.col("occurrences").desc(), F.col("token").asc())
    ranked = occ.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(class_col, "rank", "token", "occurrences")


def bucket_collisions(tokenized: DataFrame, num_features: int = 250, tokens_col: str = "tokens") -> DataFrame:
    """Per hash bucket: distinct tokens in it and their occurrences. Hashing
    runs once per distinct token, after the occurrences are counted."""
    occ = token_occurrences(tokenized, tokens_col)
    hashed = token_bucket(occ, "token", "bucket", num_features)
    return hashed.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("n_words"), F.sum("occurrences").alias("n_tokens")
    )


def leading_words(tokenized: DataFrame, num_features: int = 250, tokens_col: str = "tokens") -> DataFrame:
    """Per hash bucket: its most frequent ``word``, ties to the first in string
    order, and that word's share of all occurrences in the bucket."""
    hashed = token_bucket(token_occurrences(tokenized, tokens_col), "token", "bucket", num_features)
    first = F.min(F.struct((-F.col("occurrences")).alias("less"), "token"))
    leading = hashed.groupBy("bucket").agg(first.alias("top"), F.sum("occurrences").alias("n"))
    return leading.select("bucket", F.col("top.token").alias("word"), (-F.col("top.less") / F.col("n")).alias("word_share"))


def oov_rate(tokenized: DataFrame, words: DataFrame, word_col: str = "word", class_col: str = "sentiment",
             tokens_col: str = "tokens", words_max_rows: int = 1_000_000) -> DataFrame:
    """Per class value: token occurrences, occurrences found in ``words``,
    and the percentage not found (null when the class has no tokens).

    Tokens are counted per (class, token) before meeting the word list, so
    the join sees the vocabulary, not the corpus.
    """
    totals = tokenized.groupBy(class_col).agg(F.sum(F.size(tokens_col)).alias("tokens"))
    occ = token_occurrences(tokenized, tokens_col, (class_col,))
    vocab = broadcast_if_bounded(words.select(F.col(word_col).alias("token")).distinct(), words_max_rows)
    known = occ.join(vocab, "token", "left_semi").groupBy(class_col).agg(F.sum("occurrences").alias("known"))
    known = known.withColumnRenamed(class_col, "__group")
    # Null-safe: a null group value (such as a missing film id) is a group.
    joined = totals.join(known, totals[class_col].eqNullSafe(known["__group"]), "left").fillna(0, subset=["known"])
    return joined.select(
        class_col,
        F.col("tokens").cast("bigint").alias("tokens"),
        F.col("known").cast("bigint").alias("known"),
        F.when(F.col("tokens") > 0, (F.col("tokens") - F.col("known")) * 100.0 / F.col("tokens")).alias("oov_pct"),
    )


def approx_vocabulary_size(tokenized: DataFrame, rsd: float = 0.01, tokens_col: str = "tokens") -> DataFrame:
    """HyperLogLog++ estimate of distinct tokens; ``rsd`` is the relative
    standard deviation (1% keeps the estimate well inside 5%)."""
    exploded = tokenized.select(F.explode(tokens_col).alias("token"))
    return exploded.agg(F.approx_count_distinct("token", rsd).cast("bigint").alias("distinct_tokens"))


def approx_token_length_quantiles(tokenized: DataFrame, quantiles: Sequence[float] = (0.5, 0.9, 0.99),
                                  accuracy: int = 10_000, tokens_col: str = "tokens") -> DataFrame:
    """Quantiles of tokens per row from a mergeable sketch (relative rank
    error ``1 / accuracy``); each answer is an observed token count."""
    qs = list(quantiles)
    n = F.size(tokens_col)
    sketch = tokenized.agg(F.percentile_approx(n, qs, accuracy).alias("v"))
    return sketch.select(
        F.inline(F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("v").alias("tokens")))
    ).select("q", F.col("tokens").cast("bigint").alias("tokens"))


def top_terms(tokenized: DataFrame, k: int = 20, tokens_col: str = "tokens") -> DataFrame:
    """The ``k`` most frequent tokens with their counts.

    Counts come from a spilling hash aggregation (bounded memory per task,
    exact), and the top ``k`` from a per-task take-ordered merge, so no
    task holds more than ``k`` candidates at the end.
    """
    occ = token_occurrences(tokenized, tokens_col)
    top = occ.orderBy(F.col("occurrences").desc(), F.col("token").asc()).limit(k)
    w = Window.orderBy(F.col("occurrences").desc(), F.col("token").asc())
    return top.select(F.row_number().over(w).alias("rank"), "token", "occurrences")


def monthly_drift(corpus: DataFrame, arriving: DataFrame, received_col: str = "received_at", tokens_col: str = "tokens",
                  num_features: int = 250) -> DataFrame:
    """How far the words of each UTC month's arriving reviews stray from the corpus:
    ``month, reviews, tokens, unseen_pct, divergence``.

    ``unseen_pct`` is the percentage of token occurrences whose token the corpus never has.
    ``divergence`` is half the sum, over the hash buckets, of the difference between a
    bucket's shares of the month's and of the corpus's occurrences: 0 for equal shares, 1 if no
    bucket is in both. Both are null without tokens to compare.

    ``arriving`` has one row per review. Occurrences are counted per month and token first, so the join
    sees vocabularies and not texts."""
    arriving = arriving.withColumn("month", F.trunc(utc_date(received_col), "month"))
    reviews = arriving.groupBy("month").agg(F.count(F.lit(1)).alias("reviews"))
    known = token_occurrences(corpus, tokens_col)
    shares = token_bucket(known, "token", "bucket", num_features).groupBy("bucket").agg(F.sum("occurrences").alias("in_corpus"))
    total = known.agg(F.coalesce(F.sum("occurrences"), F.lit(0)).alias("corpus_tokens"))

    occurrences = token_occurrences(arriving, tokens_col, ("month",)).join(known.select("token", F.lit(True).alias("seen")), "token", "left")
    per_bucket = token_bucket(occurrences, "token", "bucket", num_features).groupBy("month", "bucket").agg(
        F.sum("occurrences").alias("n"), F.sum(F.when(F.col("seen").isNull(), F.col("occurrences")).otherwise(0)).alias("unseen")
    )
    # One row per bucket and one row: sizes that do not depend on the data.
    rows = per_bucket.join(broadcast_if_bounded(shares, num_features), "bucket", "left").fillna(0, subset=["in_corpus"])
    rows = rows.withColumn("tokens", F.sum("n").over(Window.partitionBy("month"))).join(F.broadcast(total))
    apart = F.abs(F.col("n") / F.col("tokens") - F.try_divide("in_corpus", "corpus_tokens"))
    months = rows.groupBy("month").agg(
        F.sum("n").alias("tokens"), F.sum("unseen").alias("unseen"), F.sum(apart).alias("apart"),
        # What the corpus has in buckets that the month lacks, from whole numbers.
        F.try_divide(F.first("corpus_tokens") - F.sum("in_corpus"), F.first("corpus_tokens")).alias("missing"),
    )
    return reviews.join(months, "month", "left").select(
        "month", "reviews", F.coalesce("tokens", F.lit(0)).alias("tokens"),
        (F.col("unseen") * 100.0 / F.col("tokens")).alias("unseen_pct"),
        F.when(F.col("apart").isNotNull(), F.least((F.col("apart") + F.col("missing")) / 2, F.lit(1.0))).alias("divergence"),
    )
