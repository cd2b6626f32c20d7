"""Importance resampling: draw the documents that look most like a target."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import islice
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentimill.sources.tables import spread

from .radix import byte_digits, radix_sorted
from .tables import stored

BUCKETS = 10_000
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
# Words of one text handled at once in a worker.
AT_ONCE = 1 << 18


def feature_buckets(text: str, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """The buckets of all runs of one to three words of a text, with the number
    of new words, for at most ``AT_ONCE`` words at a time.

    A checksum can be carried on, so that of a longer run starts from that of the
    run without its last word."""
    found = WORD.finditer(text.encode("utf-8", "surrogatepass").lower())
    before: list[bytes] = []
    while new := [m[0] for m in islice(found, AT_ONCE)]:
        words = before + new
        follow = [b" " + w for w in words]
        sums = [list(map(crc32, words))]
        for size in (1, 2):
            sums.append(list(map(crc32, follow[size:], sums[-1])))
        # Runs that end in the words carried over have been counted before.
        fresh = [np.array(s[max(len(before) - size, 0) :], dtype=np.uint32) for size, s in enumerate(sums)]
        yield len(new), np.concatenate(fresh) % buckets
        before = words[-2:]


def bucket_counts(docs: DataFrame, text_col: str, buckets: int) -> np.ndarray:
    """How often each bucket occurs in all texts. Tasks send one sum per bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for text in batch.column(0):
                for _, found in feature_buckets(text.as_py() or "", buckets):
                    total += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    texts = spread(docs.select(F.col(f"`{text_col}`").cast("string")))
    sums = texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(buckets, dtype=np.int64)
    for row in sums.collect():  # at most one row per bucket
        counts[row.bucket] = row.n
    return counts


def bucket_gains(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much more frequent each bucket is in
    the target than in the raw texts, rounded down; every count gets one more."""
    buckets, all_raw, all_target = len(raw), float(raw.sum()), float(target.sum())
    return np.array(
        [
            math.floor(1000 * math.log((t + 1) * (all_raw + buckets) / ((s + 1) * (all_target + buckets))))
            for s, t in zip(raw.astype(float).tolist(), target.astype(float).tolist())
        ],
        dtype=np.int64,
    )


def weigh_documents(docs: DataFrame, gains: np.ndarray, id_col: str, text_col: str) -> DataFrame:
    """``doc_id, n_words, n_features, weight``: the sum of the gains of all features."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            facts = np.zeros((3, batch.num_rows), dtype=np.int64)
            for row, text in enumerate(batch.column(1)):
                for words, found in feature_buckets(text.as_py() or "", len(gains)):
                    facts[:, row] += (words, len(found), gains[found].sum())
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, facts)], ["doc_id", "n_words", "n_features", "weight"])

    texts = spread(docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{text_col}`").cast("string").alias("text")))
    id_type = docs.schema[id_col].dataType.simpleString()
    return texts.mapInArrow(weigh, f"doc_id {id_type}, n_words long, n_features long, weight long")


def resample(
    docs: DataFrame,
    target: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    target_col: str = "text",
    percent: int = 5,
    min_words: int = 20,
    buckets: int = BUCKETS,
    seed: int = 42,
) -> DataFrame:
    """Draw ``percent`` % of the documents, without replacement, with a chance
    that grows with their likeness to the texts of ``target``.

    Returns ``doc_id, n_words, n_features, weight, score, rank`` for every
    document. Features are all runs of one to three words (ASCII letters in lower
    case, digits and all other characters from U+0080), hashed into ``buckets``. The
    weight compares how frequent they are in the target and in all documents. Gumbel noise
    from a hash of seed and id makes it the score, so a rerun draws the same
    documents. The highest scores of those with ``min_words`` or more are drawn
    and ranked from 1, ties by smaller id; the others have a null rank.

    Ids are whole numbers. A null text has no features and weighs 0. A null id
    counts as an empty one for the noise and comes last among ties. Rows that
    repeat an id are ranked one by one. Empty tables, also of the target, are
    fine. Other columns are ignored.

    The gains are one number per bucket, whatever the size of the corpus. Ranks
    come from a radix sort (``radix.radix_sorted``), which no tie can overload.
    """
    gains = bucket_gains(bucket_counts(docs, text_col, buckets), bucket_counts(target, target_col, buckets))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.log(-F.log(chance)))
    scored = stored(weigh_documents(docs, gains, id_col, text_col).withColumn("score", F.col("weight") + noise), "scored")

    able = F.coalesce(F.col("n_words") >= min_words, F.lit(False))
    # Ids as unsigned numbers in the same order; the best score is the smallest key.
    by_id = F.coalesce(F.col("doc_id").cast("long").bitwiseXOR(F.lit(-(2**63))), F.lit(0))
    no_id = F.col("doc_id").isNull().cast("int")
    facts = scored.filter(able).agg(
        F.count(F.lit(1)).alias("n"), F.max("score").alias("best"), F.min("score").alias("worst"),
        F.bit_and(by_id).alias("id_and"), F.bit_or(by_id).alias("id_or"), F.max(no_id).alias("null_ids"),
    ).first()
    unranked = scored.withColumn("rank", F.lit(None).cast("long"))
    if not facts.n:
        return unranked
    digits = byte_digits(by_id, facts.id_and, facts.id_or) + [no_id] * facts.null_ids
    digits += byte_digits(F.lit(facts.best) - F.col("score"), 0, 2 ** (facts.best - facts.worst).bit_length() - 1)
    order = radix_sorted(scored.filter(able), digits)
    place = F.col("position") + 1
    ranked = order.withColumn("rank", F.when(place <= facts.n * percent // 100, place)).drop("position")
    return ranked.unionByName(unranked.filter(~able))
