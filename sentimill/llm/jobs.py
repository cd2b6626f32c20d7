"""The operators bound to a data folder, each over its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentimill.sources.tables import read_table

from .decontaminate import NEAR_SLACK, contamination
from .exact_dedup import exact_dedup
from .importance import resample
from .mixing import mix_sources, repeating_weights
from .packing import pack
from .personal_data import BASE_KINDS, KINDS, find_personal_data
from .quality import score_quality
from .simhash import simhash_groups
from .suffix_repeats import remove_repeated_bytes
from .warc import archive_pages
from .word_repeats import remove_repeated_words


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents packed into training sequences of 2,048 words, with no source
    or duplicate cluster twice in one sequence."""
    return pack(read_table(spark, data_dir, "documents"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents have equal texts, and which one of each group stays."""
    return exact_dedup(read_table(spark, data_dir, "documents"))


def archive_web_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Web pages written as WARC archives and read back."""
    return archive_pages(read_table(spark, data_dir, "pages"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is benchmark text, from which items, and which
    items it has reordered or with words put in between (``near_item_ids``)."""
    found = contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), slack=NEAR_SLACK)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated", "near_item_ids",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document: counts by kind and all places."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    kinds = F.array(*map(F.lit, KINDS))
    listed = lambda c: F.array_join(F.transform(c, lambda s: F.concat_ws(":", kinds[s["kind"]], s["start"], s["end"])), ",")
    # A second parameter of the function would be the place in the list.
    of_kind = lambda k: F.size(F.filter("base", lambda s: s["kind"] == k)).cast("long")
    counts = [of_kind(k).alias(f"n_{name}") for k, name in enumerate(BASE_KINDS)]
    return found.select("doc_id", *counts, F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def judged_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that people have judged; toxic ones count as bad."""
    return read_table(spark, data_dir, "labels").select("doc_id", F.expr("quality = 1 AND toxic = 0").alias("good"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of each document, what speaks against it, and whether it is kept."""
    return score_quality(read_table(spark, data_dir, "documents"), examples=judged_examples(spark, data_dir))


def repeated_byte_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without byte strings of 400 that occur more than once."""
    cut = remove_repeated_bytes(read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_word_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without sequences of 35 words that occur more than once."""
    cut = remove_repeated_words(read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprints of all documents and their groups of near copies."""
    return simhash_groups(read_table(spark, data_dir, "documents"))


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five in a hundred documents, drawn by how much they read like the benchmark."""
    drawn = resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """A mix of half as many words again as the documents have, in which sources
    weigh 3, 1 and 2 in turn and none counts more than twice."""
    docs = read_table(spark, data_dir, "documents")
    mix = mix_sources(docs, repeating_weights(docs, (3, 1, 2)))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")
