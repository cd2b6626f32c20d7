"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept. Between stages they
are stored as Parquet under the shared folder, so a lost executor never costs a
finished stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sentimill.llm.decontaminate import drop_contaminated
from sentimill.llm.exact_dedup import drop_exact_copies
from sentimill.llm.jobs import judged_examples
from sentimill.llm.packing import pack
from sentimill.llm.quality import drop_low_quality
from sentimill.llm.simhash import drop_near_copies
from sentimill.llm.tables import stored
from sentimill.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Without noisy, repetitive and abusive documents."""
    return drop_low_quality(docs, examples=judged_examples(spark, data_dir))


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One of each group of equal texts."""
    return drop_exact_copies(docs)


def dissimilar_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One of each group of near copies: fingerprints of four-word shingles
    that differ in at most four bits."""
    return drop_near_copies(docs, shingle_words=4, max_bits=4)


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Without documents that quote the benchmark at length."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def training_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each document goes in sequences of 2,048 words."""
    return pack(docs)


STAGES = [
    ("quality", good_documents),
    ("exact_dedup", distinct_documents),
    ("near_dedup", dissimilar_documents),
    ("decontamination", uncontaminated_documents),
    ("packing", training_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"pipeline/{name}")
    return docs
