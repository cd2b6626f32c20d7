"""Exact de-duplication by deterministic block naming."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import join_by_key, keyed_texts, sorted_names, stored

BLOCK_BYTES = 4096


def text_identities(texts: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``_id, _text_hash, level, name`` for ``keyed_texts`` rows: two texts
    have the same ``(level, name)`` exactly when their bytes are equal.

    Texts are cut into blocks and the distinct blocks sorted into integer
    names. Adjacent names are then paired and the distinct pairs named the
    same way, until one name is left for each text. No step trusts a hash for
    equality: a name stands for one value only.
    """
    size = F.octet_length("_text")
    last = F.greatest(F.lit(0), F.ceil(size / block_bytes).cast("int") - 1)
    raw = F.col("_text").cast("binary")
    blocks = F.transform(F.sequence(F.lit(0), last), lambda i: F.substring(raw, i * block_bytes + 1, F.lit(block_bytes)))
    rows = texts.select("_id", "_text_hash", last.alias("last"), F.posexplode(blocks).alias("at", "block"))
    keep = ["_id", "_text_hash", "last", "at"]
    level, done = 0, []
    named = stored(sorted_names(rows, ["block"], keep, "block_ranks"), "block_names")
    while True:
        done.append(named.filter("last = 0").select("_id", "_text_hash", F.lit(level).alias("level"), "name"))
        open_rows = named.filter("last > 0")
        if open_rows.isEmpty():
            return reduce(DataFrame.unionByName, done).distinct()
        even = F.col("at") % 2 == 0
        pairs = open_rows.groupBy(
            "_id", "_text_hash", F.shiftright("last", 1).alias("last_pair"), F.shiftright("at", 1).alias("pair")
        ).agg(
            F.max(F.when(even, F.col("name"))).alias("left"),
            # A text with an odd number of names ends in a pair without a right half.
            F.coalesce(F.max(F.when(~even, F.col("name"))), F.lit(-1)).alias("right"),
        ).withColumnsRenamed({"last_pair": "last", "pair": "at"})
        level += 1
        named = stored(sorted_names(pairs, ["left", "right"], keep, "pair_ranks"), "pair_names")


def exact_dedup(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document, dropped ones included: ``doc_id, keep_id,
    group_size, kept, text_sha256``.

    Texts are equal when all their bytes are; null counts as empty. Of equal
    texts the row with the largest id stays. Rows that repeat both id and text
    all count in ``group_size`` and all say ``kept`` (``drop_exact_copies``
    leaves one). A null id never wins over another id. An empty table gives an
    empty result; other columns are ignored.
    """
    texts = keyed_texts(docs, id_col, text_col)
    digests = texts.select("_id", "_text_hash", F.sha2("_text", 256).alias("text_sha256"))
    members = stored(join_by_key(digests, text_identities(texts, block_bytes)), "exact_members")
    # Copies are counted in partial sums, so one text in a third of all rows is no
    # load. Stored groups let the join below split such a text's rows as well.
    groups = stored(
        members.groupBy("level", "name").agg(F.max("_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")), "exact_groups"
    )
    return members.join(groups, ["level", "name"]).select(
        F.col("_id").alias("doc_id"), "keep_id", "group_size",
        F.col("_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256",
    )


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row for each distinct text, all columns unchanged."""
    kept = stored(exact_dedup(docs, id_col, text_col).filter("kept").select("doc_id", "text_sha256"), "exact_kept")
    text = F.coalesce(docs[text_col].cast("string"), F.lit(""))
    rows = docs.join(kept, docs[id_col].eqNullSafe(kept["doc_id"]) & (F.sha2(text, 256) == kept["text_sha256"]), "left_semi")
    if kept.groupBy("doc_id", "text_sha256").count().filter("count > 1").isEmpty():
        return rows
    return rows.dropDuplicates([id_col, text_col])  # some rows repeat both id and text
