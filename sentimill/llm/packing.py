"""Best-fit packing of documents into training sequences."""

from __future__ import annotations

from bisect import bisect_left, insort

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import numbered_repeats

CAPACITY = 2048
# Pieces packed together. More would fill bins hardly better and take longer.
GROUP_ROWS = 8192


def best_fit(sizes: list[int], sources: list[int], clusters: list[int], capacity: int) -> list[tuple[int, int]]:
    """The bin of each piece and where in it the piece starts.

    Pieces come in the order given, the largest first for a good fit. ``sources``
    and ``clusters`` are bitmaps with at most one bit set. Open bins are ordered
    by the room they have left; from the tightest that is large enough, the
    search goes on to the next until none of the piece's bits is taken there.
    """
    rooms: list[tuple[int, int]] = []
    held_sources: list[int] = []
    held_clusters: list[int] = []
    places = []
    for size, source, cluster in zip(sizes, sources, clusters):
        at = bisect_left(rooms, (size, -1))
        while at < len(rooms) and (held_sources[rooms[at][1]] & source or held_clusters[rooms[at][1]] & cluster):
            at += 1
        if at < len(rooms):
            room, bin_no = rooms.pop(at)
        else:
            room, bin_no = capacity, len(held_sources)
            held_sources.append(0)
            held_clusters.append(0)
        held_sources[bin_no] |= source
        held_clusters[bin_no] |= cluster
        places.append((bin_no, capacity - room))
        if room > size:
            insort(rooms, (room - size, bin_no))
    return places


def _bits(values: pd.Series, only_shared: bool) -> list[int]:
    """A bit for each distinct value; none for nulls or, if asked, for values
    that occur once and so conflict with nothing."""
    codes = values.where(values.duplicated(keep=False)) if only_shared else values
    return [1 << c if c >= 0 else 0 for c in pd.factorize(codes)[0].tolist()]


def pack(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    cluster_col: str | None = None,
    capacity: int = CAPACITY,
    group_rows: int = GROUP_ROWS,
) -> DataFrame:
    """One row per piece: ``doc_id, piece, first_word, n_words, bin_id`` and
    ``bin_start``, the piece's first word within the bin of ``capacity`` words.

    No bin holds two documents of one source or of one duplicate cluster.
    ``cluster_col`` names the cluster; without it, equal texts are a cluster.
    A document longer than a bin fills whole bins with its first pieces, and
    only the last piece is packed with others. A document without words is one
    piece of no words.

    Documents are dealt into groups of about ``group_rows`` by a hash, and each
    group is packed on its own: best fit needs the open bins in one place, and a
    few thousand pieces already fill them well. The size of a group does not
    grow with the table, nor with one source or cluster, nor with rows that repeat.

    A null text has no words, and a null source or cluster conflicts with none.
    Repeated rows are packed one by one. Other columns are ignored.
    """
    text = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))
    cluster = F.col(f"`{cluster_col}`").cast("string") if cluster_col else F.when(text != "", F.xxhash64(text).cast("string"))
    words = F.regexp_count(text, F.lit(r"\S+")).cast("long")
    rows = docs.select(
        F.col(f"`{id_col}`").alias("doc_id"), words.alias("words"), F.col(f"`{source_col}`").cast("string").alias("source"),
        cluster.alias("cluster"), F.xxhash64(F.col(f"`{id_col}`"), text).alias("spread"),
    )
    groups = max(1, -(-docs.count() // group_rows))
    whole = F.greatest(F.lit(0), F.ceil(F.col("words") / capacity) - 1).cast("long")
    id_type = docs.schema[id_col].dataType.simpleString()

    def pack_group(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["n_words", "spread"], ascending=[False, True], kind="stable")
        places = best_fit(rows["n_words"].tolist(), _bits(rows["source"], False), _bits(rows["cluster"], True), capacity)
        group = int(rows["group"].iat[0]) << 32
        rows = rows.assign(bin_id=[group + b for b, _ in places], bin_start=[s for _, s in places])
        return rows[["doc_id", "piece", "first_word", "n_words", "bin_id", "bin_start"]]

    columns = f"doc_id {id_type}, piece long, first_word long, n_words long, bin_id long, bin_start long"
    # Equal rows differ by their number, so they too are dealt into all groups.
    rows = numbered_repeats(rows).withColumn("spread", F.xxhash64("spread", "repeat"))
    rows = rows.withColumn("group", F.pmod(F.xxhash64("spread"), F.lit(groups)))
    last = rows.select(
        "doc_id", "source", "cluster", "spread", "group", whole.alias("piece"), (whole * capacity).alias("first_word"),
        (F.col("words") - whole * capacity).alias("n_words"),
    )
    packed = last.groupBy("group").applyInPandas(pack_group, columns)
    # A full piece is a bin of its own; its number is negative so that none is used twice.
    full = rows.filter(whole > 0).select("doc_id", "spread", F.explode(F.sequence(F.lit(0).cast("long"), whole - 1)).alias("piece"))
    full = full.select(
        "doc_id", "piece", (F.col("piece") * capacity).alias("first_word"), F.lit(capacity).cast("long").alias("n_words"),
        (-1 - F.monotonically_increasing_id()).alias("bin_id"), F.lit(0).cast("long").alias("bin_start"),
    )
    return packed.unionByName(full)
