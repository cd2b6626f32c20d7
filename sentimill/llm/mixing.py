"""Mix sources to target weights by repeating or leaving out whole documents."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentimill.operators.corpus import global_rank
from sentimill.sources.tables import broadcast_if_bounded

from .tables import numbered_repeats, stored

# Documents whose copies are settled together.
GROUP_ROWS = 2048
# Sources that may go to every worker; a row is a name and a few numbers.
MAX_BROADCAST_SOURCES = 100_000


def repeating_weights(docs: DataFrame, weights: Sequence[float], source_col: str = "source") -> DataFrame:
    """``source, weight``: the sources in code-point order, null last, take the
    given weights in turn."""
    sources = docs.select(F.col(f"`{source_col}`").cast("string").alias("source")).distinct()
    ranked = global_rank(sources, [F.col("source").asc_nulls_last()], "place")
    return ranked.select("source", F.element_at(F.lit(list(map(float, weights))), F.pmod(F.col("place") - 1, F.lit(len(weights))) + 1).alias("weight"))


def fill_targets(sources: DataFrame, total: float, max_copies: float) -> DataFrame:
    """Add ``target``: each source's part of ``total`` by its weight, but at most
    ``max_copies`` times its size. What a full source leaves over goes to the
    others by weight.

    All open sources stand at one level, words per unit of weight. It rises until
    no further source is full, so only that number is ever on the driver."""
    limit = F.col("source_size") * max_copies
    level, was_full = 0.0, -1
    while True:
        full = limit <= F.col("weight") * level
        facts = sources.agg(
            F.count_if(full).alias("full"), F.coalesce(F.sum(F.when(full, limit)), F.lit(0.0)).alias("filled"),
            F.sum(F.when(~full, F.col("weight"))).alias("open"),
        ).first()
        if facts.full == was_full or not facts.open:
            return sources.withColumn("target", F.when(full, limit).otherwise(F.col("weight") * level).cast("double"))
        level, was_full = (total - facts.filled) / facts.open, facts.full


class Chances:
    """Chances of a further copy, held as expected words, of documents that come
    largest first."""

    def __init__(self, sizes: Sequence[int], chances: Sequence[float]) -> None:
        self.sizes, self.words = sizes, [s * c for s, c in zip(sizes, chances)]

    def is_open(self, k: int) -> bool:
        return 0 < self.words[k] < self.sizes[k]

    def move(self, k: int, words: float) -> None:
        """Add words, and settle the chance if it comes next to 0 or 1."""
        size, now = self.sizes[k], self.words[k] + words
        self.words[k] = 0 if now < 1e-9 * size else size if now > (1 - 1e-9) * size else now


def settle(sizes: Sequence[int], chances: Sequence[float], draws: Sequence[float]) -> list[float]:
    """Pivotal rounding: words move between documents until each has its further
    copy for certain or certainly not, but for at most one. The sum in words stays
    the same, and each chance its expected value.

    The largest document is drawn first, and the next ones make up for it. One for
    which too little is left waits. In the end, two documents at a time exchange
    words until one of them is settled."""
    state, n = Chances(sizes, chances), len(sizes)
    for k in range(n):
        if not state.is_open(k):
            continue
        share, rest, partners = state.words[k] / sizes[k], sizes[k], []
        for j in range(k + 1, n):
            if state.is_open(j):
                # How far the partner can make up for either outcome.
                reach = min(state.words[j] / (1 - share), (sizes[j] - state.words[j]) / share, rest)
                partners.append((j, reach))
                rest -= reach
                if not rest:
                    break
        if not rest:
            gain = 1 - share if draws[k] < share else -share
            state.words[k] = sizes[k] if gain > 0 else 0
            for j, reach in partners:
                state.move(j, -gain * reach)
    left = [k for k in range(n) if state.is_open(k)]
    while len(left) > 1:
        small, next_one = left.pop(), left.pop()
        gain = min(sizes[next_one] - state.words[next_one], state.words[small])
        loss = min(state.words[next_one], sizes[small] - state.words[small])
        # The draws of documents that waited have not been used.
        change = gain if draws[next_one] * (gain + loss) < loss else -loss
        state.move(next_one, change)
        state.move(small, -change)
        left += [k for k in (next_one, small) if state.is_open(k)]
    return [w / s for w, s in zip(state.words, sizes)]


def _settle(rows: DataFrame, level: int, last: bool, seed: int) -> DataFrame:
    """One level of the tree: settle each group of each source."""

    def settle_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("size", "descending"), ("spread", "ascending")])
        key = [seed, level, group["source_hash"][0].as_py() % 2**64, group["part"][0].as_py()]
        draws = np.random.default_rng(key).random(group.num_rows + 1)
        chances = np.array(settle(group["size"].to_pylist(), group["chance"].to_pylist(), draws.tolist()))
        if last:
            chances = np.where((chances > 0) & (chances < 1), chances > draws[-1], chances)
        return group.set_column(group.column_names.index("chance"), "chance", pa.array(chances))

    return stored(rows.groupBy("source_hash", "part").applyInArrow(settle_group, rows.schema), "mix_level")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    percent: int = 150,
    max_copies: int = 2,
    group_rows: int = GROUP_ROWS,
    seed: int = 42,
) -> DataFrame:
    """How many words of each document a mix takes: ``doc_id, source, size,
    source_size, target, copies, taken``.

    Sizes are words. The mix has ``percent`` % of all words, dealt to the sources
    by ``weights`` (``source, weight``), no source more than ``max_copies`` times
    its size. Each document of a source has the same expected number of copies,
    target / size of the source. The whole part is sure. The rest is a chance of one more copy,
    settled by pivotal rounding: groups of ``group_rows`` documents settle theirs up to
    one each, groups of those do the same, and so on until one document of each source is left,
    which is drawn. A source misses its target by less than one document, a small one
    unless few and long documents make up the source.

    A rerun gives the same mix, however the rows are stored. A null text has no
    words and takes none. Null is a source like others. A source without weight
    takes nothing. Repeated rows are drawn one by one. An empty table gives an
    empty result; other columns are ignored.
    """
    text = F.col(f"`{text_col}`").cast("string")
    rows = docs.select(
        F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{source_col}`").cast("string").alias("source"),
        F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"),
    )
    rows = stored(numbered_repeats(rows), "mix_sizes")
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("source_rows"))
    named = weights.select(F.col("source").alias("_source"), F.col("weight").cast("double").alias("weight"))
    sources = sources.join(named, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source").fillna(0.0, ["weight"])
    sources = stored(sources, "mix_sources")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    targets = stored(fill_targets(sources, total * percent / 100, max_copies), "mix_targets")

    small = broadcast_if_bounded(targets.withColumnRenamed("source", "_source"), MAX_BROADCAST_SOURCES)
    expected = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    dealt = rows.join(small, F.col("source").eqNullSafe(F.col("_source"))).select(
        "doc_id", "source", "size", "repeat", "source_size", "target", F.floor(expected).alias("sure"),
        (expected - F.floor(expected)).alias("chance"), F.xxhash64("source").alias("source_hash"),
        F.xxhash64("doc_id", "size", "repeat").alias("spread"), F.ceil(F.col("source_rows") / group_rows).alias("parts"),
    )
    is_open = (F.col("chance") > 0) & (F.col("chance") < 1) & (F.col("size") > 0)
    # Rows that need no rounding are done at once.
    part = F.pmod("spread", F.col("parts"))
    dealt = dealt.withColumn("part", part)
    done = [dealt.filter(~is_open)]
    level, parts = 0, -(-(targets.agg(F.max("source_rows")).first()[0] or 0) // group_rows)
    pending = dealt.filter(is_open)
    while parts:
        settled = _settle(pending, level, parts == 1, seed)
        done.append(settled.filter(~is_open))
        pending = settled.filter(is_open).withColumn("part", F.floor(F.col("part") / group_rows))
        level, parts = level + 1, 0 if parts == 1 else -(-parts // group_rows)
    copies = (F.col("sure") + F.when(F.col("size") > 0, F.col("chance")).otherwise(0)).cast("long")
    return reduce(DataFrame.unionByName, done).select(
        "doc_id", "source", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken")
    )
