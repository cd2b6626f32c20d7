"""Group spelling variants: words one edit apart, and the form that most use."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentimill.sources.tables import spread

from .tables import stored

LETTERS = "[A-Za-zÀ-ÿ]+"
# Words that share a half and are compared densely. Larger groups are divided.
GROUP_WORDS = 2048
# Rows of a tile: a tile has as many cells as its square.
TILE = 256
# Distinct words that a task counts before it sends them on.
COUNT_AT_ONCE = 1 << 18
# What two words of a group share: their first ``head`` and last ``tail`` code
# points. ``size`` is the length of the shorter ones. Pairs with a common prefix
# of ``below`` or more are found in another group.
GROUP = ["size", "head", "tail", "below", "shared"]


def lower_ascii(text: str) -> str:
    """A-Z in lower case, all else unchanged."""
    return text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")


def count_words(docs: DataFrame, text_col: str, pattern: str, min_length: int) -> DataFrame:
    """``word, n`` for all words of ``min_length`` code points or more. Tasks send
    sums, so a very common word is no load."""
    find = re.compile(pattern)

    def sums(counts: Counter) -> pa.RecordBatch:
        words = [w for w in counts if len(w) >= min_length]
        return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array([counts[w] for w in words], pa.int64())], ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                text = lower_ascii(text.as_py() or "")
                found = map(itemgetter(0), find.finditer(text))
                for _ in range(0, len(text), COUNT_AT_ONCE):
                    counts.update(islice(found, COUNT_AT_ONCE))
                    if len(counts) >= COUNT_AT_ONCE:
                        yield sums(counts)
                        counts.clear()
        yield sums(counts)

    texts = spread(docs.select(F.col(f"`{text_col}`").cast("string")))
    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _halves(words: DataFrame) -> DataFrame:
    """Each word of a group twice: among those that also share the first half of
    what is left, and among those that share the last half. Of two words one edit
    apart, the edit leaves one of the halves alone."""
    free = F.col("size") - F.col("head") - F.col("tail")
    first, last = F.floor(free / 2).cast("int"), F.ceil(free / 2).cast("int")
    cut = F.col("head") + first
    sides = F.array(
        F.struct(cut.alias("head"), F.col("tail"), F.col("below")),
        # A longer common prefix belongs to the group above.
        F.struct(F.col("head"), (F.col("tail") + last).alias("tail"), cut.alias("below")),
    )
    rows = words.select("word", "n", "size", F.explode(sides).alias("side")).select("word", "n", "size", "side.*")
    shared = F.concat(F.expr("left(word, head)"), F.expr("right(word, tail)"))
    return rows.withColumn("shared", shared)


def group_by_shared_part(words: DataFrame, group_words: int = GROUP_WORDS) -> DataFrame:
    """``word, n`` with the ``GROUP`` columns, so that any two words one edit
    apart meet in exactly one group.

    Words are grouped by length and by a shared half. A group of more than
    ``group_words`` is divided by halves of the rest, until only one code point
    is free; then no more words fit in it than there are letters to put there."""
    length = F.char_length("word").cast("int")
    # A word meets those of its length and one longer, and as the longer one those one shorter.
    sizes = F.explode(F.array(length, length - 1)).alias("size")
    start = words.select("word", "n", sizes).withColumns({"head": F.lit(0), "tail": F.lit(0), "below": F.col("size") + 2})
    done, pending = [], start
    while True:
        rows = stored(_halves(pending), "spelling_groups")
        shorter = F.count_if(F.char_length("word") == F.col("size"))
        counts = rows.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("_words"), shorter.alias("_shorter")).filter("_words > 1 AND _shorter > 0")
        large = (F.col("_words") > group_words) & (F.col("size") - F.col("head") - F.col("tail") > 1)
        # Stored, so that Spark can split a part that very many words share.
        counts = stored(counts.select(*GROUP, large.alias("_large")), "spelling_counts")
        known = rows.join(counts, GROUP)
        done.append(known.filter("NOT _large").drop("_large"))
        if counts.filter("_large").isEmpty():
            return reduce(DataFrame.unionByName, done)
        pending = known.filter("_large").drop("_large", "shared")


def _matrix(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points, a word in a row, padded with zeros; and each word's length."""
    text = np.array(words, dtype=np.str_)
    return text.view(np.uint32).reshape(len(words), -1), np.char.str_len(text)


def _common(a: np.ndarray, b: np.ndarray, known: int) -> np.ndarray:
    """The length of the common prefix of each row of ``a`` with each of ``b``, of
    which the first ``known`` code points need no look."""
    same = np.ones((len(a), len(b)), dtype=bool)
    length = np.full(same.shape, known, dtype=np.int32)
    for k in range(known, min(a.shape[1], b.shape[1])):
        same &= a[:, k, None] == b[None, :, k]
        if not same.any():
            break
        length += same
    return length


class Block:
    """Up to ``TILE`` neighbouring rows, ready to be compared with others."""

    def __init__(self, rows: pa.Table, group: np.ndarray) -> None:
        words = rows["word"].to_pylist()
        self.forward, self.length = _matrix(words)
        self.backward, _ = _matrix([w[::-1] for w in words])
        self.group, self.below = group, rows["below"].to_numpy()
        self.longer = self.length > rows["size"].to_numpy()
        # What rows of one group share at least.
        self.head, self.tail = pc.min(rows["head"]).as_py(), pc.min(rows["tail"]).as_py()


def one_edit_apart(a: Block, b: Block) -> np.ndarray:
    """Which rows of two blocks are in one group and a single edit apart: common
    prefix and suffix together reach the longer length minus one."""
    prefix = _common(a.forward, b.forward, min(a.head, b.head))
    suffix = _common(a.backward, b.backward, min(a.tail, b.tail))
    longer = np.maximum(a.length[:, None], b.length)
    apart = (prefix + suffix >= longer - 1) & (prefix < a.below[:, None]) & (a.group[:, None] == b.group)
    # Two of the longer words meet where they are the shorter ones. A word is not near itself.
    return apart & ~(a.longer[:, None] & b.longer) & ((a.length[:, None] != b.length) | (prefix < longer))


def near_words(grouped: DataFrame) -> DataFrame:
    """``word, n_near, nearest``: how many words are one edit apart, and the most
    frequent of them (ties: the first in code-point order) as ``less, word`` with
    ``less`` its negative count. Words without near ones are left out."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = rows if rest is None else pa.concat_tables([rest, rows])
            group = _numbers(rows)
            # The last group may go on in the next batch.
            ends = int(np.searchsorted(group, group[-1])) if len(group) else 0
            yield from _tiles(rows.slice(0, ends), group[:ends])
            rest = rows.slice(ends)
        if rest is not None:
            yield from _tiles(rest, _numbers(rest))

    parts = grouped.repartition(*GROUP).sortWithinPartitions(*GROUP, F.col("n").desc(), "word")
    found = parts.mapInArrow(compare, "word string, n_near long, less long, nearest string")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("less", F.col("nearest").alias("word"))).alias("nearest"))


def _numbers(rows: pa.Table) -> np.ndarray:
    """A number for each row's group, rising by one from group to group."""
    new = np.zeros(rows.num_rows, dtype=bool)
    for name in GROUP:
        values = rows[name].combine_chunks()
        new[1:] |= pc.not_equal(values[1:], values[:-1]).to_numpy(zero_copy_only=False)
    return np.cumsum(new)


def _tiles(rows: pa.Table, group: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Compare whole groups block by block. Within a group the frequent words come
    first, so a word's first hit in a tile is the one to keep."""
    words, counts = rows["word"].to_pylist(), rows["n"].to_numpy()

    def block(at: int) -> Block:
        return Block(rows.slice(at, TILE), group[at : at + TILE])

    def report(hits: np.ndarray, own: int, other: int) -> pa.RecordBatch:
        some = np.flatnonzero(hits.any(axis=1))
        best = other + hits[some].argmax(axis=1)
        return pa.RecordBatch.from_arrays(
            [pa.array([words[own + k] for k in some.tolist()], pa.string()), pa.array(hits[some].sum(axis=1, dtype=np.int64)),
             pa.array(-counts[best], pa.int64()), pa.array([words[k] for k in best.tolist()], pa.string())],
            ["word", "n_near", "less", "nearest"],
        )

    for at in range(0, len(words), TILE):
        one = block(at)
        yield report(one_edit_apart(one, one), at, at)
        for then in range(at + TILE, len(words), TILE):
            if group[then] != one.group[-1]:
                break
            hits = one_edit_apart(one, block(then))
            yield report(hits, at, then)
            yield report(hits.T, then, at)


def follow_forms(words: DataFrame) -> DataFrame:
    """Add ``root``: from each word along ``form`` to the last one. Every round
    doubles the steps taken. A form is more frequent than its word by a factor, so
    chains are short however many words there are."""
    steps = stored(words.filter("form IS NOT NULL").select("word", F.col("form").alias("root")), "spelling_steps")
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = steps.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved"))
        longer = stored(longer, "spelling_steps", replaces=steps)
        steps = longer
        if longer.filter("moved").isEmpty():
            break
    return words.join(steps.select("word", "root"), "word", "left").withColumn("root", F.coalesce("root", "word"))


def group_spellings(
    docs: DataFrame,
    text_col: str = "text",
    pattern: str = LETTERS,
    min_length: int = 7,
    min_count: int = 2,
    ratio: int = 10,
    group_words: int = GROUP_WORDS,
) -> DataFrame:
    """One row for each distinct word: ``word, form, root, n, n_near, form_n``.

    Words are the matches of ``pattern`` with A-Z in lower case, of ``min_length``
    code points or more, that occur ``min_count`` times or more. Two are near if one
    inserted, deleted or replaced code point makes them equal. The most frequent near word is the
    ``form`` if it occurs at least ``ratio`` times (2 or more) as often as the word; ties
    go to the first in code-point order. ``root`` is where following forms ends, the word itself if it has none.

    A null or empty text has no words, repeated rows count again, and an empty table
    gives an empty result. Other columns are ignored.
    """
    if min_length < 3 or ratio < 2:
        raise ValueError("min_length must be 3 or more and ratio 2 or more")
    words = stored(count_words(docs, text_col, pattern, min_length).filter(F.col("n") >= min_count), "spelling_words")
    near = near_words(group_by_shared_part(words, group_words))
    known = words.join(near, "word", "left")
    form_n = F.when(-F.col("nearest.less") >= F.col("n") * ratio, -F.col("nearest.less"))
    judged = known.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), form_n.alias("form_n"),
        F.when(form_n.isNotNull(), F.col("nearest.word")).alias("form"),
    )
    return follow_forms(stored(judged, "spelling_forms")).select("word", "form", "root", "n", "n_near", "form_n")
