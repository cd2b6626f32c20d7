"""Benchmark decontamination with a positional inverted index."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import join_by_key, keyed_texts, rows_with_keys, stored

WINDOW_WORDS = 13
# Finds a reordered phrase also with another word put in after each of its own.
NEAR_SLACK = WINDOW_WORDS
# Benchmark text searched for in one pass; more takes further passes.
PASS_BYTES = 16 << 20
# Postings intersected at once in a worker.
AT_ONCE = 1_000_000
# A-Z in lower case; digits, letters and everything beyond ASCII stay; the rest parts words.
WORD_BYTES = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256)
)
KEY = ["_id", "_text_hash"]


def index_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()


class Phrases:
    """The distinct word windows of some benchmark items, as numbers."""

    def __init__(self, items: list[tuple[str, str | None]], window: int) -> None:
        self.terms: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            words = [self.terms.setdefault(w, len(self.terms)) for w in index_words(text)]
            for k in range(max(1, len(words) - window + 1) if words else 0):
                owners.setdefault(tuple(words[k : k + window]), set()).add(item)
        self.size = np.array([len(p) for p in owners], dtype=np.int64)
        self.words = np.full((len(owners), window), -1, dtype=np.int64)
        for row, phrase in enumerate(owners):
            self.words[row, : len(phrase)] = phrase
        self.owners = [sorted(o) for o in owners.values()]

    def rarest_first(self, frequency: np.ndarray) -> np.ndarray:
        """Each window's offsets, by how rare the word there is in the corpus."""
        seen = np.where(self.words >= 0, frequency[self.words], np.iinfo(np.int64).max)
        return np.argsort(seen, axis=1, kind="stable")


def training_postings(texts: DataFrame, terms: dict[bytes, int], label: str = "postings") -> DataFrame:
    """The stored index, one row per text: ``n_words``, the ``terms`` it has,
    how many ``counts`` each, and all ``positions`` in the order of terms."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("_text"):
                words = index_words(text.as_py())
                found = np.fromiter((terms.get(w, -1) for w in words), dtype=np.int32, count=len(words))
                at = np.flatnonzero(found >= 0)
                at = at[np.argsort(found[at], kind="stable")]
                names, counts = np.unique(found[at], return_counts=True)
                rows.append((len(words), names, counts, at))
            lists = [pa.array([r[k] for r in rows], pa.list_(pa.int32())) for k in (1, 2, 3)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in KEY), pa.array([r[0] for r in rows], pa.int64()), *lists],
                [*KEY, "n_words", "terms", "counts", "positions"],
            )

    id_type = texts.schema["_id"].dataType.simpleString()
    columns = f"_id {id_type}, _text_hash long, n_words long, terms array<int>, counts array<int>, positions array<int>"
    return stored(texts.mapInArrow(index, columns), label)


def _frequencies(postings: DataFrame, terms: int) -> np.ndarray:
    """Occurrences of each benchmark term in the whole corpus."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(terms, dtype=np.int64)
        for batch in batches:
            names, counts = (batch.column(c).flatten().to_numpy() for c in ("terms", "counts"))
            total += np.bincount(names, weights=counts, minlength=terms).astype(np.int64)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["term", "n"])

    sums = postings.select("terms", "counts").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    out = np.zeros(terms, dtype=np.int64)
    for row in sums.collect():  # at most one row for each benchmark term
        out[row["term"]] = row["n"]
    return out


def _search(phrases: Phrases, frequency: np.ndarray, slack: int | None, near_terms: int):
    order = phrases.rarest_first(frequency)
    words, size, owners = phrases.words, phrases.size, phrases.owners
    gap = words.shape[1] + (slack or 0) + 1

    def matches(term: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Windows and the places where they start, then the windows (and a
        place) whose rarest terms lie close together in any order."""
        step = int(at.max(initial=0)) + 2 * gap
        lists = np.sort(term * step + at + gap)

        def holds(term: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
            first = np.searchsorted(lists, term * step + low + gap)
            return (first < len(lists)) & (lists[np.minimum(first, len(lists) - 1)] <= term * step + high + gap)

        rows = np.arange(len(size))
        rare = words[rows, order[:, 0]]
        low, high = (np.searchsorted(lists, (rare + k) * step) for k in (0, 1))
        window = np.repeat(rows, high - low)
        place = np.arange(len(window)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + np.repeat(low, high - low)
        place = lists[place] - words[window, order[window, 0]] * step - gap
        start, rest = place - order[window, 0], window
        for k in range(1, words.shape[1]):
            more = size[rest] > k
            offset = order[rest, k]
            fits = ~more | holds(words[rest, offset], start + offset, start + offset)
            rest, start = rest[fits], start[fits]
        if slack is None:
            return rest, start, np.empty((0, 2), dtype=np.int64)
        reach = words.shape[1] + slack - 1
        for k in range(1, min(near_terms, words.shape[1])):
            fits = (size[window] <= k) | holds(words[window, order[window, k]], place - reach, place + reach)
            window, place = window[fits], place[fits]
        return rest, start, np.column_stack((window, place))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([len(p) for p in batch.column("positions")])
            cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // AT_ONCE, prepend=0))
            for low, high in zip([0, *cuts], [*cuts, len(sizes)]):
                part = batch.slice(low, high - low)
                if not part.num_rows or not sizes[low:high].sum():
                    continue
                counts = part.column("counts").flatten().to_numpy()
                term = np.repeat(part.column("terms").flatten().to_numpy(), counts).astype(np.int64)
                length = part.column("n_words").to_numpy() + gap
                begins = np.cumsum(length) - length
                at = part.column("positions").flatten().to_numpy() + np.repeat(begins, sizes[low:high])
                window, start, near = matches(term, at)
                found: dict[int, tuple[set, set, set]] = {}
                for k, (w, s) in enumerate([*zip(window.tolist(), start.tolist()), *near.tolist()]):
                    row = int(np.searchsorted(begins, s, side="right")) - 1
                    spans, items, close = found.setdefault(row, (set(), set(), set()))
                    if k < len(window):
                        spans.add((s - int(begins[row]), int(size[w])))
                        items.update(owners[w])
                    else:
                        close.update(owners[w])
                rows = pa.array(list(found), pa.int64())
                span = pa.list_(pa.struct([("start", pa.int64()), ("size", pa.int64())]))
                values = [[{"start": a, "size": b} for a, b in sorted(v[0])] for v in found.values()]
                lists = [pa.array([sorted(v[k]) for v in found.values()], pa.list_(pa.string())) for k in (1, 2)]
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c).take(rows) for c in KEY), pa.array(values, span), *lists], [*KEY, "spans", "items", "near"]
                )

    return search


def _contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str,
    text_col: str,
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = WINDOW_WORDS,
    one_in: int = 20,
    slack: int | None = None,
    near_terms: int = 4,
) -> DataFrame:
    """``contamination`` with each row's ``_id`` and ``_text_hash`` in place of ``doc_id``."""
    texts = keyed_texts(docs, id_col, text_col)
    items = benchmark.select(
        F.coalesce(F.col(f"`{item_col}`").cast("string"), F.lit("")).alias("item"), F.col(f"`{item_text_col}`").alias("text")
    )
    total = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    passes = -(-total // PASS_BYTES) or 1
    found, index = [], None
    for k in range(passes):
        chosen = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == k)
        phrases = Phrases([(r["item"], r["text"]) for r in chosen.collect()], window)  # about PASS_BYTES
        postings = training_postings(texts, phrases.terms)
        index = index or postings
        if phrases.terms:
            search = _search(phrases, _frequencies(postings, len(phrases.terms)), slack, near_terms)
            id_type = texts.schema["_id"].dataType.simpleString()
            columns = f"_id {id_type}, _text_hash long, spans array<struct<start:long,size:long>>, items array<string>, near array<string>"
            found.append(stored(postings.mapInArrow(search, columns), "phrase_matches"))
    sizes = index.select(*KEY, "n_words")
    empty = F.array().cast("array<string>")
    if not found:
        return sizes.select(
            *KEY, "n_words", F.lit(0).cast("long").alias("n_hit"), empty.alias("item_ids"),
            empty.alias("near_item_ids"), F.lit(False).alias("contaminated"),
        )
    by_text = reduce(DataFrame.unionByName, found).groupBy(*KEY).agg(
        *(F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c) for c in ("spans", "items", "near"))
    )
    # Sorted spans: each adds the words beyond the furthest end so far.
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")),
        lambda a, s: F.struct(
            (a["n"] + F.greatest(F.lit(0), s["start"] + s["size"] - F.greatest(a["end"], s["start"]))).alias("n"),
            F.greatest(a["end"], s["start"] + s["size"]).alias("end"),
        ),
        lambda a: a["n"],
    )
    hits = by_text.select(*KEY, covered.alias("n_hit"), "items", "near")
    n_hit = F.coalesce("n_hit", F.lit(0))
    return join_by_key(sizes, hits, "left").select(
        *KEY, "n_words", n_hit.alias("n_hit"),
        F.coalesce("items", empty).alias("item_ids"), F.coalesce("near", empty).alias("near_item_ids"),
        ((n_hit > 0) & (n_hit * one_in >= F.col("n_words"))).alias("contaminated"),
    )


def contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = WINDOW_WORDS,
    one_in: int = 20,
    slack: int | None = None,
    near_terms: int = 4,
) -> DataFrame:
    """One row per document: ``doc_id, n_words, n_hit`` (words inside a phrase
    of the benchmark), ``item_ids`` (items with such a phrase, sorted as
    strings), ``near_item_ids`` and ``contaminated``.

    A phrase is ``window`` consecutive words of an item, or the whole item if
    it has fewer. A document is contaminated when phrases cover at least
    one in ``one_in`` of its words. With ``slack`` set, ``near_item_ids`` lists
    items of which the ``near_terms`` rarest words of a phrase all lie, in any
    order, within ``window + slack`` words of the rarest; otherwise it is empty.

    The corpus is indexed once: each text keeps, for every benchmark word, the
    positions where it occurs. A phrase starts from the postings of its rarest
    word, shifted by that word's place in the phrase, and intersects them with
    those of its next rarest word until all agree. The index is split by text,
    so frequent words burden no single task. A benchmark larger than
    ``PASS_BYTES`` is searched for in several passes over the corpus.

    Null texts have no words, and items without words match nothing. Items that
    share an id count as one; a null item id reads as the empty string. Rows
    that repeat id and text each get their row. Other columns are ignored.
    """
    found = _contamination(docs, benchmark, id_col, text_col, item_col, item_text_col, window, one_in, slack, near_terms)
    return found.withColumnRenamed("_id", "doc_id").drop("_text_hash")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` without contaminated documents, all columns unchanged. Each
    text is judged by itself, also where ids repeat or are null."""
    bad = _contamination(docs, benchmark, id_col, text_col, **options).filter("contaminated").select(*KEY).distinct()
    return rows_with_keys(docs, bad, id_col, text_col, "left_anti")
