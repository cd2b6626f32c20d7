"""Removal of word sequences that occur more than once, by super-k-mers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from .repeats import Windows, anchored_runs, covered, repeated, repeated_windows
from .tables import join_by_key, keyed_texts, stored

MIN_WORDS = 35


def split_words(text: str) -> list[bytes]:
    """Words as UTF-8 bytes, split at ASCII white space and unchanged."""
    return text.encode("utf-8", "surrogatepass").split()


def word_units(text: str) -> np.ndarray:
    words = split_words(text)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))


def remove_repeated_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """One row per document: ``doc_id, n_words, n_removed`` and ``kept``, the
    remaining words joined by single spaces.

    A word goes when ``min_words`` consecutive words cover it whose sequence
    also starts anywhere else in the table, in the same document too. All
    sequences are judged on the input, and none crosses documents.

    Consecutive windows that share a minimiser (the word gram with the smallest
    hash) form one super-k-mer, which goes to its minimiser's bucket. A bucket
    with a single super-k-mer has no repeats, and equal super-k-mers are counted
    as one. Windows are compared one by one only where a bucket holds different
    super-k-mers.

    Null counts as a text without words. Rows that repeat both id and text
    count as separate documents, so all their sequences are repeats; each gets
    its row. Other columns are ignored.
    """
    gram = max(1, min_words // 4)
    how = Windows(word_units, min_words, min_words - gram + 1, gram)
    texts = keyed_texts(docs, id_col, text_col)
    superkmers = anchored_runs(texts, how, [(0, gram)], "superkmers")
    buckets = stored(repeated(superkmers, ["key0"]), "buckets", replaces=superkmers)
    again = repeated_windows(texts, buckets, ["key0"], how, "superkmer")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, runs in zip(batch.column("_text"), batch.column("runs")):
                words = split_words(text.as_py())
                gone = covered(len(words), runs.as_py(), min_words)
                left = b" ".join(w for w, g in zip(words, gone.tolist()) if not g)
                rows.append((len(words), int(gone.sum()), left.decode("utf-8", "surrogatepass")))
            yield pa.RecordBatch.from_arrays(
                [batch.column("_id"), *(pa.array([r[k] for r in rows], pa.int64()) for k in range(2)), pa.array([r[2] for r in rows], pa.string())],
                ["doc_id", "n_words", "n_removed", "kept"],
            )

    id_type = texts.schema["_id"].dataType.simpleString()
    return join_by_key(texts, again, "left").mapInArrow(cut, f"doc_id {id_type}, n_words long, n_removed long, kept string")
