"""Removal of long byte strings that occur more than once, by prefix doubling."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .repeats import Windows, anchored_runs, byte_units, covered, repeated, repeated_windows
from .tables import join_by_key, keyed_texts, sorted_names, stored

MIN_BYTES = 400


def remove_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_bytes: int = MIN_BYTES) -> DataFrame:
    """One row per document: ``doc_id, n_bytes, n_removed, n_spans`` (removed
    stretches) and ``kept``, the remaining bytes.

    A byte goes when a string of ``min_bytes`` UTF-8 bytes covers it that also
    starts anywhere else in the table, in the same document too. All such
    strings are judged on the input, and none crosses documents.

    Suffixes are ranked by prefix doubling: positions start with the name of a
    prefix of half the shared length. Those that share theirs are sorted by the pair of
    that name and the name of the stretch that follows, and their place in that order is
    the new rank. A suffix leaves once its rank is unique. Only suffixes at
    anchors take part (see ``repeats``): at least one lies near the start of every
    string, so none is missed. Where ranks stay equal, the strings around the anchor are
    compared start by start.

    Null counts as empty. Rows that repeat both id and text count as separate
    documents, so all their strings are repeats; each gets its row. Other
    columns are ignored.
    """
    reach = max(1, min_bytes // 3)
    how = Windows(byte_units, min_bytes, reach, gram=min(16, min_bytes - reach + 1))
    # Whatever window an anchor belongs to, it holds this many bytes from there on.
    shared = min_bytes - reach + 1
    half = shared // 2
    texts = keyed_texts(docs, id_col, text_col)
    suffixes = anchored_runs(texts, how, [(0, half), (half, shared - half)], "suffixes")
    ranks = stored(repeated(suffixes, ["key0"]), "suffix_ranks", replaces=suffixes)
    keep = [c for c in ranks.columns if c not in ("key0", "key1")]
    pairs = sorted_names(ranks, ["key0", "key1"], keep, "suffix_pairs").withColumnRenamed("name", "rank")
    # Those with a rank of their own leave in the next step, which groups by it anyway.
    ranks = stored(pairs, "suffix_ranks", replaces=ranks)
    again = repeated_windows(texts, ranks, ["rank"], how, "suffix")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, runs in zip(batch.column("_text"), batch.column("runs")):
                raw = byte_units(text.as_py())
                gone = covered(len(raw), runs.as_py(), min_bytes)
                spans = int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[:1].sum())
                rows.append((len(raw), int(gone.sum()), spans, raw[~gone].tobytes()))
            counts = [pa.array([r[k] for r in rows], pa.int64()) for k in range(3)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("_id"), *counts, pa.array([r[3] for r in rows], pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    id_type = texts.schema["_id"].dataType.simpleString()
    return join_by_key(texts, again, "left").mapInArrow(cut, f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept binary")
