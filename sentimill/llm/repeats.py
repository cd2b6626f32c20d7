"""Which windows of a corpus occur more than once: what the byte-level and the
word-level repeat removers share.

A window is ``window`` consecutive units (bytes or words) of one text. Every
window has an anchor: of the short grams that start in its first ``reach``
units, the one with the smallest hash. Equal windows have equal anchors at the
same offset, and neighbouring windows mostly share theirs, so a text falls
into runs of windows with one anchor each. Runs whose whole stretch occurs
again need no further look, and runs whose anchor context is unique have no
repeats. Only the runs in between are compared window by window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import join_by_key, stored

# Units handled at once in a worker. Longer texts go through in overlapping pieces.
AT_ONCE = 1 << 20
POSITION_BITS = 22
KEY = ["_id", "_text_hash"]


@dataclass(frozen=True)
class Windows:
    """``units`` turns a text into an array with a number for each unit."""

    units: Callable[[str], np.ndarray]
    window: int
    reach: int
    gram: int


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


class StretchNames:
    """64-bit names of any stretches of ``codes``, from running sums."""

    def __init__(self, codes: np.ndarray, base: int = 0x9E3779B97F4A7C15) -> None:
        self.down = _powers(pow(base, -1, 1 << 64), len(codes) + 1)
        self.sums = np.zeros(len(codes) + 1, dtype=np.uint64)
        np.cumsum(codes * _powers(base, len(codes)), out=self.sums[1:])

    def __call__(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        size = np.asarray(length, dtype=np.uint64) * np.uint64(0xA0761D6478BD642F)
        return _mixed((self.sums[start + length] - self.sums[start]) * self.down[start] + size)


BYTE_CODES = _mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xE7037ED1A0B428DB))


def byte_units(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8)


def _codes(pieces: list[np.ndarray]) -> np.ndarray:
    joined = np.concatenate(pieces)
    return BYTE_CODES[joined] if joined.dtype == np.uint8 else joined


def _starts(lengths: np.ndarray, window: int) -> np.ndarray:
    """Where in the joined pieces a window starts that lies within one piece."""
    ends = np.cumsum(lengths)
    edges = np.zeros(int(ends[-1]) + 1, dtype=np.int8)
    edges[ends - lengths] += 1
    edges[ends - window + 1] -= 1
    return np.flatnonzero(np.cumsum(edges[:-1], dtype=np.int8))


def _sliding_argmin(grams: np.ndarray, reach: int) -> np.ndarray:
    """Position of the smallest (then first) of each ``reach`` neighbours."""
    mask = np.uint64((1 << POSITION_BITS) - 1)
    low = (grams & ~mask) | np.arange(len(grams), dtype=np.uint64)
    size = 1
    while 2 * size <= reach:
        low = np.minimum(low[:-size], low[size:])
        size *= 2
    if size < reach:
        low = np.minimum(low[: size - reach], low[reach - size :])
    return (low & mask).astype(np.int64)


def _in_pieces(rows: Iterator[tuple[int, int, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """``(row, offset, units)`` in groups of about AT_ONCE units: the row,
    offset and length of each, and the codes of all joined."""
    held: list[tuple[int, int, np.ndarray]] = []
    total = 0
    for piece in rows:
        held.append(piece)
        total += len(piece[2])
        if total >= AT_ONCE:
            yield _joined(held)
            held, total = [], 0
    if held:
        yield _joined(held)


def _joined(held: list[tuple[int, int, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    row, offset, units = zip(*held)
    return np.array(row), np.array(offset), np.array([len(u) for u in units]), _codes(list(units))


def anchored_runs(texts: DataFrame, how: Windows, context: list[tuple[int, int]], label: str) -> DataFrame:
    """One row per run of windows with one anchor: ``_id, _text_hash, start,
    size`` (windows in the run), ``key0, key1..`` (names of the ``context``
    stretches, given as offset from the anchor and length) and ``whole`` (name
    of everything the run covers)."""
    names = [f"key{k}" for k in range(len(context))]
    step = AT_ONCE - how.window + 1

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces = (
                (row, at, units[at : at + AT_ONCE])
                for row, text in enumerate(batch.column("_text"))
                if len(units := how.units(text.as_py())) >= how.window
                for at in range(0, len(units) - how.window + 1, step)
            )
            for row, offset, length, codes in _in_pieces(pieces):
                name = StretchNames(codes)
                grams = name(np.arange(len(codes) - how.gram + 1), how.gram)
                at = _starts(length, how.window)
                anchor = _sliding_argmin(grams, how.reach)[at]
                new = np.append(True, (anchor[1:] != anchor[:-1]) | (at[1:] != at[:-1] + 1))
                first = np.flatnonzero(new)
                size = np.diff(np.append(first, len(at)))
                start, anchor = at[first], anchor[first]
                begins = np.cumsum(length) - length
                piece = np.searchsorted(begins, start, side="right") - 1
                keys = [name(anchor + a, n).view(np.int64) for a, n in context]
                whole = name(start, size + how.window - 1).view(np.int64)
                owner = pa.array(row[piece])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(c).take(owner) for c in KEY]
                    + [pa.array((start - begins[piece] + offset[piece]).astype(np.int64)), pa.array(size.astype(np.int32))]
                    + [pa.array(k) for k in [*keys, whole]],
                    [*KEY, "start", "size", *names, "whole"],
                )

    id_type = texts.schema["_id"].dataType.simpleString()
    columns = f"_id {id_type}, _text_hash long, start long, size int, " + ", ".join(f"{n} long" for n in [*names, "whole"])
    return stored(texts.mapInArrow(runs, columns), label)


def _per_text(runs: DataFrame) -> DataFrame:
    """The runs of each text as one sorted list, no longer than the text."""
    return runs.groupBy(*KEY).agg(F.array_sort(F.collect_set(F.struct("start", "size"))).alias("runs"))


def _window_names(texts: DataFrame, runs: DataFrame, how: Windows, label: str) -> DataFrame:
    """``_id, _text_hash, start, a, b`` for every window of the runs; ``a, b``
    is a 128-bit name of its units."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces = (
                (row, at, units[at : at + min(AT_ONCE, size - (at - run["start"]) + how.window - 1)])
                for row, text in enumerate(batch.column("_text"))
                for units in [how.units(text.as_py())]
                for run in batch.column("runs")[row].as_py()
                for size in [run["size"]]
                for at in range(run["start"], run["start"] + size, AT_ONCE - how.window + 1)
            )
            for row, offset, length, codes in _in_pieces(pieces):
                at = _starts(length, how.window)
                begins = np.cumsum(length) - length
                piece = np.searchsorted(begins, at, side="right") - 1
                owner = pa.array(row[piece])
                pair = [StretchNames(codes, base)(at, how.window).view(np.int64) for base in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(c).take(owner) for c in KEY]
                    + [pa.array((at - begins[piece] + offset[piece]).astype(np.int64)), *map(pa.array, pair)],
                    [*KEY, "start", "a", "b"],
                )

    id_type = texts.schema["_id"].dataType.simpleString()
    joined = join_by_key(texts, _per_text(runs))
    return stored(joined.mapInArrow(name, f"_id {id_type}, _text_hash long, start long, a long, b long"), label)


def repeated(df: DataFrame, by: list[str]) -> DataFrame:
    """Rows whose ``by`` values occur in more than one row.

    Counts are partial sums. They are stored because Spark splits a value that
    many rows share only where both sides of a join come straight from a shuffle.
    """
    again = stored(df.groupBy(*by).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").select(*by), "repeated_names")
    return df.join(again, by, "left_semi")


def repeated_windows(texts: DataFrame, runs: DataFrame, context: list[str], how: Windows, label: str) -> DataFrame:
    """``_id, _text_hash, runs`` for texts with windows that occur again
    anywhere: each run's first window and number of windows.

    ``runs`` are those of ``anchored_runs`` whose ``context`` names occur more
    than once, stored and not needed afterwards. A run whose whole stretch occurs again is done. The others, and
    one run for every stretch they may share windows with, are compared window
    by window.
    """
    at = F.struct(*KEY, "start")
    stretches = stored(
        runs.groupBy(*context, "whole").agg(F.count(F.lit(1)).alias("copies"), F.min(at).alias("example")), f"{label}_stretches"
    )
    mixed = stored(stretches.groupBy(*context).agg((F.count(F.lit(1)) > 1).alias("mixed")), f"{label}_contexts")
    judged = runs.join(stretches.join(mixed, context), [*context, "whole"]).select(
        *KEY, "start", "size", (F.col("copies") > 1).alias("again"),
        (F.col("mixed") & ((F.col("copies") == 1) | at.eqNullSafe(F.col("example")))).alias("open"),
    ).filter("again OR open")
    judged = stored(judged, f"{label}_judged", replaces=runs)
    windows = _window_names(texts, judged.filter("open"), how, f"{label}_windows")
    single = repeated(windows, ["a", "b"]).select(*KEY, "start", F.lit(1).alias("size"))
    again = _per_text(judged.filter("again").select(*KEY, "start", "size").unionByName(single))
    return stored(again, f"{label}_repeats", replaces=windows)


def covered(n: int, runs: list[dict] | None, window: int) -> np.ndarray:
    """True for each of ``n`` units that a window of the runs covers."""
    edges = np.zeros(n + 1, dtype=np.int64)
    if runs:
        start = np.array([r["start"] for r in runs])
        np.add.at(edges, start, 1)
        np.add.at(edges, start + np.array([r["size"] for r in runs]) + window - 1, -1)
    return np.cumsum(edges[:-1]) > 0
