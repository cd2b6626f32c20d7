"""Near-duplicate detection by SimHash fingerprints.

Fingerprints within a few differing bits are found by the generalised
pigeonhole principle: the 64 bits are split into parts, and the parts share
out ``max_bits + 1`` units so that two fingerprints within ``max_bits`` differ
by less than its units in at least one part. Correlated bits go into one part,
and dynamic programming gives more units to parts where few pairs agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import components
from .tables import keyed_texts, rows_with_keys, stored

BITS = 64
# Hashes whose bits are summed at once, to bound memory on long texts.
SUM_AT_ONCE = 100_000
# Buckets with more fingerprints than this are split by the remaining bits.
BUCKET_ROWS = 20_000
# Costs in one unit: a row sent to a bucket, and a pair compared there.
ROW_COST, PAIR_COST = 1.0, 0.01


def shingle_hashes(text: str, words: int, seed: int = 42) -> np.ndarray:
    """XXH64 of every run of ``words`` words, A-Z lower-cased, words split at
    ASCII white space; a shorter text is one run, an empty one has none."""
    found = text.encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return np.empty(0, dtype=np.uint64)
    joined = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found])
    runs = max(1, len(found) - words + 1)
    starts = np.concatenate(([0], ends[: runs - 1])).tolist()
    stops = (ends[len(found) - runs :] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    return np.fromiter((digest(joined[a:b], seed) for a, b in zip(starts, stops)), dtype=np.uint64, count=runs)


def fingerprint(hashes: np.ndarray) -> int:
    """The bits set in over half of the hashes."""
    counts = np.zeros(BITS, dtype=np.int64)
    for k in range(0, len(hashes), SUM_AT_ONCE):
        part = hashes[k : k + SUM_AT_ONCE].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(texts: DataFrame, shingle_words: int) -> DataFrame:
    """``_id, _text_hash, fp`` (the fingerprint as a signed long)."""
    id_type = texts.schema["_id"].dataType.simpleString()

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = [fingerprint(shingle_hashes(t.as_py(), shingle_words)) for t in batch.column("_text")]
            fp = pa.array(np.array(fps, dtype=np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("_id"), batch.column("_text_hash"), fp], ["_id", "_text_hash", "fp"])

    return texts.mapInArrow(compute, f"_id {id_type}, _text_hash long, fp long")


def _fp_array(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("fp").to_numpy().view(np.uint64)


def _summed(fps: DataFrame, count, length: int) -> np.ndarray:
    """Sum over all batches of the ``length`` counts that ``count`` gives one."""

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(length, dtype=np.int64)
        for batch in batches:
            total += count(_fp_array(batch))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(length)), pa.array(total)], ["at", "n"])

    sums = fps.select("fp").mapInArrow(per_task, "at long, n long").groupBy("at").agg(F.sum("n").alias("n"))
    out = np.zeros(length, dtype=np.int64)
    for row in sums.collect():  # ``length`` rows, whatever the input
        out[row["at"]] = row["n"]
    return out


def _set_together(fps: np.ndarray) -> np.ndarray:
    bits = np.unpackbits(fps.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
    joint = (bits.T @ bits).astype(np.int64).ravel()
    return np.append(joint, len(fps))


def bit_groups(joint: np.ndarray, rows: int, parts: int) -> list[int]:
    """Masks of ``parts`` groups of about equally many bits. Bits that are often
    set together go into one group, so that the groups are nearly independent.
    ``joint[a, b]`` counts the fingerprints with both bits set."""
    mean = joint.diagonal() / max(rows, 1)
    cov = joint / max(rows, 1) - np.outer(mean, mean)
    spread = np.sqrt(np.maximum(cov.diagonal(), 1e-12))
    near = np.abs(cov / np.outer(spread, spread))
    np.fill_diagonal(near, 0)
    free, masks = list(range(BITS)), []
    for k in range(parts):
        group: list[int] = []
        for _ in range((BITS + k) // parts):
            best = max(free, key=lambda b: near[b, group or free].sum())
            group.append(best)
            free.remove(best)
        masks.append(sum(1 << b for b in group))
    return masks


def _pair_distances(masks: list[int], shifts: int = 16):
    """Counts, for pairs of fingerprints at fixed distances in a batch, how
    often they differ by 0, 1, 2.. bits under each mask. Tables are in hash
    order, so these are as good as random pairs."""

    def count(fps: np.ndarray) -> np.ndarray:
        out = np.zeros((len(masks), BITS + 1), dtype=np.int64)
        for shift in range(1, min(shifts, len(fps) - 1) + 1):
            differ = fps[shift:] ^ fps[:-shift]
            for k, mask in enumerate(masks):
                out[k] += np.bincount(np.bitwise_count(differ & np.uint64(mask)), minlength=BITS + 1)
        return out.ravel()

    return count


def share_units(costs: list[list[float]], units: int) -> tuple[float, list[int]]:
    """Split ``units`` over the parts at the least total cost, by dynamic
    programming; ``costs[k][u]`` is what ``u`` units cost in part ``k``."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for part in costs:
        best = {
            total: min((best[total - u][0] + part[u], best[total - u][1] + [u]) for u in range(total + 1) if total - u in best)
            for total in range(units + 1)
            if any(total - u in best for u in range(total + 1))
        }
    return best[units]


def plan_parts(fps: DataFrame, max_bits: int) -> list[tuple[int, int]]:
    """``(mask, radius)`` of each part to probe. Any two fingerprints within
    ``max_bits`` differ by at most ``radius`` bits under one of the masks.

    The numbers of bits set together and of agreeing pairs come from all
    fingerprints. One unit less a part's share is its radius; a part without
    units is left out.
    """
    counts = _summed(fps, _set_together, BITS * BITS + 1)
    joint, rows = counts[:-1].reshape(BITS, BITS), int(counts[-1])
    splits = [bit_groups(joint, rows, parts) for parts in range(1, max_bits + 2)]
    masks = [m for split in splits for m in split]
    seen = _summed(fps, _pair_distances(masks), len(masks) * (BITS + 1)).reshape(len(masks), BITS + 1)
    share = dict(zip(masks, np.cumsum(seen, axis=1) / np.maximum(seen.sum(axis=1, keepdims=True), 1)))

    def cost(mask: int, units: int) -> float:
        if not units:
            return 0.0
        radius, width = units - 1, mask.bit_count()
        sent = rows * sum(comb(width, r) for r in range(radius + 1))
        # Fingerprints in one bucket are up to twice the radius apart.
        return ROW_COST * sent + PAIR_COST * rows * rows * float(share[mask][min(2 * radius, BITS)])

    plans = []
    for split in splits:
        total, units = share_units([[cost(m, u) for u in range(max_bits + 2)] for m in split], max_bits + 1)
        plans.append((total, [(m, u - 1) for m, u in zip(split, units) if u]))
    return min(plans)[1]


def _bucket_rows(parts: list[tuple[int, int]]):
    """Each fingerprint once for every bucket within its part's radius."""
    flips = []
    for mask, radius in parts:
        bits = [1 << b for b in range(BITS) if mask >> b & 1]
        flips.append(np.array([sum(c) for r in range(radius + 1) for c in combinations(bits, r)], dtype=np.uint64))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = _fp_array(batch)
            for part, ((mask, _), flip) in enumerate(zip(parts, flips)):
                for some in np.array_split(fps, max(1, len(fps) * len(flip) // 500_000)):
                    value = ((some & np.uint64(mask))[:, None] ^ flip[None, :]).ravel()
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(value), part, dtype=np.int32)), pa.array(value.view(np.int64)),
                         pa.array(np.zeros(len(value), dtype=np.int64)), pa.array(np.repeat(some, len(flip)).view(np.int64))],
                        ["part", "value", "rest", "fp"],
                    )

    return rows


def _spanning_links(fps: np.ndarray, max_bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that join what is within ``max_bits`` in one bucket: at most one
    for each fingerprint, not every close pair."""
    links, waiting = [], fps
    while len(waiting) > 1:
        frontier, waiting = [waiting[0]], waiting[1:]
        while frontier and len(waiting):
            node = frontier.pop()
            near = np.bitwise_count(waiting ^ node) <= max_bits
            if near.any():
                found, waiting = waiting[near], waiting[~near]
                links.append((found, np.full(len(found), node)))
                frontier.extend(found)
    return links


def _bucket_links(max_bits: int):
    """Links between fingerprints of one bucket; rows arrive sorted by bucket."""

    def close_pairs(key: np.ndarray, fps: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        bounds = np.flatnonzero(np.append(True, (key[1:] != key[:-1]).any(axis=1)))
        sizes = np.diff(np.append(bounds, len(key)))
        linked = np.repeat(sizes > 64, sizes)  # large ones are searched anyway
        small = ~linked
        for lag in range(1, int(min(64, sizes.max()))):
            same = small[lag:] & (key[lag:] == key[:-lag]).all(axis=1)
            linked[lag:] |= same & (np.bitwise_count(fps[lag:] ^ fps[:-lag]) <= max_bits)
        found = np.logical_or.reduceat(linked, bounds)
        return [x for b, n in zip(bounds[found], sizes[found]) for x in _spanning_links(fps[b : b + n], max_bits)]

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, fps = np.empty((0, 3), dtype=np.int64), np.empty(0, dtype=np.uint64)

        def emit(key: np.ndarray, fps: np.ndarray) -> Iterator[pa.RecordBatch]:
            if len(fps) > 1 and (pairs := close_pairs(key, fps)):
                a, b = (np.concatenate(x).view(np.int64) for x in zip(*pairs))
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

        for batch in batches:
            key = np.concatenate((key, np.column_stack([batch.column(c).to_numpy() for c in ("part", "value", "rest")])))
            fps = np.concatenate((fps, _fp_array(batch)))
            # The last bucket may go on in the next batch.
            whole = len(key) - int((key == key[-1]).all(axis=1)[::-1].argmin() or len(key)) if len(key) else 0
            yield from emit(key[:whole], fps[:whole])
            key, fps = key[whole:], fps[whole:]
        yield from emit(key, fps)

    return links


def near_links(fps: DataFrame, max_bits: int, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints ``fp`` within
    ``max_bits`` of each other, directly or through others."""
    parts = plan_parts(fps, max_bits)
    bucket = ["part", "value", "rest"]
    rows = fps.select("fp").mapInArrow(_bucket_rows(parts), "part int, value long, rest long, fp long")
    crowded = stored(
        rows.groupBy("part", "value").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > bucket_rows).drop("n"), "crowded"
    )
    if not crowded.isEmpty():
        # Two members of a crowded bucket within max_bits also agree on one of
        # max_bits + 1 slices of all 64 bits: a bucket of its own for each.
        slices = [sum(1 << b for b in range(k, BITS, max_bits + 1)) for k in range(max_bits + 1)]
        signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in slices]
        finer = F.explode(F.array(*[F.xxhash64(F.lit(k), F.col("fp").bitwiseAND(F.lit(m))) for k, m in enumerate(signed)]))
        rows = rows.join(crowded, ["part", "value"], "left_anti").unionByName(
            rows.join(crowded, ["part", "value"], "left_semi").withColumn("rest", finer)
        )
    return rows.repartition(*bucket).sortWithinPartitions(*bucket).mapInArrow(_bucket_links(max_bits), "a long, b long")


def _grouped(docs: DataFrame, id_col: str, text_col: str, shingle_words: int, max_bits: int) -> DataFrame:
    """``_id, _text_hash, fp, root, component_id`` for each document; ``root``
    is the smallest fingerprint of its group."""
    prints = stored(fingerprints(keyed_texts(docs, id_col, text_col), shingle_words), "fingerprints")
    by_fp = stored(prints.groupBy("fp").agg(F.min("_id").alias("least")), "distinct_fingerprints")
    roots = components(near_links(by_fp, max_bits)).withColumnRenamed("node", "fp")
    rooted = by_fp.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    # Stored, so that the join can split a group with very many fingerprints.
    least = stored(rooted.groupBy("root").agg(F.min("least").alias("component_id")), "smallest_ids")
    return prints.join(rooted.join(least, "root").select("fp", "root", "component_id"), "fp")


def simhash_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """One row per document: ``doc_id, fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id reachable through fingerprints that
    differ in ``max_bits`` bits or fewer.

    A bit is set when more than half of the text's word shingles have it set
    in their hash; repeated shingles count each time. A text without words has
    the fingerprint zero and links like any other; null counts as empty.
    Repeated rows each get their row. Null ids get a component's smallest
    other id, or null when it has none. Other columns are ignored.
    """
    return _grouped(docs, id_col, text_col, shingle_words, max_bits).select(
        F.col("_id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """``docs`` with one row of each group, all columns unchanged: the one with
    the smallest id. A null id is the last choice; where ids repeat or are all
    null, a hash of the text decides."""
    key = ["_id", "_text_hash"]
    grouped = _grouped(docs, id_col, text_col, shingle_words, max_bits)
    # Counted first: rows that repeat both id and text share a key.
    keys = grouped.groupBy("root", *key).agg(F.count(F.lit(1)).alias("n"))
    first = keys.groupBy("root").agg(F.min(F.struct(F.isnull("_id").alias("no_id"), *key, "n")).alias("first"))
    kept = stored(first.select("first.*").drop("no_id"), "near_kept")
    rows = rows_with_keys(docs, kept, id_col, text_col, "left_semi")
    if kept.filter("n > 1").isEmpty():
        return rows
    text = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))
    return rows.withColumn("_text_hash", F.xxhash64(text)).dropDuplicates([id_col, "_text_hash"]).drop("_text_hash")
