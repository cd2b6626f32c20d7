"""Importance resampling, source mixing and the radix sort against plain versions
on small rows, odd ones included."""

import collections
import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from sentimill.llm import importance, jobs
from sentimill.llm.importance import resample
from sentimill.llm.mixing import mix_sources, repeating_weights, settle
from sentimill.llm.radix import byte_digits, radix_sorted
from sentimill.llm.tables import numbered_repeats

# ``weight`` and ``rank`` clash with result columns on purpose.
SCHEMA = "doc_id long, text string, source string, weight string, rank string"


def made_up_documents():
    """Invented texts of very different lengths, with repeated rows, null and
    repeated ids, and a hot source."""
    draw = random.Random(5)
    words = ["".join(draw.choices("ABcdé1漢-", k=draw.randint(1, 5))) for _ in range(60)]
    prose = lambda n: " ".join(draw.choices(words, k=n))
    rows = [(k, prose(draw.choice([0, 3, 25, 40, 60, 200])), draw.choice(["a", "a", "a", "b", "é", "z", None]), "x", "y") for k in range(300)]
    rows += [(-5, prose(3000), "a", "x", "y"), (2**40, "~ !", "b", "x", "y"), (7, None, "b", None, None), (None, None, None, None, None)]
    return rows + [(None, prose(30), "z", "x", "y")] + [rows[1]] * 40 + [rows[300]] * 2


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_documents(), SCHEMA).repartition(5)


def plain_resample(docs, target, percent, seed=42):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    def buckets(text):
        words = word.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[k : k + n]) for n in (1, 2, 3) for k in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(r.encode()) % 10000 for r in runs]

    found = [buckets(text) for _, text, *_ in docs]
    s, t = collections.Counter(b for _, f in found for b in f), collections.Counter(b for text in target for b in buckets(text)[1])
    both = sum(s.values()) + 10000, sum(t.values()) + 10000
    gain = [math.floor(1000 * math.log((t[b] + 1) * both[0] / ((s[b] + 1) * both[1]))) for b in range(10000)]
    rows = []
    for (i, *_), (n, f) in zip(docs, found):
        h = int(hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in f)
        rows.append((i, n, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    able = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[4], r[0] is None, r[0] or 0))
    drawn = [r + (k + 1 if k < len(able) * percent // 100 else None,) for k, r in enumerate(able)]
    return drawn + [r + (None,) for r in rows if r[1] < 20]


@pytest.mark.parametrize("percent, at_once", [(5, 1 << 18), (100, 3), (37, 1)])
def test_resampling(spark, docs, monkeypatch, percent, at_once):
    monkeypatch.setattr(importance, "AT_ONCE", at_once)  # counts on the driver only
    target = [made_up_documents()[k][1] for k in (3, 9, 12)] + [None, ""]
    found = resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent=percent)
    expected = plain_resample(made_up_documents(), target, percent)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("at_once", [1, 2, 5, 1000])
def test_features_do_not_depend_on_the_piece_size(monkeypatch, at_once):
    text = "One two, three two three four 5 five six SIX"
    whole = np.concatenate([f for _, f in importance.feature_buckets(text, 97)])
    monkeypatch.setattr(importance, "AT_ONCE", at_once)
    pieces = list(importance.feature_buckets(text, 97))
    assert sum(n for n, _ in pieces) == 10
    assert sorted(np.concatenate([f for _, f in pieces])) == sorted(whole) and len(whole) == 10 + 9 + 8


def test_radix_sort(spark):
    draw = random.Random(2)
    keys = [draw.choice([0, 1, 255, 256, 70000, -1, -(2**63), 2**63 - 1, draw.getrandbits(40)]) for _ in range(900)]
    rows = spark.createDataFrame([(k,) for k in keys], "k long").repartition(4)
    unsigned = F.col("k").bitwiseXOR(F.lit(-(2**63)))
    bits = rows.agg(F.bit_and(unsigned), F.bit_or(unsigned)).first()
    found = radix_sorted(rows, byte_digits(unsigned, *bits), block_rows=50).collect()
    assert [r.k for r in sorted(found, key=lambda r: r.position)] == sorted(keys)
    assert sorted(r.position for r in found) == list(range(900))


def test_repeated_rows_are_numbered(spark):
    rows = [(1, None)] * 7 + [(None, "a")] * 3 + [(2, "b")]
    found = numbered_repeats(spark.createDataFrame(rows, "a int, b string"), most=3).collect()
    assert sorted(map(tuple, found), key=str) == sorted([(1, None, k) for k in range(7)] + [(None, "a", k) for k in range(3)] + [(2, "b", 0)], key=str)


def plain_targets(sizes, weights, total, most):
    """Give each source its part; what is over the limit goes to the others."""
    target, open_ones, rest = {}, set(sizes), total
    while open_ones:
        level = rest / sum(weights[s] for s in open_ones)
        over = {s for s in open_ones if level * weights[s] >= most * sizes[s]}
        if not over:
            return target | {s: level * weights[s] for s in open_ones}
        target |= {s: most * sizes[s] for s in over}
        open_ones -= over
        rest = total - sum(target.values())
    return target


@pytest.mark.parametrize("group_rows", [3, 2048])
def test_mix(docs, group_rows):
    rows = made_up_documents()
    size = lambda text: len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    sizes = collections.Counter()
    for _, text, source, *_ in rows:
        sizes[source] += size(text)
    order = sorted(sizes, key=lambda s: (s is None, s))
    weights = {s: (3, 1, 2)[k % 3] for k, s in enumerate(order)}
    mix = lambda table: mix_sources(table, repeating_weights(table, (3, 1, 2)), group_rows=group_rows).collect()
    found = mix(docs)
    assert collections.Counter((r.doc_id, r.source, r.size) for r in found) == collections.Counter((i, s, size(t)) for i, t, s, *_ in rows)
    targets = plain_targets(dict(sizes), weights, sum(sizes.values()) * 1.5, 2)
    taken = collections.Counter()
    for r in found:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(targets[r.source])
        assert 0 <= r.copies <= 2 and r.taken == r.copies * r.size
        taken[r.source] += r.taken
    for source, target in targets.items():
        assert abs(taken[source] - target) < max(size(t) for _, t, s, *_ in rows if s == source)
    assert sorted(map(str, found)) == sorted(map(str, mix(docs.repartition(2, "text"))))


def test_rounding_keeps_the_sum_and_the_chances():
    draw = np.random.default_rng(3)
    sizes = sorted(draw.integers(1, 50, 9).tolist(), reverse=True)
    chances = draw.random(9)
    total = np.zeros(9)
    for _ in range(4000):
        settled = np.array(settle(sizes, chances.tolist(), draw.random(9).tolist()))
        assert np.sum((settled > 0) & (settled < 1)) <= 1
        assert settled @ sizes == pytest.approx(chances @ sizes)
        total += settled
    assert np.abs(total / 4000 - chances).max() < 0.04


def test_many_documents_come_close_to_the_target():
    """One long document among many others does not decide how much is taken."""
    draw = np.random.default_rng(4)
    sizes = sorted([6000, *draw.integers(1, 900, 400).tolist()], reverse=True)
    for share in (0.1, 0.3, 0.5, 0.93):
        settled = np.array(settle(sizes, [share] * 401, draw.random(401).tolist()))
        assert abs(np.round(settled) @ sizes - share * sum(sizes)) < 30


def test_empty_tables(spark, docs):
    nothing = docs.limit(0)
    assert resample(nothing, nothing).count() == 0
    assert resample(docs, nothing).count() == docs.count()
    assert mix_sources(nothing, repeating_weights(nothing, (1,))).count() == 0


def test_jobs_over_a_folder(spark, sf0001):
    drawn = jobs.benchmark_like_documents(spark, sf0001).collect()
    able = sum(r.n_words >= 20 for r in resample(*(spark.read.parquet(f"{sf0001}/{t}.parquet") for t in ("documents", "benchmark"))).collect())
    assert sorted(r.rank for r in drawn if r.rank) == list(range(1, able * 5 // 100 + 1))
    assert {c: t for c, t in jobs.mixed_sources(spark, sf0001).dtypes}.items() >= {"size": "bigint", "target": "double", "taken": "bigint"}.items()
