"""Exact, near and partial repeats against brute force on small rows, odd ones
included."""

import collections
import hashlib
import random

import numpy as np
import pytest

from sentimill.llm import simhash
from sentimill.llm.components import components
from sentimill.llm.exact_dedup import drop_exact_copies, exact_dedup
from sentimill.llm.suffix_repeats import remove_repeated_bytes
from sentimill.llm.word_repeats import remove_repeated_words

# ``kept`` clashes with a result column on purpose.
SCHEMA = "doc_id long, text string, kept string"


def made_up_texts():
    """Invented texts: copies, shared passages, runs of one letter, very long
    and very short ones, and others than ASCII."""
    draw = random.Random(7)
    words = ["".join(draw.choices("abcdeé ß漢", k=draw.randint(1, 6))).replace(" ", "x") for _ in range(80)]
    prose = lambda n: " ".join(draw.choices(words, k=n))
    shared = prose(60)
    texts = [None, "", " \n", "a", "z" * 900, "z" * 1300, "one two " * 300, prose(9000)]
    texts += [prose(draw.randint(1, 90)) + " " + shared + "\n" + prose(draw.randint(1, 90)) for _ in range(12)]
    texts += [prose(draw.randint(5, 200)) for _ in range(20)]
    texts += [texts[9], texts[9], texts[25], texts[9][:-1], texts[9] + " ", texts[7]]
    rows = [(k, t, "x") for k, t in enumerate(texts)]
    return rows + [rows[9], rows[9], (None, texts[30], "x"), (None, None, None), (3, "another text, same id", "x")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_texts(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def ordered(rows):
    return sorted(rows, key=str)


@pytest.mark.parametrize("block_bytes", [7, 4096])
def test_exact_copies(docs, block_bytes):
    groups = collections.defaultdict(list)
    for i, text, _ in made_up_texts():
        groups[text or ""].append(i)
    expected = []
    for i, text, _ in made_up_texts():
        ids = groups[text or ""]
        keep = max((k for k in ids if k is not None), default=None)
        expected.append((i, keep, len(ids), i == keep, hashlib.sha256((text or "").encode()).hexdigest()))
    assert ordered(map(tuple, exact_dedup(docs, block_bytes=block_bytes).collect())) == ordered(expected)
    left = drop_exact_copies(docs)
    assert left.columns == docs.columns
    assert collections.Counter(r.text or "" for r in left.collect()) == {t: 1 for t in groups}


def without_repeats(units, join, size):
    seen, parts = collections.Counter(), [units(t or "") for _, t, _ in made_up_texts()]
    for p in parts:
        seen.update(p[k : k + size] for k in range(len(p) - size + 1))
    result = []
    for (i, _, _), p in zip(made_up_texts(), parts):
        gone = {j for k in range(len(p) - size + 1) if seen[p[k : k + size]] > 1 for j in range(k, k + size)}
        result.append((i, len(p), len(gone), join(u for j, u in enumerate(p) if j not in gone)))
    return result


@pytest.mark.parametrize("size", [3, 35])
def test_repeated_words(docs, size):
    expected = without_repeats(lambda t: tuple(t.encode().split()), lambda w: b" ".join(w).decode(), size)
    assert ordered(map(tuple, remove_repeated_words(docs, min_words=size).collect())) == ordered(expected)


@pytest.mark.parametrize("size", [40, 400])
def test_repeated_bytes(docs, size):
    found = remove_repeated_bytes(docs, min_bytes=size).collect()
    rows = [(r.doc_id, r.n_bytes, r.n_removed, bytes(r.kept)) for r in found]
    assert ordered(rows) == ordered(without_repeats(lambda t: t.encode(), bytes, size))
    spans = {r.doc_id: r.n_spans for r in found}
    assert spans[4] == spans[5] == 1 and spans[3] == 0  # runs of one letter, and a short text


def test_near_copies(docs):
    prints = [(i, simhash.fingerprint(simhash.shingle_hashes(t or "", 4))) for i, t, _ in made_up_texts()]
    values = np.array([p for _, p in prints], dtype=np.uint64)
    group = np.arange(len(values))
    for _ in values:  # the smallest index reachable
        group = np.array([group[np.bitwise_count(values ^ v) <= 4].min() for v in values])
    least = {g: min((i for (i, _), h in zip(prints, group) if h == g and i is not None), default=None) for g in group}
    expected = [(i, f"{p:016x}", least[g]) for (i, p), g in zip(prints, group)]
    assert ordered(map(tuple, simhash.simhash_groups(docs).collect())) == ordered(expected)


def test_one_row_of_each_near_copy_group_stays(spark):
    other = "seven cats watch closely while rain falls over the old harbour"
    rows = [(None, "same  words here"), (None, "Same words here"), (5, "same words  here"), (5, "same words   here")]
    rows += [(None, other), (None, other.upper()), (None, f" {other}"), (6, None), (6, ""), (6, ""), (5, "a text with a repeated id")]
    left = simhash.drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    found = collections.Counter((r.doc_id, " ".join((r.text or "").lower().split())) for r in left)
    assert found == {(5, "same words here"): 1, (None, other): 1, (6, ""): 1, (5, "a text with a repeated id"): 1}


def test_near_links_with_crowded_buckets(spark):
    """Links connect the same fingerprints whether or not buckets are split."""
    draw = random.Random(3)
    centres = [draw.getrandbits(64) for _ in range(30)]
    values = {c ^ sum(1 << b for b in draw.sample(range(64), draw.randint(0, 4))) for c in centres for _ in range(20)}
    fps = np.array(sorted(values), dtype=np.uint64)
    table = spark.createDataFrame([(int(v),) for v in fps.view(np.int64)], "fp long")
    roots = []
    for bucket_rows in (2, 10**6):
        found = components(simhash.near_links(table, 4, bucket_rows=bucket_rows))
        roots.append(ordered(map(tuple, found.collect())))
    assert roots[0] == roots[1]
    linked = {int(v) for v in fps.view(np.int64)[[np.sum(np.bitwise_count(fps ^ v) <= 4) > 1 for v in fps]]}
    assert {node for node, _ in roots[0]} == linked


def test_units_are_shared_out_exactly():
    total, units = simhash.share_units([[0, 5, 9, 20], [0, 1, 8, 20], [0, 2, 3, 20]], 3)
    assert (total, units) == (4, [0, 1, 2])


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    roots = dict(map(tuple, components(links).collect()))
    assert roots == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}


@pytest.mark.parametrize("operator", [exact_dedup, remove_repeated_words, remove_repeated_bytes, simhash.simhash_groups])
def test_empty_table(nothing, operator):
    assert operator(nothing).count() == 0
