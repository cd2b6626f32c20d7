"""Spelling groups against a comparison of all pairs of words."""

import collections
import random
import re

import pytest

from sentimill.llm import spelling
from sentimill.llm.spelling import group_spellings


def made_up_texts():
    """Invented words with many typos, long runs of one letter and glued words."""
    draw = random.Random(11)
    stems = ["".join(draw.choices("abcé", k=draw.randint(5, 12))) for _ in range(40)] + ["a" * 9, "a" * 10, "a" * 11, "Ab" * 400, "ab" * 400 + "c"]

    def typed(word):
        k, how = draw.randrange(len(word)), draw.random()
        cut = word[:k] + word[k + 1 :]
        return word if how < 0.8 else cut if how < 0.87 else word[:k] + draw.choice("abcé") + word[k + (how < 0.94) :]

    texts = [" ".join(typed(draw.choice(stems[: draw.randint(1, 45)])) for _ in range(60)) for _ in range(60)]
    texts.append("lantern " * 99 + "lanterns " * 20 + "lanternsy " * 2)  # a form of a form
    return texts + [None, "", "1 2 --", texts[0], texts[0], "ÀÉÎÕÜŠß xÀÉÎÕÜßx", "ÀÉÎÕÜŠß xÀÉÎÕÜßx"]


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def plain_groups(texts, min_length, ratio):
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    counts = collections.Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", lower(t)) if len(w) >= min_length)
    words = {w: n for w, n in counts.items() if n >= 2}
    close = {w: [v for v in words if near(w, v)] for w in words}
    best = {w: min(c, key=lambda v: (-words[v], v)) for w, c in close.items() if c}
    form = {w: v for w, v in best.items() if words[v] >= ratio * words[w]}
    rows = []
    for w, n in words.items():
        root = w
        while root in form:
            root = form[root]
        rows.append((w, form.get(w), root, n, len(close[w]), words.get(form.get(w))))
    return rows


@pytest.mark.parametrize("group_words, tile, min_length, ratio", [(2048, 256, 7, 10), (3, 2, 7, 2), (6, 4, 3, 2)])
def test_groups(spark, monkeypatch, group_words, tile, min_length, ratio):
    monkeypatch.setattr(spelling, "TILE", tile)
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(made_up_texts())], "doc_id long, text string, word string").repartition(3)
    found = group_spellings(docs, min_length=min_length, ratio=ratio, group_words=group_words)
    expected = plain_groups(made_up_texts(), min_length, ratio)
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert any(form and root != form for _, form, root, *_ in expected) or ratio == 10


def test_tiles_of_any_size_find_the_same(monkeypatch):
    """Tiles split a group anywhere; a word still meets all others of it."""
    import numpy as np
    import pyarrow as pa

    words = ["abcd", "abce", "abde", "abcde", "xbcd", "abcdf"]
    rows = pa.table({"word": words, "n": list(range(60, 0, -10)), "size": [4] * 6, "below": [6] * 6, "head": [0] * 6, "tail": [0] * 6})
    totals = []
    for tile in (1, 2, 4, 100):
        monkeypatch.setattr(spelling, "TILE", tile)
        total = collections.Counter()
        for batch in spelling._tiles(rows, np.zeros(6, dtype=int)):
            for r in batch.to_pylist():
                total[r["word"]] += r["n_near"]
        totals.append(total)
    assert all(t == totals[0] for t in totals)
    # Two words of the longer size are compared in another group.
    assert totals[0] == {w: sum(near(w, v) and not len(w) == len(v) == 5 for v in words) for w in words}


def test_empty_table(spark):
    assert group_spellings(spark.createDataFrame([], "text string")).count() == 0
