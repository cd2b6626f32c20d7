"""Word vectors of corpora that are too large for one model in memory."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from sentimill.functions.vectors import to_array
from sentimill.operators import features as fx
from sentimill.operators import word_vectors as wv


@pytest.fixture()
def corpus(spark):
    """Made-up texts: words of one topic stand together."""
    random = np.random.default_rng(3)
    topics = [[f"{topic}{i}" for i in range(20)] for topic in ("sea", "sky")]
    texts = [(i, random.choice(topics[i % 2], 30).tolist()) for i in range(1500)]
    return spark.createDataFrame([*texts, (-1, ["rare"] * 4), (-2, []), (-3, None)], "id int, tokens array<string>")


@pytest.fixture()
def model(corpus, monkeypatch):
    monkeypatch.setattr(fx, "MLLIB_VALUES", 100)
    return fx.fit_word_vectors(corpus, "tokens", fx.Word2VecSettings(vector_size=16, num_partitions=2, step_size=0.1))


def test_large_vocabularies_are_learned_into_a_table(model):
    assert isinstance(model, wv.WordVectors)
    vectors = {r.word: np.array(r.vector) for r in fx.word_vector_table(model).collect()}
    assert set(vectors) == {f"{topic}{i}" for topic in ("sea", "sky") for i in range(20)}
    assert all(v.shape == (16,) and np.isfinite(v).all() for v in vectors.values())
    close = lambda a, b: vectors[a] @ vectors[b] / np.linalg.norm(vectors[a]) / np.linalg.norm(vectors[b])
    assert min(close("sea0", f"sea{i}") for i in range(20)) > max(close("sea0", f"sky{i}") for i in range(20))


@pytest.mark.parametrize("shared", [wv.SHARED_BYTES, 1000])
def test_saved_vectors_embed_texts(corpus, model, scratch, monkeypatch, shared):
    monkeypatch.setattr(wv, "SHARED_BYTES", shared)
    PipelineModel([model.setInputCol("tokens").setOutputCol("mean")]).save(f"{scratch}/model")
    vectors = {r.word: np.array(r.vector) for r in fx.word_vector_table(model).collect()}
    rows = PipelineModel.load(f"{scratch}/model").transform(corpus.where("id < 40")).select("id", "tokens", to_array("mean").alias("mean")).collect()
    assert len(rows) == 43
    for r in rows:
        expected = sum((vectors.get(t, np.zeros(16)) for t in r.tokens or []), np.zeros(16)) / max(1, len(r.tokens or []))
        assert np.abs(expected - r.mean).max() < 1e-6


def test_repeated_places_add_up():
    matrix = np.zeros((3, 2), dtype=np.float32)
    wv.add_rows(matrix, np.array([2, 0, 2, 2]), np.arange(8, dtype=np.float32).reshape(4, 2), np.zeros(4))
    assert matrix.tolist() == [[2, 3], [0, 0], [10, 13]]


def test_places_with_too_much_force_get_less_of_each_change():
    random = np.random.default_rng(7)
    at, changes, force = random.integers(0, 40, 60), random.random((60, 8), dtype=np.float32), random.random(60)
    matrix, expected = np.ones((50, 8), dtype=np.float32), np.ones((50, 8))
    wv.add_rows(matrix, at, changes, force)
    for place, change in zip(at, changes):
        expected[place] += change / max(1, force[at == place].sum())
    assert np.abs(matrix - expected).max() < 1e-5


def test_a_word_that_fills_half_the_text_stays_finite():
    random = np.random.default_rng(5)
    words = np.where(random.random(50_000) < 0.5, 0, random.integers(0, 200, 50_000))
    vectors = wv.starting_vectors(random.integers(0, 1 << 62, 200), 32)
    wv.learn(words, np.arange(50_000) // 50, np.bincount(words), vectors, 5, 0.1, 1, 1)
    assert np.linalg.norm(vectors, axis=1).max() < 20
