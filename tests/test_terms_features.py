import pytest
from pyspark.sql import functions as F

from oracle import assert_same, duck
from sentimill.jobs import features, terms
from sentimill.operators import features as fx

CASES = [
    (terms.word_vocabulary, terms.WORD_VOCABULARY_SQL),
    (terms.top_terms_per_class, terms.TOP_TERMS_PER_CLASS_SQL),
    (terms.bucket_collisions, terms.BUCKET_COLLISIONS_SQL),
    (terms.oov_rate, terms.OOV_RATE_SQL),
    (terms.oov_by_film, terms.OOV_BY_FILM_SQL),
    (features.hashed_tf, features.HASHED_TF_SQL),
    (features.idf_weights, features.IDF_WEIGHTS_SQL),
    (features.tfidf, features.TFIDF_SQL),
    (features.train_test_split, features.TRAIN_TEST_SPLIT_SQL),
    (features.cv_fold_assignment, features.CV_FOLD_ASSIGNMENT_SQL),
    (features.featurize_train_scoped, features.FEATURIZE_TRAIN_SCOPED_SQL),
    (features.document_embedding, features.DOCUMENT_EMBEDDING_SQL),
    (features.minmax_scale, features.MINMAX_SCALE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), sql, data_dir, places=5)


def test_hash_buckets_of_known_words(spark):
    from sentimill.functions.vectors import token_bucket

    df = spark.createDataFrame([(w,) for w in ["great", "film", "plot", "good", "bad", "a"]], "t string")
    got = {r.t: r.bucket for r in token_bucket(df, "t").collect()}
    assert got == {"great": 0, "film": 3, "plot": 106, "good": 168, "bad": 206, "a": 217}


def test_tfidf_hand_case(spark):
    from sentimill.functions.vectors import vector_entries
    from sentimill.operators import features as fx

    df = spark.createDataFrame(
        [(1, ["good", "good", "film"]), (2, ["bad", "film"]), (3, ["bad", "plot", "film"])],
        "id int, tokens array<string>",
    )
    vec = fx.hashing_tf("tokens", "tf").transform(df)
    weights = fx.idf_table(spark, fx.fit_idf(vec, "tf"))
    counts = vector_entries(vec, "tf", ("id",))
    got = {(r.id, r.bucket): (r["count"], round(r.tfidf, 6)) for r in fx.tfidf_entries(counts, weights).collect()}
    assert got == {
        (1, 3): (1.0, 0.0), (1, 168): (2.0, 1.386294),
        (2, 3): (1.0, 0.0), (2, 206): (1.0, 0.287682),
        (3, 3): (1.0, 0.0), (3, 106): (1.0, 0.693147), (3, 206): (1.0, 0.287682),
    }


def test_counts_sum_to_token_count(spark, sf001):
    tokenized = terms.kept_tokenized(spark, sf001)
    per_row = features.hashed_tf(spark, sf001).agg(F.sum("count")).first()[0]
    total = tokenized.agg(F.sum(F.size("tokens"))).first()[0]
    assert per_row == total


def test_embedding_hand_case(spark):
    from sentimill.operators import features as fx

    # vectors made up for the test
    vecs = spark.createDataFrame([("good", [2.0, 4.0]), ("film", [1.0, 1.0])], "word string, vector array<float>")
    rows = spark.createDataFrame(
        [(1, ["good", "rare"]), (2, ["rare"]), (3, []), (3, []), (4, ["good", "film", "good"])],
        "id int, tokens array<string>",
    )
    got = sorted((r.id, r.embedding) for r in fx.embed_with_table(rows, vecs, ("id",)).collect())
    joined = fx.embed_with_table(rows, vecs, ("id",), max_broadcast_bytes=0)
    assert sorted((r.id, r.embedding) for r in joined.collect()) == got
    assert got == [(1, [1.0, 2.0]), (2, [0.0, 0.0]), (3, [0.0, 0.0]), (3, [0.0, 0.0]), (4, [5 / 3, 3.0])]


def test_embedding_with_few_shared_words(spark):
    """However many words fit into the shared matrix, the means are the same."""
    from sentimill.operators import features as fx

    vecs = spark.createDataFrame([(f"w{k}", [float(k), k * k / 7, -1.0]) for k in range(40)], "word string, vector array<float>")
    rows = [(i, [f"w{(i * j) % 47}" for j in range(i % 9)] + ["w3"] * (i % 4)) for i in range(60)] + [(60, None)]
    tokens = spark.createDataFrame(rows, "id int, tokens array<string>")
    found = []
    for words in (1000, 5, 1):
        out = fx.embed_with_table(tokens, vecs, ("id",), max_broadcast_bytes=words * (8 * 3 + 64))
        found.append([r.embedding for r in out.orderBy("id").collect()])
    assert len(found[0]) == 61 and found[0][60] == [0.0] * 3
    for other in found[1:]:
        assert all(abs(x - y) < 1e-9 for a, b in zip(found[0], other) for x, y in zip(a, b))


def test_minmax_hand_case(spark):
    from sentimill.operators import features as fx

    df = spark.createDataFrame([(1, [-1.0, 5.0, 0.0]), (2, [0.0, 5.0, 1.0]), (3, [3.0, 5.0, 4.0])],
                               "id int, e array<double>")
    got = sorted((r.id, r.s) for r in fx.min_max_scale_arrays(df, "e", "s", ("id",)).collect())
    assert got == [(1, [0.0, 0.5, 0.0]), (2, [0.25, 0.5, 0.25]), (3, [1.0, 0.5, 1.0])]


def test_split_is_stable_and_balanced(spark, sf001):
    sides = features.train_test_split(spark, sf001)
    again = features.train_test_split(spark, sf001).repartition(7)
    assert sides.exceptAll(again).count() == 0
    per_id = sides.groupBy("review_id").agg(F.count_distinct("side").alias("n"))
    assert per_id.where("n > 1").count() == 0
    ids = spark.range(0, 20000).select(F.col("id").alias("review_id"))
    from sentimill.operators.split import fold, side

    shares = ids.select(side("review_id").alias("s"), fold("review_id").alias("f")).agg(
        F.avg((F.col("s") == "test").cast("double")).alias("test"), F.avg("f").alias("f1")
    ).first()
    assert 0.27 <= shares.test <= 0.33
    assert 0.45 <= shares.f1 <= 0.55


def test_approximations_within_bounds(spark, sf001):
    con = duck(sf001)
    exact = con.execute(terms.EXACT_VOCABULARY_SIZE_SQL).fetchall()[0][0]
    est = terms.approx_vocabulary_size(spark, sf001).first()[0]
    assert abs(est - exact) <= 0.05 * exact

    ns = sorted(r[0] for r in con.execute(terms.EXACT_TOKEN_COUNTS_SQL).fetchall())
    n = len(ns)
    for row in terms.approx_token_length_quantiles(spark, sf001).collect():
        assert row.tokens in ns
        below = sum(1 for x in ns if x < row.tokens)
        at_most = sum(1 for x in ns if x <= row.tokens)
        assert below <= (row.q + 0.01) * n and at_most >= (row.q - 0.01) * n

    occ = dict(con.execute(terms.EXACT_TOKEN_OCCURRENCES_SQL).fetchall())
    total = sum(occ.values())
    f20 = sorted(occ.values(), reverse=True)[19]
    top = terms.approx_top_terms(spark, sf001).collect()
    assert [r["rank"] for r in top] == list(range(1, 21))
    listed = {r.token for r in top}
    for r in top:
        assert abs(r.occurrences - occ[r.token]) <= 0.001 * total
        assert occ[r.token] >= f20 - 0.002 * total
    for tok, f in occ.items():
        if f > f20 + 0.002 * total:
            assert tok in listed


def test_word_vectors_cover_vocabulary(spark, sf0001):
    vocab = {r.word for r in terms.word_vocabulary(spark, sf0001).collect()}
    vecs = features.fit_word_vectors(spark, sf0001).collect()
    assert {r.word for r in vecs} == vocab
    assert all(len(r.vector) == 250 for r in vecs)


def test_word_vector_tasks_grow_in_number_with_the_corpus(spark, monkeypatch):
    asked = []
    plain = fx.Word2VecSettings.estimator
    monkeypatch.setattr(fx.Word2VecSettings, "estimator", lambda self, *cols: asked.append(self.num_partitions) or plain(self, *cols))
    monkeypatch.setattr(fx, "TOKENS_PER_TASK", 100)
    tokenized = spark.createDataFrame([(["good", "film"],)] * 150, "tokens array<string>")
    for least in (1, 5):
        model = fx.fit_word_vectors(tokenized, "tokens", fx.Word2VecSettings(vector_size=4, num_partitions=least))
        assert {r.word for r in fx.word_vector_table(model).collect()} == {"good", "film"}
    assert asked == [3, 5]
