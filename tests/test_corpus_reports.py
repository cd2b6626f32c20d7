import pytest

from oracle import assert_same
from sentimill.jobs import corpus

CASES = [
    (corpus.row_count, corpus.ROW_COUNT_SQL),
    (corpus.null_profile, corpus.NULL_PROFILE_SQL),
    (corpus.null_profile_by_file, corpus.NULL_PROFILE_BY_FILE_SQL),
    (corpus.drop_incomplete, corpus.DROP_INCOMPLETE_SQL),
    (corpus.class_balance, corpus.CLASS_BALANCE_SQL),
    (corpus.class_balance_by_month, corpus.CLASS_BALANCE_BY_MONTH_SQL),
    (corpus.class_count, corpus.CLASS_COUNT_SQL),
    (corpus.label_index, corpus.LABEL_INDEX_SQL),
    (corpus.repeated_rows_report, corpus.REPEATED_ROWS_REPORT_SQL),
    (corpus.reviews_per_film, corpus.REVIEWS_PER_FILM_SQL),
    (corpus.film_class_balance, corpus.FILM_CLASS_BALANCE_SQL),
    (corpus.review_length_profile, corpus.REVIEW_LENGTH_PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), sql, data_dir)


def test_label_index_tie_rule(spark):
    from sentimill.operators.corpus import label_index

    balanced = spark.createDataFrame([("positive",), ("negative",)], "sentiment string")
    got = {r.sentiment: r.label for r in label_index(balanced).collect()}
    assert got == {"negative": 0.0, "positive": 1.0}
    skewed = spark.createDataFrame([("positive",), ("positive",), ("negative",)], "sentiment string")
    got = {r.sentiment: r.label for r in label_index(skewed).collect()}
    assert got == {"positive": 0.0, "negative": 1.0}


def test_global_rank_across_partitions(spark):
    from pyspark.sql import functions as F

    from sentimill.operators.corpus import global_rank

    # made-up counts with ties and nulls, spread over many partitions
    rows = [(i if i % 7 else None, (i * 37) % 11) for i in range(500)]
    df = spark.createDataFrame(rows, "k int, n int").repartition(13)
    ranked = global_rank(df, [F.col("n").desc(), F.col("k").asc_nulls_last()]).collect()
    expected = sorted(rows, key=lambda r: (-r[1], r[0] is None, r[0] if r[0] is not None else 0))
    got = sorted(ranked, key=lambda r: r["rank"])
    assert [r["rank"] for r in got] == list(range(1, 501))
    # rows tied in the order are identical, so the sequence is fixed
    assert [(r.k, r.n) for r in got] == expected
