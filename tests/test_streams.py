import pytest

from oracle import assert_same
from sentimill.jobs import ingest, streams


@pytest.mark.parametrize(
    "job,sql",
    [
        (streams.stream_upsert_corpus, streams.STREAM_UPSERT_CORPUS_SQL),
        (streams.stream_class_counts, streams.STREAM_CLASS_COUNTS_SQL),
        (streams.stream_hashed_tf_incoming, streams.STREAM_HASHED_TF_INCOMING_SQL),
        (streams.stream_reviews_per_film, streams.STREAM_REVIEWS_PER_FILM_SQL),
        (streams.stream_null_profile, streams.STREAM_NULL_PROFILE_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_stream_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


def test_stream_ingest_matches_batch(spark, sf001):
    a = sorted(tuple(r) for r in streams.stream_ingest_csv(spark, sf001).collect())
    b = sorted(tuple(r) for r in ingest.ingest_csv_deliveries(spark, sf001).collect())
    assert a == b


def test_stream_score_once_per_review(spark, sf001):
    rows = streams.stream_score_incoming(spark, sf001).collect()
    ids = [r.review_id for r in rows]
    assert len(ids) == len(set(ids)) and ids


def _land(spark, rows, schema, folder, name):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


def test_restart_neither_loses_nor_doubles(spark, scratch):
    import datetime as dt

    from sentimill.streaming import streams as st

    schema = "review_id long, film_id long, review string, submitted_at timestamp, received_at timestamp"
    t0 = dt.datetime(2025, 1, 1)
    # made-up reviews for the test; review 2 is delivered twice, once per file
    first = [(1, 10, "great film", t0, t0), (2, None, "bad plot", t0, t0 + dt.timedelta(hours=1))]
    second = [(2, None, "bad plot", t0, t0 + dt.timedelta(hours=1)), (3, 10, None, t0, t0 + dt.timedelta(days=2))]
    land, out, cp = f"{scratch}/land", f"{scratch}/out", f"{scratch}/cp"
    feats, fcp = f"{scratch}/feats", f"{scratch}/fcp"
    _land(spark, first, schema, land, "part-a")
    stream_schema = spark.read.parquet(f"{land}/part-a").schema
    for _ in range(2):
        st.reviews_per_film(spark.readStream.schema(stream_schema).parquet(land), out, cp).awaitTermination()
        st.hashed_counts_incoming(spark.readStream.schema(stream_schema).parquet(land), feats, fcp).awaitTermination()
    _land(spark, second, schema, land, "part-b")
    st.reviews_per_film(spark.readStream.schema(stream_schema).parquet(f"{land}/*"), out, cp).awaitTermination()
    st.hashed_counts_incoming(spark.readStream.schema(stream_schema).parquet(f"{land}/*"), feats, fcp).awaitTermination()
    got = {r.film_id: r.reviews for r in spark.read.parquet(out).collect()}
    assert got == {10: 2, None: 1}
    ids = sorted({r.review_id for r in spark.read.parquet(feats).collect()})
    assert ids == [1, 2]
    per_review = spark.read.parquet(feats).groupBy("review_id").sum("count").collect()
    assert sorted((r[0], r[1]) for r in per_review) == [(1, 2.0), (2, 2.0)]


def test_landing_folder_ingest(spark, scratch):
    import os

    from sentimill.sources.csv_lines import read_quarantine
    from sentimill.streaming import streams as st

    land = f"{scratch}/land"
    os.makedirs(land)
    # made-up export files for the test; the second lands after the first run
    with open(f"{land}/a.csv", "w") as fh:
        fh.write('review,sentiment\n"two\nlines",positive\nshort\n')
    raw, bad, cp = f"{scratch}/raw", f"{scratch}/bad", f"{scratch}/cp"
    st.ingest_landing_folder(spark, land, raw, bad, cp).awaitTermination()
    with open(f"{land}/b.csv", "w") as fh:
        fh.write('sentiment,review\nnegative,"dull, long"\n')
    st.ingest_landing_folder(spark, land, raw, bad, cp).awaitTermination()
    st.ingest_landing_folder(spark, land, raw, bad, cp).awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(raw).select("file_name", "line_no", "review", "sentiment").collect())
    assert got == [("a.csv", 2, "two\nlines", "positive"), ("b.csv", 2, "dull, long", "negative")]
    assert [tuple(r) for r in read_quarantine(spark, bad).collect()] == [
        ("a.csv", 4, 1)
    ]
