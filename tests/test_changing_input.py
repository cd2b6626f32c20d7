"""Late, split, repeated and missing input."""

import datetime as dt
import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from sentimill.jobs import corpus, models
from sentimill.operators import corpus as ops
from sentimill.operators.metrics import accuracy
from sentimill.plans.featurize import audit_facts
from sentimill.sources import csv_lines, tables
from sentimill.streaming import streams as st

from oracle import assert_same

INCOMING = "review_id long, film_id long, review string, submitted_at timestamp, received_at timestamp"


def test_streams_keep_reviews_that_arrive_late(spark, scratch):
    """Three files, one a batch, the last sixty days older than the others."""
    day = dt.datetime(2025, 6, 1)
    for n, age in enumerate((0, -1, 60)):
        rows = [(5 * n + k, k, f"fine film {k}", day, day - dt.timedelta(days=age)) for k in range(5)]
        spark.createDataFrame(rows + rows[:2], INCOMING).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
    source = lambda: st.read_table_stream(spark, f"{scratch}/in", max_files_per_trigger=1)
    for job, total in ((st.reviews_per_film, F.sum("reviews")), (st.null_counts, F.sum("reviews")), (st.hashed_counts_incoming, F.countDistinct("review_id"))):
        out = f"{scratch}/{job.__name__}"
        job(source(), out, f"{out}_checkpoint").awaitTermination()
        assert spark.read.parquet(out).agg(total).first()[0] == 15


def test_export_file_split_over_batches(spark, scratch):
    lines = ["review,sentiment", *(f"text {k},positive" for k in range(9))]
    rows = [(k, "0012", k + 1, line) for k, line in enumerate(lines)]
    schema = "line_id long, file_name string, line_no int, line string"
    for part in (rows[:5], rows[5:]):
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/lines")
    stream = st.read_table_stream(spark, f"{scratch}/lines", max_files_per_trigger=1)
    st.ingest_files(stream, f"{scratch}/raw", f"{scratch}/bad", f"{scratch}/checkpoint").awaitTermination()
    found = csv_lines.read_raw(spark, f"{scratch}/raw").collect()
    assert len(found) == 9 and {r.file_name for r in found} == {"0012"}


def test_corrected_file_leaves_no_quarantine(spark, scratch):
    schema = "file_name string, line_no int, line string"
    for second, bad in (("a,b,c", 1), ("a,positive", 0)):
        lines = spark.createDataFrame([("f", 1, "review,sentiment"), ("f", 2, second), ("f", 3, "b,negative")], schema)
        csv_lines.ingest_deliveries(lines, f"{scratch}/raw", f"{scratch}/bad")
        assert csv_lines.read_quarantine(spark, f"{scratch}/bad").count() == bad
        assert csv_lines.read_raw(spark, f"{scratch}/raw").count() == 2 - bad
    csv_lines.ingest_deliveries(lines.where("line_no = 1"), f"{scratch}/raw", f"{scratch}/bad")
    assert csv_lines.read_raw(spark, f"{scratch}/raw").count() == 0


def test_results_follow_new_deliveries(spark, sf0001, scratch):
    reviews = tables.reviews(spark, sf0001)
    reviews.write.parquet(f"{scratch}/reviews.parquet")
    before = models.partitioned_feature_write(spark, scratch).agg(F.sum("rows")).first()[0]
    reviews.withColumn("review_id", F.col("review_id") + 10**9).write.mode("append").parquet(f"{scratch}/reviews.parquet")
    assert models.partitioned_feature_write(spark, scratch).agg(F.sum("rows")).first()[0] == 2 * before


def test_empty_tables(spark, sf0001):
    none = tables.reviews(spark, sf0001).limit(0)
    assert ops.null_profile(none).count() == 0
    assert {(r.metric, r.value) for r in audit_facts(none).collect()} == {("rows", 0.0), ("positive", 0.0), ("negative", 0.0)}
    assert accuracy(spark.createDataFrame([], "label double, prediction double")).first().accuracy_pct is None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_delivery_changes(spark, data_root, folder):
    assert_same(corpus.delivery_changes(spark, f"{data_root}/{folder}"), corpus.DELIVERY_CHANGES_SQL, f"{data_root}/{folder}")


RESTARTED = """
import sys
from pyspark.sql import functions as F
from sentimill.jobs import streams
from sentimill.session import build_session

data, shared, shift = sys.argv[1:]
spark = build_session("restart", "local[2]", {"spark.checkpoint.dir": shared, "spark.sentimill.run": "nightly", "spark.sql.shuffle.partitions": "2"})
more = spark.read.parquet(f"{data}/seed").withColumn("review_id", F.col("review_id") + int(shift))
more.coalesce(1).write.mode("append").parquet(f"{data}/incoming_reviews.parquet")
print("TOTAL", streams.stream_reviews_per_film(spark, data).agg(F.sum("reviews")).first()[0])
"""


def test_stream_goes_on_after_a_restart(spark, scratch):
    """Two applications, one after the other, under one run name."""
    day = dt.datetime(2025, 6, 1)
    spark.createDataFrame([(k, k % 3, "text", day, day) for k in range(7)], INCOMING).write.parquet(f"{scratch}/seed")
    totals = []
    for shift in ("0", "100"):
        done = subprocess.run(
            [sys.executable, "-c", RESTARTED, scratch, f"{scratch}/shared", shift], capture_output=True, text=True, timeout=300,
            env=os.environ | {"PYTHONPATH": os.pathsep.join(sys.path)},
        )
        assert "TOTAL" in done.stdout, done.stderr[-2000:]
        totals.append(int(done.stdout.split("TOTAL")[1].split()[0]))
    assert totals == [7, 14]
