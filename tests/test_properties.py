"""Property tests: each generated batch runs as one Spark job."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sentimill.functions import text as T
from sentimill.functions.formatting import format_score

# Text with the characters that matter to cleaning: markup, quotes, white
# space of several kinds, digits, accents and emoji.
ALPHABET = st.sampled_from(list("ab Z<>/!'\"\n\r\t  09é😀.-,") + ["<br />", "<i>", "</p>", "&amp;"])
TEXTS = st.lists(st.lists(ALPHABET, max_size=30).map("".join), min_size=1, max_size=40)
SLOW = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SLOW
@given(texts=TEXTS)
def test_cleaning_is_idempotent(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "review string")
    out = df.select(
        T.clean_text("review").alias("once"), T.clean_text(T.clean_text("review")).alias("twice"),
        T.clean_text_safe("review").alias("safe"), T.clean_text_safe(T.clean_text_safe("review")).alias("safe2"),
        T.standard_tokens("review").alias("tokens"),
    ).collect()
    for r in out:
        assert r.once == r.twice and r.safe == r.safe2
        assert all(t and t.isascii() and t.isalpha() and t.islower() for t in r.tokens)


@SLOW
@given(values=st.lists(st.floats(min_value=0.001, max_value=100.0), min_size=1, max_size=50))
def test_score_printing_matches_shortest_repr(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(format_score("v")).collect()]
    assert got == [repr(v)[:5] for v in values]


def test_small_scores_print_in_plain_decimals(spark):
    df = spark.createDataFrame([(0.0005,), (0.00012345,), (0.0,)], "v double")
    assert [r[0] for r in df.select(format_score(F.col("v"), 10)).collect()] == ["0.0005", "0.00012345", "0.0"]
