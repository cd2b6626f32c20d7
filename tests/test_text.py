import pytest
from pyspark.sql import functions as F

from oracle import assert_same
from sentimill.functions import text as T
from sentimill.jobs import text

CASES = [
    (text.strip_markup, text.STRIP_MARKUP_SQL),
    (text.keep_letters, text.KEEP_LETTERS_SQL),
    (text.collapse_spaces, text.COLLAPSE_SPACES_SQL),
    (text.lowercase_text, text.LOWERCASE_TEXT_SQL),
    (text.clean_text, text.CLEAN_TEXT_SQL),
    (text.clean_text_safe, text.CLEAN_TEXT_SAFE_SQL),
    (text.tokenize, text.TOKENIZE_SQL),
    (text.remove_stop_words, text.REMOVE_STOP_WORDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), sql, data_dir)


# (raw, after the standard cleaning, standard tokens, safe cleaning)
HAND_CASES = [
    ("Great film!<br /><br />Loved it.", "great filmloved it", ["great", "filmloved"], "great film loved it"),
    ("Start.<br />Lost middle.<br />End.", "startend", ["startend"], "start lost middle end"),
    ("a<br />b\nc<br />d", "abcd", ["abcd"], "a b c d"),
    ("<b>Bold</b> move<br>", "bboldb movebr", ["bboldb", "movebr"], "bold move"),
    ("I don't like it, not at all", "i dont like it not at all", ["dont", "like"], "i dont like it not at all"),
    ("10/10 well-made café", " wellmade caf", ["wellmade", "caf"], "well made café"),
    ("one\ntwo\tthree", "onetwothree", ["onetwothree"], "one two three"),
    ("  MANY   spaces  ", " many spaces ", ["many", "spaces"], "many spaces"),
    ("1234 !!!", " ", [], ""),
    ("The and of", "the and of", [], "the and of"),
    ("", "", [], ""),
    ("x<a/>y\r<b/>z", "xy\rz".replace("\r", ""), ["xyz"], "x y z"),
]


def test_hand_cases(spark):
    df = spark.createDataFrame([(c[0],) for c in HAND_CASES] + [(None,)], "review string")
    out = df.select(
        T.clean_text("review").alias("clean"),
        T.standard_tokens("review").alias("tokens"),
        T.clean_text_safe("review").alias("safe"),
        T.clean_text(T.clean_text("review")).alias("twice"),
    ).collect()
    for (raw, clean, tokens, safe), row in zip(HAND_CASES, out):
        assert row.clean == clean, raw
        assert row.tokens == tokens, raw
        assert row.safe == safe, raw
        assert row.twice == clean, raw
    assert out[-1].clean is None and out[-1].tokens is None


def test_strip_markup_per_line(spark):
    df = spark.createDataFrame([("a<x/>b\nc<y/>d<z/>e",), ("<b>Bold</b> move",)], "review string")
    got = [r[0] for r in df.select(T.strip_markup("review")).collect()]
    assert got == ["ab\nce", "<b>Bold</b> move"]


def test_stop_words_keep_order_and_repeats(spark):
    df = spark.createDataFrame([(["Not", "good", "the", "good", "dont"],)], "t array<string>")
    assert df.select(T.remove_stop_words("t")).first()[0] == ["good", "good", "dont"]


def test_standard_tokens_match_stepwise(spark, sf001):
    from sentimill.sources.tables import reviews

    df = reviews(spark, sf001).where(F.col("review").isNotNull())
    a = df.select(T.standard_tokens("review").alias("t"))
    b = df.select(T.remove_stop_words(T.tokenize(T.clean_text("review"))).alias("t"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
