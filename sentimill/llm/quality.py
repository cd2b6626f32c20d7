"""Document quality from weak labels: overlapping heuristics vote, expectation
maximisation estimates how far each can be trusted, and a hashed linear scorer
learns from the resulting labels."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import keyed_texts, rows_with_keys, stored
from .weak_labels import weak_labels

# Common English insults. One of them marks abuse more surely than a share would.
INSULTS = frozenset(
    "airhead bastard bonehead clown coward creep cretin degenerate dimwit disgusting dumb dumbass fool freak garbage "
    "halfwit hideous idiot idiotic imbecile jerk lowlife loser lunatic maggot moron moronic nitwit pathetic pig scum "
    "scumbag slob stupid swine trash twit ugly vermin vile weirdo worthless wretch".split()
)
# In the order of the votes: what each heuristic objects to.
HEURISTICS = (
    "symbol_words", "symbol_characters", "menu_bars", "many_segments", "shouting", "exclamations",
    "stuttering", "echoing", "one_word_dominates", "insult", "several_insults", "telling_word", "several_telling_words",
)
# The first ones look for noise, the others for abuse.
NOISE = HEURISTICS.index("insult")
SYMBOLS = str.maketrans("", "", "#$%&*|<>{}[]=^~\\@_+")
# About how many documents the linear scorer is fitted on.
FIT_ROWS = 20_000
HASH_BITS = 17
# Word beginnings of these lengths stand for all forms of a word.
STEMS = range(4, 9)
# A word tells bad documents when this share of those with it are bad, and a
# log-likelihood ratio this high shows that it is no accident.
TELLING_SHARE, TELLING_RATIO = 0.8, 30.0
EDGES = ".,;:!?\"'()"


def with_stems(words: set[str]) -> set[str]:
    """The words, and their beginnings marked with a hyphen."""
    return words | {f"{w[:k]}-" for w in words for k in STEMS if k < len(w)}


def telling_words(texts: DataFrame, examples: DataFrame, id_col: str, good_col: str, fit_rows: int) -> frozenset[str]:
    """Words and stems that mark bad documents in any language, learned from
    about ``fit_rows`` documents that people have judged."""
    given = examples.select(F.col(f"`{id_col}`").alias("_id"), (~F.col(f"`{good_col}`")).cast("int").alias("bad")).dropna()
    given = given.groupBy("_id").agg(F.max("bad").alias("bad"))
    # About fit_rows ids, whatever the number of examples, so a broadcast is small.
    given = F.broadcast(given.filter(F.pmod(F.xxhash64("_id"), F.lit(max(given.count(), 1))) < fit_rows))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [list(with_stems({w.strip(EDGES) for w in t.lower().split()})) for t in batch.column("_text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("bad"), pa.array(words, pa.list_(pa.string()))], ["bad", "words"])

    judged = stored(texts.join(given, "_id").select("bad", "_text").mapInArrow(split, "bad int, words array<string>"), "quality_examples")
    share = judged.agg(F.avg("bad")).first()[0] or 0.0
    if not 0 < share < 1:
        return frozenset()
    seen = judged.select("bad", F.explode("words").alias("word")).groupBy("word").agg(F.sum("bad").alias("bad"), F.count(F.lit(1)).alias("n"))
    rate, good = F.col("bad") / F.col("n"), F.col("n") - F.col("bad")
    ratio = 2 * (F.col("bad") * F.log(rate / share) + F.when(good > 0, good * F.log((1 - rate) / (1 - share))).otherwise(0.0))
    # Each needs several bad examples, so their number is bounded by that of the examples.
    found = seen.filter((F.col("bad") > 0) & (rate > share) & (rate >= TELLING_SHARE) & (ratio > TELLING_RATIO))
    return frozenset(r["word"] for r in found.select("word").collect())


def objections(text: str, telling: frozenset[str] = frozenset()) -> list[bool]:
    """Which ``HEURISTICS`` object to the text. An empty text has none."""
    words = text.split()
    n = len(words)
    plain = [w.strip(EDGES).lower() for w in words]
    counts = Counter(plain)
    insults = sum(counts[w] for w in INSULTS if w in counts)
    marks = sum(w in telling or any(f"{w[:k]}-" in telling for k in STEMS if k < len(w)) for w in counts) if telling else 0
    noisy = sum(w[-2:] in ("##", "$$", "%%", "&&", "**") for w in words)
    return [
        noisy > 0.1 * n,
        len(text) - len(text.translate(SYMBOLS)) > 0.05 * len(text),
        words.count("|") > 0.1 * n,
        text.count(" | ") > 5,
        sum(map(str.isupper, words)) > 0.3 * n,
        text.count("!!") > 0.1 * n,
        sum(map(eq, plain, plain[1:])) > 0.1 * n,
        sum(map(eq, plain, plain[2:])) > 0.1 * n,
        n > 20 and max(counts.values()) > 0.2 * n,
        insults > 0,
        insults > 1,
        marks > 0,
        marks > 1,
    ]


def _with_words(texts: DataFrame, telling: frozenset[str]) -> DataFrame:
    """``_id, _text_hash, votes`` (one character for each heuristic) and
    ``words``: the distinct lower-case words and the objections raised."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes, words = [], []
            for text in batch.column("_text").to_pylist():
                against = objections(text, telling)
                votes.append("".join("01"[v] for v in against))
                raised = [f"objection:{h}" for h, v in zip(HEURISTICS, against) if v]
                words.append([*raised, *{w.strip(EDGES) for w in text.lower().split()}])
            yield pa.RecordBatch.from_arrays(
                [batch.column("_id"), batch.column("_text_hash"), pa.array(votes, pa.string()), pa.array(words, pa.list_(pa.string()))],
                ["_id", "_text_hash", "votes", "words"],
            )

    id_type = texts.schema["_id"].dataType.simpleString()
    return texts.mapInArrow(read, f"_id {id_type}, _text_hash long, votes string, words array<string>")


def _fit_scorer(labelled: DataFrame) -> PipelineModel:
    """Logistic regression on the hashed set of each document's words and
    objections; surer labels weigh more."""
    hashing = HashingTF(inputCol="words", outputCol="features", numFeatures=1 << HASH_BITS, binary=True)
    scorer = LogisticRegression(weightCol="weight", regParam=0.001, maxIter=30, standardization=False)
    rows = labelled.select(
        "words", (F.col("bad") < 0.5).cast("double").alias("label"), F.abs(2 * F.col("bad") - 1).alias("weight")
    )
    return Pipeline(stages=[hashing, scorer]).fit(rows)


def _scored(
    docs: DataFrame, id_col: str, text_col: str, fit_rows: int = FIT_ROWS, examples: DataFrame | None = None, good_col: str = "good"
) -> DataFrame:
    """``score_quality`` with each row's ``_id`` and ``_text_hash`` in place of ``doc_id``."""
    texts = keyed_texts(docs, id_col, text_col)
    telling = frozenset() if examples is None else telling_words(texts, examples, id_col, good_col, fit_rows)
    read = stored(_with_words(texts, telling), "quality_words")
    patterns = read.groupBy("votes").count().collect()  # at most 2 ** len(HEURISTICS)
    votes = np.array([[c == "1" for c in r["votes"]] for r in patterns], dtype=float).reshape(-1, len(HEURISTICS))
    # Any objection counts as a bad sign until the votes have been compared.
    # Noise and abuse are separate faults, and a document with either is bad.
    rows, good = np.array([r["count"] for r in patterns], dtype=float), np.ones(len(patterns))
    for own in (votes[:, :NOISE], votes[:, NOISE:]):
        likely, _ = weak_labels(own, rows, np.where(own.any(axis=1), 0.9, 0.05))
        good *= 1 - likely * own.any(axis=1)  # no fault without an objection
    bad = 1 - good
    label = F.create_map(*(F.lit(x) for r, p in zip(patterns, bad) for x in (r["votes"], float(p)))) if patterns else F.create_map()
    labelled = read.withColumn("bad", label[F.col("votes")].cast("double") if patterns else F.lit(0.0))
    total = sum(r["count"] for r in patterns)
    fitted_on = labelled.filter(F.pmod(F.xxhash64("_text_hash"), F.lit(max(total, 1))) < fit_rows)
    if fitted_on.select(F.col("bad") < 0.5).distinct().count() > 1:
        quality = vector_to_array("probability")[1]
        labelled = _fit_scorer(stored(fitted_on, "quality_fit")).transform(labelled)
    else:
        quality = 1 - F.col("bad")
    raised = F.array_compact(F.array(*(
        F.when(F.substring("votes", k + 1, 1) == "1", F.lit(h)) for k, h in enumerate(HEURISTICS)
    )))
    return labelled.select("_id", "_text_hash", quality.alias("quality"), raised.alias("objections"), (quality >= 0.5).alias("kept"))


def score_quality(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    fit_rows: int = FIT_ROWS,
    examples: DataFrame | None = None,
    good_col: str = "good",
) -> DataFrame:
    """One row per document: ``doc_id, quality`` (0 to 1), ``objections`` of
    the heuristics, and ``kept``: quality of one half or more.

    All documents vote on how far each heuristic can be trusted. The linear
    scorer is fitted on about ``fit_rows`` documents, chosen by a hash of their
    text. ``examples`` are documents that people have judged, by id and a boolean
    ``good_col``; words that tell their bad ones from the good, learned from about
    ``fit_rows`` of them, serve two more heuristics, which also find abuse in
    languages without a list. Where the documents are all good or all bad there is nothing to learn, and the
    weak label itself is the quality. Null counts as empty, and an empty text
    meets no objection. Repeated rows each get their row. Other columns are
    ignored.
    """
    scored = _scored(docs, id_col, text_col, fit_rows, examples, good_col)
    return scored.withColumnRenamed("_id", "doc_id").drop("_text_hash")


def drop_low_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` without those that the scorer rejects, all columns unchanged.
    Each text is judged by itself, also where ids repeat or are null."""
    bad = _scored(docs, id_col, text_col, **options).filter("NOT kept").select("_id", "_text_hash").distinct()
    return rows_with_keys(docs, bad, id_col, text_col, "left_anti")
