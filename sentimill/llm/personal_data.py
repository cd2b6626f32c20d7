"""Personal data in text: fixed patterns, and further spans that weakly
supervised labellers agree on."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import join_by_key, keyed_texts, stored
from .weak_labels import weak_labels

# Kinds in output order; the last is found by the labellers only.
KINDS = ("email", "ip", "card", "phone", "secret")
BASE_KINDS = KINDS[:4]
Span = tuple[int, int]

DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NO_DIGITS = str.maketrans("", "", " ().-+")


def emails(text: str) -> Iterator[Span]:
    """``[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\\.[A-Za-z0-9-]+)+``, leftmost and
    apart. Searching from the @ keeps long words without one cheap."""
    end = 0
    for m in DOMAIN.finditer(text):
        start = m.start()
        while start > end and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < m.start():
            end = m.end()
            yield start, end


def ip_addresses(text: str) -> Iterator[Span]:
    for m in ADDRESS.finditer(text):
        parts = [p.lstrip("0") for p in m[0].split(".")]
        if all(len(p) < 4 and int(p or 0) <= 255 for p in parts):
            yield m.span()


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def cards(text: str) -> Iterator[Span]:
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(digits := m[0].translate(NO_DIGITS)) <= 19 and passes_luhn(digits):
            yield m.span()


def phones(text: str) -> Iterator[Span]:
    for m in PHONE.finditer(text):
        if 9 <= len(m[0].translate(NO_DIGITS)) <= 15:
            yield m.span()


FINDERS = dict(zip(BASE_KINDS, (emails, ip_addresses, cards, phones)))

# What may be personal data besides: written-out addresses, local phone numbers, keys and tokens.
CANDIDATES = {
    "email": re.compile(r"(?<![\w.])[A-Za-z0-9._-]{1,64} ?[(\[](?:at|AT)[)\]] ?[A-Za-z0-9-]{1,63}(?: ?(?:\.|[(\[](?:dot|DOT)[)\]]) ?[A-Za-z0-9-]{2,63}){1,4}"),
    "phone": re.compile(r"(?<![\w+().-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![\w-])"),
    "secret": re.compile(r"(?<![\w/-])[A-Za-z0-9_-]{20,}+(?![/.@])"),
}
CONTEXT = {
    "email": {"mail", "email", "e-mail", "contact", "write", "reach", "address"},
    "phone": {"phone", "tel", "telephone", "call", "mobile", "cell", "fax", "dial", "contact"},
    "secret": {"token", "key", "apikey", "api_key", "secret", "password", "passwd", "credential", "auth", "bearer"},
}
TOP_DOMAINS = {"com", "org", "net", "edu", "gov", "io", "info", "de", "fr", "es", "uk", "it", "nl", "eu", "ch", "at"}
KEY_PREFIXES = ("AKIA", "ghp_", "gho_", "xox", "sk-", "pk_", "sk_", "eyJ")
LABELLERS = ("form", "gazetteer", "context", "marked")
AROUND = 40
FIT_ROWS = 50_000


def _votes(kind: str, found: str, before: str) -> list[bool]:
    """One vote from each of the ``LABELLERS``."""
    words = set(re.findall(r"[a-z_-]+", before.lower()))
    digits, letters = sum(map(str.isdigit, found)), sum(map(str.isalpha, found))
    if kind == "email":
        form, known = bool(re.search(r"(?:\.|dot[)\]]) ?[A-Za-z]+$", found)), re.split(r"[^A-Za-z]+", found)[-1].lower() in TOP_DOMAINS
    elif kind == "phone":
        form, known = found[0] == "(" or len(set(re.findall("[ .-]", found))) == 1, found.lstrip("(")[0] in "23456789"
    else:
        form, known = digits >= 5 and letters >= 3, found.startswith(KEY_PREFIXES) or bool(re.fullmatch(r"(?:[0-9a-f]{8})+", found))
    return [form, known, bool(words & CONTEXT[kind]), bool(re.search(r"[:=]\s*[\"']?$", before))]


def _scan(texts: DataFrame, label: str) -> DataFrame:
    """Per text the ``base`` spans and the ``candidates`` with their votes and
    the features the span classifier sees."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.struct([("kind", pa.int32()), ("start", pa.int64()), ("end", pa.int64())])
        guess = pa.struct([*span, pa.field("votes", pa.string()), pa.field("features", pa.list_(pa.string()))])
        for batch in batches:
            base, more = [], []
            for text in batch.column("_text").to_pylist():
                spans = [{"kind": k, "start": a, "end": b} for k, f in enumerate(FINDERS.values()) for a, b in f(text)]
                guesses = []
                for kind, pattern in CANDIDATES.items():
                    for m in pattern.finditer(text):
                        if any(m.start() < s["end"] and s["start"] < m.end() for s in spans):
                            continue
                        before = text[max(0, m.start() - AROUND) : m.start()]
                        votes = "".join("01"[v] for v in _votes(kind, m[0], before))
                        shape = re.sub("[a-z]+", "a", re.sub("[A-Z]+", "A", re.sub("[0-9]+", "0", m[0])))[:20]
                        features = [f"kind:{kind}", f"shape:{shape}", f"votes:{kind}:{votes}", *(f"before:{w}" for w in before.lower().split()[-4:])]
                        features += [f"{name}:{v}" for name, v in zip(LABELLERS, votes)]
                        guesses.append({"kind": KINDS.index(kind), "start": m.start(), "end": m.end(), "votes": votes, "features": features})
                base.append(spans)
                more.append(guesses)
            yield pa.RecordBatch.from_arrays(
                [batch.column("_id"), batch.column("_text_hash"), pa.array(base, pa.list_(span)), pa.array(more, pa.list_(guess))],
                ["_id", "_text_hash", "base", "candidates"],
            )

    id_type = texts.schema["_id"].dataType.simpleString()
    span = "kind:int,start:long,end:long"
    columns = f"_id {id_type}, _text_hash long, base array<struct<{span}>>, candidates array<struct<{span},votes:string,features:array<string>>>"
    return stored(texts.mapInArrow(scan, columns), label)


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", fit_rows: int = FIT_ROWS) -> DataFrame:
    """One row per document: ``doc_id, base`` and ``spans``, both sorted lists
    of ``kind`` (an index into ``KINDS``), ``start`` and ``end`` in code points.

    ``base`` has every match of the fixed patterns for mail and IP addresses,
    payment cards and phone numbers. ``spans`` adds others: on each candidate a
    form, a gazetteer, a context and a punctuation labeller vote, expectation
    maximisation over all candidates estimates how reliable each is, and a
    linear classifier fitted on about ``fit_rows`` of them decides. Candidates
    that overlap a base span are left out.

    Null counts as empty. Repeated rows each get their row. Other columns are
    ignored.
    """
    scanned = _scan(keyed_texts(docs, id_col, text_col), "personal_data")
    guesses = scanned.filter(F.size("candidates") > 0).select("_id", "_text_hash", F.explode("candidates").alias("c")).select(
        "_id", "_text_hash", "c.*"
    )
    patterns = guesses.groupBy("kind", "votes").count().collect()  # at most 16 for each kind
    chance = {}
    for kind in {r["kind"] for r in patterns}:
        own = [r for r in patterns if r["kind"] == kind]
        votes = np.array([[v == "1" for v in r["votes"]] for r in own], dtype=float)
        likely, _ = weak_labels(votes, np.array([r["count"] for r in own], dtype=float), np.clip(votes.mean(axis=1), 0.05, 0.95))
        # With one or two votes of four, labellers that never disagree prove nothing.
        chance |= {f"{kind}:{r['votes']}": float(p) if v.sum() > 1 else 0.0 for r, p, v in zip(own, likely, votes)}
    added = scanned.select("_id", "_text_hash", F.lit(None).cast("array<struct<kind:int,start:long,end:long>>").alias("added")).limit(0)
    if any(p > 0.5 for p in chance.values()):
        table = F.create_map(*(F.lit(x) for pair in chance.items() for x in pair))
        labelled = guesses.withColumn("private", table[F.concat_ws(":", "kind", "votes")])
        total = sum(r["count"] for r in patterns)
        likely = F.col("private")
        if any(p <= 0.5 for p in chance.values()):
            fit = labelled.filter(F.pmod(F.xxhash64("_text_hash", "start"), F.lit(total)) < fit_rows).select(
                "features", (F.col("private") > 0.5).cast("double").alias("label"), F.abs(2 * F.col("private") - 1).alias("weight")
            )
            hashing = HashingTF(inputCol="features", outputCol="hashed", numFeatures=1 << 14, binary=True)
            scorer = LogisticRegression(featuresCol="hashed", weightCol="weight", regParam=0.001, maxIter=30, standardization=False)
            fit = stored(fit, "span_fit")
            if fit.select("label").distinct().count() > 1:
                labelled = Pipeline(stages=[hashing, scorer]).fit(fit).transform(labelled)
                likely = vector_to_array("probability")[1]
        added = labelled.filter(likely > 0.5).groupBy("_id", "_text_hash").agg(
            F.collect_set(F.struct("kind", "start", "end")).alias("added")
        )
    every = F.array_sort(F.concat("base", F.coalesce("added", F.array().cast("array<struct<kind:int,start:long,end:long>>"))))
    return join_by_key(scanned.drop("candidates"), added, "left").select(F.col("_id").alias("doc_id"), "base", every.alias("spans"))
