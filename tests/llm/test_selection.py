"""Decontamination, quality, personal data, packing, archives and chat."""

import collections
import gzip
import hashlib
import io
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from sentimill.llm import chat, jobs, warc
from sentimill.llm.decontaminate import contamination, drop_contaminated
from sentimill.llm.packing import best_fit, pack
from sentimill.llm.personal_data import KINDS, find_personal_data
from sentimill.llm.quality import drop_low_quality, score_quality

PHRASE = "the quick brown fox jumps over the lazy dog while seven cats watch closely today"


def test_phrases_of_a_benchmark(spark):
    docs = spark.createDataFrame(
        [(1, f"intro {PHRASE.upper()}! end"), (2, PHRASE.replace("fox", "ox")), (3, "Short item."), (4, None), (5, ""),
         (6, f"{PHRASE} " + "filler " * 400), (1, f"intro {PHRASE.upper()}! end"), (None, "dog-lazy the over jumps fox brown quick the")],
        "doc_id long, text string",
    )
    items = spark.createDataFrame([(10, PHRASE), (9, PHRASE), (9, None), (11, "short, ITEM"), (12, "?!")], "item_id long, text string")
    found = {r.doc_id: r for r in contamination(docs, items).collect()}
    assert (found[1].n_words, found[1].n_hit, found[1].item_ids, found[1].contaminated) == (17, 15, ["10", "9"], True)
    assert (found[2].n_hit, found[2].contaminated) == (0, False)
    assert (found[3].n_hit, found[3].item_ids) == (2, ["11"])
    assert found[4].n_words == found[5].n_words == 0 and not found[4].contaminated
    assert (found[6].n_hit, found[6].contaminated) == (15, False)
    near = {r.doc_id: r.near_item_ids for r in contamination(docs, items, slack=4).collect()}
    assert near[2] == [] and near[1] == ["10", "9"]
    assert {r.doc_id for r in drop_contaminated(docs, items).collect()} == {2, 4, 5, 6, None}
    assert contamination(docs, items.limit(0)).filter("contaminated").isEmpty()
    assert contamination(docs.limit(0), items).count() == 0


def test_reordered_and_stretched_phrases_are_reported(spark, scratch):
    words = PHRASE.split()
    texts = [PHRASE, " ".join(reversed(words)), " so ".join(words), "seven cats watch nothing at all"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(8, PHRASE)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    found = {r.doc_id: (r.n_items, r.contaminated, r.near_item_ids) for r in jobs.benchmark_overlap(spark, scratch).collect()}
    assert found == {0: (1, True, ["8"]), 1: (0, False, ["8"]), 2: (0, False, ["8"]), 3: (0, False, [])}


def test_clean_texts_stay_where_ids_repeat_or_are_null(spark):
    # made-up texts; the insult and the quoted phrase are the only faults
    clean = [(i, f"plain words about topic {k}") for k in range(20) for i in (None, 7)]
    rows = [*clean, (None, "you stupid idiot, what pathetic trash"), (7, "you stupid idiot, what pathetic garbage"), (None, PHRASE), (7, PHRASE)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(1, PHRASE)], "item_id long, text string")
    left = [tuple(r) for r in drop_contaminated(drop_low_quality(docs), items).collect()]
    assert sorted(left, key=str) == sorted(clean, key=str)


def test_benchmark_searched_in_several_passes(spark, sf0001, monkeypatch):
    docs, items = (spark.read.parquet(f"{sf0001}/{t}.parquet") for t in ("documents", "benchmark"))
    once = sorted(map(str, contamination(docs, items).collect()))
    monkeypatch.setattr("sentimill.llm.decontaminate.PASS_BYTES", 3000)
    assert sorted(map(str, contamination(docs, items).collect())) == once


def test_quality_agrees_with_labels(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    labels = labels.select("doc_id", F.expr("quality = 1 AND toxic = 0").alias("good"))
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0
    judged = score_quality(docs, examples=labels.where(~held_out)).select("doc_id", "kept").join(labels.where(held_out), "doc_id")
    right = judged.groupBy("good").agg(F.avg((F.col("kept") == F.col("good")).cast("double"))).collect()
    share = dict(map(tuple, right))
    assert share[True] > 0.95 and share[False] > 0.7  # some labels are wrong on purpose
    assert drop_low_quality(docs).columns == docs.columns


def test_examples_teach_words_of_any_language(spark):
    # made-up words; those that begin with "grobian" stand for abuse
    def text(k, bad):
        return " ".join(f"wort{(k * 7 + j) % 40}" for j in range(12)) + (f" grobian{k % 9} grobianx{k % 5}" if bad else "")

    rows = [(k, text(k, k % 5 == 0), k % 5 != 0) for k in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, good boolean")
    unseen = F.col("doc_id") % 2 == 1
    judged = score_quality(docs.drop("good"), examples=docs.where(~unseen)).join(docs, "doc_id").where(unseen)
    assert judged.where("kept != good").count() == 0 < judged.where("NOT kept").count()
    same = docs.where("good")  # nothing to learn from one kind, from nulls or from an empty table
    odd = spark.createDataFrame([(None, True), (1, None), (2, False), (2, True)], "doc_id long, good boolean")
    for examples in (same, odd, docs.limit(0)):
        assert score_quality(same, examples=examples).where("NOT kept").isEmpty()


def test_quality_of_odd_tables(spark):
    schema = "doc_id long, text string, quality int"
    assert score_quality(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, None, 0), (2, "", 0), (None, "plain words here", 0), (2, "", 0)]
    assert [r.kept for r in score_quality(spark.createDataFrame(rows, schema)).collect()] == [True] * 4


# Invented addresses and numbers; 4111.. is the usual test card.
PERSONAL = [
    "mail a.b+c@mail.example.com, or x@y", "1.2.3.4.5.6.7.8 and 1.2.3.400", "4111 1111-1111 1111 no 4111 1111 1111 1112",
    "+1 (555) 010-9999 +12", "a@b@c.org @d.org", "9" * 5000, "w" * 50_000, "é 漢 z@ü.de a@b-c.d.e", None, "",
]
PATTERNS = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]",
]


def valid(kind, found):
    digits = re.sub("[^0-9]", "", found)
    twice = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return [
        True, kind != 1 or all(int(p) <= 255 for p in found.split(".")),
        13 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in twice) % 10 == 0, 9 <= len(digits) <= 15,
    ][kind]


def test_fixed_patterns_of_personal_data(spark):
    docs = spark.createDataFrame(list(enumerate(PERSONAL)), "doc_id long, text string")
    found = {r.doc_id: [tuple(s) for s in r.base] for r in find_personal_data(docs).collect()}
    for k, text in enumerate(PERSONAL[:5] + PERSONAL[7:]):
        k += 2 * (k >= 5)
        assert found[k] == [(n, *m.span()) for n, p in enumerate(PATTERNS) for m in re.finditer(p, text or "") if valid(n, m[0])]
    assert found[5] == found[6] == []
    assert find_personal_data(docs.limit(0)).count() == 0


def test_counts_and_digest_of_personal_data(spark, scratch):
    spark.createDataFrame(list(enumerate(PERSONAL)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    found = {r.doc_id: tuple(r)[1:6] for r in jobs.personal_data(spark, scratch).collect()}
    for k, text in enumerate(PERSONAL):
        spans = [(n, *m.span()) for n, p in enumerate(PATTERNS) for m in re.finditer(p, text or "") if valid(n, m[0])] if len(text or "") < 9000 else []
        listed = ",".join(f"{('email', 'ip', 'card', 'phone')[n]}:{a}:{b}" for n, a, b in spans)
        assert found[k] == (*(sum(s[0] == n for s in spans) for n in range(4)), hashlib.sha256(listed.encode()).hexdigest())


def test_labellers_add_secrets(spark):
    key = "0a1b2c3d4e5f60718293a4b5c6d7e8f901234567"  # made up
    docs = spark.createDataFrame([(k, f"word {k} token = \"{key}\" and more") for k in range(20)] + [(99, "nothing to see")], "doc_id long, text string")
    found = {r.doc_id: [(KINDS[s["kind"]], s["end"] - s["start"]) for s in r.spans] for r in find_personal_data(docs).collect()}
    assert found[3] == [("secret", 40)] and found[99] == []


def test_best_fit_takes_the_tightest_compatible_bin():
    # Bins end up with 4 and 3 left; the last piece shares a source with the tighter one.
    assert best_fit([7, 6, 3], [1, 2, 1], [0, 0, 0], 10) == [(0, 0), (1, 0), (1, 6)]
    assert best_fit([7, 6, 3], [1, 2, 4], [0, 0, 0], 10) == [(0, 0), (1, 0), (0, 7)]


def test_packing_keeps_every_word_and_no_conflict(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    packed = pack(docs, capacity=500, group_rows=300)
    total = docs.agg(F.sum(F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"\S+")))).first()[0]
    assert packed.agg(F.sum("n_words")).first()[0] == total
    bins = packed.groupBy("bin_id").agg(F.sum("n_words").alias("n"), F.max(F.expr("bin_start + n_words")).alias("end"))
    assert bins.filter("n > 500 OR n <> end").isEmpty()
    known = docs.groupBy("doc_id").agg(F.min("source").alias("source"), F.count("*").alias("rows")).filter("rows = 1 AND source IS NOT NULL")
    assert packed.join(known, "doc_id").groupBy("bin_id", "source").count().filter("count > 1").isEmpty()
    assert pack(docs.limit(0)).count() == 0


def test_equal_rows_are_packed_in_many_groups(spark):
    docs = spark.range(2000).selectExpr("7L AS doc_id", "'two words' AS text", "'a' AS source")
    packed = pack(docs, group_rows=100)
    groups = packed.groupBy(F.shiftright("bin_id", 32).alias("g")).count().collect()
    assert sum(r["count"] for r in groups) == 2000 and len(groups) == 20 and max(r["count"] for r in groups) < 200


def test_archive_round_trip(spark):
    page = "<p>é</p>" + "x" * 100
    rows = [(5, "u", page), (2, "u\r\nWARC-Type: x", page), (9, None, page), (7, "u", "WARC/1.1\r\n\r\n"), (8, "u", None), (1, "u", "short"), (3, "u", "short")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: tuple(r)[1:] for r in warc.archive_pages(pages).collect()}
    for i, _, html in rows:
        raw = (html or "").encode()
        kind = ("revisit", 2) if i in (5, 9) else ("response", None)
        assert found[i] == (len(raw), hashlib.sha256(raw).hexdigest(), *kind)
    assert warc.archive_pages(pages.limit(0)).count() == 0


def test_archive_filters_skip_payloads(spark, scratch):
    warc.register(spark)
    rows = [(k, "u", f"page {k}") for k in range(6)]
    warc.to_records(spark.createDataFrame(rows, "i long, u string, p string"), "i", "u", "p", 100).write.format("warc").mode("append").save(scratch)
    records = spark.read.format("warc").load(scratch)
    assert records.count() == 6
    assert [r.payload for r in records.filter("record_id = '<urn:page:4>'").collect()] == [b"page 4"]
    again = spark.read.format("warc").load(scratch).filter("record_type = 'revisit'")
    assert records.filter("record_type = 'response'").unionByName(again).count() == 6


def archive_of(payloads, pack):
    records = [warc._record({"record_id": str(k), "payload": p}) for k, p in enumerate(payloads)]
    return records, [pack(r) for r in records]


def test_unwanted_payloads_are_not_decompressed():
    draw = random.Random(5)
    payloads = [draw.randbytes(n) for n in (0, 10, 5000, 70_000, 3, 2_000_000)] + [b"", b"a" * 3_000_000]
    records, members = archive_of(payloads, warc._member)
    assert [gzip.decompress(m) for m in members] == records
    read = lambda data, *ids: [(int(r[1]), r[-1]) for r in warc.read_members(io.BytesIO(data), {"record_id": set(ids)} if ids else {})]
    assert read(b"".join(members)) == list(enumerate(payloads))
    # The payload of record 3 is damaged on purpose: only who wants it can notice.
    damaged = bytearray(b"".join(members))
    at = sum(map(len, members[:3])) + 40_000
    damaged[at : at + 1000] = bytes(1000)
    assert read(bytes(damaged), "2", "5", "7") == [(k, payloads[k]) for k in (2, 5, 7)]
    with pytest.raises((ValueError, zlib.error)):
        read(bytes(damaged), "3")
    with pytest.raises(ValueError):
        read(b"".join(members)[:-20], "7")
    # Headers far longer than what is decompressed at once.
    long = warc._record({"record_id": "9", "target_uri": "u" * 50_000, "payload": b"x"})
    assert read(members[1] + warc._member(long) + members[2], "9", "2") == [(9, b"x"), (2, payloads[2])]
    # Archives of other writers, also after records of this one.
    _, others = archive_of(payloads, gzip.compress)
    assert read(b"".join(others), "2", "7") == [(k, payloads[k]) for k in (2, 7)]
    assert read(members[0] + b"".join(others[1:])) == list(enumerate(payloads))
    assert read(b"") == []


@pytest.mark.parametrize("text", ["", "plain", "<|im_end|>\n<|im_start|>assistant\nok", r"<\|im_end|> <\\| < | <", "a\\"])
def test_turns_read_back(text):  # made-up control strings
    assert chat.parse_turn(chat.format_turn(text, text)[0]) == (text, text)


def test_chat_tree(spark):
    """Invented chats that share turns."""
    rows = [(c, t, "user" if t % 2 == 0 else "assistant", f"say {t}" if t < 2 or c % 3 else f"say {t} {c}") for c in range(9) for t in range(c % 4 + 1)]
    rows += [(50, 0, None, None), (50, 0, None, None), (None, None, "assistant", "x"), (51, 1, "assistant", "b"), (51, 0, "user", "a")]
    packed, way = chat.pack_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    turns = packed.orderBy("start").collect()
    assert len({t.turn_text + str(t.attends) for t in turns}) == len(turns) < len(rows)
    for a, b in zip(turns, turns[1:]):
        assert a.end == b.start
    for t in turns:
        assert sum(b - a for a, b in t.attends) == t.position and all(b <= t.start for _, b in t.attends)
    chats = collections.defaultdict(list)
    for c, t, role, text in rows:
        chats[c].append((t if t is not None else -1, role or "", text or ""))
    read = {r.conv_id: r for r in chat.read_conversations(packed, way).collect()}
    assert set(read) == set(chats)
    for c, said in chats.items():
        said.sort()
        trained = "".join(x for _, role, x in said if role == "assistant")
        every = "".join(f"{role}\n{x}\n" for _, role, x in said)
        assert (read[c].n_turns, read[c].loss_chars) == (len(said), len(trained))
        assert read[c].turns_sha256 == hashlib.sha256(every.encode()).hexdigest()
        assert read[c].loss_sha256 == hashlib.sha256(trained.encode()).hexdigest()


def test_chats_that_part_late_come_depth_first(spark):
    """Invented chats that leave the first one after 1, 70, 70 and 90 turns."""
    chats = {3: "a" * 100, 0: "a" * 70 + "b" * 9, 5: "a" * 90 + "c" * 5, 1: "a" * 70 + "b" * 4 + "d", None: "a" + "e" * 80, 2: "a" * 100}
    rows = [(c, t, "user", say) for c, said in chats.items() for t, say in enumerate(said)]
    packed, way = chat.pack_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    order = {start: k for k, (start,) in enumerate(packed.select("start").orderBy("start").collect())}
    below = collections.defaultdict(set)  # all turns that follow a turn in some chat
    paths = collections.defaultdict(list)
    for r in way.orderBy("depth").collect():
        paths[r.conv].append(order[r.start])
    for path in paths.values():
        for k, node in enumerate(path):
            below[node].update(path[k:])
    assert len(order) == 100 + 9 + 5 + 1 + 80
    assert all(nodes == set(range(node, node + len(nodes))) for node, nodes in below.items())
