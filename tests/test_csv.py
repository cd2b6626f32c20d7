"""CSV records from export lines, checked against a character-level parser."""

import random

import pytest

from oracle import duck
from sentimill.jobs import ingest
from sentimill.sources import csv_lines


def parse_fields(text):
    """Fields of one record: comma separated; a field opening with a quote
    runs to the next lone quote (doubled quotes are one quote), characters
    after it up to the comma are kept; empty values are None."""
    out, i, n = [], 0, len(text)
    while True:
        if i < n and text[i] == '"':
            j, buf = i + 1, []
            while j < n:
                if text[j] == '"':
                    if j + 1 < n and text[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    j += 1
                    break
                buf.append(text[j])
                j += 1
            k = j
            while k < n and text[k] != ",":
                k += 1
            val = "".join(buf) + text[j:k]
        else:
            k = i
            while k < n and text[k] != ",":
                k += 1
            val = text[i:k]
        out.append(val if val != "" else None)
        if k >= n:
            return out
        i = k + 1


def ends_open(text, inside):
    """Whether a line leaves a quoted field open, given the start state."""
    state = "quoted" if inside else "start"
    i, n = 0, len(text)
    while i < n:
        c = text[i]
        if state == "start":
            state = "quoted" if c == '"' else ("start" if c == "," else "plain")
        elif state == "quoted":
            if c == '"':
                if i + 1 < n and text[i + 1] == '"':
                    i += 1
                else:
                    state = "after"
        elif c == ",":
            state = "start"
        i += 1
    return state == "quoted"


def brute(lines, multiline):
    files = {}
    for f, no, line in lines:
        files.setdefault(f, []).append((no, line))
    physical, logical = [], []
    for f, ls in files.items():
        ls.sort()
        header = parse_fields(ls[0][1])
        recs = []
        if not multiline:
            recs = [(no, line) for no, line in ls[1:] if line != ""]
        else:
            inside, cur = False, None
            for no, line in ls[1:]:
                if not inside:
                    if line == "":
                        continue
                    cur = [no, [line]]
                    recs.append(cur)
                else:
                    cur[1].append(line)
                inside = ends_open(line, inside)
            recs = [(no, "\n".join(parts)) for no, parts in recs]
        for no, text in recs:
            vals = parse_fields(text)

            def get(name):
                if name not in header:
                    return None
                p = header.index(name)
                return vals[p] if p < len(vals) else None

            (logical if multiline else physical).append((f, no, get("review"), get("sentiment"), len(vals), len(header)))
    return sorted(physical or logical, key=repr)


def _lines(con):
    return con.execute("SELECT file_name, line_no, line FROM csv_lines").fetchall()


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("multiline", [False, True])
def test_scan_matches_brute_force(spark, request, which, multiline):
    data_dir = request.getfixturevalue(which)
    expected = brute(_lines(duck(data_dir)), multiline)
    lines = spark.read.parquet(f"{data_dir}/csv_lines.parquet")
    got = csv_lines.scan(lines, multiline=multiline).select(
        "file_name", "line_no", "review", "sentiment", "n_fields", "expected_fields"
    )
    assert sorted((tuple(r) for r in got.collect()), key=repr) == expected


# Tricky lines made up for the test: open quotes spanning lines and chunks,
# doubled quotes at line ends, blank lines inside and outside quotes.
TRICKY = [
    "sentiment,review",
    'positive,"starts here',
    "",
    'still inside "" quote',
    'ends here",extra',
    "",
    'negative,plain "quote" inside',
    '"",""',
    'positive,"a""',
    '"b"',
    'negative,"x',
    "y",
    "z",
    '"',
    ",,",
    'positive,"never closed',
    "runs to the end",
]


@pytest.mark.parametrize("chunk", [1, 2, 3, 1000])
def test_logical_records_across_chunks(spark, chunk):
    rows = [("f.csv", i + 1, line) for i, line in enumerate(TRICKY)]
    rows += [("g.csv", 1, "review,sentiment"), ("g.csv", 2, '"one'), ("g.csv", 3, 'two",positive')]
    df = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    got = csv_lines.with_named_fields(csv_lines.logical_records(df, chunk_lines=chunk), csv_lines.headers(df))
    got = sorted((tuple(r) for r in got.collect()), key=repr)
    assert got == brute(rows, True)


def test_random_lines_across_chunks(spark):
    rng = random.Random(7)
    alphabet = ['"', '"', ",", "a", "b", " ", ""]
    rows = [("r.csv", 1, "review,sentiment")]
    for i in range(2, 300):
        rows.append(("r.csv", i, "".join(rng.choice(alphabet) for _ in range(rng.randint(0, 6)))))
    df = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    got = csv_lines.with_named_fields(csv_lines.logical_records(df, chunk_lines=7), csv_lines.headers(df))
    assert sorted((tuple(r) for r in got.collect()), key=repr) == brute(rows, True)


def test_ingest_is_idempotent(spark, sf001):
    ingest.ingest_csv_deliveries(spark, sf001).collect()
    first = sorted(tuple(r) for r in ingest.ingest_csv_deliveries(spark, sf001).collect())
    expected = [r[:4] for r in brute(_lines(duck(sf001)), True) if r[4] == r[5]]
    assert first == sorted(expected)
    malformed = ingest.csv_malformed_records(spark, sf001).collect()
    assert sorted(tuple(r) for r in malformed) == sorted(
        (r[0], r[1], r[4], r[5]) for r in brute(_lines(duck(sf001)), True) if r[4] != r[5]
    )


def test_line_table_round_trip(spark, sf001, scratch):
    """Export files written from the line table read back line for line,
    including with small splits (many tasks per file)."""
    rows = _lines(duck(sf001))
    files = {}
    for f, no, line in rows:
        files.setdefault(f, {})[no] = line
    folder = f"{scratch}/exports"
    import os

    os.makedirs(folder)
    for f, lines in files.items():
        with open(os.path.join(folder, f), "w", encoding="utf-8", newline="\n") as fh:
            fh.write("\n".join(lines[i] for i in range(1, len(lines) + 1)) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        got = csv_lines.read_line_table(spark, folder)
        assert got.rdd.getNumPartitions() > len(files)
        assert sorted(tuple(r) for r in got.collect()) == sorted(rows)
        parsed = csv_lines.read_exports(spark, folder).select(
            "file_name", "line_no", "review", "sentiment", "n_fields", "expected_fields")
        assert sorted((tuple(r) for r in parsed.collect()), key=repr) == brute(rows, True)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_csv_scan_matches_sql(spark, request, which):
    from oracle import assert_same

    data_dir = request.getfixturevalue(which)
    assert_same(ingest.csv_scan(spark, data_dir), ingest.CSV_SCAN_SQL, data_dir)
