"""Review export files (CSV) read from a table of their physical lines.

Input: ``(file_name, line_no, line)`` with line 1 of each file its header.
Two readings are offered:

* ``physical_records`` - one record per non-empty line, as a CSV reader
  without multi-line support sees it; a quote left open runs to the end of
  its line.
* ``logical_records`` - quoted fields may span lines; a record ends at a
  line break outside quotes; empty lines outside quotes are skipped.

Fields are split by a regular expression (comma separator, a field that
opens with a double quote runs to the next lone quote, doubled quotes stand
for one quote), so all parsing is built-in Spark SQL.

Whether a line starts inside a quoted field depends on every earlier line
of its file. Each line is a function from "start state" (outside / inside
quotes) to "end state"; composing those functions is associative, so the
states are found by a two-level scan: windows within fixed-size chunks of
lines, then a small scan over per-chunk summaries, joined back. No file,
however large, is processed by a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentimill.sources.tables import broadcast_if_bounded

# One field after a leading comma: quoted (possibly left open, possibly
# followed by more characters before the next comma) or unquoted.
FIELD = r',("(?:[^"]|"")*+"?[^,]*+|[^,]*+)'
# A quoted field split into its inner text and anything after the closing quote.
QUOTED_PARTS = r'^"((?:[^"]|"")*+)"?([^,]*+)\z'
# A quoted field with no closing quote.
OPEN_QUOTED = r'^"(?:[^"]|"")*+\z'

OUTPUT = ("file_name", "line_no", "review", "sentiment")
CHUNK_LINES = 1_000_000
HEADER_MAX_FILES = 200_000


def raw_fields(record: Column) -> Column:
    """The record's fields as written (quotes included)."""
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD), 1)


def field_value(raw: Column) -> Column:
    """A written field's value: quotes removed, doubled quotes undoubled,
    empty and quoted-empty fields null."""
    inner = F.regexp_extract(raw, QUOTED_PARTS, 1)
    after = F.regexp_extract(raw, QUOTED_PARTS, 2)
    value = F.when(raw.startswith('"'), F.concat(F.replace(inner, F.lit('""'), F.lit('"')), after)).otherwise(raw)
    return F.when(value == "", F.lit(None).cast("string")).otherwise(value)


def parse_fields(record: Column) -> Column:
    """Field values of one record, in order."""
    return F.transform(raw_fields(record), field_value)


def ends_inside_quotes(text: Column) -> Column:
    """True when parsing ``text`` from a record start leaves a quoted field
    open at its end."""
    return F.element_at(raw_fields(text), -1).rlike(OPEN_QUOTED)


def headers(lines: DataFrame) -> DataFrame:
    """Each file's header fields (line 1)."""
    return lines.where(F.col("line_no") == 1).select("file_name", parse_fields(F.col("line")).alias("header"))


def physical_records(lines: DataFrame) -> DataFrame:
    """Every non-empty line after the header is one record."""
    return lines.where((F.col("line_no") > 1) & (F.col("line") != "")).select(
        "file_name", "line_no", F.col("line").alias("record")
    )


def _start_state_per_line(lines: DataFrame, chunk_lines: int) -> DataFrame:
    """Add ``inside``: whether each data line starts inside a quoted field."""
    data = lines.where(F.col("line_no") > 1).select(
        "file_name", "line_no", "line",
        F.floor((F.col("line_no") - 2) / F.lit(chunk_lines)).alias("chunk"),
    )
    data = data.withColumn("eo", ends_inside_quotes(F.col("line"))).withColumn(
        "ei", ends_inside_quotes(F.concat(F.lit('"'), F.col("line")))
    )
    fixed = F.col("eo") == F.col("ei")
    swaps = (F.col("eo") & ~F.col("ei")).cast("int")
    in_chunk = Window.partitionBy("file_name", "chunk").orderBy("line_no")
    upto = in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    data = data.withColumn("swaps", F.sum(swaps).over(upto))
    data = data.withColumn(
        "last_fixed", F.last(F.when(fixed, F.struct(F.col("swaps").alias("at"), F.col("eo").alias("v"))), True).over(upto)
    )
    # End state of each line relative to its chunk's start state S:
    # known (independent of S) or S xor flip.
    data = data.withColumn("known", F.col("last_fixed").isNotNull()).withColumn(
        "value",
        F.when(F.col("known"), F.col("last_fixed.v") != (((F.col("swaps") - F.col("last_fixed.at")) % 2) == 1)),
    ).withColumn("flip", F.when(~F.col("known"), (F.col("swaps") % 2) == 1).otherwise(F.lit(False)))

    # Per chunk: the end description of its last line.
    chunk_end = data.groupBy("file_name", "chunk").agg(
        F.max_by(F.struct("known", "value", "flip"), "line_no").alias("e")
    ).select("file_name", "chunk", "e.known", "e.value", "e.flip")
    per_file = Window.partitionBy("file_name").orderBy("chunk")
    flips = F.when(~F.col("known") & F.col("flip"), 1).otherwise(0)
    chunk_end = chunk_end.withColumn("p", F.sum(flips).over(per_file.rowsBetween(Window.unboundedPreceding, 0)))
    before = per_file.rowsBetween(Window.unboundedPreceding, -1)
    chunk_end = chunk_end.withColumn(
        "prev_known", F.last(F.when(F.col("known"), F.struct(F.col("p").alias("at"), F.col("value").alias("v"))), True).over(before)
    ).withColumn("p_before", F.col("p") - flips)
    chunk_start = chunk_end.select(
        "file_name", "chunk",
        F.when(
            F.col("prev_known").isNotNull(),
            F.col("prev_known.v") != (((F.col("p_before") - F.col("prev_known.at")) % 2) == 1),
        ).otherwise((F.col("p_before") % 2) == 1).alias("S"),
    )

    # Start description of a line = end description of the line before it
    # in the chunk; the first line of a chunk starts in state S.
    data = data.withColumn("p_known", F.coalesce(F.lag("known").over(in_chunk), F.lit(False))).withColumn(
        "p_value", F.lag("value").over(in_chunk)
    ).withColumn("p_flip", F.coalesce(F.lag("flip").over(in_chunk), F.lit(False)))
    joined = data.join(chunk_start, ["file_name", "chunk"])
    inside = F.when(F.col("p_known"), F.col("p_value")).otherwise(F.col("S") != F.col("p_flip"))
    return joined.select("file_name", "chunk", "line_no", "line", "eo", "ei", inside.alias("inside"))


def logical_records(lines: DataFrame, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """Records whose quoted fields may span lines, each with the line number
    of its first line; line breaks inside quotes are kept as ``\\n``."""
    s = _start_state_per_line(lines, chunk_lines)
    starts = ~F.col("inside") & (F.col("line") != "")
    ends_open = F.when(F.col("inside"), F.col("ei")).otherwise(F.col("eo"))
    single = s.where(starts & ~ends_open).select("file_name", "line_no", F.col("line").alias("record"))

    multi = s.where((starts & ends_open) | F.col("inside")).withColumn(
        "is_start", ~F.col("inside")
    )
    in_chunk = Window.partitionBy("file_name", "chunk").orderBy("line_no").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    multi = multi.withColumn("own_start", F.max(F.when(F.col("is_start"), F.col("line_no"))).over(in_chunk))
    carry = multi.groupBy("file_name", "chunk").agg(F.max(F.when(F.col("is_start"), F.col("line_no"))).alias("m"))
    carry = carry.withColumn(
        "carry", F.max("m").over(Window.partitionBy("file_name").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1))
    ).select("file_name", "chunk", "carry")
    multi = multi.join(carry, ["file_name", "chunk"], "left").withColumn(
        "rec", F.coalesce(F.col("own_start"), F.col("carry"))
    ).where(F.col("rec").isNotNull())
    grouped = multi.groupBy("file_name", "rec").agg(
        F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("parts")
    )
    joined = grouped.select(
        "file_name", F.col("rec").cast("int").alias("line_no"),
        F.array_join(F.transform("parts", lambda p: p["line"]), "\n").alias("record"),
    )
    return single.unionByName(joined)


def with_named_fields(records: DataFrame, hdr: DataFrame, columns: Sequence[str] = ("review", "sentiment"),
                      max_files: int = HEADER_MAX_FILES) -> DataFrame:
    """Parse each record and take ``columns`` by the file's own header names
    (null when the header lacks the name or the record is short). Adds
    ``n_fields`` and ``expected_fields``. The header table has one row per
    file and is broadcast when that count is proven small."""
    parsed = records.select("file_name", "line_no", parse_fields(F.col("record")).alias("values"))
    joined = parsed.join(broadcast_if_bounded(hdr, max_files), "file_name")
    named = [
        F.when(F.array_position("header", c) > 0, F.try_element_at("values", F.array_position("header", c).cast("int")))
        .alias(c)
        for c in columns
    ]
    return joined.select(
        "file_name", F.col("line_no").cast("int").alias("line_no"), *named,
        F.size("values").alias("n_fields"), F.size("header").alias("expected_fields"),
    )


def scan(lines: DataFrame, multiline: bool = False, columns: Sequence[str] = ("review", "sentiment")) -> DataFrame:
    """Records with ``columns`` read by header name."""
    records = logical_records(lines) if multiline else physical_records(lines)
    return with_named_fields(records, headers(lines), columns)


def ingest_deliveries(lines: DataFrame, raw_path: str, quarantine_path: str) -> None:
    """Parse delivered files and store good records (as many fields as the
    header) in the raw table and the others in quarantine.

    Both tables are partitioned by file and written with dynamic partition
    overwrite: loading a file again replaces only that file's partition
    with the same rows, so re-ingesting changes nothing and other files are
    untouched. A file without good or without bad records gets one row
    without a line number there, which clears those of an earlier delivery;
    ``read_raw`` and ``read_quarantine`` leave such rows out.
    """
    parsed = scan(lines, multiline=True).persist(StorageLevel.DISK_ONLY)
    good = parsed.where(F.col("n_fields") == F.col("expected_fields")).select(*OUTPUT)
    is_bad = F.col("n_fields") != F.col("expected_fields")
    bad = parsed.where(is_bad).select("file_name", "line_no", "n_fields")
    files = lines.select("file_name").distinct()

    def complete(part: DataFrame) -> DataFrame:
        absent = files.join(part.select("file_name").distinct(), "file_name", "left_anti")
        return part.unionByName(absent, allowMissingColumns=True)

    try:
        for df, path in ((complete(good), raw_path), (complete(bad), quarantine_path)):
            (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
               .partitionBy("file_name").parquet(path))
    finally:
        parsed.unpersist()


def read_raw(spark: SparkSession, raw_path: str) -> DataFrame:
    """The stored good records. The explicit schema keeps file names such as
    ``0012`` text."""
    schema = "line_no int, review string, sentiment string, file_name string"
    return spark.read.schema(schema).parquet(raw_path).where(F.col("line_no").isNotNull()).select(*OUTPUT)


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """The stored bad records: file, line and number of fields."""
    stored = spark.read.schema("line_no int, n_fields int, file_name string").parquet(quarantine_path)
    return stored.where(F.col("line_no").isNotNull()).select("file_name", "line_no", "n_fields")


def number_lines(text: DataFrame) -> DataFrame:
    """Number the lines of a DataFrame read by Spark's text source (column
    ``value``), giving ``(file_name, line_no, line)``.

    The text source splits large files, so one file is read by many tasks.
    A line's number is the count of lines in the earlier splits of its file
    plus its position in its own split: rows of one split are read in order
    by one task and get consecutive ``monotonically_increasing_id`` values,
    and the per-split counts are summed by a window over the (few) splits of
    each file. The ids are taken straight from the file scan, before any
    shuffle, so both uses of ``raw`` below see the same ids.
    """
    raw = text.select(
        F.input_file_name().alias("__path"),
        F.input_file_block_start().alias("__block"),
        F.monotonically_increasing_id().alias("__id"),
        F.col("value").alias("line"),
    )
    splits = raw.groupBy("__path", "__block").agg(F.min("__id").alias("__first"), F.count(F.lit(1)).alias("__n"))
    per_file = Window.partitionBy("__path").orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("__before", F.coalesce(F.sum("__n").over(per_file), F.lit(0)))
    numbered = raw.join(splits.select("__path", "__block", "__first", "__before"), ["__path", "__block"])
    return numbered.select(
        F.element_at(F.split("__path", "/"), -1).alias("file_name"),
        (F.col("__before") + F.col("__id") - F.col("__first") + 1).cast("int").alias("line_no"),
        "line",
    )


def read_line_table(spark, path: str) -> DataFrame:
    """Text files under ``path`` as ``(file_name, line_no, line)``."""
    return number_lines(spark.read.text(path))


def read_exports(spark, path: str, multiline: bool = True, columns: Sequence[str] = ("review", "sentiment")) -> DataFrame:
    """Review export CSV files under ``path``, each read by its own header
    names, with quoted newlines honoured when ``multiline``."""
    return scan(read_line_table(spark, path), multiline, columns)
