"""Review export ingestion from the table of export-file lines, each
``fn(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentimill.session import work_dir
from sentimill.sources import csv_lines, tables
from sentimill.sources.csv_lines import OUTPUT, ingest_deliveries, read_raw


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per physical line, columns read by header name."""
    return csv_lines.scan(tables.csv_lines(spark, data_dir), multiline=False).select(*OUTPUT)


def csv_scan_multiline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose quoted fields may span lines, read by header name."""
    return csv_lines.scan(tables.csv_lines(spark, data_dir), multiline=True).select(*OUTPUT)


def csv_malformed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose field count differs from their file's header."""
    parsed = csv_lines.scan(tables.csv_lines(spark, data_dir), multiline=True)
    return parsed.where(F.col("n_fields") != F.col("expected_fields")).select(
        "file_name", "line_no", "n_fields", "expected_fields"
    )


def ingest_csv_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every delivered export into the raw review table (malformed
    records go to quarantine) and return the table. Loading a file again
    replaces its own partition with the same rows."""
    root = work_dir(spark, "ingest_csv_deliveries", data_dir, unique=True)
    raw, quarantine = f"{root}/raw_reviews", f"{root}/quarantine"
    ingest_deliveries(tables.csv_lines(spark, data_dir), raw, quarantine)
    return read_raw(spark, raw)


# Field values of a line in DuckDB: the same field grammar as the Spark
# parser (comma separated, a field opening with a quote runs to the next lone
# quote, doubled quotes are one quote, empty values are null).
_FIELDS_SQL = (
    "list_transform(regexp_extract_all(',' || line, ',(\"(?:[^\"]|\"\")*\"?[^,]*|[^,]*)', 1), lambda f: "
    "nullif(CASE WHEN starts_with(f, '\"') THEN "
    "replace(regexp_extract(f, '^\"((?:[^\"]|\"\")*)\"?([^,]*)$', 1), '\"\"', '\"') || "
    "regexp_extract(f, '^\"((?:[^\"]|\"\")*)\"?([^,]*)$', 2) ELSE f END, ''))"
)

CSV_SCAN_SQL = f"""
WITH parsed AS (SELECT file_name, line_no, line, {_FIELDS_SQL} AS vals FROM csv_lines),
h AS (SELECT file_name, vals AS header FROM parsed WHERE line_no = 1)
SELECT r.file_name, CAST(r.line_no AS INTEGER) AS line_no,
       CASE WHEN coalesce(list_position(h.header, 'review'), 0) > 0 THEN r.vals[list_position(h.header, 'review')] END
         AS review,
       CASE WHEN coalesce(list_position(h.header, 'sentiment'), 0) > 0 THEN r.vals[list_position(h.header, 'sentiment')] END
         AS sentiment
FROM parsed r JOIN h USING (file_name)
WHERE r.line_no > 1 AND r.line <> ''
"""
