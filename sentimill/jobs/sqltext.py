"""SQL building blocks for the DuckDB statements that state what the text
reports return. They mirror ``sentimill.functions.text`` expression for
expression, in DuckDB's dialect, and exist so that tests can check the Spark
jobs against an independent engine."""

from __future__ import annotations

from sentimill.functions.text import STOP_WORDS

STOP_LIST_SQL = "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in STOP_WORDS) + "]"


def clean_sql(col: str) -> str:
    """The standard cleaning of ``col`` in DuckDB."""
    stripped = f"regexp_replace({col}, '<[^\\n\\r]*/>', '', 'g')"
    letters = f"regexp_replace({stripped}, '[^A-Za-z ]+', '', 'g')"
    spaces = f"regexp_replace({letters}, ' {{2,}}', ' ', 'g')"
    return f"lower({spaces})"


def words_sql(col: str) -> str:
    """Cleaned text split at spaces, empty pieces dropped."""
    return f"list_filter(string_split({clean_sql(col)}, ' '), lambda x: x <> '')"


def tokens_sql(col: str) -> str:
    """Words without stop words, order and repeats kept."""
    return f"list_filter({words_sql(col)}, lambda x: NOT list_contains({STOP_LIST_SQL}, x))"


KEPT = "review IS NOT NULL AND sentiment IS NOT NULL"

# Kept review rows with their tokens; one row per input row.
KEPT_TOKENS_CTE = f"""kept AS (
  SELECT review_id, ingested_at, film_id, sentiment, review, {tokens_sql('review')} AS tokens
  FROM reviews WHERE {KEPT}
)"""


def bucket_sql(vocab_table: str, token_col: str = "t") -> str:
    """MurmurHash3 x86 32-bit (seed 42) of ASCII tokens, non-negative modulo
    250: the bucket MLlib's HashingTF assigns. Input: ``vocab_table`` with
    one column ``t``; output columns ``t, bucket``."""
    return f"""
WITH blocks AS (
  SELECT {token_col} AS t, length({token_col}) AS n,
         list_transform(range(length({token_col}) // 4 + 1), lambda i:
           ((ascii(substr({token_col}, 4*i+1, 1))::UBIGINT + ascii(substr({token_col}, 4*i+2, 1))::UBIGINT * 256
           + ascii(substr({token_col}, 4*i+3, 1))::UBIGINT * 65536 + ascii(substr({token_col}, 4*i+4, 1))::UBIGINT * 16777216)
           * 3432918353) % 4294967296) AS ks
  FROM {vocab_table}),
mixed AS (
  SELECT t, n, list_transform(ks, lambda k:
           (((k * 32768) % 4294967296 + k // 131072) * 461845907) % 4294967296) AS ks
  FROM blocks),
body AS (
  SELECT t, xor(xor(list_reduce(list_prepend(42::UBIGINT, ks[1:n // 4]), lambda h, k:
           (((xor(h, k) * 8192) % 4294967296 + xor(h, k) // 524288) * 5 + 3864292196) % 4294967296),
           CASE WHEN n % 4 = 0 THEN 0::UBIGINT ELSE ks[-1] END), n::UBIGINT) AS h
  FROM mixed),
f1 AS (SELECT t, (xor(h, h >> 16) * 2246822507) % 4294967296 AS h FROM body),
f2 AS (SELECT t, (xor(h, h >> 13) * 3266489909) % 4294967296 AS h FROM f1),
f3 AS (SELECT t, xor(h, h >> 16)::BIGINT AS h FROM f2)
SELECT t, CAST((((h - CASE WHEN h >= 2147483648 THEN 4294967296 ELSE 0 END) % 250) + 250) % 250 AS INTEGER) AS bucket
FROM f3"""
