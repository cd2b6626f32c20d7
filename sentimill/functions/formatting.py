"""How scores are printed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def plain_decimal(c: Column) -> Column:
    """Shortest decimal text of a double, never in exponent form.

    Spark's cast prints values below 1e-3 as, for example, ``5.0E-4``; those
    are rewritten as ``0.0005`` from the same digits.
    """
    s = c.cast("string")
    mantissa = F.substring_index(s, "E", 1)
    exponent = F.substring_index(s, "E", -1).cast("int")
    negative = mantissa.startswith("-")
    digits = F.regexp_replace(F.regexp_replace(mantissa, "[-.]", ""), "0+$", "")
    digits = F.when(digits == "", F.lit("0")).otherwise(digits)
    small = F.concat(
        F.when(negative, F.lit("-")).otherwise(F.lit("")),
        F.lit("0."),
        F.repeat(F.lit("0"), -exponent - 1),
        digits,
    )
    return F.when(s.contains("E") & (exponent < 0), small).otherwise(s)


def format_score(c: Column | str, width: int = 5) -> Column:
    """A percentage as accuracy is printed: the shortest decimal text,
    cut (not rounded) to ``width`` characters. 66.666... gives ``66.66``."""
    c = F.col(c) if isinstance(c, str) else c
    return F.substring(plain_decimal(c), 1, width)
