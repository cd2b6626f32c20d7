"""A distributed radix sort, from the least significant digit to the most."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import stored

# Rows that one counting step handles together. It bounds the rows of a task,
# whatever digit they share.
BLOCK_ROWS = 2048


def byte_digits(key: Column, low_bits: int, high_bits: int) -> list[Column]:
    """The bytes of a whole number that is read as unsigned, lowest first, from
    the values of its ``bit_and`` and ``bit_or`` over all rows. Bytes that are
    the same in every row are left out, as sorting by them changes nothing."""
    differ = low_bits ^ high_bits
    return [F.shiftrightunsigned(key, at).bitwiseAND(F.lit(255)).cast("int") for at in range(0, 64, 8) if differ >> at & 255]


def radix_sorted(rows: DataFrame, digits: Sequence[Column], block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``rows`` with their place in the order of a composite key as ``position``,
    from 0. ``digits`` are small whole numbers, the least significant first.

    Each digit is one stable counting sort. Rows are counted by digit and by
    block, a block being ``block_rows`` neighbours in the present order. Running
    sums over the digits, and within a digit over the blocks, say where the rows
    of each block with that digit go; there they keep their order. The order
    after a pass is stored, so a lost executor costs one pass at most. A digit
    shared by most rows is spread over as many tasks as it has blocks.

    Rows with equal keys get neighbouring places. No digit may be null.
    """
    placed = stored(rows.withColumn("position", F.monotonically_increasing_id()), "radix")
    # A pass by a constant turns the first, gapped places into dense ones where no digit is left.
    for digit in list(digits) or [F.lit(0)]:
        cells = placed.withColumns({"_digit": digit, "_block": F.floor(F.col("position") / block_rows)})
        counts = cells.groupBy("_digit", "_block").agg(F.count(F.lit(1)).alias("_rows"))
        # One row for each value of the digit.
        totals = counts.groupBy("_digit").agg(F.sum("_rows").alias("_all"))
        earlier = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
        starts = totals.select("_digit", F.coalesce(F.sum("_all").over(earlier(Window.orderBy("_digit"))), F.lit(0)).alias("_start"))
        within = F.coalesce(F.sum("_rows").over(earlier(Window.partitionBy("_digit").orderBy("_block"))), F.lit(0))
        offsets = counts.select("_digit", "_block", within.alias("_before")).join(F.broadcast(starts), "_digit")
        rank = F.row_number().over(Window.partitionBy("_digit", "_block").orderBy("position"))
        moved = cells.join(offsets, ["_digit", "_block"]).withColumn("position", F.col("_start") + F.col("_before") + rank - 1)
        placed = stored(moved.select(*rows.columns, "position"), "radix", replaces=placed)
    return placed
