"""Helpers the operators share: stored intermediates, document keys and
integer names by distributed sorting."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentimill.session import remove_folder, work_dir

# Lets Spark delete a query's shuffle files when the query ends; by default
# they stay until the driver happens to collect its garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


# Folders that ``stored`` has written in this process, by the table read from them.
_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(df: DataFrame, label: str, replaces: DataFrame | None = None) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared root and read it back.

    This cuts the lineage: a lost executor costs the tasks it was running,
    not the steps before. The files stay for whoever reads the result, except
    those of ``replaces``, an earlier ``stored`` table that only ``df`` needed.
    """
    spark = df.sparkSession
    path = work_dir(spark, f"llm/{label}", unique=True)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in df.schema])
    if replaces is not None:
        remove_folder(spark, _FOLDERS.pop(replaces))
    table = spark.read.schema(schema).parquet(path)
    _FOLDERS[table] = path
    return table


def keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``_id, _text_hash, _text``: the id, a hash of the text, and the text
    with null as the empty string.

    ``(_id, _text_hash)`` names a row even where ids repeat or are null; only
    rows equal in both id and text share it. Other columns are left behind,
    so their names cannot clash with those an operator adds.
    """
    text = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))
    return docs.select(F.col(f"`{id_col}`").alias("_id"), F.xxhash64(text).alias("_text_hash"), text.alias("_text"))


def join_by_key(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join two tables of ``keyed_texts`` rows; null ids match each other."""
    other = right.withColumnsRenamed({"_id": "_right_id", "_text_hash": "_right_hash"})
    on = left["_id"].eqNullSafe(other["_right_id"]) & (left["_text_hash"] == other["_right_hash"])
    return left.join(other, on, how).drop("_right_id", "_right_hash")


def rows_with_keys(docs: DataFrame, keys: DataFrame, id_col: str, text_col: str, how: str) -> DataFrame:
    """Rows of ``docs``, all columns as they were, whose ``keyed_texts`` key
    is (``left_semi``) or is not (``left_anti``) in ``keys``."""
    text = F.coalesce(docs[text_col].cast("string"), F.lit(""))
    on = docs[id_col].eqNullSafe(keys["_id"]) & (F.xxhash64(text) == keys["_text_hash"])
    return docs.join(keys, on, how)


def numbered_repeats(df: DataFrame, most: int = 10_000) -> DataFrame:
    """``df`` with ``repeat``, which counts the rows that are equal in all columns
    from 0. Equal rows are counted in partial sums and written out again, at
    most ``most`` from one array, so any number of them fits."""
    counted = df.groupBy(*df.columns).agg((F.count(F.lit(1)) - 1).alias("_last"))
    blocks = counted.withColumn("_from", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_last"), F.lit(most).cast("long"))))
    numbers = F.sequence(F.col("_from"), F.least(F.col("_from") + most - 1, F.col("_last")))
    return blocks.select(*df.columns, F.explode(numbers).alias("repeat"))


def sorted_names(df: DataFrame, by: Sequence[str], keep: Sequence[str], label: str) -> DataFrame:
    """``keep`` plus ``name``: the rank of the row's ``by`` values among all
    distinct ones, from 0. Equal values get equal names and different values
    different ones.

    The rows are sorted over the cluster by a digest of the value, the value
    and ``keep``, so a value that fills a third of the table is spread over
    many tasks. The digest only keeps the samples short from which Spark
    chooses each task's range; the values themselves decide what is equal.
    Each task ranks its own rows and reports its first and last value; one
    short table with a row per task then says where each task's names begin.
    ``by`` columns may not hold nulls.
    """
    ordered = (
        df.select(F.xxhash64(*by).alias("_digest"), *by, *keep)
        .repartitionByRange("_digest", *keep)
        .sortWithinPartitions("_digest", *by)
    )
    edge = T.StructType([T.StructField(c, df.schema[c].dataType) for c in by])
    ranked_type = T.StructType(
        [T.StructField(c, df.schema[c].dataType) for c in keep]
        + [T.StructField("_part", T.IntegerType()), T.StructField("_local", T.LongType()),
           T.StructField("_first", edge), T.StructField("_last", edge)]
    )
    arrow = df.sparkSession.createDataFrame([], ranked_type).toArrow().schema

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, local, first, last = TaskContext.get().partitionId(), -1, None, None
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            values = [batch.column(c) for c in by]
            new = np.zeros(n, dtype=bool)
            for v in values:
                new[1:] |= pc.not_equal(v.slice(1), v.slice(0, n - 1)).to_numpy(zero_copy_only=False)
            head = {c: v[0].as_py() for c, v in zip(by, values)}
            new[0] = head != last
            first = first or head
            last = {c: v[n - 1].as_py() for c, v in zip(by, values)}
            ranks = local + np.cumsum(new)
            local = int(ranks[-1])
            yield pa.RecordBatch.from_arrays(
                [batch.column(c).cast(arrow.field(c).type) for c in keep]
                + [pa.array(np.full(n, part, dtype=np.int32)), pa.array(ranks)]
                + [pa.nulls(n, arrow.field(c).type) for c in ("_first", "_last")],
                schema=arrow,
            )
        if first is not None:
            row = {"_part": part, "_local": local, "_first": first, "_last": last}
            yield pa.RecordBatch.from_pylist([row], schema=arrow)

    ranked = stored(ordered.mapInArrow(rank, ranked_type), label)
    by_part = Window.orderBy("_part")
    starts = (
        ranked.filter("_first IS NOT NULL")
        .withColumn("_shared", F.coalesce((F.lag("_last").over(by_part) == F.col("_first")).cast("long"), F.lit(0)))
        .withColumn("_next", F.sum(F.col("_local") + 1 - F.col("_shared")).over(by_part))
        .select("_part", (F.col("_next") - F.col("_local") - 1).alias("_start"))
    )
    # One row per task of the sort, so the broadcast is bounded by their number.
    return (
        ranked.filter("_first IS NULL")
        .join(F.broadcast(starts), "_part")
        .select(*keep, (F.col("_start") + F.col("_local")).alias("name"))
    )
