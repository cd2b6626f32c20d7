"""Corpus profiling: row counts, null profiles, class balance, repetition,
and the spread of reviews over films.

Every operator is a single declarative aggregation (or a few, unioned), so
Spark reads the input once per figure with partial (map-side) aggregation
before any shuffle. Skewed keys such as one film holding a third of all rows
are therefore reduced to one partial row per task before they move.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentimill.session import ensure_checkpoint_dir
from sentimill.sources.tables import broadcast_if_bounded

# The two class values that are counted and trained on.
CLASSES = ("positive", "negative")


def unpivot_row(df: DataFrame, entries: Sequence[tuple[str, Column]], name: str, value: str) -> DataFrame:
    """Turn one aggregated row into one row per ``(name, value)`` entry."""
    structs = [F.struct(F.lit(n).alias(name), c.alias(value)) for n, c in entries]
    return df.select(F.inline(F.array(*structs)))


def kept_rows(df: DataFrame, required: Sequence[str] = ("review", "sentiment")) -> DataFrame:
    """Rows usable for training: the required columns are non-null.

    Empty and blank strings are kept; repeated rows stay repeated.
    """
    cond = F.lit(True)
    for c in required:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop every row with a null in any column."""
    return df.na.drop(how="any")


def row_count(df: DataFrame, required: Sequence[str] = ("review", "sentiment")) -> DataFrame:
    """Rows as read and rows left after dropping nulls in ``required``, from
    one scan."""
    complete = F.lit(True)
    for c in required:
        complete = complete & F.col(c).isNotNull()
    agg = df.agg(F.count(F.lit(1)).alias("read"), F.count_if(complete).alias("after_null_drop"))
    return unpivot_row(
        agg, [("read", F.col("read")), ("after_null_drop", F.col("after_null_drop"))], "stage", "rows"
    )


def null_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Null count and unrounded percentage per column, for columns that hold
    at least one null, with the column's 1-based position. One scan."""
    columns = list(columns or df.columns)
    aggs = [F.count(F.lit(1)).alias("__n")] + [
        F.count_if(F.col(c).isNull()).alias(f"__null_{i}") for i, c in enumerate(columns)
    ]
    agg = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(i + 1).alias("position"),
            F.col(f"__null_{i}").alias("null_count"),
            F.try_divide(F.col(f"__null_{i}") * 100.0, F.col("__n")).alias("null_pct"),
        )
        for i, c in enumerate(columns)
    ]
    return agg.select(F.inline(F.array(*structs))).where(F.col("null_count") > 0)


def null_profile_by_group(df: DataFrame, group_col: str, columns: Sequence[str]) -> DataFrame:
    """Null counts per group (such as a delivery file) and column, for the
    pairs with at least one null."""
    aggs = [F.count(F.lit(1)).alias("rows")] + [
        F.count_if(F.col(c).isNull()).alias(f"__null_{i}") for i, c in enumerate(columns)
    ]
    per_group = df.groupBy(group_col).agg(*aggs)
    structs = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"__null_{i}").alias("null_count"))
        for i, c in enumerate(columns)
    ]
    return (
        per_group.select(group_col, "rows", F.inline(F.array(*structs)))
        .where(F.col("null_count") > 0)
        .select(
            group_col, "column_name", "rows", "null_count",
            (F.col("null_count") * 100.0 / F.col("rows")).alias("null_pct"),
        )
    )


def class_balance(kept: DataFrame, class_col: str = "sentiment", classes: Sequence[str] = CLASSES) -> DataFrame:
    """Rows per named class value, matched exactly; an absent class gives 0
    and other values stay uncounted."""
    agg = kept.agg(*[F.count_if(F.col(class_col) == c).alias(f"__c{i}") for i, c in enumerate(classes)])
    return unpivot_row(agg, [(c, F.col(f"__c{i}")) for i, c in enumerate(classes)], class_col, "rows")


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def class_balance_by_period(
    kept: DataFrame,
    ts_col: str = "submitted_at",
    unit: str = "month",
    class_col: str = "sentiment",
    classes: Sequence[str] = CLASSES,
) -> DataFrame:
    """Rows per UTC period of ``ts_col`` with counts of each named class and
    of everything else."""
    day = utc_date(ts_col)
    period = day if unit == "day" else F.trunc(day, unit)
    per = kept.groupBy(period.alias(unit)).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(class_col) == c).alias(c) for c in classes],
    )
    other = F.col("rows")
    for c in classes:
        other = other - F.col(c)
    return per.withColumn("other", other)


def class_count(kept: DataFrame, class_col: str = "sentiment") -> DataFrame:
    """Number of distinct class values, compared exactly."""
    return kept.agg(F.count_distinct(class_col).alias("n_classes"))


def label_index(kept: DataFrame, class_col: str = "sentiment") -> DataFrame:
    """Class values numbered 0.0, 1.0, ... by descending row count, ties by
    ascending string; the same order as MLlib's StringIndexer. The counts
    are partial-aggregated and ranked by a distributed sort."""
    counts = kept.groupBy(class_col).agg(F.count(F.lit(1)).alias("rows"))
    ranked = global_rank(counts, [F.col("rows").desc(), F.col(class_col).asc()], "__rank")
    return ranked.select(class_col, "rows", (F.col("__rank") - 1).cast("double").alias("label"))


def repeated_rows_report(df: DataFrame, key: str = "review_id", version: str = "ingested_at",
                         class_col: str = "sentiment", text_col: str = "review") -> DataFrame:
    """Repetition figures: rows, distinct rows, distinct keys, keys with
    several versions, keys whose class changed (null counts as a value) and
    texts shared by several keys.

    Long text columns are compared through their SHA-256 digest, so the
    shuffles move fixed-size keys rather than whole reviews.
    """
    digest = [
        F.sha2(F.col(c), 256).alias(c) if dict(df.dtypes)[c] == "string" else F.col(c)
        for c in df.columns
    ]
    rows = df.agg(F.count(F.lit(1)).alias("value")).select(F.lit("rows").alias("metric"), "value")
    distinct_rows = (
        df.select(*digest).distinct().agg(F.count(F.lit(1)).alias("value"))
        .select(F.lit("distinct_rows").alias("metric"), "value")
    )
    per_key = df.groupBy(key).agg(
        F.count_distinct(version).alias("versions"),
        (F.count_distinct(class_col) + F.max(F.col(class_col).isNull().cast("int"))).alias("classes"),
    )
    key_stats = per_key.agg(
        F.count(F.lit(1)).alias("review_ids"),
        F.count_if(F.col("versions") > 1).alias("multi_version_ids"),
        F.count_if(F.col("classes") > 1).alias("class_changed_ids"),
    )
    key_rows = unpivot_row(
        key_stats,
        [(m, F.col(m)) for m in ("review_ids", "multi_version_ids", "class_changed_ids")],
        "metric", "value",
    )
    shared = (
        df.where(F.col(text_col).isNotNull())
        .groupBy(F.sha2(F.col(text_col), 256).alias("__text"))
        .agg(F.count_distinct(key).alias("keys"))
        .agg(F.count_if(F.col("keys") > 1).alias("value"))
        .select(F.lit("shared_texts").alias("metric"), "value")
    )
    return rows.unionByName(distinct_rows).unionByName(key_rows).unionByName(shared)


def global_rank(df: DataFrame, order: Sequence[Column], out: str = "rank") -> DataFrame:
    """Add a 1-based rank in the total order ``order`` without funnelling
    the rows through one task.

    Rows are range-partitioned by the order (a distributed sort), numbered
    inside each partition, and shifted by the number of rows in the earlier
    partitions. The numbered rows are checkpointed to the shared folder so
    the partition ids that the offsets are computed from are the ones the
    rows carry; only one count per partition meets the rows again.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ranged = df.repartitionByRange(*order).withColumn("__pid", F.spark_partition_id())
    local = ranged.withColumn("__rn", F.row_number().over(Window.partitionBy("__pid").orderBy(*order)))
    local = local.checkpoint(eager=True)
    counts = local.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__pid", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"))
    n_parts = local.rdd.getNumPartitions() + 1
    ranked = local.join(broadcast_if_bounded(offsets, max(n_parts, 1)), "__pid")
    return ranked.withColumn(out, (F.col("__off") + F.col("__rn")).cast("int")).drop("__pid", "__rn", "__off")


def rows_per_key(df: DataFrame, catalogue: DataFrame, key: str = "film_id",
                 catalogue_max_rows: int = 1_000_000) -> DataFrame:
    """Rows per key value of ``df`` (null is its own group) with its share of
    all rows, whether the key exists in ``catalogue``, and its rank by
    descending rows (ties by ascending key, null last).

    The corpus is aggregated first, so the hot key is one partial row per
    task; only the aggregate meets the catalogue. The catalogue side is
    broadcast only after its row count is proven small.
    """
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    known = broadcast_if_bounded(
        catalogue.select(F.col(key).alias("__known")).distinct(), catalogue_max_rows
    )
    joined = per_key.join(known, per_key[key] == known["__known"], "left")
    # The total is one number computed by Spark; the rank is a distributed
    # sort, because unknown keys can make the per-key table large.
    total = df.agg(F.count(F.lit(1))).first()[0]
    with_share = joined.select(
        key, "rows",
        F.col("__known").isNotNull().alias("in_catalogue"),
        (F.col("rows") / F.lit(total)).alias("share"),
    )
    ranked = global_rank(with_share, [F.col("rows").desc(), F.col(key).asc_nulls_last()])
    return ranked.select(key, "rows", "in_catalogue", "share", "rank")


def class_balance_per_key(kept: DataFrame, catalogue: DataFrame, key: str = "film_id",
                          attrs: Sequence[str] = ("title",), class_col: str = "sentiment",
                          classes: Sequence[str] = CLASSES,
                          catalogue_max_rows: int = 1_000_000) -> DataFrame:
    """Per catalogued key: rows, rows of each named class, and share of all
    rows that matched the catalogue. Rows with a null or unknown key drop
    out. Aggregates before joining, like ``rows_per_key``."""
    per_key = kept.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(class_col) == c).alias(c) for c in classes],
    )
    cat = broadcast_if_bounded(catalogue.select(key, *attrs), catalogue_max_rows)
    joined = per_key.join(cat, key, "inner")
    total = joined.agg(F.sum("rows")).first()[0] or 0
    return joined.select(
        key, *attrs, "rows", *classes,
        (F.col("rows") / F.lit(total)).alias("share_of_corpus"),
    )


def length_profile(kept: DataFrame, text_col: str, tokens: Column, class_col: str = "sentiment") -> DataFrame:
    """Per class value: rows, mean and max length of the raw text in
    characters, mean and max token count."""
    chars = F.char_length(F.col(text_col))
    n_tokens = F.size(tokens)
    return kept.groupBy(class_col).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(chars).alias("mean_chars"),
        F.max(chars).cast("bigint").alias("max_chars"),
        F.avg(n_tokens).alias("mean_tokens"),
        F.max(n_tokens).cast("bigint").alias("max_tokens"),
    )


def delivery_changes(reviews: DataFrame) -> DataFrame:
    """Per delivery file: rows, mere repeats, reviews seen for the first time,
    later versions of known ones, and how many of those changed text or class.
    A version is compared with the one before it, whichever file brought that."""
    version = ["review_id", "ingested_at"]
    versions = reviews.groupBy("source_file", *version).agg(
        F.count(F.lit(1)).alias("rows"), F.first("review").alias("review"), F.first("sentiment").alias("sentiment")
    )
    earlier = Window.partitionBy("review_id").orderBy("ingested_at", "source_file")
    before = F.lag(F.struct("review", "sentiment")).over(earlier)
    compared = versions.withColumn("before", before).withColumn("known", F.col("before").isNotNull())
    changed = lambda c: F.count_if(F.col("known") & ~F.col(c).eqNullSafe(F.col(f"before.{c}")))
    return compared.groupBy("source_file").agg(
        F.sum("rows").alias("rows"), (F.sum("rows") - F.count(F.lit(1))).alias("repeated_rows"),
        F.count_if(~F.col("known")).alias("new_reviews"), F.count_if("known").alias("redelivered"),
        changed("review").alias("text_changed"), changed("sentiment").alias("class_changed"),
    )
