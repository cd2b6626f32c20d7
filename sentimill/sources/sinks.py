"""Sinks: feature sets as partitioned Parquet, and saved models."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentimill.sources import versions


def publish_table(df: DataFrame, path: str) -> DataFrame:
    """Store ``df`` as the newest version of the table at ``path`` and return it as
    read back. What was read from an earlier version stays readable."""
    spark = df.sparkSession
    return spark.read.parquet(versions.publish(spark, path, lambda folder: df.write.parquet(folder)))


def publish_split(df: DataFrame, path: str, reason: str = "reason") -> tuple[DataFrame, DataFrame]:
    """Store the rows without a ``reason`` as a training table and the others as a
    quarantine table, in one pass and as one version of ``path``. Returns both tables as
    read back."""
    spark = df.sparkSession
    split = df.withColumn("quarantined", F.col(reason).isNotNull())
    folder = versions.publish(spark, path, split.write.partitionBy("quarantined").parquet)
    # With the schema given, a table without rows can be read too.
    stored = spark.read.schema(split.schema).parquet(folder)
    return stored.where(~F.col("quarantined")).drop("quarantined", reason), stored.where("quarantined").drop("quarantined")


def write_partitioned(df: DataFrame, path: str, by: str = "label") -> None:
    """Write ``df`` as Parquet into the new folder ``path``, with one folder per
    value of ``by``.

    There is no shuffle by the partition column: with a handful of label
    values that would funnel each label (possibly half the corpus) through
    one task. Each task writes its own file per value instead."""
    df.write.partitionBy(by).parquet(path)


def publish_verified(df: DataFrame, path: str, by: str = "label") -> DataFrame:
    """Write ``df`` partitioned by ``by``, read it back and check the rows per
    partition value against the source. Only then does it become the newest version
    of the table at ``path``; a difference raises and leaves the present one.
    Returns the rows read back per value, ``(by, rows)``."""
    spark = df.sparkSession

    def write(folder: str) -> None:
        write_partitioned(df, folder, by)
        source = df.groupBy(by).agg(F.count(F.lit(1)).alias("__source"))
        differ = rows_per_value(spark, folder, by).join(source, by, "full_outer").where(
            F.coalesce(F.col("rows"), F.lit(0)) != F.coalesce(F.col("__source"), F.lit(0))
        )
        if wrong := differ.limit(5).collect():
            raise RuntimeError(f"rows read back from {folder} differ from the source: {wrong}")

    return rows_per_value(spark, versions.publish(spark, path, write), by)


def rows_per_value(spark: SparkSession, path: str, by: str) -> DataFrame:
    return spark.read.parquet(path).groupBy(by).agg(F.count(F.lit(1)).alias("rows"))


def read_partition(spark: SparkSession, path: str, by: str, value) -> DataFrame:
    """Rows of one partition value. The equality on the partition column is
    resolved by partition pruning: only that folder is listed and read."""
    return spark.read.parquet(path).where(F.col(by) == F.lit(value))


def save_model(model, path: str) -> str:
    """Save any MLlib model, replacing an earlier copy."""
    model.write().overwrite().save(path)
    return path


def serve_model(spark: SparkSession, model_path: str, service: str) -> str:
    """Put a copy of a saved pipeline into service. It takes over with one small
    write, so there is a model at every moment. Returns the copy's folder; those of
    earlier models stay, and ``versions.restore`` brings one back."""
    return versions.publish(spark, service, PipelineModel.load(model_path).save)


def served_model(spark: SparkSession, service: str) -> PipelineModel:
    """The model in service."""
    return PipelineModel.load(versions.current(spark, service))


def write_training_csv(corpus: DataFrame, path: str, columns: tuple[str, ...] = ("review", "sentiment")) -> None:
    """Write complete rows as headed CSV with doubled quotes, one record per
    line, replacing an earlier export. Each line break in a field becomes a
    space; rows with a null or empty field are left out, as CSV cannot tell the
    two apart."""
    rows = corpus.select(*(F.regexp_replace(c, r"\r\n|\n|\r", " ").alias(c) for c in columns))
    for c in columns:
        rows = rows.where(F.col(c) != "")
    (rows.write.mode("overwrite").option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .csv(path, header=True, quote='"', escape='"'))
