"""Structured Streaming versions of the corpus jobs.

Each function takes a streaming DataFrame, output locations and a
checkpoint location, and starts a query. Exactly-once results come from
the checkpoint (offsets and state survive restarts) plus idempotent sinks:

* running aggregates are written in complete mode by ``foreachBatch``
  overwriting a small result table, so a replayed batch rewrites the same
  result;
* per-review outputs are written to a folder per batch id with dynamic
  partition overwrite, so a replayed batch replaces its own rows;
* keyed merges reuse ``merge_latest``, which is idempotent by construction.

At-least-once deliveries are de-duplicated by review id over everything seen
so far. Files may arrive in any order, so no age makes a review too late. The
ids seen are kept in a RocksDB state store on disk, a few bytes for each.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sentimill.functions.text import standard_tokens
from sentimill.operators import features as fx
from sentimill.operators.corpus import CLASSES, utc_date
from sentimill.operators.upsert import merge_latest
from sentimill.sources.csv_lines import ingest_deliveries, number_lines
from sentimill.plans.evaluate import score_text

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _stream_source_path(spark: SparkSession, path: str) -> str:
    """File streams watch folders; a single file is watched through a glob
    that matches only its own name."""
    path = path.rstrip("/")
    files = spark.read.parquet(path).inputFiles()
    if len(files) == 1 and files[0].endswith(path):
        parent, name = path.rsplit("/", 1)
        return f"{parent}/{{{name}}}"
    return path


def read_table_stream(spark: SparkSession, path: str, schema=None, max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder (or single file) of Parquet files as a stream; files are
    taken in arrival order, each exactly once."""
    schema = schema or spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_stream_source_path(spark, path))


def _run(writer, trigger_once: bool) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _overwrite(path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def _append_by_batch(path: str, transform: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch).withColumn("batch_id", F.lit(batch_id))
        (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id").parquet(path))
    return write


def deduplicated(stream: DataFrame, key: str = "review_id") -> DataFrame:
    """Each key once, however late it arrives (see the module notes)."""
    stream.sparkSession.conf.set(STATE_STORE, ROCKSDB)
    return stream.dropDuplicates([key])


def upsert_corpus(stream: DataFrame, table_path: str, checkpoint: str, trigger_once: bool = True,
                  key: str = "review_id", version: str = "ingested_at") -> StreamingQuery:
    """Merge each micro-batch into the keyed corpus table, newest version
    winning, so older or repeated versions never overwrite newer ones.
    ``operators.upsert.read_latest`` reads the table."""
    def merge(batch: DataFrame, _batch_id: int) -> None:
        merge_latest(batch.sparkSession, table_path, batch, key, version)
    return _run(stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint), trigger_once)


def class_counts_per_day(stream: DataFrame, result_path: str, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """Running counts of kept rows per UTC submission day and named class.
    Late rows count for their own day: the state is one row per day and
    class, so it is kept whole."""
    kept = stream.where(F.col("review").isNotNull() & F.col("sentiment").isin(list(CLASSES)))
    counts = kept.groupBy(utc_date("submitted_at").alias("day"), "sentiment").agg(F.count(F.lit(1)).alias("rows"))
    writer = counts.writeStream.outputMode("complete").foreachBatch(_overwrite(result_path))
    return _run(writer.option("checkpointLocation", checkpoint), trigger_once)


def hashed_counts_incoming(stream: DataFrame, table_path: str, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """Hashed token counts of each arriving review, once per review id."""
    once = deduplicated(stream).where(F.col("review").isNotNull())

    def featurize(batch: DataFrame) -> DataFrame:
        tokenized = batch.select("review_id", standard_tokens("review").alias("tokens"))
        return fx.hashed_counts(tokenized, ("review_id",))

    writer = once.writeStream.foreachBatch(_append_by_batch(table_path, featurize))
    return _run(writer.option("checkpointLocation", checkpoint), trigger_once)


def score_incoming(stream: DataFrame, model_path: str, table_path: str, checkpoint: str,
                   trigger_once: bool = True) -> StreamingQuery:
    """Score each arriving review once with a saved text model."""
    once = deduplicated(stream).where(F.col("review").isNotNull())
    model = PipelineModel.load(model_path)

    def score(batch: DataFrame) -> DataFrame:
        return score_text(model, batch.select("review_id", "review"), ("review_id",))

    writer = once.writeStream.foreachBatch(_append_by_batch(table_path, score))
    return _run(writer.option("checkpointLocation", checkpoint), trigger_once)


def reviews_per_film(stream: DataFrame, result_path: str, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """Running distinct reviews and last receipt time per film (null is a
    group). Counts are partial-aggregated per batch before the state update,
    so a hot film costs one state row."""
    once = deduplicated(stream)
    counts = once.groupBy("film_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.max("received_at").alias("last_received_at")
    )
    writer = counts.writeStream.outputMode("complete").foreachBatch(_overwrite(result_path))
    return _run(writer.option("checkpointLocation", checkpoint), trigger_once)


def null_counts(stream: DataFrame, result_path: str, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """Running count of distinct reviews and of those with a null film or
    text."""
    once = deduplicated(stream)
    counts = once.agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(F.col("film_id").isNull()).alias("film_id"),
        F.count_if(F.col("review").isNull()).alias("review"),
    )
    writer = counts.writeStream.outputMode("complete").foreachBatch(_overwrite(result_path))
    return _run(writer.option("checkpointLocation", checkpoint), trigger_once)


def null_profile_table(result: DataFrame) -> DataFrame:
    """The running null counts as one row per profiled column."""
    structs = [
        F.struct(F.lit(c).alias("column_name"), F.col("reviews").alias("reviews"), F.col(c).alias("null_count"))
        for c in ("film_id", "review")
    ]
    rows = result.select(F.inline(F.array(*structs)))
    return rows.withColumn("null_pct", F.try_divide(F.col("null_count") * 100.0, F.col("reviews")))


def ingest_files(stream: DataFrame, raw_path: str, quarantine_path: str, checkpoint: str,
                 trigger_once: bool = True) -> StreamingQuery:
    """Parse export files whose lines arrive in any number of micro-batches.

    Arriving lines are stored by file and batch. A file that got new lines is
    parsed again from all its lines, header included, and replaces its own
    records; replaying a batch replaces the same rows."""
    lines_path = f"{raw_path}_lines"

    def ingest(batch: DataFrame, batch_id: int) -> None:
        lines = batch.select("line_no", "line", "file_name", F.lit(batch_id).alias("batch_id"))
        (lines.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("file_name", "batch_id").parquet(lines_path))
        stored = batch.sparkSession.read.schema(lines.schema).parquet(lines_path)
        ingest_deliveries(stored.join(lines.select("file_name").distinct(), "file_name", "left_semi"), raw_path, quarantine_path)

    writer = stream.writeStream.foreachBatch(ingest).option("checkpointLocation", checkpoint)
    return _run(writer, trigger_once)


def ingest_landing_folder(spark: SparkSession, folder: str, raw_path: str, quarantine_path: str,
                          checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """Ingest export CSV files as they land in ``folder``.

    The file source hands every new file to exactly one micro-batch (files
    are never split across batches), and the text source splits large files
    over many tasks; each micro-batch numbers its lines with
    ``number_lines`` and is parsed and stored like a batch delivery.
    """
    def ingest(batch: DataFrame, _batch_id: int) -> None:
        ingest_deliveries(number_lines(batch), raw_path, quarantine_path)

    writer = spark.readStream.text(folder).writeStream.foreachBatch(ingest).option("checkpointLocation", checkpoint)
    return _run(writer, trigger_once)
