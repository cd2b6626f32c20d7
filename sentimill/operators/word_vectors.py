"""Skip-gram word vectors for vocabularies of any size.

The corpus is dealt into parts. One task learns vectors for the words of its part,
by negative sampling, and a word's vector is the mean over all parts, weighted by its
occurrences. Every part starts from the same vectors, which follow from the words
themselves. So no task and no driver ever holds the whole vocabulary: the vectors go
from the tasks to a table, and a model is a reference to that table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Estimator, Model
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.stat import Summarizer
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentimill.functions.vectors import to_array, to_vector
from sentimill.session import remove_folder, work_dir

if TYPE_CHECKING:
    from sentimill.operators.features import Word2VecSettings

# Positions whose contexts are compared at once, and those learned between two updates.
BLOCK, STEP = 32, 128
# Words drawn as noise for each step, and how many of them count for one pair of neighbours.
NOISE_WORDS, NOISE_PER_PAIR = 64, 5
LEAST_RATE, MOST_FORCE = 1e-4, 1.0
# Of the vectors, so much goes to every worker to embed texts.
SHARED_BYTES = 64 << 20


def starting_vectors(hashes: np.ndarray, size: int) -> np.ndarray:
    """Small values for each word that depend only on its hash."""
    vectors = np.empty((len(hashes), size), dtype=np.float32)
    steps = np.arange(1, size + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for start in range(0, len(hashes), 1000):
        x = hashes[start : start + 1000].view(np.uint64)[:, None] + steps
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        vectors[start : start + 1000] = ((x >> np.uint64(40)).astype(np.float32) / np.float32(1 << 24) - np.float32(0.5)) / np.float32(size)
    return vectors


def add_rows(matrix: np.ndarray, at: np.ndarray, changes: np.ndarray, force: np.ndarray) -> None:
    """Add each row of ``changes`` to row ``at`` of ``matrix``; places may repeat.

    ``force`` is the learning rate times the pairs behind a change. Where a place gets more
    than ``MOST_FORCE``, its changes shrink to that: they do not know of each other, and
    the vector of a very frequent word would overshoot further with each step."""
    places, which, repeats = np.unique(at, return_inverse=True, return_counts=True)
    share = (MOST_FORCE / np.maximum(np.bincount(which, force), MOST_FORCE)).astype(np.float32)
    alone = repeats[which] == 1
    matrix[at[alone]] += changes[alone] * share[which[alone], None]
    # A few frequent words get all other changes, which one small product adds up.
    shared = np.flatnonzero(repeats > 1)
    adds = (shared[:, None] == which[~alone]) * share[shared, None]
    matrix[places[shared]] += adds @ changes[~alone]


def learn(words: np.ndarray, sentences: np.ndarray, counts: np.ndarray, vectors: np.ndarray, window: int, rate: float, passes: int, seed: int) -> None:
    """Improve ``vectors`` in place from a text: the number of the word and of the
    sentence at each position. ``counts`` are the words' occurrences."""
    random = np.random.default_rng(seed)
    noise = np.cumsum(counts**0.75)
    outer = np.zeros_like(vectors)
    steps = -(-len(words) // STEP)
    behind = steps * STEP - len(words) + window
    words = np.pad(words, (window, behind))
    # What lies outside the text is no one's neighbour.
    sentences = np.concatenate([-1 - np.arange(window), sentences, -1 - window - np.arange(behind)])
    near = np.arange(-window, BLOCK + window)
    gap = np.abs(near - np.arange(BLOCK)[:, None])
    gap[gap == 0] = window + 1
    for step in range(steps * passes):
        speed = np.float32(max(LEAST_RATE, rate * (1 - step / (steps * passes))))
        start = window + step % steps * STEP + np.arange(0, STEP, BLOCK)[:, None]
        at, around = start + np.arange(BLOCK), start + near
        reach = random.integers(1, window + 1, at.shape)
        pairs = (gap <= reach[..., None]) & (sentences[at][..., None] == sentences[around][:, None])
        drawn = np.searchsorted(noise, random.random(NOISE_WORDS) * noise[-1], side="right")
        inner, context, others = vectors[words[at]], outer[words[around]], outer[drawn]
        pull = pairs * speed / (1 + np.exp(inner @ context.transpose(0, 2, 1)))
        weight = pairs.sum(axis=2, dtype=np.float32)[..., None] * (speed * np.float32(NOISE_PER_PAIR / NOISE_WORDS))
        push = (weight / (1 + np.exp(-(inner @ others.T)))).reshape(STEP, NOISE_WORDS)
        flat = inner.reshape(STEP, -1)
        learned = pairs.sum(axis=2).ravel() * speed
        add_rows(vectors, words[at].ravel(), (pull @ context).reshape(flat.shape) - push @ others, learned * (1 + NOISE_PER_PAIR))
        changes = (pull.transpose(0, 2, 1) @ inner).reshape(-1, flat.shape[1])
        force = np.append(pairs.sum(axis=1).ravel() * speed, np.full(NOISE_WORDS, learned.sum() * NOISE_PER_PAIR / NOISE_WORDS))
        add_rows(outer, np.append(words[around], drawn), np.concatenate([changes, -(push.T @ flat)]), force)


def part_learner(settings: Word2VecSettings) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """What one task does with a part: rows with ``tokens``, and rows with a ``word`` to
    learn, its ``hash`` and its occurrences ``n``. Gives the words' vectors times ``n``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        known = pa.Table.from_batches(held).filter(pc.field("word").is_valid()).combine_chunks() if held else ()
        if not len(known):
            return
        words, counts = known["word"].combine_chunks(), known["n"].to_numpy()
        texts, rows, before = [], [], 0
        for tokens in (batch.column("tokens") for batch in held):
            at = pc.index_in(tokens.flatten(), value_set=words)
            kept = at.is_valid().to_numpy(zero_copy_only=False)
            texts.append(at.drop_null().to_numpy())
            rows.append(before + pc.list_parent_indices(tokens).to_numpy()[kept])
            before += len(tokens)
        text, row = np.concatenate(texts), np.concatenate(rows)
        place = np.arange(len(text)) - np.searchsorted(row, row)
        sentence = np.cumsum(np.append(0, (row[1:] != row[:-1]) | (place[1:] % settings.max_sentence_length == 0))) if len(row) else row
        vectors = starting_vectors(known["hash"].to_numpy(), settings.vector_size)
        learn(text, sentence, counts, vectors, settings.window_size, settings.step_size, settings.max_iter, settings.seed)
        for start in range(0, len(words), 10_000):
            some = slice(start, start + 10_000)
            weighted = vectors[some] * counts[some, None].astype(np.float64)
            ends = np.arange(len(weighted) + 1, dtype=np.int32) * settings.vector_size
            yield pa.RecordBatch.from_arrays(
                [words[some], pa.array(counts[some]), pa.ListArray.from_arrays(ends, weighted.astype(np.float32).ravel())], ["word", "n", "vector"]
            )

    return run


class SkipGram(Estimator, HasInputCol, HasOutputCol):
    """Learns a ``WordVectors`` model from a column of tokens."""

    def __init__(self, settings: Word2VecSettings, input_col: str, output_col: str) -> None:
        super().__init__()
        self.settings = settings
        self._set(inputCol=input_col, outputCol=output_col)

    def _fit(self, dataset: DataFrame) -> WordVectors:
        spark, s = dataset.sparkSession, self.settings
        # Stored, so that the words of a part are those of its texts however often it is read.
        dealt = work_dir(spark, "word_vectors/texts", unique=True)
        part = F.floor(F.rand(s.seed) * s.num_partitions).cast("int")
        dataset.select(part.alias("part"), F.col(self.getInputCol()).alias("tokens")).where(F.size("tokens") > 0).write.parquet(dealt)
        texts = spark.read.schema("part int, tokens array<string>").parquet(dealt)
        counts = texts.select("part", F.explode("tokens").alias("word")).groupBy("part", "word").agg(F.count(F.lit(1)).alias("n"))
        counts = counts.withColumn("total", F.sum("n").over(Window.partitionBy("word"))).where(F.col("total") >= s.min_count)
        words = counts.select("part", "word", F.xxhash64("word", F.lit(s.seed)).alias("hash"), "n")
        dealt_rows = texts.unionByName(words, allowMissingColumns=True).repartitionById(s.num_partitions, F.col("part")).drop("part")
        learned = dealt_rows.mapInArrow(part_learner(s), "word string, n long, vector array<float>")
        total = learned.groupBy("word").agg(F.sum("n").alias("n"), Summarizer.sum(to_vector("vector")).alias("sum"))
        mean = F.transform(to_array("sum"), lambda x: (x / F.col("n")).cast("float"))
        table = work_dir(spark, "word_vectors/model", unique=True)
        total.select("word", "n", mean.alias("vector")).write.parquet(table)
        remove_folder(spark, dealt)
        return self._copyValues(WordVectors(table))


class WordVectors(Model, HasInputCol, HasOutputCol, MLWritable, MLReadable):
    """Turns tokens into the mean of their word vectors, unknown words counting as
    zeros. The vectors lie in the Parquet table ``path``: ``word, n, vector``."""

    def __init__(self, path: str) -> None:
        super().__init__()
        self.path = path

    def setInputCol(self, value: str) -> WordVectors:
        return self._set(inputCol=value)

    def setOutputCol(self, value: str) -> WordVectors:
        return self._set(outputCol=value)

    def table(self) -> DataFrame:
        return SparkSession.active().read.schema("word string, n long, vector array<float>").parquet(self.path)

    def getVectors(self) -> DataFrame:
        return self.table().select("word", to_vector("vector").alias("vector"))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        from sentimill.operators.features import embed_with_table

        out = self.getOutputCol()
        embedded = embed_with_table(
            dataset, self.table(), tuple(dataset.columns), self.getInputCol(), out, count_col="n", max_broadcast_bytes=SHARED_BYTES
        )
        return embedded.withColumn(out, to_vector(out))

    def write(self) -> MLWriter:
        return _Writer(self)

    @classmethod
    def read(cls) -> MLReader:
        return _Reader()


class _Writer(MLWriter):
    def __init__(self, model: WordVectors) -> None:
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession)
        self.model.table().write.parquet(f"{path}/vectors")


class _Reader(MLReader):
    def load(self, path: str) -> WordVectors:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        model = WordVectors(f"{path}/vectors")
        model._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model
