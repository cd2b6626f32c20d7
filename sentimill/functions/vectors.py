"""Helpers between MLlib vectors and plain columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

__all__ = ["vector_entries", "token_bucket", "to_array", "to_vector"]


def to_array(c: Column | str) -> Column:
    """An MLlib vector as ``array<double>`` (JVM-side conversion)."""
    return vector_to_array(F.col(c) if isinstance(c, str) else c)


def to_vector(c: Column | str) -> Column:
    """An ``array<double>`` (or float) column as a dense MLlib vector."""
    return array_to_vector(F.col(c) if isinstance(c, str) else c)


def vector_entries(df: DataFrame, vec_col: str, keep: Sequence[str] = (), index: str = "bucket",
                   value: str = "count") -> DataFrame:
    """One row per non-zero entry of a vector column: ``keep`` columns plus
    ``index`` (int) and ``value`` (double). Narrow: no shuffle."""
    exploded = df.select(*keep, F.posexplode(to_array(vec_col)).alias(index, value))
    return exploded.where(F.col(value) != 0.0)


def token_bucket(df: DataFrame, token_col: str, out: str = "bucket", num_features: int = 250) -> DataFrame:
    """Add the hash bucket MLlib's HashingTF gives ``token_col``: MurmurHash3
    x86 32-bit (seed 42) of the UTF-8 bytes, non-negative modulo
    ``num_features``. Meant for vocabulary-sized inputs."""
    one = "__one_token"
    vec = "__one_vector"
    hashed = HashingTF(inputCol=one, outputCol=vec, numFeatures=num_features).transform(
        df.withColumn(one, F.array(F.col(token_col)))
    )
    bucket = (F.array_position(to_array(vec), 1.0) - 1).cast("int")
    return hashed.withColumn(out, bucket).drop(one, vec)
