"""Repeatable train/test sides and cross-validation folds.

Membership is a function of the key alone (a salted MD5 of its text), so
every version and repeat of a review lands on the same side, and reruns,
repartitioning or another cluster size change nothing - unlike
``randomSplit``, whose result depends on the physical layout.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPLIT_SALT = "11"
FOLD_SALT = "fold"


def key_percent(key: Column | str, salt: str) -> Column:
    """A stable number in 0..99 from a salted MD5 of the key's text."""
    key = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(salt + ":"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % 100


def key_bucket(key: Column | str, salt: str, n: int) -> Column:
    key = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(salt + ":"), key.cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % n).cast("int")


def side(key: Column | str, train_pct: int = 70, salt: str = SPLIT_SALT) -> Column:
    """'train' for keys whose stable percent is below ``train_pct``."""
    return F.when(key_percent(key, salt) < train_pct, F.lit("train")).otherwise(F.lit("test"))


def fold(key: Column | str, n_folds: int = 2, salt: str = FOLD_SALT) -> Column:
    """Cross-validation fold 0..n_folds-1, independent of ``side``."""
    return key_bucket(key, salt, n_folds)


def side_sql(key: str, train_pct: int = 70, salt: str = SPLIT_SALT) -> str:
    """The same side in DuckDB SQL."""
    return (f"CASE WHEN ('0x' || substr(md5('{salt}:' || CAST({key} AS VARCHAR)), 1, 8))::BIGINT % 100 "
            f"< {train_pct} THEN 'train' ELSE 'test' END")


def fold_sql(key: str, n_folds: int = 2, salt: str = FOLD_SALT) -> str:
    return (f"CAST(('0x' || substr(md5('{salt}:' || CAST({key} AS VARCHAR)), 1, 8))::BIGINT % {n_folds} "
            f"AS INTEGER)")
