"""Equi-joins that keep both sides' columns addressable."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def self_join(df: DataFrame, key: str, suffix: str = "_right") -> DataFrame:
    """Inner join of ``df`` with itself on ``key``.

    The key appears once; the left row's other columns keep their names and
    the right row's take ``suffix``, so the result can be written to Parquet
    (duplicate column names cannot).  A null key matches nothing.  Spark
    picks a broadcast-hash or sort-merge join; adaptive execution splits a
    skewed key's partition.
    """
    others = [c for c in df.columns if c != key]
    left = df.alias("l")
    right = df.alias("r")
    joined = left.join(right, F.col(f"l.{key}") == F.col(f"r.{key}"), "inner")
    return joined.select(F.col(f"l.{key}").alias(key),
                         *[F.col(f"l.{c}").alias(c) for c in others],
                         *[F.col(f"r.{c}").alias(c + suffix) for c in others])
