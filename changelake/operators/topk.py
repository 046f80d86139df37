"""Counting and top-k operators.

Counts use ``groupBy().count()``, which Spark plans as a partial (map-side)
and a final hash aggregate, so a key that holds a third of all rows is
folded to one row per task before the shuffle.  Per-group top-k uses a
ranking window filtered to ``<= k``; Spark turns that into a
``WindowGroupLimit`` both before and after the shuffle, so at most k rows
per group and task cross the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_K = 10


def count_by(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """Rows per distinct key; a null key is a group of its own."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def ranking_order(value: str, key: str) -> list[Column]:
    """Count descending, then key ascending with nulls last: a stable tie-break."""
    return [F.col(value).desc(), F.col(key).asc_nulls_last()]


def top_k(counts: DataFrame, key: str, value: str = "count", k: int = DEFAULT_K) -> DataFrame:
    """The k rows with the highest value, ties broken by key (one group)."""
    return counts.orderBy(*ranking_order(value, key)).limit(k)


def top_k_per_group(counts: DataFrame, group: Sequence[str], key: str,
                    value: str = "count", k: int = DEFAULT_K) -> DataFrame:
    """At most k rows per group: highest value first, ties broken by key."""
    w = Window.partitionBy(*group).orderBy(*ranking_order(value, key))
    return (counts.withColumn("_row", F.row_number().over(w))
            .where(F.col("_row") <= k).drop("_row"))


def ranked_per_group(counts: DataFrame, group: Sequence[str], value: str = "count",
                     k: int = DEFAULT_K, rank_name: str = "rank") -> DataFrame:
    """Rows whose competition rank (1 + number of higher values) is at most k.

    Ties share a rank, so a group may return more than k rows.
    """
    w = Window.partitionBy(*group).orderBy(F.col(value).desc())
    return (counts.withColumn(rank_name, F.rank().over(w))
            .where(F.col(rank_name) <= k))
