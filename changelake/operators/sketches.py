"""Bounded-memory summaries: heavy hitters per group.

``approx_top_k`` keeps a frequent-items sketch of at most
``max_items_tracked`` entries per group; sketches merge across tasks, so a
group of any size is summarised in fixed memory.  Its count error is at
most about ``3.5 * N / max_items_tracked`` for a group of N rows; the
default keeps that under 0.0005 * N, which is what a ranking needs to be
right within 0.001 * N.  A null key is counted as an item of its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_ITEMS_TRACKED = 10_000


def approx_top_k_per_group(df: DataFrame, group: Sequence[str], key: str, k: int = 10,
                           max_items_tracked: int = MAX_ITEMS_TRACKED,
                           est: str = "est") -> DataFrame:
    """Rows ``(*group, key, est)``: the estimated k heaviest keys of every group."""
    sketch = F.expr(f"approx_top_k(`{key}`, {int(k)}, {int(max_items_tracked)})")
    top = df.groupBy(*group).agg(sketch.alias("_top"))
    return (top.select(*group, F.explode("_top").alias("_t"))
            .select(*group, F.col("_t.item").alias(key), F.col("_t.count").cast("bigint").alias(est)))
