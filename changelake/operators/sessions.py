"""Sessionisation of event times per key, safe for keys of any size.

A session starts at a key's first event and again after every gap of more
than ``gap`` seconds.  A plain window over each key would send all events
of a hot key (one busy bot can hold a third of all rows) through one task.
Instead:

1. events are folded to one row per (key, second) with a count;
2. each (key, hour) slice, at most 3600 rows whatever the key's volume,
   is cut into local segments at gaps above ``gap``;
3. the segments of a key (at most two per active hour, since two gaps
   above half an hour cannot fit in one hour) are chained into sessions.

The result is exact: a gap between two segments is the gap between the last
event of one and the first event of the next.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLICE_SECONDS = 3600


def sessionize(events: DataFrame, keys: Sequence[str], ts: str, gap: int) -> DataFrame:
    """Rows ``(*keys, session_start, session_end, changes)`` with epoch-second bounds."""
    keys = list(keys)
    if gap > SLICE_SECONDS // 2:
        slice_seconds = 2 * gap
    else:
        slice_seconds = SLICE_SECONDS
    per_second = events.groupBy(*keys, F.col(ts).alias("_t")).agg(F.count(F.lit(1)).alias("_n"))
    sliced = per_second.withColumn("_slice", F.floor(F.col("_t") / F.lit(slice_seconds)))
    in_slice = Window.partitionBy(*keys, "_slice").orderBy("_t")
    segments = (sliced
                .withColumn("_prev", F.lag("_t").over(in_slice))
                .withColumn("_new", F.when(F.col("_prev").isNull()
                                           | (F.col("_t") - F.col("_prev") > gap), 1).otherwise(0))
                .withColumn("_seg", F.sum("_new").over(in_slice.rowsBetween(Window.unboundedPreceding, 0)))
                .groupBy(*keys, "_slice", "_seg")
                .agg(F.min("_t").alias("_start"), F.max("_t").alias("_end"), F.sum("_n").alias("_n")))
    chain = Window.partitionBy(*keys).orderBy("_start")
    return (segments
            .withColumn("_prev_end", F.lag("_end").over(chain))
            .withColumn("_new", F.when(F.col("_prev_end").isNull()
                                       | (F.col("_start") - F.col("_prev_end") > gap), 1).otherwise(0))
            .withColumn("_session", F.sum("_new").over(chain.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*keys, "_session")
            .agg(F.min("_start").alias("session_start"), F.max("_end").alias("session_end"),
                 F.sum("_n").alias("changes"))
            .drop("_session"))
