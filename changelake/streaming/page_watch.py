"""Watching the stream of changes for pages that many people edit within minutes.

Each micro-batch files its edits by day and then looks again at the pages and hours
that they touch, for times at which a page was busy.  More edits never make a time
less busy, so busy times only add up, in whatever order edits arrive: late ones count,
and a replayed batch replaces its own files.  Bursts can be read after every batch, also
while they go on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changelake.operators.sessions import SLICE_SECONDS
from changelake.plans.page_history import SECONDS_PER_DAY, busy_times, counted_edits, edit_bursts
from changelake.streaming import with_trigger

CHANGE_SCHEMA = "meta_id string, type string, bot boolean, wiki string, title string, user string, timestamp bigint"
EDIT_SCHEMA = "meta_id string, wiki string, title string, user string, t bigint, day bigint, batch bigint"
BUSY_SCHEMA = "wiki string, title string, t bigint, batch bigint"
#: Files that a batch writes for a day at most.
WRITERS_PER_DAY = 32


def start_page_watch(changes: DataFrame, out_dir: str, checkpoint: str, window: int = 600, editors: int = 5,
                     available_now: bool = False, interval: str = "5 seconds") -> StreamingQuery:
    """Note every time by which ``editors`` people edited a page within ``window`` seconds; see :func:`read_bursts`.

    ``window`` is at most an hour.
    """
    if not 0 < window <= SLICE_SECONDS:
        raise ValueError(f"window must be between 1 and {SLICE_SECONDS} seconds")
    hour = F.floor(F.col("t") / SLICE_SECONDS)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        edits = counted_edits(batch).withColumn("day", F.floor(F.col("t") / SECONDS_PER_DAY)).persist()
        # Event times are signed 32-bit seconds, so there are at most 49,711 days.
        days = {r.day + i for r in edits.select("day").distinct().collect() for i in (-1, 0, 1)}
        if days:
            (edits.withColumn("batch", F.lit(batch_id))
             .repartition("day", F.pmod(F.xxhash64("wiki", "title"), F.lit(WRITERS_PER_DAY)))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch")
             .parquet(f"{out_dir}/edits"))
            touched = edits.select("wiki", "title", F.explode(F.array(hour - 1, hour, hour + 1)).alias("hour")).distinct()
            near = (batch.sparkSession.read.schema(EDIT_SCHEMA).option("basePath", f"{out_dir}/edits")
                    .parquet(f"{out_dir}/edits/day={{{','.join(map(str, sorted(days)))}}}")
                    .withColumn("hour", hour).join(touched, ["wiki", "title", "hour"], "left_semi"))
            busy_times(near, window, editors).write.mode("overwrite").parquet(f"{out_dir}/busy/batch={batch_id}")
        edits.unpersist()

    # Empty tables, so that bursts can be read before the first edit.
    spark = changes.sparkSession
    spark.createDataFrame([], EDIT_SCHEMA).write.mode("append").partitionBy("day", "batch").parquet(f"{out_dir}/edits")
    spark.createDataFrame([], BUSY_SCHEMA).write.mode("append").partitionBy("batch").parquet(f"{out_dir}/busy")
    writer = changes.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    return with_trigger(writer, available_now, interval).start()


def read_bursts(spark: SparkSession, out_dir: str, window: int = 600) -> DataFrame:
    """Every burst so far, one row each; the latest may still go on."""
    return edit_bursts(spark.read.schema(EDIT_SCHEMA).parquet(f"{out_dir}/edits"),
                       spark.read.schema(BUSY_SCHEMA).parquet(f"{out_dir}/busy"), window)
