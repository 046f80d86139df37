"""Dropping repeated messages that arrive within a stated time of the kept copy.

Each micro-batch writes the messages it keeps into a folder of its own, by day of
arrival.  These rows are also the state: the next batch reads those of the last
horizon and no older ones.  A replayed batch reads the same earlier batches and
replaces its own folder, so nothing lands twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changelake.plans.landing import landed_rows
from changelake.streaming import with_trigger

KEPT_SCHEMA = ("id string, wiki string, timestamp string, bot boolean, date string, hour string, "
               "arrived timestamp, value binary, batch bigint, day date")


def kept_after(arrivals: DataFrame, last: DataFrame, horizon: str) -> list[DataFrame]:
    """The (``value``, ``arrived``) that no kept copy precedes by ``horizon`` or less, as cached parts.

    ``last`` holds each value's last kept time so far.  Every round keeps the
    first copy of each value beyond its horizon; there is one round for every
    horizon that the arrivals span at most, and usually two.  The first copies
    are least times, found before rows are shuffled, however often one is sent.
    """
    span, kept = F.expr(f"INTERVAL {horizon}"), []
    while True:
        last = last.select(F.col("value").alias("_value"), F.col("arrived").alias("_last"))
        waiting = arrivals.join(last, F.col("value").eqNullSafe(F.col("_value")), "inner" if kept else "left")
        first = (waiting.where(F.col("_last").isNull() | (F.col("arrived") > F.col("_last") + span))
                 .groupBy("value").agg(F.min("arrived").alias("arrived")).persist())
        kept.append(first)
        if first.isEmpty():
            return kept
        last = first


def start_dedup_within(records: DataFrame, out_dir: str, checkpoint: str, horizon: str = "48 hours",
                       available_now: bool = True, interval: str = "5 seconds") -> StreamingQuery:
    """Land each message unless a copy was kept up to ``horizon`` earlier, by topic append time.

    The next copy after that is kept and starts anew.  Records are taken in
    order of their append time; one that comes later than that is dropped if
    a younger copy was kept.  Read the result with :func:`read_kept`.
    """
    span = F.expr(f"INTERVAL {horizon}")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        arrivals = batch.select("value", F.col("timestamp").alias("arrived")).distinct().persist()
        earliest = F.lit(arrivals.agg(F.min("arrived")).first()[0]).cast("timestamp")
        last = arrivals.limit(0)
        if batch_id:
            last = (batch.sparkSession.read.schema(KEPT_SCHEMA).parquet(out_dir)
                    .where((F.col("batch") < batch_id) & (F.col("day") >= F.to_date(earliest - span))
                           & (F.col("arrived") >= earliest - span))
                    .groupBy("value").agg(F.max("arrived").alias("arrived")))
        parts = kept_after(arrivals, last, horizon)
        kept = landed_rows(reduce(DataFrame.unionByName, parts), keep=("arrived", "value"))
        (kept.withColumn("day", F.to_date("arrived")).write.mode("overwrite").partitionBy("day")
         .parquet(f"{out_dir}/batch={batch_id}"))
        for part in (arrivals, *parts):
            part.unpersist()

    writer = records.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    return with_trigger(writer, available_now, interval).start()


def read_kept(spark: SparkSession, out_dir: str) -> DataFrame:
    """The landed messages with the time at which each ``arrived``."""
    return spark.read.schema(KEPT_SCHEMA).parquet(out_dir).select(
        "arrived", "id", "wiki", "timestamp", "bot", "date", "hour")
