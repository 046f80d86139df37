"""Running hourly counts, rankings, deduplication and watermarked counts.

Running counts per (event hour, wiki) live in the streaming state store and
are checkpointed.  Each batch emits the counts it changed (update mode).
For every event day it touches, it writes a new version of that day's counts,
made from the version before and its own changes.  An index written last
names the current version of each day.  A batch therefore reads one version
of the days it touches, however many batches came before; a replayed one
starts from the same index and writes the same version again; and readers
never see a half-written day.  Old versions stay until they are deleted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changelake.functions import hours as H
from changelake.functions.messages import with_message
from changelake.operators.topk import top_k_per_group
from changelake.plans.landing import landed_rows
from changelake.sinks.catalog import publish_partitions
from changelake.streaming import with_trigger

COUNT_SCHEMA = "wiki string, count bigint, h bigint"


def timed_messages(records: DataFrame) -> DataFrame:
    """Decoded messages with an event time: ``wiki`` and the hour index ``h``."""
    return (with_message(records).where(F.col("m.timestamp").isNotNull())
            .select(F.col("m.wiki").alias("wiki"), H.hour_index("m.timestamp").alias("h")))


def running_counts(records: DataFrame) -> DataFrame:
    return timed_messages(records).groupBy("h", "wiki").agg(F.count(F.lit(1)).alias("count"))


def _index_dir(counts_dir: str, version: int) -> str:
    return f"{counts_dir}/index/version={version}"


def read_days(spark: SparkSession, counts_dir: str, versions: dict[int, int]) -> DataFrame:
    """Counts ``(wiki, count, h)`` of the given days, each in the given version."""
    paths = [f"{counts_dir}/days/version={v}/d={d}" for d, v in versions.items()]
    reader = spark.read.schema(COUNT_SCHEMA)
    return reader.parquet(*paths) if paths else spark.createDataFrame([], COUNT_SCHEMA)


def write_changed_days(changes: DataFrame, counts_dir: str, version: int) -> DataFrame:
    """Write the days that ``changes`` touch as ``version``; return their counts.

    Event times are signed 32-bit seconds, so there are at most 49,711 days:
    the index fits in the driver.  Counts only grow, so the larger one is current.
    """
    spark = changes.sparkSession
    day = F.floor(F.col("h") / 24).cast("bigint").alias("d")
    touched = [r.d for r in changes.select(day).distinct().collect()]
    index = {} if version == 0 else {r.d: r.version for r in spark.read.schema("d bigint, version bigint").parquet(
        _index_dir(counts_dir, version - 1)).collect()}
    before = read_days(spark, counts_dir, {d: index[d] for d in touched if d in index})
    merged = (before.unionByName(changes.select("wiki", "count", "h"))
              .groupBy("h", "wiki").agg(F.max("count").alias("count")))
    (merged.select("wiki", "count", "h", day).repartition(spark.sparkContext.defaultParallelism, "d")
     .write.mode("overwrite").partitionBy("d").parquet(f"{counts_dir}/days/version={version}"))
    index |= dict.fromkeys(touched, version)
    (spark.createDataFrame(list(index.items()), "d bigint, version bigint").coalesce(1)
     .write.mode("overwrite").parquet(_index_dir(counts_dir, version)))
    return read_days(spark, counts_dir, dict.fromkeys(touched, version))


def read_counts(spark: SparkSession, counts_dir: str) -> DataFrame:
    """Current counts ``(wiki, count, h)`` of all days."""
    index = spark.read.schema("d bigint, version bigint").parquet(f"{counts_dir}/index")
    return read_days(spark, counts_dir, {r.d: r.v for r in index.groupBy("d").agg(F.max("version").alias("v")).collect()})


def hour_keys(df: DataFrame) -> DataFrame:
    return df.withColumns({"date": H.date_of_hour_index("h"), "hour": H.hour_of_hour_index("h")})


def start_hourly_counts(records: DataFrame, counts_dir: str, checkpoint: str,
                        ranking_table: str | None = None, k: int = 10,
                        available_now: bool = True, interval: str = "5 seconds") -> StreamingQuery:
    """Keep running counts per event hour and wiki; with ``ranking_table``,
    also republish the top-k of every hour a batch touched."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            days = write_changed_days(batch, counts_dir, batch_id)
            if ranking_table is not None:
                current = days.join(batch.select("h").distinct(), "h", "left_semi")
                top = hour_keys(top_k_per_group(current, ["h"], "wiki", k=k))
                publish_partitions(batch.sparkSession, top, ranking_table)
        finally:
            batch.unpersist()

    writer = (running_counts(records).writeStream.outputMode("update")
              .foreachBatch(each_batch).option("checkpointLocation", checkpoint))
    return with_trigger(writer, available_now, interval).start()


def current_hourly_counts(spark: SparkSession, counts_dir: str) -> DataFrame:
    """The running counts as ``(date, hour, wiki, count)``."""
    return hour_keys(read_counts(spark, counts_dir)).select("date", "hour", "wiki", "count")


def start_dedup(records: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True,
                interval: str = "5 seconds") -> StreamingQuery:
    """Land each distinct message once; the file sink appends only first copies.

    Every seen value stays in the checkpointed state store, so a copy is
    dropped however late it comes, and the state grows with the number of
    distinct messages.  :func:`changelake.streaming.dedup.start_dedup_within`
    forgets messages after a while.
    """
    writer = (landed_rows(records.dropDuplicates(["value"])).writeStream.format("parquet").outputMode("append")
              .option("path", out_dir).option("checkpointLocation", checkpoint))
    return with_trigger(writer, available_now, interval).start()


# Messages dated later than this after their arrival have a wrong clock.
CLOCK_TOLERANCE = "1 hour"


def _dated_ahead(tolerance: str) -> Column:
    """Whether a message's event time lies further after its arrival than clocks may differ."""
    return F.timestamp_seconds("m.timestamp") > F.col("timestamp") + F.expr(f"INTERVAL {tolerance}")


def start_watermarked_counts(records: DataFrame, out_dir: str, checkpoint: str,
                             lateness: str = "2 hours", available_now: bool = True,
                             interval: str = "5 seconds", tolerance: str = CLOCK_TOLERANCE) -> StreamingQuery:
    """Count per event hour and wiki, closing each hour once the watermark passes it.

    Messages later than ``lateness`` behind the largest event time seen are
    dropped; an hour's row is written once, when the hour closes.  Messages
    dated more than ``tolerance`` after their arrival are left out, as one of
    them would move the watermark past all others; see :func:`start_future_messages`.
    """
    events = (with_message(records).where(F.col("m.timestamp").isNotNull() & ~_dated_ahead(tolerance))
              .select("m.wiki", F.timestamp_seconds("m.timestamp").alias("event_time")))
    counts = (events.withWatermark("event_time", lateness)
              .groupBy(F.window("event_time", "1 hour"), "wiki")
              .agg(F.count(F.lit(1)).alias("count")))
    out = counts.select(F.date_format("window.start", H.DATE_FORMAT).alias("date"),
                        F.date_format("window.start", H.HOUR_FORMAT).alias("hour"),
                        "wiki", "count")
    writer = (out.writeStream.format("parquet").outputMode("append")
              .option("path", out_dir).option("checkpointLocation", checkpoint))
    return with_trigger(writer, available_now, interval).start()


def start_future_messages(records: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True,
                          interval: str = "5 seconds", tolerance: str = CLOCK_TOLERANCE) -> StreamingQuery:
    """List the messages that the watermarked counts leave out for being dated after their arrival."""
    ahead = (with_message(records).where(F.col("m.timestamp").isNotNull() & _dated_ahead(tolerance))
             .select("partition", "offset", F.col("timestamp").alias("arrived"), "m.id", "m.wiki",
                     F.timestamp_seconds("m.timestamp").alias("event_time")))
    writer = (ahead.writeStream.format("parquet").outputMode("append")
              .option("path", out_dir).option("checkpointLocation", checkpoint))
    return with_trigger(writer, available_now, interval).start()
