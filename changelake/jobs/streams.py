"""Streaming jobs run to completion over the records and frames of a jobs folder.

Each job starts its query with an ``availableNow`` trigger on a fresh
checkpoint, waits until everything that has arrived is processed, and
returns its output read back.  In production the same ``start_*`` calls
run with a processing-time trigger against Kafka.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changelake import session as S
from changelake.jobs.ranking import ranking_table_in
from changelake.sinks.lake import ROWS_PER_FILE
from changelake.sources.lake import read_lake
from changelake.sources.topic import partition_count, read_topic, stream_topic
from changelake.streaming import counts as SC
from changelake.streaming.dedup import read_kept, start_dedup_within
from changelake.streaming.landing import start_landing
from changelake.tables import stream_path, table_path

MESSAGE_TOPIC = "wiki"


def record_stream(spark: SparkSession, tables_dir: str, topic: str = MESSAGE_TOPIC) -> DataFrame:
    """The record table of a jobs folder, one file or a folder of them, as a topic stream."""
    return stream_topic(spark, topic, records_dir=stream_path(tables_dir, "topic_records"))


def land_stream_to_lake(spark: SparkSession, records: DataFrame, partitions: int,
                        rows_per_file: int = ROWS_PER_FILE) -> str:
    """Land the record stream of a topic with ``partitions`` in a new lake until caught up; returns the lake root.

    Record files are read by few tasks; clustering each micro-batch by hour
    spreads the lake writes over the cluster.
    """
    S.use_utc(spark)
    root = S.fresh_dir(spark, "lake")
    start_landing(records, root, S.fresh_dir(spark, "checkpoint-landing"), available_now=True,
                  rows_per_file=rows_per_file, partitions=partitions).awaitTermination()
    return root


def land_topic(spark: SparkSession, tables_dir: str) -> str:
    """Land the record table of a jobs folder in a new lake; returns the lake root."""
    retained = read_topic(spark, MESSAGE_TOPIC, records_path=table_path(tables_dir, "topic_records"))
    return land_stream_to_lake(spark, record_stream(spark, tables_dir), partition_count(retained))


def land_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every record of topic ``wiki`` in a new lake; return the lake read back."""
    return read_lake(spark, land_topic(spark, tables_dir))


def stream_hourly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running counts per event hour and wiki, once the whole record table has arrived."""
    S.use_utc(spark)
    log = S.fresh_dir(spark, "count-log")
    SC.start_hourly_counts(record_stream(spark, tables_dir), log,
                           S.fresh_dir(spark, "checkpoint-counts")).awaitTermination()
    return SC.current_hourly_counts(spark, log)


def stream_hourly_top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each event hour's top ten wikis, maintained from the stream and published per hour."""
    S.use_utc(spark)
    table = ranking_table_in(spark, S.fresh_database(spark, "stream_ranking"))
    SC.start_hourly_counts(record_stream(spark, tables_dir), S.fresh_dir(spark, "count-log"),
                           S.fresh_dir(spark, "checkpoint-topk"), ranking_table=table).awaitTermination()
    return spark.table(table).select("wiki", "count", "date", "hour")


def stream_dedup_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct message of the stream landed once."""
    S.use_utc(spark)
    out = S.fresh_dir(spark, "dedup")
    SC.start_dedup(record_stream(spark, tables_dir), out,
                   S.fresh_dir(spark, "checkpoint-dedup")).awaitTermination()
    return spark.read.schema(
        "id string, wiki string, timestamp string, bot boolean, date string, hour string").parquet(out)


def stream_dedup_within_horizon(spark: SparkSession, tables_dir: str, horizon: str = "48 hours") -> DataFrame:
    """The stream's messages without copies that arrive within ``horizon`` of the kept one."""
    S.use_utc(spark)
    out = S.fresh_dir(spark, "dedup-horizon")
    start_dedup_within(record_stream(spark, tables_dir), out, S.fresh_dir(spark, "checkpoint-dedup-horizon"),
                       horizon).awaitTermination()
    return read_kept(spark, out)


def stream_watermarked_hourly_counts(spark: SparkSession, tables_dir: str,
                                     lateness: str = "2 hours") -> DataFrame:
    """Hourly counts per wiki from a stream that closes hours after ``lateness``.

    Messages dated after their arrival are listed in a folder of their own beside the counts.
    """
    S.use_utc(spark)
    SC.start_future_messages(record_stream(spark, tables_dir), S.fresh_dir(spark, "future-messages"),
                             S.fresh_dir(spark, "checkpoint-future")).awaitTermination()
    out = S.fresh_dir(spark, "watermarked")
    SC.start_watermarked_counts(record_stream(spark, tables_dir), out,
                                S.fresh_dir(spark, "checkpoint-watermarked"),
                                lateness=lateness).awaitTermination()
    return spark.read.schema("date string, hour string, wiki string, count bigint").parquet(out)
