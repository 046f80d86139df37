"""Jobs over the message topic: scans, offset checks, relanding and late hours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changelake import session as S
from changelake.jobs.ranking import publish_rankings_to_fresh_table
from changelake.plans import landing as L
from changelake.plans import topic_reports as T
from changelake.sinks.catalog import publish_partitions
from changelake.sinks.lake import clustered_by_offset, write_lake
from changelake.sources.lake import read_lake
from changelake.sources.topic import partition_count, read_topic
from changelake.tables import read_table, table_path

MESSAGE_TOPIC = "wiki"
SMOKE_TEST_TOPIC = "test-topic"


def topic_records(spark: SparkSession, tables_dir: str, topic: str = MESSAGE_TOPIC) -> DataFrame:
    """Every retained record of one topic, from the record table of a jobs folder."""
    return read_topic(spark, topic, records_path=table_path(tables_dir, "topic_records"))


def topic_batch_scan(spark: SparkSession, tables_dir: str, topic: str = SMOKE_TEST_TOPIC) -> DataFrame:
    """All retained records of ``topic`` in one batch, earliest to latest, gaps tolerated."""
    return topic_records(spark, tables_dir, topic)


def topic_offset_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: record count, offset range and missing offsets."""
    return T.topic_offset_gaps(read_table(spark, tables_dir, "topic_records",
                                          ["topic", "partition", "offset"]))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event hour: messages, those that arrived after the hour's ranking run, the largest delay."""
    S.use_utc(spark)
    return T.late_arrivals(topic_records(spark, tables_dir))


def arrival_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event hour: message count and the median, 90th and 99th percentile arrival delay."""
    S.use_utc(spark)
    return T.arrival_delay_quantiles(topic_records(spark, tables_dir))


def message_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival day: messages that fail to decode fully, by missing field."""
    S.use_utc(spark)
    return T.message_quality_report(topic_records(spark, tables_dir))


def dedup_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first copy of each distinct topic message, decoded into lake columns."""
    S.use_utc(spark)
    return T.dedup_messages(topic_records(spark, tables_dir))


def reland_from_topic(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Rebuild the lake in one batch from every retained record; return the new lake.

    A quiet hour ends up in one file and a busy one in several, so a rebuild
    needs no compaction pass afterwards.
    """
    S.use_utc(spark)
    root = lake_root or S.fresh_dir(spark, "lake")
    records = topic_records(spark, tables_dir)
    rows = L.landed_rows(records, keep=("partition", "offset"))
    write_lake(clustered_by_offset(rows, partition_count(records)), root)
    return read_lake(spark, root)


def republish_late_hours(spark: SparkSession, records: DataFrame, table: str, k: int = 10) -> DataFrame:
    """Replace the rankings of hours that received messages after their run in an existing table.

    All other hours keep their rows; running it again leaves the same table.
    """
    S.use_utc(spark)
    publish_partitions(spark, T.rerank_late_hours(records, k), table)
    return spark.table(table).select("wiki", "count", "date", "hour")


def rerank_late_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rerank the hours that received messages after their run; replace their partitions."""
    S.use_utc(spark)
    return publish_rankings_to_fresh_table(spark, T.rerank_late_hours(topic_records(spark, tables_dir)))
