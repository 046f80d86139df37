"""Ingest jobs: captured feed frames to the topic, and the whole flow to rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake import session as S
from changelake.jobs.ranking import publish_rankings_to_fresh_table
from changelake.jobs.streams import land_stream_to_lake
from changelake.plans import captures as E
from changelake.plans import ingest as I
from changelake.plans.ranking import rank_hours
from changelake.sinks.topic import offsets_after, publish_messages
from changelake.sources.feed import stream_frames
from changelake.sources.lake import read_lake
from changelake.sources.topic import partition_count, read_topic, stream_topic
from changelake.streaming.ingest import start_ingest
from changelake.tables import read_table, stream_path, table_path

MESSAGE_TOPIC = "wiki"


def frames_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_frames")


def run_ingest(spark: SparkSession, frames: DataFrame, topic: str = MESSAGE_TOPIC,
               records_dir: str | None = None, quarantine_dir: str | None = None,
               checkpoint: str | None = None) -> tuple[str, str]:
    """Ingest a frame stream until caught up; returns (records folder, quarantine folder)."""
    records = records_dir or S.fresh_dir(spark, "topic")
    quarantine = quarantine_dir or S.fresh_dir(spark, "quarantine")
    cp = checkpoint or S.fresh_dir(spark, "checkpoint-ingest")
    start_ingest(frames, topic, cp, quarantine, records_dir=records).awaitTermination()
    return records, quarantine


def published_with_lineage(spark: SparkSession, records_dir: str, topic: str = MESSAGE_TOPIC) -> DataFrame:
    """Messages read back from the topic with the frame id from their lineage header."""
    recs = read_topic(spark, topic, records_path=records_dir, headers=True)
    m = F.from_json(F.col("value").cast("string"),
                    "id bigint, wiki string, timestamp bigint, bot boolean")
    frame_id = F.filter("headers", lambda h: h["key"] == F.lit("frame_id"))[0]["value"]
    return recs.select(frame_id.cast("string").cast("bigint").alias("frame_id"), m.alias("m")) \
        .select("frame_id", "m.id", "m.wiki", "m.timestamp", "m.bot")


def ingest_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the captured frames into topic ``wiki``; return the published messages."""
    S.use_utc(spark)
    frames = stream_frames(spark, stream_path(tables_dir, "feed_frames"))
    records, _ = run_ingest(spark, frames)
    return published_with_lineage(spark, records)


def ingest_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captured payloads the ingest cannot read, with the reason."""
    return I.ingest_rejects(frames_of(spark, tables_dir))


def feed_capture_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per capture file: frames, payloads, rejects, kept messages and time covered."""
    return I.feed_capture_stats(frames_of(spark, tables_dir))


def feed_to_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole flow: frames to topic (rejects quarantined), topic to lake, lake to rankings."""
    S.use_utc(spark)
    frames = stream_frames(spark, stream_path(tables_dir, "feed_frames"))
    records, _ = run_ingest(spark, frames)
    partitions = partition_count(read_topic(spark, MESSAGE_TOPIC, records_path=records))
    lake_root = land_stream_to_lake(spark, stream_topic(spark, MESSAGE_TOPIC, records_dir=records), partitions)
    return publish_rankings_to_fresh_table(spark, rank_hours(read_lake(spark, lake_root)))


def archive_captures(spark: SparkSession, tables_dir: str, table: str | None = None,
                     quarantine_dir: str | None = None) -> DataFrame:
    """Build the event archive from the captured frames; quarantine unreadable payloads with their frame.

    The archive is written as ``table`` (by default in a new database) and read back from it.
    """
    S.use_utc(spark)
    events = E.captured_events(frames_of(spark, tables_dir))
    (events.where("meta_id IS NULL").select("frame_id", "payload")
     .write.parquet(quarantine_dir or S.fresh_dir(spark, "archive-quarantine")))
    name = table or f"{S.fresh_database(spark, 'archive')}.change_events"
    E.first_captures(events).write.saveAsTable(name)
    return spark.table(name)


def ingest_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per capture and minute: the delay between a frame's receipt and its message's append to the topic."""
    S.use_utc(spark)
    records = read_topic(spark, MESSAGE_TOPIC, records_path=table_path(tables_dir, "ingest_records"))
    return E.ingest_lag(frames_of(spark, tables_dir), records)


def resend_missed(spark: SparkSession, frames: DataFrame, records_dir: str, topic: str = MESSAGE_TOPIC) -> DataFrame:
    """Append the captured messages that the topic lacks; return them.  A second run finds none."""
    missed = E.missed_messages(frames, read_topic(spark, topic, records_path=records_dir))
    chosen = S.fresh_dir(spark, "missed-messages")
    missed.write.parquet(chosen)
    missed = spark.read.schema(missed.schema).parquet(chosen)
    publish_messages(missed, topic, records_dir=records_dir, next_offsets=offsets_after(spark, records_dir))
    return missed
