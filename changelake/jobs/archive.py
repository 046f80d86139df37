"""Jobs over the archive of raw change events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changelake import session as S
from changelake.jobs.ranking import publish_rankings_to_fresh_table
from changelake.plans import archive_reports as A
from changelake.sinks import topic as T
from changelake.tables import read_table


def archive_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "change_events")


def domain_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of the archive each host holds, and whether ingest keeps it."""
    return A.domain_mix(archive_of(spark, tables_dir))


def backfill_messages_from_archive(spark: SparkSession, tables_dir: str,
                                   topic: str = "wiki", servers: str | None = None,
                                   records_dir: str | None = None) -> DataFrame:
    """Rebuild the topic's messages from the archive and publish them to the topic.

    Returns the messages as read back from the topic.  Without ``servers``
    the topic is a folder of record-shaped Parquet files (``records_dir`` or
    a fresh folder under the shared root).
    """
    S.use_utc(spark)
    messages = A.archive_messages(archive_of(spark, tables_dir))
    target = records_dir or (None if servers else S.fresh_dir(spark, "topic"))
    T.publish_messages(messages, topic, servers=servers, records_dir=target)
    if servers:
        return messages
    return T.read_published_messages(spark, target, topic)


def archive_hourly_top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly top-ten rankings rebuilt from the archive, published per hour partition."""
    S.use_utc(spark)
    return publish_rankings_to_fresh_table(spark, A.archive_hourly_top_k(archive_of(spark, tables_dir)))


def change_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes per wiki, day and change type, from the archive."""
    S.use_utc(spark)
    return A.change_type_counts(archive_of(spark, tables_dir))


def bytes_changed_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net bytes added or removed per wiki and hour, from page lengths before and after."""
    S.use_utc(spark)
    return A.bytes_changed_hourly(archive_of(spark, tables_dir))


def top_titles_per_wiki(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each wiki's ten most changed titles per day (ties included)."""
    S.use_utc(spark)
    return A.top_titles_per_wiki(archive_of(spark, tables_dir))


def top_editors_per_wiki(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each wiki's ten most active editors per day (ties included), with a bot flag."""
    S.use_utc(spark)
    return A.top_editors_per_wiki(archive_of(spark, tables_dir))


def approx_distinct_editors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct editors per wiki and day (HyperLogLog++, about 1% error)."""
    S.use_utc(spark)
    return A.approx_distinct_editors(archive_of(spark, tables_dir))


def editor_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each editor's changes on a wiki cut into sessions at pauses over thirty minutes."""
    S.use_utc(spark)
    return A.editor_sessions(archive_of(spark, tables_dir))


def editor_hourly_rate_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours in which an editor's change rate jumps far above their own history."""
    S.use_utc(spark)
    return A.editor_hourly_rate_outliers(archive_of(spark, tables_dir))


def wiki_editor_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far every two wikis share their editors."""
    return A.wiki_editor_overlap(archive_of(spark, tables_dir))
