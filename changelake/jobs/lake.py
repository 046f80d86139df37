"""Report jobs over the landed lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake import session as S
from changelake.functions import hours as H
from changelake.jobs.ranking import lake_of
from changelake.plans import lake_reports as L
from changelake.plans.compaction import compaction_layout
from changelake.sinks.lake import ROWS_PER_FILE, write_lake
from changelake.sources.lake import read_lake


def hourly_wiki_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed changes per wiki for every lake hour, with no limit."""
    S.use_utc(spark)
    return L.hourly_wiki_counts(lake_of(spark, tables_dir))


def hourly_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per lake hour: rows, bot rows, rows of unknown kind, wikis and rows without a wiki."""
    S.use_utc(spark)
    return L.hourly_volume(lake_of(spark, tables_dir))


def duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated rows in the lake per hour."""
    S.use_utc(spark)
    return L.duplicate_report(lake_of(spark, tables_dir))


def editions_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per wiki: volume, first and last event time and active hours."""
    S.use_utc(spark)
    return L.editions_summary(lake_of(spark, tables_dir))


def bot_share_by_wiki(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per wiki and day: how much of the landed volume comes from bots."""
    S.use_utc(spark)
    return L.bot_share_by_wiki(lake_of(spark, tables_dir))


def volume_anomalies(spark: SparkSession, tables_dir: str, start: str | None = None,
                     end: str | None = None) -> DataFrame:
    """Wiki hours far above their own previous day, within ``[start, end)`` (``yyyyMMddHH``).

    An open bound takes the lake's first hour or the hour after its last;
    finding it reads only the two partition columns and returns one row.
    """
    S.use_utc(spark)
    lake = lake_of(spark, tables_dir)
    lo, hi = H.parse_hour_bound(start), H.parse_hour_bound(end)
    if lo is None or hi is None:
        idx = H.hour_index_of_keys("date", "hour")
        row = lake.where(F.col("date").isNotNull() & F.col("hour").isNotNull()) \
            .agg(F.min(idx).alias("lo"), F.max(idx).alias("hi")).first()
        if row.lo is None:
            return L.volume_anomalies(lake.limit(0), 0, 0)
        lo = row.lo if lo is None else lo
        hi = row.hi + 1 if hi is None else hi
    return L.volume_anomalies(lake, lo, hi)


def compact_lake(spark: SparkSession, lake: DataFrame, new_root: str,
                 rows_per_file: int | None = None, table: str | None = None) -> DataFrame:
    """Rewrite ``lake`` into ``new_root`` with fewer files per hour, then switch readers.

    The old root is never modified, so no reader sees a half-rewritten
    partition; the new root becomes visible only when the write job has
    committed, and with ``table`` the catalog table is re-pointed to it in
    one metadata change.
    """
    write_lake(compaction_layout(lake, rows_per_file or ROWS_PER_FILE), new_root)
    if table:
        spark.sql(f"ALTER TABLE {table} SET LOCATION {S.sql_string(new_root)}")
    return read_lake(spark, new_root)


def lake_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact the lake into a new root; return the compacted lake read back."""
    S.use_utc(spark)
    return compact_lake(spark, lake_of(spark, tables_dir), S.fresh_dir(spark, "lake-compacted"))
