"""Jobs over the archive of page changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changelake import session as S
from changelake.plans import page_history as P
from changelake.streaming.page_watch import CHANGE_SCHEMA, read_bursts, start_page_watch
from changelake.tables import read_table


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    S.use_utc(spark)
    return read_table(spark, tables_dir, "page_changes")


def revert_pairs(spark: SparkSession, tables_dir: str, window: int = 600) -> DataFrame:
    """Changes that restore a page's earlier length within ``window`` seconds of another editor's change."""
    return P.revert_pairs(page_archive(spark, tables_dir), window)


def archive_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change numbers missing from the archive per wiki and hour."""
    return P.archive_gap_report(page_archive(spark, tables_dir))


def wiki_size_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each wiki's known pages and their total length at the end of every day."""
    return P.wiki_size_daily(page_archive(spark, tables_dir))


def co_edited_titles(spark: SparkSession, tables_dir: str, least: int = 3) -> DataFrame:
    """Pages that people often change in the same sitting."""
    return P.co_edited_titles(page_archive(spark, tables_dir), least)


def editor_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of each day's new editors return on each later day."""
    S.use_utc(spark)
    return P.editor_retention(read_table(spark, tables_dir, "change_events"))


def breaking_pages(spark: SparkSession, tables_dir: str, window: int = 600, editors: int = 5) -> DataFrame:
    """Pages that many people edited within minutes, once the watch has seen all page changes."""
    S.use_utc(spark)
    changes = spark.readStream.schema(CHANGE_SCHEMA).option("pathGlobFilter", "page_changes.parquet").parquet(tables_dir)
    out = S.fresh_dir(spark, "page-watch")
    start_page_watch(changes, out, S.fresh_dir(spark, "checkpoint-page-watch"), window, editors,
                     available_now=True).awaitTermination()
    return read_bursts(spark, out, window)
