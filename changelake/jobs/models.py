"""Model jobs: bot classifier, edition clusters and volume forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changelake import session as S
from changelake.functions.hours import parse_hour_bound
from changelake.jobs.ranking import lake_of
from changelake.plans import models as M
from changelake.tables import read_table


def bot_edit_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every archived change for being a bot edit; mark doubtful flags."""
    S.use_utc(spark)
    return M.bot_edit_classifier(read_table(spark, tables_dir, "change_events"),
                                 S.fresh_dir(spark, "bot-scores"))


def edition_activity_clusters(spark: SparkSession, tables_dir: str, k: int = 4) -> DataFrame:
    """Cluster wikis by their hour-of-day activity profile."""
    S.use_utc(spark)
    return M.edition_activity_clusters(lake_of(spark, tables_dir), k=k)


def hourly_volume_forecast(spark: SparkSession, tables_dir: str, end: str | None = None) -> DataFrame:
    """Forecast each wiki's counts for the 24 hours from ``end`` (default: after the lake's last hour)."""
    S.use_utc(spark)
    lake = lake_of(spark, tables_dir)
    end_idx = parse_hour_bound(end)
    if end_idx is None:
        last = M.latest_hour_index(lake)
        end_idx = 0 if last is None else last + 1
    return M.hourly_volume_forecast(lake, end_idx)
