"""Hourly ranking jobs over the lake: publish, catch up, backfill and audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake import session as S
from changelake.functions import hours as H
from changelake.plans import ranking as R
from changelake.sinks import catalog as C
from changelake.sinks.export import export_tsv
from changelake.sources.lake import read_lake
from changelake.tables import read_table, table_path

# A run argument as the hourly scheduler passes it; this one ranks
# 2025-03-12 16:00-16:59.
EXAMPLE_RUN_TS = "2025-03-12T17:00:00+00:00"

RANKING_TABLE = "wiki"


class MissingHourError(RuntimeError):
    """The lake holds no rows for the hour a run asked to rank."""


def lake_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_lake(spark, table_path(tables_dir, "lake_changes"))


def ranking_table_in(spark: SparkSession, database: str, table: str = RANKING_TABLE,
                     location: str | None = None) -> str:
    """Declare the partitioned ranking table in ``database`` if absent; return its name."""
    name = f"{database}.{table}"
    C.declare_ranking_table(spark, name, location or S.fresh_dir(spark, "ranking"))
    return name


def publish_hourly_ranking(spark: SparkSession, lake: DataFrame, execution_ts: str,
                           database: str = "default", table: str = RANKING_TABLE,
                           location: str | None = None, k: int = 10,
                           show: bool = True, mode: str = "partition") -> DataFrame:
    """The hourly job: rank the hour before ``execution_ts`` and publish it.

    In ``partition`` mode the ranked hour replaces only its own partition of
    the ranking table and every other hour's history stays.  In ``replace``
    mode the whole table is replaced by the new rows (a table overwrite, which
    keeps only the last published hour).  The hour's ranking (at most k
    rows) is computed once and cached for the emptiness check, the display
    and the write; an hour with no lake rows raises :class:`MissingHourError`
    and leaves the table untouched.  The published rows are returned as read
    back from the table.
    """
    if mode not in ("partition", "replace"):
        raise ValueError(f"unknown publish mode {mode!r}")
    S.use_utc(spark)
    date, hour = H.previous_hour_keys(spark, execution_ts)
    C.use_database(spark, database)
    name = ranking_table_in(spark, database, table, location) if mode == "partition" \
        else f"{database}.{table}"
    ranking = R.hour_ranking(lake, date, hour, k).persist()
    try:
        if ranking.isEmpty():
            raise MissingHourError(f"no lake rows for date={date} hour={hour}")
        if show:
            ranking.show(truncate=False)
        if mode == "replace":
            C.replace_table(ranking, name)
        else:
            C.publish_hour(spark, ranking, name, date, hour)
    finally:
        ranking.unpersist()
    return (spark.table(name).where((F.col("date") == date) & (F.col("hour") == hour))
            .select("wiki", "count", "date", "hour"))


def hourly_top_k(spark: SparkSession, tables_dir: str, execution_ts: str = EXAMPLE_RUN_TS) -> DataFrame:
    """Publish the ten wikis with the most landed changes in the hour before the run."""
    return publish_hourly_ranking(spark, lake_of(spark, tables_dir), execution_ts)


def publish_hour_range(spark: SparkSession, lake: DataFrame, table: str,
                       start: str | None = None, end: str | None = None, k: int = 10) -> DataFrame:
    """Rank every lake hour in ``[start, end)`` and replace those hours' partitions."""
    S.use_utc(spark)
    rankings = R.rank_hours(lake, start, end, k)
    C.publish_partitions(spark, rankings, table)
    return rankings


def hourly_top_k_range(spark: SparkSession, tables_dir: str, start: str | None = None,
                       end: str | None = None) -> DataFrame:
    """Catch up: rank every lake hour in ``[start, end)`` and publish each hour's partition.

    Open bounds take every hour of the lake.  Returns the published table,
    read back from the catalog.
    """
    S.use_utc(spark)
    db = S.fresh_database(spark, "ranking")
    name = ranking_table_in(spark, db)
    publish_hour_range(spark, lake_of(spark, tables_dir), name, start, end)
    return spark.table(name).select("wiki", "count", "date", "hour")


def daily_top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten wikis with the most landed changes of every lake date."""
    S.use_utc(spark)
    return R.daily_top_k(lake_of(spark, tables_dir))


def hourly_top_k_humans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each hour's top ten wikis by changes not flagged as bot edits."""
    S.use_utc(spark)
    return R.hourly_top_k_humans(lake_of(spark, tables_dir))


def hourly_top_k_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each hour's leading wikis with their share of the hour's changes."""
    S.use_utc(spark)
    return R.hourly_top_k_share(lake_of(spark, tables_dir))


def hourly_rank_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each hour's leading wikis with their count and rank one hour earlier."""
    S.use_utc(spark)
    return R.hourly_rank_changes(lake_of(spark, tables_dir))


def published_rankings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ranking_history")


def ranking_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lake hours that have data but no published ranking."""
    S.use_utc(spark)
    return R.ranking_gaps(lake_of(spark, tables_dir), published_rankings(spark, tables_dir))


def ranking_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published rankings compared with a fresh count from the lake."""
    S.use_utc(spark)
    return R.ranking_drift(lake_of(spark, tables_dir), published_rankings(spark, tables_dir))


def run_hour_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every scheduler run's ranked date and hour, or why it cannot be read."""
    S.use_utc(spark)
    return R.resolve_runs(read_table(spark, tables_dir, "run_requests"))


def scheduled_ranking_runs(spark: SparkSession, tables_dir: str, failed_runs_dir: str | None = None) -> DataFrame:
    """The ranking of every readable scheduler run; failed runs are written out with their reason.

    All failed runs go to ``failed_runs_dir`` as tab-separated text (by
    default a new folder under the shared root).  Only the lake hours the
    runs ask for are read.
    """
    S.use_utc(spark)
    runs = read_table(spark, tables_dir, "run_requests")
    failed = R.resolve_runs(runs).where("error IS NOT NULL").select("run_id", "error")
    export_tsv(failed, failed_runs_dir or S.fresh_dir(spark, "failed-runs"))
    return R.scheduled_rankings(runs, lake_of(spark, tables_dir))


def backfill_missing_hours(spark: SparkSession, lake: DataFrame, table: str) -> DataFrame:
    """Publish the rankings of lake hours the table lacks; published hours stay as they are.

    Running it again finds no missing hour and writes nothing.
    """
    S.use_utc(spark)
    missing = R.missing_hour_rankings(lake, spark.table(table))
    C.publish_partitions(spark, missing, table)
    return spark.table(table).select("wiki", "count", "date", "hour")


def ranking_sql_of(spark: SparkSession, table: str, date: str, hour: str) -> DataFrame:
    """The published ranking of one hour, with date and hour bound as parameters."""
    return C.read_ranking_hour(spark, table, date, hour)


# An hour the dashboard shows by default: 2025-03-03 22:00-22:59.
EXAMPLE_CHART_HOUR = ("20250303", "22")


def ranking_sql(spark: SparkSession, tables_dir: str, date: str = EXAMPLE_CHART_HOUR[0],
                hour: str = EXAMPLE_CHART_HOUR[1]) -> DataFrame:
    """The dashboard query over the published ranking of a jobs folder.

    The folder's published ranking is named ``ranking_history`` in the
    session for the query; date and hour are bound as parameters.
    """
    published_rankings(spark, tables_dir).createOrReplaceTempView("ranking_history")
    return ranking_sql_of(spark, "ranking_history", date, hour)


def approx_hourly_top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each lake hour's heaviest wikis estimated from bounded-memory sketches."""
    S.use_utc(spark)
    return R.approx_hourly_top_k(lake_of(spark, tables_dir))


def publish_rankings_to_fresh_table(spark: SparkSession, rankings: DataFrame) -> DataFrame:
    """Publish rankings per hour partition into a new ranking table; return the table."""
    db = S.fresh_database(spark, "ranking")
    name = ranking_table_in(spark, db)
    C.publish_partitions(spark, rankings, name)
    return spark.table(name).select("wiki", "count", "date", "hour")
