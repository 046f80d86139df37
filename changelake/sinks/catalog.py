"""Catalog statements and the published ranking table.

The ranking table is an external Parquet table partitioned by ``date`` and
``hour``.  Publishing replaces only the partitions of the hours being
published (dynamic partition overwrite), so the history of every other hour
stays; the ``replace`` mode instead swaps the whole table for the new rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from changelake.schemas import RANKING_COLUMNS
from changelake.session import PARTITIONED_WRITE, session_conf, sql_string

_DYNAMIC_OVERWRITE = {"spark.sql.sources.partitionOverwriteMode": "dynamic", **PARTITIONED_WRITE}


def quote(name: str) -> str:
    """Back-quote each part of a possibly qualified name."""
    return ".".join(f"`{part}`" for part in name.split("."))


def use_database(spark: SparkSession, database: str) -> None:
    spark.catalog.setCurrentDatabase(database)


def list_databases(spark: SparkSession) -> DataFrame:
    return spark.sql("SHOW DATABASES")


def list_tables(spark: SparkSession, database: str | None = None) -> DataFrame:
    return spark.sql(f"SHOW TABLES IN {quote(database)}" if database else "SHOW TABLES")


def declare_ranking_table(spark: SparkSession, table: str, location: str) -> None:
    """Declare the partitioned ranking table at ``location`` if it is absent."""
    spark.sql(f"""
        CREATE TABLE IF NOT EXISTS {quote(table)} (wiki STRING, count BIGINT, date STRING, hour STRING)
        USING parquet PARTITIONED BY (date, hour) LOCATION {sql_string(location)}""")


def recover_partitions(spark: SparkSession, table: str) -> None:
    """Register partition folders written to the table's location by other jobs."""
    spark.catalog.recoverPartitions(table)


def _temp_view(df: DataFrame) -> str:
    name = f"_publish_{uuid.uuid4().hex[:12]}"
    df.createOrReplaceTempView(name)
    return name


def writer_tasks(spark: SparkSession) -> int:
    """How many tasks write a partitioned result: one per core of the cluster."""
    return max(1, spark.sparkContext.defaultParallelism)


def publish_partitions(spark: SparkSession, rankings: DataFrame, table: str) -> None:
    """Replace the partitions of the hours present in ``rankings``; keep the rest.

    An hour with no rows in ``rankings`` is left untouched.  Rows are
    clustered by hour over a fixed number of writer tasks first: a catch-up
    over many hours writes one small file per hour, and without this the
    adaptive planner would fold the tiny ranking into a single task that
    writes every hour's file in turn.
    """
    clustered = rankings.select(*RANKING_COLUMNS).repartition(writer_tasks(spark), "date", "hour")
    view = _temp_view(clustered)
    try:
        with session_conf(spark, _DYNAMIC_OVERWRITE):
            spark.sql(f"INSERT OVERWRITE TABLE {quote(table)} PARTITION (date, hour) "
                      f"SELECT wiki, count, date, hour FROM {view}")
    finally:
        spark.catalog.dropTempView(view)


def publish_hour(spark: SparkSession, ranking: DataFrame, table: str, date: str, hour: str) -> None:
    """Replace one hour's partition with ``ranking`` (columns wiki, count)."""
    view = _temp_view(ranking.select("wiki", "count"))
    try:
        spark.sql(f"INSERT OVERWRITE TABLE {quote(table)} PARTITION (date = :d, hour = :h) "
                  f"SELECT wiki, count FROM {view}", args={"d": date, "h": hour})
    finally:
        spark.catalog.dropTempView(view)


def replace_table(rankings: DataFrame, table: str) -> None:
    """Replace the whole table with ``rankings``: only the rows just published remain."""
    rankings.select(*RANKING_COLUMNS).write.mode("overwrite").saveAsTable(table)


RANKING_HOUR_QUERY = "SELECT wiki, count FROM {table} WHERE date = :date AND hour = :hour"


def read_ranking_hour(spark: SparkSession, table: str, date: str, hour: str) -> DataFrame:
    """The published rows of one hour, with date and hour passed as values."""
    return spark.sql(RANKING_HOUR_QUERY.format(table=quote(table)), args={"date": date, "hour": hour})
