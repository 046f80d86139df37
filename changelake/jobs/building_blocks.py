"""Jobs that run one building block over the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changelake import session as S
from changelake.jobs.ranking import lake_of
from changelake.jobs.streams import record_stream
from changelake.jobs.topic import topic_records
from changelake.plans import building_blocks as B
from changelake.schemas import TOPIC_RECORD_COLUMNS, TOPIC_RECORD_SCHEMA
from changelake.tables import read_table


def lake_hour_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows of one lake hour."""
    return B.example_hour_rows(lake_of(spark, tables_dir))


def topic_stream_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscribe to topic ``wiki`` as a stream, keep every record until caught up, read them back."""
    out, cp = S.fresh_dir(spark, "records"), S.fresh_dir(spark, "checkpoint-scan")
    (record_stream(spark, tables_dir).writeStream.format("parquet").option("path", out)
     .option("checkpointLocation", cp).trigger(availableNow=True).start().awaitTermination())
    return spark.read.schema(TOPIC_RECORD_SCHEMA).parquet(out).select(*TOPIC_RECORD_COLUMNS)


def domain_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived events kept by the ingest domain rule."""
    return B.domain_filter(read_table(spark, tables_dir, "change_events"))


def record_to_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic records with key and value as text."""
    return B.record_to_text(topic_records(spark, tables_dir))


def count_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per wiki of the whole lake."""
    return B.count_by_key(lake_of(spark, tables_dir))


def sort_desc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wikis' counts in ranking order with their position."""
    return B.sort_desc(lake_of(spark, tables_dir))


def date_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event-time text, parts and partition keys of every topic message."""
    S.use_utc(spark)
    return B.date_parts(topic_records(spark, tables_dir))
