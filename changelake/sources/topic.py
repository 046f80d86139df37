"""Reading the message topic, in one batch or as a stream.

With ``servers`` the topic is read through Spark's Kafka source.  Without,
it is a folder (or file) of record-shaped Parquet rows with the Kafka
record schema, which is how topic extracts are kept and how the jobs are
tested where no broker runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.schemas import (TOPIC_RECORD_COLUMNS, TOPIC_RECORD_SCHEMA,
                                TOPIC_RECORD_WITH_HEADERS_SCHEMA)

DEFAULT_GROUP_ID = "wiki_group"


def read_topic(spark: SparkSession, topic: str, servers: str | None = None,
               records_path: str | None = None, starting_offsets: str = "earliest",
               ending_offsets: str = "latest", fail_on_data_loss: bool = False,
               headers: bool = False) -> DataFrame:
    """Every retained record of ``topic`` from the earliest to the latest offset.

    Lost offsets (retention, compaction) are tolerated unless
    ``fail_on_data_loss`` is set.  With ``headers`` the record headers come
    along as an eighth column.
    """
    if servers:
        return (spark.read.format("kafka")
                .option("includeHeaders", str(headers).lower())
                .option("kafka.bootstrap.servers", servers)
                .option("subscribe", topic)
                .option("startingOffsets", starting_offsets)
                .option("endingOffsets", ending_offsets)
                .option("failOnDataLoss", str(fail_on_data_loss).lower())
                .load())
    if records_path is None:
        raise ValueError("give either servers or records_path")
    schema = TOPIC_RECORD_WITH_HEADERS_SCHEMA if headers else TOPIC_RECORD_SCHEMA
    columns = TOPIC_RECORD_COLUMNS + (["headers"] if headers else [])
    return (spark.read.schema(schema).parquet(records_path).select(*columns)
            .where(F.col("topic") == F.lit(topic)))


def partition_count(records: DataFrame) -> int:
    """How many partitions the topic of ``records`` has, going by the largest partition number."""
    return 1 + (records.agg(F.max("partition")).first()[0] or 0)


def stream_topic(spark: SparkSession, topic: str, servers: str | None = None,
                 records_dir: str | None = None, glob: str | None = None,
                 starting_offsets: str = "latest", group_id: str = DEFAULT_GROUP_ID,
                 max_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to ``topic`` as a stream with a fixed consumer group.

    For record files, ``records_dir`` is watched for new files (``glob``
    narrows which); ``max_per_trigger`` bounds files or offsets per batch.
    """
    if servers:
        reader = (spark.readStream.format("kafka")
                  .option("kafka.bootstrap.servers", servers)
                  .option("subscribe", topic)
                  .option("startingOffsets", starting_offsets)
                  .option("kafka.group.id", group_id)
                  .option("failOnDataLoss", "false"))
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_per_trigger))
        return reader.load()
    if records_dir is None:
        raise ValueError("give either servers or records_dir")
    reader = spark.readStream.schema(TOPIC_RECORD_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_per_trigger))
    return (reader.parquet(records_dir).select(*TOPIC_RECORD_COLUMNS)
            .where(F.col("topic") == F.lit(topic)))
