"""Publishing messages to the topic.

Messages are encoded as UTF-8 JSON of their four fields with nulls kept and
written without keys.  Through Kafka the broker assigns partitions and
offsets; the record-file form stands in for the broker and appends Parquet
rows with the record schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.functions.messages import encode_message
from changelake.schemas import MESSAGE_SCHEMA, TOPIC_RECORD_COLUMNS, TOPIC_RECORD_SCHEMA


def encoded(messages: DataFrame, lineage: str | None = None) -> DataFrame:
    """One keyless record value per message.

    With ``lineage`` (a column of the messages) the record carries a header
    of that name holding the column's text, e.g. the source frame id.
    """
    cols = [F.lit(None).cast("binary").alias("key"),
            encode_message("id", "wiki", "timestamp", "bot").alias("value")]
    if lineage:
        header = F.struct(F.lit(lineage).alias("key"),
                          F.col(lineage).cast("string").cast("binary").alias("value"))
        cols.append(F.array(header).alias("headers"))
    return messages.select(*cols)


# monotonically_increasing_id() counts a task's rows in its lower 33 bits.
_ROW_OF_TASK = (1 << 33) - 1


def as_records(values: DataFrame, topic: str, next_offsets: dict[int, int] | None = None) -> DataFrame:
    """Record-shaped rows for the file form of the topic.

    Each task appends to the partition of its number, from that partition's
    next offset on (0 where ``next_offsets`` has none) and without gaps.
    """
    extra = ["headers"] if "headers" in values.columns else []
    first = F.lit(0)
    if next_offsets:
        known = F.create_map(*(F.lit(v) for pair in next_offsets.items() for v in pair))
        first = F.coalesce(known[F.spark_partition_id()], first)
    return values.select(
        "key", "value", F.lit(topic).alias("topic"),
        F.spark_partition_id().alias("partition"),
        (first + F.monotonically_increasing_id().bitwiseAND(F.lit(_ROW_OF_TASK))).cast("bigint").alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"), *extra)


def publish_messages(messages: DataFrame, topic: str, servers: str | None = None,
                     records_dir: str | None = None, lineage: str | None = None,
                     mode: str = "append", next_offsets: dict[int, int] | None = None) -> None:
    """Write the messages to ``topic`` (Kafka when ``servers`` is given).

    The record-file form continues each partition at ``next_offsets``.
    """
    values = encoded(messages, lineage)
    if servers:
        (values.write.format("kafka").option("kafka.bootstrap.servers", servers)
         .option("topic", topic).save())
        return
    if records_dir is None:
        raise ValueError("give either servers or records_dir")
    as_records(values, topic, next_offsets).write.mode(mode).parquet(records_dir)


def offsets_after(spark: SparkSession, records_dir: str) -> dict[int, int]:
    """The next offset of each partition in ``records_dir``: one row a partition comes to the driver."""
    ends = spark.read.schema(TOPIC_RECORD_SCHEMA).parquet(records_dir).groupBy("partition").agg(F.max("offset"))
    return {partition: last + 1 for partition, last in ends.collect()}


def read_published_messages(spark: SparkSession, records_dir: str, topic: str) -> DataFrame:
    """Messages read back from record files and parsed with the message schema."""
    recs = spark.read.schema(TOPIC_RECORD_SCHEMA).parquet(records_dir).select(*TOPIC_RECORD_COLUMNS) \
        .where(F.col("topic") == F.lit(topic))
    return recs.select(F.from_json(F.col("value").cast("string"), MESSAGE_SCHEMA).alias("m")) \
        .select("m.*")
