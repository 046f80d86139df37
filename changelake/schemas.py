"""Schemas of the datasets the jobs read and write."""

from pyspark.sql.types import (ArrayType, BinaryType, BooleanType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampType)

# The hourly lake, as landed: the event time as text plus its date and hour.
LAKE_SCHEMA = StructType([
    StructField("id", StringType()),
    StructField("wiki", StringType()),
    StructField("timestamp", StringType()),
    StructField("bot", BooleanType()),
    StructField("date", StringType()),
    StructField("hour", StringType()),
])
LAKE_COLUMNS = [f.name for f in LAKE_SCHEMA.fields]
LAKE_PARTITIONS = ["date", "hour"]

# A record of the message topic, as a topic reader returns it.
TOPIC_RECORD_SCHEMA = StructType([
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("timestampType", IntegerType()),
])

TOPIC_RECORD_COLUMNS = [f.name for f in TOPIC_RECORD_SCHEMA.fields]

# Record headers, as the Kafka source returns them with includeHeaders.
HEADERS_TYPE = ArrayType(StructType([StructField("key", StringType()),
                                     StructField("value", BinaryType())]))
TOPIC_RECORD_WITH_HEADERS_SCHEMA = StructType(
    TOPIC_RECORD_SCHEMA.fields + [StructField("headers", HEADERS_TYPE)])

# A captured feed frame: the text between blank lines of a capture file.
FEED_FRAME_SCHEMA = StructType([
    StructField("frame_id", LongType()),
    StructField("capture", StringType()),
    StructField("received_at", TimestampType()),
    StructField("frame", StringType()),
])

# The published ranking: one row per hour and kept wiki.
RANKING_SCHEMA = StructType([
    StructField("wiki", StringType()),
    StructField("count", LongType()),
    StructField("date", StringType()),
    StructField("hour", StringType()),
])
RANKING_COLUMNS = [f.name for f in RANKING_SCHEMA.fields]

# A change message as ingest publishes it.
MESSAGE_SCHEMA = StructType([
    StructField("id", LongType()),
    StructField("wiki", StringType()),
    StructField("timestamp", LongType()),
    StructField("bot", BooleanType()),
])
