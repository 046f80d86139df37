"""Reports over the message topic: offsets, arrival delays, quality, repeats.

Arrival time is the record timestamp (the topic's append time); event time
is the message's ``timestamp`` field when it is a signed 32-bit integer.
Hours are integer hour indexes of the event time, formatted after the
aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changelake.functions import hours as H
from changelake.functions.messages import with_event_time, with_message
from changelake.operators.topk import top_k_per_group
from changelake.plans.landing import DECODED_MESSAGES_SQL

MICROS = 1_000_000
RUN_DELAY_SECONDS = 2 * H.SECONDS_PER_HOUR


def topic_offset_gaps(records: DataFrame) -> DataFrame:
    """Per topic partition: records, offset range and the number of missing offsets."""
    agg = records.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"))
    return agg.withColumn("missing_offsets",
                          F.col("max_offset") - F.col("min_offset") + 1 - F.col("records"))


TOPIC_OFFSET_GAPS_SQL = """
SELECT topic, partition, count(*) AS records, min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(*) AS missing_offsets
FROM topic_records GROUP BY topic, partition
"""

TOPIC_BATCH_SCAN_SQL = """
SELECT key, value, topic, partition, "offset", timestamp, timestampType FROM topic_records WHERE topic = 'test-topic'
"""


def _timed_messages(records: DataFrame) -> DataFrame:
    """Records with an event time: ``_e`` epoch seconds, ``_h`` hour index, ``_us`` arrival micros."""
    return (with_event_time(records, "_e")
            .where(F.col("_e").isNotNull())
            .withColumn("_h", H.hour_index("_e"))
            .withColumn("_us", F.unix_micros("timestamp")))


def _hour_keys(idx: str = "_h") -> list:
    return [H.date_of_hour_index(idx).alias("date"), H.hour_of_hour_index(idx).alias("hour")]


def late_arrivals(records: DataFrame) -> DataFrame:
    """Per event hour: messages, those arriving at or after the hour's run, the largest delay."""
    t = _timed_messages(records)
    run_us = (F.col("_h") * H.SECONDS_PER_HOUR + RUN_DELAY_SECONDS) * MICROS
    delay_us = F.col("_us") - F.col("_e") * MICROS
    whole_seconds = (delay_us - F.pmod(delay_us, F.lit(MICROS))) / F.lit(MICROS)
    agg = t.groupBy("_h").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("_us") >= run_us, 1)).alias("late_messages"),
        F.max(whole_seconds.cast("bigint")).alias("max_delay_seconds"))
    return agg.select(*_hour_keys(), "messages", "late_messages", "max_delay_seconds")


LATE_ARRIVALS_SQL = DECODED_MESSAGES_SQL + """
SELECT strftime(to_timestamp(h * 3600), '%Y%m%d') AS date, strftime(to_timestamp(h * 3600), '%H') AS hour,
       count(*) AS messages,
       count(*) FILTER (WHERE epoch_us(timestamp) >= (h * 3600 + 7200) * 1000000) AS late_messages,
       max(floor((epoch_us(timestamp) - t * 1000000) / 1000000))::BIGINT AS max_delay_seconds
FROM (SELECT *, floor(t / 3600)::BIGINT AS h FROM d WHERE t IS NOT NULL) GROUP BY h
"""

# Accuracy of the quantile sketch: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def arrival_delay_quantiles(records: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per event hour: messages and the 0.5, 0.9 and 0.99 quantiles of arrival delay (seconds)."""
    t = _timed_messages(records).withColumn(
        "_delay", (F.col("_us") - F.col("_e") * MICROS).cast("double") / F.lit(float(MICROS)))
    agg = t.groupBy("_h").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("_delay", [0.5, 0.9, 0.99], accuracy).alias("_q"))
    return agg.select(*_hour_keys(), "n", F.col("_q")[0].alias("p50"),
                      F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def message_quality_report(records: DataFrame) -> DataFrame:
    """Per arrival date: records, non-objects, fields decoding to null, complete messages."""
    rows = with_message(records).select(F.to_date("timestamp").alias("_day"), "m")
    agg = rows.groupBy("_day").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(~F.col("m.is_object"), 1)).alias("not_object"),
        F.count(F.when(F.col("m.id").isNull(), 1)).alias("null_id"),
        F.count(F.when(F.col("m.wiki").isNull(), 1)).alias("null_wiki"),
        F.count(F.when(F.col("m.timestamp").isNull(), 1)).alias("null_timestamp"),
        F.count(F.when(F.col("m.bot").isNull(), 1)).alias("null_bot"),
        F.count(F.when(F.col("m.id").isNotNull() & F.col("m.wiki").isNotNull()
                       & F.col("m.timestamp").isNotNull() & F.col("m.bot").isNotNull(), 1)).alias("complete"))
    return agg.select(F.date_format("_day", H.DATE_FORMAT).alias("arrival_date"), "records",
                      "not_object", "null_id", "null_wiki", "null_timestamp", "null_bot", "complete")


MESSAGE_QUALITY_REPORT_SQL = DECODED_MESSAGES_SQL + """
SELECT strftime(timestamp, '%Y%m%d') AS arrival_date, count(*) AS records,
       count(*) FILTER (WHERE j IS NULL) AS not_object,
       count(*) FILTER (WHERE id IS NULL) AS null_id,
       count(*) FILTER (WHERE wiki IS NULL) AS null_wiki,
       count(*) FILTER (WHERE t IS NULL) AS null_timestamp,
       count(*) FILTER (WHERE bot IS NULL) AS null_bot,
       count(*) FILTER (WHERE id IS NOT NULL AND wiki IS NOT NULL AND t IS NOT NULL AND bot IS NOT NULL) AS complete
FROM d GROUP BY ALL
"""


def first_copies(records: DataFrame) -> DataFrame:
    """One record per distinct value: the earliest timestamp, then partition, then offset.

    A min over a struct is an ordinary aggregate, so the copies of a
    message repeated many times fold map-side before the shuffle.
    """
    return (records.groupBy("value")
            .agg(F.min(F.struct("timestamp", "partition", "offset")).alias("_first"))
            .select("value", "_first.partition", "_first.offset"))


def dedup_messages(records: DataFrame) -> DataFrame:
    """The first copy of each distinct message, decoded into lake columns."""
    first = first_copies(records)
    return with_message(first).select(
        "partition", "offset", "m.id", "m.wiki",
        H.epoch_to_text("m.timestamp").alias("timestamp"), "m.bot",
        H.date_key("m.timestamp").alias("date"), H.hour_key("m.timestamp").alias("hour"))


DEDUP_MESSAGES_SQL = DECODED_MESSAGES_SQL + """
SELECT partition, "offset", id, wiki, strftime(to_timestamp(t), '%Y-%m-%d %H:%M:%S') AS timestamp, bot,
       strftime(to_timestamp(t), '%Y%m%d') AS date, strftime(to_timestamp(t), '%H') AS hour
FROM d QUALIFY row_number() OVER (PARTITION BY value ORDER BY timestamp, partition, "offset") = 1
"""


def rerank_late_hours(records: DataFrame, k: int = 10) -> DataFrame:
    """Top-k wikis of every event hour that received a message at or after its run time."""
    t = (with_message(records).select("m.wiki", F.col("m.timestamp").alias("_e"),
                                      F.unix_micros("timestamp").alias("_us"))
         .where(F.col("_e").isNotNull())
         .withColumn("_h", H.hour_index("_e")))
    counts = t.groupBy("_h", "wiki").agg(F.count(F.lit(1)).alias("count"),
                                         F.max("_us").alias("_latest"))
    run_us = (F.col("_h") * H.SECONDS_PER_HOUR + RUN_DELAY_SECONDS) * MICROS
    stale = (counts.withColumn("_hour_latest", F.max("_latest").over(Window.partitionBy("_h")))
             .where(F.col("_hour_latest") >= run_us))
    top = top_k_per_group(stale, ["_h"], "wiki", k=k)
    return top.select("wiki", "count", *_hour_keys())


RERANK_LATE_HOURS_SQL = DECODED_MESSAGES_SQL + """
, c AS (
  SELECT floor(t / 3600)::BIGINT AS h, wiki, count(*) AS count, max(epoch_us(timestamp)) AS latest
  FROM d WHERE t IS NOT NULL GROUP BY ALL),
s AS (SELECT *, max(latest) OVER (PARTITION BY h) AS hl FROM c)
SELECT wiki, count, strftime(to_timestamp(h * 3600), '%Y%m%d') AS date, strftime(to_timestamp(h * 3600), '%H') AS hour
FROM (SELECT *, row_number() OVER (PARTITION BY h ORDER BY count DESC, wiki ASC NULLS LAST) AS rn
      FROM s WHERE hl >= (h * 3600 + 7200) * 1000000)
WHERE rn <= 10
"""
