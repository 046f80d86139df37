"""Single building blocks of the pipeline, each as its own plan over the input tables.

These expose one step at a time — an hour scan, the domain filter, record
text, counts per key, the sorted counts, the event-time parts — so each can
be inspected and checked on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changelake.functions import hours as H
from changelake.functions.feed import domain_kept
from changelake.functions.messages import value_text, with_event_time
from changelake.operators.topk import count_by
from changelake.sources.lake import lake_hour

# The lake hour the examples look at: 2025-03-12 16:00-16:59.
EXAMPLE_DATE, EXAMPLE_HOUR = "20250312", "16"


def example_hour_rows(lake: DataFrame) -> DataFrame:
    """One lake hour, read with partition filters."""
    return lake_hour(lake, EXAMPLE_DATE, EXAMPLE_HOUR)


LAKE_HOUR_SCAN_SQL = f"""
SELECT id, wiki, timestamp, bot, date, hour FROM lake_changes WHERE date = '{EXAMPLE_DATE}' AND hour = '{EXAMPLE_HOUR}'
"""


# A stream subscribed to topic wiki, once caught up, holds every record of it.
TOPIC_STREAM_SCAN_SQL = """
SELECT key, value, topic, partition, "offset", timestamp, timestampType FROM topic_records WHERE topic = 'wiki'
"""


def domain_filter(events: DataFrame) -> DataFrame:
    """Archived events whose host is an encyclopedia language edition."""
    return events.where(domain_kept("meta_domain")).select("meta_id", "meta_domain")


DOMAIN_FILTER_SQL = r"""
SELECT meta_id, meta_domain FROM change_events WHERE regexp_full_match(meta_domain, '[a-z]+\.wikipedia\.org')
"""


def record_to_text(records: DataFrame) -> DataFrame:
    """Record key and value bytes as text, with the record's position."""
    return records.select("partition", "offset", F.col("key").cast("string").alias("key"),
                          value_text("value").alias("value"))


RECORD_TO_TEXT_SQL = """
SELECT partition, "offset", decode(key) AS key, decode(value) AS value FROM topic_records WHERE topic = 'wiki'
"""


def count_by_key(lake: DataFrame) -> DataFrame:
    """Rows per wiki of the whole lake, every wiki, no limit."""
    return count_by(lake, ["wiki"])


COUNT_BY_KEY_SQL = """
SELECT wiki, count(*) AS count FROM lake_changes GROUP BY wiki
"""


def sort_desc(lake: DataFrame) -> DataFrame:
    """The wikis' counts in ranking order, with their position.

    Positions are built from the number of wikis with each higher count and
    the order among equals, so only the distinct counts, not the wikis, meet
    in one task.
    """
    counts = count_by_key(lake)
    higher = Window.orderBy(F.desc("count")).rowsBetween(Window.unboundedPreceding, -1)
    above = (counts.groupBy("count").agg(F.count(F.lit(1)).alias("wikis"))
             .select("count", F.coalesce(F.sum("wikis").over(higher), F.lit(0)).alias("above")))
    equals = Window.partitionBy("count").orderBy(F.asc_nulls_last("wiki"))
    return (counts.withColumn("place", F.row_number().over(equals)).join(above, "count")
            .select("wiki", "count", (F.col("above") + F.col("place")).cast("int").alias("position")))


SORT_DESC_SQL = """
SELECT wiki, count(*) AS count,
       CAST(row_number() OVER (ORDER BY count(*) DESC, wiki ASC NULLS LAST) AS INTEGER) AS position
FROM lake_changes GROUP BY wiki
"""


def date_parts(records: DataFrame) -> DataFrame:
    """Each message's event time as lake text and as year, month, day and hour parts and keys."""
    m = with_event_time(records, "e").select("partition", "offset", "e")
    ts = F.timestamp_seconds("e")
    return m.select("partition", "offset", H.epoch_to_text("e").alias("timestamp"),
                    F.year(ts).alias("year"), F.month(ts).alias("month"),
                    F.dayofmonth(ts).alias("day"), F.hour(ts).alias("hour_of_day"),
                    H.date_key("e").alias("date"), H.hour_key("e").alias("hour"))


DATE_PARTS_SQL = """
WITH r AS (SELECT partition, "offset", CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
                                  THEN decode(value)::JSON END AS j
           FROM topic_records WHERE topic = 'wiki'),
e AS (SELECT partition, "offset",
             CASE WHEN json_type(j, '$.timestamp') IN ('BIGINT', 'UBIGINT')
                   AND TRY_CAST(json_extract_string(j, '$.timestamp') AS HUGEINT) BETWEEN -2147483648 AND 2147483647
                  THEN to_timestamp(CAST(json_extract_string(j, '$.timestamp') AS BIGINT)) END AS t FROM r)
SELECT partition, "offset", strftime(t, '%Y-%m-%d %H:%M:%S') AS timestamp,
       CAST(year(t) AS INTEGER) AS year, CAST(month(t) AS INTEGER) AS month, CAST(day(t) AS INTEGER) AS day,
       CAST(hour(t) AS INTEGER) AS hour_of_day, strftime(t, '%Y%m%d') AS date, strftime(t, '%H') AS hour
FROM e
"""
