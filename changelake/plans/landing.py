"""Decoding topic records into lake rows.

The same stateless plan serves the landing stream and a one-batch reland
from the topic: each record of the topic becomes exactly one lake row, a
repeated message lands again, and an undecodable value lands as a row of
nulls under the null partition.  Late events land under their own event
hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelake.functions import hours as H
from changelake.functions.messages import with_message


def landed_rows(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Lake rows ``(id, wiki, timestamp, bot, date, hour)`` of topic records.

    Record columns named in ``keep`` follow, for writers that need a record's place.
    """
    m = with_message(records.select("value", *keep)).select("m.*", *(F.col(c).alias(f"_{c}") for c in keep))
    return m.select(
        "id", "wiki",
        H.epoch_to_text("timestamp").alias("timestamp"),
        "bot",
        H.date_key("timestamp").alias("date"),
        H.hour_key("timestamp").alias("hour"),
        *(F.col(f"_{c}").alias(c) for c in keep))


# The decoding rules of a message, in SQL: fields by exact name, id and wiki
# from a JSON string or number, the time only from a signed 32-bit integer,
# bot only from a JSON boolean, nulls for anything that is not one object.
DECODED_MESSAGES_SQL = """
WITH r AS (SELECT *, CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
                          THEN decode(value)::JSON END AS j
           FROM topic_records WHERE topic = 'wiki'),
d AS (
  SELECT *,
    CASE WHEN json_type(j, '$.id') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract_string(j, '$.id') END AS id,
    CASE WHEN json_type(j, '$.wiki') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract_string(j, '$.wiki') END AS wiki,
    CASE WHEN json_type(j, '$.timestamp') IN ('BIGINT', 'UBIGINT')
          AND TRY_CAST(json_extract_string(j, '$.timestamp') AS HUGEINT) BETWEEN -2147483648 AND 2147483647
         THEN CAST(json_extract_string(j, '$.timestamp') AS BIGINT) END AS t,
    CASE WHEN json_type(j, '$.bot') = 'BOOLEAN' THEN CAST(json_extract_string(j, '$.bot') AS BOOLEAN) END AS bot
  FROM r)
"""

LAND_CHANGES_SQL = DECODED_MESSAGES_SQL + """
SELECT id, wiki, strftime(to_timestamp(t), '%Y-%m-%d %H:%M:%S') AS timestamp, bot,
       strftime(to_timestamp(t), '%Y%m%d') AS date, strftime(to_timestamp(t), '%H') AS hour
FROM d
"""

# Running counts per event hour and wiki once every record has arrived.
RUNNING_HOURLY_COUNTS_SQL = DECODED_MESSAGES_SQL + """
SELECT strftime(to_timestamp(t), '%Y%m%d') AS date, strftime(to_timestamp(t), '%H') AS hour, wiki, count(*) AS count
FROM d WHERE t IS NOT NULL GROUP BY ALL
"""

# The top ten wikis of every event hour of the topic.
RUNNING_HOURLY_TOP_K_SQL = DECODED_MESSAGES_SQL + """
SELECT wiki, count, date, hour FROM (
  SELECT wiki, count(*) AS count, strftime(to_timestamp(t), '%Y%m%d') AS date, strftime(to_timestamp(t), '%H') AS hour,
         row_number() OVER (PARTITION BY date, hour ORDER BY count(*) DESC, wiki ASC NULLS LAST) AS rn
  FROM d WHERE t IS NOT NULL GROUP BY date, hour, wiki)
WHERE rn <= 10
"""

# Each distinct message value landed once.
DISTINCT_MESSAGES_SQL = DECODED_MESSAGES_SQL + """
SELECT id, wiki, strftime(to_timestamp(t), '%Y-%m-%d %H:%M:%S') AS timestamp, bot,
       strftime(to_timestamp(t), '%Y%m%d') AS date, strftime(to_timestamp(t), '%H') AS hour
FROM d QUALIFY row_number() OVER (PARTITION BY value) = 1
"""
