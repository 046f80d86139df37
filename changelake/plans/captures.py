"""Captured feed frames beside the topic: the event archive, ingest delays and missed messages.

Here fields count only in their exact JSON kind: text from strings, numbers
from integers that fit, flags from booleans; anything else is null.  Two
messages are the same when all four fields are equal, null equal to null.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changelake.functions.feed import domain_kept, frame_payload, payload_domain
from changelake.functions.messages import value_text, with_json_object
from changelake.plans.ingest import CLASSIFIED_FRAMES_SQL

MESSAGE = ["id", "wiki", "timestamp", "bot"]
_MESSAGE_SCHEMA = "id bigint, wiki variant, timestamp bigint, bot boolean"


def string_of(value: Column) -> Column:
    """The text of a VARIANT that holds a JSON string, else null."""
    return F.when(F.schema_of_variant(value) == F.lit("STRING"), F.variant_get(value, "$", "string"))


def _message_fields(parsed: str) -> list[Column]:
    return [F.col(f"{parsed}.id").alias("id"), string_of(F.col(f"{parsed}.wiki")).alias("wiki"),
            F.col(f"{parsed}.timestamp").alias("timestamp"), F.col(f"{parsed}.bot").alias("bot")]


def captured_messages(frames: DataFrame, *keep: str) -> DataFrame:
    """The message of every frame that ingest keeps, after the frame's columns ``keep``."""
    payloads = frames.select(*keep, frame_payload("frame").alias("payload"))
    parsed = with_json_object(payloads, F.col("payload"), f"meta variant, {_MESSAGE_SCHEMA}", "_p")
    return parsed.where(domain_kept(payload_domain(F.col("_p")))).select(*keep, *_message_fields("_p"))


def sent_messages(records: DataFrame) -> DataFrame:
    """The message of every record whose value is one JSON object, with ``appended_at``."""
    values = records.select(value_text("value").alias("_value"), F.col("timestamp").alias("appended_at"))
    return (with_json_object(values, F.col("_value"), _MESSAGE_SCHEMA, "_p").where(F.col("_p").isNotNull())
            .select("appended_at", *_message_fields("_p")))


def _same_message(left: DataFrame, right: DataFrame) -> Column:
    return reduce(Column.__and__, (left[c].eqNullSafe(right[c]) for c in MESSAGE))


def ingest_lag(frames: DataFrame, records: DataFrame) -> DataFrame:
    """Per capture and minute of receipt: kept frames, those whose message reached the topic, and their delay.

    A frame's delay runs from its receipt to the first append of an equal
    message, in seconds; it is negative where clocks differ.
    """
    captured = captured_messages(frames, "capture", "received_at")
    first = sent_messages(records).groupBy(*MESSAGE).agg(F.min("appended_at").alias("appended_at"))
    micros = F.unix_micros(first["appended_at"]) - F.unix_micros(captured["received_at"])
    lags = captured.join(first, _same_message(captured, first), "left").select(
        "capture", F.date_trunc("minute", "received_at").alias("minute"), (micros / 1e6).alias("lag"))
    return lags.groupBy("capture", "minute").agg(
        F.count(F.lit(1)).alias("frames"), F.count("lag").alias("appended"),
        F.avg("lag").alias("mean_lag"), F.max("lag").alias("max_lag"))


def missed_messages(frames: DataFrame, records: DataFrame) -> DataFrame:
    """Each distinct captured message that no record of the topic carries."""
    captured = captured_messages(frames).distinct()
    sent = sent_messages(records).select(*MESSAGE).distinct()
    return captured.join(sent, _same_message(captured, sent), "left_anti")


_EXACT_MESSAGES_SQL = CLASSIFIED_FRAMES_SQL + """
, x AS (
  SELECT frame_id, capture, received_at, m_id AS id, CASE WHEN json_type(js, '$.wiki') = 'VARCHAR' THEN m_wiki END AS wiki,
         m_ts AS ts, m_bot AS bot FROM cl WHERE kept),
rj AS (SELECT timestamp AS appended_at, CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
                                            THEN decode(value)::JSON END AS j
       FROM ingest_records WHERE topic = 'wiki'),
y AS (
  SELECT appended_at,
    CASE WHEN json_type(j, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.id') AS BIGINT) END AS id,
    CASE WHEN json_type(j, '$.wiki') = 'VARCHAR' THEN json_extract_string(j, '$.wiki') END AS wiki,
    CASE WHEN json_type(j, '$.timestamp') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.timestamp') AS BIGINT) END AS ts,
    CASE WHEN json_type(j, '$.bot') = 'BOOLEAN' THEN CAST(json_extract_string(j, '$.bot') AS BOOLEAN) END AS bot
  FROM rj WHERE j IS NOT NULL)
"""

INGEST_LAG_SQL = _EXACT_MESSAGES_SQL + """
, firsts AS (SELECT id, wiki, ts, bot, min(appended_at) AS appended_at FROM y GROUP BY ALL),
lags AS (SELECT capture, date_trunc('minute', received_at) AS minute,
             (epoch_us(appended_at) - epoch_us(received_at)) / 1e6 AS lag
      FROM x LEFT JOIN firsts f ON x.id IS NOT DISTINCT FROM f.id AND x.wiki IS NOT DISTINCT FROM f.wiki
                        AND x.ts IS NOT DISTINCT FROM f.ts AND x.bot IS NOT DISTINCT FROM f.bot)
SELECT capture, minute, count(*) AS frames, count(lag) AS appended, avg(lag) AS mean_lag, max(lag) AS max_lag
FROM lags GROUP BY ALL
"""

MISSED_MESSAGES_SQL = _EXACT_MESSAGES_SQL + """
SELECT id, wiki, ts AS timestamp, bot FROM x EXCEPT SELECT id, wiki, ts, bot FROM y
"""

# Captured changes without an equal message appended within two minutes of their receipt.
UNSENT_FRAMES_SQL = _EXACT_MESSAGES_SQL + """
SELECT frame_id, capture, received_at, id, wiki, ts AS timestamp, bot FROM x
WHERE NOT EXISTS (SELECT 1 FROM y WHERE x.id IS NOT DISTINCT FROM y.id AND x.wiki IS NOT DISTINCT FROM y.wiki
                  AND x.ts IS NOT DISTINCT FROM y.ts AND x.bot IS NOT DISTINCT FROM y.bot
                  AND y.appended_at BETWEEN x.received_at - INTERVAL 2 MINUTE AND x.received_at + INTERVAL 2 MINUTE)
"""

_EVENT_SCHEMA = """
    meta struct<id variant, dt variant, domain variant, stream variant, partition int, offset bigint>,
    id bigint, type variant, namespace int, title variant, comment variant, timestamp bigint, user variant,
    bot boolean, minor boolean, length struct<old int, new int>, revision struct<old bigint, new bigint>, wiki variant
"""


def captured_events(frames: DataFrame) -> DataFrame:
    """Every frame with a payload: ``frame_id``, ``received_at``, ``payload`` and the event's fields in typed columns.

    ``meta_id`` is null where the payload is not one JSON object with an identifier.
    """
    payloads = frames.select("frame_id", "received_at", frame_payload("frame").alias("payload")).where(
        F.col("payload").isNotNull())
    e = with_json_object(payloads, F.col("payload"), _EVENT_SCHEMA, "e")
    text = {f"meta_{c}": f"e.meta.{c}" for c in ("id", "dt", "domain", "stream")} | {
        c: f"e.{c}" for c in ("type", "title", "comment", "user", "wiki")}
    plain = {"meta_partition": "e.meta.partition", "meta_offset": "e.meta.offset"} | {
        c: f"e.{c}" for c in ("id", "namespace", "timestamp", "bot", "minor")} | {
        f"{c}_{v}": f"e.{c}.{v}" for c in ("length", "revision") for v in ("old", "new")}
    return e.select("frame_id", "received_at", "payload", *(
        (string_of(F.col(text[c])) if c in text else F.col(plain[c])).alias(c) for c in EVENT_COLUMNS))


EVENT_COLUMNS = ["meta_id", "meta_dt", "meta_domain", "meta_stream", "meta_partition", "meta_offset", "id", "type",
                 "namespace", "title", "comment", "timestamp", "user", "bot", "minor", "length_old", "length_new",
                 "revision_old", "revision_new", "wiki"]


def first_captures(events: DataFrame) -> DataFrame:
    """One row per event identifier: the one received first, then with the least ``frame_id``.

    A least struct folds the copies of an event before the shuffle.
    """
    first = F.min(F.struct("received_at", "frame_id", *EVENT_COLUMNS)).alias("e")
    return events.where(F.col("meta_id").isNotNull()).groupBy(F.col("meta_id").alias("_key")).agg(first).select(
        *(f"e.{c}" for c in EVENT_COLUMNS))
