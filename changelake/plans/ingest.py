"""Ingest: captured feed frames to change messages and quarantined rejects.

Each frame with ``data:`` lines has a payload.  A payload that is not one
JSON object is rejected as ``not_json``; one whose ``meta.domain`` is
missing, null or not a string as ``no_domain``.  A readable payload is kept
when its domain is an encyclopedia language edition; other domains drop out
silently.  Nothing is deduplicated and bots count.  The whole plan is a
chain of projections and filters: it needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelake.functions.feed import (domain_kept, frame_payload, payload_domain, reject_reason,
                                       with_parsed_payload)


def classified_frames(frames: DataFrame) -> DataFrame:
    """Frames with ``payload``, parsed fields, ``domain``, ``reason`` and ``kept``."""
    with_payload = frames.withColumn("payload", frame_payload("frame"))
    parsed = with_parsed_payload(with_payload, "_p")
    domain = payload_domain(F.col("_p"))
    reason = reject_reason("payload", F.col("_p"), domain)
    return (parsed.withColumn("domain", domain)
            .withColumn("reason", reason)
            .withColumn("kept", F.col("payload").isNotNull() & F.col("reason").isNull()
                        & F.coalesce(domain_kept("domain"), F.lit(False))))


def rejects(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select("frame_id", "reason", "payload")


def messages(classified: DataFrame) -> DataFrame:
    return classified.where("kept").select(
        "frame_id", F.col("_p.id").alias("id"), F.col("_p.wiki").alias("wiki"),
        F.col("_p.timestamp").alias("timestamp"), F.col("_p.bot").alias("bot"))


def ingest_rejects(frames: DataFrame) -> DataFrame:
    """Frames whose payload cannot be read, with the reason and the payload text."""
    return rejects(classified_frames(frames))


def ingest_messages(frames: DataFrame) -> DataFrame:
    """The kept change messages: frame id and the four message fields."""
    return messages(classified_frames(frames))


def feed_capture_stats(frames: DataFrame) -> DataFrame:
    """Per capture: frames, payloads, rejects, kept messages and the time covered."""
    c = classified_frames(frames)
    return c.groupBy("capture").agg(
        F.count(F.lit(1)).alias("frames"),
        F.count("payload").alias("payloads"),
        F.count("reason").alias("rejected"),
        F.count(F.when(F.col("kept"), 1)).alias("kept"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"))


# The frame rules in SQL: payload from the data lines, JSON object check,
# domain as a JSON string, and the kept-domain pattern.
CLASSIFIED_FRAMES_SQL = r"""
WITH f AS (
  SELECT *, regexp_extract_all(frame, '(?m)^data: ?(.*?)\r?$', 1) AS lines FROM feed_frames),
p AS (SELECT *, CASE WHEN len(lines) > 0 THEN array_to_string(lines, chr(10)) END AS payload FROM f),
j AS (SELECT *, CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload::JSON END AS js FROM p),
c AS (
  SELECT *,
    CASE WHEN json_type(js, '$.meta.domain') = 'VARCHAR' THEN json_extract_string(js, '$.meta.domain') END AS domain
  FROM j),
k AS (
  SELECT *,
    CASE WHEN payload IS NULL THEN NULL WHEN js IS NULL THEN 'not_json' WHEN domain IS NULL THEN 'no_domain' END AS reason,
    CASE WHEN json_type(js, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(js, '$.id') AS BIGINT) END AS m_id,
    json_extract_string(js, '$.wiki') AS m_wiki,
    CASE WHEN json_type(js, '$.timestamp') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(js, '$.timestamp') AS BIGINT) END AS m_ts,
    CASE WHEN json_type(js, '$.bot') = 'BOOLEAN' THEN CAST(json_extract_string(js, '$.bot') AS BOOLEAN) END AS m_bot
  FROM c),
cl AS (SELECT *, payload IS NOT NULL AND reason IS NULL AND coalesce(regexp_full_match(domain, '[a-z]+\.wikipedia\.org'), false) AS kept FROM k)
"""

INGEST_CHANGES_SQL = CLASSIFIED_FRAMES_SQL + """
SELECT frame_id, m_id AS id, m_wiki AS wiki, m_ts AS timestamp, m_bot AS bot FROM cl WHERE kept
"""

INGEST_REJECTS_SQL = CLASSIFIED_FRAMES_SQL + """
SELECT frame_id, reason, payload FROM cl WHERE reason IS NOT NULL
"""

FEED_CAPTURE_STATS_SQL = CLASSIFIED_FRAMES_SQL + """
SELECT capture, count(*) AS frames, count(payload) AS payloads, count(reason) AS rejected,
       count(*) FILTER (WHERE kept) AS kept, min(received_at) AS first_received, max(received_at) AS last_received
FROM cl GROUP BY capture
"""

FEED_TO_RANKING_SQL = CLASSIFIED_FRAMES_SQL + """
SELECT wiki, count, strftime(to_timestamp(h * 3600), '%Y%m%d') AS date, strftime(to_timestamp(h * 3600), '%H') AS hour
FROM (
  SELECT wiki, h, count(*) AS count,
         row_number() OVER (PARTITION BY h ORDER BY count(*) DESC, wiki ASC NULLS LAST) AS rn
  FROM (SELECT m_wiki AS wiki, floor(m_ts / 3600)::BIGINT AS h FROM cl
        WHERE kept AND m_ts BETWEEN -2147483648 AND 2147483647)
  GROUP BY h, wiki)
WHERE rn <= 10
"""
