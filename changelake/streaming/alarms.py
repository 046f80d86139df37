"""Alarms raised while captures and ingest run side by side.

Both sides are streams that keep only what can still match: a frame waits for its
message for a stated time, and a record is forgotten once no frame can be waiting for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changelake.plans.captures import MESSAGE, captured_messages, sent_messages
from changelake.streaming import with_trigger

UNSENT_SCHEMA = ("frame_id bigint, capture string, received_at timestamp, id bigint, wiki string, timestamp bigint, "
                 "bot boolean")


def _as_key() -> Column:
    """The message as text, so that null fields compare as equal."""
    return F.to_json(F.struct(*MESSAGE), {"ignoreNullFields": "false"})


def unsent_frames(frames: DataFrame, records: DataFrame, limit: str = "2 minutes",
                  lateness: str = "1 minute") -> DataFrame:
    """Captured changes for which no record with an equal message was appended within ``limit`` of their receipt.

    ``frames`` and ``records`` are streams that may be out of order by ``lateness``.  A frame is
    reported once both have moved on by ``limit`` and ``lateness``; the heartbeats of a feed
    and any record of the topic count for that, so a quiet wiki holds nothing up.
    """
    span = F.expr(f"INTERVAL {limit}")
    captured = captured_messages(frames.withWatermark("received_at", lateness), "frame_id", "capture", "received_at")
    sent = sent_messages(records.withWatermark("timestamp", lateness))
    captured = captured.withColumn("key", _as_key())
    sent = sent.select(_as_key().alias("sent_key"), "appended_at")
    in_time = F.col("appended_at").between(F.col("received_at") - span, F.col("received_at") + span)
    return (captured.join(sent, (F.col("key") == F.col("sent_key")) & in_time, "left")
            .where("appended_at IS NULL").select("frame_id", "capture", "received_at", *MESSAGE))


def start_unsent_alarm(frames: DataFrame, records: DataFrame, out_dir: str, checkpoint: str, limit: str = "2 minutes",
                       lateness: str = "1 minute", available_now: bool = False,
                       interval: str = "5 seconds") -> StreamingQuery:
    """Append every frame of :func:`unsent_frames` to ``out_dir``, once, also across restarts on ``checkpoint``."""
    writer = (unsent_frames(frames, records, limit, lateness).writeStream.format("parquet").outputMode("append")
              .option("path", out_dir).option("checkpointLocation", checkpoint))
    return with_trigger(writer, available_now, interval).start()
