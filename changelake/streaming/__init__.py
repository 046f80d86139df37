"""Structured Streaming jobs: ingest, landing, running counts and rankings.

Every query checkpoints its progress; restarting on the same checkpoint
continues where the last committed batch ended.  ``available_now`` runs
process what has arrived and then stop (the bounded, scheduled form);
otherwise a processing-time trigger keeps the query running.
"""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter


def with_trigger(writer: DataStreamWriter, available_now: bool, interval: str) -> DataStreamWriter:
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval)
