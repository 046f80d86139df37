"""The ingest stream: captured frames to the topic, rejects to quarantine.

Each micro-batch is classified once (persisted for its two outputs).  The
quarantine and, for the record-file form of the topic, the records are
written to a folder per batch id with overwrite, so a batch replayed after
a failure replaces its own output instead of adding to it; with Kafka the
sink is at-least-once, as Kafka producers are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changelake.plans.ingest import classified_frames, messages, rejects
from changelake.sinks.topic import offsets_after, publish_messages
from changelake.streaming import with_trigger


def _batch_dir(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch={batch_id}"


# Readers of the topic skip folders that begin with an underscore.
OFFSETS = "_next_offsets"


def publish_batch(spark: SparkSession, batch: DataFrame, topic: str, records_dir: str, batch_id: int) -> None:
    """Append a batch to the record files, each partition from where the batches before have left it.

    The next offsets are kept with each batch, so a replayed batch starts
    where it did the first time and replaces itself.
    """
    index, schema = f"{records_dir.rstrip('/')}/{OFFSETS}", "partition int, next bigint"
    before = dict(map(tuple, spark.read.schema(schema).parquet(_batch_dir(index, batch_id - 1)).collect())) \
        if batch_id else {}
    target = _batch_dir(records_dir, batch_id)
    publish_messages(batch, topic, records_dir=target, lineage="frame_id", mode="overwrite", next_offsets=before)
    after = before | offsets_after(spark, target)
    (spark.createDataFrame(list(after.items()), schema).coalesce(1)
     .write.mode("overwrite").parquet(_batch_dir(index, batch_id)))


def start_ingest(frames: DataFrame, topic: str, checkpoint: str, quarantine_dir: str,
                 servers: str | None = None, records_dir: str | None = None,
                 available_now: bool = True, interval: str = "5 seconds") -> StreamingQuery:
    """Start ingesting a stream of frames; returns the running query."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        c = classified_frames(batch).persist()
        try:
            (rejects(c).withColumn("quarantined_at", F.current_timestamp())
             .write.mode("overwrite").parquet(_batch_dir(quarantine_dir, batch_id)))
            if servers:
                publish_messages(messages(c), topic, servers=servers, lineage="frame_id")
            else:
                publish_batch(batch.sparkSession, messages(c), topic, records_dir, batch_id)
        finally:
            c.unpersist()

    writer = (frames.writeStream.foreachBatch(each_batch)
              .option("checkpointLocation", checkpoint)
              .queryName(f"ingest_{topic}"))
    return with_trigger(writer, available_now, interval).start()
