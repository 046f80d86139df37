"""The landing stream: topic records to the hourly Parquet lake.

A stateless projection appended with the Parquet file sink, partitioned by
``date`` and ``hour``.  The sink's commit log (``_spark_metadata``) makes the
output exactly-once: a restart on the same checkpoint neither loses nor
repeats a record, and readers of the lake root see only committed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from changelake.plans.landing import landed_rows
from changelake.schemas import LAKE_PARTITIONS
from changelake.session import PARTITIONED_WRITE, session_conf
from changelake.sinks.lake import clustered_by_offset
from changelake.streaming import with_trigger

LANDING_INTERVAL = "5 seconds"


def start_landing(records: DataFrame, lake_root: str, checkpoint: str,
                  available_now: bool = False, interval: str = LANDING_INTERVAL,
                  rows_per_file: int | None = None, partitions: int = 1) -> StreamingQuery:
    """Start landing a stream of topic records under ``lake_root``.

    By default each task writes the rows it read, so the write parallelism
    follows the topic's partitions.  With ``rows_per_file`` the rows of a
    micro-batch are first clustered by hour, a busy hour over several tasks:
    fewer files per batch, and a source that reads in few tasks (record
    files) still writes its hours in parallel.  Then ``partitions`` must be the
    number of the topic's partitions.
    """
    if rows_per_file:
        rows = clustered_by_offset(landed_rows(records, keep=("partition", "offset")), partitions, rows_per_file)
    else:
        rows = landed_rows(records)
    writer = (rows.writeStream
              .format("parquet")
              .outputMode("append")
              .option("path", lake_root)
              .option("checkpointLocation", checkpoint)
              .partitionBy(*LAKE_PARTITIONS))
    # The query keeps the settings it starts with: small batches must not be folded into one writer.
    with session_conf(records.sparkSession, PARTITIONED_WRITE):
        return with_trigger(writer, available_now, interval).start()
