"""Lake compaction: fewer, larger files per date and hour, same rows.

Each hour is written by as many tasks as its size needs: rows are spread
over ``ceil(rows / rows_per_file)`` buckets of their hour by their place in
the old files, then shuffled on (date, hour, bucket).  A quiet hour ends up
in one file; an hour holding a third of the lake is written by many tasks in
parallel, also if all its rows are equal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelake.schemas import LAKE_COLUMNS, LAKE_PARTITIONS
from changelake.sinks.lake import ROWS_PER_FILE


def compaction_layout(lake: DataFrame, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """The rows of a lake, as read from its files, clustered for writing: each (date, hour, bucket) in one task.

    There are as many writer tasks as full files, and at least one per core.
    """
    hours = (lake.groupBy(F.col("date").alias("_d"), F.col("hour").alias("_h"))
             .agg(F.count(F.lit(1)).alias("_rows")))
    rows = hours.agg(F.sum("_rows")).first()[0] or 0
    tasks = max(lake.sparkSession.sparkContext.defaultParallelism, -(-rows // rows_per_file))
    place = F.xxhash64("_metadata.file_path", "_metadata.row_index").alias("_place")
    on = F.col("date").eqNullSafe(F.col("_d")) & F.col("hour").eqNullSafe(F.col("_h"))
    bucket = F.pmod(F.col("_place"), F.ceil(F.col("_rows") / F.lit(rows_per_file)))
    return (lake.select(*LAKE_COLUMNS, place).join(hours, on)
            .repartition(tasks, *[F.col(c) for c in LAKE_PARTITIONS], bucket)
            .select(*LAKE_COLUMNS))


# Compaction changes files, never rows: the lake read back equals its input.
LAKE_ROWS_SQL = """
SELECT id, wiki, timestamp, bot, date, hour FROM lake_changes
"""
