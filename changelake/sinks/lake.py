"""Writing the hourly lake.

The lake is Parquet partitioned by ``date`` and ``hour``; rows without an
event time go to the default (null) partition.  Batch writes first cluster
rows by the partition keys so each task writes few, large files per hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelake.schemas import LAKE_COLUMNS, LAKE_PARTITIONS
from changelake.session import PARTITIONED_WRITE, session_conf


#: A writer gets at most so many records of an hour.
ROWS_PER_FILE = 1_000_000


def clustered_by_offset(rows: DataFrame, partitions: int, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Lake rows with their record's ``partition`` and ``offset``, dealt to writers by hour and stretch of the topic.

    A stretch is the same range of offsets in each of the topic's ``partitions``,
    ``rows_per_file`` records in all.  A quiet hour goes to one writer or few.  A busy
    one spans many stretches and goes to many, also when it is spread over very many
    partitions or all its rows are equal (undecodable messages are).
    """
    stretch = F.floor((F.col("offset") * partitions + F.col("partition")) / rows_per_file)
    return rows.repartition(*[F.col(c) for c in LAKE_PARTITIONS], stretch).select(*LAKE_COLUMNS)


def write_lake(rows: DataFrame, root: str, mode: str = "errorifexists") -> None:
    """Write lake rows under ``root``, one folder per date and hour, as they are clustered."""
    with session_conf(rows.sparkSession, PARTITIONED_WRITE):
        rows.select(*LAKE_COLUMNS).write.mode(mode).partitionBy(*LAKE_PARTITIONS).parquet(root)
