"""Reading the hourly lake.

The lake is read from its root with an explicit schema, never by globbing an
hour's folder: the root read goes through the streaming sink's commit log
(so half-written or stray files are not counted) and keeps ``date`` and
``hour`` as zero-padded text.  Filters on ``date`` and ``hour`` become
partition filters, so one hour's ranking lists one folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.schemas import LAKE_SCHEMA


def read_lake(spark: SparkSession, root: str) -> DataFrame:
    """The whole lake under ``root`` with the lake schema."""
    return spark.read.schema(LAKE_SCHEMA).parquet(root)


def lake_hour(lake: DataFrame, date: str, hour: str) -> DataFrame:
    """Rows of one lake hour, filtered on the partition keys."""
    return lake.where((F.col("date") == F.lit(date)) & (F.col("hour") == F.lit(hour)))
