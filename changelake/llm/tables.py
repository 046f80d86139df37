"""Keeping intermediate results in the shared folder.

A stored table cuts the lineage: when an executor is lost, later steps read the
files again instead of repeating the scan that made them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changelake.session import fresh_database, fresh_dir, session_conf

#: Texts go to Python functions in batches, which are in memory several times over beside Spark's own.
SMALL_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet under ``spark.checkpoint.dir`` and read back."""
    path = fresh_dir(df.sparkSession, purpose)
    with session_conf(df.sparkSession, SMALL_BATCHES):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_in_buckets(df: DataFrame, key: str, purpose: str) -> DataFrame:
    """Like :func:`stored`, as a table of a new database, bucketed by ``key``.

    Joins by ``key`` of tables stored this way need no shuffle.  There are as many buckets as shuffle partitions.
    """
    spark = df.sparkSession
    name = f"{fresh_database(spark, purpose)}.{purpose}"
    with session_conf(spark, SMALL_BATCHES):
        df.write.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), key).saveAsTable(name)
    return spark.table(name)


def use_small_batches(spark: SparkSession) -> None:
    """Let Python functions of this session work in small batches, also in results that are yet to be written."""
    for key, value in SMALL_BATCHES.items():
        spark.conf.set(key, value)
