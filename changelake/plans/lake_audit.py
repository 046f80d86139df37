"""Lake audit: data files under the lake folder that its commit log does not list.

A lake written by the streaming file sink is defined by its commit log
(``_spark_metadata``): readers of the root see only the files the log lists.
Files copied in by hand, or left by a writer that failed before its commit,
sit in the hour folders without being part of the lake, and a later
compaction or a reader that globs an hour folder would pick them up.  This
report lists them.

The folder listing is read through the ``binaryFile`` source with only its
path, length and time columns (file contents are not read).  The committed
files are the distinct file names of a read of the lake root, which goes
through the commit log.  The comparison is an anti-join on the file's path
below the lake root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.sources.lake import read_lake


# The part of a file path below the lake root: hour folders and file name.
_RELATIVE = r"(date=[^/]*/hour=[^/]*/[^/]+)$"


def _relative(path_col):
    return F.regexp_extract(path_col, _RELATIVE, 1)


def lake_files(spark: SparkSession, root: str) -> DataFrame:
    """Every Parquet data file in the hour folders of ``root``: relative path, bytes, time.

    The hour folders are named by a glob, so the listing is the folder's own
    and not the commit log's view of the root.
    """
    listing = spark.read.format("binaryFile").load(f"{root.rstrip('/')}/date=*/hour=*/*.parquet")
    return listing.select(_relative(F.col("path")).alias("file"), F.col("length").alias("bytes"),
                          F.col("modificationTime").alias("modified"))


def committed_files(spark: SparkSession, root: str) -> DataFrame:
    """Relative paths of the files that hold the lake's rows, as a read through the commit log sees them."""
    return read_lake(spark, root).select(_relative(F.col("_metadata.file_path")).alias("file")).distinct()


def stray_files(spark: SparkSession, root: str) -> DataFrame:
    """Data files under the lake folder that are not part of the lake, per date and hour."""
    files = lake_files(spark, root)
    stray = files.join(committed_files(spark, root), "file", "left_anti")
    return stray.select(
        F.regexp_extract("file", r"^date=([^/]*)/", 1).alias("date"),
        F.regexp_extract("file", r"/hour=([^/]*)/", 1).alias("hour"),
        F.regexp_extract("file", r"([^/]+)$", 1).alias("file"),
        "bytes", "modified")
