"""Reading captured feed files as frames.

A capture file is the raw text of a server-sent-event stream; frames are
separated by a blank line.  Spark's text reader splits files on that
separator in parallel (``lineSep``), so a folder of captures is scanned by
many tasks.  Captures written with CRLF line ends need ``"\\r\\n\\r\\n"``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.schemas import FEED_FRAME_SCHEMA


def read_captures(spark: SparkSession, path: str, line_sep: str = "\n\n") -> DataFrame:
    """Frames of the capture files under ``path``: ``(file, received_at, frame)``.

    ``file`` is the capture file's path and ``received_at`` its modification
    time, the closest receipt time a plain file carries.  Empty frames (runs
    of blank lines) are dropped; partition folders (``key=value``) under
    ``path`` come along as columns.
    """
    text = spark.read.option("lineSep", line_sep).text(path)
    extra = [c for c in text.columns if c != "value"]
    return (text.where(F.length(F.trim("value")) > 0)
            .select(F.col("_metadata.file_path").alias("file"),
                    F.col("_metadata.file_modification_time").alias("received_at"),
                    F.col("value").alias("frame"), *extra))


def stream_frames(spark: SparkSession, folder: str, glob: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of frame rows (the frame table schema) from Parquet files in ``folder``."""
    reader = spark.readStream.schema(FEED_FRAME_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder).select(*[f.name for f in FEED_FRAME_SCHEMA.fields])


def stream_captures(spark: SparkSession, folder: str, line_sep: str = "\n\n") -> DataFrame:
    """New capture files of ``folder`` as a stream of frame rows.

    A frame's id is a hash of its file and text, stable across restarts;
    repeated frames of one file share it.
    """
    text = spark.readStream.option("lineSep", line_sep).text(folder)
    return text.where(F.length(F.trim("value")) > 0).select(
        F.xxhash64(F.col("_metadata.file_path"), F.col("value")).alias("frame_id"),
        F.col("_metadata.file_name").alias("capture"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("value").alias("frame"))
