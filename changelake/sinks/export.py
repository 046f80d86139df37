"""Delimited-text exports and previews of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

TSV_OPTIONS = {"sep": "\t", "header": "true", "quote": '"', "escape": "\\",
               "ignoreLeadingWhiteSpace": "true", "ignoreTrailingWhiteSpace": "true"}
# What an unquoted empty field reads as, so that a quoted one can stay empty text.
_NO_VALUE = "\x00"


def export_tsv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` to ``path`` as tab-separated UTF-8 files that start with a header line.

    Fields holding a tab, newline or double quote are quoted (inner quotes
    escaped by a backslash); leading and trailing white space is dropped.
    Null is an empty field and empty text a pair of quotes.  An existing folder is an error unless ``mode``
    is ``"overwrite"``, which replaces what the folder held.
    """
    trimmed = [F.regexp_replace(c, r"^\s+|\s+\z", "").alias(c) if kind == "string" else F.col(c)
               for c, kind in df.dtypes]
    df.select(*trimmed).write.mode(mode).options(**TSV_OPTIONS).csv(path)


def read_tsv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read an export back with every column as text (quoted newlines included)."""
    schema = StructType([StructField(c, StringType()) for c in columns])
    return (spark.read.schema(schema).options(**TSV_OPTIONS)
            .option("multiLine", "true").option("nullValue", _NO_VALUE).csv(path))


PREVIEW_ROWS = 20
PREVIEW_WIDTH = 20


def cut_cell(c, width: int = PREVIEW_WIDTH):
    """Text longer than ``width`` characters becomes its first ``width - 3`` plus '...'."""
    text = c.cast("string")
    return F.when(F.length(text) > width,
                  F.concat(F.substring(text, 1, width - 3), F.lit("..."))).otherwise(text)


def preview(df: DataFrame, order: list[str], n: int = PREVIEW_ROWS, width: int = PREVIEW_WIDTH) -> DataFrame:
    """The first ``n`` rows in ``order`` (ascending, nulls last) as text cells, with a position.

    The sort and limit run as one top-n (each task keeps n rows); only
    those n rows are then numbered.
    """
    first = df.orderBy(*[F.col(c).asc_nulls_last() for c in order]).limit(n)
    numbered = first.withColumn(
        "pos", F.row_number().over(Window.orderBy(*[F.col(c).asc_nulls_last() for c in order])))
    return numbered.select("pos", *[cut_cell(F.col(c), width).alias(c) for c in df.columns])
