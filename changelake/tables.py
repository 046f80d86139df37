"""Locating and reading the input tables of a jobs folder.

A jobs folder holds one Parquet file or folder per table, named
``<table>.parquet``.  Reads name only the columns a job needs so the scan
prunes the rest.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    if "://" in tables_dir:
        return tables_dir.rstrip("/") + f"/{name}.parquet"
    return os.path.join(tables_dir, f"{name}.parquet")


def stream_path(tables_dir: str, name: str) -> str:
    """The path under which a stream finds the files of a table, be it one file or a folder of them.

    A stream takes a single file only as a pattern, so the name is written as one that matches nothing else.
    """
    return table_path(tables_dir, f"{{{name}}}")


def read_table(spark: SparkSession, tables_dir: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df
