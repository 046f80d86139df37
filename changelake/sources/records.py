"""Building a table from records, with the types inferred from the values.

Records are JSON objects, one per line, in files Spark reads in parallel;
Spark infers the schema in one pass over them: whole numbers become 64-bit
integers, decimals doubles, text strings, and the columns come out in
alphabetical order.  A column without any value shows no type; it gets the one
that the caller names, or string.  A short list of Python dicts can be given instead, for
interactive use; it goes through the Spark driver, so keep it small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def records_to_table(spark: SparkSession, records: str | Sequence[dict], types: dict[str, str] | None = None) -> DataFrame:
    """A DataFrame from JSON-lines files at a path, or from a small list of dicts.

    ``types`` names columns that the table must have, each with its type in case no record has a value for it.
    """
    if isinstance(records, str):
        names = spark.read.json(records).columns
        table = spark.read.option("dropFieldIfAllNull", True).json(records)
    else:
        names = {name for record in records for name in record}
        valued = {name for record in records for name, value in record.items() if value is not None}
        table = spark.createDataFrame([{name: record.get(name) for name in valued} for record in records])
    types = dict.fromkeys(names, "string") | (types or {})
    return table.select(*(F.col(name) if name in table.columns else F.lit(None).cast(types[name]).alias(name)
                          for name in sorted(types)))
