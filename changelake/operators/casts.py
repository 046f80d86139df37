"""Column casts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cast_columns(df: DataFrame, columns: Sequence[str], to: str = "string") -> DataFrame:
    """Replace ``columns`` by their cast to ``to``, keeping the column order.

    Doubles become the shortest text that reads back as the same value, with
    at least one digit after the point (``4.0``), and the exponent form for
    values of ten million or more or below 0.001 (``1.0E7``).
    """
    return df.withColumns({c: F.col(c).cast(to) for c in columns})
