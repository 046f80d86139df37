"""Running totals within groups of any size.

A plain window would put a group into one task.  Here every group is dealt into
PARTS parts by a hash; the totals of the parts are few rows, and only within a part
do rows wait for each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Parts of each group; the table of their totals has so many rows a group at most.
PARTS = 1024


def with_offsets(df: DataFrame, group: str, order: Column, amount: Column, into: str) -> DataFrame:
    """Add column ``into``: the sum of ``amount`` over the rows of the same ``group`` that come before.

    Rows come in a fixed pseudo-random order: by part, then by ``order``, a 64-bit hash of the row.
    Rows with equal hashes come in any order among themselves.  ``group`` must not be null.  A column
    named ``into`` is replaced.
    """
    dealt = df.select(F.struct(*(c for c in df.columns if c != into)).alias("row"), F.col(group).alias("group"),
                      order.alias("place"), amount.alias("amount"),
                      F.pmod(F.shiftright(order, 20), F.lit(PARTS)).alias("part"))
    before = Window.partitionBy("group").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("group", "part").agg(F.sum("amount").alias("total")).select(
        "group", "part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("start"))
    inside = Window.partitionBy("group", "part").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    return (dealt.withColumn("so_far", F.coalesce(F.sum("amount").over(inside), F.lit(0)))
            .join(starts, ["group", "part"])
            .select("row.*", (F.col("start") + F.col("so_far")).cast("long").alias(into)))
