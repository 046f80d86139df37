"""Reports over the landed lake: volumes, repeats, editions, bot share, anomalies.

Distinct counts are computed as two ordinary aggregations (first on the
finer key, then on the report key) so each stage is a partial-plus-final
hash aggregate and a hot key is folded map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changelake.functions import hours as H
from changelake.operators.topk import count_by
from changelake.schemas import LAKE_COLUMNS


def hourly_wiki_counts(lake: DataFrame) -> DataFrame:
    """Rows per (date, hour, wiki), nulls included: the full table behind the rankings."""
    return count_by(lake, ["date", "hour", "wiki"])


HOURLY_WIKI_COUNTS_SQL = """
SELECT date, hour, wiki, count(*) AS count FROM lake_changes GROUP BY date, hour, wiki
"""


def hourly_volume(lake: DataFrame) -> DataFrame:
    """Per lake hour (the null hour included): rows, bot rows, unknown rows, wikis, rows without wiki."""
    per_wiki = lake.groupBy("date", "hour", "wiki").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("bot"), 1)).alias("b"),
        F.count(F.when(F.col("bot").isNull(), 1)).alias("u"))
    return per_wiki.groupBy("date", "hour").agg(
        F.sum("n").alias("rows"),
        F.sum("b").alias("bot_rows"),
        F.sum("u").alias("unknown_bot_rows"),
        F.count("wiki").alias("wikis"),
        F.coalesce(F.sum(F.when(F.col("wiki").isNull(), F.col("n"))), F.lit(0)).alias("no_wiki_rows"))


HOURLY_VOLUME_SQL = """
SELECT date, hour, count(*) AS rows,
       count(*) FILTER (WHERE bot) AS bot_rows,
       count(*) FILTER (WHERE bot IS NULL) AS unknown_bot_rows,
       count(DISTINCT wiki) AS wikis,
       count(*) FILTER (WHERE wiki IS NULL) AS no_wiki_rows
FROM lake_changes GROUP BY date, hour
"""


def duplicate_report(lake: DataFrame) -> DataFrame:
    """Per lake hour: rows, distinct rows over all columns (null equals null), repeats."""
    distinct_rows = count_by(lake, LAKE_COLUMNS, "n")
    return (distinct_rows.groupBy("date", "hour")
            .agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
            .withColumn("repeated_rows", F.col("rows") - F.col("distinct_rows")))


DUPLICATE_REPORT_SQL = """
SELECT date, hour, sum(n)::BIGINT AS rows, count(*) AS distinct_rows, (sum(n) - count(*))::BIGINT AS repeated_rows
FROM (SELECT id, wiki, timestamp, bot, date, hour, count(*) AS n FROM lake_changes
      GROUP BY id, wiki, timestamp, bot, date, hour)
GROUP BY date, hour
"""


def editions_summary(lake: DataFrame) -> DataFrame:
    """Per wiki: rows, first and last event time, number of active hours."""
    per_hour = lake.groupBy("wiki", "date", "hour").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"))
    return per_hour.groupBy("wiki").agg(
        F.sum("n").alias("rows"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.count(F.when(F.col("date").isNotNull() & F.col("hour").isNotNull(), 1)).alias("active_hours"))


EDITIONS_SUMMARY_SQL = """
SELECT wiki, count(*) AS rows, min(timestamp) AS first_ts, max(timestamp) AS last_ts,
       count(DISTINCT [date, hour]) FILTER (WHERE date IS NOT NULL AND hour IS NOT NULL) AS active_hours
FROM lake_changes GROUP BY wiki
"""


def bot_share_by_wiki(lake: DataFrame) -> DataFrame:
    """Per date and wiki: rows, bot rows, rows of known kind and the bot share of those."""
    agg = lake.where(F.col("date").isNotNull()).groupBy("date", "wiki").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("bot"), 1)).alias("bot_rows"),
        F.count("bot").alias("known_rows"))
    return agg.withColumn("bot_share", F.when(F.col("known_rows") > 0,
                                              F.col("bot_rows") / F.col("known_rows")))


BOT_SHARE_BY_WIKI_SQL = """
SELECT date, wiki, count(*) AS rows, count(*) FILTER (WHERE bot) AS bot_rows, count(bot) AS known_rows,
       CASE WHEN count(bot) > 0 THEN (count(*) FILTER (WHERE bot)) / count(bot) END AS bot_share
FROM lake_changes WHERE date IS NOT NULL GROUP BY date, wiki
"""

ANOMALY_LOOKBACK_HOURS = 24
ANOMALY_MIN_COUNT = 10
ANOMALY_SIGMAS = 3.0


def volume_anomalies(lake: DataFrame, start_idx: int, end_idx: int) -> DataFrame:
    """Wiki hours whose count jumps above the mean plus three deviations of the previous day.

    ``[start_idx, end_idx)`` is the range as hour indexes.  Hours without
    rows count as 0; they never need materialising, since a range frame over
    the hour index sums only existing hours and the mean divides by 24.
    Each window partition holds one wiki's hourly counts, at most one row
    per hour of the range, however hot the wiki.
    """
    idx = H.hour_index_of_keys("date", "hour")
    counts = (lake.where(F.col("date").isNotNull() & F.col("hour").isNotNull())
              .withColumn("_idx", idx)
              .where((F.col("_idx") >= start_idx) & (F.col("_idx") < end_idx))
              .groupBy("wiki", "_idx").agg(F.count(F.lit(1)).alias("count")))
    return count_anomalies(counts, start_idx)


def count_anomalies(counts: DataFrame, start_idx: int) -> DataFrame:
    """The anomalies among hourly counts (``wiki``, hour index ``_idx``, ``count``) from ``start_idx`` on."""
    before = Window.partitionBy("wiki").orderBy("_idx").rangeBetween(-ANOMALY_LOOKBACK_HOURS, -1)
    n = float(ANOMALY_LOOKBACK_HOURS)
    square = (F.col("count").cast("decimal(19,0)") * F.col("count").cast("decimal(19,0)")).cast("decimal(38,0)")
    stats = (counts
             .withColumn("_s1", F.coalesce(F.sum("count").over(before), F.lit(0)))
             .withColumn("_s2", F.coalesce(F.sum(square).over(before).cast("double"), F.lit(0.0)))
             .withColumn("mean", F.col("_s1") / F.lit(n))
             .withColumn("sd", F.sqrt(F.greatest(F.col("_s2") / F.lit(n) - F.col("mean") * F.col("mean"),
                                                 F.lit(0.0)))))
    flagged = stats.where(
        (F.col("_idx") - ANOMALY_LOOKBACK_HOURS >= start_idx)
        & (F.col("count") >= ANOMALY_MIN_COUNT)
        & (F.col("count") > F.col("mean") + F.lit(ANOMALY_SIGMAS) * F.col("sd")))
    return flagged.select("wiki", H.date_of_hour_index("_idx").alias("date"),
                          H.hour_of_hour_index("_idx").alias("hour"), "count", "mean", "sd")


VOLUME_ANOMALIES_SQL = """
WITH c AS (
  SELECT wiki, epoch(strptime(date || hour, '%Y%m%d%H'))::BIGINT // 3600 AS idx, count(*) AS count
  FROM lake_changes WHERE date IS NOT NULL AND hour IS NOT NULL GROUP BY ALL),
b AS (SELECT min(idx) AS lo, max(idx) + 1 AS hi FROM c),
s AS (
  SELECT c.*, coalesce(sum(count) OVER w, 0) AS s1, coalesce(sum(count * count) OVER w, 0) AS s2
  FROM c WINDOW w AS (PARTITION BY wiki ORDER BY idx RANGE BETWEEN 24 PRECEDING AND 1 PRECEDING)),
m AS (SELECT *, s1 / 24.0 AS mean, sqrt(greatest(s2 / 24.0 - (s1 / 24.0) * (s1 / 24.0), 0.0)) AS sd FROM s)
SELECT wiki, strftime(make_timestamp(idx * 3600 * 1000000), '%Y%m%d') AS date,
       strftime(make_timestamp(idx * 3600 * 1000000), '%H') AS hour, count, mean, sd
FROM m, b WHERE idx - 24 >= b.lo AND count >= 10 AND count > mean + 3 * sd
"""
