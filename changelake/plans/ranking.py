"""Hourly rankings of wikis by landed change count.

Every ranking counts lake rows per wiki: bots and repeated rows count, a
null wiki is a group of its own and wiki text is compared exactly.  Ties at
tenth place are broken by wiki, ascending, nulls last, so reruns publish the
same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changelake.functions import hours as H
from changelake.operators.sketches import approx_top_k_per_group
from changelake.operators.topk import DEFAULT_K, count_by, top_k, top_k_per_group
from changelake.schemas import RANKING_COLUMNS

HOUR = ["date", "hour"]


def hour_ranking(lake: DataFrame, date: str, hour: str, k: int = DEFAULT_K) -> DataFrame:
    """Top-k wikis of one lake hour, tagged with that date and hour.

    The hour reaches the scan as literals, so a partitioned lake lists one
    folder and the sort-and-limit runs as a single top-k.
    """
    rows = lake.where((F.col("date") == F.lit(date)) & (F.col("hour") == F.lit(hour)))
    return (top_k(count_by(rows, ["wiki"]), "wiki", k=k)
            .withColumns({"date": F.lit(date), "hour": F.lit(hour)}))


def hourly_counts(lake: DataFrame) -> DataFrame:
    """Rows per (date, hour, wiki) for every lake hour with a known time."""
    timed = lake.where(F.col("date").isNotNull() & F.col("hour").isNotNull())
    return count_by(timed, ["date", "hour", "wiki"])


def rank_hours(lake: DataFrame, start: str | None = None, end: str | None = None,
               k: int = DEFAULT_K) -> DataFrame:
    """Top-k wikis of every lake hour in ``[start, end)`` (``yyyyMMddHH``; open ends allowed)."""
    rows = lake.where(H.in_hour_range("date", "hour", start, end))
    return top_k_per_group(count_by(rows, ["date", "hour", "wiki"]), HOUR, "wiki", k=k) \
        .select(*RANKING_COLUMNS)


HOURLY_TOP_K_SQL = """
SELECT wiki, count, date, hour FROM (
  SELECT wiki, count(*) AS count, date, hour,
         row_number() OVER (PARTITION BY date, hour ORDER BY count(*) DESC, wiki ASC NULLS LAST) AS rn
  FROM lake_changes WHERE date = '20250312' AND hour = '16'
  GROUP BY date, hour, wiki)
WHERE rn <= 10
"""

HOURLY_TOP_K_RANGE_SQL = """
SELECT wiki, count, date, hour FROM (
  SELECT wiki, count(*) AS count, date, hour,
         row_number() OVER (PARTITION BY date, hour ORDER BY count(*) DESC, wiki ASC NULLS LAST) AS rn
  FROM lake_changes WHERE date IS NOT NULL AND hour IS NOT NULL
  GROUP BY date, hour, wiki)
WHERE rn <= 10
"""


def daily_top_k(lake: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Top-k wikis of every lake date, over all its hours."""
    rows = lake.where(F.col("date").isNotNull())
    return top_k_per_group(count_by(rows, ["date", "wiki"]), ["date"], "wiki", k=k) \
        .select("wiki", "count", "date")


DAILY_TOP_K_SQL = """
SELECT wiki, count, date FROM (
  SELECT wiki, count(*) AS count, date,
         row_number() OVER (PARTITION BY date ORDER BY count(*) DESC, wiki ASC NULLS LAST) AS rn
  FROM lake_changes WHERE date IS NOT NULL GROUP BY date, wiki)
WHERE rn <= 10
"""


def hourly_top_k_humans(lake: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Top-k wikis per hour counting only rows not flagged as bot edits."""
    humans = lake.where(~F.coalesce(F.col("bot"), F.lit(False)))
    return rank_hours(humans, k=k)


HOURLY_TOP_K_HUMANS_SQL = """
SELECT wiki, count, date, hour FROM (
  SELECT wiki, count(*) AS count, date, hour,
         row_number() OVER (PARTITION BY date, hour ORDER BY count(*) DESC, wiki ASC NULLS LAST) AS rn
  FROM lake_changes WHERE date IS NOT NULL AND hour IS NOT NULL AND bot IS DISTINCT FROM true
  GROUP BY date, hour, wiki)
WHERE rn <= 10
"""


def hourly_top_k_share(lake: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Each hour's wikis ranked at most k (ties included) with their share of the hour."""
    counts = hourly_counts(lake)
    by_hour = Window.partitionBy(*HOUR)
    ranked = (counts
              .withColumn("total", F.sum("count").over(by_hour))
              .withColumn("_rank", F.rank().over(by_hour.orderBy(F.col("count").desc())))
              .where(F.col("_rank") <= k))
    return ranked.select("date", "hour", "wiki", "count", "total",
                         (F.col("count") / F.col("total")).alias("share"))


HOURLY_TOP_K_SHARE_SQL = """
SELECT date, hour, wiki, count, total, count / total AS share FROM (
  SELECT date, hour, wiki, count(*) AS count,
         CAST(sum(count(*)) OVER (PARTITION BY date, hour) AS BIGINT) AS total,
         rank() OVER (PARTITION BY date, hour ORDER BY count(*) DESC) AS rk
  FROM lake_changes WHERE date IS NOT NULL AND hour IS NOT NULL
  GROUP BY date, hour, wiki)
WHERE rk <= 10
"""


def hourly_rank_changes(lake: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Each hour's wikis of rank at most k with their count and rank one clock hour earlier.

    Ranks are computed over all wikis of an hour; the previous hour is found
    with a range frame over each wiki's hour index, so a gap in activity
    gives nulls rather than an older hour.
    """
    ranked = (hourly_counts(lake)
              .withColumn("rank", F.rank().over(
                  Window.partitionBy(*HOUR).orderBy(F.col("count").desc())))
              .withColumn("_idx", H.hour_index_of_keys("date", "hour")))
    prev = Window.partitionBy("wiki").orderBy("_idx").rangeBetween(-1, -1)
    return (ranked
            .withColumn("prev_count", F.max("count").over(prev))
            .withColumn("prev_rank", F.max("rank").over(prev))
            .where(F.col("rank") <= k)
            .select("date", "hour", "wiki", "count", "rank", "prev_count", "prev_rank"))


HOURLY_RANK_CHANGES_SQL = """
WITH c AS (
  SELECT date, hour, wiki, count(*) AS count,
         CAST(rank() OVER (PARTITION BY date, hour ORDER BY count(*) DESC) AS INTEGER) AS rank,
         strptime(date || hour, '%Y%m%d%H') AS t
  FROM lake_changes WHERE date IS NOT NULL AND hour IS NOT NULL
  GROUP BY date, hour, wiki)
SELECT cur.date, cur.hour, cur.wiki, cur.count, cur.rank,
       prev.count AS prev_count, prev.rank AS prev_rank
FROM c cur LEFT JOIN c prev
  ON prev.wiki IS NOT DISTINCT FROM cur.wiki AND prev.t = cur.t - INTERVAL 1 HOUR
WHERE cur.rank <= 10
"""


def lake_hours(lake: DataFrame) -> DataFrame:
    """Rows per non-null (date, hour) of the lake."""
    timed = lake.where(F.col("date").isNotNull() & F.col("hour").isNotNull())
    return count_by(timed, HOUR, "lake_rows")


def ranking_gaps(lake: DataFrame, published: DataFrame) -> DataFrame:
    """Lake hours with data but no published ranking row."""
    done = published.select(*HOUR).distinct()
    return lake_hours(lake).join(done, HOUR, "left_anti")


RANKING_GAPS_SQL = """
SELECT date, hour, count(*) AS lake_rows FROM lake_changes l
WHERE date IS NOT NULL AND hour IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM ranking_history r WHERE r.date = l.date AND r.hour = l.hour)
GROUP BY date, hour
"""


def missing_hour_rankings(lake: DataFrame, published: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Rankings of the lake hours that have no published rows yet."""
    done = published.select(*HOUR).distinct()
    todo = lake.where(F.col("date").isNotNull() & F.col("hour").isNotNull()) \
        .join(done, HOUR, "left_anti")
    return rank_hours(todo, k=k)


BACKFILL_MISSING_HOURS_SQL = """
SELECT wiki, count, date, hour FROM ranking_history
UNION ALL
SELECT wiki, count, date, hour FROM (
  SELECT wiki, count(*) AS count, date, hour,
         row_number() OVER (PARTITION BY date, hour ORDER BY count(*) DESC, wiki ASC NULLS LAST) AS rn
  FROM lake_changes l
  WHERE date IS NOT NULL AND hour IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM ranking_history r WHERE r.date = l.date AND r.hour = l.hour)
  GROUP BY date, hour, wiki)
WHERE rn <= 10
"""


def ranking_drift(lake: DataFrame, published: DataFrame) -> DataFrame:
    """Published rows whose count differs from a fresh count, and unpublished
    wikis whose fresh count beats the hour's smallest published count."""
    pub = published.select("date", "hour", "wiki", F.col("count").alias("published_count"))
    hours = pub.select(*HOUR).distinct()
    fresh = count_by(lake.join(hours, HOUR, "left_semi"), ["date", "hour", "wiki"], "fresh")
    joined = fresh.alias("f").join(
        pub.alias("p"),
        (F.col("f.date") == F.col("p.date")) & (F.col("f.hour") == F.col("p.hour"))
        & F.col("f.wiki").eqNullSafe(F.col("p.wiki")),
        "full_outer")
    both = joined.select(
        F.coalesce("p.date", "f.date").alias("date"),
        F.coalesce("p.hour", "f.hour").alias("hour"),
        F.when(F.col("p.date").isNotNull(), F.col("p.wiki")).otherwise(F.col("f.wiki")).alias("wiki"),
        F.col("p.published_count").alias("published_count"),
        F.coalesce(F.col("f.fresh"), F.lit(0)).cast("bigint").alias("fresh_count"))
    floor_count = F.min("published_count").over(Window.partitionBy(*HOUR))
    return (both.withColumn("_floor", floor_count)
            .where((F.col("published_count").isNotNull()
                    & (F.col("published_count") != F.col("fresh_count")))
                   | (F.col("published_count").isNull() & (F.col("fresh_count") > F.col("_floor"))))
            .drop("_floor"))


RANKING_DRIFT_SQL = """
WITH pub AS (SELECT date, hour, wiki, count AS published_count FROM ranking_history),
hours AS (SELECT DISTINCT date, hour FROM pub),
fresh AS (
  SELECT l.date, l.hour, l.wiki, count(*) AS fresh FROM lake_changes l
  JOIN hours h ON l.date = h.date AND l.hour = h.hour GROUP BY ALL),
j AS (
  SELECT coalesce(p.date, f.date) AS date, coalesce(p.hour, f.hour) AS hour,
         CASE WHEN p.date IS NOT NULL THEN p.wiki ELSE f.wiki END AS wiki,
         p.published_count, coalesce(f.fresh, 0) AS fresh_count
  FROM fresh f FULL OUTER JOIN pub p
    ON f.date = p.date AND f.hour = p.hour AND f.wiki IS NOT DISTINCT FROM p.wiki),
floors AS (SELECT date, hour, min(published_count) AS fl FROM pub GROUP BY ALL)
SELECT j.date, j.hour, j.wiki, j.published_count, j.fresh_count FROM j JOIN floors USING (date, hour)
WHERE (j.published_count IS NOT NULL AND j.published_count <> j.fresh_count)
   OR (j.published_count IS NULL AND j.fresh_count > floors.fl)
"""


def resolve_runs(runs: DataFrame) -> DataFrame:
    """Each run's ranked (date, hour), or the reason its argument cannot be read."""
    start = H.previous_hour_start(F.col("execution_ts"))
    error = (F.when(F.col("execution_ts").isNull(), F.lit("missing"))
             .when(start.isNull(), F.lit("unreadable")))
    return runs.select(
        "run_id",
        F.date_format(start, H.DATE_FORMAT).alias("date"),
        F.date_format(start, H.HOUR_FORMAT).alias("hour"),
        error.alias("error"))


RUN_HOUR_RESOLUTION_SQL = """
WITH p AS (
  SELECT run_id, execution_ts,
         CASE WHEN regexp_full_match(split_part(execution_ts, ':', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}')
              THEN try_strptime(split_part(execution_ts, ':', 1), '%Y-%m-%dT%H') END AS t
  FROM run_requests)
SELECT run_id, strftime(t - INTERVAL 1 HOUR, '%Y%m%d') AS date, strftime(t - INTERVAL 1 HOUR, '%H') AS hour,
       CASE WHEN execution_ts IS NULL THEN 'missing' WHEN t IS NULL THEN 'unreadable' END AS error
FROM p
"""


def scheduled_rankings(runs: DataFrame, lake: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """The ranking each readable run publishes, one set of rows per run.

    Only the requested hours are scanned (a semi-join on the distinct run
    hours), ranked once each, and joined back to every run of that hour.
    """
    readable = runs.where(F.col("execution_ts").rlike(H.RUN_ARGUMENT_PATTERN))  # a filter Spark can prune the lake by
    resolved = resolve_runs(readable).where(F.col("error").isNull()).select("run_id", "date", "hour")
    wanted = resolved.select(*HOUR).distinct()
    ranked = rank_hours(lake.join(wanted, HOUR, "left_semi"), k=k)
    return resolved.join(ranked, HOUR).select("run_id", "wiki", "count", "date", "hour")


SCHEDULED_RANKING_RUNS_SQL = """
WITH p AS (
  SELECT run_id,
         CASE WHEN regexp_full_match(split_part(execution_ts, ':', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}')
              THEN try_strptime(split_part(execution_ts, ':', 1), '%Y-%m-%dT%H') - INTERVAL 1 HOUR END AS t
  FROM run_requests),
r AS (SELECT run_id, strftime(t, '%Y%m%d') AS date, strftime(t, '%H') AS hour FROM p WHERE t IS NOT NULL),
k AS (
  SELECT wiki, count, date, hour FROM (
    SELECT wiki, count(*) AS count, date, hour,
           row_number() OVER (PARTITION BY date, hour ORDER BY count(*) DESC, wiki ASC NULLS LAST) AS rn
    FROM lake_changes WHERE date IS NOT NULL AND hour IS NOT NULL GROUP BY date, hour, wiki)
  WHERE rn <= 10)
SELECT r.run_id, k.wiki, k.count, k.date, k.hour FROM r JOIN k ON r.date = k.date AND r.hour = k.hour
"""


def approx_hourly_top_k(lake: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Estimated top-k wikis of every lake hour from frequent-items sketches.

    For lakes where exact counting per (hour, wiki) is too costly: memory per
    hour is fixed, and estimates are within 0.001 of the hour's rows.
    """
    timed = lake.where(F.col("date").isNotNull() & F.col("hour").isNotNull())
    return approx_top_k_per_group(timed, HOUR, "wiki", k=k).select("wiki", "est", "date", "hour")


# The dashboard's question for the example hour 2025-03-03 22:00.
EXAMPLE_CHART_HOUR_SQL = """
SELECT wiki, count FROM ranking_history WHERE date = '20250303' AND hour = '22'
"""
