"""Reports and rebuilds from the archive of raw change events.

Time keys are computed on integer day and hour indexes of the event time
(epoch seconds within the signed 32-bit range) and formatted only after
aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changelake.functions import hours as H
from changelake.functions.feed import domain_kept
from changelake.operators.sessions import sessionize
from changelake.operators.topk import count_by, ranked_per_group, top_k_per_group

SECONDS_PER_DAY = 86400

# SQL building blocks of the statements below: the event time in
# signed 32-bit range, and the ingest domain rule.
_TS_OK = "timestamp BETWEEN -2147483648 AND 2147483647"
_KEPT = r"regexp_full_match(meta_domain, '[a-z]+\.wikipedia\.org')"


def _day_index(ts: str = "timestamp"):
    return F.floor(F.col(ts) / F.lit(SECONDS_PER_DAY)).cast("bigint")


def _date_of_day(idx: str):
    return H.date_key(F.col(idx) * F.lit(SECONDS_PER_DAY))


def timed(events: DataFrame) -> DataFrame:
    """Events whose time is a signed 32-bit epoch."""
    return events.where(H.in_int32_range("timestamp"))


def domain_mix(events: DataFrame) -> DataFrame:
    """Events per host, with whether the ingest filter keeps that host."""
    return (count_by(events, ["meta_domain"], "events")
            .select(F.col("meta_domain").alias("domain"), "events",
                    domain_kept("meta_domain").alias("kept")))


DOMAIN_MIX_SQL = f"""
SELECT meta_domain AS domain, count(*) AS events, {_KEPT} AS kept FROM change_events GROUP BY meta_domain
"""


def archive_messages(events: DataFrame) -> DataFrame:
    """The ingest filter and projection over archived events, repeats kept."""
    return events.where(domain_kept("meta_domain")).select("id", "wiki", "timestamp", "bot")


BACKFILL_MESSAGES_FROM_ARCHIVE_SQL = f"""
SELECT id, wiki, timestamp, bot FROM change_events WHERE {_KEPT}
"""


def archive_hourly_top_k(events: DataFrame, k: int = 10) -> DataFrame:
    """Hourly top-k wikis of the kept archive events, straight from the archive."""
    kept = timed(events.where(domain_kept("meta_domain")))
    counts = count_by(kept.withColumn("_h", H.hour_index("timestamp")), ["_h", "wiki"])
    top = top_k_per_group(counts, ["_h"], "wiki", k=k)
    return top.select("wiki", "count", H.date_of_hour_index("_h").alias("date"),
                      H.hour_of_hour_index("_h").alias("hour"))


ARCHIVE_HOURLY_TOP_K_SQL = f"""
SELECT wiki, count, strftime(to_timestamp(h * 3600), '%Y%m%d') AS date, strftime(to_timestamp(h * 3600), '%H') AS hour
FROM (
  SELECT wiki, h, count(*) AS count,
         row_number() OVER (PARTITION BY h ORDER BY count(*) DESC, wiki ASC NULLS LAST) AS rn
  FROM (SELECT wiki, floor(timestamp / 3600)::BIGINT AS h FROM change_events WHERE {_KEPT} AND {_TS_OK})
  GROUP BY h, wiki)
WHERE rn <= 10
"""


def change_type_counts(events: DataFrame) -> DataFrame:
    """Changes per wiki, day and change type."""
    counts = count_by(timed(events).withColumn("_d", _day_index()), ["wiki", "_d", "type"], "changes")
    return counts.select("wiki", _date_of_day("_d").alias("date"), "type", "changes")


CHANGE_TYPE_COUNTS_SQL = f"""
SELECT wiki, strftime(to_timestamp(timestamp), '%Y%m%d') AS date, type, count(*) AS changes
FROM change_events WHERE {_TS_OK} GROUP BY ALL
"""


def bytes_changed_hourly(events: DataFrame) -> DataFrame:
    """Net bytes added or removed per wiki and hour; a new page's old length counts as 0."""
    sized = F.col("length_new").isNotNull()
    delta = F.col("length_new").cast("bigint") - F.coalesce(F.col("length_old").cast("bigint"), F.lit(0))
    agg = (timed(events).withColumn("_h", H.hour_index("timestamp"))
           .groupBy("wiki", "_h").agg(
               F.count("length_new").alias("sized_changes"),
               F.coalesce(F.sum(F.when(sized, delta)), F.lit(0)).cast("bigint").alias("net_bytes")))
    return agg.select("wiki", H.date_of_hour_index("_h").alias("date"),
                      H.hour_of_hour_index("_h").alias("hour"), "sized_changes", "net_bytes")


BYTES_CHANGED_HOURLY_SQL = f"""
SELECT wiki, strftime(to_timestamp(timestamp), '%Y%m%d') AS date, strftime(to_timestamp(timestamp), '%H') AS hour,
       count(length_new) AS sized_changes,
       coalesce(sum(length_new::BIGINT - coalesce(length_old, 0)::BIGINT) FILTER (WHERE length_new IS NOT NULL), 0)::BIGINT AS net_bytes
FROM change_events WHERE {_TS_OK} GROUP BY ALL
"""


def top_titles_per_wiki(events: DataFrame, k: int = 10) -> DataFrame:
    """Each wiki's most changed titles per day, ranks at most k with ties."""
    rows = timed(events).where(F.col("wiki").isNotNull() & F.col("title").isNotNull())
    counts = count_by(rows.withColumn("_d", _day_index()), ["wiki", "_d", "title"], "changes")
    ranked = ranked_per_group(counts, ["wiki", "_d"], "changes", k)
    return ranked.select("wiki", _date_of_day("_d").alias("date"), "title", "changes", "rank")


TOP_TITLES_PER_WIKI_SQL = f"""
SELECT wiki, date, title, changes, rk::INTEGER AS rank FROM (
  SELECT *, rank() OVER (PARTITION BY wiki, date ORDER BY changes DESC) AS rk FROM (
    SELECT wiki, strftime(to_timestamp(timestamp), '%Y%m%d') AS date, title, count(*) AS changes
    FROM change_events WHERE {_TS_OK} AND wiki IS NOT NULL AND title IS NOT NULL
    GROUP BY 1, 2, 3))
WHERE rk <= 10
"""


def top_editors_per_wiki(events: DataFrame, k: int = 10) -> DataFrame:
    """Each wiki's most active editors per day, ranks at most k with ties, with a bot flag."""
    rows = timed(events).where(F.col("wiki").isNotNull() & F.col("user").isNotNull())
    counts = (rows.withColumn("_d", _day_index())
              .groupBy("wiki", "_d", "user")
              .agg(F.count(F.lit(1)).alias("changes"),
                   F.coalesce(F.bool_or("bot"), F.lit(False)).alias("bot")))
    ranked = ranked_per_group(counts, ["wiki", "_d"], "changes", k)
    return ranked.select("wiki", _date_of_day("_d").alias("date"), "user", "changes", "rank", "bot")


TOP_EDITORS_PER_WIKI_SQL = f"""
SELECT wiki, date, "user", changes, rk::INTEGER AS rank, bot FROM (
  SELECT *, rank() OVER (PARTITION BY wiki, date ORDER BY changes DESC) AS rk FROM (
    SELECT wiki, strftime(to_timestamp(timestamp), '%Y%m%d') AS date, "user", count(*) AS changes,
           coalesce(bool_or(bot), false) AS bot
    FROM change_events WHERE {_TS_OK} AND wiki IS NOT NULL AND "user" IS NOT NULL
    GROUP BY 1, 2, 3))
WHERE rk <= 10
"""

# Sketch size of the stored daily editor sketches: 2^12 registers, about
# 1.6% relative standard error, a few kilobytes per wiki and day.
EDITOR_SKETCH_LG_K = 12


def daily_editor_sketches(events: DataFrame, lg_k: int = EDITOR_SKETCH_LG_K) -> DataFrame:
    """One mergeable HyperLogLog sketch of editors per wiki and day (binary).

    Stored once, the sketches answer distinct-editor questions over any set
    of days by union, without scanning the archive again.
    """
    rows = timed(events).where(F.col("wiki").isNotNull() & F.col("user").isNotNull())
    agg = (rows.withColumn("_d", _day_index()).groupBy("wiki", "_d")
           # A sketch skips empty strings, so every name gets a character in front.
           .agg(F.hll_sketch_agg(F.concat(F.lit("@"), "user"), lg_k).alias("sketch")))
    return agg.select("wiki", _date_of_day("_d").alias("date"), "sketch")


def approx_distinct_editors(events: DataFrame, lg_k: int = EDITOR_SKETCH_LG_K) -> DataFrame:
    """Estimated distinct editors per wiki and day."""
    return daily_editor_sketches(events, lg_k).select(
        "wiki", "date", F.hll_sketch_estimate("sketch").alias("editors"))


def distinct_editors_between(sketches: DataFrame, start: str | None = None,
                             end: str | None = None) -> DataFrame:
    """Estimated distinct editors per wiki over the days ``[start, end)`` (``yyyyMMdd``)."""
    days = sketches
    if start is not None:
        days = days.where(F.col("date") >= start)
    if end is not None:
        days = days.where(F.col("date") < end)
    return (days.groupBy("wiki").agg(F.hll_union_agg("sketch", True).alias("_u"))
            .select("wiki", F.hll_sketch_estimate("_u").alias("editors")))


EXACT_DISTINCT_EDITORS_SQL = f"""
SELECT wiki, strftime(to_timestamp(timestamp), '%Y%m%d') AS date, count(DISTINCT "user") AS editors
FROM change_events WHERE {_TS_OK} AND wiki IS NOT NULL AND "user" IS NOT NULL GROUP BY ALL
"""

SESSION_GAP_SECONDS = 1800


def editor_sessions(events: DataFrame, gap: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Each editor's changes on a wiki cut into sessions at gaps above ``gap`` seconds."""
    rows = timed(events).where(F.col("wiki").isNotNull() & F.col("user").isNotNull())
    s = sessionize(rows, ["wiki", "user"], "timestamp", gap)
    return s.select("wiki", "user", F.timestamp_seconds("session_start").alias("session_start"),
                    F.timestamp_seconds("session_end").alias("session_end"), "changes")


EDITOR_SESSIONS_SQL = f"""
WITH e AS (
  SELECT wiki, "user", timestamp AS t FROM change_events
  WHERE {_TS_OK} AND wiki IS NOT NULL AND "user" IS NOT NULL),
g AS (SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY wiki, "user" ORDER BY t) <= 1800 THEN 0 ELSE 1 END AS new FROM e),
s AS (SELECT *, sum(new) OVER (PARTITION BY wiki, "user" ORDER BY t ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT wiki, "user", to_timestamp(min(t)) AS session_start, to_timestamp(max(t)) AS session_end, count(*) AS changes
FROM s GROUP BY wiki, "user", sid
"""

EXACT_DISTINCT_EDITORS_PER_WIKI_SQL = f"""
SELECT wiki, count(DISTINCT "user") AS editors
FROM change_events WHERE {_TS_OK} AND wiki IS NOT NULL AND "user" IS NOT NULL GROUP BY wiki
"""


OUTLIER_MIN_HISTORY = 24
OUTLIER_MIN_CHANGES = 5
OUTLIER_SIGMAS = 3


def editor_hourly_rate_outliers(events: DataFrame) -> DataFrame:
    """Hours in which an editor makes far more changes than in their own earlier active hours.

    The limit is the mean plus three population deviations of at least 24
    such hours, and five changes.  Copies of a change count once.  A window
    partition holds one editor's active hours, however busy they are.
    """
    changes = timed(events).select("meta_id", "user", "timestamp", "bot").distinct()
    hours = changes.groupBy("user", H.hour_index("timestamp").alias("_h")).agg(
        F.count(F.lit(1)).alias("changes"), F.coalesce(F.bool_or("bot"), F.lit(False)).alias("flagged"))
    before = Window.partitionBy("user").orderBy("_h").rowsBetween(Window.unboundedPreceding, -1)
    c, n = F.col("changes").cast("double"), F.col("_n").cast("double")
    # Compared through sums, which are exact, instead of through mean and deviation.
    above, spread = n * c - F.col("_s1"), F.greatest(n * F.col("_s2") - F.col("_s1") * F.col("_s1"), F.lit(0.0))
    return (hours.withColumns({"_n": F.count(F.lit(1)).over(before), "_s1": F.sum(c).over(before),
                               "_s2": F.sum(c * c).over(before)})
            .where((F.col("_n") >= OUTLIER_MIN_HISTORY) & (F.col("changes") >= OUTLIER_MIN_CHANGES)
                   & (above > 0) & (above * above > OUTLIER_SIGMAS ** 2 * spread))
            .select("user", H.date_of_hour_index("_h").alias("date"), H.hour_of_hour_index("_h").alias("hour"),
                    "changes", (F.col("_s1") / n).alias("mean"), (F.sqrt(spread) / n).alias("sd"), "flagged"))


EDITOR_HOURLY_RATE_OUTLIERS_SQL = f"""
WITH c AS (
  SELECT "user", floor(timestamp / 3600)::BIGINT AS h, count(DISTINCT meta_id) AS changes,
         coalesce(bool_or(bot), false) AS flagged
  FROM change_events WHERE {_TS_OK} GROUP BY ALL),
s AS (
  SELECT *, count(*) OVER w AS n, avg(changes) OVER w AS mean, stddev_pop(changes) OVER w AS sd
  FROM c WINDOW w AS (PARTITION BY "user" ORDER BY h ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT "user", strftime(make_timestamp(h * 3600 * 1000000), '%Y%m%d') AS date,
       strftime(make_timestamp(h * 3600 * 1000000), '%H') AS hour, changes, mean, sd, flagged
FROM s WHERE n >= 24 AND changes >= 5 AND changes > mean + 3 * sd + 1e-9
"""


def wiki_editor_overlap(events: DataFrame) -> DataFrame:
    """How many editors every two wikis share, for pairs that share any.

    An editor adds one pair for every two of their wikis, of which there are
    few; pairs are counted before they are shuffled.
    """
    editors = events.where(F.col("wiki").isNotNull() & F.col("user").isNotNull()).select("wiki", "user").distinct()
    sizes = editors.groupBy("wiki").agg(F.count(F.lit(1)).alias("editors"))
    a, b = (editors.select("user", F.col("wiki").alias(f"wiki_{x}")) for x in "ab")
    shared = (a.join(b, "user").where("wiki_a < wiki_b").groupBy("wiki_a", "wiki_b")
              .agg(F.count(F.lit(1)).alias("shared")))
    for x in "ab":
        shared = shared.join(sizes.select(F.col("wiki").alias(f"wiki_{x}"), F.col("editors").alias(f"editors_{x}")),
                             f"wiki_{x}")
    return shared.select("wiki_a", "wiki_b", "editors_a", "editors_b", "shared",
                         (F.col("shared") / (F.col("editors_a") + F.col("editors_b") - F.col("shared"))).alias("similarity"))


WIKI_EDITOR_OVERLAP_SQL = """
WITH e AS (SELECT DISTINCT wiki, "user" FROM change_events WHERE wiki IS NOT NULL AND "user" IS NOT NULL),
n AS (SELECT wiki, count(*) AS editors FROM e GROUP BY wiki),
s AS (SELECT a.wiki AS wiki_a, b.wiki AS wiki_b, count(*) AS shared
      FROM e a JOIN e b ON a."user" = b."user" AND a.wiki < b.wiki GROUP BY ALL)
SELECT wiki_a, wiki_b, x.editors AS editors_a, y.editors AS editors_b, shared,
       shared / (x.editors + y.editors - shared) AS similarity
FROM s JOIN n x ON x.wiki = wiki_a JOIN n y ON y.wiki = wiki_b
"""
