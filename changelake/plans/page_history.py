"""Reports over page changes: reverts, lost captures, growth, pages changed together, and bursts of edits.

A page is a wiki and a title.  Copies of a change share its ``meta_id`` and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changelake.functions import hours as H
from changelake.operators.sessions import SLICE_SECONDS, sessionize

SECONDS_PER_DAY = 86400
_TS_OK = "timestamp BETWEEN -2147483648 AND 2147483647"


def revert_pairs(changes: DataFrame, window: int = 600) -> DataFrame:
    """Changes that restore the length a page had before another editor's change at most ``window`` seconds earlier.

    A change can be reverted in its own stretch of time and in the next one, so both ends of
    a pair meet under (page, length, stretch), and a page that is changed all day is spread over many
    tasks.  There, each change looks back once: at the latest one, or, if the same editor made it, at the
    latest one by anybody else.
    """
    counted = changes.where(H.in_int32_range("timestamp") & F.col("wiki").isNotNull()
                            & (F.col("length_old") != F.col("length_new")))
    page, t = ["wiki", "title", "length", "stretch"], F.col("timestamp")
    stretch = F.floor(t / window)
    rows = counted.select("wiki", "title", "user", "meta_id", "timestamp", F.explode(F.array(
        F.struct(F.lit(False).alias("reverts"), F.col("length_old").alias("length"), stretch.alias("stretch")),
        F.struct(F.lit(False).alias("reverts"), F.col("length_old").alias("length"), (stretch + 1).alias("stretch")),
        F.struct(F.lit(True).alias("reverts"), F.col("length_new").alias("length"), stretch.alias("stretch")),
    )).alias("end")).select("*", "end.*").repartition(*page)
    in_turn = Window.partitionBy(*page, "reverts").orderBy("timestamp", "meta_id")
    earlier = Window.partitionBy(*page).orderBy("timestamp").rangeBetween(Window.unboundedPreceding, -1)
    change = F.struct("timestamp", "meta_id", "user")
    previous = F.lag(change).over(in_turn)
    latest, other = F.col("latest"), F.col("latest.by_other")
    reverted = F.when(latest["change"]["user"] != F.col("user"), latest["change"]).otherwise(other)
    return (rows.withColumn("turn", F.when(previous["user"] != F.col("user"), previous))
            .withColumn("by_other", F.last("turn", ignorenulls=True).over(in_turn))
            .withColumn("latest", F.max(F.when(~F.col("reverts"), F.struct(change.alias("change"), "by_other"))).over(earlier))
            .where("reverts").withColumn("reverted", reverted)
            .where(t - F.col("reverted.timestamp") <= window)
            .select(F.col("meta_id").alias("revert_id"), F.col("reverted.meta_id").alias("reverted_id"), "wiki", "title",
                    F.col("user").alias("reverting_user"), F.col("reverted.user").alias("reverted_user"),
                    F.timestamp_seconds(t).alias("reverted_at"), (t - F.col("reverted.timestamp")).alias("seconds"), "length")
            .dropDuplicates(["revert_id"]))


REVERT_PAIRS_SQL = f"""
WITH c AS (SELECT DISTINCT meta_id, wiki, title, "user", timestamp AS t, length_old, length_new FROM page_changes
           WHERE wiki IS NOT NULL AND {_TS_OK} AND length_old <> length_new)
SELECT b.meta_id AS revert_id, a.meta_id AS reverted_id, b.wiki, b.title, b."user" AS reverting_user,
       a."user" AS reverted_user, to_timestamp(b.t) AS reverted_at, b.t - a.t AS seconds, b.length_new AS length
FROM c b JOIN c a ON a.wiki = b.wiki AND a.title = b.title AND a."user" <> b."user" AND b.t > a.t AND b.t - a.t <= 600
                 AND b.length_new = a.length_old
QUALIFY row_number() OVER (PARTITION BY b.meta_id ORDER BY a.t DESC, a.meta_id DESC) = 1
"""


def archive_gap_report(changes: DataFrame, slice_numbers: int = 1_000_000) -> DataFrame:
    """Change numbers missing from the archive, for every wiki and hour with captured changes.

    Each number gets its place among the wiki's captured ones: its place within a slice of
    ``slice_numbers`` numbers, plus the totals of the slices before.  An hour lacks as many numbers as
    its range is wider than the difference of its places.  No task holds more than a slice.
    """
    slice_of = F.floor(F.col("id") / slice_numbers)
    hour = F.floor(H.int32_epoch("timestamp") / H.SECONDS_PER_HOUR)
    numbers = (changes.where("wiki IS NOT NULL AND id IS NOT NULL")
               .select("wiki", slice_of.alias("slice"), "id", hour.alias("hour_index")).distinct())
    before = Window.partitionBy("wiki").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = (numbers.groupBy("wiki", "slice").agg(F.count_distinct("id").alias("numbers"), F.max("id").alias("last"))
              .select("wiki", "slice", F.coalesce(F.sum("numbers").over(before), F.lit(0)).alias("places"),
                      F.max("last").over(before).alias("last_before")))
    inside = Window.partitionBy("wiki", "slice").orderBy("id")
    lower = F.max("id").over(inside.rangeBetween(Window.unboundedPreceding, -1))
    placed = (numbers.withColumn("place", F.dense_rank().over(inside)).withColumn("lower", lower)
              .where("hour_index IS NOT NULL").join(slices, ["wiki", "slice"])
              .withColumn("place", F.col("place") + F.col("places"))
              .withColumn("lower", F.coalesce("lower", "last_before")))
    start = F.col("hour_index") * H.SECONDS_PER_HOUR
    first, last = F.col("first"), F.col("last")
    return (placed.groupBy("wiki", "hour_index")
            .agg(F.count("*").alias("captured"), F.min(F.struct("id", "place", "lower")).alias("first"),
                 F.max(F.struct("id", "place")).alias("last"))
            .select("wiki", H.date_key(start).alias("date"), H.hour_key(start).alias("hour"), "captured",
                    first["id"].alias("first_id"), last["id"].alias("last_id"),
                    (last["id"] - first["id"] - (last["place"] - first["place"])).alias("missing"),
                    F.coalesce(first["id"] - first["lower"] - 1, F.lit(0)).alias("missing_before")))


ARCHIVE_GAP_REPORT_SQL = f"""
WITH n AS (SELECT wiki, id, row_number() OVER w AS place, lag(id) OVER w AS lower
           FROM (SELECT DISTINCT wiki, id FROM page_changes WHERE wiki IS NOT NULL AND id IS NOT NULL)
           WINDOW w AS (PARTITION BY wiki ORDER BY id)),
h AS (SELECT DISTINCT wiki, id, timestamp // 3600 - CASE WHEN timestamp % 3600 < 0 THEN 1 ELSE 0 END AS h
      FROM page_changes WHERE wiki IS NOT NULL AND id IS NOT NULL AND {_TS_OK})
SELECT wiki, strftime(to_timestamp(h * 3600), '%Y%m%d') AS date, strftime(to_timestamp(h * 3600), '%H') AS hour,
       count(*) AS captured, min(id) AS first_id, max(id) AS last_id,
       max(id) - min(id) - (max(place) - min(place)) AS missing,
       coalesce(min(id) - arg_min_null(lower, id) - 1, 0) AS missing_before
FROM h JOIN n USING (wiki, id) GROUP BY wiki, h
"""


def wiki_size_daily(changes: DataFrame) -> DataFrame:
    """Known pages of each wiki and their total length, at the end of every day with changes.

    A page adds the difference to its last known length on the days it changes; running sums of a wiki's
    days give the totals.  Pages are folded to a row a day before they are put in order.
    """
    day = F.floor(F.col("timestamp") / SECONDS_PER_DAY)
    daily = (changes.where(H.in_int32_range("timestamp") & F.col("wiki").isNotNull() & F.col("length_new").isNotNull())
             .groupBy("wiki", "title", day.alias("day"))
             .agg(F.max_by("length_new", F.struct("timestamp", "revision_new", "meta_id")).cast("bigint").alias("length")))
    earlier = F.lag("length").over(Window.partitionBy("wiki", "title").orderBy("day"))
    grown = (daily.withColumn("earlier", earlier).groupBy("wiki", "day")
             .agg(F.count_if(F.col("earlier").isNull()).alias("new_pages"),
                  F.sum(F.col("length") - F.coalesce("earlier", F.lit(0))).alias("growth")))
    so_far = Window.partitionBy("wiki").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return grown.select("wiki", H.date_key(F.col("day") * SECONDS_PER_DAY).alias("date"),
                        F.sum("new_pages").over(so_far).alias("pages"), F.sum("growth").over(so_far).alias("total_length"))


WIKI_SIZE_DAILY_SQL = f"""
WITH c AS (SELECT *, CAST(to_timestamp(timestamp) AS DATE) AS day FROM page_changes
           WHERE {_TS_OK} AND wiki IS NOT NULL AND length_new IS NOT NULL),
l AS (SELECT d.wiki, d.day, c.title, c.length_new FROM (SELECT DISTINCT wiki, day FROM c) d
      JOIN c ON c.wiki = d.wiki AND c.day <= d.day
      QUALIFY row_number() OVER (PARTITION BY d.wiki, d.day, c.title
                                 ORDER BY c.timestamp DESC, c.revision_new DESC NULLS LAST, c.meta_id DESC) = 1)
SELECT wiki, strftime(day, '%Y%m%d') AS date, count(*) AS pages, CAST(sum(length_new) AS BIGINT) AS total_length
FROM l GROUP BY wiki, day
"""


def co_edited_titles(changes: DataFrame, least: int = 3, gap: int = 1800) -> DataFrame:
    """Pairs of pages that at least ``least`` sessions of people both changed, with their Jaccard similarity.

    A session ends at a pause above ``gap`` seconds.  A title in fewer than ``least`` sessions can't be in
    a pair, so those are gone before titles are paired within sessions.
    """
    people = (changes.where(H.in_int32_range("timestamp") & F.col("wiki").isNotNull() & ~F.col("bot")
                            & F.col("type").isin("edit", "new"))
              .select("wiki", "user", "title", "timestamp").distinct())
    slice_of = F.floor(F.col("timestamp") / SLICE_SECONDS)
    sessions = (sessionize(people, ["wiki", "user"], "timestamp", gap)
                .withColumn("slice", F.explode(F.sequence(F.floor(F.col("session_start") / SLICE_SECONDS),
                                                          F.floor(F.col("session_end") / SLICE_SECONDS)))))
    visits = (people.withColumn("slice", slice_of).join(sessions, ["wiki", "user", "slice"])
              .where(F.col("timestamp").between(F.col("session_start"), F.col("session_end")))
              .select("wiki", "title", "user", "session_start").distinct())
    often = visits.groupBy("wiki", "title").agg(F.count("*").alias("sessions")).where(F.col("sessions") >= least)
    visits = visits.join(often, ["wiki", "title"])

    def side(name: str) -> DataFrame:
        return visits.select("wiki", "user", "session_start", F.col("title").alias(f"title_{name}"),
                             F.col("sessions").alias(f"sessions_{name}"))

    pair = ["wiki", "title_a", "title_b", "sessions_a", "sessions_b"]
    return (side("a").join(side("b"), ["wiki", "user", "session_start"]).where("title_a < title_b")
            .groupBy(*pair).agg(F.count("*").alias("shared")).where(F.col("shared") >= least)
            .withColumn("similarity", F.col("shared") / (F.col("sessions_a") + F.col("sessions_b") - F.col("shared"))))


CO_EDITED_TITLES_SQL = f"""
WITH c AS (SELECT DISTINCT wiki, "user", title, timestamp AS t FROM page_changes
           WHERE {_TS_OK} AND wiki IS NOT NULL AND NOT bot AND type IN ('edit', 'new')),
g AS (SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY wiki, "user" ORDER BY t) <= 1800 THEN 0 ELSE 1 END AS new FROM c),
v AS (SELECT DISTINCT wiki, title, "user", sum(new) OVER (PARTITION BY wiki, "user" ORDER BY t) AS session FROM g),
n AS (SELECT wiki, title, count(*) AS sessions FROM v GROUP BY wiki, title)
SELECT a.wiki, a.title AS title_a, b.title AS title_b, x.sessions AS sessions_a, y.sessions AS sessions_b,
       count(*) AS shared, count(*) / (x.sessions + y.sessions - count(*)) AS similarity
FROM v a JOIN v b ON a.wiki = b.wiki AND a."user" = b."user" AND a.session = b.session AND a.title < b.title
     JOIN n x ON x.wiki = a.wiki AND x.title = a.title JOIN n y ON y.wiki = b.wiki AND y.title = b.title
GROUP BY a.wiki, a.title, b.title, x.sessions, y.sessions HAVING count(*) >= 3
"""


def editor_retention(events: DataFrame) -> DataFrame:
    """Of the people first seen on a wiki on one day, how many change it on each later day."""
    day = F.floor(F.col("timestamp") / SECONDS_PER_DAY)
    days = (events.where(H.in_int32_range("timestamp") & F.col("wiki").isNotNull() & ~F.col("bot"))
            .select("wiki", "user", day.alias("day")).distinct())
    first = F.min("day").over(Window.partitionBy("wiki", "user"))
    active = (days.withColumn("first", first).groupBy("wiki", "first", (F.col("day") - F.col("first")).alias("later"))
              .agg(F.count("*").alias("active")))
    newcomers = F.max(F.when(F.col("later") == 0, F.col("active"))).over(Window.partitionBy("wiki", "first"))
    return (active.withColumn("newcomers", newcomers)
            .select("wiki", H.date_key(F.col("first") * SECONDS_PER_DAY).alias("first_day"),
                    F.col("later").cast("int").alias("days_later"), "newcomers", "active",
                    (F.col("active") / F.col("newcomers")).alias("share")))


EDITOR_RETENTION_SQL = f"""
WITH d AS (SELECT DISTINCT wiki, "user", CAST(to_timestamp(timestamp) AS DATE) AS day FROM change_events
           WHERE {_TS_OK} AND wiki IS NOT NULL AND NOT bot),
f AS (SELECT *, min(day) OVER (PARTITION BY wiki, "user") AS first FROM d),
n AS (SELECT wiki, first, count(DISTINCT "user") AS newcomers FROM f GROUP BY ALL)
SELECT wiki, strftime(first, '%Y%m%d') AS first_day, CAST(day - first AS INTEGER) AS days_later, newcomers,
       count(*) AS active, count(*) / newcomers AS share
FROM f JOIN n USING (wiki, first) GROUP BY wiki, first, day, newcomers
"""


def counted_edits(changes: DataFrame) -> DataFrame:
    """Edits and new pages by people, with a page and an event time: ``(meta_id, wiki, title, user, t)``."""
    return (changes.where(F.col("type").isin("edit", "new") & ~F.col("bot") & F.col("wiki").isNotNull()
                          & H.in_int32_range("timestamp"))
            .select("meta_id", "wiki", "title", "user", F.col("timestamp").alias("t")))


def busy_times(edits: DataFrame, window: int = 600, editors: int = 5) -> DataFrame:
    """Times ``(wiki, title, t)`` of edits by which at least ``editors`` people edited the page within ``window`` seconds.

    Someone counts from an edit until ``window`` seconds later or their next edit, whichever comes
    first.  The number of people is then a running sum of ones that begin and end.  A page is cut into
    stretches of time, so one that is edited all day is spread over many tasks; an edit that still
    counts in the next stretch takes part there too.
    """
    slice_seconds = max(SLICE_SECONDS, window)
    stretch, t = ["wiki", "title", "stretch"], F.col("t")
    rows = edits.select("wiki", "title", "user", "t", F.explode(F.array_distinct(F.array(
        F.floor(t / slice_seconds), F.floor((t + window - 1) / slice_seconds)))).alias("stretch")).repartition(*stretch)
    again = F.lead("t").over(Window.partitionBy(*stretch, "user").orderBy("t"))
    steps = rows.withColumn("until", F.least(again, t + window)).select(*stretch, F.inline(F.array(
        F.struct(t.alias("t"), F.lit(1).alias("step")), F.struct(F.col("until").alias("t"), F.lit(-1).alias("step")))))
    return (steps.withColumn("people", F.sum("step").over(Window.partitionBy(*stretch).orderBy("t")))
            .where((F.col("step") == 1) & (F.col("people") >= editors) & (F.floor(t / slice_seconds) == F.col("stretch")))
            .select("wiki", "title", "t").distinct())


def edit_bursts(edits: DataFrame, busy: DataFrame, window: int = 600) -> DataFrame:
    """Busy times at most ``window`` seconds apart as one burst, with the people and edits that led to it and made it."""
    def slice_of(t):
        return F.floor(t / SLICE_SECONDS)

    start, end = F.col("session_start"), F.col("session_end")
    bursts = sessionize(busy, ["wiki", "title"], "t", window).select(
        "wiki", "title", "session_start", "session_end",
        F.explode(F.sequence(slice_of(start - window), slice_of(end))).alias("slice"))
    return (edits.withColumn("slice", slice_of(F.col("t"))).join(bursts, ["wiki", "title", "slice"])
            .where((F.col("t") > start - window) & (F.col("t") <= end))
            .groupBy("wiki", "title", "session_start", "session_end")
            .agg(F.count_distinct("user").alias("editors"), F.count_distinct("meta_id").alias("changes"))
            .select("wiki", "title", F.timestamp_seconds(start).alias("started"), F.timestamp_seconds(end).alias("ended"),
                    "editors", "changes"))


BREAKING_PAGES_SQL = f"""
WITH c AS (SELECT DISTINCT meta_id, wiki, title, "user" AS editor, timestamp AS t FROM page_changes
           WHERE type IN ('edit', 'new') AND NOT bot AND wiki IS NOT NULL AND {_TS_OK}),
busy AS (SELECT a.wiki, a.title, a.t FROM c a JOIN c b ON b.wiki = a.wiki AND b.title = a.title AND b.t > a.t - 600 AND b.t <= a.t
         GROUP BY ALL HAVING count(DISTINCT b.editor) >= 5),
steps AS (SELECT *, coalesce(t - lag(t) OVER (PARTITION BY wiki, title ORDER BY t) <= 600, false) AS goes_on FROM busy),
bursts AS (SELECT wiki, title, min(t) AS s, max(t) AS e FROM (
               SELECT *, count(*) FILTER (NOT goes_on) OVER (PARTITION BY wiki, title ORDER BY t) AS burst FROM steps)
           GROUP BY wiki, title, burst)
SELECT wiki, title, to_timestamp(s) AS started, to_timestamp(e) AS ended, count(DISTINCT editor) AS editors, count(*) AS changes
FROM bursts JOIN c USING (wiki, title) WHERE t > s - 600 AND t <= e GROUP BY wiki, title, s, e
"""
