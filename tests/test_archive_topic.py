import pytest

from changelake.jobs import archive as A
from changelake.jobs import topic as T
from changelake.operators.sessions import sessionize
from changelake.plans import archive_reports as AR
from changelake.plans import landing as LP
from changelake.plans import topic_reports as TR
from tests.sql_check import assert_matches_sql, duckdb_rows

ARCHIVE = ["DOMAIN_MIX", "BACKFILL_MESSAGES_FROM_ARCHIVE", "ARCHIVE_HOURLY_TOP_K", "CHANGE_TYPE_COUNTS",
           "BYTES_CHANGED_HOURLY", "TOP_TITLES_PER_WIKI", "TOP_EDITORS_PER_WIKI", "EDITOR_SESSIONS"]
TOPIC = ["TOPIC_OFFSET_GAPS", "TOPIC_BATCH_SCAN", "LATE_ARRIVALS", "MESSAGE_QUALITY_REPORT",
         "DEDUP_MESSAGES", "RERANK_LATE_HOURS"]


@pytest.mark.parametrize("name", ARCHIVE)
def test_archive_jobs_match_sql(spark, sf001, name):
    assert_matches_sql(getattr(A, name.lower())(spark, sf001), getattr(AR, name + "_SQL"), sf001)


@pytest.mark.parametrize("name", ARCHIVE)
def test_archive_jobs_on_odd_rows(spark, odd, name):
    assert_matches_sql(getattr(A, name.lower())(spark, odd), getattr(AR, name + "_SQL"), odd)


@pytest.mark.parametrize("name", TOPIC)
def test_topic_jobs_match_sql(spark, sf001, name):
    assert_matches_sql(getattr(T, name.lower())(spark, sf001), getattr(TR, name + "_SQL"), sf001)


@pytest.mark.parametrize("name", TOPIC)
def test_topic_jobs_on_odd_rows(spark, odd, name):
    assert_matches_sql(getattr(T, name.lower())(spark, odd), getattr(TR, name + "_SQL"), odd)


@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_reland_matches_sql(spark, request, where):
    d = request.getfixturevalue(where)
    assert_matches_sql(T.reland_from_topic(spark, d), LP.LAND_CHANGES_SQL, d)


def test_distinct_editors_within_error(spark, sf001):
    est = {(r.wiki, r.date): r.editors for r in A.approx_distinct_editors(spark, sf001).collect()}
    _, exact = duckdb_rows(AR.EXACT_DISTINCT_EDITORS_SQL, sf001)
    assert len(est) == len(exact)
    errors = [abs(est[(w, d)] - n) / n for w, d, n in exact]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_delay_quantiles_are_delays_of_the_right_rank(spark, sf001):
    got = {(r.date, r.hour): r for r in T.arrival_delay_quantiles(spark, sf001).collect()}
    sql = LP.DECODED_MESSAGES_SQL + """
      SELECT strftime(to_timestamp(t), '%Y%m%d'), strftime(to_timestamp(t), '%H'),
             list((epoch_us(timestamp) - t * 1000000) / 1e6 ORDER BY (epoch_us(timestamp) - t * 1000000))
      FROM d WHERE t IS NOT NULL GROUP BY 1, 2"""
    _, exact = duckdb_rows(sql, sf001)
    assert len(got) == len(exact)
    for d, h, delays in exact:
        r = got[(d, h)]
        n = len(delays)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(delays) if abs(x - v) < 1e-9]
            assert ranks, (d, h, v)
            assert any(abs(rk - q * n) <= 0.01 * n + 1 for rk in ranks), (d, h, q, v, ranks[:3], n)


def test_sessions_of_a_hot_editor_cross_slices(spark):
    # made-up editor activity: one busy editor spanning several hours, one quiet one
    rows = [("w", "bot", t) for t in range(0, 4 * 3600, 600)] + [("w", "bot", 20000), ("w", "bot", 20000),
                                                                   ("w", "x", 5), ("w", "x", 1806)]
    ev = spark.createDataFrame(rows, "wiki string, user string, timestamp bigint")
    out = sorted((r.user, r.session_start, r.session_end, r.changes)
                 for r in sessionize(ev, ["wiki", "user"], "timestamp", 1800).collect())
    assert out == [("bot", 0, 4 * 3600 - 600, 24), ("bot", 20000, 20000, 2), ("x", 5, 5, 1), ("x", 1806, 1806, 1)]


def test_stored_daily_sketches_answer_ranges(spark, sf001, tmp_path):
    events = A.archive_of(spark, sf001)
    path = str(tmp_path / "sketches")
    AR.daily_editor_sketches(events).write.parquet(path)
    est = {r.wiki: r.editors for r in AR.distinct_editors_between(spark.read.parquet(path)).collect()}
    _, exact = duckdb_rows(AR.EXACT_DISTINCT_EDITORS_PER_WIKI_SQL, sf001)
    assert set(est) == {w for w, _ in exact}
    errors = [abs(est[w] - n) / n for w, n in exact]
    assert max(errors) <= 0.15 and sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
    one_day = AR.distinct_editors_between(spark.read.parquet(path), "20250305", "20250306").collect()
    daily = {r.wiki: r.editors for r in A.approx_distinct_editors(spark, sf001).where("date = '20250305'").collect()}
    for r in one_day:
        assert abs(r.editors - daily[r.wiki]) <= max(2, 0.05 * daily[r.wiki])
