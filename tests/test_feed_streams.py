from collections import Counter

import pytest

from changelake.jobs import feed as FJ
from changelake.jobs import streams as SJ
from changelake.plans import ingest as IP
from changelake.plans import landing as LP
from changelake.tables import table_path
from tests.sql_check import assert_matches_sql


@pytest.mark.parametrize("where", ["sf001", "odd"])
@pytest.mark.parametrize("name", ["INGEST_CHANGES", "INGEST_REJECTS", "FEED_CAPTURE_STATS", "FEED_TO_RANKING"])
def test_feed_jobs_match_sql(spark, request, where, name):
    d = request.getfixturevalue(where)
    assert_matches_sql(getattr(FJ, name.lower())(spark, d), getattr(IP, name + "_SQL"), d)


@pytest.fixture(scope="module")
def in_folders(spark, sf0001, tmp_path_factory):
    """A jobs folder whose tables are folders of several files each."""
    d = str(tmp_path_factory.mktemp("tables"))
    for name in ("feed_frames", "topic_records"):
        spark.read.parquet(table_path(sf0001, name)).repartition(3).write.parquet(table_path(d, name))
    return d


def test_ingest_reads_frames_in_several_files(spark, sf0001, in_folders):
    found = FJ.ingest_changes(spark, in_folders)
    assert_matches_sql(found, IP.INGEST_CHANGES_SQL, sf0001)


def test_the_whole_flow_reads_frames_in_several_files(spark, sf0001, in_folders):
    assert_matches_sql(FJ.feed_to_ranking(spark, in_folders), IP.FEED_TO_RANKING_SQL, sf0001)


def test_dedup_within_a_horizon_reads_records_in_several_files(spark, sf0001, in_folders):
    found, expected = (Counter(SJ.stream_dedup_within_horizon(spark, d).collect()) for d in (in_folders, sf0001))
    assert found and found == expected


def test_running_counts_read_records_in_several_files(spark, sf0001, in_folders):
    assert_matches_sql(SJ.stream_hourly_counts(spark, in_folders), LP.RUNNING_HOURLY_COUNTS_SQL, sf0001)


@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_land_changes_stream_equals_batch(spark, request, where):
    d = request.getfixturevalue(where)
    assert_matches_sql(SJ.land_changes(spark, d), LP.LAND_CHANGES_SQL, d)


@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_stream_counts_and_ranking(spark, request, where):
    d = request.getfixturevalue(where)
    assert_matches_sql(SJ.stream_hourly_counts(spark, d), LP.RUNNING_HOURLY_COUNTS_SQL, d)
    assert_matches_sql(SJ.stream_hourly_top_k(spark, d), LP.RUNNING_HOURLY_TOP_K_SQL, d)
    assert_matches_sql(SJ.stream_dedup_messages(spark, d), LP.DISTINCT_MESSAGES_SQL, d)


def test_watermarked_counts_close_hours_behind_the_watermark(spark, sf001):
    # One batch of every record: nothing is late within it, so every hour that
    # ends at or before the watermark (latest event time minus two hours) is
    # closed with its full count, and no later hour is emitted yet.
    from tests.sql_check import duckdb_rows
    closed = {(r.date, r.hour, r.wiki): r["count"]
              for r in SJ.stream_watermarked_hourly_counts(spark, sf001).collect()}
    full = {(r.date, r.hour, r.wiki): r["count"] for r in SJ.stream_hourly_counts(spark, sf001).collect()}
    (latest,), = duckdb_rows(LP.DECODED_MESSAGES_SQL + "SELECT max(t) FROM d", sf001)[1]
    watermark = latest - 2 * 3600

    def hour_end(date, hour):
        import datetime as dt
        start = dt.datetime.strptime(date + hour, "%Y%m%d%H").replace(tzinfo=dt.timezone.utc)
        return int(start.timestamp()) + 3600

    expected = {k: n for k, n in full.items() if hour_end(k[0], k[1]) <= watermark}
    assert expected and closed == expected
