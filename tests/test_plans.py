"""Physical-plan checks: pruning, pushdown, top-k fusion and no Python evaluation."""

import io
from contextlib import redirect_stdout

import pytest

from changelake.jobs import archive as AJ
from changelake.jobs import ranking as RJ
from changelake.jobs import topic as TJ
from changelake.plans import archive_reports as A
from changelake.plans import ingest as I
from changelake.plans import lake_reports as L
from changelake.plans import ranking as R
from changelake.plans import topic_reports as T
from changelake.plans.landing import landed_rows
from changelake.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def partitioned_lake(spark, sf001):
    df = TJ.reland_from_topic(spark, sf001)
    return df


def test_one_hour_ranking_prunes_partitions_and_columns(spark, partitioned_lake):
    p = plan(R.hour_ranking(partitioned_lake, "20250312", "16"))
    assert "PartitionFilters: [isnotnull(date" in p
    assert "= 20250312)" in p and "= 16)" in p
    assert "ReadSchema: struct<wiki:string>" in p
    assert "TakeOrderedAndProject" in p


def test_flat_lake_pushes_hour_filters(spark, sf001):
    p = plan(R.hour_ranking(RJ.lake_of(spark, sf001), "20250312", "16"))
    assert "PushedFilters: [IsNotNull(date), IsNotNull(hour), EqualTo(date,20250312), EqualTo(hour,16)]" in p
    assert "ReadSchema: struct<wiki:string,date:string,hour:string>" in p


def test_range_ranking_limits_each_group_before_the_shuffle(spark, sf001):
    p = plan(R.rank_hours(RJ.lake_of(spark, sf001)))
    assert p.count("WindowGroupLimit") >= 2
    assert "HashAggregate" in p and "partial_count" in p


def test_reports_read_only_needed_columns(spark, sf001):
    assert "ReadSchema: struct<meta_domain:string>" in plan(AJ.domain_mix(spark, sf001))
    assert "ReadSchema: struct<wiki:string,bot:boolean,date:string,hour:string>" in \
        plan(L.hourly_volume(RJ.lake_of(spark, sf001)))
    assert "ReadSchema: struct<topic:string,partition:int,offset:bigint>" in \
        plan(TJ.topic_offset_gaps(spark, sf001))


def _pure_plans(spark, d):
    lake = RJ.lake_of(spark, d)
    events = read_table(spark, d, "change_events")
    records = TJ.topic_records(spark, d)
    frames = read_table(spark, d, "feed_frames")
    return [R.rank_hours(lake), R.daily_top_k(lake), R.hourly_top_k_share(lake), R.hourly_rank_changes(lake),
            R.ranking_drift(lake, RJ.published_rankings(spark, d)), R.approx_hourly_top_k(lake),
            L.hourly_volume(lake), L.duplicate_report(lake), L.editions_summary(lake),
            L.volume_anomalies(lake, 0, 10 ** 7), A.editor_sessions(events), A.top_editors_per_wiki(events),
            A.approx_distinct_editors(events), A.archive_hourly_top_k(events),
            T.dedup_messages(records), T.message_quality_report(records), T.arrival_delay_quantiles(records),
            T.rerank_late_hours(records), I.ingest_messages(frames), I.feed_capture_stats(frames)]


def test_no_python_evaluation_in_any_plan(spark, sf001):
    for df in _pure_plans(spark, sf001):
        p = plan(df)
        for node in PYTHON_NODES:
            assert node not in p, (node, p[:400])


def test_ingest_needs_no_shuffle(spark, sf001):
    p = plan(I.ingest_messages(read_table(spark, sf001, "feed_frames")))
    assert "Exchange" not in p


def test_event_time_range_reaches_the_scan(spark, sf001):
    p = plan(A.change_type_counts(read_table(spark, sf001, "change_events")))
    assert "GreaterThanOrEqual(timestamp,-2147483648)" in p and "LessThanOrEqual(timestamp,2147483647)" in p


def test_run_hours_prune_the_lake(spark, partitioned_lake, sf001):
    p = plan(R.scheduled_rankings(read_table(spark, sf001, "run_requests"), partitioned_lake))
    assert "dynamicpruning" in p


@pytest.mark.parametrize("build", [
    lambda r: landed_rows(r), lambda r: T.dedup_messages(r), lambda r: T.message_quality_report(r),
    lambda r: T.rerank_late_hours(r), lambda r: T.late_arrivals(r)])
def test_messages_are_parsed_once(spark, sf001, build):
    p = build(read_table(spark, sf001, "topic_records"))._jdf.queryExecution().optimizedPlan().toString()
    assert p.count("from_json(") == 1


def test_payloads_are_parsed_once(spark, sf001):
    frames = read_table(spark, sf001, "feed_frames")
    for df in (I.ingest_messages(frames), I.ingest_rejects(frames), I.feed_capture_stats(frames)):
        assert df._jdf.queryExecution().optimizedPlan().toString().count("from_json(") == 1
