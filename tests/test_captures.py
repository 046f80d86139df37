"""Captured frames beside the topic, and editors' habits, on rows built here and against SQL."""

import datetime as dt
import json

import pytest

from changelake import session as S
from changelake.jobs import archive as AJ
from changelake.jobs import feed as FJ
from changelake.jobs import topic as TJ
from changelake.jobs.ranking import ranking_table_in
from changelake.plans import archive_reports as A
from changelake.plans import captures as E
from changelake.schemas import FEED_FRAME_SCHEMA, TOPIC_RECORD_SCHEMA
from changelake.sinks import catalog as C
from changelake.sources.topic import stream_topic
from changelake.streaming.dedup import read_kept, start_dedup_within
from tests.sql_check import assert_matches_sql

T0 = dt.datetime(2025, 3, 3, 10, 0, 30)


def frames_of(spark, payloads):
    rows = [(i, "c1", T0 + dt.timedelta(seconds=20 * i), f"data: {p}") for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, FEED_FRAME_SCHEMA)


def records_of(spark, values, step=10):
    rows = [(None, v.encode(), "wiki", 0, i, T0 + dt.timedelta(seconds=step * i), 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA)


def event(domain="en.wikipedia.org", **fields):
    return json.dumps({"meta": {"domain": domain, "id": f"m{fields.get('id')}"}} | fields)


@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_lag_and_editors_against_sql(spark, request, where):
    d = request.getfixturevalue(where)
    assert_matches_sql(FJ.ingest_lag(spark, d), E.INGEST_LAG_SQL, d)
    assert_matches_sql(AJ.editor_hourly_rate_outliers(spark, d), A.EDITOR_HOURLY_RATE_OUTLIERS_SQL, d)
    assert_matches_sql(AJ.wiki_editor_overlap(spark, d), A.WIKI_EDITOR_OVERLAP_SQL, d)


def test_lag_runs_to_the_first_equal_message(spark):
    S.use_utc(spark)
    frames = frames_of(spark, [event(id=1, wiki="a"), event(id=2, wiki=5), event(id=3, wiki="a"),
                               event("x.example.org", id=4)])
    records = records_of(spark, ['{"id": 9}', '{"wiki":"a","id":1}', '{"id":1,"wiki":"a","bot":null}',
                                 '{"id":2,"wiki":"5"}', '{"id":2,"wiki":true}'])
    got = [tuple(r) for r in E.ingest_lag(frames, records).orderBy("minute").collect()]
    assert got == [("c1", dt.datetime(2025, 3, 3, 10, 0), 2, 2, 15.0, 20.0),
                   ("c1", dt.datetime(2025, 3, 3, 10, 1), 1, 0, None, None)]


def test_missed_messages_are_sent_once(spark, tmp_path):
    frames = frames_of(spark, [event(id=1, wiki="a"), event(id=2, wiki="a"), event(id=2, wiki="a"), event(wiki=None)])
    topic = str(tmp_path / "topic")
    records_of(spark, ['{"id":1,"wiki":"a"}', "not json"]).write.parquet(topic)
    sent = FJ.resend_missed(spark, frames, topic)
    assert sorted(map(tuple, sent.collect()), key=str) == [(2, "a", None, None), (None, None, None, None)]
    assert FJ.resend_missed(spark, frames, topic).count() == 0
    assert spark.read.parquet(topic).groupBy("partition", "offset").count().where("count > 1").count() == 0


def test_events_are_archived_once_in_typed_columns(spark, tmp_path):
    full = ('{"meta":{"id":"e1","dt":"t","domain":7,"partition":1,"offset":5000000000},"id":1.5,"type":"edit",'
            '"namespace":3000000000,"user":"a\\u00e9","bot":"true","minor":false,"length":{"old":1,"new":2},"revision":7}')
    payloads = [full, full.replace('"edit"', '"new"'), '{"meta":{"id":5}}', "not json", '{"meta":"x"}', '{"meta":{"id":"e2"}}']
    frames_of(spark, payloads).write.parquet(str(tmp_path / "feed_frames.parquet"))
    table = f"{S.fresh_database(spark, 'events')}.change_events"
    rows = {r.meta_id: r for r in FJ.archive_captures(spark, str(tmp_path), table, str(tmp_path / "bad")).collect()}
    assert set(rows) == {"e1", "e2"} and list(rows["e1"].asDict()) == E.EVENT_COLUMNS
    assert {k: v for k, v in rows["e1"].asDict().items() if v is not None} == {
        "meta_id": "e1", "meta_dt": "t", "meta_partition": 1, "meta_offset": 5000000000, "type": "edit",
        "user": "aé", "minor": False, "length_old": 1, "length_new": 2}
    assert sorted(r.frame_id for r in spark.read.parquet(str(tmp_path / "bad")).collect()) == [2, 3, 4]


def test_late_hours_are_replaced_in_an_existing_table(spark, tmp_path):
    table = ranking_table_in(spark, S.fresh_database(spark, "late"), location=str(tmp_path / "t"))
    old = [("old", 5, "20250303", "07"), ("old", 6, "20250303", "09"), ("old", 7, "20250101", "00")]
    C.publish_partitions(spark, spark.createDataFrame(old, "wiki string, count long, date string, hour string"), table)
    stamp = {h: int(dt.datetime(2025, 3, 3, h, 30, tzinfo=dt.timezone.utc).timestamp()) for h in (7, 9)}
    records = records_of(spark, [f'{{"wiki":"new","timestamp":{stamp[h]}}}' for h in (7, 9)])
    for _ in range(2):
        got = sorted(map(tuple, TJ.republish_late_hours(spark, records, table).collect()))
        assert got == [("new", 1, "20250303", "07"), ("old", 6, "20250303", "09"), ("old", 7, "20250101", "00")]


def test_copies_return_after_the_horizon(spark, tmp_path):
    S.use_utc(spark)
    hours = [("a", 0), ("a", 48), ("a", 49), ("a", 96), ("a", 98), ("b", 10), ("b", 10), ("c", 300), ("b", 301)]
    src, out = str(tmp_path / "topic"), str(tmp_path / "out")
    expected = [("a", 0), ("a", 49), ("a", 98), ("b", 10), ("b", 301), ("c", 300)]
    for n, part in enumerate((hours[:3], hours[3:7], hours[7:8], hours[8:])):  # batches cut a value's copies apart
        rows = [(None, f'{{"id":"{v}"}}'.encode(), "wiki", 0, i, dt.datetime(2025, 1, 1) + dt.timedelta(hours=h), 0)
                for i, (v, h) in enumerate(part)]
        spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA).write.parquet(f"{src}/p={n}")
        start_dedup_within(stream_topic(spark, "wiki", records_dir=src), out, str(tmp_path / "cp")).awaitTermination()
    got = read_kept(spark, out).collect()
    assert sorted((r.id, int((r.arrived - dt.datetime(2025, 1, 1)).total_seconds() // 3600)) for r in got) == expected
