"""Edge cases of the column rules, the feed frames and the landing stream, on rows built here."""

import datetime as dt
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from changelake import session as S
from changelake.functions import feed as FF
from changelake.functions import hours as H
from changelake.functions import messages as M
from changelake.plans import ingest as I
from changelake.plans import topic_reports as T
from changelake.plans.compaction import compaction_layout
from changelake.plans.lake_audit import stray_files
from changelake.plans.landing import landed_rows
from changelake.plans.ranking import rank_hours
from changelake.schemas import TOPIC_RECORD_SCHEMA
from changelake.sinks.lake import clustered_by_offset, write_lake
from changelake.sources.lake import read_lake
from changelake.sources.topic import partition_count, stream_topic
from changelake.streaming.landing import start_landing


@pytest.mark.parametrize("domain,kept", [
    ("en.wikipedia.org", True), ("www.wikipedia.org", True), ("zh-yue.wikipedia.org", False),
    ("en.m.wikipedia.org", False), ("EN.wikipedia.org", False), ("commons.wikimedia.org", False),
    ("en-wikipedia-org", False), ("en.wikipedia.org\n", False), ("en.wikipedia.org.", False), (None, None)])
def test_domain_rule(spark, domain, kept):
    row = spark.createDataFrame([(domain,)], "d string").select(FF.domain_kept("d").alias("k")).first()
    assert row.k == kept


def _records(spark, values, times=None):
    t0 = dt.datetime(2024, 1, 1, 0, 0, 0)
    rows = [(None, v.encode() if v is not None else None, "wiki", 0, i, (times or {}).get(i, t0), 0)
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA)


DECODED = ["m.id", "m.wiki", "m.timestamp", "m.bot"]


@pytest.mark.parametrize("value", [
    '{"id":1} xyz', '{"id":1}{"id":2}', '{"id":1},{"id":2}', "{'id':1}", '{"id":NaN}', '{"id":1}]', '{"id":1}] x',
    '{"id":1},{"_closed":true}]', '{"id":1},{"_closed":5}], {}', '[{"id":1}]', '"id"', '1', 'null', '{"id":1', '{"id":"a\tb"}', '', ' '])
def test_anything_but_one_json_object_is_undecodable(spark, value):
    row = M.with_message(_records(spark, [value])).select("m.*").first()
    assert tuple(row) == (None, None, None, None, False)
    day = T.message_quality_report(_records(spark, [value, '{"id":1}'])).first()
    assert (day.records, day.not_object, day.null_id) == (2, 1, 1)
    frame = spark.createDataFrame([(1, f"data: {value}", "c")], "frame_id long, frame string, capture string")
    if value.strip():
        assert [r.reason for r in I.ingest_rejects(frame).collect()] == ["not_json"]


@pytest.mark.parametrize("number", ["1.50", "1e3", "1.0", "-0", "0", "-12", "0.10", "1E+2", "9" * 42, "9223372036854775808"])
def test_numbers_keep_their_text(spark, number):
    other = '"say \\"1.5\\", \\\\", "wiki" : %s' % number
    value = '{"x": [2.50, {"id": 7.70}], "id":%s,"y":%s, "timestamp": 5}' % (number, other)
    row = M.with_message(_records(spark, [value])).select("m.*").first()
    assert tuple(row) == (number, number, 5, None, True)


def test_message_decoding(spark):
    values = ['{"id":12,"wiki":"enwiki","timestamp":1704067200,"bot":true}',
              '{"id":null,"wiki":"dewiki","extra":1}',
              '{"id":3,"wiki":"frwiki","timestamp":"5","bot":"true"}',
              '{"id":4,"WIKI":"enwiki"}',
              '{"id":5,"timestamp":2147483648}',
              'not json', '', '[1, "enwiki", 1704067200, true]',
              '{"id":"7","wiki":" ENWIKI ","timestamp":1704067200.5,"bot":1}',
              '{"id":{"a":1},"wiki":true,"timestamp":-1,"bot":false}']
    got = [tuple(r) for r in M.with_message(_records(spark, values)).select(*DECODED).collect()]
    assert got == [("12", "enwiki", 1704067200, True), (None, "dewiki", None, None),
                   ("3", "frwiki", None, None), ("4", None, None, None), ("5", None, None, None),
                   (None, None, None, None), (None, None, None, None), (None, None, None, None),
                   ("7", " ENWIKI ", None, None), (None, None, -1, False)]


@pytest.mark.parametrize("epoch,text,date,hour", [
    (1704067199, "2023-12-31 23:59:59", "20231231", "23"), (1704067200, "2024-01-01 00:00:00", "20240101", "00"),
    (1709186400, "2024-02-29 06:00:00", "20240229", "06"), (2147483647, "2038-01-19 03:14:07", "20380119", "03"),
    (-1, "1969-12-31 23:59:59", "19691231", "23")])
def test_partition_keys(spark, epoch, text, date, hour):
    S.use_utc(spark)
    r = spark.range(1).select(F.lit(epoch).alias("e")).select(
        H.epoch_to_text("e").alias("t"), H.date_key("e").alias("d"), H.hour_key("e").alias("h"),
        H.hour_index("e").alias("i")).first()
    assert (r.t, r.d, r.h) == (text, date, hour)
    assert r.i == epoch // 3600


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(-2**63, 2**63 - 1)),
                          st.one_of(st.none(), st.text(max_size=12)),
                          st.one_of(st.none(), st.integers(-2**31, 2**31 - 1)),
                          st.one_of(st.none(), st.booleans())), min_size=1, max_size=8))
def test_decoding_undoes_encoding(spark, messages):
    df = spark.createDataFrame(messages, "id bigint, wiki string, timestamp bigint, bot boolean")
    back = df.select(M.encode_message("id", "wiki", "timestamp", "bot").alias("value")) \
        .transform(M.with_message).select(*DECODED).collect()
    assert [tuple(r) for r in back] == [(None if i is None else str(i), w, t, b) for i, w, t, b in messages]


def test_feed_frames(spark):
    frames = [(1, ":ok"),
              (2, 'event: message\ndata: {"meta":{"domain":"en.wikipedia.org"},\ndata: "id":1,"wiki":"enwiki",'
                  '"timestamp":1704067200,"bot":false}'),
              (3, 'data:{"meta":{"domain":"www.wikidata.org"},"id":2,"wiki":"wikidatawiki"}'),
              (4, 'event: message\r\ndata: {"meta":{"domain":"fr.wikipedia.org"},"id":3}\r\n'),
              (5, 'data: {"id": 4, "wiki": "x'),
              (6, 'data: {"meta": "en.wikipedia.org", "id": 5}'),
              (7, 'data: {"meta": {"domain": 7}, "id": 6}'),
              (8, 'data: not json')]
    df = spark.createDataFrame(frames, "frame_id bigint, frame string").withColumn("capture", F.lit("c")) \
        .withColumn("received_at", F.current_timestamp())
    kept = [tuple(r) for r in I.ingest_messages(df).orderBy("frame_id").collect()]
    assert kept == [(2, 1, "enwiki", 1704067200, False), (4, 3, None, None, None)]
    rejected = [(r.frame_id, r.reason) for r in I.ingest_rejects(df).orderBy("frame_id").collect()]
    assert rejected == [(5, "not_json"), (6, "no_domain"), (7, "no_domain"), (8, "not_json")]


def test_landing_stream_restarts_late_events_and_stray_files(spark, tmp_path):
    S.use_utc(spark)
    src, lake, cp = str(tmp_path / "topic"), str(tmp_path / "lake"), str(tmp_path / "cp")

    def land():
        start_landing(stream_topic(spark, "wiki", records_dir=src), lake, cp, available_now=True).awaitTermination()

    first = ['{"id":1,"wiki":"enwiki","timestamp":1704070800,"bot":false}',
             '{"id":2,"wiki":"dewiki","timestamp":1704070801,"bot":true}']
    _records(spark, first).write.parquet(f"{src}/portion=1")
    land()
    # a late event for the earlier hour 00, and a message with no time
    second = ['{"id":3,"wiki":"enwiki","timestamp":1704067300,"bot":false}', '{"id":4,"wiki":"frwiki"}']
    _records(spark, second).write.parquet(f"{src}/portion=2")
    land()
    land()
    stray = spark.sql("SELECT '9' AS id, 'strayfile' AS wiki, '2024-01-01 00:00:00' AS timestamp, false AS bot")
    stray.write.mode("append").parquet(os.path.join(lake, "date=20240101", "hour=00"))
    rows = sorted((r.id, r.date, r.hour) for r in read_lake(spark, lake).collect())
    assert rows == [("1", "20240101", "01"), ("2", "20240101", "01"), ("3", "20240101", "00"), ("4", None, None)]
    assert os.path.isdir(os.path.join(lake, "date=__HIVE_DEFAULT_PARTITION__"))
    strays = [(r.date, r.hour) for r in stray_files(spark, lake).collect()]
    assert strays == [("20240101", "00")]
    ranked = {(r.date, r.hour, r.wiki) for r in rank_hours(read_lake(spark, lake)).collect()}
    assert ("20240101", "00", "enwiki") in ranked and all(d is not None for d, _, _ in ranked)


@pytest.mark.parametrize("rows_per_file", [None, 2])
def test_stream_and_batch_landing_agree(spark, tmp_path, rows_per_file):
    values = ['{"id":%d,"wiki":"w%d","timestamp":%d,"bot":%s}' % (i, i % 3, 1704067200 + 997 * i,
                                                                   "true" if i % 2 else "false")
              for i in range(40)] + ["", "not json", '{"wiki":"late","timestamp":1600000000}']
    recs = _records(spark, values)
    src = str(tmp_path / "src")
    recs.write.parquet(src)
    lake = str(tmp_path / "lake")
    start_landing(stream_topic(spark, "wiki", records_dir=src), lake, str(tmp_path / "cp"),
                  available_now=True, rows_per_file=rows_per_file).awaitTermination()
    assert sorted(map(tuple, read_lake(spark, lake).collect()), key=str) == \
        sorted(map(tuple, landed_rows(recs).collect()), key=str)


def test_equal_rows_are_written_by_several_tasks(spark, tmp_path):
    """Undecodable messages all become the same row of nulls."""
    rows = landed_rows(_records(spark, ["not json"] * 8000), keep=("partition", "offset"))
    root, compacted = str(tmp_path / "lake"), str(tmp_path / "compacted")
    write_lake(clustered_by_offset(rows, 1, rows_per_file=1000), root)
    assert len(read_lake(spark, root).inputFiles()) > 1
    write_lake(compaction_layout(read_lake(spark, root), rows_per_file=1000), compacted)
    assert len(read_lake(spark, compacted).inputFiles()) > 1
    assert read_lake(spark, compacted).where("id is null and date is null").count() == 8000


def test_a_busy_hour_of_many_topic_partitions_has_several_writers(spark, tmp_path):
    """Forty partitions whose offsets all start at zero; a quiet hour follows."""
    busy = [('{"id":%d,"timestamp":1704067200}' % i, i % 40, i // 40) for i in range(8000)]
    quiet = [('{"id":%d,"timestamp":1704070800}' % i, i % 40, 200) for i in range(40)]
    now = dt.datetime(2024, 1, 1)
    records = spark.createDataFrame([(None, v.encode(), "wiki", p, o, now, 0) for v, p, o in busy + quiet],
                                    TOPIC_RECORD_SCHEMA)
    src, root = str(tmp_path / "src"), str(tmp_path / "lake")
    records.write.parquet(src)
    assert partition_count(records) == 40
    start_landing(stream_topic(spark, "wiki", records_dir=src), root, str(tmp_path / "cp"), available_now=True,
                  rows_per_file=1000, partitions=40).awaitTermination()
    rows = (read_lake(spark, root).groupBy("hour", F.input_file_name().alias("file")).count()
            .groupBy("hour").agg(F.count("*").alias("files"), F.max("count").alias("most"), F.sum("count").alias("rows")))
    (_, busy_files, _, busy_rows), (_, quiet_files, _, quiet_rows) = sorted(rows.collect())
    assert (busy_rows, quiet_rows, quiet_files) == (8000, 40, 1) and busy_files >= 3


def test_results_do_not_depend_on_input_partitioning(spark, sf001):
    from changelake.jobs.ranking import lake_of
    lake = lake_of(spark, sf001)
    a = sorted(map(tuple, rank_hours(lake.repartition(1)).collect()), key=str)
    b = sorted(map(tuple, rank_hours(lake.repartition(13, "wiki")).collect()), key=str)
    assert a == b
