"""Restarting streaming jobs on their checkpoints: nothing is sent, counted or landed twice."""

import datetime as dt

from pyspark.sql import functions as F

from changelake.jobs.feed import published_with_lineage
from changelake.plans.topic_reports import topic_offset_gaps
from changelake.schemas import FEED_FRAME_SCHEMA, TOPIC_RECORD_SCHEMA
from changelake.sources.feed import stream_frames
from changelake.sources.topic import stream_topic
from changelake.streaming import counts as SC
from changelake.streaming.dedup import read_kept, start_dedup_within
from changelake.streaming.ingest import publish_batch, start_ingest


def _records(spark, values, first_offset=0, arrived=dt.datetime(2024, 1, 1, 3, 0, 0)):
    rows = [(None, v.encode(), "wiki", 0, first_offset + i, arrived, 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA)


def _msg(i, wiki, ts):
    return '{"id":%d,"wiki":"%s","timestamp":%d,"bot":false}' % (i, wiki, ts)


def test_ingest_resumes_without_resending(spark, tmp_path):
    src = str(tmp_path / "frames")

    def frames(ids):
        rows = [(i, "c1", dt.datetime(2024, 1, 1), 'data: {"meta":{"domain":"en.wikipedia.org"},"id":%d,'
                 '"wiki":"enwiki","timestamp":1704067200,"bot":false}' % i) for i in ids]
        return spark.createDataFrame(rows, FEED_FRAME_SCHEMA)

    records, cp = str(tmp_path / "records"), str(tmp_path / "cp")

    def run():
        start_ingest(stream_frames(spark, src), "wiki", cp, str(tmp_path / "q"),
                     records_dir=records).awaitTermination()

    frames([1, 2, 3]).write.parquet(f"{src}/part=1")
    run()
    frames([4, 5]).write.parquet(f"{src}/part=2")
    run()
    run()
    got = sorted(r.frame_id for r in published_with_lineage(spark, records).collect())
    assert got == [1, 2, 3, 4, 5]
    gaps = topic_offset_gaps(spark.read.schema(TOPIC_RECORD_SCHEMA).parquet(records)).collect()
    assert [(r.min_offset, r.missing_offsets) for r in gaps] == [(0, 0)] * len(gaps) and gaps


def test_a_replayed_batch_keeps_its_offsets(spark, tmp_path):
    records = str(tmp_path / "records")
    messages = spark.range(60, numPartitions=3).select(
        F.col("id").alias("frame_id"), "id", F.lit("w").alias("wiki"), F.lit(0).alias("timestamp"), F.lit(True).alias("bot"))
    for batch in (0, 1, 1, 2):
        publish_batch(spark, messages, "wiki", records, batch)
    gaps = topic_offset_gaps(spark.read.schema(TOPIC_RECORD_SCHEMA).parquet(records)).collect()
    assert sorted((r.partition, r.records, r.min_offset, r.missing_offsets) for r in gaps) == [
        (0, 60, 0, 0), (1, 60, 0, 0), (2, 60, 0, 0)]


def test_running_counts_and_dedup_survive_restarts(spark, tmp_path):
    src = str(tmp_path / "topic")
    log, cp_counts = str(tmp_path / "log"), str(tmp_path / "cp-counts")
    out, cp_dedup = str(tmp_path / "dedup"), str(tmp_path / "cp-dedup")

    def run():
        SC.start_hourly_counts(stream_topic(spark, "wiki", records_dir=src), log, cp_counts).awaitTermination()
        SC.start_dedup(stream_topic(spark, "wiki", records_dir=src), out, cp_dedup).awaitTermination()

    h0, h1 = 1704067200, 1704070800
    _records(spark, [_msg(1, "a", h0), _msg(2, "a", h0), _msg(3, "b", h1)]).write.parquet(f"{src}/p=1")
    run()
    # the second portion repeats message 2 and adds a late one to the first hour
    _records(spark, [_msg(2, "a", h0), _msg(4, "a", h0 + 5), _msg(5, "b", h1)], 3).write.parquet(f"{src}/p=2")
    run()
    run()
    counts = {(r.date, r.hour, r.wiki): r["count"] for r in SC.current_hourly_counts(spark, log).collect()}
    assert counts == {("20240101", "00", "a"): 4, ("20240101", "01", "b"): 2}
    landed = sorted(r.id for r in spark.read.parquet(out).select(F.col("id")).collect())
    assert landed == ["1", "2", "3", "4", "5"]


def test_dedup_with_a_horizon_forgets_old_values(spark, tmp_path):
    src, out, cp = str(tmp_path / "topic"), str(tmp_path / "out"), str(tmp_path / "cp")
    t0 = dt.datetime(2024, 1, 1, 0, 0, 0)

    def portion(part, rows):
        spark.createDataFrame([(None, v.encode(), "wiki", 0, o, t, 0) for v, o, t in rows],
                              TOPIC_RECORD_SCHEMA).write.parquet(f"{src}/p={part}")

    def run():
        start_dedup_within(stream_topic(spark, "wiki", records_dir=src), out, cp, "1 hour").awaitTermination()

    m1, m2, m3 = _msg(1, "a", 1704067200), _msg(2, "b", 1704067200), _msg(3, "c", 1704067200)
    portion(1, [(m1, 0, t0), (m1, 1, t0 + dt.timedelta(minutes=10)), (m2, 2, t0)])
    run()
    # a copy of m1 within the hour is dropped; m3 comes a day later
    portion(2, [(m1, 3, t0 + dt.timedelta(minutes=30)), (m3, 4, t0 + dt.timedelta(days=1))])
    run()
    # m2 is forgotten by now, so a copy two days later lands again
    portion(3, [(m2, 5, t0 + dt.timedelta(days=2))])
    run()
    landed = sorted(r.id for r in read_kept(spark, out).select("id").collect())
    assert landed == ["1", "2", "2", "3"]


def test_scattered_hours_are_ranked(spark, tmp_path):
    from changelake import session as S
    from changelake.jobs.ranking import ranking_table_in
    src = str(tmp_path / "topic")
    rows = [_msg(i, "w%d" % (i % 3), 1704067200 + 3600 * (i % 5)) for i in range(30)]
    _records(spark, rows).write.parquet(f"{src}/p=1")
    table = ranking_table_in(spark, S.fresh_database(spark, "scatter"), location=str(tmp_path / "r"))
    SC.start_hourly_counts(stream_topic(spark, "wiki", records_dir=src), str(tmp_path / "counts"),
                           str(tmp_path / "cp"), ranking_table=table).awaitTermination()
    assert sorted(r["count"] for r in spark.table(table).collect()) == [2] * 15


def test_a_batch_reads_one_version_of_its_days(spark, tmp_path):
    counts = str(tmp_path)
    rows = [("a", 1, 24), ("b", 5, 24), ("a", 2, 480)]
    for version in range(4):
        changed = [(w, c + version, h) for w, c, h in rows[version % 2:]]
        for _ in range(2):  # a replayed batch changes nothing
            current = SC.write_changed_days(spark.createDataFrame(changed, SC.COUNT_SCHEMA), counts, version)
    assert len({f.split("version=")[1].split("/")[0] for f in current.inputFiles()}) == 1
    assert {(r.wiki, r.h, r["count"]) for r in SC.read_counts(spark, counts).collect()} == {
        ("a", 24, 3), ("b", 24, 8), ("a", 480, 5)}


def test_messages_dated_ahead_do_not_close_hours(spark, tmp_path):
    """A message dated 2038 arrives first; the ten that follow are still counted."""
    src, start = str(tmp_path / "topic"), 1704067200
    batches = [[_msg(0, "a", 2147480000)], [_msg(i, "a", start + i) for i in range(1, 11)], [_msg(99, "b", start + 90000)]]
    for n, rows in enumerate(batches):
        arrived = dt.datetime(2024, 1, 1, 3) + dt.timedelta(days=n // 2)
        _records(spark, rows, arrived=arrived).write.parquet(f"{src}/p={n}")
        for begin, name in ((SC.start_watermarked_counts, "counts"), (SC.start_future_messages, "ahead")):
            begin(stream_topic(spark, "wiki", records_dir=src), str(tmp_path / name),
                  str(tmp_path / f"cp-{name}")).awaitTermination()
    counts = {(r.wiki, r["count"]) for r in spark.read.parquet(str(tmp_path / "counts")).collect()}
    assert ("a", 10) in counts
    assert [r.id for r in spark.read.parquet(str(tmp_path / "ahead")).collect()] == ["0"]
