"""The alarm for captured changes whose message did not reach the topic, on rows made up here."""

import datetime as dt

from changelake.schemas import FEED_FRAME_SCHEMA, TOPIC_RECORD_SCHEMA
from changelake.sources.topic import stream_topic
from changelake.streaming.alarms import UNSENT_SCHEMA, start_unsent_alarm

START = dt.datetime(2025, 3, 3)


def test_each_unsent_frame_is_reported_once_across_restarts(spark, tmp_path):
    frames, records, out, checkpoint = (str(tmp_path / name) for name in ("frames", "records", "out", "checkpoint"))

    def at(minute):
        return START + dt.timedelta(minutes=minute)

    def arrive(name, captured, appended):
        """Frames and records as (minute, change number); None is a heartbeat."""
        rows = [(1000 * m + (i or 0), "c", at(m), ": heartbeat" if i is None else
                 'data: {"meta": {"domain": "xx.wikipedia.org"}, "id": %d, "wiki": null}' % i) for m, i in captured]
        spark.createDataFrame(rows, FEED_FRAME_SCHEMA).write.parquet(f"{frames}/{name}")
        rows = [(None, b"" if i is None else b'{"id": %d}' % i, "wiki", 0, m, at(m), 0) for m, i in appended]
        spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA).write.parquet(f"{records}/{name}")
        start_unsent_alarm(spark.readStream.schema(FEED_FRAME_SCHEMA).option("recursiveFileLookup", True).parquet(frames),
                           stream_topic(spark, "wiki", records_dir=f"{records}/*"), out, checkpoint,
                           available_now=True).awaitTermination()
        return sorted((r.id, r.received_at) for r in spark.read.schema(UNSENT_SCHEMA).parquet(out).collect())

    # 1 is sent in time and 2 never; 3 is sent too late; 4 may still come.
    assert arrive("a", [(0, 1), (0, 2), (1, 3), (9, 4)], [(2, 1), (9, None)]) == [(2, at(0)), (3, at(1))]
    assert arrive("b", [(20, 5), (30, None)], [(10, 4), (12, 3), (30, None)]) == [(2, at(0)), (3, at(1)), (5, at(20))]
    assert arrive("c", [(40, None)], [(40, None)]) == [(2, at(0)), (3, at(1)), (5, at(20))]
