from changelake import cli
from changelake.plans.ranking import lake_hours
from changelake.jobs import topic as T
from changelake.session import fresh_database
from changelake.sources.lake import read_lake


def test_rank_hour_and_range_from_the_command_line(spark, sf001, tmp_path):
    lake_root = str(tmp_path / "lake")
    T.reland_from_topic(spark, sf001, lake_root)
    db = fresh_database(spark, "cli")
    loc = str(tmp_path / "ranking")
    cli.main(["rank-hour", "--lake", lake_root, "--database", db, "--location", loc,
              "--execution-ts", "2025-03-12T17:00:00+00:00"], spark=spark)
    one = spark.table(f"{db}.wiki")
    assert one.select("date", "hour").distinct().collect()[0].asDict() == {"date": "20250312", "hour": "16"}
    cli.main(["rank-range", "--lake", lake_root, "--database", db, "--from", "2025031200", "--to", "2025031300"],
             spark=spark)
    assert spark.table(f"{db}.wiki").select("hour").distinct().count() == 24
    cli.main(["backfill", "--lake", lake_root, "--database", db], spark=spark)
    hours = spark.table(f"{db}.wiki").select("date", "hour").distinct().count()
    assert hours == lake_hours(read_lake(spark, lake_root)).count()


def test_ingest_and_land_from_capture_files(spark, tmp_path):
    captures = tmp_path / "captures"
    captures.mkdir()
    # made-up capture file: a heartbeat, two events and a cut-off payload
    (captures / "capture-1.sse").write_text(
        ":ok\n\n"
        'event: message\ndata: {"meta":{"domain":"en.wikipedia.org"},"id":1,"wiki":"enwiki",'
        '"timestamp":1704067200,"bot":false}\n\n'
        'event: message\ndata: {"meta":{"domain":"de.wikipedia.org"},"id":2,"wiki":"dewiki",'
        '"timestamp":1704070800,"bot":true}\n\n'
        'event: message\ndata: {"meta":{"domain":"fr.wiki\n\n')
    records, quarantine = str(tmp_path / "records"), str(tmp_path / "quarantine")
    cli.main(["ingest", "--captures", str(captures), "--records", records, "--quarantine", quarantine,
              "--checkpoint", str(tmp_path / "cp-ingest")], spark=spark)
    assert spark.read.parquet(quarantine).count() == 1
    from changelake.sources.topic import read_topic
    assert read_topic(spark, "wiki", records_path=records).count() == 2
