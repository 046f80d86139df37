import pytest
from pyspark.sql import functions as F

from changelake.functions import hours as H
from changelake.jobs import ranking as J
from changelake.plans import ranking as R
from changelake.schemas import LAKE_SCHEMA
from changelake.sinks.export import read_tsv
from tests.sql_check import assert_matches_sql


def test_hourly_top_k_matches_sql(spark, sf001):
    df = J.hourly_top_k(spark, sf001, "2025-03-12T17:00:00+00:00")
    assert_matches_sql(df, R.HOURLY_TOP_K_SQL, sf001)


def test_hourly_top_k_missing_hour_is_an_error(spark, sf001):
    with pytest.raises(J.MissingHourError):
        J.hourly_top_k(spark, sf001, "2031-01-01T05:00:00+00:00")


def test_hourly_top_k_unreadable_argument(spark, sf001):
    with pytest.raises(ValueError):
        J.hourly_top_k(spark, sf001, "2025-03-12")


@pytest.mark.parametrize("arg,expected", [
    ("2025-03-12T17:00:00+00:00", ("20250312", "16")),
    ("2025-03-03T00:30:00+09:00", ("20250302", "23")),
    ("2024-03-01T00:00:00+00:00", ("20240229", "23")),
    ("2025-01-01T00:59:00Z", ("20241231", "23")),
])
def test_previous_hour(spark, arg, expected):
    assert H.previous_hour_keys(spark, arg) == expected
    row = spark.range(1).select(
        F.date_format(H.previous_hour_start(F.lit(arg)), "yyyyMMdd").alias("d"),
        F.date_format(H.previous_hour_start(F.lit(arg)), "HH").alias("h")).first()
    assert (row.d, row.h) == expected


@pytest.mark.parametrize("arg", [
    "2025-03-12t17:00", "-2025-03-12T07:00", "+2025-03-12T07:00", " 2025-03-12T07:00", "2025-03-12T7:00", "2025-03-12T25:00",
    "2025-03-12T07Z", "2025-03-12", "", None])
def test_unreadable_run_arguments(spark, arg):
    with pytest.raises(ValueError):
        H.previous_hour_keys(spark, arg)
    runs = spark.createDataFrame([(1, arg)], "run_id long, execution_ts string")
    assert tuple(R.resolve_runs(runs).first()) == (1, None, None, "missing" if arg is None else "unreadable")


def test_every_failed_run_is_listed(spark, tmp_path):
    runs = [(i, "unreadable text") for i in range(25)] + [(30, "2025-03-12T17:00:00")]
    spark.createDataFrame(runs, "run_id long, execution_ts string").write.parquet(str(tmp_path / "run_requests.parquet"))
    (spark.createDataFrame([("1", "a", "2025-03-12 16:00:00", True, "20250312", "16")], LAKE_SCHEMA)
     .write.parquet(str(tmp_path / "lake_changes.parquet")))
    ranked = J.scheduled_ranking_runs(spark, str(tmp_path), failed_runs_dir=str(tmp_path / "failed"))
    assert [tuple(r) for r in ranked.collect()] == [(30, "a", 1, "20250312", "16")]
    failed = read_tsv(spark, str(tmp_path / "failed"), ["run_id", "error"]).collect()
    assert sorted(int(r.run_id) for r in failed) == list(range(25))


def test_range_cut_to_one_hour_equals_single_hour(spark, sf001):
    lake = J.lake_of(spark, sf001)
    one = R.rank_hours(lake, "2025031216", "2025031217")
    single = R.hour_ranking(lake, "20250312", "16").select("wiki", "count", "date", "hour")
    assert sorted(one.collect()) == sorted(single.collect())


def test_publishing_twice_equals_once(spark, sf001):
    from changelake import session as S
    lake = J.lake_of(spark, sf001)
    name = J.ranking_table_in(spark, S.fresh_database(spark, "twice"))
    J.publish_hour_range(spark, lake, name, "2025030500", "2025030600")
    first = sorted(spark.table(name).collect())
    J.publish_hour_range(spark, lake, name, "2025030500", "2025030600")
    assert sorted(spark.table(name).collect()) == first
    J.publish_hour_range(spark, lake, name, "2025030600", "2025030700")
    both = spark.table(name)
    assert both.where("date = '20250305'").count() == len(first)
    assert both.where("date = '20250306'").count() > 0


@pytest.mark.parametrize("where", ["sf001", "odd"])
@pytest.mark.parametrize("name", ["DAILY_TOP_K", "HOURLY_TOP_K_HUMANS", "HOURLY_TOP_K_SHARE",
                                  "HOURLY_RANK_CHANGES", "RANKING_GAPS", "RANKING_DRIFT",
                                  "RUN_HOUR_RESOLUTION", "SCHEDULED_RANKING_RUNS", "HOURLY_TOP_K_RANGE"])
def test_lake_rankings_match_sql(spark, request, where, name):
    d = request.getfixturevalue(where)
    job = getattr(J, name.lower())
    assert_matches_sql(job(spark, d), getattr(R, name + "_SQL"), d)


def test_run_arguments_of_every_shape(spark):
    # made-up scheduler arguments covering each readable and unreadable form
    args = [(1, "2025-03-12T17:00:00+00:00"), (2, "2025-03-03T00:30:00+09:00"), (3, "2025-03-05T12:00:00Z"),
            (4, "2025-03-04T19:30:51.024355+00:00"), (5, " 2025-03-04T07:00:00+00:00"), (6, "2025-03-09"),
            (7, None), (8, "2025-13-01T00:00:00"), (9, "not a time"), (10, "2025-03-01T00:00")]
    runs = spark.createDataFrame(args, "run_id bigint, execution_ts string")
    got = {r.run_id: (r.date, r.hour, r.error) for r in R.resolve_runs(runs).collect()}
    assert got == {1: ("20250312", "16", None), 2: ("20250302", "23", None), 3: ("20250305", "11", None),
                   4: ("20250304", "18", None), 5: (None, None, "unreadable"), 6: (None, None, "unreadable"),
                   7: (None, None, "missing"), 8: (None, None, "unreadable"), 9: (None, None, "unreadable"),
                   10: ("20250228", "23", None)}
