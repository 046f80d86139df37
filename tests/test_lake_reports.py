import pytest

from changelake import session as S
from changelake.jobs import lake as J
from changelake.plans import lake_reports as L
from tests.sql_check import assert_matches_sql


@pytest.mark.parametrize("name", ["HOURLY_WIKI_COUNTS", "HOURLY_VOLUME", "DUPLICATE_REPORT",
                                  "EDITIONS_SUMMARY", "BOT_SHARE_BY_WIKI", "VOLUME_ANOMALIES"])
def test_lake_reports_match_sql(spark, sf001, name):
    job = getattr(J, name.lower())
    assert_matches_sql(job(spark, sf001), getattr(L, name + "_SQL"), sf001)


@pytest.mark.parametrize("name", ["HOURLY_WIKI_COUNTS", "HOURLY_VOLUME", "DUPLICATE_REPORT",
                                  "EDITIONS_SUMMARY", "BOT_SHARE_BY_WIKI"])
def test_lake_reports_on_odd_rows(spark, odd, name):
    job = getattr(J, name.lower())
    assert_matches_sql(job(spark, odd), getattr(L, name + "_SQL"), odd)


def test_hourly_wiki_counts_add_up(spark, sf001):
    df = J.hourly_wiki_counts(spark, sf001)
    total = df.agg({"count": "sum"}).first()[0]
    assert total == J.lake_of(spark, sf001).count()


def test_anomalies_among_billions_of_rows(spark):
    """Squares of such counts overflow 64 bits."""
    S.use_utc(spark)
    counts = [("a", h, 4_000_000_000 + h) for h in range(30)] + [("a", 30, 40_000_000_000)]
    found = L.count_anomalies(spark.createDataFrame(counts, "wiki string, _idx long, count long"), 0).collect()
    assert [(r.date, r.hour, r["count"]) for r in found if r["count"] > 5_000_000_000] == [("19700102", "06", 40_000_000_000)]
