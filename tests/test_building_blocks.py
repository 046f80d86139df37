import pytest

from changelake.jobs import building_blocks as J
from changelake.plans import building_blocks as B
from tests.sql_check import assert_matches_sql

NAMES = ["LAKE_HOUR_SCAN", "DOMAIN_FILTER", "RECORD_TO_TEXT", "COUNT_BY_KEY", "SORT_DESC", "DATE_PARTS"]


@pytest.mark.parametrize("where", ["sf001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_building_blocks_match_sql(spark, request, where, name):
    d = request.getfixturevalue(where)
    assert_matches_sql(getattr(J, name.lower())(spark, d), getattr(B, name + "_SQL"), d)


def test_topic_stream_scan_keeps_every_record(spark, sf001):
    assert_matches_sql(J.topic_stream_scan(spark, sf001), B.TOPIC_STREAM_SCAN_SQL, sf001)
