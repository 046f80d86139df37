import pytest

from changelake.jobs import pages as J
from changelake.plans import page_history as P
from tests.sql_check import assert_matches_sql

JOBS = ["REVERT_PAIRS", "ARCHIVE_GAP_REPORT", "WIKI_SIZE_DAILY", "CO_EDITED_TITLES", "EDITOR_RETENTION", "BREAKING_PAGES"]


@pytest.mark.parametrize("where", ["sf001", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_page_history_matches_sql(spark, request, where, name):
    d = request.getfixturevalue(where)
    assert_matches_sql(getattr(J, name.lower())(spark, d), getattr(P, name + "_SQL"), d)


def test_reverts_look_past_the_editors_own_changes(spark):
    """Ann blanks a page twice around Bob's blanking; her restore undoes Bob's change, the only one not her own."""
    rows = [("a", "w", "T", "ann", 1000, 50, 0), ("b", "w", "T", "bob", 1100, 50, 0), ("c", "w", "T", "ann", 1190, 50, 0),
            ("d", "w", "T", "ann", 1210, 0, 50), ("e", "w", "T", "ann", 1701, 0, 50), ("f", "w", "T", "bob", 1210, 0, 50)]
    df = spark.createDataFrame(rows + rows[:3], "meta_id string, wiki string, title string, user string, "
                                                "timestamp long, length_old int, length_new int")
    found = {r.revert_id: (r.reverted_id, r.seconds) for r in P.revert_pairs(df).collect()}
    assert found == {"d": ("b", 110), "f": ("c", 20)}


def test_missing_numbers_across_slices(spark):
    numbers = [1, 2, 5, 19, 20, 41, 41, 60]
    df = spark.createDataFrame([("w", n, 3600 * (n // 20)) for n in numbers] + [("w", 55, None), (None, 4, 0)],
                               "wiki string, id long, timestamp long")
    found = sorted((r.hour, r.captured, r.first_id, r.last_id, r.missing, r.missing_before)
                   for r in P.archive_gap_report(df, slice_numbers=10).collect())
    assert found == [("00", 4, 1, 19, 15, 0), ("01", 1, 20, 20, 0, 0), ("02", 1, 41, 41, 0, 20), ("03", 1, 60, 60, 0, 4)]
