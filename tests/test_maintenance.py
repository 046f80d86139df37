import pytest

from changelake.jobs import lake as LJ
from changelake.jobs import ranking as RJ
from changelake.plans import compaction as CP
from changelake.plans import ranking as RP
from tests.sql_check import assert_matches_sql, duckdb_rows


@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_compaction_keeps_every_row(spark, request, where):
    d = request.getfixturevalue(where)
    assert_matches_sql(LJ.lake_compaction(spark, d), CP.LAKE_ROWS_SQL, d)


def test_compaction_writes_one_file_per_small_hour(spark, sf001, tmp_path):
    import os
    root = str(tmp_path / "lake")
    LJ.compact_lake(spark, RJ.lake_of(spark, sf001), root, rows_per_file=1000)
    hours = [p for p, _, files in os.walk(root) if any(f.endswith(".parquet") for f in files)]
    for h in hours:
        assert len([f for f in os.listdir(h) if f.endswith(".parquet")]) == 1
    assert os.path.isdir(os.path.join(root, "date=__HIVE_DEFAULT_PARTITION__"))


def test_ranking_sql_binds_parameters(spark, sf001):
    assert_matches_sql(RJ.ranking_sql(spark, sf001), RP.EXAMPLE_CHART_HOUR_SQL, sf001)
    assert RJ.ranking_sql(spark, sf001, "2031' OR '1'='1", "00").count() == 0


@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_approx_top_k_within_bounds(spark, request, where):
    d = request.getfixturevalue(where)
    got = {}
    for r in RJ.approx_hourly_top_k(spark, d).collect():
        got.setdefault((r.date, r.hour), {})[r.wiki] = r.est
    _, rows = duckdb_rows("""SELECT date, hour, wiki, count(*) FROM lake_changes
                             WHERE date IS NOT NULL AND hour IS NOT NULL GROUP BY ALL""", d)
    exact = {}
    for date, hour, wiki, n in rows:
        exact.setdefault((date, hour), {})[wiki] = n
    assert set(got) == set(exact)
    for h, counts in exact.items():
        n_rows = sum(counts.values())
        top = sorted(counts.values(), reverse=True)
        t = top[9] if len(top) >= 10 else 0
        tol = 0.001 * n_rows
        est = got[h]
        assert len(est) <= 10
        for w, e in est.items():
            assert abs(e - counts.get(w, 0)) <= tol
            assert counts.get(w, 0) >= t - tol
        for w, c in counts.items():
            if c > t + tol:
                assert w in est
