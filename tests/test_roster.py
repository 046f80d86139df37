import pytest

from changelake.jobs import roster as J
from changelake.plans import roster as P
from changelake.sinks.export import export_tsv, read_tsv
from changelake.sources.records import records_to_table
from tests.sql_check import assert_matches_sql


@pytest.mark.parametrize("where", ["sf001", "odd"])
@pytest.mark.parametrize("name", ["INNER_SELF_JOIN", "CAST_COLUMNS", "TABLE_PREVIEW", "TSV_EXPORT"])
def test_roster_jobs_match_sql(spark, request, where, name):
    d = request.getfixturevalue(where)
    assert_matches_sql(getattr(J, name.lower())(spark, d), getattr(P, name + "_SQL"), d)


def test_cast_export_equals_tsv_of_casts(spark, sf001):
    assert_matches_sql(J.roster_cast_export(spark, sf001, show=False), P.TSV_EXPORT_SQL, sf001)


def test_self_join_counts_pairs(spark):
    rows = [("010", "ash", 31, 5.5, 60, "north"), ("020", "river lane", 12, 4.25, 35, "south"),
            ("020", "sky", 8, 3.0, 22, "south"), (None, "wren", 45, 6.1, 80, "east")]
    df = spark.createDataFrame(rows, "rollno string, name string, age bigint, height double, weight bigint, address string")
    out = P.inner_self_join(df)
    assert out.count() == 5
    assert len(out.columns) == 11
    assert P.cast_numbers(df).where("name = 'sky'").first().height == "3.0"


def test_export_keeps_empty_text_and_null_apart(spark, tmp_path):
    df = spark.createDataFrame([(1, ""), (2, None), (3, " \t "), (4, ' say "hi"\tnow\nplease ')], "n long, name string")
    export_tsv(df, str(tmp_path / "out"))
    back = {r.n: r.name for r in read_tsv(spark, str(tmp_path / "out"), ["n", "name"]).collect()}
    assert back == {"1": "", "2": None, "3": "", "4": 'say "hi"\tnow\nplease'}


def test_columns_without_values_keep_their_place_and_type(spark, tmp_path):
    lines = ['{"name": "Ana", "age": null, "height": 1.5}', '{"name": "Bo", "height": 2}', '{"height": null, "note": null}']
    spark.createDataFrame([(x,) for x in lines], "value string").write.text(str(tmp_path / "records"))
    types = {"age": "bigint", "height": "double", "weight": "bigint"}
    table = records_to_table(spark, str(tmp_path / "records"), types)
    expected = [("age", "bigint"), ("height", "double"), ("name", "string"), ("note", "string"), ("weight", "bigint")]
    assert table.dtypes == expected
    assert table.where("name = 'Bo'").first() == (None, 2.0, "Bo", None, None)
    listed = records_to_table(spark, [{"name": "Ana", "age": None}, {"height": 1.5}], types)
    assert listed.dtypes == [c for c in expected if c[0] != "note"] and listed.count() == 2
