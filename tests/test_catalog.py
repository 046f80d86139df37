from changelake import session as S
from changelake.jobs import ranking as J
from changelake.sinks import catalog as C
from changelake.sources.text_table import declare_text_table, point_text_table_to


def test_declare_use_and_list(spark, tmp_path):
    db = S.fresh_database(spark, "listing")
    assert db in [r[0] for r in C.list_databases(spark).collect()]
    name = J.ranking_table_in(spark, db, location=str(tmp_path / "ranking"))
    declare_text_table(spark, f"{db}.sample_table", str(tmp_path / "sample"))
    C.use_database(spark, db)
    try:
        tables = {r.tableName for r in C.list_tables(spark).collect()}
        assert {"wiki", "sample_table"} <= tables
        assert {r.tableName for r in C.list_tables(spark, db).collect()} == tables
    finally:
        C.use_database(spark, "default")
    cols = [(c.name, c.dataType, c.isPartition) for c in spark.catalog.listColumns(name)]
    assert cols == [("wiki", "string", False), ("count", "bigint", False),
                    ("date", "string", True), ("hour", "string", True)]


def test_declaring_twice_keeps_the_first_location(spark, tmp_path):
    db = S.fresh_database(spark, "twice")
    first = str(tmp_path / "a")
    C.declare_ranking_table(spark, f"{db}.wiki", first)
    C.declare_ranking_table(spark, f"{db}.wiki", str(tmp_path / "b"))
    location = [r for r in spark.sql(f"DESCRIBE TABLE EXTENDED {db}.wiki").collect() if r[0] == "Location"][0][1]
    assert location.rstrip("/").endswith("/a")


def test_recovered_partitions_become_visible(spark, tmp_path):
    db = S.fresh_database(spark, "recover")
    loc = str(tmp_path / "ranking")
    name = J.ranking_table_in(spark, db, location=loc)
    rows = spark.sql("SELECT 'enwiki' AS wiki, CAST(3 AS BIGINT) AS count")
    rows.write.parquet(f"{loc}/date=20250101/hour=05")
    assert spark.table(name).count() == 0
    C.recover_partitions(spark, name)
    assert [tuple(r) for r in spark.table(name).collect()] == [("enwiki", 3, "20250101", "05")]


def test_text_table_is_read_by_name(spark, tmp_path):
    """The rules of the delimited table hold in SQL; declaring it again leaves it alone, pointing it elsewhere does not."""
    name = f"{S.fresh_database(spark, 'text')}.sample_table"
    lines = ["1,ant", '2,"b,c"', "x,dog", "4", "5,\\N", "6,", "", "+7,a,b\r", "2147483648,big", " 8,sp", "-9, pad ",
             "10,a\rb", "\\N,x"]
    expected = [(1, "ant"), (2, '"b'), (None, "dog"), (4, None), (5, None), (6, ""), (None, None), (7, "a"),
                (None, "big"), (None, "sp"), (-9, " pad "), (10, "a\rb"), (None, "x")]
    for run, rows in enumerate((lines, lines[:1])):
        spark.createDataFrame([(x,) for x in rows], "value string").write.text(str(tmp_path / str(run)))
        declare_text_table(spark, name, str(tmp_path / str(run)))
        if run:
            assert spark.table(name).count() == len(lines)
            point_text_table_to(spark, name, str(tmp_path / str(run)))
        got = [tuple(r) for r in spark.sql(f"SELECT * FROM {name}").collect()]
        assert sorted(got, key=str) == sorted(expected[:len(rows)], key=str)


def test_locations_with_quotes_are_literals(spark, tmp_path):
    odd_place = tmp_path / "it's here"
    db = S.fresh_database(spark, "quotes")
    name = J.ranking_table_in(spark, db, location=str(odd_place))
    C.publish_partitions(spark, spark.sql("SELECT 'a' AS wiki, 1L AS count, '20250101' AS date, '00' AS hour"), name)
    assert spark.table(name).count() == 1
    assert any(p.name == "date=20250101" for p in odd_place.iterdir())
