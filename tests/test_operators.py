"""Operators on rows built here, including a key that holds a third of all rows."""

from pyspark.sql import functions as F

from changelake.operators.casts import cast_columns
from changelake.operators.join import self_join
from changelake.operators.sessions import sessionize
from changelake.operators.sketches import approx_top_k_per_group
from changelake.operators.topk import count_by, ranked_per_group, top_k, top_k_per_group
from changelake.sinks.export import preview


def test_top_k_breaks_ties_by_key_with_nulls_last(spark):
    rows = [("b",)] * 3 + [("a",)] * 3 + [(None,)] * 3 + [("c",)] * 2 + [("d",)]
    counts = count_by(spark.createDataFrame(rows, "wiki string"), ["wiki"])
    assert [tuple(r) for r in top_k(counts, "wiki", k=3).collect()] == [("a", 3), ("b", 3), (None, 3)]
    assert [tuple(r) for r in top_k(counts, "wiki", k=2).collect()] == [("a", 3), ("b", 3)]


def test_per_group_limits_and_ranks(spark):
    rows = [("h1", w) for w, n in (("a", 5), ("b", 5), ("c", 4), ("d", 1)) for _ in range(n)] + [("h2", "z")]
    counts = count_by(spark.createDataFrame(rows, "hour string, wiki string"), ["hour", "wiki"])
    top2 = sorted(tuple(r) for r in top_k_per_group(counts, ["hour"], "wiki", k=2).collect())
    assert top2 == [("h1", "a", 5), ("h1", "b", 5), ("h2", "z", 1)]
    ranked = sorted((r.hour, r.wiki, r["rank"]) for r in ranked_per_group(counts, ["hour"], k=1).collect())
    assert ranked == [("h1", "a", 1), ("h1", "b", 1), ("h2", "z", 1)]


def test_hot_key_counts_exactly(spark):
    # a third of the rows share one key
    n = 30000
    df = spark.range(n).select(F.when(F.col("id") % 3 == 0, F.lit("hot"))
                               .otherwise(F.concat(F.lit("k"), (F.col("id") % 997).cast("string"))).alias("wiki"))
    top = top_k(count_by(df, ["wiki"]), "wiki", k=1).first()
    assert (top.wiki, top["count"]) == ("hot", n // 3)


def test_sketch_top_k_with_a_hot_key(spark):
    n = 60000
    df = spark.range(n).select(
        F.lit("h").alias("hour"),
        F.when(F.col("id") % 3 == 0, F.lit("hot"))
        .when(F.col("id") % 7 == 0, F.lit("warm"))
        .otherwise(F.concat(F.lit("k"), (F.col("id") % 4999).cast("string"))).alias("wiki"))
    exact = {r.wiki: r["count"] for r in count_by(df, ["wiki"]).collect()}
    est = {r.wiki: r.est for r in approx_top_k_per_group(df, ["hour"], "wiki", k=10).collect()}
    assert {"hot", "warm"} <= set(est) and len(est) == 10
    for w, e in est.items():
        assert abs(e - exact[w]) <= 0.001 * n


def test_sessions_of_an_editor_holding_a_third_of_rows(spark):
    # one editor changes every 10 seconds for a day (a third of the rows), with one long pause
    busy = spark.range(0, 8640).select(F.lit("w").alias("wiki"), F.lit("bot").alias("user"),
                                       (F.col("id") * 10 + F.when(F.col("id") >= 4320, 7200).otherwise(0))
                                       .alias("timestamp"))
    others = spark.range(0, 17280).select(F.lit("w").alias("wiki"),
                                          F.concat(F.lit("u"), (F.col("id") % 50).cast("string")).alias("user"),
                                          (F.col("id") * 5).alias("timestamp"))
    s = sessionize(busy.unionByName(others), ["wiki", "user"], "timestamp", 1800)
    bot = sorted((r.session_start, r.session_end, r.changes) for r in s.where("user = 'bot'").collect())
    assert bot == [(0, 43190, 4320), (50400, 93590, 4320)]
    assert s.where("user <> 'bot'").groupBy().sum("changes").first()[0] == 17280


def test_self_join_suffixes_and_null_keys(spark):
    df = spark.createDataFrame([("1", "a"), ("1", "b"), (None, "c"), ("2", "d")], "k string, v string")
    out = self_join(df, "k")
    assert out.columns == ["k", "v", "v_right"]
    assert sorted(tuple(r) for r in out.collect()) == [("1", "a", "a"), ("1", "a", "b"), ("1", "b", "a"),
                                                      ("1", "b", "b"), ("2", "d", "d")]


def test_casts_and_preview_cells(spark):
    df = spark.createDataFrame([(1, 4.0, "x" * 25), (2, 1.0e7, "é" * 21), (3, 0.0001, None), (4, 4.25, "short")],
                               "a bigint, h double, s string")
    cast = [tuple(r) for r in cast_columns(df, ["a", "h"]).orderBy("s").collect()]
    assert [(a, h) for a, h, _ in cast] == [("3", "1.0E-4"), ("4", "4.25"), ("1", "4.0"), ("2", "1.0E7")]
    cells = [tuple(r) for r in preview(df, ["a"], n=3).collect()]
    assert cells == [(1, "1", "4.0", "x" * 17 + "..."), (2, "2", "1.0E7", "é" * 17 + "..."), (3, "3", "1.0E-4", None)]
