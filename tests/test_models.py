from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from changelake.functions import hours as H
from changelake.jobs import models as MJ
from changelake.jobs.ranking import lake_of
from changelake.plans import models as M
from changelake.schemas import LAKE_SCHEMA
from changelake.tables import read_table


def test_bot_classifier_held_out_users(spark, sf001):
    feats = M.bot_features(read_table(spark, sf001, "change_events"))
    held_out = F.pmod(F.xxhash64("user"), F.lit(5)) == 0
    model = M.train_bot_classifier(feats.where(~held_out))
    scored = M.score_changes(model, feats.where(held_out))
    test = scored.join(feats.select("meta_id", "name_says_bot"), "meta_id") \
        .withColumn("label", F.col("bot").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_bot", labelCol="label").evaluate(test)
    name_only = BinaryClassificationEvaluator(rawPredictionCol="name_says_bot", labelCol="label").evaluate(test)
    # Anonymous editors carry bot flags at random, so no model reaches a
    # perfect score; it must beat the name rule alone and the majority class.
    assert auc >= 0.8 and auc > name_only, (auc, name_only)
    acc, human = test.select(F.avg((F.col("predicted_bot") == F.col("bot")).cast("double")),
                             F.avg((~F.col("bot")).cast("double"))).first()
    assert acc > human, (acc, human)


def test_bot_classifier_scores_every_distinct_change(spark, odd):
    out = MJ.bot_edit_classifier(spark, odd)
    n = read_table(spark, odd, "change_events").select("meta_id").distinct().count()
    assert out.count() == n
    assert out.where("p_bot < 0 OR p_bot > 1").count() == 0


def test_clusters_separate_day_and_night_wikis(spark):
    # made-up lake rows: two wikis active by day, two by night
    rows = []
    for wiki, hours in (("daya", range(8, 18)), ("dayb", range(9, 19)),
                        ("nighta", list(range(0, 5)) + [22, 23]), ("nightb", list(range(0, 6)) + [23])):
        for d in range(3):
            for h in hours:
                rows += [(wiki, f"2025030{d + 1}", f"{h:02d}")] * 5
    lake = spark.createDataFrame(rows, "wiki string, date string, hour string")
    out = {r.wiki: r.cluster for r in M.edition_activity_clusters(lake, k=2).collect()}
    assert out["daya"] == out["dayb"] != out["nighta"] == out["nightb"]


def test_clusters_cover_every_timed_wiki(spark, sf001):
    out = MJ.edition_activity_clusters(spark, sf001)
    wikis = lake_of(spark, sf001).where("date IS NOT NULL AND hour IS NOT NULL").select("wiki").distinct()
    assert out.count() == wikis.count()


def test_forecast_beats_yesterday_on_held_out_day(spark, sf001):
    lake = lake_of(spark, sf001)
    last = M.latest_hour_index(lake)
    cut = last - 23
    fc = M.hourly_volume_forecast(lake, cut)
    actual = (lake.where("date IS NOT NULL AND hour IS NOT NULL")
              .withColumn("_i", H.hour_index_of_keys("date", "hour"))
              .where((F.col("_i") >= cut) & (F.col("_i") < cut + 24))
              .groupBy("wiki", "date", "hour").agg(F.count(F.lit(1)).alias("n")))
    naive = M.hourly_volume_forecast(lake, cut, history_days=1).withColumnRenamed("forecast", "naive")
    j = (fc.join(naive, ["wiki", "date", "hour"]).join(actual, ["wiki", "date", "hour"], "left")
         .na.fill(0, ["n"]))
    err = j.select(F.avg(F.abs(F.col("forecast") - F.col("n"))).alias("m"),
                   F.avg(F.abs(F.col("naive") - F.col("n"))).alias("b")).first()
    assert err.m <= err.b, err
    assert fc.select("date", "hour").distinct().count() == 24


def test_unlabelled_changes_are_scored_not_learned(spark):
    # made-up changes: two bot accounts, two people, and one change without a flag
    rows = [(f"m{i}", "enwiki", user, flag, 0, "edit", False, 100, 90, 1704067200 + i, "c", "t")
            for i, (user, flag) in enumerate([("ABot", True), ("BBot", True), ("ann", False), ("bo", False),
                                               ("ABot", True), ("ann", False), ("cy", None)])]
    events = spark.createDataFrame(rows, "meta_id string, wiki string, user string, bot boolean, namespace int, "
                                         "type string, minor boolean, length_new int, length_old int, "
                                         "timestamp bigint, comment string, title string")
    feats = M.bot_features(events)
    scored = M.score_changes(M.train_bot_classifier(feats), feats)
    out = {r.meta_id: r for r in scored.collect()}
    assert len(out) == 7 and out["m6"].bot is None and 0 <= out["m6"].p_bot <= 1
    assert out["m6"].doubtful is False


def test_forecast_of_a_young_lake_and_of_no_wiki(spark):
    """Two days of lake: the mean is over two days, also for rows without a wiki."""
    rows = [("1", w, None, None, d, "05") for d in ("20250301", "20250302") for w in (None, "a") for _ in range(10)]
    lake = spark.createDataFrame(rows, LAKE_SCHEMA)
    end = H.parse_hour_bound("2025030300")
    got = {(r.wiki, r.hour): r.forecast for r in M.hourly_volume_forecast(lake, end).collect()}
    assert len(got) == 48 and got[(None, "05")] == got[("a", "05")] == 10.0 and got[("a", "06")] == 0.0
