"""Learned and statistical models over the archive and the lake (Spark MLlib).

- Bot classifier: logistic regression on per-change and per-editor features
  of the raw archive, labelled by the ``bot`` flag; every change is scored,
  and changes whose flag disagrees confidently with the score are marked
  doubtful.
- Edition clusters: k-means over each wiki's hour-of-day activity profile,
  iterated until the centres move less than a tolerance.
- Volume forecast: per wiki and clock hour, the mean count of the same hour
  of day over the lake's history (a seasonal mean).

Features are built with built-in column expressions and joins; training and
scoring run as distributed MLlib stages.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelake.functions import hours as H

CHANGE_TYPES = ["edit", "new", "log", "categorize"]

BOT_FEATURES = [
    "ns", "is_edit", "is_new", "is_log", "is_categorize", "minor_flag", "minor_known",
    "log_length", "log_abs_delta", "shrinks", "comment_chars", "comment_empty", "title_chars",
    "name_says_bot", "name_ends_digit", "name_is_address", "log_user_changes", "user_minor_share", "user_wikis",
    "log_user_rate",
]


def _log1p(c):
    return F.log1p(F.greatest(c.cast("double"), F.lit(0.0)))


def bot_features(events: DataFrame) -> DataFrame:
    """One row per distinct change (copies share ``meta_id``) with model features.

    Per-editor features (volume, activity rate, minor share, wikis touched)
    are aggregated per user and joined back; the adaptive planner broadcasts
    the per-user table when its measured size allows and splits a busy
    editor's partition otherwise.
    """
    # Copies of a change are equal rows, so a distinct over the few columns
    # the features need removes them with a plain hash aggregate on keys;
    # long texts are reduced to their lengths first.
    changes = events.select(
        "meta_id", "wiki", "user", "bot", "namespace", "type", "minor", "length_new", "length_old",
        "timestamp", F.length("comment").alias("comment_len"), F.length("title").alias("title_len")
    ).distinct()
    per_user = changes.groupBy("user").agg(
        F.count(F.lit(1)).alias("_n"),
        F.avg(F.coalesce(F.col("minor").cast("double"), F.lit(0.0))).alias("user_minor_share"),
        F.approx_count_distinct("wiki").cast("double").alias("user_wikis"),
        F.countDistinct(H.hour_index(H.int32_epoch("timestamp"))).alias("_hours"))
    per_user = per_user.select(
        "user", "user_minor_share", "user_wikis",
        _log1p(F.col("_n")).alias("log_user_changes"),
        _log1p(F.col("_n") / F.greatest(F.col("_hours"), F.lit(1))).alias("log_user_rate"))
    delta = F.col("length_new").cast("bigint") - F.coalesce(F.col("length_old").cast("bigint"), F.lit(0))
    base = changes.select(
        "meta_id", "wiki", "user", F.col("bot").cast("double").alias("label"), "bot",
        F.col("namespace").cast("double").alias("ns"),
        *[(F.col("type") == t).cast("double").alias(f"is_{t}") for t in CHANGE_TYPES],
        F.coalesce(F.col("minor").cast("double"), F.lit(0.0)).alias("minor_flag"),
        F.col("minor").isNotNull().cast("double").alias("minor_known"),
        _log1p(F.coalesce(F.col("length_new"), F.lit(0))).alias("log_length"),
        _log1p(F.abs(F.coalesce(delta, F.lit(0)))).alias("log_abs_delta"),
        F.coalesce((delta < 0).cast("double"), F.lit(0.0)).alias("shrinks"),
        _log1p(F.coalesce(F.col("comment_len"), F.lit(0))).alias("comment_chars"),
        F.coalesce(F.col("comment_len") == 0, F.lit(True)).cast("double").alias("comment_empty"),
        _log1p(F.col("title_len")).alias("title_chars"),
        F.lower(F.col("user")).contains("bot").cast("double").alias("name_says_bot"),
        F.col("user").rlike("[0-9]$").cast("double").alias("name_ends_digit"),
        F.col("user").rlike(r"^([0-9]{1,3}[.]){3}[0-9]{1,3}$|^[0-9a-fA-F]*:[0-9a-fA-F:.]*$")
        .cast("double").alias("name_is_address"))
    return base.join(per_user, "user", "left").na.fill(0.0, BOT_FEATURES)


# Changes the bot classifier learns from, about so many, drawn by a hash of their identifier.
TRAINING_CHANGES = 200_000
# Training ends when it has settled; no model comes near this many steps.
UNTIL_SETTLED = 1_000_000


def train_bot_classifier(features: DataFrame, sample: int = TRAINING_CHANGES,
                         flagged: int | None = None) -> PipelineModel:
    """Fit scaler and logistic regression on about ``sample`` of the changes that carry a bot flag.

    ``flagged`` is their number, where it is known more cheaply than by computing all features.
    """
    labelled = features.where(F.col("label").isNotNull())
    share = min(1.0, sample / max(1, labelled.count() if flagged is None else flagged))
    drawn = F.pmod(F.xxhash64("meta_id"), F.lit(1_000_000)) < F.lit(share * 1_000_000)
    labelled = labelled.where(drawn).persist()
    assembler = VectorAssembler(inputCols=BOT_FEATURES, outputCol="_raw")
    scaler = StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True)
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=UNTIL_SETTLED, regParam=0.001)
    try:
        return Pipeline(stages=[assembler, scaler, lr]).fit(labelled)
    finally:
        labelled.unpersist()


DOUBT_MARGIN = 0.8


def score_changes(model: PipelineModel, features: DataFrame, margin: float = DOUBT_MARGIN) -> DataFrame:
    """Bot probability of every change; ``doubtful`` when the flag contradicts a confident score."""
    scored = model.transform(features)
    p = vector_to_array("probability")[1]
    return scored.select(
        "meta_id", "wiki", "user", "bot", p.alias("p_bot"),
        (p >= 0.5).alias("predicted_bot"),
        F.coalesce((F.col("bot") & (p < 1 - margin)) | (~F.col("bot") & (p > margin)),
                   F.lit(False)).alias("doubtful"))


def bot_edit_classifier(events: DataFrame, scores_path: str) -> DataFrame:
    """Train on a sample of the labelled changes, score every change in one pass, write the scores.

    The scores are read back from ``scores_path``.
    """
    feats = bot_features(events)
    model = train_bot_classifier(feats, flagged=events.where(F.col("bot").isNotNull()).count())
    score_changes(model, feats).write.parquet(scores_path)
    return events.sparkSession.read.parquet(scores_path)


HOURS_OF_DAY = [f"{h:02d}" for h in range(24)]


def activity_profiles(lake: DataFrame) -> DataFrame:
    """Per wiki: rows and the share of its rows in each hour of the day (24 columns)."""
    timed = lake.where(F.col("date").isNotNull() & F.col("hour").isNotNull())
    per_hour = timed.groupBy("wiki").pivot("hour", HOURS_OF_DAY).agg(F.count(F.lit(1))).na.fill(0)
    total = sum(F.col(h) for h in HOURS_OF_DAY)
    return per_hour.select("wiki", total.alias("rows"),
                           *[(F.col(h) / total).alias(f"h{h}") for h in HOURS_OF_DAY])


def edition_activity_clusters(lake: DataFrame, k: int = 4, seed: int = 7,
                              tol: float = 1e-4) -> DataFrame:
    """Group wikis by the shape of their daily activity; iterate until the centres settle.

    The iterations stop once no centre moves more than ``tol``.  The
    profiles, one row per wiki, are cached for the iterations.
    """
    profiles = activity_profiles(lake)
    assembled = VectorAssembler(inputCols=[f"h{h}" for h in HOURS_OF_DAY],
                                outputCol="features").transform(profiles).persist()
    model = KMeans(k=k, seed=seed, maxIter=UNTIL_SETTLED, tol=tol, featuresCol="features",
                   predictionCol="cluster").fit(assembled)
    shares = F.array(*[F.col(f"h{h}") for h in HOURS_OF_DAY])
    return model.transform(assembled).select(
        "wiki", "cluster", "rows",
        F.array_position(shares, F.array_max(shares)).cast("int").alias("peak_hour_plus_one"),
        shares.alias("profile")).withColumn("peak_hour", F.col("peak_hour_plus_one") - 1) \
        .drop("peak_hour_plus_one")


FORECAST_HORIZON_HOURS = 24


def hourly_volume_forecast(lake: DataFrame, end_idx: int, history_days: int | None = None,
                           horizon: int = FORECAST_HORIZON_HOURS) -> DataFrame:
    """Forecast ``horizon`` hours from hour index ``end_idx`` for every wiki active in the history.

    The forecast of a clock hour is the wiki's mean count at that hour of day
    over the hours that the lake covers before ``end_idx``: those with rows of
    any wiki.  ``history_days`` limits the history; by default all of it counts.
    """
    counts = (lake.where(F.col("date").isNotNull() & F.col("hour").isNotNull())
              .withColumn("_idx", H.hour_index_of_keys("date", "hour"))
              .where(F.col("_idx") < end_idx))
    if history_days is not None:
        counts = counts.where(F.col("_idx") >= end_idx - history_days * 24)
    counts = counts.groupBy("wiki", "_idx").agg(F.count(F.lit(1)).alias("_n"))
    hour_of_day = F.pmod(F.col("_idx"), F.lit(24)).alias("_hod")
    covered = counts.select("_idx").distinct().groupBy(hour_of_day).agg(F.count(F.lit(1)).alias("_hours"))
    totals = counts.groupBy("wiki", hour_of_day).agg(F.sum("_n").alias("_total")).join(covered, "_hod")
    ahead = F.explode(F.sequence(F.lit(end_idx), F.lit(end_idx + horizon - 1))).alias("_idx")
    grid = counts.select("wiki").distinct().select(F.col("wiki").alias("_wiki"), ahead)
    same = F.col("_wiki").eqNullSafe(F.col("wiki")) & (F.pmod(F.col("_idx"), F.lit(24)) == F.col("_hod"))
    return grid.join(totals, same, "left").select(
        F.col("_wiki").alias("wiki"), H.date_of_hour_index("_idx").alias("date"),
        H.hour_of_hour_index("_idx").alias("hour"),
        F.coalesce(F.col("_total") / F.col("_hours"), F.lit(0.0)).alias("forecast"))


def latest_hour_index(lake: DataFrame) -> int | None:
    """Hour index of the lake's last hour that is not in the future.

    Rows dated after the current time (corrupt clocks, far-future epochs)
    are not history.  One aggregated row comes back to the driver.
    """
    idx = H.hour_index_of_keys("date", "hour")
    now = H.hour_index(F.unix_seconds(F.current_timestamp()))
    return lake.where(F.col("date").isNotNull() & F.col("hour").isNotNull()) \
        .select(idx.alias("_i")).where(F.col("_i") <= now) \
        .agg(F.max("_i").alias("m")).first().m

