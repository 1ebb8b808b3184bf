"""Models over listener behaviour: churn scores, song recommendations and listener segments.

Features are per-user aggregates computed by Spark (page shares, listening volume, sessions,
paid share); models are Spark ML estimators, so training and scoring are distributed.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.operators.factors import best_products, whole_ids
from cadenza.plans.activity import real_user
from cadenza.plans.star import PLAY_PAGE

CHURN_PAGE = "Cancellation Confirmation"
EXCLUDED_PAGES = ("Cancel", CHURN_PAGE)
# Pages are hashed to so many features, however many there are.
PAGE_FEATURES = 256
SINGLE_FEATURES = ("log_rows", "log_sessions", "rows_per_session", "log_songs", "paid_share")


def behaviour_features(log: DataFrame) -> DataFrame:
    """Per real user: share of each page among their rows, rows, sessions, distinct songs and
    paid share. Rows that reveal a cancellation (its pages, auth 'Cancelled') are left out, and
    no feature depends on when a user's rows end."""
    rows = log.where(real_user() & ~F.col("page").isin(*EXCLUDED_PAGES) & (F.col("auth") != F.lit("Cancelled")))
    place = F.pmod(F.xxhash64("page"), F.lit(PAGE_FEATURES)).cast("int").alias("place")
    per_place = rows.where("page is not null").groupBy("userId", place).agg(F.count(F.lit(1)).alias("n"))
    per_page = per_place.groupBy("userId").agg(F.map_from_entries(F.collect_list(F.struct("place", "n"))).alias("seen"))
    totals = rows.groupBy("userId").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("sessionId").alias("sessions"),
        F.avg(F.when(F.col("level") == "paid", 1.0).otherwise(0.0)).alias("paid_share"),
        F.countDistinct(F.when(F.col("page") == PLAY_PAGE, F.col("song"))).alias("songs"),
        F.avg(F.when(F.col("page") == PLAY_PAGE, 1.0).otherwise(0.0)).alias("play_share"),
    )
    places = F.sequence(F.lit(0), F.lit(PAGE_FEATURES - 1))
    shares = F.transform(places, lambda k: F.coalesce(F.col("seen")[k], F.lit(0)) / F.col("rows"))
    return totals.join(per_page, "userId", "left").select(
        "userId",
        F.log1p("rows").alias("log_rows"),
        F.log1p("sessions").alias("log_sessions"),
        (F.col("rows") / F.col("sessions")).alias("rows_per_session"),
        F.log1p("songs").alias("log_songs"),
        "paid_share",
        "play_share",
        shares.alias("page_shares"),
    )


def with_vector(feats: DataFrame) -> DataFrame:
    """``feats`` with all features in one vector, ``raw``; missing ones are 0."""
    single = F.array(*[F.coalesce(F.col(c), F.lit(0.0)) for c in SINGLE_FEATURES])
    shares = F.coalesce("page_shares", F.array_repeat(F.lit(0.0), PAGE_FEATURES))
    return feats.withColumn("raw", array_to_vector(F.concat(single, shares)))


def churn_labels(log: DataFrame) -> DataFrame:
    return log.where(real_user()).groupBy("userId").agg(
        F.max(F.when(F.col("page") == CHURN_PAGE, 1.0).otherwise(0.0)).alias("label"),
        F.count(F.lit(1)).alias("all_rows"),
    )


def holdout_split(df: DataFrame, train_share: float = 0.7, seed: int = 42) -> DataFrame:
    """Adds ``is_train``: a deterministic random split of users by a hash of the user id."""
    bucket = F.pmod(F.xxhash64(F.col("userId"), F.lit(seed)), F.lit(10_000))
    return df.withColumn("is_train", bucket < F.lit(int(train_share * 10_000)))


def churn_prediction(log: DataFrame) -> tuple[DataFrame, float]:
    """(user_id, churn_score) for every real user, and the held-out area under the ROC curve on
    users with at least 50 rows. The model sees training users only."""
    data = holdout_split(with_vector(churn_labels(log).join(behaviour_features(log), "userId", "left")))
    pipe = Pipeline(
        stages=[
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, elasticNetParam=0.0, maxIter=200),
        ]
    )
    model = pipe.fit(data.where("is_train"))
    scored = model.transform(data).withColumn("churn_score", vector_to_array("probability")[1])
    held = scored.where(~F.col("is_train") & (F.col("all_rows") >= 50))
    auc = BinaryClassificationEvaluator(rawPredictionCol="churn_score", labelCol="label", metricName="areaUnderROC").evaluate(held)
    return scored.select(F.col("userId").alias("user_id"), F.col("churn_score").cast("double").alias("churn_score")), auc


def listener_segments(log: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """(user_id, segment, rows, paid_share, play_share): k-means over standardised features."""
    feats = with_vector(behaviour_features(log))
    pipe = Pipeline(
        stages=[
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(featuresCol="features", predictionCol="segment", k=k, seed=seed, maxIter=50),
        ]
    )
    return pipe.fit(feats).transform(feats).select(
        F.col("userId").alias("user_id"),
        F.col("segment").cast("int").alias("segment"),
        F.round(F.expm1("log_rows")).cast("bigint").alias("rows"),
        "paid_share",
        "play_share",
    )


def song_recommendations(play_counts: DataFrame, n: int = 10, rank: int = 16, seed: int = 11) -> DataFrame:
    """play_counts: (user_id, song_id, plays) for matched plays. Returns (user_id, rank, song_id,
    score): the ``n`` best-scored songs each user has not played, from implicit-feedback ALS.

    Users and songs are numbered by Spark, and played songs are passed over while scoring, so neither
    the names nor a list longer than ``n`` per user is ever held in one place.
    """
    counts = play_counts.dropna(subset=["user_id", "song_id"]).checkpoint()
    users = whole_ids(counts, "user_id", "u").checkpoint()
    songs = whole_ids(counts, "song_id", "i").checkpoint()
    data = counts.join(users, "user_id").join(songs, "song_id").select("u", "i", F.col("plays").cast("float").alias("plays")).checkpoint()
    model = ALS(userCol="u", itemCol="i", ratingCol="plays", implicitPrefs=True, rank=rank, maxIter=10,
                regParam=0.1, alpha=10.0, seed=seed, coldStartStrategy="drop").fit(data)
    played = data.groupBy(F.col("u").alias("id")).agg(F.collect_set("i").alias("without"))
    best = best_products(model.userFactors.join(played, "id"), model.itemFactors, n)
    named = best.join(users, F.col("left_id") == F.col("u")).join(songs, F.col("right_id") == F.col("i"))
    place = F.row_number().over(Window.partitionBy("user_id").orderBy(F.col("score").desc(), "song_id"))
    return named.select("user_id", place.cast("int").alias("rank"), "song_id", F.col("score").cast("double").alias("score"))
