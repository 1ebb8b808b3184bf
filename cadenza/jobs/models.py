"""Sequences, estimates, graph ranks and models over the raw log and catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.jobs.warehouse import staging_events, staging_songs
from cadenza.operators.rows import distinct_records
from cadenza.plans import graph, learn, sequences, sketches
from cadenza.plans import star
from cadenza.plans.reports import songplay_counts
from cadenza.session import new_folder
from cadenza.sources import raw
from cadenza.sources.coerce import coerce_events


def user_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's subscription level as validity intervals, one row per run of unchanged level."""
    return sequences.user_level_history(raw.listen_log(spark, data_dir))


def song_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often listeners go from one song straight to another within a session."""
    return sequences.song_transitions(raw.listen_log(spark, data_dir))


def approx_play_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of seconds between a user's consecutive plays, per level."""
    return sketches.approx_play_gap_quantiles(sequences.play_gaps(raw.listen_log(spark, data_dir)))


def approx_session_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of session length in seconds."""
    return sketches.approx_session_length_quantiles(raw.listen_log(spark, data_dir))


def approx_artist_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct listeners per artist: HLL sketches per play key, merged per artist after the catalog join."""
    return sketches.approx_artist_listeners(staging_events(spark, data_dir), staging_songs(spark, data_dir))


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct real users per UTC day from HLL sketches."""
    return sketches.approx_daily_active_users(raw.listen_log(spark, data_dir))


def approx_top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heavy-hitter titles among matched plays with estimated counts, from mergeable Misra-Gries summaries."""
    ev, ss = staging_events(spark, data_dir), staging_songs(spark, data_dir)
    return sketches.approx_top_songs(ev, ss, star.build_songs(ss))


def artist_transition_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of all played artists over the transitions between consecutive matched plays of a session."""
    # Repeats are told by the whole raw row: events that differ in a fraction of their length are two.
    events, songs = coerce_events(distinct_records(raw.listen_log(spark, data_dir))), staging_songs(spark, data_dir)
    played = songplay_counts(events, songs, ["artist_id"]).where("artist_id is not null").select("artist_id")
    return graph.pagerank(sequences.artist_transitions(events, songs), played).select(F.col("vertex").alias("artist_id"), "rank")


def churn_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn scores per user; the held-out AUC is written next to them as a one-row report."""
    scores, auc = learn.churn_prediction(raw.listen_log(spark, data_dir))
    spark.createDataFrame([(float(auc),)], "held_out_auc double").write.mode("overwrite").parquet(new_folder(spark, "churn_report"))
    return scores


def listener_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listeners clustered by k-means over their listening and feedback behaviour."""
    return learn.listener_segments(raw.listen_log(spark, data_dir))


def song_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top unplayed songs per listener from implicit-feedback ALS over matched play counts."""
    counts = songplay_counts(staging_events(spark, data_dir), staging_songs(spark, data_dir), ["user_id", "song_id"])
    counts = counts.where(F.col("user_id").isNotNull() & (F.col("user_id") != ""))
    return learn.song_recommendations(counts)
