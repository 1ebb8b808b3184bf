"""Listening and catalog analyses over the raw log and catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.jobs.warehouse import staging_events, staging_songs
from cadenza.plans import activity as A
from cadenza.plans import matching as M
from cadenza.plans import charts, communities, playback, statements, subscriptions
from cadenza.plans import star
from cadenza.plans.activity import real_user
from cadenza.plans.reports import songplay_counts
from cadenza.session import kept
from cadenza.sources import raw


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events, plays, active users and listening users per UTC day."""
    return A.daily_active_users(raw.listen_log(spark, data_dir))


def error_rate_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of events per UTC day that returned a not-found status."""
    return A.error_rate_daily(raw.listen_log(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (user, session): first and last start, length, events, plays and distinct songs."""
    return A.session_summary(raw.listen_log(spark, data_dir))


def page_counts_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and distinct users per app page and subscription level."""
    return A.page_counts_by_level(raw.listen_log(spark, data_dir))


def plays_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays and distinct real listeners per listener location."""
    return A.plays_by(raw.listen_log(spark, data_dir), "location", "location")


def plays_by_user_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays and distinct real listeners per exact user-agent string."""
    return A.plays_by(raw.listen_log(spark, data_dir), "userAgent", "user_agent")


def weekly_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users grouped by the week of their first event, and how many are active in each later week."""
    return A.weekly_retention_cohorts(raw.listen_log(spark, data_dir))


def upgrade_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users who submitted an upgrade: first seen, first upgrade and plays before it."""
    return A.upgrade_conversions(raw.listen_log(spark, data_dir))


def churned_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users who cancelled: when, and their plays, thumbs and adverts up to then."""
    return A.churned_users(raw.listen_log(spark, data_dir))


def hourly_usage_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Play records and matched catalog seconds per hour of day and subscription level."""
    ev, ss = staging_events(spark, data_dir), staging_songs(spark, data_dir)
    return M.hourly_usage_by_level(ev, ss, star.build_songs(ss))


def plays_by_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched plays and distinct songs per song release year."""
    ev, ss = staging_events(spark, data_dir), staging_songs(spark, data_dir)
    return M.plays_by_release_year(ev, ss, star.build_songs(ss))


def artist_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched plays and distinct real listeners per artist id."""
    return M.artist_listeners(staging_events(spark, data_dir), staging_songs(spark, data_dir))


def top_songs_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most played titles among matched plays for every UTC day."""
    ev, ss = staging_events(spark, data_dir), staging_songs(spark, data_dir)
    return M.top_songs_per_day(ev, ss, star.build_songs(ss))


def unmatched_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Song and artist names of plays that matched no catalog record, with plays and listeners."""
    return M.unmatched_plays(staging_events(spark, data_dir), staging_songs(spark, data_dir))


def match_rate_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays, plays with at least one catalog match, and the matched share per UTC day."""
    return M.match_rate_daily(staging_events(spark, data_dir), staging_songs(spark, data_dir))


def catalog_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Song ids held by several catalog records, with how many distinct versions they have."""
    return M.catalog_duplicates(raw.song_catalog(spark, data_dir))


def artist_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artist ids whose catalog records disagree on name, location or coordinates."""
    return M.artist_attribute_conflicts(raw.song_catalog(spark, data_dir))


def songplays_nearest_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per play with at most one catalog record: the candidate closest in duration."""
    return M.songplays_nearest_match(
        raw.listen_log(spark, data_dir), raw.song_catalog(spark, data_dir), staging_songs(spark, data_dir)
    )


def match_normalization_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays that match exactly, only after case, space and Unicode normalisation, or not at all."""
    return M.match_normalization_gain(staging_events(spark, data_dir), staging_songs(spark, data_dir))


def session_length_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions per level at session start, with mean session seconds and plays."""
    return A.session_length_by_level(raw.listen_log(spark, data_dir))


def artist_daily_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched plays and distinct real listeners per artist id and UTC day."""
    return M.artist_daily_reach(staging_events(spark, data_dir), staging_songs(spark, data_dir))


def peak_concurrent_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most songs streaming at one moment of each day, and when that was first so."""
    return playback.peak_concurrent(playback.played_spans(raw.listen_log(spark, data_dir)))


def shared_account_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users whose songs stream in more than one session at the same moment, and for how long."""
    return playback.shared_accounts(playback.played_spans(raw.listen_log(spark, data_dir)))


def weekly_song_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each week's 100 most played songs, with their rank the week before, best rank and weeks on the chart."""
    return charts.weekly_chart(raw.listen_log(spark, data_dir))


def paid_subscriber_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paying users at the start and end of each month, and those who joined, changed or left between."""
    return subscriptions.paid_movements(raw.listen_log(spark, data_dir))


def song_skip_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of each song's plays that the listener's next song cut short."""
    return playback.skip_rates(raw.listen_log(spark, data_dir))


def listener_year_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listener's year: time listened, favourite artist and song, longest run of days with music."""
    return statements.year_review(raw.listen_log(spark, data_dir))


def artist_payout_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each artist's monthly share of the payout when every listener weighs the same."""
    return statements.payout_shares(raw.listen_log(spark, data_dir), staging_songs(spark, data_dir))


def suggest_catalog_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog songs written much like the songs of plays that matched none."""
    return M.suggest_matches(staging_events(spark, data_dir), staging_songs(spark, data_dir))


def _artists_heard(spark: SparkSession, data_dir: str) -> DataFrame:
    return songplay_counts(staging_events(spark, data_dir), staging_songs(spark, data_dir), ["artist_id", "user_id"])


def artist_co_listen_pairs_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artists that share at least three listeners, with how many they share."""
    return communities.shared_listeners(_artists_heard(spark, data_dir).where(real_user("user_id")))


def artist_co_listen_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Communities of artists linked by at least three shared listeners; an unlinked artist is alone."""
    heard = kept(_artists_heard(spark, data_dir).where(F.col("artist_id").isNotNull()).select("artist_id", "user_id"), "heard")
    return communities.artist_communities(heard, heard.where(real_user("user_id")))
