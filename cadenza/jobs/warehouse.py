"""Star builds, reports and checks over the raw log and catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.plans import reports as R
from cadenza.plans import star
from cadenza.session import kept
from cadenza.sources import raw
from cadenza.sources.coerce import coerce_events, coerce_songs
from cadenza.sources.tables import written


def staging_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log typed as staging_events."""
    return coerce_events(raw.listen_log(spark, data_dir))


def staging_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog typed as staging_songs."""
    return coerce_songs(raw.song_catalog(spark, data_dir))


# The builds below write their table and read it back. Raw rows are not validated before, so the
# declared constraints are left to the checks.


def build_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """The play fact table: every play with each catalog record it matches, unmatched plays once."""
    plays = star.build_songplays(staging_events(spark, data_dir), staging_songs(spark, data_dir))
    return written(spark, "songplays", plays, check=False)


def build_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user dimension: distinct listener attribute sets over all events."""
    return written(spark, "users", star.build_users(staging_events(spark, data_dir)), check=False)


def build_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The song dimension: distinct song records of the catalog, durations in whole seconds."""
    return written(spark, "songs", star.build_songs(staging_songs(spark, data_dir)), check=False)


def build_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """The artist dimension: distinct artist attribute sets of the catalog."""
    return written(spark, "artists", star.build_artists(staging_songs(spark, data_dir)), check=False)


def build_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """The time dimension: every distinct event second with its calendar parts."""
    return written(spark, "time", star.build_time(staging_events(spark, data_dir)), check=False)


def top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most played titles, counted from staging before the catalog join."""
    ev, ss = staging_events(spark, data_dir), staging_songs(spark, data_dir)
    return R.top_songs_from_counts(R.songplay_counts(ev, ss, ["song_id"]), star.build_songs(ss))


def top_usage_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five hours of day with the most played catalog seconds."""
    ev, ss = staging_events(spark, data_dir), staging_songs(spark, data_dir)
    return R.top_usage_hours_from_counts(R.songplay_counts(ev, ss, ["song_id", "hour"]), star.build_songs(ss))


def _top_artists(spark: SparkSession, data_dir: str, unique_keys: bool) -> DataFrame:
    ev, ss = staging_events(spark, data_dir), staging_songs(spark, data_dir)
    counts = R.songplay_counts(ev, ss, ["song_id"])
    return R.top_artists_from_counts(counts, star.build_songs(ss), star.build_artists(ss), unique_keys)


def top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five artist names with the most played catalog seconds."""
    return _top_artists(spark, data_dir, False)


def top_artists_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five artist names by played seconds, each (artist id, name) counted once."""
    return _top_artists(spark, data_dir, True)


def _top_users(spark: SparkSession, data_dir: str, unique_keys: bool) -> DataFrame:
    ev, ss = staging_events(spark, data_dir), staging_songs(spark, data_dir)
    return R.top_users_from_counts(R.songplay_counts(ev, ss, ["user_id"]), star.build_users(ev), unique_keys)


def top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five users with the most play records, unmatched plays included."""
    return _top_users(spark, data_dir, False)


def top_users_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five users by play records, each play counted once."""
    return _top_users(spark, data_dir, True)


def run_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four questions as one labelled result, from play counts per song and hour and per user."""
    ev, ss = staging_events(spark, data_dir), staging_songs(spark, data_dir)
    songs, artists, users = star.build_songs(ss), star.build_artists(ss), star.build_users(ev)
    by_hour = kept(R.songplay_counts(ev, ss, ["song_id", "hour"]), "plays")
    by_song = by_hour.groupBy("song_id").agg(F.sum("plays").alias("plays"))
    parts = [
        R.labelled("top_songs", R.top_songs_from_counts(by_song, songs), "title", "count"),
        R.labelled(
            "top_usage_hours",
            R.top_usage_hours_from_counts(by_hour, songs),
            "hour",
            "total_usage",
        ),
        R.labelled("top_artists", R.top_artists_from_counts(by_song, songs, artists), "name", "total_duration"),
        R.labelled(
            "top_users", R.top_users_from_counts(R.songplay_counts(ev, ss, ["user_id"]), users), "user_id", "total"
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
