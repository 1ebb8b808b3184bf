"""The warehouse's building blocks run on their own over the raw tables.

Each job applies one operator of the load or the reports (a scan, an insert, a table reset, a
join, a grouping, a time conversion) to the real input, so it can be checked and timed alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.functions.calendar import epoch_ms_to_start_time
from cadenza.jobs.etl import fresh_warehouse
from cadenza.jobs.landing import parsed_log, parsed_songs
from cadenza.jobs.warehouse import staging_events, staging_songs
from cadenza.operators.match import match_plays
from cadenza.operators.skew import join_dimension
from cadenza.plans import etl, star
from cadenza.plans.layout import BROADCAST_MAX_ROWS
from cadenza.plans.reports import TOTAL, songplay_counts
from cadenza.schemas import STAGING_EVENTS, STAGING_SONGS
from cadenza.sources import landing as L
from cadenza.sources import raw


def landed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of the latest landing of each file under log_data/ and song_data/, any depth."""
    landing = raw.landing_files(spark, data_dir)
    cols = ["line_id", "path", "line_no", "body"]
    return L.latest_landing(landing, L.LOG_PREFIX).select(*cols).unionByName(
        L.latest_landing(landing, L.SONG_PREFIX).select(*cols)
    )


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """staging_events written as a warehouse table, then scanned back by name under an alias."""
    wh = fresh_warehouse(spark)
    wh.create()
    wh.write("staging_events", L.accepted(parsed_log(spark, data_dir), STAGING_EVENTS))
    return spark.table(wh.name("staging_events")).alias("e").select("e.*")


def insert_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Play facts of the landed files inserted into the songplays table, read back.

    The facts come from the validated landed lines, as in the load job, so every value fits
    the declared columns (the raw log holds wider user agents, which the insert would refuse).
    """
    wh = fresh_warehouse(spark)
    wh.create()
    events = L.accepted(parsed_log(spark, data_dir), STAGING_EVENTS).where(F.col("userId").isNotNull())
    songs = L.accepted(parsed_songs(spark, data_dir), STAGING_SONGS)
    wh.write("songplays", star.build_songplays(events, songs), mode="append")
    return wh.read("songplays")


def reset_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed files, then drop and recreate all tables: every count is 0 again."""
    wh = fresh_warehouse(spark)
    wh.reset()
    etl.run_etl(wh, raw.landing_files(spark, data_dir), raw.json_paths(spark, data_dir))
    return wh.reset()


def create_tables_keep_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed files, then create the tables again unless they exist: rows stay."""
    wh = fresh_warehouse(spark)
    wh.reset()
    etl.run_etl(wh, raw.landing_files(spark, data_dir), raw.json_paths(spark, data_dir))
    wh.create()
    return wh.counts()


def users_broadcast_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Play facts with the attributes of every user row, the user side broadcast when it is
    within the row bound (the fact rows then never move)."""
    ev, ss = staging_events(spark, data_dir), staging_songs(spark, data_dir)
    facts = star.songplays_without_id(ev, ss)
    users = star.build_users(ev).withColumnRenamed("level", "user_level")
    return join_dimension(facts, users, "user_id", BROADCAST_MAX_ROWS)


def play_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Play events projected and renamed to the fact columns (no catalog match)."""
    p = star.plays(staging_events(spark, data_dir))
    return p.select(
        epoch_ms_to_start_time("ts").alias("start_time"),
        F.col("userId").alias("user_id"),
        "level",
        F.col("sessionId").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
    )


def play_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rows whose page is exactly NextSong."""
    return star.plays(raw.listen_log(spark, data_dir))


def matched_play_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Play facts before ids: the left tolerance join of plays to the catalog."""
    return star.songplays_without_id(staging_events(spark, data_dir), staging_songs(spark, data_dir))


def plays_with_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts joined to every song row of their song_id; unmatched facts drop out."""
    facts = star.songplays_without_id(staging_events(spark, data_dir), staging_songs(spark, data_dir))
    songs = star.build_songs(staging_songs(spark, data_dir))
    return join_dimension(facts.drop("artist_id"), songs, "song_id", BROADCAST_MAX_ROWS)


def plays_with_songs_and_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts joined to their song rows and to the time row of their start second."""
    time = star.build_time(staging_events(spark, data_dir)).withColumnRenamed("year", "time_year")
    return join_dimension(plays_with_songs(spark, data_dir), time, "start_time", BROADCAST_MAX_ROWS)


def plays_with_song_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts reaching artists through each song's own artist_id, not the fact's."""
    artists = star.build_artists(staging_songs(spark, data_dir)).withColumnRenamed("location", "artist_location")
    return join_dimension(plays_with_songs(spark, data_dir), artists, "artist_id", BROADCAST_MAX_ROWS)


def _counts_with_songs(spark: SparkSession, data_dir: str, by: list[str]) -> DataFrame:
    """Plays counted per song (and ``by``) before they meet the song rows."""
    ss = staging_songs(spark, data_dir)
    return songplay_counts(staging_events(spark, data_dir), ss, ["song_id", *by]).join(star.build_songs(ss), "song_id")


def plays_per_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined fact rows per song title (all titles, no limit)."""
    return _counts_with_songs(spark, data_dir, []).groupBy("title").agg(F.sum("plays").cast("long").alias("count"))


def duration_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed catalog duration of matched plays per hour of day (all hours, no limit)."""
    usage = F.sum(F.col("plays") * F.col("duration")).cast(TOTAL).alias("total_usage")
    return _counts_with_songs(spark, data_dir, ["hour"]).groupBy("hour").agg(usage)


def event_start_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each log row's epoch-millisecond ts and its whole-second start_time."""
    return raw.listen_log(spark, data_dir).select("ts", epoch_ms_to_start_time("ts").alias("start_time"))


def match_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every (play, matching record): the absolute whole-second gap the band tested."""
    ev, ss = staging_events(spark, data_dir), staging_songs(spark, data_dir)
    p = star.plays(ev).select("song", "artist", "length")
    catalog = ss.withColumn("catalog_duration", F.col("duration"))
    m = match_plays(p, catalog, keep=("song_id", "catalog_duration"), how="inner", split_hot_keys=True)
    return m.select("song", "artist", "song_id", F.abs(F.col("length") - F.col("catalog_duration")).alias("gap"))
