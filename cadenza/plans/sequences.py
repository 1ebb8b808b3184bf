"""Per-listener sequences: subscription-level history, gaps between plays, song-to-song and
artist-to-artist transitions.

Each needs the previous row of a user (or session) in time order; ``scan_groups`` provides it
without putting any one user's rows into a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions.calendar import epoch_ms_to_start_time
from cadenza.operators.rows import distinct_records
from cadenza.operators.sequence import scan_groups
from cadenza.plans.activity import real_user
from cadenza.plans.star import PLAY_PAGE, songplays_without_id


def user_level_history(events: DataFrame) -> DataFrame:
    """One row per run of unchanged level per user, with validity interval and event count.

    Run starts are found by the skew-safe scan over all of a user's rows; a second scan over
    the run starts numbers them, and each run meets the next one by an equi-join on
    (user, run number + 1), which spreads even one user's many runs over many tasks.
    """
    rows = events.where(real_user()).select("userId", "ts", "level")
    s = scan_groups(rows, ["userId"], ["ts", "level"], carry=["level"])
    starts = s.where((F.col("pos") == 0) | ~F.col("level").eqNullSafe(F.col("prev_level")))
    starts = starts.select("userId", "ts", "level", F.col("pos").alias("row_pos"))
    runs = scan_groups(starts, ["userId"], ["ts", "level"]).withColumnRenamed("pos", "run")
    following = runs.select(
        "userId", (F.col("run") - 1).alias("run"), F.col("ts").alias("next_ts"), F.col("row_pos").alias("next_pos")
    )
    totals = rows.groupBy("userId").agg(F.count(F.lit(1)).alias("total"))
    j = runs.join(following, ["userId", "run"], "left").join(totals, "userId")
    return j.select(
        F.col("userId").alias("user_id"),
        "level",
        epoch_ms_to_start_time("ts").alias("valid_from"),
        epoch_ms_to_start_time("next_ts").alias("valid_to"),
        F.coalesce(F.col("next_pos") - F.col("row_pos"), F.col("total") - F.col("row_pos")).cast("bigint").alias("events"),
    )


def play_gaps(log: DataFrame) -> DataFrame:
    """(level, gap_seconds): seconds since the same user's previous play, after removing
    repeated rows; labelled with the later play's level."""
    plays = distinct_records(log).where((F.col("page") == PLAY_PAGE) & real_user()).select("userId", "ts", "level")
    s = scan_groups(plays, ["userId"], ["ts"], carry=["ts"])
    return s.where(F.col("prev_ts").isNotNull()).select(
        "level", ((F.col("ts") - F.col("prev_ts")) / F.lit(1000.0)).alias("gap_seconds")
    )


def song_transitions(log: DataFrame) -> DataFrame:
    """Counts of consecutive (song, artist) pairs among a session's plays, repeats removed."""
    plays = distinct_records(log).where(
        (F.col("page") == PLAY_PAGE) & F.col("song").isNotNull() & F.col("artist").isNotNull()
    ).select("userId", "sessionId", "ts", "itemInSession", "song", "artist")
    s = scan_groups(plays, ["userId", "sessionId"], ["ts", "itemInSession"], carry=["song", "artist"])
    t = s.where(F.col("prev_song").isNotNull()).select(
        F.col("prev_song").alias("from_song"), F.col("prev_artist").alias("from_artist"),
        F.col("song").alias("to_song"), F.col("artist").alias("to_artist"),
    )
    return t.groupBy("from_song", "from_artist", "to_song", "to_artist").agg(F.count(F.lit(1)).alias("count"))


def artist_transitions(log_staged: DataFrame, staging_songs: DataFrame) -> DataFrame:
    """Weighted directed edges (src, dst, weight) between the artists of consecutive matched
    plays in a session, for different artists. Repeated log rows must be gone before."""
    facts = songplays_without_id(log_staged, staging_songs).where(F.col("artist_id").isNotNull())
    rows = facts.select("user_id", "session_id", "start_time", "song_id", "artist_id")
    s = scan_groups(rows, ["user_id", "session_id"], ["start_time", "song_id"], carry=["artist_id"])
    e = s.where(F.col("prev_artist_id").isNotNull() & (F.col("prev_artist_id") != F.col("artist_id")))
    return e.groupBy(F.col("prev_artist_id").alias("src"), F.col("artist_id").alias("dst")).agg(
        F.count(F.lit(1)).alias("weight")
    )
