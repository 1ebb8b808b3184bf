"""Star-schema builds.

Each build reads only the staging tables, so the five are independent and can run in any
order. Dimensions are distinct rows over all their columns: a user seen at two levels, or an
artist with two location spellings, gives two rows, since the declared keys are not enforced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions.calendar import calendar_parts, epoch_ms_to_start_time
from cadenza.operators.match import match_plays
from cadenza.operators.rows import distinct_rows, with_unique_id
from cadenza.schemas import SONGPLAYS

PLAY_PAGE = "NextSong"


def plays(events: DataFrame, page: str = PLAY_PAGE) -> DataFrame:
    """Play events: rows whose page is exactly the play page."""
    return events.where(F.col("page") == F.lit(page))


def songplays_without_id(
    events: DataFrame, staging_songs: DataFrame, tolerance: float = 2, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Play facts before ids are given: every (play, matching record) and unmatched plays once.

    ``keep`` names further columns of ``events`` to carry along.
    """
    p = plays(events).select(
        epoch_ms_to_start_time("ts").alias("start_time"),
        F.col("userId").alias("user_id"),
        "level",
        F.col("sessionId").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
        "song",
        "artist",
        "length",
        *[c for c in keep if c not in ("song", "artist", "length")],
    )
    m = match_plays(p, staging_songs, keep=("song_id", "artist_id"), tolerance=tolerance, split_hot_keys=True)
    return m.select(*[c for c in SONGPLAYS.columns if c != "songplay_id"], *keep)


def build_songplays(
    events: DataFrame, staging_songs: DataFrame, id_base: int = 0, tolerance: float = 2
) -> DataFrame:
    """The play fact table with a unique songplay_id above ``id_base``."""
    facts = with_unique_id(songplays_without_id(events, staging_songs, tolerance), "songplay_id", id_base)
    return facts.select(*SONGPLAYS.columns)


def build_users(events: DataFrame) -> DataFrame:
    """Distinct (user, names, gender, level) over every event, any page, guests included."""
    return distinct_rows(
        events.select(
            F.col("userId").alias("user_id"),
            F.col("firstName").alias("first_name"),
            F.col("lastName").alias("last_name"),
            "gender",
            "level",
        )
    )


def build_songs(staging_songs: DataFrame) -> DataFrame:
    """Distinct song records, played or not; a re-issue with another duration keeps both rows."""
    return distinct_rows(staging_songs, ["song_id", "title", "artist_id", "year", "duration"])


def build_artists(staging_songs: DataFrame) -> DataFrame:
    """Distinct artist attribute sets; coordinates stay text."""
    return distinct_rows(
        staging_songs.select(
            "artist_id",
            F.col("artist_name").alias("name"),
            F.col("artist_location").alias("location"),
            F.col("artist_latitude").alias("latitude"),
            F.col("artist_longitude").alias("longitude"),
        )
    )


def build_time(events: DataFrame) -> DataFrame:
    """One row per distinct event second over every event, with its calendar parts.

    The distinct runs on the single timestamp column first, so the calendar parts are computed
    once per second rather than once per event.
    """
    secs = distinct_rows(events.select(epoch_ms_to_start_time("ts").alias("start_time")))
    return build_time_from_seconds(secs)


def build_time_from_seconds(seconds: DataFrame) -> DataFrame:
    """Time rows for distinct whole-second start times."""
    return seconds.select("start_time", *calendar_parts("start_time"))


def build_star(events: DataFrame, staging_songs: DataFrame, id_base: int = 0) -> dict[str, DataFrame]:
    """All five star tables, keyed by table name."""
    return {
        "songplays": build_songplays(events, staging_songs, id_base),
        "users": build_users(events),
        "songs": build_songs(staging_songs),
        "artists": build_artists(staging_songs),
        "time": build_time(events),
    }
