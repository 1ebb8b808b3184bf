"""The four standard questions, and the play counts they are computed from.

Every report is a sum over play facts joined to dimensions. Instead of joining every fact row,
the facts are first counted per join key (partial aggregation collapses them inside each task),
and only those counts are joined to the dimensions; each joined count is then weighted by the
number of dimension rows it meets. The answers are exactly those of the row-by-row joins, but
the shuffles carry one row per key instead of one row per play, and hot songs or users cost
one row per task.

Counts come either from a built fact table (``count_songplays``) or straight from staging
(``songplay_counts``), where plays are counted per (title, artist, length) before they are
matched to the catalog, so the matching join also sees one row per distinct play key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions.calendar import epoch_ms_to_start_time
from cadenza.operators.match import match_plays
from cadenza.operators.topk import top_k
from cadenza.plans.star import plays

TOTAL = "decimal(28,0)"


def count_songplays(songplays: DataFrame, by: list[str]) -> DataFrame:
    """Fact rows per key, as column ``plays``."""
    return songplays.groupBy(*by).agg(F.count(F.lit(1)).alias("plays"))


# Fact columns that can be derived from a staged event before it is matched.
_DERIVED = {
    "hour": lambda: F.hour(epoch_ms_to_start_time("ts")),
    "day": lambda: epoch_ms_to_start_time("ts").cast("date"),
    "start_time": lambda: epoch_ms_to_start_time("ts"),
    "user_id": lambda: F.col("userId"),
    "level": lambda: F.col("level"),
    "session_id": lambda: F.col("sessionId"),
}


def songplay_counts(
    events: DataFrame,
    staging_songs: DataFrame,
    by: list[str],
    tolerance: float = 2,
    matched_only: bool | None = None,
) -> DataFrame:
    """The same counts as ``count_songplays(build_songplays(...), by)``, computed from staging.

    ``by`` may hold song_id, artist_id and any of the derived fact columns above. Plays are
    counted per play key and ``by`` column before the matching join; the counts of matched
    rows are then summed per ``by``. Unmatched plays are kept (with null ids) unless
    ``matched_only``, which defaults to true when ``by`` holds a catalog id.
    """
    play_side = [c for c in by if c not in ("song_id", "artist_id")]
    p = plays(events).select("song", "artist", "length", *[_DERIVED[c]().alias(c) for c in play_side])
    # Per user, plays hardly repeat and a popular song keeps a row for each of its listeners: these are matched as they are.
    hot = "user_id" in by
    keyed = p.withColumn("n", F.lit(1)) if hot else p.groupBy("song", "artist", "length", *play_side).agg(F.count(F.lit(1)).alias("n"))
    if matched_only is None:
        matched_only = any(c in ("song_id", "artist_id") for c in by)
    how = "inner" if matched_only else "left"
    m = match_plays(keyed, staging_songs, keep=("song_id", "artist_id"), tolerance=tolerance, how=how, split_hot_keys=hot)
    return m.groupBy(*by).agg(F.sum("n").alias("plays"))


def top_songs_from_counts(counts: DataFrame, songs: DataFrame, k: int = 5) -> DataFrame:
    """counts: (song_id, plays). Titles by joined fact rows."""
    j = counts.join(songs.select("song_id", "title"), "song_id")
    agg = j.groupBy("title").agg(F.sum("plays").cast("bigint").alias("count"))
    return top_k(agg, "count", "title", k)


def top_usage_hours_from_counts(counts: DataFrame, songs: DataFrame, k: int = 5) -> DataFrame:
    """counts: (song_id, hour, plays). Hours by summed catalog duration of matched plays."""
    j = counts.join(songs.select("song_id", "duration"), "song_id")
    agg = j.groupBy("hour").agg(F.sum(F.col("duration") * F.col("plays")).cast(TOTAL).alias("total_usage"))
    return top_k(agg, "total_usage", "hour", k)


def top_artists_from_counts(
    counts: DataFrame, songs: DataFrame, artists: DataFrame, unique_keys: bool = False, k: int = 5
) -> DataFrame:
    """counts: (song_id, plays). Artist names by played time, through each song's own artist.

    ``unique_keys`` joins the distinct (artist_id, name) pairs instead of every artist row, so an
    artist with several location spellings counts once per name.
    """
    per_song = counts.join(songs.select("song_id", "artist_id", "duration"), "song_id")
    per_artist = per_song.groupBy("artist_id").agg(F.sum(F.col("duration") * F.col("plays")).alias("secs"))
    side = artists.select("artist_id", "name")
    if unique_keys:
        side = side.distinct()
    j = per_artist.join(side, "artist_id")
    agg = j.groupBy("name").agg(F.sum("secs").cast(TOTAL).alias("total_duration"))
    return top_k(agg, "total_duration", "name", k)


def top_users_from_counts(counts: DataFrame, users: DataFrame, unique_keys: bool = False, k: int = 5) -> DataFrame:
    """counts: (user_id, plays). Users by play records, unmatched plays included.

    As written, each fact row meets every attribute row of its user, so the total is the play
    count times the user's number of rows; ``unique_keys`` counts each play once (a semi-join).
    """
    if unique_keys:
        j = counts.join(users.select("user_id").distinct(), "user_id", "left_semi")
        agg = j.select("user_id", F.col("plays").alias("total"))
    else:
        rows = users.groupBy("user_id").agg(F.count(F.lit(1)).alias("rows"))
        j = counts.join(rows, "user_id")
        agg = j.select("user_id", (F.col("plays") * F.col("rows")).alias("total"))
    return top_k(agg.select("user_id", F.col("total").cast("bigint").alias("total")), "total", "user_id", k)


def top_songs(songplays: DataFrame, songs: DataFrame, k: int = 5) -> DataFrame:
    return top_songs_from_counts(count_songplays(songplays.where(F.col("song_id").isNotNull()), ["song_id"]), songs, k)


def top_usage_hours(songplays: DataFrame, songs: DataFrame, time: DataFrame | None = None, k: int = 5) -> DataFrame:
    """Hours from the time dimension when given; without it, from start_time itself, which is
    the same thing for the warehouse's own time table (one row per distinct event second)."""
    matched = songplays.where(F.col("song_id").isNotNull())
    if time is None:
        counts = count_songplays(matched.withColumn("hour", F.hour("start_time")), ["song_id", "hour"])
    else:
        per_second = count_songplays(matched, ["song_id", "start_time"])
        counts = (
            per_second.join(time.select("start_time", "hour"), "start_time")
            .groupBy("song_id", "hour")
            .agg(F.sum("plays").alias("plays"))
        )
    return top_usage_hours_from_counts(counts, songs, k)


def top_artists(songplays: DataFrame, songs: DataFrame, artists: DataFrame, unique_keys: bool = False, k: int = 5) -> DataFrame:
    counts = count_songplays(songplays.where(F.col("song_id").isNotNull()), ["song_id"])
    return top_artists_from_counts(counts, songs, artists, unique_keys, k)


def top_users(songplays: DataFrame, users: DataFrame, unique_keys: bool = False, k: int = 5) -> DataFrame:
    return top_users_from_counts(count_songplays(songplays, ["user_id"]), users, unique_keys, k)


def labelled(question: str, report: DataFrame, key: str, value: str) -> DataFrame:
    """One report as (question, rank, label, value) rows, rank following the report order."""
    from pyspark.sql import Window

    # A report holds at most k rows, so this window sees k rows in one task by construction.
    w = Window.orderBy(F.col(value).desc_nulls_first(), F.col(key).asc_nulls_first())
    return report.select(
        F.lit(question).alias("question"),
        F.row_number().over(w).cast("int").alias("rank"),
        F.col(key).cast("string").alias("label"),
        F.col(value).cast("bigint").alias("value"),
    )


def run_reports(songplays: DataFrame, songs: DataFrame, artists: DataFrame, users: DataFrame, time: DataFrame | None = None) -> DataFrame:
    """The four questions over the star tables as one labelled result of at most 20 rows."""
    parts = [
        labelled("top_songs", top_songs(songplays, songs), "title", "count"),
        labelled("top_usage_hours", top_usage_hours(songplays, songs, time), "hour", "total_usage"),
        labelled("top_artists", top_artists(songplays, songs, artists), "name", "total_duration"),
        labelled("top_users", top_users(songplays, users), "user_id", "total"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
