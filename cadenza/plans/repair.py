"""Keeping a loaded warehouse right without loading everything again.

``load_landings`` brings newly landed files into all tables. A file that lands again replaces what it brought
before, and songs that are new, changed or gone change the matches of plays loaded long ago. Only those plays
are matched again; all others, and every row of a changed play that comes out as it was, keep their
``songplay_id``. ``erase_users`` takes all rows of some users out again.

Both write new versions of the tables and switch to them at one moment (``sources.tables.Change``), so a
job that stops halfway leaves the warehouse as it was. Tables written here remember the file of each row, and
songplays what its match depended on, in columns that the declared tables leave out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.operators.match import banded_catalog
from cadenza.operators.skew import skew_safe_join
from cadenza.plans import star
from cadenza.plans.etl import NULL_USER
from cadenza.schemas import SONGPLAYS, STAGING_EVENTS, STAGING_SONGS
from cadenza.sources import landing as L
from cadenza.sources.tables import Change, Warehouse

# What the match of a play depends on, kept with each songplays row.
MATCHED_BY = ("song", "artist", "length")
PLAY_EXTRA = "path string, song string, artist string, length decimal(18,0)"
# Rows of users or match keys that may be copied to every task; more are joined with hot keys split.
BROADCAST_MAX_ROWS = 1_000_000


def changed_match_keys(before: DataFrame, after: DataFrame) -> DataFrame:
    """(title, artist, seconds) of every play whose matches differ between two sets of catalog records.

    Records in both sets, as often in one as in the other, change nothing.
    """
    cols = ["title", "artist_name", "duration", "song_id", "artist_id"]
    counted = before.select(*cols, F.lit(-1).alias("n")).unionByName(after.select(*cols, F.lit(1).alias("n")))
    changed = counted.groupBy(*cols).agg(F.sum("n").alias("n")).where("n != 0")
    return banded_catalog(changed).distinct()


def split_by_keys(plays: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Plays (with ``song, artist, length``) that have one of the match keys (left_semi) or none (left_anti)."""
    mine = [F.col("song"), F.col("artist"), F.col("length").cast("decimal(19,0)")]
    theirs = [F.col("_m_title"), F.col("_m_artist"), F.col("_m_secs")]
    same = (mine[0] == theirs[0]) & (mine[1] == theirs[1]) & (mine[2] == theirs[2])
    return skew_safe_join(plays, keys, mine, theirs, same, how, BROADCAST_MAX_ROWS)


def keep_ids(before: DataFrame, after: DataFrame, first_new: int) -> DataFrame:
    """``after`` with the ``songplay_id`` of an equal row of ``before``, each used once, or else a new id.

    Rows are equal if all columns but the id are, nulls included.
    """
    cols = [c for c in after.columns if c != "songplay_id"]
    both = before.select(*cols, "songplay_id", F.lit(False).alias("new")).unionByName(
        after.select(*cols, F.lit(None).cast("long").alias("songplay_id"), F.lit(True).alias("new"))
    )
    # The first of equal new rows takes the first id of equal old ones, and so on.
    nth = F.row_number().over(Window.partitionBy(*cols, "new").orderBy("songplay_id"))
    paired = both.withColumn("nth", nth).groupBy(*cols, "nth").agg(F.max("songplay_id").alias("old_id"), F.max("new").alias("new"))
    fresh = F.lit(first_new).cast("long") + F.monotonically_increasing_id()
    return paired.where("new").select(F.coalesce("old_id", fresh).alias("songplay_id"), *cols)


def load_landings(wh: Warehouse, landing: DataFrame, json_paths: DataFrame) -> None:
    """Bring files that landed since the last load into all eight tables.

    ``landing`` holds the new lines only; loads must follow the order of arrival. Afterwards the tables hold what a
    full load of all lines landed so far gives, apart from ``songplay_id`` values. Loading the same
    lines twice in a row changes nothing. The warehouse must have been filled by this function alone.
    """
    wh.create()
    change = Change(wh)
    landed = landing.where(L.under(L.LOG_PREFIX) | L.under(L.SONG_PREFIX)).select("path").distinct()
    paths = L.read_path_list(json_paths, len(STAGING_EVENTS.columns))
    log = L.parse_log_lines(L.log_lines(landing), paths).persist()
    songs = L.parse_song_lines(L.song_lines(landing)).persist()

    def others(rows: DataFrame) -> DataFrame:
        return rows.join(landed, "path", "left_anti")

    try:
        for table, new, spec in (("staging_events", log, STAGING_EVENTS), ("staging_songs", songs, STAGING_SONGS)):
            kept = others(wh.read_files(table, "path string"))
            change.write(table, kept.unionByName(new.where("reason is null").select(*spec.columns, "path")), extra=("path",))
        nobody = log.where(F.col("reason").isNull() & (F.col("page") == star.PLAY_PAGE) & F.col("userId").isNull())
        bad = L.rejected(log).unionByName(L.rejected(songs)).unionByName(nobody.select(*L.LINE_COLUMNS, F.lit(NULL_USER).alias("reason")))
        change.write("quarantine", others(wh.read("quarantine")).unionByName(bad.select(*wh.read("quarantine").columns)))
    finally:
        log.unpersist()
        songs.unpersist()

    catalog = change.read("staging_songs", "path string")
    replaced = wh.read_files("staging_songs", "path string")
    # Asked for several times below; a lost part is computed again from the written tables.
    keys = changed_match_keys(replaced.join(landed, "path", "left_semi"), catalog.join(landed, "path", "left_semi")).persist()
    plays = star.plays(change.read("staging_events", "path string")).where(F.col("userId").isNotNull())
    loaded = wh.read_files("songplays", PLAY_EXTRA)
    again = plays.join(landed, "path", "left_semi").unionByName(split_by_keys(others(plays), keys, "left_semi"))
    matched = star.songplays_without_id(again, catalog, keep=("path", *MATCHED_BY))
    untouched = split_by_keys(others(loaded), keys, "left_anti")
    touched = loaded.join(landed, "path", "left_semi").unionByName(split_by_keys(others(loaded), keys, "left_semi"))
    top = loaded.agg(F.max("songplay_id")).first()[0]
    mended = keep_ids(touched, matched, 0 if top is None else top + 1)
    change.write("songplays", untouched.unionByName(mended), extra=("path", *MATCHED_BY))
    keys.unpersist()

    events = change.read("staging_events")
    change.write("users", star.build_users(events))
    change.write("time", star.build_time(events))
    change.write("songs", star.build_songs(catalog))
    change.write("artists", star.build_artists(catalog))
    change.commit()


ERASED_FROM = ("staging_events", "songplays", "users", "time")


def erase_users(wh: Warehouse, users: DataFrame) -> list[str]:
    """Delete every row about the given users (``userId``) from staging and star tables.

    Seconds of the time table stay only if another event has them. Nothing else changes, and rows keep their
    ids. Older versions of the tables, which still hold the users, are deleted if this process wrote them. The
    folders of all others are returned: delete them once nothing reads them.
    """
    wh.create()
    users = users.where(F.col("userId").isNotNull()).select(F.col("userId").alias("_gone")).distinct()

    def without(rows: DataFrame, user: str) -> DataFrame:
        return skew_safe_join(rows, users, [F.col(user)], [F.col("_gone")], F.col(user) == F.col("_gone"), "left_anti", BROADCAST_MAX_ROWS)

    change = Change(wh)
    change.write("staging_events", without(wh.read_files("staging_events", "path string"), "userId"), False, ("path",))
    change.write("songplays", without(wh.read_files("songplays", PLAY_EXTRA), "user_id"), False, ("path", *MATCHED_BY))
    change.write("users", without(wh.read("users"), "user_id"), False)
    change.write("time", star.build_time(change.read("staging_events")), False)
    change.commit()
    return wh.remove_replaced(list(ERASED_FROM))
