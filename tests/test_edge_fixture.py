"""A hand-made fixture with known answers: truncation before matching, the exact edge of the
two-second band, case and null mismatches, several matches per play, repeated dimension keys,
guest ids, ISO weeks at year ends, and the doubling of an append rerun."""

from __future__ import annotations

import datetime
import json

import pytest
from pyspark.sql import functions as F

from cadenza.plans import etl, reports as R, star
from cadenza.schemas import LISTEN_LOG, SONG_CATALOG, STAGING_EVENTS
from cadenza.session import new_folder
from cadenza.sources.coerce import coerce_events, coerce_songs
from cadenza.sources.tables import Warehouse

# Made-up songs: (song_id, title, artist_id, artist_name, artist_location, duration, year).
SONGS = [
    ("S1", "Alpha", "A1", "Ann", "Oslo", 200.9, 2001),
    ("S2", "Beta", "A1", "Ann", None, 100.2, 0),
    ("S3", "Alpha", "A2", "Bo", "Rome", 300.0, 1999),
    ("S4", "Gamma", "A3", "Cy", "Lima", 150.5, 2010),
    ("S5", "Gamma", "A3", "Cy", "Lima", 151.5, 2010),
    ("S6", "Delta", "A2", "Bo", "Rome", 50.0, 2005),
    ("S6", "Delta", "A2", "Bo", "Rome", 50.0, 2005),
]
# Made-up events: (page, userId, level, song, artist, length, ts).
EVENTS = [
    ("NextSong", "u1", "free", "Alpha", "Ann", 200.1, 1541289600100),
    ("NextSong", "u1", "paid", "Alpha", "Ann", 199.0, 1541289600900),
    ("NextSong", "u2", "free", "Alpha", "Ann", 202.0, 1541293200000),
    ("NextSong", "u2", "free", "Alpha", "Bo", 300.0, 1546214400000),
    ("NextSong", "u2", "free", "Gamma", "Cy", 150.0, 1546218000000),
    ("NextSong", "u3", "paid", "alpha", "Ann", 200.0, 1609675200000),
    ("NextSong", "u3", "paid", "Beta", "Ann", None, 1609675260000),
    ("Home", "", "free", None, None, None, 1609675320000),
    ("Home", "u4", "free", None, None, None, 1609675380000),
]


def _song_row(s):
    song_id, title, artist_id, name, loc, dur, year = s
    return {"num_songs": 1, "artist_id": artist_id, "artist_latitude": None, "artist_longitude": None,
            "artist_location": loc, "artist_name": name, "song_id": song_id, "title": title, "duration": dur, "year": year}


def _event_row(e):
    page, user, level, song, artist, length, ts = e
    row = {c: None for c in LISTEN_LOG.fieldNames()}
    row.update(page=page, userId=user, level=level, song=song, artist=artist, length=length, ts=ts,
               auth="Logged In", sessionId=1, itemInSession=0)
    return row


@pytest.fixture(scope="module")
def staged(spark):
    log = spark.createDataFrame([tuple(_event_row(e)[c] for c in LISTEN_LOG.fieldNames()) for e in EVENTS], LISTEN_LOG)
    cat = spark.createDataFrame([tuple(_song_row(s)[c] for c in SONG_CATALOG.fieldNames()) for s in SONGS], SONG_CATALOG)
    return coerce_events(log), coerce_songs(cat)


def _pairs(df, key, value):
    return [(r[key], int(r[value])) for r in df.collect()]


def test_counts(staged):
    ev, ss = staged
    t = star.build_star(ev, ss)
    assert ev.count() == 9 and star.plays(ev).count() == 7 and ss.count() == 7
    assert t["songplays"].count() == 8 and t["songplays"].where("song_id IS NOT NULL").count() == 5
    assert t["users"].count() == 6 and t["users"].select("user_id").distinct().count() == 5
    assert t["songs"].count() == 6
    assert t["artists"].count() == 4 and t["artists"].select("artist_id").distinct().count() == 3
    assert t["time"].count() == 8


def test_reports(staged):
    ev, ss = staged
    t = star.build_star(ev, ss)
    sp, songs, artists, users = t["songplays"], t["songs"], t["artists"], t["users"]
    assert _pairs(R.top_songs(sp, songs), "title", "count") == [("Alpha", 3), ("Gamma", 2)]
    assert _pairs(R.top_usage_hours(sp, songs, t["time"]), "hour", "total_usage") == [(0, 700), (1, 301)]
    assert _pairs(R.top_artists(sp, songs, artists), "name", "total_duration") == [("Ann", 800), ("Cy", 301), ("Bo", 300)]
    assert _pairs(R.top_artists(sp, songs, artists, unique_keys=True), "name", "total_duration") == [("Ann", 400), ("Cy", 301), ("Bo", 300)]
    assert _pairs(R.top_users(sp, users), "user_id", "total") == [("u1", 4), ("u2", 4), ("u3", 2)]
    assert _pairs(R.top_users(sp, users, unique_keys=True), "user_id", "total") == [("u2", 4), ("u1", 2), ("u3", 2)]
    # The same answers from staging, counting plays before the catalog join.
    assert _pairs(R.top_songs_from_counts(R.songplay_counts(ev, ss, ["song_id"]), songs), "title", "count") == [("Alpha", 3), ("Gamma", 2)]
    assert _pairs(R.top_usage_hours_from_counts(R.songplay_counts(ev, ss, ["song_id", "hour"]), songs), "hour", "total_usage") == [(0, 700), (1, 301)]
    assert _pairs(R.top_users_from_counts(R.songplay_counts(ev, ss, ["user_id"]), users), "user_id", "total") == [("u1", 4), ("u2", 4), ("u3", 2)]


def test_calendar_parts(staged):
    ev, _ = staged
    rows = {r.start_time: tuple(r)[1:] for r in star.build_time(ev).collect()}
    assert rows[datetime.datetime(2018, 11, 4, 0, 0, 0)] == (0, 4, 44, 11, 2018, 0)
    assert rows[datetime.datetime(2018, 12, 31, 0, 0, 0)] == (0, 31, 1, 12, 2018, 1)
    assert rows[datetime.datetime(2021, 1, 3, 12, 0, 0)] == (12, 3, 53, 1, 2021, 0)


def test_landed_round_trip_and_append_rerun(spark):
    # The same rows written as landed JSON lines, loaded twice without a reset.
    arrived = datetime.datetime(2021, 2, 1)
    lines = [(i, "log_data/2021/01/edge-events.json", i + 1, json.dumps(_event_row(e)), arrived) for i, e in enumerate(EVENTS)]
    lines += [(100 + i, f"song_data/E/D/G/TR{i}.json", 1, json.dumps(_song_row(s)), arrived) for i, s in enumerate(SONGS)]
    landing = spark.createDataFrame(lines, "line_id bigint, path string, line_no int, body string, arrived_at timestamp")
    paths = spark.createDataFrame([(i + 1, c, f"$['{c}']") for i, c in enumerate(STAGING_EVENTS.columns)],
                                  "position int, column_name string, json_path string")
    wh = Warehouse(spark, new_folder(spark, "edge"))
    wh.reset()
    first = {r.table_name: r.row_count for r in etl.run_etl(wh, landing, paths, mode="append").collect()}
    assert first == {"staging_events": 9, "staging_songs": 7, "quarantine": 0, "songplays": 8, "users": 6,
                     "songs": 6, "artists": 4, "time": 8}
    second = {r.table_name: r.row_count for r in etl.run_etl(wh, landing, paths, mode="append").collect()}
    assert second == {"staging_events": 18, "staging_songs": 14, "quarantine": 0, "songplays": 34, "users": 12,
                      "songs": 12, "artists": 8, "time": 16}
    ids = wh.read("songplays").select("songplay_id")
    assert ids.count() == ids.distinct().count()
    assert wh.read("staging_events").where(F.col("length").isNull()).count() == 2 * 3


def test_rounding_choice_changes_the_band(spark):
    from cadenza.functions.numbers import truncate_seconds

    vals = spark.createDataFrame([(200.9,), (239.5,), (-1.5,), (None,)], "x double")
    got = [(r.t, r.h) for r in vals.select(truncate_seconds("x").alias("t"), truncate_seconds("x", "half_up").alias("h")).collect()]
    assert [(None if t is None else int(t), None if h is None else int(h)) for t, h in got] == [(200, 201), (239, 240), (-1, -2), (None, None)]
    log = spark.createDataFrame([tuple(_event_row(e)[c] for c in LISTEN_LOG.fieldNames()) for e in EVENTS], LISTEN_LOG)
    cat = spark.createDataFrame([tuple(_song_row(s)[c] for c in SONG_CATALOG.fieldNames()) for s in SONGS], SONG_CATALOG)
    rounded = star.songplays_without_id(coerce_events(log, "half_up"), coerce_songs(cat, "half_up"))
    # Rounded, the second play (199.0 against 200.9) is 2 seconds from S1 and no longer matches.
    assert rounded.where("song_id IS NOT NULL").count() == 4
    with pytest.raises(ValueError):
        truncate_seconds("x", "banker")
