"""Loads that mend earlier plays, and erasure of users, against full loads and plain filters."""

from __future__ import annotations

import datetime
import json
import os
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cadenza.jobs import upkeep
from cadenza.plans import etl, repair, star
from cadenza.schemas import ALL_TABLES, STAGING_EVENTS
from cadenza.session import new_folder
from cadenza.sources import raw
from cadenza.sources import tables as T
from tests.conftest import duck


def rows_of(df) -> Counter:
    return Counter(map(tuple, df.drop("songplay_id").collect()))


def same_tables(wh, other) -> None:
    for table in ALL_TABLES:
        assert rows_of(wh.read(table)) == rows_of(other.read(table)), table


@pytest.fixture(scope="module")
def path_list(spark):
    return spark.createDataFrame(
        [(i, c, f"$['{c}']") for i, c in enumerate(STAGING_EVENTS.columns, 1)], "position int, column_name string, json_path string"
    )


# Made-up landings: (path, day of arrival, lines).
def landing(spark, files):
    rows = []
    for path, day, lines in files:
        for n, line in enumerate(lines, 1):
            rows.append((zlib.crc32(f"{path} {day} {n}".encode()), path, n, json.dumps(line) if isinstance(line, dict) else line, datetime.datetime(2020, 1, day)))
    return spark.createDataFrame(rows, "line_id long, path string, line_no int, body string, arrived_at timestamp")


def play(song, ts, user="7", length=100.5):
    return {"page": "NextSong", "song": song, "artist": "A", "length": length, "ts": ts, "userId": user, "sessionId": 1}


def song(title, song_id, duration=100.0):
    return {"title": title, "artist_name": "A", "artist_id": "a1", "song_id": song_id, "duration": duration, "year": 0, "num_songs": 1}


LOG, MORE = "log_data/2020/01/1.json", "log_data/2020/01/2.json"
DAYS = [
    [(LOG, 1, [play("x", 1000), play("y", 2000), play("y", 2000), play("z", 3000), "not json"]), ("song_data/a/x.json", 1, [song("x", "s1")])],
    # A song for y arrives late, x gets a second record, and the log lands again unchanged.
    [(LOG, 2, [play("x", 1000), play("y", 2000), play("y", 2000), play("z", 3000), "not json"]), ("song_data/a/y.json", 2, [song("y", "s2")]), ("song_data/b/x.json", 2, [song("x", "s3", 101)])],
    # The first record of x is replaced by one of another length, and a log line loses its user.
    [("song_data/a/x.json", 3, [song("x", "s1", 300)]), (MORE, 3, [play("y", 9000), play("x", 9500, None)]), (LOG, 3, [play("x", 1000), play("z", 3000)])],
]


def test_each_load_equals_a_full_one_and_unchanged_plays_keep_their_ids(spark, path_list):
    wh, seen, before = T.Warehouse(spark, new_folder(spark, "repair")), [], {}
    for files in DAYS:
        seen += files
        repair.load_landings(wh, landing(spark, files), path_list)
        full = T.Warehouse(spark, new_folder(spark, "full"))
        etl.run_etl(full, landing(spark, seen), path_list)
        same_tables(wh, full)
        plays = {r.songplay_id: tuple(r)[1:] for r in wh.read("songplays").collect()}
        assert len(plays) == wh.read("songplays").count()
        assert all(plays[i] == row for i, row in before.items() if i in plays)
        kept = Counter(before.values()) & Counter(plays.values())
        assert len(before.keys() & plays.keys()) == kept.total()
        before = plays
    repair.load_landings(wh, landing(spark, DAYS[-1]), path_list)
    assert {r.songplay_id: tuple(r)[1:] for r in wh.read("songplays").collect()} == before


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_monthly_loads_end_like_one_full_load(spark, request, which):
    d = request.getfixturevalue(which)
    rows = upkeep.monthly_loads_with_repair(spark, d).orderBy("load_month").collect()
    full = T.Warehouse(spark, new_folder(spark, "full"))
    etl.run_etl(full, raw.landing_files(spark, d), raw.json_paths(spark, d))
    counts = {r.table_name: r.row_count for r in full.counts().collect()}
    assert [rows[-1][c] for c in ("staging_events", "staging_songs", "songplays")] == [counts[c] for c in ("staging_events", "staging_songs", "songplays")]
    assert rows[-1].unmatched == full.read("songplays").where("song_id is null").count()
    files = duck(d, "SELECT count(DISTINCT path) FROM landing_files GROUP BY date_trunc('month', arrived_at) ORDER BY min(arrived_at)")
    assert [r.files for r in rows] == files.iloc[:, 0].tolist()


def small_warehouse(spark):
    wh = T.Warehouse(spark, new_folder(spark, "erase")).create()
    events = [("1", "NextSong", 1000), ("1", "Home", 5000), ("2", "NextSong", 1000), ("", "Home", 9000), (None, "NextSong", 9999), ("2", "Home", 7000)]
    log = spark.createDataFrame(events, "userId string, page string, ts long")
    log = log.select(*[F.col(f.name) if f.name in log.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in STAGING_EVENTS.schema])
    wh.write("staging_events", log)
    for table, rows in star.build_star(wh.read("staging_events"), wh.read("staging_songs")).items():
        wh.write(table, rows, check=False)
    return wh


def test_a_stopped_erasure_loses_nothing_and_a_finished_one_leaves_no_copy(spark, monkeypatch):
    wh = small_warehouse(spark)
    gone = spark.createDataFrame([("2",), (None,), ("absent",)], "userId string")
    before = {t: rows_of(wh.read(t)) for t in ALL_TABLES}
    save = T.Warehouse.save
    for stop in repair.ERASED_FROM:
        with monkeypatch.context() as m:
            def failing(self, table, *rest, stop=stop):
                save(self, table, *rest)
                if table == stop:
                    raise KeyboardInterrupt
            m.setattr(T.Warehouse, "save", failing)
            with pytest.raises(KeyboardInterrupt):
                repair.erase_users(wh, gone)
        again = T.Warehouse(spark, wh.root).create()
        assert {t: rows_of(again.read(t)) for t in ALL_TABLES} == before
    # Recorded, but the process ends before this session's tables move.
    with monkeypatch.context() as m:
        def dead(*_):
            raise KeyboardInterrupt
        m.setattr(T.Warehouse, "_move", lambda self, table, folder: None)
        m.setattr(T.Warehouse, "remove_replaced", dead)
        with pytest.raises(KeyboardInterrupt):
            repair.erase_users(wh, gone)
    wh.create()
    assert {r.userId for r in wh.read("staging_events").collect()} == {"1", "", None}
    assert repair.erase_users(wh, gone) == []
    assert sorted(r.start_time.second for r in wh.read("time").collect()) == [1, 5, 9]
    assert wh.read("songplays").count() == 2 and wh.read("users").where("user_id = '2'").count() == 0
    for table in repair.ERASED_FROM:
        assert len(os.listdir(f"{wh.root.removeprefix('file:')}/{table}")) == 1


def test_versions_are_ordered_by_number(spark, monkeypatch):
    wh = T.Warehouse(spark, "/nowhere")
    monkeypatch.setattr(T, "names_in", lambda spark, folder: ["v999999", "v1000000", "v000002-ab"] if folder.endswith("/users") else [])
    assert wh.versions("users") == ["v1000000", "v999999", "v000002-ab"]
