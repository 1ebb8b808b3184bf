"""Streaming jobs: stopped halfway and restarted from saved progress, with older events and
late copies arriving after newer ones; the drained result must equal the batch answer."""

from __future__ import annotations

import glob
import os
import shutil
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F
from cadenza.jobs.warehouse import staging_songs
from cadenza.plans import activity, star
from cadenza.schemas import SONGPLAYS
from cadenza.session import new_folder
from cadenza.sources import raw
from cadenza.sources.coerce import coerce_events
from cadenza.streaming import log_streams as S
from cadenza.streaming.tables import BatchTable


def _bag(df, drop=()):
    return Counter(tuple(r) for r in df.select(*[c for c in df.columns if c not in drop]).collect())


@pytest.fixture(scope="module")
def split_log(spark, small_dir):
    """The log as Parquet files in two halves: newer events first, then older events plus
    copies of some newer rows, as if delivered late."""
    work = tempfile.mkdtemp(prefix="run-streams-")
    log = raw.listen_log(spark, small_dir)
    mid = log.agg(F.percentile_approx("ts", 0.5)).collect()[0][0]
    newer, older = log.where(F.col("ts") > mid), log.where(F.col("ts") <= mid)
    late_copies = newer.where(F.pmod(F.col("ts"), F.lit(7)) == 0)
    newer.repartition(3).write.parquet(f"{work}/a")
    older.unionByName(late_copies).repartition(3).write.parquet(f"{work}/b")
    src = f"{work}/src"
    os.makedirs(src)

    def add(part: str) -> None:
        for f in sorted(glob.glob(f"{work}/{part}/*.parquet")):
            shutil.copy(f, os.path.join(src, f"{part}-{os.path.basename(f)}"))

    whole = log.unionByName(late_copies)
    return src, add, whole


def _run_twice(split_log, start):
    src, add, whole = split_log
    add("a")
    start(src)
    add("b")
    return start(src), whole


def test_songplay_ids_continue_past_any_batch_number(spark, tiny_dir):
    log, songs = raw.listen_log(spark, tiny_dir), staging_songs(spark, tiny_dir)
    facts = BatchTable(spark, new_folder(spark, "t_ids"), SONGPLAYS.schema)
    far = (1 << 20) + 5
    for batch_id in (3, far, far + 1, far + 1):  # the last is replayed
        S.write_songplays(facts, log, songs, batch_id)
    once = star.build_songplays(coerce_events(log), songs).count()
    assert facts.rows().count() == facts.rows().select("songplay_id").distinct().count() == 3 * once


def test_songplays_and_star_tables_resume(spark, small_dir, split_log):
    songs = staging_songs(spark, small_dir)
    root = new_folder(spark, "t_star")
    t, whole = _run_twice(split_log, lambda src: S.star_tables_stream(spark, src, songs, root, batch_bytes=1))
    assert t["songplays"].read().select("batch_id").distinct().count() > 2
    ev = coerce_events(whole)
    expected = star.build_star(ev, songs)
    assert _bag(t["songplays"].rows(), ("songplay_id",)) == _bag(expected["songplays"], ("songplay_id",))
    ids = t["songplays"].rows().select("songplay_id")
    assert ids.count() == ids.distinct().count()
    for name in ("users", "songs", "artists", "time"):
        assert _bag(t[name].rows()) == _bag(expected[name]), name


def test_counts_windows_sessions_dedup_resume(spark, split_log):
    src, add, whole = split_log
    add("a")
    roots = {k: new_folder(spark, f"t_{k}") for k in ("hour", "day", "counts", "dedup", "act")}

    def run():
        return (
            S.hourly_plays_stream(spark, src, roots["hour"], batch_bytes=1),
            S.daily_users_stream(spark, src, roots["day"], batch_bytes=1),
            S.play_counts_stream(spark, src, roots["counts"], batch_bytes=1),
            S.dedup_stream(spark, src, roots["dedup"], batch_bytes=1),
            S.activity_stream(spark, src, roots["act"], batch_bytes=1),
        )

    first = run()
    partial = {r.song: r.plays for r in S.play_counts_result(first[2]).where("artist IS NOT NULL AND song IS NOT NULL").collect()}
    add("b")
    hour, day, counts, dedup, act = run()
    final = {r.song: r.plays for r in S.play_counts_result(counts).where("artist IS NOT NULL AND song IS NOT NULL").collect()}
    assert all(final.get(k, 0) >= v for k, v in partial.items())

    assert _bag(dedup.rows()) == _bag(whole.distinct())
    assert _bag(S.daily_users_result(day)) == _bag(activity.daily_active_users(whole))
    plays = whole.where("page = 'NextSong'")
    assert _bag(S.play_counts_result(counts)) == _bag(plays.groupBy("song", "artist").agg(F.count("*").alias("plays")))
    exp_hour = plays.groupBy(F.date_trunc("hour", star.epoch_ms_to_start_time("ts")).alias("w")).agg(
        F.count("*").alias("plays"), F.countDistinct(F.when(activity.real_user(), F.col("userId"))).alias("listeners")
    )
    got_hour = S.hourly_plays_result(hour).select(F.col("window_start").alias("w"), "plays", "listeners")
    assert _bag(got_hour) == _bag(exp_hour)
    sessions = S.session_windows_result(act)
    assert sessions.agg(F.sum("events")).collect()[0][0] == whole.where(activity.real_user()).count()
