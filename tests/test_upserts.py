"""Keyed merges: the result does not depend on how the input is split or ordered."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from cadenza.jobs import etl as E
from cadenza.jobs.sql import reference_sql
from cadenza.plans import upserts as U
from cadenza.sources import landing as L
from cadenza.sources import raw
from tests.conftest import assert_same_rows, duck


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_users_upsert_matches_sql(spark, small_dir, odd_dir):
    for d in (small_dir, odd_dir):
        assert_same_rows(E.users_latest_upsert(spark, d), duck(d, reference_sql("users_latest_upsert")))


def test_user_merge_order_does_not_matter(spark, small_dir):
    log = raw.listen_log(spark, small_dir)
    parts = [log.where(F.pmod(F.xxhash64("ts", "userId"), F.lit(3)) == i) for i in range(3)]
    empty = spark.createDataFrame([], U.USER_STATE)
    forward, backward = empty, empty
    for p in parts:
        forward = U.merge_user_state(forward, U.user_state(p))
    for p in reversed(parts):
        backward = U.merge_user_state(backward, U.user_state(p))
    once = U.users_view(U.user_state(log))
    assert _bag(U.users_view(forward)) == _bag(once) == _bag(U.users_view(backward))


def test_song_windows_equal_one_merge(spark, small_dir):
    landing = raw.landing_files(spark, small_dir)

    def records(df):
        lines = L.skip_blank(df.where(L.under(L.SONG_PREFIX)), blank_only=False)
        return U.song_records(L.parse_song_lines(lines, keep=("arrived_at",)).where("reason IS NULL"))

    once = U.songs_view(records(landing))
    merged = U.songs_view(U.merge_songs(*[records(w) for w in E._split_at_median(landing, "arrived_at")]))
    assert _bag(merged) == _bag(once) == _bag(E.songs_latest_upsert(spark, small_dir))
    assert once.where("versions > 1").count() > 0
