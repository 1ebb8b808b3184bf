"""Plays that overlap, tie or run past midnight, and streaks over new year, on made-up rows."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from cadenza.operators.later import with_next_later
from cadenza.plans import playback, statements
from cadenza.schemas import LISTEN_LOG

DAY = 86_400_000
NEW_YEAR = 1_546_300_800_000  # 2019-01-01


def log(spark, rows):
    fields = {f.name: f.dataType for f in LISTEN_LOG}
    df = spark.createDataFrame(rows, "userId string, sessionId int, ts long, length double, song string, artist string")
    return df.select(*[F.col(c) if c in df.columns else F.lit("NextSong" if c == "page" else None).cast(t).alias(c) for c, t in fields.items()])


def test_the_next_time_is_found_across_blocks_and_ties(spark):
    times = [("a", 5), ("a", 5), ("a", 19), ("a", 20), ("a", 95), (None, 7), (None, 8), ("b", -3), ("b", 40), ("b", None)]
    got = with_next_later(spark.createDataFrame(times, "who string, at long"), ["who"], "at", "next", block=10)
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(
        map(str, [("a", 5, 19), ("a", 5, 19), ("a", 19, 20), ("a", 20, 95), ("a", 95, None), (None, 7, 8), (None, 8, None), ("b", -3, 40), ("b", 40, None)])
    )


def test_a_play_over_midnight_counts_on_both_days(spark):
    rows = [
        ("1", 1, NEW_YEAR - 10_000, 30.9, "x", "A"),
        ("2", 1, NEW_YEAR - 5_000, 4.0, "x", "A"),
        ("3", 1, NEW_YEAR + 50_000, 2.5 * 86_400, "x", "A"),  # runs for two and a half days
        ("4", 1, NEW_YEAR + 60_000, 0.9, "x", "A"),
        ("5", 1, NEW_YEAR + 10 * DAY, 100.0, "x", "A"),
        ("5", 1, NEW_YEAR + 10 * DAY + 500, 100.0, "y", "A"),  # the same second: both go on
        ("5", 1, NEW_YEAR + 10 * DAY + 3_000, None, "z", "A"),  # ends both
    ]
    got = [tuple(r) for r in playback.peak_concurrent(playback.played_spans(log(spark, rows + rows[:1]))).orderBy("day").collect()]
    at = lambda *x: datetime.datetime(*x)
    assert got == [
        (datetime.date(2018, 12, 31), 2, at(2018, 12, 31, 23, 59, 55)),
        (datetime.date(2019, 1, 1), 1, at(2019, 1, 1)),
        (datetime.date(2019, 1, 2), 1, at(2019, 1, 2)),
        (datetime.date(2019, 1, 3), 1, at(2019, 1, 3)),
        (datetime.date(2019, 1, 11), 2, at(2019, 1, 11)),
    ]


def test_tied_plays_share_their_successor(spark):
    rows = [("1", 1, 1000, 10.0, "x", "A"), ("1", 1, 1000, 10.0, "y", "A"), ("1", 1, 6000, 3.0, "x", "A"), ("1", 1, 9000, None, None, None), ("1", 2, 1500, 9.0, "x", "A")]
    got = {r.song: tuple(r)[2:] for r in playback.skip_rates(log(spark, rows)).collect()}
    assert got == {"x": (3, 2, 1, 0.5), "y": (1, 1, 1, 1.0)}


def test_streaks_end_with_the_year_and_ties_go_to_the_smallest_text(spark):
    rows = [("1", i, NEW_YEAR + d * DAY, 60.9, s, a) for i, (d, s, a) in enumerate([(-2, "b", "B"), (-1, "a", "B"), (0, "é", "A"), (1, "z", "A"), (3, "z", None), (0, "e", "C")])]
    got = [tuple(r) for r in statements.year_review(log(spark, rows)).orderBy("year").collect()]
    assert got == [("1", 2018, 2, 120, "B", "a", "B", 2), ("1", 2019, 4, 240, "A", "e", "C", 2)]
