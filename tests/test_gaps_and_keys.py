"""Lost events, keys of landed lines, shared accounts and isolated artists, on made-up rows."""

from __future__ import annotations

import datetime

from cadenza.plans import gaps, graph, playback


def test_gaps_in_sessions_have_the_times_around_them(spark):
    rows = [("1", 1, 2, 5_000), ("1", 1, 3, 9_000), ("1", 1, 3, 7_000), ("1", 1, 9_000, 20_000), ("1", 1, -4, 1), ("", 2, 0, 1), ("", 2, 1, 1), (None, 3, 7, 1), ("1", None, 7, 1), ("1", 4, None, 1)]
    got = gaps.missing_events(spark.createDataFrame(rows + rows[:2], "userId string, sessionId int, itemInSession int, ts long"))
    at = lambda s: datetime.datetime(1970, 1, 1, 0, 0, s)
    assert sorted(map(tuple, got.collect()), key=lambda r: r[2]) == [("1", 1, 0, 1, 2, None, at(5)), ("1", 1, 4, 8_999, 8_996, at(9), at(20))]
    assert dict(got.dtypes)["first_missing"] == "int" and dict(got.dtypes)["missing"] == "bigint"


def test_only_different_sessions_share_an_account(spark):
    rows = [("1", 1, 0, 5000), ("1", 2, 3590, 3610), ("1", 3, 3600, 3620), ("1", 3, 3600, 3605), ("2", 1, 0, 9), ("2", 1, 0, 5), ("2", 2, 9, 12), ("", 1, 0, 9), ("", 2, 0, 9)]
    got = playback.shared_accounts(spark.createDataFrame(rows, "userId string, sessionId int, begin long, end long")).collect()
    assert [tuple(r) for r in got] == [("1", 5000, 30, 3, datetime.datetime(1970, 1, 1, 0, 59, 50))]


def test_vertices_without_an_edge_have_a_rank(spark):
    edges = spark.createDataFrame([("a", "b", 1), ("b", "a", 1)], "src string, dst string, weight long")
    got = {r.vertex: r.rank for r in graph.pagerank(edges, spark.createDataFrame([("a",), ("c",)], "v string")).collect()}
    c = 0.05 / (1 - 0.85 / 3)  # the teleport term and its own share of the rank it gives away
    assert abs(got["c"] - c) < 1e-8 and abs(sum(got.values()) - 1) < 1e-8
