"""Sequences, estimates, PageRank and models: against SQL, exact counts, a plain power
iteration, and held-out quality."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cadenza.jobs import analytics, models
from cadenza.jobs.sql import with_warehouse
from cadenza.operators.sequence import scan_groups
from cadenza.plans import graph, learn, sequences
from cadenza.sources import raw
from tests.conftest import duck


@pytest.mark.parametrize("parts", [1, 3, 16])
def test_scan_equals_window_for_any_partitioning(spark, parts):
    # Made-up rows: one dominant group, null keys, ties and repeated rows.
    rows = [("hot", i // 3, i % 2) for i in range(300)] + [("a", 1, 5), ("a", 1, 5), (None, 2, 1), (None, 1, 7), ("b", 9, None)]
    df = spark.createDataFrame(rows, "g string, t int, x int")
    s = scan_groups(df, ["g"], ["t", "x"], carry=["x"], sums=["x"], partitions=parts)
    w = Window.partitionBy("g").orderBy("t", "x")
    ref = df.select(
        "*", F.lag("x").over(w).alias("prev_x"), (F.row_number().over(w) - 1).cast("bigint").alias("pos"),
        F.coalesce(F.sum("x").over(w.rowsBetween(Window.unboundedPreceding, 0)), F.lit(0)).cast("double").alias("cum_x"),
    )
    key = lambda r: (r.g or "", r.pos)
    assert sorted(map(tuple, s.select(*ref.columns).collect()), key=lambda r: (r[0] or "", r[4])) == sorted(
        map(tuple, ref.collect()), key=lambda r: (r[0] or "", r[4])
    )


def _within(est: dict, exact: dict, loose=0.15, tight=0.05, share=0.95):
    assert set(est) == set(exact)
    errs = [abs(est[k] - v) / v if v else abs(est[k]) for k, v in exact.items()]
    assert all(e <= loose for e in errs)
    assert sum(e <= tight for e in errs) >= share * len(errs)
    for k, v in exact.items():
        if v <= 100:
            assert est[k] == v


def test_approx_listeners_and_daily_users(spark, small_dir):
    exact = {r.artist_id: r.listeners for r in analytics.artist_listeners(spark, small_dir).collect()}
    est = {r.artist_id: r.est_listeners for r in models.approx_artist_listeners(spark, small_dir).collect()}
    _within(est, exact)
    exact = {r.day: r.active_users for r in analytics.daily_active_users(spark, small_dir).collect()}
    est = {r.day: r.est_active_users for r in models.approx_daily_active_users(spark, small_dir).collect()}
    _within(est, exact)


def test_approx_top_songs_bounds(spark, small_dir):
    rows = duck(small_dir, with_warehouse(
        "SELECT s.title, count(*) AS c FROM songplays p JOIN songs s ON p.song_id = s.song_id GROUP BY 1"))
    exact = dict(zip(rows.title, rows.c))
    n = sum(exact.values())
    est = {r.title: r.est_count for r in models.approx_top_songs(spark, small_dir).collect()}
    assert all(t in est for t, c in exact.items() if c >= 0.01 * n)
    assert not any(exact.get(t, 0) < 0.005 * n for t in est)
    assert all(abs(est[t] - exact[t]) <= 0.005 * n for t in est)


def _rank_ok(values: list[float], q: float, v: float, tol: float = 0.01) -> bool:
    xs = sorted(values)
    n = len(xs)
    lo, hi = np.searchsorted(xs, v, "left"), np.searchsorted(xs, v, "right")
    return v in set(xs) and (lo - tol * n <= q * n <= hi + tol * n)


def test_quantiles_rank_error(spark, small_dir):
    secs = [r.seconds for r in analytics.session_summary(spark, small_dir).select("seconds").collect()]
    for r in models.approx_session_length_quantiles(spark, small_dir).collect():
        assert _rank_ok(secs, r.quantile, r.seconds)
    gaps = sequences.play_gaps(raw.listen_log(spark, small_dir)).collect()
    by_level = {}
    for g in gaps:
        by_level.setdefault(g.level, []).append(g.gap_seconds)
    out = models.approx_play_gap_quantiles(spark, small_dir).collect()
    assert {r.level for r in out} == set(by_level)
    for r in out:
        assert _rank_ok(by_level[r.level], r.quantile, r.gap_seconds)


def test_pagerank_equals_power_iteration(spark):
    # Made-up weighted graph with a dangling vertex.
    edges = [("a", "b", 3), ("b", "c", 1), ("c", "a", 2), ("a", "c", 1), ("c", "d", 1), ("e", "a", 4)]
    df = spark.createDataFrame(edges, "src string, dst string, weight long")
    got = {r.vertex: r.rank for r in graph.pagerank(df).collect()}
    names = sorted({x for e in edges for x in e[:2]})
    idx = {v: i for i, v in enumerate(names)}
    n = len(names)
    m = np.zeros((n, n))
    for s, d, w in edges:
        m[idx[d], idx[s]] += w
    out = m.sum(axis=0)
    r = np.full(n, 1 / n)
    for _ in range(1000):
        dangling = r[out == 0].sum()
        r = 0.15 / n + 0.85 * (m @ np.divide(r, out, out=np.zeros(n), where=out > 0) + dangling / n)
    for v in names:
        assert abs(got[v] - r[idx[v]]) < 1e-8
    assert abs(sum(got.values()) - 1) < 1e-8


def test_artist_rank_sums_to_one(spark, tiny_dir):
    ranks = [r.rank for r in models.artist_transition_rank(spark, tiny_dir).collect()]
    assert ranks and abs(sum(ranks) - 1) < 1e-6


def test_churn_model_held_out_auc(spark):
    from tests.conftest import sf_dir

    scores, auc = learn.churn_prediction(raw.listen_log(spark, sf_dir("sf0.1")))
    assert auc >= 0.70
    vals = scores.agg(F.min("churn_score"), F.max("churn_score"), F.count("*")).collect()[0]
    assert 0 <= vals[0] <= vals[1] <= 1


def test_features_take_any_number_of_pages(spark, tiny_dir):
    # Pages renamed for the test, so that there are hundreds.
    log = raw.listen_log(spark, tiny_dir).withColumn("page", F.concat("page", F.pmod("ts", F.lit(400)).cast("string")))
    assert log.select("page").distinct().count() > 300
    for row in learn.with_vector(learn.behaviour_features(log)).collect():
        assert abs(sum(row.page_shares) - 1) < 1e-9
        assert len(row.raw) == len(learn.SINGLE_FEATURES) + learn.PAGE_FEATURES


def test_ranks_agree_when_vertices_are_too_many_to_copy(spark, monkeypatch):
    edges = spark.createDataFrame([("a", "b", 2), ("b", "c", 1), ("c", "a", 3), ("a", "d", 1)], "src string, dst string, weight long")
    ranks = lambda: {r.vertex: round(r.rank, 9) for r in graph.pagerank(edges).collect()}
    copied = ranks()
    monkeypatch.setattr(graph, "VERTICES_BROADCAST_MAX_ROWS", 0)
    assert ranks() == copied and len(copied) == 4


def test_recommendations_are_unplayed(spark, small_dir):
    from cadenza.jobs.warehouse import staging_events, staging_songs
    from cadenza.plans.reports import songplay_counts

    recs = models.song_recommendations(spark, small_dir)
    played = songplay_counts(staging_events(spark, small_dir), staging_songs(spark, small_dir), ["user_id", "song_id"])
    assert recs.join(played, ["user_id", "song_id"]).count() == 0
    per_user = recs.groupBy("user_id").agg(F.count("*").alias("n"), F.countDistinct("rank").alias("r"))
    assert per_user.where("n > 10 OR n != r").count() == 0


def test_segments_cover_every_listener(spark, small_dir):
    seg = models.listener_segments(spark, small_dir)
    users = raw.listen_log(spark, small_dir).where("userId IS NOT NULL AND userId <> ''").select("userId").distinct().count()
    assert seg.count() == users == seg.select("user_id").distinct().count()
