"""Load jobs: counts against the loads they are made of, append doubling, restarts at every
step, arrival windows, and the published layout read back."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from cadenza.jobs import etl as E
from cadenza.jobs import warehouse as W
from cadenza.plans import etl, star
from cadenza.schemas import SONGPLAYS, STAGING_EVENTS
from cadenza.sources import raw
from cadenza.sources.tables import Warehouse
from cadenza.session import new_folder


def _counts(df) -> dict[str, int]:
    return {r.table_name: r.row_count for r in df.collect()}


def _bag(df, drop=()):
    cols = [c for c in df.columns if c not in drop]
    return Counter(tuple(r) for r in df.select(*cols).collect())


@pytest.mark.parametrize("stop_after", ["staging_events", "quarantine", "songplays", "time"])
def test_resume_after_stop_equals_one_run(spark, tiny_dir, stop_after):
    landing, paths = raw.landing_files(spark, tiny_dir), raw.json_paths(spark, tiny_dir)
    one = Warehouse(spark, new_folder(spark, "once"))
    one.reset()
    etl.run_etl(one, landing, paths)
    wh = Warehouse(spark, new_folder(spark, "restart"))
    wh.reset()
    with pytest.raises(etl.StopRequested):
        etl.run_etl(wh, landing, paths, run_id="r", stop_after=stop_after)
    after = _counts(etl.run_etl(wh, landing, paths, run_id="r", resume=True))
    assert after == _counts(one.counts(list(etl.STEPS)))
    for t in etl.STEPS:
        drop = ("songplay_id",) if t == "songplays" else ()
        assert _bag(wh.read(t), drop) == _bag(one.read(t), drop), t
    ids = wh.read("songplays").select("songplay_id")
    assert ids.count() == ids.distinct().count()


def test_arrival_windows_equal_one_load(spark, tiny_dir):
    landing = raw.landing_files(spark, tiny_dir)
    once = landing.groupBy("path").agg(F.countDistinct("arrived_at").alias("n")).where("n = 1").select("path")
    landing = landing.join(once, "path", "left_semi")
    paths = raw.json_paths(spark, tiny_dir)
    mid = landing.agg(F.percentile_approx("arrived_at", 0.5).alias("m")).collect()[0].m
    wh = Warehouse(spark, new_folder(spark, "windows"))
    wh.reset()
    first = etl.load_window(wh, landing, paths, None, mid)
    first_ids = {r.songplay_id for r in first.select("songplay_id").collect()}
    second = etl.load_window(wh, landing, paths, mid, None)
    assert min(r.songplay_id for r in second.select("songplay_id").collect()) > max(first_ids)
    one = Warehouse(spark, new_folder(spark, "whole"))
    one.reset()
    etl.run_etl(one, landing, paths)
    assert _bag(wh.read("songplays"), ("songplay_id",)) == _bag(one.read("songplays"), ("songplay_id",))


def test_end_to_end_twice_is_stable(spark, tiny_dir):
    a = E.warehouse_end_to_end(spark, tiny_dir).collect()
    b = E.warehouse_end_to_end(spark, tiny_dir).collect()
    assert a == b and 0 < len(a) <= 20


def test_published_layout_reads_back_unchanged(spark, tiny_dir):
    counts = _counts(E.publish_star_layout(spark, tiny_dir))
    built = star.build_star(W.staging_events(spark, tiny_dir), W.staging_songs(spark, tiny_dir))
    assert counts == {n: df.count() for n, df in built.items()}


def test_songplay_ids_unique(spark, small_dir):
    sp = W.build_songplays(spark, small_dir)
    assert sp.columns == SONGPLAYS.columns
    assert sp.count() == sp.select("songplay_id").distinct().count()


def test_resume_replaces_half_written_output(spark, tiny_dir):
    landing, paths = raw.landing_files(spark, tiny_dir), raw.json_paths(spark, tiny_dir)
    one = Warehouse(spark, new_folder(spark, "once"))
    one.reset()
    etl.run_etl(one, landing, paths)
    wh = Warehouse(spark, new_folder(spark, "halfway"))
    wh.reset()
    with pytest.raises(etl.StopRequested):
        etl.run_etl(wh, landing, paths, run_id="r", stop_after="songplays")
    # Stray rows in the unfinished table, as a write cut off midway would leave them.
    wh.read("songplays").limit(5).write.mode("append").parquet(wh.location("songplays"))
    etl.run_etl(wh, landing, paths, run_id="r", resume=True)
    assert _bag(wh.read("songplays"), ("songplay_id",)) == _bag(one.read("songplays"), ("songplay_id",))


def test_constraint_violation_blocks_the_write(spark):
    wh = Warehouse(spark, new_folder(spark, "blocked"))
    wh.create()
    row = {c: None for c in STAGING_EVENTS.columns}
    good = spark.createDataFrame([tuple({**row, "ts": 1}.values())], STAGING_EVENTS.schema)
    wh.write("staging_events", good)
    # Made-up rows: a missing log time and an over-wide user agent.
    for bad in ({**row}, {**row, "ts": 2, "userAgent": "é" * 101}):
        with pytest.raises(Exception, match="blocks the write"):
            wh.write("staging_events", spark.createDataFrame([tuple(bad.values())], STAGING_EVENTS.schema), mode="append")
    assert wh.read("staging_events").count() == 1


def test_bucketed_facts_group_by_user_without_a_shuffle(spark, tiny_dir):
    from cadenza.plans.layout import publish_star

    tables = star.build_star(W.staging_events(spark, tiny_dir), W.staging_songs(spark, tiny_dir))
    root = new_folder(spark, "layout")
    publish_star(spark, {"songplays": tables["songplays"]}, root, "layout_" + root.rsplit("-", 1)[-1], buckets=4)
    facts = spark.table("layout_" + root.rsplit("-", 1)[-1] + ".songplays")
    plan = facts.groupBy("user_id").count()._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert facts.count() == tables["songplays"].count()


def _event(spark, ts):
    row = {c: None for c in STAGING_EVENTS.columns} | {"ts": ts}
    return spark.createDataFrame([tuple(row.values())], STAGING_EVENTS.schema)


def test_blocked_overwrite_keeps_the_old_rows(spark):
    wh = Warehouse(spark, new_folder(spark, "blocked")).create()
    wh.write("staging_events", _event(spark, 1))
    with pytest.raises(Exception, match="blocks the write"):
        wh.write("staging_events", _event(spark, None))
    assert [r.ts for r in wh.read("staging_events").collect()] == [1]
    # Another session finds the same version by its files.
    again = Warehouse(spark, wh.root, wh.database + "_again").create()
    assert [r.ts for r in again.read("staging_events").collect()] == [1]


def test_an_append_repeated_by_its_load_replaces_its_rows(spark):
    wh = Warehouse(spark, new_folder(spark, "appends")).create()
    wh.write("staging_events", _event(spark, 1))
    for ts, load in ((2, "a"), (3, "a"), (4, "b"), (5, None), (6, None)):
        wh.write("staging_events", _event(spark, ts), mode="append", load=load)
    assert sorted(r.ts for r in wh.read("staging_events").collect()) == [1, 3, 4, 5, 6]


@pytest.mark.parametrize("stop_after", ["staging_events", "songplays"])
def test_resumed_append_adds_its_rows_once(spark, tiny_dir, stop_after):
    landing, paths = raw.landing_files(spark, tiny_dir), raw.json_paths(spark, tiny_dir)
    one = Warehouse(spark, new_folder(spark, "once"))
    expected = _counts(etl.run_etl(one, landing, paths))
    wh = Warehouse(spark, new_folder(spark, "append"))
    with pytest.raises(etl.StopRequested):
        etl.run_etl(wh, landing, paths, mode="append", run_id="r", stop_after=stop_after)
    assert _counts(etl.run_etl(wh, landing, paths, mode="append", run_id="r", resume=True)) == expected
    with pytest.raises(ValueError, match="used before"):
        etl.run_etl(wh, landing, paths, mode="append", run_id="r")


def test_a_repeated_window_adds_nothing_twice(spark, tiny_dir):
    landing, paths = raw.landing_files(spark, tiny_dir), raw.json_paths(spark, tiny_dir)
    wh = Warehouse(spark, new_folder(spark, "windows"))
    first = _bag(etl.load_window(wh, landing, paths), ("songplay_id",))
    assert _bag(etl.load_window(wh, landing, paths), ("songplay_id",)) == first
    assert _bag(wh.read("songplays"), ("songplay_id",)) == first
