"""Invariants of the build: facts find their dimensions, results do not depend on the number
of partitions, and start times do not depend on the session time zone."""

from __future__ import annotations

from collections import Counter

from cadenza.jobs import checks, warehouse
from cadenza.plans import star


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_every_fact_finds_its_dimensions(spark, small_dir):
    rows = {r.relation: (r.fact_rows, r.orphans) for r in checks.check_star_integrity(spark, small_dir).collect()}
    assert set(rows) == {"time", "users", "songs", "artists"}
    assert all(orphans == 0 for _, orphans in rows.values())
    assert rows["time"][0] >= star.plays(warehouse.staging_events(spark, small_dir)).count()


def test_results_do_not_depend_on_partitions(spark, small_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = (warehouse.run_reports(spark, small_dir).collect(), _bag(warehouse.build_users(spark, small_dir)))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = (warehouse.run_reports(spark, small_dir).collect(), _bag(warehouse.build_users(spark, small_dir)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(a[0]) == sorted(b[0]) and a[1] == b[1]


def test_start_times_ignore_the_session_zone(spark, small_dir):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = _bag(warehouse.build_time(spark, small_dir))
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        la = _bag(warehouse.build_time(spark, small_dir))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == la
