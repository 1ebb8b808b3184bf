"""Jobs read the log no more often than they need to, and tasks do not hold whole tables."""

from __future__ import annotations

from cadenza.jobs import analytics, checks, etl, models, warehouse
from cadenza.operators import rows
from cadenza.sources import raw


def log_readings(df) -> int:
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return sum("Relation" in line and "userAgent" in line for line in plan.splitlines())


def test_integrity_builds_the_facts_once(spark, tiny_dir):
    assert log_readings(checks.check_star_integrity(spark, tiny_dir)) == 2  # users and times


def test_reports_share_their_play_counts(spark, tiny_dir):
    assert log_readings(warehouse.run_reports(spark, tiny_dir)) == 2  # users and their plays


def test_shared_accounts_do_not_go_back_to_the_log(spark, tiny_dir):
    assert log_readings(analytics.shared_account_streams(spark, tiny_dir)) == 0


def test_repeats_are_looked_for_where_copies_meet(spark, tiny_dir):
    for df in (checks.duplicate_log_events(spark, tiny_dir), checks.dedup_log(spark, tiny_dir)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "Aggregate" in plan and "Aggregate" not in plan[plan.index("Exchange"):]


def test_jobs_over_distinct_events_move_copies_first(spark, tiny_dir, monkeypatch):
    from cadenza.plans import sequences

    seen = []
    for module in (sequences, etl):
        monkeypatch.setattr(module, "distinct_records", lambda df: seen.append(df) or rows.distinct_records(df))
    for job in (models.song_transitions, models.approx_play_gap_quantiles, etl.dedup_listen_log):
        job(spark, tiny_dir)
    assert len(seen) == 3


def test_normalised_and_exact_matches_share_their_play_counts(spark, tiny_dir):
    assert log_readings(analytics.match_normalization_gain(spark, tiny_dir)) == 0


def test_larger_tables_are_searched_for_repeats_by_more_tasks(spark, tiny_dir, monkeypatch):
    log = raw.listen_log(spark, tiny_dir)
    monkeypatch.setattr(rows, "ROWS_PER_TASK", log.count() // 20)
    for search in (rows.distinct_records, rows.repeated_rows):
        assert search(log).rdd.getNumPartitions() >= 20
