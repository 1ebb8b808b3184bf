"""The command line lists every job and runs one."""

from __future__ import annotations

from cadenza import cli


def test_lists_jobs(capsys):
    assert cli.main(["list"]) == 0
    out = capsys.readouterr().out
    for name in ("run_etl", "top_songs", "stream_songplays", "user_level_history"):
        assert name in out


def test_runs_a_job(spark, tiny_dir, capsys, tmp_path):
    assert cli.main(["run", "top_songs", tiny_dir, "--rows", "5"]) == 0
    assert "title" in capsys.readouterr().out
    out = str(tmp_path / "daily")
    assert cli.main(["run", "daily_active_users", tiny_dir, "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_reset_load_and_report_one_warehouse(spark, tiny_dir, capsys):
    from cadenza.jobs import etl
    from cadenza.session import new_folder

    root = new_folder(spark, "cli_wh")
    assert cli.main(["reset", "--warehouse", root]) == 0
    assert cli.main(["load", tiny_dir, "--warehouse", root]) == 0
    assert cli.main(["reports", "--warehouse", root]) == 0
    out = capsys.readouterr().out
    for row in etl.warehouse_end_to_end(spark, tiny_dir).collect():
        assert row.question in out and str(row.value) in out


def test_load_twice_in_append_mode_doubles_staging(spark, tiny_dir, capsys):
    from cadenza.session import new_folder
    from cadenza.sources.tables import Warehouse

    root = new_folder(spark, "cli_append")
    assert cli.main(["reset", "--warehouse", root]) == 0
    assert cli.main(["load", tiny_dir, "--warehouse", root, "--mode", "append"]) == 0
    once = Warehouse(spark, root).read("staging_events").count()
    assert cli.main(["load", tiny_dir, "--warehouse", root, "--mode", "append"]) == 0
    assert Warehouse(spark, root).read("staging_events").count() == 2 * once > 0
