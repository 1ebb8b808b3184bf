"""Command line: run any job on a folder of raw tables.

    python -m cadenza list
    python -m cadenza run top_songs /data/raw
    python -m cadenza run run_etl /data/raw --output /data/out/etl_counts

    python -m cadenza reset --warehouse /data/wh
    python -m cadenza load /data/raw --warehouse /data/wh [--mode append] [--resume RUN_ID]
    python -m cadenza load /data/raw --warehouse /data/wh --json-files /data/landed
    python -m cadenza reports --warehouse /data/wh

``run`` prints the first rows of a job's result, or writes the whole result as Parquet with
``--output``; jobs that write tables put them under ``spark.checkpoint.dir``. ``reset``, ``load``
and ``reports`` work on one long-lived warehouse folder: drop and recreate its tables, load
landed files into it (overwrite by default, append to load again without a reset, resume a
stopped run by its id), and answer the four standard questions over its tables.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
from collections.abc import Callable

MODULES = ("warehouse", "analytics", "checks", "landing", "etl", "models", "streams", "blocks")


def jobs() -> dict[str, Callable]:
    """Every job function ``(spark, data_dir) -> DataFrame`` by name."""
    found: dict[str, Callable] = {}
    for m in MODULES:
        mod = importlib.import_module(f"cadenza.jobs.{m}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ == mod.__name__ and not name.startswith("_") and _is_job(fn):
                found.setdefault(name, fn)
    return found


def _is_job(fn: Callable) -> bool:
    sig = inspect.signature(fn)
    params = list(sig.parameters.values())
    return (
        [p.name for p in params[:2]] == ["spark", "data_dir"]
        and all(p.default is not inspect.Parameter.empty for p in params[2:])
        and sig.return_annotation == "DataFrame"
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cadenza", description="Run warehouse jobs with Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("data_dir", help="folder holding the raw tables as <table>.parquet")
    run.add_argument("--output", help="write the whole result here as Parquet")
    run.add_argument("--rows", type=int, default=20, help="rows to print when not writing")
    reset = sub.add_parser("reset", help="drop and recreate the warehouse tables")
    reset.add_argument("--warehouse", required=True)
    load = sub.add_parser("load", help="load landed files into the warehouse")
    load.add_argument("data_dir", help="folder holding landing_files.parquet and json_paths.parquet")
    load.add_argument("--warehouse", required=True)
    load.add_argument("--json-files", metavar="FOLDER", help="read the files below log_data/ and song_data/ of this folder instead")
    load.add_argument("--mode", choices=("overwrite", "append"), default="overwrite")
    load.add_argument("--resume", metavar="RUN_ID", help="resume the stopped run with this id")
    load.add_argument("--run-id", help="id of this run, to resume it if it stops")
    load.add_argument("--continue-on-error", action="store_true", help="go on after a failed table")
    reports = sub.add_parser("reports", help="answer the four standard questions over the warehouse")
    reports.add_argument("--warehouse", required=True)
    args = parser.parse_args(argv)

    if args.command in ("reset", "load", "reports"):
        return _warehouse_command(args)

    table = jobs()
    if args.command == "list":
        for name in sorted(table):
            doc = (inspect.getdoc(table[name]) or "").split("\n")[0]
            print(f"{name:34s} {doc}")
        return 0

    if args.job not in table:
        parser.error(f"unknown job {args.job!r}; see 'cadenza list'")
    from pyspark.sql import SparkSession

    from cadenza.session import configure

    spark = configure(SparkSession.builder.appName(f"cadenza {args.job}").getOrCreate())
    result = table[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
        print(f"wrote {args.output}")
    else:
        result.show(args.rows, truncate=False)
    return 0


def _warehouse_command(args: argparse.Namespace) -> int:
    from pyspark.sql import SparkSession

    from cadenza.plans import etl
    from cadenza.plans import reports as R
    from cadenza.session import configure
    from cadenza.sources import raw
    from cadenza.sources.json_files import json_lines
    from cadenza.sources.tables import Warehouse

    spark = configure(SparkSession.builder.appName(f"cadenza {args.command}").getOrCreate())
    wh = Warehouse(spark, args.warehouse)
    if args.command == "reset":
        result = wh.reset()
    elif args.command == "load":
        result = etl.run_etl(
            wh,
            json_lines(spark, args.json_files) if args.json_files else raw.landing_files(spark, args.data_dir),
            raw.json_paths(spark, args.data_dir),
            mode=args.mode,
            run_id=args.resume or args.run_id,
            resume=args.resume is not None,
            on_error="continue" if args.continue_on_error else "raise",
        )
    else:
        wh.create()
        result = R.run_reports(wh.read("songplays"), wh.read("songs"), wh.read("artists"), wh.read("users"), wh.read("time"))
    result.show(100, truncate=False)
    return 0
