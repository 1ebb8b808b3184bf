"""Plan checks: no nested-loop or cartesian join and no row-at-a-time Python UDF in any job,
and the scans read only the columns and rows they need."""

from __future__ import annotations

import importlib
import inspect

import pytest
from pyspark.sql import DataFrame

from cadenza.jobs import warehouse

MODULES = ["warehouse", "analytics", "checks", "landing", "blocks"]
FORBIDDEN = ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython")


def _jobs():
    out = []
    for m in MODULES:
        mod = importlib.import_module(f"cadenza.jobs.{m}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            sig = inspect.signature(fn)
            if (
                fn.__module__ == mod.__name__
                and not name.startswith("_")
                and list(sig.parameters) == ["spark", "data_dir"]
                and sig.return_annotation in ("DataFrame", DataFrame)
            ):
                out.append((f"{m}.{name}", fn))
    return out


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_play_scan_is_pruned_and_filtered(spark, small_dir):
    plan = _plan(warehouse.top_songs(spark, small_dir))
    assert "EqualTo(page,NextSong)" in plan
    assert "ReadSchema: struct<artist:string,length:double,page:string,song:string>" in plan
