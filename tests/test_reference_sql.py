"""Every job whose result SQL can state, against that SQL on the raw tables (DuckDB), on the
regular tables and on the odd ones (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import importlib

import pytest

from cadenza.jobs.sql import available, reference_sql
from tests.conftest import assert_same_rows, duck

MODULES = ["warehouse", "analytics", "checks", "upkeep", "etl", "landing", "models", "streams", "blocks"]
# Reports whose row order is part of the result.
ORDERED = {"top_songs", "top_usage_hours", "top_artists", "top_artists_unique_keys", "top_users", "top_users_unique_keys"}


def _job(name: str):
    for m in MODULES:
        mod = importlib.import_module(f"cadenza.jobs.{m}")
        if hasattr(mod, name):
            return getattr(mod, name)
    raise LookupError(name)


def test_every_sql_has_a_job():
    for name in available():
        _job(name)


@pytest.mark.parametrize("name", available())
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_job_matches_sql(spark, request, which, name):
    d = request.getfixturevalue(which)
    assert_same_rows(_job(name)(spark, d), duck(d, reference_sql(name)), ordered=name in ORDERED)
