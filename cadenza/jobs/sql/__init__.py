"""Reference SQL (DuckDB dialect) stating what some jobs return, used to test them.

Each ``<job>.sql`` is the final query of that job over the raw tables registered as views
under their table names. ``_warehouse.sql`` holds the shared definitions of the staging and
star tables as common table expressions; ``reference_sql(name)`` puts the two together.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def _read(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if not p.stem.startswith("_"))


def reference_sql(name: str) -> str:
    """Complete SQL for one job: the shared definitions, then the job's own query.

    A job file that starts with SELECT is the final query; one that starts otherwise adds
    further common table expressions before its final query.
    """
    return with_warehouse(_read(name))


def with_warehouse(body: str) -> str:
    """``body`` (a final SELECT, or further CTEs and a SELECT) over the shared definitions."""
    body = body.strip()
    prelude = _read("_warehouse").strip()
    first = body.lstrip("(").split(None, 1)[0].upper()
    joiner = " " if first == "SELECT" else ",\n"
    return f"WITH {prelude}{joiner}{body}"
