"""Reading JSON files from nested folders."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cadenza.session import new_folder
from cadenza.plans.etl import account_for_files
from cadenza.sources.json_files import json_lines


@pytest.fixture
def small_blocks(spark):
    names = {"spark.sql.files.maxPartitionBytes": "2000", "spark.sql.files.openCostInBytes": "0"}
    before = {k: spark.conf.get(k) for k in names}
    for k, v in names.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_lines_paths_and_numbers_survive_folders_and_blocks(spark, tmp_path, small_blocks):
    files = {
        "log_data/2018/11/a.json": [f'{{"ts": {i}}}' for i in range(3000)],
        "song_data/A/with space 100%25+ü.json": ['{"song_id": "x"}'],
        "song_data/deep/er/still/b.json": ["", "  ", "{}\r"],
    }
    for root in (tmp_path / "here", tmp_path / "nested" / "far" / "down"):
        for name, lines in files.items():
            (root / name).parent.mkdir(parents=True, exist_ok=True)
            (root / name).write_text("\n".join(lines) + "\n", newline="")
        found = json_lines(spark, f"{root}/")
        assert found.select(F.spark_partition_id()).distinct().count() > 1
        rows = found.collect()
        got = {name: [r.body for r in sorted(rows, key=lambda r: r.line_no) if r.path == name] for name in files}
        assert got == files and len(rows) == sum(map(len, files.values()))
        assert sorted(r.line_no for r in rows if r.path.endswith("a.json")) == list(range(1, 3001))
        assert len({r.line_id for r in rows}) == len(rows)


def test_every_line_is_accounted_for(spark):
    lines = [("log_data/a", "{}"), ("log_data/a", " "), ("log_data/a", "{"), ("song_data/b", " "), ("song_data/b", None), ("other/c", "{}")]
    landing = spark.createDataFrame(lines, "path string, body string")
    bad = [("log_data/a", "malformed"), ("log_data/a", "null_user_id"), ("song_data/b", "malformed")]
    quarantine = spark.createDataFrame(bad, "path string, reason string")
    rows = {tuple(r) for r in account_for_files(landing, quarantine).collect()}
    assert rows == {("log_data/a", "log", 3, 1, 1, 1), ("song_data/b", "song", 2, 1, 0, 1)}
