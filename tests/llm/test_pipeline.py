"""The stages that prepare documents for training, on made-up documents with planted faults and odd rows."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.test_texts import prose

COLUMNS = "doc_id long, text string, n_chars long, text_a string, packed int, score string, kept string, leaks int, _row string"
BAD = ["grumpf", "snarkel", "blortig"]  # invented insults
LONG, ITEM = prose(7000, 70), prose(7001, 40)


def insulting(k: int) -> str:
    words = prose(5000 + k, 40).split()
    words[k % 37] = BAD[k % 3]
    words[(k + 9) % 37] = BAD[(k + 1) % 3]
    return " ".join(words)


def planted() -> dict[str, dict[int, str | None]]:
    """Documents by what is wrong with them."""
    kinds = {"toxic": {k: insulting(k) for k in range(1000, 1060)}, "clean": {k: prose(k, 60) for k in range(200)}}
    kinds["copy"] = {300 + k: kinds["clean"][k] + " end" for k in range(5)}
    kinds["passage"] = {400 + k: f"{prose(6000 + k, 50)} {LONG} {prose(6100 + k, 50)}" for k in range(5)}
    kinds["leak"] = {500: prose(6200, 50) + " " + ITEM + " " + prose(6201, 50)}
    kinds["odd"] = {600: None, 601: "", 602: "é" * 90_000}
    return kinds


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    where = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, len(t or ""), "a", i % 7, None, "k", -i, "r") for docs in planted().values() for i, t in docs.items()]
    rows += [rows[70], (None, prose(8000, 50), None, None, None, None, None, None, None)]
    random.Random(1).shuffle(rows)
    spark.createDataFrame(rows, COLUMNS).repartition(5).write.parquet(f"{where}/documents.parquet")
    labels = [(i, int(kind == "toxic")) for kind, docs in planted().items() for i in docs] + [(None, 1), (7, None)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{where}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{where}/benchmark.parquet")
    return where


def test_each_stage_mends_its_fault_and_keeps_all_columns(spark, folder):
    docs, kinds = spark.read.parquet(f"{folder}/documents.parquet"), planted()
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        got = stage(spark, docs, folder)
        assert got.dtypes == docs.dtypes, name
        rows = left[name] = {r.doc_id: r for r in got.collect()}
        assert all((r.text_a, r.packed, r.kept, r.leaks, r._row) == ("a", i % 7, "k", -i, "r") for i, r in rows.items() if i is not None), name
        assert None in rows
        missed = [i for i in kinds["clean"] if i not in rows and i + 300 not in rows]
        assert len(missed) <= (4 if name == "toxicity" else 5), name
    assert sum(i in left["toxicity"] for i in kinds["toxic"]) <= 4
    assert not any(i in left["near duplicates"] for i in kinds["copy"])
    assert all(i in left["near duplicates"] for i in kinds["passage"])
    cut = left["repeated passages"]
    assert all(LONG not in cut[i].text and LONG in left["near duplicates"][i].text and cut[i].n_chars == len(cut[i].text) for i in kinds["passage"])
    assert 500 not in left["benchmark leaks"] and 400 in left["benchmark leaks"]


def test_stages_take_an_empty_table(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).count() == 0, name


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")
def test_runs_agree_however_the_rows_are_dealt(spark, folder, tmp_path):
    def pieces(where):
        return sorted(map(str, corpus_pipeline.run(spark, where).select("doc_id", "piece", "start", "length", "ids_crc32").collect()))

    for name in ("labels", "benchmark"):
        os.symlink(f"{folder}/{name}.parquet", tmp_path / f"{name}.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    docs.repartition(13, F.xxhash64("text")).write.parquet(str(tmp_path / "documents.parquet"))
    first = pieces(folder)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        assert pieces(str(tmp_path)) == first and len(first) > 190
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
