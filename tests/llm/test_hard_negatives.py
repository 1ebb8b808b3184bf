"""Mined negatives against a plain search over all rows."""

from __future__ import annotations

import math
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cadenza.llm import hard_negatives as H

SCHEMA = "vec_id long, embedding array<double>, label int, score string"


def plain(rows: list[tuple], positives: int, negatives: int) -> list[tuple]:
    rows = [(i, label, [math.floor(256 * x) for x in v]) for i, v, label, _ in rows if v and label is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for at, (anchor, label, vector) in enumerate(rows):
        if anchor % 50:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, k, other) for k, (i, other, v) in enumerate(rows) if k != at)
        for p, positive, _, _ in [x for x in scored if x[3] == label][:positives]:
            fits = [x for x in scored if x[3] != label and 50 * -p <= 100 * -x[0] <= 95 * -p][:negatives]
            out += [(anchor, positive, rank, i, -p, -s) for rank, (s, i, _, _) in enumerate(fits, 1)]
    return sorted(out)


@pytest.mark.parametrize("width,spread,size", [(12, 0.6, 700), (3, 2.0, 300), (40, 0.1, 500)])
def test_negatives_match_the_plain_search(spark, monkeypatch, width, spread, size):
    monkeypatch.setattr(H, "BLOCK_ROWS", 100)
    monkeypatch.setattr(H, "ANCHORS", 4)
    rng = np.random.default_rng(width)
    centres = rng.normal(size=(5, width))
    rows = [(i, [float(x) for x in (centres[i % 5 if i % 3 else 0] + spread * rng.normal(size=width)).round(2)], i % 5 if i % 3 else 0, "x") for i in range(size)]
    rows += [(size, None, 1, "x"), (size + 1, [1.0, None], 1, "x"), (size + 2, [math.inf] * width, 1, "x"), (size + 3, rows[1][1], None, "x")]
    rows += [rows[50], rows[50], rows[7], (950, [0.0] * width, 9, "alone"), (1000, [0.5], 2, "short")]
    got = H.mine(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % 50 == 0)
    assert sorted(map(tuple, got.collect())) == plain(rows, 5, 3)


def test_no_anchors_and_no_rows_give_no_negatives(spark):
    rows = spark.createDataFrame([(1, [1.0], 1, ""), (2, [1.0], 2, "")], SCHEMA)
    assert H.mine(rows, F.col("vec_id") == 50).count() == 0
    assert H.mine(rows.limit(0), F.lit(True)).count() == 0


def test_huge_values_keep_exact_scores(spark):
    rows = [(50, [2.0**20, 1.0], 1, ""), (1, [2.0**20, 1.0], 1, ""), (2, [2.0**19 + 2.0**-8, 0.0], 2, ""), (3, [2.0**19, 0.0], 2, "")]
    got = H.mine(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 50)
    assert sorted(map(tuple, got.collect())) == plain(rows, 5, 3)


def test_a_block_is_searched_in_about_the_time_that_sorting_its_scores_takes():
    def least(run) -> float:
        times = []
        for _ in range(3):
            before = time.process_time()
            run()
            times.append(time.process_time() - before)
        return min(times)

    def packed(keys, cells) -> dict:
        return {"size": cells.shape[1], "keys": keys.tobytes(), "cells": cells.tobytes()}

    cells = np.random.default_rng(1).integers(-80, 80, (64, H.BLOCK_ROWS))
    keys = np.stack([np.arange(H.BLOCK_ROWS), np.arange(H.BLOCK_ROWS), np.arange(H.BLOCK_ROWS) % 10])
    scores = cells[:, : H.ANCHORS].T @ cells
    asking = np.concatenate([keys[:, : H.ANCHORS], np.sort(scores, axis=1)[:, -6:-1].T])
    pair = pa.RecordBatch.from_pylist([{"vectors": packed(keys, cells), "anchors": packed(asking, cells[:, : H.ANCHORS])}])
    sorting = least(lambda: np.sort(scores.astype(np.float32), axis=1))
    assert least(lambda: list(H.visit([pair], 3, (50, 95)))) < 60 * sorting
