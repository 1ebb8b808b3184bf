"""Mine hard negatives: vectors of another label that score almost as high as an anchor's positives.

Vectors lie in blocks, one array per dimension, and anchors in smaller ones. Where two blocks meet, one matrix product
gives the scores of all their pairs, in the smallest number type that holds every sum exactly. Only the best rows of
each anchor leave the block.

The search goes over the blocks twice: for the positives of each anchor, then for the negatives in the window
of scores that each positive opens.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.llm.frames import saved
from cadenza.llm.top_k import whole_numbers
from cadenza.shipping import ship

ship(__name__)

BLOCK_ROWS = 4096  # vectors of a block
ANCHORS = 512  # anchors that visit a block together

KEYS = ["row", "vec_id", "label"]
FOUND = "anchor long, anchor_id long, nth int, row long, vec_id long, score long"


def blocks(vectors: DataFrame, keys: list[str], scale: int, most: int) -> DataFrame:
    """``vectors`` in blocks of up to ``most`` rows: their number, the numeric columns ``keys`` and, by dimension, ``vector``."""

    def pack(held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        width = max(len(cells) for _, cells in held)
        cells = np.concatenate([np.pad(x, ((0, width - len(x)), (0, 0))) for _, x in held], axis=1)
        packed = {"size": cells.shape[1], "keys": np.concatenate([x for x, _ in held], axis=1).tobytes(), "cells": cells.tobytes()}
        return pa.RecordBatch.from_pylist([packed], pa.schema([("size", pa.int32()), ("keys", pa.binary()), ("cells", pa.binary())]))

    def run(batches):
        held, count = [], 0
        for batch in batches:
            for first in range(0, batch.num_rows, most):
                part = batch.slice(first, most)
                matrix, usable = whole_numbers(part.column("vector"), scale)
                if count + len(matrix) > most:
                    yield pack(held)
                    held, count = [], 0
                if len(matrix):
                    columns = [part.column(c).to_numpy(zero_copy_only=False)[usable].astype(np.int64) for c in keys]
                    held.append((np.stack(columns), matrix.T))
                    count += len(matrix)
        if held:
            yield pack(held)

    partitions = max(1, -(-vectors.count() // most))
    return vectors.select(*keys, "vector").coalesce(partitions).mapInArrow(run, "size int, keys binary, cells binary")


def unpack(block: dict) -> tuple[np.ndarray, np.ndarray]:
    return tuple(np.frombuffer(block[c], np.int64).reshape(-1, block["size"]) for c in ("keys", "cells"))


def visit(pairs, k: int, window: tuple[int, int] | None):
    """For each block of vectors, what the anchors beside it find there.

    Without ``window`` these are the ``k`` best rows of their own label, else the ``k`` best rows of other labels
    in the window below each of their positives' scores (the keys of an anchor after the first three).
    """
    for batch in pairs:
        for pair in batch.to_pylist():
            keys, cells = unpack(pair["vectors"])
            asking, anchors = unpack(pair["anchors"])
            width = max(len(cells), len(anchors))
            cells, anchors = (np.pad(x, ((0, width - len(x)), (0, 0))) for x in (cells, anchors))
            size = float(np.abs(cells).max(initial=0)) * float(np.abs(anchors).max(initial=0)) * width
            kind = np.float32 if size < 1 << 23 else np.float64 if size < 1 << 52 else np.int64  # sums are exact
            scores = np.ascontiguousarray(anchors.T, kind) @ cells.astype(kind)
            found = []
            for score, (row, vec_id, label, *positives) in zip(scores, asking.T):
                if window is None:
                    bottoms, tops = score.min(keepdims=True), score.max(keepdims=True)
                    rows = np.flatnonzero((keys[2] == label) & (keys[0] != row))
                else:
                    near = np.array(positives)
                    bottoms, tops = -(-window[0] * near // 100), window[1] * near // 100
                    rows = np.flatnonzero((score >= bottoms.min()) & (score <= tops.max()) & (keys[2] != label))
                rows = rows[np.lexsort((keys[0][rows], keys[1][rows], -score[rows]))]  # ties by smaller id
                falling = -score[rows]
                firsts, ends = np.searchsorted(falling, -tops), np.searchsorted(falling, -bottoms, "right")
                for nth, (first, end) in enumerate(zip(firsts, np.minimum(ends, firsts + k))):
                    if first < end:
                        at = rows[first:end]
                        found.append((np.full(len(at), row), np.full(len(at), vec_id), np.full(len(at), nth), keys[0][at], keys[1][at], score[at]))
            if found:
                columns = [np.concatenate(x).astype(np.int32 if i == 2 else np.int64) for i, x in enumerate(zip(*found))]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=[x.split()[0] for x in FOUND.split(", ")])


def search(held: DataFrame, anchors: DataFrame, k: int, window: tuple[int, int] | None = None) -> DataFrame:
    """The ``k`` best finds of every anchor (for each of its windows) over all blocks, ranked from 1.

    Blocks of vectors are dealt out once; the anchors, which are far fewer, go to every part of them.
    """
    parts = min(held.count(), int(held.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    packed = F.struct("size", "keys", "cells")
    held = held.select(packed.alias("vectors"), F.pmod(F.xxhash64("keys"), F.lit(max(1, parts))).alias("part"))
    anchors = anchors.select(packed.alias("anchors"), F.explode(F.expr(f"sequence(0L, {max(0, parts - 1)}L)")).alias("part"))
    found = held.join(anchors, "part").select("vectors", "anchors").mapInArrow(lambda pairs: visit(pairs, k, window), FOUND)
    order = Window.partitionBy("anchor", "nth").orderBy(F.desc("score"), "vec_id", "row")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    window: tuple[int, int] = (50, 95),
    scale: int = 256,
) -> DataFrame:
    """Hard negatives for every row of ``vectors`` (``vec_id, embedding, label``) where ``is_anchor`` holds.

    An anchor's positives are its ``positives`` highest scores among other rows of its label. For each,
    ``negatives`` rows of other labels follow whose scores lie between the two percentages ``window`` of the
    positive's score, highest first; a negative score opens no window. Scores are inner products of
    ``floor(scale * x)`` and have to fit a long. Ties go to the smaller ``vec_id``.

    Rows without id, label or vector, or with a null or non-finite component, take no part; shorter vectors count as
    filled up with zeros. Repeated rows are rows of their own: they are each other's positives, and repeated
    anchors are answered each. Other columns are ignored, and without anchors there are no rows.
    """
    usable = vectors.where("vec_id is not null and label is not null and embedding is not null").select(
        F.monotonically_increasing_id().alias("row"),
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("label").cast("long").alias("label"),
        F.col("embedding").alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("asks"),
    )
    rows = saved(usable, "labelled-vectors")
    held = saved(blocks(rows, KEYS, scale, BLOCK_ROWS), "vector-blocks")
    anchors = rows.where("asks")
    near = saved(search(held, blocks(anchors, KEYS, scale, ANCHORS), positives), "positives")
    # A missing positive counts as -1, which opens no window.
    scores = [F.coalesce(F.max(F.when(F.col("rank") == i + 1, F.col("score"))), F.lit(-1)).alias(f"score{i}") for i in range(positives)]
    known = anchors.join(near.groupBy(F.col("anchor").alias("row")).agg(*scores), "row")
    hard = search(held, blocks(known, KEYS + [f"score{i}" for i in range(positives)], scale, ANCHORS), negatives, window)
    near = near.select("anchor", (F.col("rank") - 1).alias("nth"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return hard.join(near, ["anchor", "nth"]).select(
        "anchor_id",
        "positive_id",
        "rank",
        F.col("vec_id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
