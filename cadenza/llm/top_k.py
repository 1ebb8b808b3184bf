"""Exact top-k inner products by reading sorted lists, without looking single vectors up.

Every component of the vectors in a block is a list sorted by value. A query reads each list from
the end that suits the sign of its own component, all lists to the same depth. What it has read of
a vector, with the best (worst) value that the rest of each list can hold, bounds the vector's score
from above (below). Once few vectors can still reach the k-th best lower bound, only their scores
are completed; the others cannot qualify. A query for which that never happens reads its lists
to the end, so results are exact for any data.

Queries of a block go through the lists together, which turns the bounds into matrix products.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.llm.frames import saved
from cadenza.shipping import ship

ship(__name__)

QUERIES_PER_BLOCK, VECTORS_PER_PART = 512, 1 << 14
# Parts of the lists read before each look at the bounds, and the part of the vectors that is few.
DEPTHS, FEW = (0.25, 0.6), 0.02


def top_of_block(values: np.ndarray, queries: np.ndarray, k: int) -> list[np.ndarray]:
    """For each row of ``queries`` the rows of ``values`` that may be among its ``k`` best, ties included."""
    exact = np.abs(values).max(initial=0) * np.abs(queries).max(initial=0) * max(values.shape[1], 1) < 2**24
    kind = np.float32 if exact else np.float64
    values, queries = values.astype(kind), queries.astype(kind)
    n, found, open_ = len(values), [None] * len(queries), np.arange(len(queries))
    if n > k:
        in_order = np.sort(values, axis=0)
        up, down = np.maximum(queries, 0), np.minimum(queries, 0)
        for depth in DEPTHS:
            read = max(1, int(n * depth))
            high, low = in_order[n - read], in_order[read - 1]  # the last values read from either end
            above, below = values >= high, values <= low
            seen = (values * above) @ up[open_].T + (values * below) @ down[open_].T
            rest = lambda a, b: (~above) @ (up[open_] * a).T + (~below) @ (down[open_] * b).T
            lower, upper = seen + rest(in_order[0], in_order[-1]), seen + rest(high, low)
            least = np.partition(lower, n - k, axis=0)[n - k]
            can = upper >= least
            done = can.sum(axis=0) <= max(k, n * FEW)
            for column in np.flatnonzero(done):
                found[open_[column]] = np.flatnonzero(can[:, column])
            open_ = open_[~done]
            if not len(open_):
                return found
        scores = values @ queries[open_].T
        least = np.partition(scores, n - k, axis=0)[n - k]
        for column, query in enumerate(open_):
            found[query] = np.flatnonzero(scores[:, column] >= least[column])
        return found
    return [np.arange(n)] * len(queries)


def whole_numbers(column: pa.Array, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """``floor(scale * x)`` of the usable vectors as one matrix, and which rows those are.

    Shorter vectors are filled up with zeros.
    """
    rows = [None if x is None or None in x else np.array(x, float) for x in column.to_pylist()]
    usable = np.array([x is not None and bool(np.isfinite(x).all()) for x in rows], bool)
    rows = [x for x, ok in zip(rows, usable) if ok]
    matrix = np.zeros((len(rows), max(map(len, rows), default=0)))
    for i, x in enumerate(rows):
        matrix[i, : len(x)] = np.floor(scale * x)
    return matrix.astype(np.int64), usable


def blocks(vectors: DataFrame, scale: int) -> DataFrame:
    """Each Arrow batch of ``vectors`` (``row, vec_id, vector``) as one row of packed integers."""

    def run(batches):
        for batch in batches:
            matrix, usable = whole_numbers(batch.column("vector"), scale)
            ids = [batch.column(c).to_numpy(zero_copy_only=False)[usable].astype(np.int64) for c in ("row", "vec_id")]
            if len(matrix):
                cells = [x.tobytes() for x in (*ids, matrix)]
                yield pa.RecordBatch.from_pydict({n: [x] for n, x in zip(("rows", "ids", "cells"), cells)})

    return vectors.mapInArrow(run, "rows binary, ids binary, cells binary")


def unpack(block: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rows = np.frombuffer(block["rows"], np.int64)
    return rows, np.frombuffer(block["ids"], np.int64), np.frombuffer(block["cells"], np.int64).reshape(len(rows), -1)


def search(pairs, k: int):
    """The best of each block of vectors for each query of the block of queries beside it."""
    for batch in pairs:
        for pair in batch.to_pylist():
            rows, ids, values = unpack(pair["vectors"])
            q_rows, q_ids, queries = unpack(pair["queries"])
            width = max(values.shape[1], queries.shape[1])
            values, queries = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (values, queries))
            out = []
            # One more than k, as a query may find its own row.
            for i, near in enumerate(top_of_block(values, queries, k + 1)):
                near = near[rows[near] != q_rows[i]]
                scores = values[near] @ queries[i]
                best = np.lexsort((rows[near], ids[near], -scores))[:k]
                out.append((np.full(len(best), q_rows[i]), np.full(len(best), q_ids[i]), rows[near][best], ids[near][best], scores[best]))
            names = ("query_row", "query_id", "row", "vec_id", "score")
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out)], names=names)


def top_k(vectors: DataFrame, is_query, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` rows with the highest integer inner product for each row where ``is_query`` holds.

    ``vectors`` has ``vec_id, embedding``; components count as ``floor(scale * x)``. The result has
    ``query_id, rank`` (from 1), ``vec_id, score``; ties go to the smaller ``vec_id``. A query
    meets every row but its own, so a repeated row finds its twin, and repeated queries are answered
    each. Vectors that are null or hold null or non-finite components take no part, nor do
    rows with a null ``vec_id``; shorter vectors count as filled up with zeros.
    """
    usable = vectors.where("vec_id is not null and embedding is not null")
    rows = saved(
        usable.select(
            F.monotonically_increasing_id().alias("row"),
            F.col("vec_id").cast("long").alias("vec_id"),
            F.col("embedding").alias("vector"),
            is_query.alias("asks"),
        ),
        "vectors",
    )
    asking = rows.where("asks")
    groups = max(1, -(-asking.count() // QUERIES_PER_BLOCK))
    # Vectors move once. Queries are few beside them, so these are copied to every part.
    parts = max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // VECTORS_PER_PART))
    packed = lambda name: F.struct("rows", "ids", "cells").alias(name)
    held = blocks(rows, scale).select(packed("vectors"), F.pmod(F.xxhash64("rows"), F.lit(parts)).cast("int").alias("part"))
    asked = blocks(asking.repartition(groups, "row"), scale)
    asked = asked.select(packed("queries"), F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    found = held.repartition(parts, "part").join(asked, "part").select("vectors", "queries").mapInArrow(
        lambda pairs: search(pairs, k), "query_row long, query_id long, row long, vec_id long, score long"
    )
    best = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id", "row")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
