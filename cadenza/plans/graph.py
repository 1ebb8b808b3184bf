"""PageRank over a weighted directed graph, as iterated DataFrame joins.

Each iteration joins the current ranks to the out-edges (weights normalised per source),
sums the contributions per destination, spreads the rank of vertices without out-edges evenly
and adds the teleport term. The vertex and edge sets are bounded by the catalog (artists and
the artist pairs that follow each other), not by the log. Lineage is cut with ``checkpoint``
every few iterations, and iteration stops when the L1 change falls below ``tol``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.operators.factors import whole_ids
from cadenza.session import kept

# Vertices (two numbers each) that may be copied to every task.
VERTICES_BROADCAST_MAX_ROWS = 4_000_000


def pagerank(edges: DataFrame, vertices: DataFrame | None = None, damping: float = 0.85, tol: float = 1e-10, max_iter: int = 200) -> DataFrame:
    """edges: (src, dst, weight). Returns (vertex, rank) over every vertex on an edge and all in the one column of ``vertices``.

    Each step is checkpointed, since it uses the ranks before it twice. Fails if the ranks still move by
    ``tol`` or more after ``max_iter`` steps.
    """
    on_edges = edges.select(F.col("src").alias("v")).union(edges.select(F.col("dst").alias("v")))
    vertices = (on_edges if vertices is None else on_edges.union(vertices)).distinct().checkpoint()
    n = vertices.count()
    if n == 0:
        return vertices.select(F.col("v").alias("vertex"), F.lit(0.0).alias("rank"))
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("w_out"))
    has_out = out_w.select(F.col("src").alias("v"), F.lit(True).alias("has_out"))
    # Vertices go by numbers until the end.
    names = whole_ids(vertices, "v", "id").join(has_out, "v", "left").checkpoint()
    number = lambda x: names.select(F.col("v").alias(x), F.col("id").alias(f"{x}_id"))
    norm = edges.join(out_w, "src").join(number("src"), "src").join(number("dst"), "dst")
    # With all edges into a vertex in one task, each step moves one number per vertex.
    norm = kept(norm.select(F.col("src_id").alias("src"), F.col("dst_id").alias("dst"), (F.col("weight") / F.col("w_out")).alias("p")).repartition("dst"), "edges")
    ranks = names.select(F.col("id").alias("v"), F.lit(1.0 / n).alias("r"), "has_out").checkpoint()
    few = n <= VERTICES_BROADCAST_MAX_ROWS
    for _ in range(max_iter):
        # Rank held by vertices without out-edges, spread over all vertices (one number).
        d = ranks.where(F.col("has_out").isNull()).agg(F.sum("r")).collect()[0][0] or 0.0
        known = ranks.select("v", "r")
        contrib = norm.join(F.broadcast(known) if few else known, F.col("v") == norm.src).groupBy(F.col("dst").alias("v")).agg(F.sum(F.col("r") * F.col("p")).alias("c"))
        nxt = (
            ranks.select("v", "has_out", F.col("r").alias("old"))
            .join(contrib, "v", "left")
            .select(
                "v", "has_out", "old",
                (F.lit((1 - damping) / n) + F.lit(damping) * (F.coalesce(F.col("c"), F.lit(0.0)) + F.lit(d / n))).alias("r"),
            )
        )
        nxt = nxt.checkpoint()
        delta = nxt.agg(F.sum(F.abs(F.col("r") - F.col("old")))).collect()[0][0]
        ranks = nxt.select("v", "r", "has_out")
        if delta < tol:
            break
    else:
        raise RuntimeError(f"ranks still moved by {delta} after {max_iter} steps")
    return ranks.join(names.select("id", F.col("v").alias("vertex")), F.col("v") == F.col("id")).select("vertex", F.col("r").alias("rank"))
