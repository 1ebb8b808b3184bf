"""Ordered scans within groups that stay balanced when one group holds a large share of rows.

A window partitioned by user puts all of a user's rows into one task; one very active user
then bounds the whole job. ``scan_groups`` instead range-partitions the rows on
(group, order) columns, so a large group is cut into consecutive slices held by different
tasks, and sorts each slice. The sorted rows are checkpointed to the shared checkpoint folder,
which fixes the partitioning for the two passes below and cuts the lineage.

1. A small aggregate summarises each partition: its first group, its last group, and for the
   last group the row count, the running sums and the values of its last row. It holds one
   row per partition, so fetching it is bounded by the partition count.
2. Walking those summaries in partition order gives, for every partition, what its first group
   carried in from earlier partitions (previous row, rows so far, sums so far).
3. Each partition is then scanned in Arrow batches with pandas, starting from that carry: the
   previous row's values, the 0-based position in the group and inclusive running sums.

The result equals a window ``partitionBy(group).orderBy(order)`` with ``lag`` and running sums,
for any partitioning. Rows equal on (group, order) are ordered by the carry columns, so the result
does not depend on how ties arrive.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.shipping import ship

ship(__name__)

PID = "_scan_pid"


def _null_safe_equal(a: pd.DataFrame, b: pd.DataFrame) -> np.ndarray:
    eq = np.ones(len(a), dtype=bool)
    for c in a.columns:
        x, y = a[c], b[c]
        eq &= ((x == y) | (x.isna() & y.isna())).to_numpy(dtype=bool)
    return eq


def _carry_in(summaries: list, group: list[str], carry: list[str], sums: list[str]) -> dict[int, dict]:
    """Per partition id, what its first group carries in from earlier partitions."""
    out: dict[int, dict] = {}
    running = None
    for s in sorted(summaries, key=lambda r: r[PID]):
        first = tuple(s["first_group"][g] for g in group)
        if running is not None and running["group"] == first:
            out[s[PID]] = dict(running)
        last = s["last"]
        seg = {
            "group": tuple(last[g] for g in group),
            "rows": int(last["_rows"]),
            "sums": [last[f"_sum_{c}"] or 0 for c in sums],
            "prev": [last[f"_last_{c}"] for c in carry],
        }
        if s["groups"] == 1 and running is not None and running["group"] == seg["group"]:
            seg["rows"] += running["rows"]
            seg["sums"] = [a + b for a, b in zip(seg["sums"], running["sums"])]
        running = seg
    return out


def scan_groups(
    df: DataFrame,
    group: list[str],
    order: list[str],
    carry: list[str] = (),
    sums: list[str] = (),
    partitions: int | None = None,
) -> DataFrame:
    """``df`` plus ``prev_<c>`` for each carry column, ``pos`` (0-based position in the group)
    and ``cum_<s>`` (inclusive running sum) for each sum column."""
    spark = df.sparkSession
    group, order, carry, sums = list(group), list(order), list(carry), list(sums)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    keyed = (
        df.repartitionByRange(n, *group, *order)
        .sortWithinPartitions(*group, *order, *carry)
        .withColumn(PID, F.spark_partition_id())
        .checkpoint(eager=True)
    )

    # 1. One summary row per partition.
    seg = keyed.groupBy(PID, *group).agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.sum(c).alias(f"_sum_{c}") for c in sums],
        F.max(F.struct(*order, *[F.col(c).alias(f"_last_{c}") for c in carry])).alias("_lastrow"),
    )
    seg = seg.select(PID, *group, "_rows", *[f"_sum_{c}" for c in sums], "_lastrow.*")
    per_part = seg.groupBy(PID).agg(
        F.count(F.lit(1)).alias("groups"),
        F.min(F.struct(*group)).alias("first_group"),
        F.max(F.struct(*group, "_rows", *[f"_sum_{c}" for c in sums], *[f"_last_{c}" for c in carry])).alias("last"),
    )
    summaries = [r.asDict(recursive=True) for r in per_part.limit(n + 1).collect()]
    carried = _carry_in(summaries, group, carry, sums)

    fields = list(keyed.schema.fields)
    extra = [T.StructField(f"prev_{c}", keyed.schema[c].dataType, True) for c in carry]
    extra.append(T.StructField("pos", T.LongType(), False))
    extra += [T.StructField(f"cum_{c}", T.DoubleType(), True) for c in sums]
    out_schema = T.StructType(fields + extra)
    integral = {
        c for c in carry if isinstance(keyed.schema[c].dataType, (T.LongType, T.IntegerType, T.ShortType, T.ByteType))
    }

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state = None
        for pdf in batches:
            if pdf.empty:
                continue
            if state is None:
                state = carried.get(int(pdf[PID].iloc[0]))
            keys = pdf[group]
            prev_keys = keys.shift(1)
            new_group = ~_null_safe_equal(keys, prev_keys)
            new_group[0] = True
            gid = np.cumsum(new_group)
            pos = pd.Series(np.arange(len(pdf)), index=pdf.index) - pd.Series(np.arange(len(pdf)), index=pdf.index).groupby(gid).transform("min")
            cont = False
            if state is not None:
                first_key = tuple(None if pd.isna(v) else v for v in keys.iloc[0].tolist())
                state_key = tuple(None if (v is None or (isinstance(v, float) and np.isnan(v))) else v for v in state["group"])
                cont = first_key == state_key
            first_seg = gid == 1
            for i, c in enumerate(carry):
                col = pdf[c]
                if c in integral:
                    col = col.astype("Int64")
                prev = col.shift(1)
                prev = prev.mask(pd.Series(new_group, index=prev.index))
                if cont:
                    prev.iloc[0] = state["prev"][i]
                pdf[f"prev_{c}"] = prev
            if cont:
                pos = pos + np.where(first_seg, state["rows"], 0)
            pdf["pos"] = pos.astype("int64")
            for i, c in enumerate(sums):
                cs = pd.to_numeric(pdf[c], errors="coerce").fillna(0).astype(float).groupby(gid).cumsum()
                if cont:
                    cs = cs + np.where(first_seg, float(state["sums"][i]), 0.0)
                pdf[f"cum_{c}"] = cs
            last = pdf.iloc[-1]
            state = {
                "group": tuple(last[g] for g in group),
                "rows": int(last["pos"]) + 1,
                "sums": [float(last[f"cum_{c}"]) for c in sums],
                "prev": [last[c] for c in carry],
            }
            yield pdf
    return keyed.mapInPandas(scan, out_schema).drop(PID)
