"""The next strictly later time within a group, however long the group is.

A window over a whole group would put a busy one into a single task. Here times are made distinct first
and cut into blocks, so one task holds the times of one group in one block. What comes after a block is
the first time of the group's next block, found among one row per group and block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.session import kept

HOUR_MS = 3_600_000


def same_keys(columns: list[str], renamed: list[str]) -> Column:
    """Rows whose columns equal the renamed ones of another table, nulls included."""
    same = F.lit(True)
    for c, other in zip(columns, renamed):
        same = same & F.col(c).eqNullSafe(F.col(other))
    return same


def with_next_later(df: DataFrame, group: list[str], time: str, name: str, block: int = HOUR_MS) -> DataFrame:
    """``df`` with the smallest time of the row's ``group`` above its own as ``name``, or null if it is the last.

    Rows at one time share what follows. ``time`` is a whole number and ``block`` the span that one task looks at
    together. Nulls in ``group`` count as equal; rows without a time are left out.
    """
    df = kept(df, "times")
    start = F.col(time) - F.pmod(time, F.lit(block))
    times = df.where(F.col(time).isNotNull()).select(*group, time).distinct().withColumn("_block", start)
    firsts = times.groupBy(*group, "_block").agg(F.min(time).alias("_first"))
    after = F.lead("_first").over(Window.partitionBy(*group).orderBy("_block"))
    keys = [*group, "_block"]
    renamed = [f"_g{i}" for i in range(len(keys))]
    firsts = firsts.withColumn("_after", after).select(*[F.col(c).alias(r) for c, r in zip(keys, renamed)], "_after")
    times = times.withColumn("_inside", F.lead(time).over(Window.partitionBy(*keys).orderBy(time)))
    found = times.join(firsts, same_keys(keys, renamed))
    keys = [*group, time]
    found = found.select(*[F.col(c).alias(r) for c, r in zip(keys, renamed)], F.coalesce("_inside", "_after").alias(name))
    return df.join(found, same_keys(keys, renamed)).select(*df.columns, name)
