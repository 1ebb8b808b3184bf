"""Top-k by a measure.

Sort and limit always come together, so Catalyst plans a TakeOrderedAndProject: every task
keeps its own k best rows and only those reach the final merge. Ties are broken by the group
key, ascending, and nulls are placed explicitly (first in both orders) so results are stable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def top_k(df: DataFrame, measure: str, key: str, k: int = 5) -> DataFrame:
    return df.orderBy(F.col(measure).desc_nulls_first(), F.col(key).asc_nulls_first()).limit(k)


def top_k_per_group(df: DataFrame, group: str, measure: str, key: str, k: int = 5) -> DataFrame:
    """Rank rows within each group and keep ranks 1..k (rank is unique within the group).

    The input holds one row per (group, key) already aggregated, so a group is bounded by the
    number of distinct keys; Spark's window group-limit pushes the rank filter below the sort.
    """
    from pyspark.sql import Window

    w = Window.partitionBy(group).orderBy(F.col(measure).desc_nulls_first(), F.col(key).asc_nulls_first())
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
