"""Whole-row operators: distinct rows, repeated rows and generated ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Rows distinct on all (or the given) columns; nulls compare equal. Partial aggregation
    collapses repeats inside each task before the shuffle, so a hot value costs one row per task."""
    return (df.select(*cols) if cols else df).distinct()


# Rows that a task compares at once; a wide log row takes about 1 kB of its memory.
ROWS_PER_TASK = 250_000


def copies_together(df: DataFrame) -> DataFrame:
    """The rows of a table with equal ones in one task, and more tasks for more rows."""
    least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(least, -(-df.count() // ROWS_PER_TASK)), *df.columns)


def distinct_records(df: DataFrame) -> DataFrame:
    """Distinct rows of a table that holds few repeats, nulls equal.

    Rows move to their copies first: looking for repeats before would hold a task's whole input in memory for little gain.
    """
    return copies_together(df).distinct()


def repeated_rows(df: DataFrame, count_col: str = "copies") -> DataFrame:
    """One row per group of equal rows that occurs at least twice, with its size. Rows move to their copies first."""
    return copies_together(df).groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_col)).where(F.col(count_col) > 1)


def with_unique_id(df: DataFrame, name: str, base: int = 0) -> DataFrame:
    """Add a unique bigint id above ``base``.

    Ids come from the partition index and the row position inside it, so no data moves and
    no task holds more than its own rows; values are unique but not dense.
    """
    return df.withColumn(name, F.lit(base).cast("bigint") + F.monotonically_increasing_id())
