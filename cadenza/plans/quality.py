"""Data checks of the load: table counts, declared constraints, repeated keys, fact-dimension
integrity and re-delivered log rows.

Spark does not enforce NOT NULL, PRIMARY KEY or the byte width of text columns on Parquet
tables, so these checks state them as aggregates: each is a single scan per table with partial
aggregation. Writes into warehouse tables enforce the same constraints while they write
(``cadenza.sources.tables``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.functions.text import utf8_bytes
from cadenza.schemas import MAX_TEXT_BYTES, TableSpec
from cadenza.session import kept


def union_all(dfs: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), dfs)


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) for each named table; an empty table gives 0."""
    return union_all(
        [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count") for n, df in tables.items()]
    )


def constraint_counts(df: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per column of ``spec``: nulls, over-width text values and whether they block the write.

    All columns are checked in one aggregate over the table, then unpivoted.
    """
    aggs = []
    for f in spec.schema.fields:
        c = F.col(f.name)
        aggs.append(F.count_if(c.isNull()).alias(f"n_{f.name}"))
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.count_if(utf8_bytes(c) > MAX_TEXT_BYTES).alias(f"o_{f.name}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"o_{f.name}"))
    wide = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.col(f"n_{f.name}").alias("null_count"),
                F.col(f"o_{f.name}").alias("over_length_count"),
                F.lit(f.name in spec.not_null).alias("not_null"),
            )
            for f in spec.schema.fields
        ]
    )
    long = wide.select(F.explode(rows).alias("r")).select("r.*")
    return long.select(
        F.lit(spec.name).alias("table_name"),
        "column_name",
        F.col("null_count").cast("bigint").alias("null_count"),
        F.col("over_length_count").cast("bigint").alias("over_length_count"),
        ((F.col("over_length_count") > 0) | (F.col("not_null") & (F.col("null_count") > 0))).alias("blocking"),
    )


def _key_text(df: DataFrame, key: str) -> F.Column:
    t = df.schema[key].dataType
    if isinstance(t, (T.TimestampNTZType, T.TimestampType)):
        return F.date_format(F.col(key), "yyyy-MM-dd HH:mm:ss")
    return F.col(key).cast("string")


def repeated_keys(tables: dict[str, DataFrame], keys: dict[str, str]) -> DataFrame:
    """(table_name, key_value, row_count) for every declared key value held by several rows."""
    parts = []
    for name, df in tables.items():
        k = keys[name]
        g = df.groupBy(k).agg(F.count(F.lit(1)).alias("row_count")).where(F.col("row_count") > 1)
        parts.append(g.select(F.lit(name).alias("table_name"), _key_text(g, k).alias("key_value"), "row_count"))
    return union_all(parts)


def star_integrity(songplays: DataFrame, users: DataFrame, songs: DataFrame, artists: DataFrame, time: DataFrame) -> DataFrame:
    """(relation, fact_rows, orphans): fact references absent from their dimension.

    Facts are counted per referenced value first; only those counts meet the distinct dimension
    keys, so the join carries one row per value on both sides.
    """
    checks = [
        ("time", "start_time", time),
        ("users", "user_id", users),
        ("songs", "song_id", songs),
        ("artists", "artist_id", artists),
    ]
    songplays = kept(songplays.select(*[col for _, col, _ in checks]), "facts")
    parts = []
    for rel, col, dim in checks:
        refs = songplays.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
        keys = dim.select(col).distinct().withColumn("_found", F.lit(True))
        j = refs.join(keys, col, "left")
        parts.append(
            j.agg(
                F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("fact_rows"),
                F.coalesce(F.sum(F.when(F.col("_found").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("orphans"),
            ).select(F.lit(rel).alias("relation"), "fact_rows", "orphans")
        )
    return union_all(parts)
