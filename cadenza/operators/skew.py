"""Joins that spread hot keys of their large side over several tasks.

Adaptive execution splits skewed join partitions by their shuffle size in bytes, but a
partition filled with one repeated title compresses to little and is not seen as skewed,
while its task still joins every row. ``spread_hot_keys`` finds the hot keys by counting
rows, which partial aggregation does cheaply: a key is hot when it holds more rows than one
task's fair share (total rows / partitions), so fewer than ``partitions`` keys can be hot and
the hot-key table has a proven size bound for a broadcast. Rows of a hot key get one of
``ceil(rows / fair share)`` salt values from a hash of the whole row (deterministic, so a
recomputed task salts the same way); the other side repeats its rows of that key once per
salt value. Rows with a null key match nothing and are spread over all partitions.
The join result is exactly that of the unsalted join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SALT = "_salt"
SALTS = "_salts"


def hot_keys(df: DataFrame, keys: list[Column], partitions: int) -> DataFrame:
    """(key columns as _k0.., _salts) for keys holding more than total / partitions rows.

    A first pass finds every key that may be so frequent, a second one counts these. Neither moves other keys.
    """
    names = [f"_k{i}" for i in range(len(keys))]
    rows = df.select(*[k.alias(name) for k, name in zip(keys, names)], F.xxhash64(*keys).alias("_code"))
    often = rows.select("_code").freqItems(["_code"], max(1e-4, 0.5 / partitions)).first()[0]
    known = F.col("_code").isin(often)
    counts = rows.groupBy(known.alias("_known"), *[F.when(known, F.col(k)).alias(k) for k in names]).agg(F.count(F.lit(1)).alias("_n")).collect()
    share = max(1, sum(r["_n"] for r in counts) // partitions)
    hot = [(*[r[k] for k in names], min(-(-r["_n"] // share), partitions)) for r in counts if r["_known"] and r["_n"] > share]
    return df.sparkSession.createDataFrame(hot, T.StructType([*rows.select(*names).schema, T.StructField(SALTS, T.IntegerType())]))


def spread_hot_keys(
    big: DataFrame,
    small: DataFrame,
    big_keys: list[Column],
    small_keys: list[Column],
    condition: Column,
    how: str,
    partitions: int | None = None,
) -> DataFrame:
    """``big.join(small, condition, how)`` with the hot keys of ``big`` spread over several tasks.

    ``condition`` must be the equality of ``big_keys`` and ``small_keys``; the salt equality is
    added to it. ``how`` is 'inner', 'left', 'left_semi' or 'left_anti' (big on the left).
    """
    n = partitions or int(big.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    hot = F.broadcast(hot_keys(big, big_keys, n))
    k = [f"_k{i}" for i in range(len(big_keys))]

    b = big.select("*", *[c.alias(f"_b{i}") for i, c in enumerate(big_keys)])
    b = b.join(hot, [F.col(f"_b{i}") == hot[k[i]] for i in range(len(k))], "left")
    row_hash = F.xxhash64(*[F.col(c) for c in big.columns])
    null_key = F.lit(False)
    for i in range(len(k)):
        null_key = null_key | F.col(f"_b{i}").isNull()
    salt = F.when(null_key, F.pmod(row_hash, F.lit(n))).otherwise(
        F.pmod(row_hash, F.coalesce(F.col(SALTS), F.lit(1)))
    )
    b = b.select(*big.columns, salt.cast("int").alias(SALT))

    s = small.select("*", *[c.alias(f"_s{i}") for i, c in enumerate(small_keys)])
    s = s.join(hot, [F.col(f"_s{i}") == hot[k[i]] for i in range(len(k))], "left")
    s = s.select(*small.columns, F.explode(F.sequence(F.lit(0), F.coalesce(F.col(SALTS), F.lit(1)) - 1)).alias("_small_salt"))

    joined = b.join(s, condition & (F.col(SALT) == F.col("_small_salt")), how)
    return joined.drop(SALT, "_small_salt")


def skew_safe_join(
    big: DataFrame,
    small: DataFrame,
    big_keys: list[Column],
    small_keys: list[Column],
    condition: Column,
    how: str,
    max_broadcast_rows: int,
    partitions: int | None = None,
) -> DataFrame:
    """Join a large side to a side counted against ``max_broadcast_rows``.

    Within the bound the small side is broadcast and the large side never moves, so no key can
    be skewed; beyond it, the hot keys of the large side are spread (``spread_hot_keys``).
    """
    if small.limit(max_broadcast_rows + 1).count() <= max_broadcast_rows:
        return big.join(F.broadcast(small), condition, how)
    return spread_hot_keys(big, small, big_keys, small_keys, condition, how, partitions)


def join_dimension(facts: DataFrame, dimension: DataFrame, key: str, max_broadcast_rows: int) -> DataFrame:
    """``facts.join(dimension, key)`` that stays balanced when one key holds a large share of the facts."""
    other = dimension.withColumnRenamed(key, "_key")
    joined = skew_safe_join(
        facts, other, [F.col(key)], [F.col("_key")], F.col(key) == F.col("_key"), "inner", max_broadcast_rows
    )
    return joined.select(key, *[c for c in facts.columns + dimension.columns if c != key])
