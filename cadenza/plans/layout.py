"""Publishing the star tables with a physical layout for joins and range scans.

* songplays is bucketed by user_id and sorted on start_time inside each file, so grouping or
  joining on the user needs no shuffle and time-range filters skip row groups by their min/max
  statistics; a bucket with a very active user is written by several tasks, each a range of time;
* songs is bucketed by artist_id and sorted on song_id;
* users, artists and time are range-partitioned and sorted on their keys, so key lookups and
  range filters read few files.

Small dimensions are joined to the fact table by broadcast, which never moves the fact rows, after counting them
against ``BROADCAST_MAX_ROWS``; larger ones by a join that spreads hot keys (``operators.skew.join_dimension``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.schemas import ALL_TABLES

# Rows of a dimension that may be copied to every task of a join.
BROADCAST_MAX_ROWS = 2_000_000


def default_buckets(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def publish_table(spark: SparkSession, name: str, df: DataFrame, root: str, database: str, buckets: int) -> str:
    """Write one star table with its layout as a catalog table; returns its qualified name."""
    spec = ALL_TABLES[name]
    fq = f"`{database}`.`{name}`"
    rows = df.select(*spec.columns)
    if spec.cluster_by:
        # In order of bucket and sort column, so a large bucket is cut into ranges and a task writes few files.
        writer_df = rows.repartitionByRange(buckets, F.pmod(F.hash(spec.cluster_by), F.lit(buckets)), spec.sort_by)
    else:
        writer_df = rows.repartitionByRange(spec.sort_by).sortWithinPartitions(spec.sort_by)
    w = writer_df.write.mode("overwrite").format("parquet").option("path", f"{root}/{name}")
    if spec.cluster_by:
        w = w.bucketBy(buckets, spec.cluster_by).sortBy(spec.sort_by)
    w.saveAsTable(fq)
    return fq


def publish_star(spark: SparkSession, tables: dict[str, DataFrame], root: str, database: str, buckets: int | None = None) -> DataFrame:
    """Publish every table in ``tables``; returns (table_name, row_count) read back."""
    from cadenza.plans.quality import table_counts

    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{root}/_catalog'")
    n = buckets or default_buckets(spark)
    names = {name: publish_table(spark, name, df, root, database, n) for name, df in tables.items()}
    return table_counts({name: spark.table(fq) for name, fq in names.items()})

