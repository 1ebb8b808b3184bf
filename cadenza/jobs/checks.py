"""Validation jobs over the raw log and catalog: counts, constraints, keys, integrity, repeats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadenza.jobs.warehouse import staging_events, staging_songs
from cadenza.operators.rows import distinct_records, repeated_rows
from cadenza.plans import quality as Q
from cadenza.plans import star
from cadenza.schemas import STAGING_EVENTS, STAGING_SONGS, STAR
from cadenza.sources import raw


def _star(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return star.build_star(staging_events(spark, data_dir), staging_songs(spark, data_dir))


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the two staging and five star tables built from the log and catalog."""
    tables = {"staging_events": staging_events(spark, data_dir), "staging_songs": staging_songs(spark, data_dir)}
    tables.update(_star(spark, data_dir))
    return Q.table_counts(tables)


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls and over-width text values per staging column, and whether they block the staging write."""
    return Q.constraint_counts(raw.listen_log(spark, data_dir), STAGING_EVENTS).unionByName(
        Q.constraint_counts(raw.song_catalog(spark, data_dir), STAGING_SONGS)
    )


def check_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared keys of the built star tables that repeat, with their row counts."""
    return Q.repeated_keys(_star(spark, data_dir), {t.name: t.key for t in STAR})


def check_star_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact references (times, users, songs, artists) missing from their dimension."""
    t = _star(spark, data_dir)
    return Q.star_integrity(t["songplays"], t["users"], t["songs"], t["artists"], t["time"])


def duplicate_log_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rows delivered more than once, equal in every column, with their copy count."""
    return repeated_rows(raw.listen_log(spark, data_dir), "copies")


def dedup_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct log row once (not written)."""
    return distinct_records(raw.listen_log(spark, data_dir))
