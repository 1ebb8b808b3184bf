"""Readers for the raw input tables.

An input folder holds one Parquet dataset per table, named ``<table>.parquet``. Every read
passes the declared schema, so a missing or retyped column fails the read instead of being
inferred, and Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadenza.schemas import RAW


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One raw table with its declared schema."""
    return spark.read.schema(RAW[name]).parquet(table_path(data_dir, name))


def listen_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listen_log")


def song_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "song_catalog")


def landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landing_files")


def json_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "json_paths")
