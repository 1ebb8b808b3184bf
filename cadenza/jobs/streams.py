"""Streaming jobs over the raw tables, run until the available input is drained.

Each reads its table as a file stream, lands micro-batches under ``root`` (or a fresh folder below the
session's ``spark.checkpoint.dir``), progress included, so a restart with the same ``root`` resumes, and returns the
answer computed from what the stream wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadenza.jobs.landing import path_list
from cadenza.jobs.warehouse import staging_songs
from cadenza.plans.quality import table_counts
from cadenza.session import new_folder
from cadenza.streaming import log_streams as S


def table_glob(data_dir: str, name: str) -> str:
    """A stream source path for one raw table, whether it is one Parquet file or a folder."""
    return f"{data_dir.rstrip('/')}/{{{name}.parquet}}"


def stream_songplays(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Play facts appended per micro-batch from the log read as a stream."""
    t = S.songplays_stream(spark, table_glob(data_dir, "listen_log"), staging_songs(spark, data_dir), root or new_folder(spark, "stream_songplays"))
    return t.rows()


def stream_star_tables(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """All five star tables kept current from the log stream; returns their row counts."""
    t = S.star_tables_stream(spark, table_glob(data_dir, "listen_log"), staging_songs(spark, data_dir), root or new_folder(spark, "stream_star"))
    return table_counts({n: t[n].rows() for n in ("songplays", "users", "songs", "artists", "time")})


def stream_hourly_plays(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Plays and distinct listeners per UTC hour from the log read as a stream."""
    return S.hourly_plays_result(S.hourly_plays_stream(spark, table_glob(data_dir, "listen_log"), root or new_folder(spark, "stream_hourly")))


def stream_session_windows(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Sessions cut by 30 minutes of inactivity, from the log read as a stream."""
    return S.session_windows_result(S.activity_stream(spark, table_glob(data_dir, "listen_log"), root or new_folder(spark, "stream_sessions")))


def stream_play_counts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Running play counts per song and artist from the log read as a stream."""
    return S.play_counts_result(S.play_counts_stream(spark, table_glob(data_dir, "listen_log"), root or new_folder(spark, "stream_counts")))


def stream_dedup_log(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Each distinct log row passed once from the log read as a stream."""
    return S.dedup_stream(spark, table_glob(data_dir, "listen_log"), root or new_folder(spark, "stream_dedup")).rows()


def stream_daily_active_users(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Daily active and listening users kept current from the log read as a stream."""
    return S.daily_users_result(S.daily_users_stream(spark, table_glob(data_dir, "listen_log"), root or new_folder(spark, "stream_daily")))


def stream_landing_ingest(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Landed log lines ingested as they arrive, skipping lines that land again unchanged."""
    t = S.landing_ingest_stream(spark, table_glob(data_dir, "landing_files"), path_list(spark, data_dir), root or new_folder(spark, "stream_landing"))
    return t["staging_events"].rows()
