"""The load job: landed files to staging to the star schema, with its restart and append rules.

``run_etl`` reads the latest landing of every log and song file, types and validates the lines
into the two staging tables (rejected lines go to the quarantine), then builds the five star
tables from the written staging tables and reports the row counts. Reading the star inputs
back from the written staging tables cuts the lineage: a lost executor recomputes from Parquet,
not from the JSON parse.

Every step writes one table and then records itself in the warehouse's progress table. A run
restarted with the same ``run_id`` and ``resume=True`` skips the recorded steps and redoes the
rest. A redone step replaces what the run wrote before, also with ``mode='append'``, so rows left by a
stop between a write and its record are never doubled. With ``mode='append'`` every new run adds its
rows, which reproduces loading twice without a reset.
"""

from __future__ import annotations

import datetime
import uuid
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.plans import star
from cadenza.schemas import LANDING_FILES, STAGING_EVENTS, STAGING_SONGS
from cadenza.session import new_folder
from cadenza.sources import landing as L
from cadenza.sources.json_files import json_lines
from cadenza.sources.tables import Warehouse

STEPS = ("staging_events", "staging_songs", "quarantine", "songplays", "users", "songs", "artists", "time")
NULL_USER = "null_user_id"

_PROGRESS = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("step", T.StringType()),
        T.StructField("finished_at", T.TimestampType()),
    ]
)


class StopRequested(Exception):
    """Raised after a step when a run is asked to stop there (used to exercise restarts)."""


def progress_path(wh: Warehouse) -> str:
    return f"{wh.root}/_progress"


def finished_steps(wh: Warehouse, run_id: str) -> set[str]:
    """Steps of ``run_id`` recorded as finished (a handful of rows per run)."""
    try:
        df = wh.spark.read.schema(_PROGRESS).parquet(progress_path(wh))
    except Exception as e:  # no progress recorded yet
        if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
            return set()
        raise
    rows = df.where(F.col("run_id") == run_id).select("step").distinct().limit(len(STEPS) + 1).collect()
    return {r.step for r in rows}


def record_step(wh: Warehouse, run_id: str, step: str) -> None:
    now = datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None)
    wh.spark.createDataFrame([(run_id, step, now)], _PROGRESS).coalesce(1).write.mode("append").parquet(progress_path(wh))


def next_songplay_id(wh: Warehouse) -> int:
    """One above the largest id already in songplays (0 when empty)."""
    top = wh.read("songplays").agg(F.max("songplay_id").alias("m")).collect()[0].m
    return 0 if top is None else int(top) + 1


def null_user_plays(parsed_log: DataFrame) -> DataFrame:
    """Accepted play lines without a user id: songplays cannot hold them, so they are quarantined."""
    return parsed_log.where(
        F.col("reason").isNull() & (F.col("page") == F.lit(star.PLAY_PAGE)) & F.col("userId").isNull()
    ).select(*L.LINE_COLUMNS, F.lit(NULL_USER).alias("reason"))


def run_etl(
    wh: Warehouse,
    landing: DataFrame,
    json_paths: DataFrame,
    mode: str = "overwrite",
    run_id: str | None = None,
    resume: bool = False,
    stop_after: str | None = None,
    on_error: str = "raise",
) -> DataFrame:
    """Load landed files into the warehouse; returns (table_name, row_count) of the eight tables.

    ``on_error='continue'`` records a failed step and goes on with the next one; by default a
    failed read or write fails the job.
    """
    wh.create()
    done = finished_steps(wh, run_id) if run_id else set()
    run_id = run_id or uuid.uuid4().hex
    if done and not resume:
        if mode == "append":
            raise ValueError(f"run id {run_id!r} was used before: resume it, or append under another id")
        done = set()
    paths = L.read_path_list(json_paths, len(STAGING_EVENTS.columns))
    parsed_log = L.parse_log_lines(L.log_lines(landing), paths).persist(StorageLevel.MEMORY_AND_DISK)
    parsed_songs = L.parse_song_lines(L.song_lines(landing)).persist(StorageLevel.MEMORY_AND_DISK)

    def staged_events() -> DataFrame:
        return wh.read("staging_events")

    def staged_songs() -> DataFrame:
        return wh.read("staging_songs")

    builders: dict[str, Callable[[], DataFrame]] = {
        "staging_events": lambda: L.accepted(parsed_log, STAGING_EVENTS),
        "staging_songs": lambda: L.accepted(parsed_songs, STAGING_SONGS),
        "quarantine": lambda: L.rejected(parsed_log)
        .unionByName(L.rejected(parsed_songs))
        .unionByName(null_user_plays(parsed_log)),
        "songplays": lambda: star.build_songplays(
            staged_events().where(F.col("userId").isNotNull()),
            staged_songs(),
            id_base=next_songplay_id(wh) if mode == "append" else 0,
        ),
        "users": lambda: star.build_users(staged_events()),
        "songs": lambda: star.build_songs(staged_songs()),
        "artists": lambda: star.build_artists(staged_songs()),
        "time": lambda: star.build_time(staged_events()),
    }
    failed = []
    try:
        for step in STEPS:
            if step in done:
                continue
            try:
                wh.write(step, builders[step](), mode=mode, load=run_id)
            except Exception:
                if on_error != "continue":
                    raise
                failed.append(step)
                continue
            if stop_after == step:
                raise StopRequested(step)
            record_step(wh, run_id, step)
    finally:
        parsed_log.unpersist()
        parsed_songs.unpersist()
    counts = wh.counts(list(STEPS))
    if failed:
        counts = counts.withColumn("failed", F.col("table_name").isin(*failed))
    return counts


def load_window(
    wh: Warehouse,
    landing: DataFrame,
    json_paths: DataFrame,
    since=None,
    until=None,
) -> DataFrame:
    """Load only files that landed in (since, until] and append their plays to songplays.

    A path counts from its latest landing inside the window. Song documents of the window are
    appended to staging_songs first, so the window's plays are matched against every song
    staged so far. A window that is loaded again replaces its earlier rows. Returns the songplays
    rows of this window; the window is recorded in the warehouse's load log.
    """
    name = f"window {since} {until}"
    wh.create()
    window = L.in_window(landing, since, until)
    paths = L.read_path_list(json_paths, len(STAGING_EVENTS.columns))
    parsed_log = L.parse_log_lines(L.log_lines(window), paths).persist(StorageLevel.MEMORY_AND_DISK)
    parsed_songs = L.parse_song_lines(L.song_lines(window))
    try:
        wh.write("staging_songs", L.accepted(parsed_songs, STAGING_SONGS), mode="append", load=name)
        events = L.accepted(parsed_log, STAGING_EVENTS)
        wh.write("staging_events", events, mode="append", load=name)
        wh.write(
            "quarantine",
            L.rejected(parsed_log).unionByName(L.rejected(parsed_songs)).unionByName(null_user_plays(parsed_log)),
            mode="append",
            load=name,
        )
        base = next_songplay_id(wh)
        plays = star.build_songplays(events.where(F.col("userId").isNotNull()), wh.read("staging_songs"), id_base=base)
        wh.write("songplays", plays, mode="append", load=name)
    finally:
        parsed_log.unpersist()
    record_window(wh, since, until)
    return wh.read("songplays").where(F.col("songplay_id") >= F.lit(base))


def account_for_files(landing: DataFrame, quarantine: DataFrame) -> DataFrame:
    """One row per log or song file: its lines, and how many were blank, staged and rejected.

    ``quarantine`` holds the rejected lines of the load of ``landing``. Plays without a user id are staged
    too, so they count as staged.
    """
    log = L.under(L.LOG_PREFIX)
    files = (
        landing.where(log | L.under(L.SONG_PREFIX))
        .groupBy("path", F.when(log, "log").otherwise("song").alias("kind"))
        .agg(F.count("*").alias("lines"), F.count_if(F.when(log, L.is_blank()).otherwise(L.is_blank(False))).alias("blank"))
    )
    bad = quarantine.where(F.col("reason") != NULL_USER).groupBy("path").agg(F.count("*").alias("bad"))
    rejected = F.coalesce("bad", F.lit(0))
    return files.join(bad, "path", "left").select(
        "path", "kind", "lines", "blank", (F.col("lines") - F.col("blank") - rejected).alias("staged"), rejected.alias("rejected")
    )


def load_json_files(wh: Warehouse, folder: str, json_paths: DataFrame) -> DataFrame:
    """Load every file below ``folder`` into the warehouse and account for each file's lines."""
    # The load reads its lines several times; opening many small files takes far longer than reading one table.
    lines = new_folder(wh.spark, "json-lines")
    json_lines(wh.spark, folder).write.parquet(lines)
    landing = wh.spark.read.schema(LANDING_FILES).parquet(lines)
    run_etl(wh, landing, json_paths)
    return account_for_files(landing, wh.read("quarantine"))


_WINDOWS = T.StructType(
    [
        T.StructField("since", T.TimestampType()),
        T.StructField("until", T.TimestampType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)


def record_window(wh: Warehouse, since, until) -> None:
    now = datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None)
    wh.spark.createDataFrame([(since, until, now)], _WINDOWS).coalesce(1).write.mode("append").parquet(f"{wh.root}/_windows")
