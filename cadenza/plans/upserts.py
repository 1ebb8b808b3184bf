"""Keyed merges: current user attributes from the log, and the latest landed song records.

Each merge keeps a state table whose columns are combined with associative, commutative
aggregates (max of an ordering struct, min and max times, a set of distinct versions). Merging
a batch is a union with the current state and one aggregation per key, so merging batches in
any order, or all at once, gives the same table. The state is rewritten as a new version
folder on each merge, because Spark cannot overwrite a Parquet table it is reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions.calendar import epoch_ms_to_start_time
from cadenza.plans.activity import real_user

USER_STATE = "user_id string, latest struct<ts:bigint,level:string,first_name:string,last_name:string,gender:string>, first_ts bigint, last_ts bigint"


def user_state(events: DataFrame) -> DataFrame:
    """Per real user: the attributes of the latest event (ties: greatest level, first name, last
    name, gender, nulls lowest) and the first and last event times."""
    return events.where(real_user()).groupBy(F.col("userId").alias("user_id")).agg(
        F.max(
            F.struct(
                F.col("ts").alias("ts"), F.col("level").alias("level"), F.col("firstName").alias("first_name"),
                F.col("lastName").alias("last_name"), F.col("gender").alias("gender"),
            )
        ).alias("latest"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def merge_user_state(current: DataFrame, batch: DataFrame) -> DataFrame:
    both = current.unionByName(batch)
    return both.groupBy("user_id").agg(
        F.max("latest").alias("latest"), F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")
    )


def users_view(state: DataFrame) -> DataFrame:
    return state.select(
        "user_id",
        F.col("latest.first_name").alias("first_name"),
        F.col("latest.last_name").alias("last_name"),
        F.col("latest.gender").alias("gender"),
        F.col("latest.level").alias("level"),
        epoch_ms_to_start_time("first_ts").alias("first_seen"),
        epoch_ms_to_start_time("last_ts").alias("last_seen"),
    )


SONG_COLS = ("title", "artist_id", "year", "duration")


def song_records(accepted_songs: DataFrame) -> DataFrame:
    """Accepted song records with arrived_at and line_id, to the (latest, versions) state."""
    rec = accepted_songs.where(F.col("song_id").isNotNull())
    latest = rec.groupBy("song_id").agg(
        F.max(F.struct("arrived_at", "line_id", *SONG_COLS)).alias("latest")
    )
    versions = rec.select("song_id", *SONG_COLS).distinct()
    return latest, versions


def merge_songs(current: tuple[DataFrame, DataFrame], batch: tuple[DataFrame, DataFrame]) -> tuple[DataFrame, DataFrame]:
    latest = current[0].unionByName(batch[0]).groupBy("song_id").agg(F.max("latest").alias("latest"))
    versions = current[1].unionByName(batch[1]).distinct()
    return latest, versions


def songs_view(state: tuple[DataFrame, DataFrame]) -> DataFrame:
    latest, versions = state
    counts = versions.groupBy("song_id").agg(F.count(F.lit(1)).alias("versions"))
    return latest.join(counts, "song_id").select(
        "song_id",
        *[F.col(f"latest.{c}").alias(c) for c in SONG_COLS],
        F.col("latest.arrived_at").alias("updated_at"),
        "versions",
    )
