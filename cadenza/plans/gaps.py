"""Log events that were lost on the way, seen as gaps in the numbering of each session's events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions.calendar import epoch_ms_to_start_time
from cadenza.operators.later import with_next_later

SESSION = ["userId", "sessionId"]


def missing_events(events: DataFrame) -> DataFrame:
    """One row per longest run of numbers that no event of a session carries, with the times on both sides.

    Sessions count from 0; what was lost after a session's last event can't be seen. Events without a user, session
    or number are ignored, and so are negative numbers. Long sessions are searched in blocks of numbers.
    """
    numbered = events.where("userId is not null and sessionId is not null and itemInSession >= 0")
    held = numbered.groupBy(*SESSION, F.col("itemInSession").alias("item")).agg(F.max("ts").alias("latest"), F.min("ts").alias("earliest"))
    # Each session begins behind number -1, which no event holds.
    begin = held.select(*SESSION).distinct().select(*SESSION, F.lit(-1).alias("item"), F.lit(None).cast("long").alias("latest"))
    after = with_next_later(held.select(*SESSION, "item", "latest").unionByName(begin), SESSION, "item", "next", block=4096)
    gaps = after.where("next > item + 1")
    ends = held.select(*SESSION, F.col("item").alias("next"), "earliest")
    return gaps.join(ends, [*SESSION, "next"]).select(
        F.col("userId").alias("user_id"),
        F.col("sessionId").alias("session_id"),
        (F.col("item") + 1).alias("first_missing"),
        (F.col("next") - 1).alias("last_missing"),
        (F.col("next") - F.col("item") - 1).cast("long").alias("missing"),
        epoch_ms_to_start_time("latest").alias("lost_after"),
        epoch_ms_to_start_time("earliest").alias("lost_before"),
    )
