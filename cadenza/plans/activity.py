"""Listening analytics over the log: daily activity, sessions, pages, places, clients, errors,
retention, upgrades and cancellations.

A real listener is a userId that is neither null nor the guest id ''. Distinct-user counts are
taken in two levels: rows are first aggregated per (group, user), which partial aggregation
does inside each task, and users are then counted per group, so a very active user costs one
row per task and group rather than all of their events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions.calendar import epoch_ms_to_start_time, event_day, week_start
from cadenza.plans.star import PLAY_PAGE



def is_play() -> F.Column:
    return F.col("page") == F.lit(PLAY_PAGE)


def real_user(c: str = "userId") -> F.Column:
    return F.col(c).isNotNull() & (F.col(c) != F.lit(""))


def with_start(events: DataFrame) -> DataFrame:
    return events.withColumn("start_time", epoch_ms_to_start_time("ts"))


def daily_active_users(events: DataFrame) -> DataFrame:
    per_user = (
        with_start(events)
        .withColumn("day", event_day("start_time"))
        .groupBy("day", "userId")
        .agg(F.count(F.lit(1)).alias("events"), F.count_if(is_play()).alias("plays"))
    )
    return per_user.groupBy("day").agg(
        F.sum("events").cast("bigint").alias("events"),
        F.sum("plays").cast("bigint").alias("plays"),
        F.count_if(real_user()).alias("active_users"),
        F.count_if(real_user() & (F.col("plays") > 0)).alias("listeners"),
    )


def error_rate_daily(events: DataFrame) -> DataFrame:
    d = with_start(events).withColumn("day", event_day("start_time"))
    g = d.groupBy("day").agg(
        F.count(F.lit(1)).alias("events"), F.count_if(F.col("status") == 404).alias("errors")
    )
    return g.select("day", "events", "errors", (F.col("errors") / F.col("events")).alias("rate"))


def session_summary(events: DataFrame) -> DataFrame:
    """One row per (userId, sessionId), guests included."""
    from cadenza.functions.calendar import floor_seconds

    d = events.select(
        "userId", "sessionId", floor_seconds("ts").alias("secs"), is_play().alias("is_play"),
        F.when(is_play(), F.col("song")).alias("p_song"), F.when(is_play(), F.col("artist")).alias("p_artist"),
    )
    g = d.groupBy("userId", "sessionId").agg(
        F.min("secs").alias("first_s"),
        F.max("secs").alias("last_s"),
        F.count(F.lit(1)).alias("events"),
        F.count_if("is_play").alias("plays"),
        F.countDistinct("p_song", "p_artist").alias("distinct_songs"),
    )
    epoch = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    sec = F.expr("INTERVAL '1' SECOND")
    return g.select(
        F.col("userId").alias("user_id"),
        F.col("sessionId").alias("session_id"),
        (epoch + F.col("first_s") * sec).alias("first_start"),
        (epoch + F.col("last_s") * sec).alias("last_start"),
        (F.col("last_s") - F.col("first_s")).cast("bigint").alias("seconds"),
        "events",
        "plays",
        F.col("distinct_songs").cast("bigint").alias("distinct_songs"),
    )


def page_counts_by_level(events: DataFrame) -> DataFrame:
    per_user = events.groupBy("page", "level", "userId").agg(F.count(F.lit(1)).alias("n"))
    return per_user.groupBy("page", "level").agg(
        F.sum("n").cast("bigint").alias("events"), F.count_if(F.col("userId").isNotNull()).alias("users")
    )


def plays_by(events: DataFrame, col: str, alias: str) -> DataFrame:
    """Plays and real listeners per exact value of ``col`` (null is its own group)."""
    per_user = events.where(is_play()).groupBy(col, "userId").agg(F.count(F.lit(1)).alias("n"))
    return per_user.groupBy(col).agg(
        F.sum("n").cast("bigint").alias("plays"), F.count_if(real_user()).alias("listeners")
    ).withColumnRenamed(col, alias)


def weekly_retention_cohorts(events: DataFrame) -> DataFrame:
    weeks = (
        with_start(events)
        .where(real_user())
        .select("userId", week_start("start_time").alias("week"))
        .distinct()
    )
    cohort = weeks.groupBy("userId").agg(F.min("week").alias("cohort_week"))
    sizes = cohort.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (
        weeks.join(cohort, "userId")
        .select("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"))
        .groupBy("cohort_week", "week_offset")
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    return active.join(sizes, "cohort_week").select("cohort_week", "week_offset", "cohort_size", "active_users")


# Marked users (one row each) that may be copied to every task of the join with the log.
MARKS_BROADCAST_MAX_ROWS = 1_000_000


def _rows_up_to_mark(rows: DataFrame, marks: DataFrame) -> DataFrame:
    """Log rows joined to their user's mark time. A very active user would put all their rows
    into one task of a shuffle join, so the join is skew-safe: a broadcast of the marks within
    a row bound, else hot users spread over several tasks."""
    from cadenza.operators.skew import skew_safe_join

    m = marks.select(F.col("userId").alias("_mark_user"), "mark_ts")
    return skew_safe_join(
        rows, m, [F.col("userId")], [F.col("_mark_user")], F.col("userId") == F.col("_mark_user"), "inner",
        MARKS_BROADCAST_MAX_ROWS,
    ).drop("_mark_user")


def _first_page_ts(events: DataFrame, page: str) -> DataFrame:
    """Per real user: the smallest ts of a row on ``page`` (users without one are absent) and
    the smallest ts of any row."""
    g = events.where(real_user()).groupBy("userId").agg(
        F.min(F.when(F.col("page") == page, F.col("ts"))).alias("mark_ts"), F.min("ts").alias("first_ts")
    )
    return g.where(F.col("mark_ts").isNotNull())


def upgrade_conversions(events: DataFrame, page: str = "Submit Upgrade") -> DataFrame:
    marks = _first_page_ts(events, page)
    before = (
        _rows_up_to_mark(events.where(is_play()).select("userId", "ts"), marks)
        .where(F.col("ts") < F.col("mark_ts"))
        .groupBy("userId")
        .agg(F.count(F.lit(1)).alias("plays_before"))
    )
    return marks.join(before, "userId", "left").select(
        F.col("userId").alias("user_id"),
        epoch_ms_to_start_time("first_ts").alias("first_seen"),
        epoch_ms_to_start_time("mark_ts").alias("upgraded_at"),
        F.coalesce("plays_before", F.lit(0)).cast("bigint").alias("plays_before"),
    )


def churned_users(events: DataFrame, page: str = "Cancellation Confirmation") -> DataFrame:
    marks = _first_page_ts(events, page)
    counted = {"plays": PLAY_PAGE, "thumbs_up": "Thumbs Up", "thumbs_down": "Thumbs Down", "adverts": "Roll Advert"}
    upto = (
        _rows_up_to_mark(events.where(F.col("page").isin(*counted.values())).select("userId", "ts", "page"), marks)
        .where(F.col("ts") <= F.col("mark_ts"))
        .groupBy("userId")
        .agg(*[F.count_if(F.col("page") == p).alias(n) for n, p in counted.items()])
    )
    j = marks.join(upto, "userId", "left")
    return j.select(
        F.col("userId").alias("user_id"),
        epoch_ms_to_start_time("first_ts").alias("first_seen"),
        epoch_ms_to_start_time("mark_ts").alias("churned_at"),
        *[F.coalesce(n, F.lit(0)).cast("bigint").alias(n) for n in counted],
    )


def session_length_by_level(events: DataFrame) -> DataFrame:
    """Per subscription level at session start: sessions, and their mean seconds and plays.

    A session is a (userId, sessionId) pair of a real user; its level is the level of its first
    row by time (ties: the lowest level), its seconds span its first to last event second.
    """
    from cadenza.functions.calendar import floor_seconds

    per_session = events.where(real_user()).groupBy("userId", "sessionId").agg(
        F.min_by("level", F.struct("ts", "level")).alias("level"),
        (F.max(floor_seconds("ts")) - F.min(floor_seconds("ts"))).alias("seconds"),
        F.count_if(is_play()).alias("plays"),
    )
    return per_session.groupBy("level").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.avg("seconds").alias("avg_seconds"),
        F.avg("plays").alias("avg_plays"),
    )
