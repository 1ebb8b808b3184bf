"""Yearly reviews for listeners and monthly payout shares for artists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions.calendar import epoch_ms_to_start_time, event_day
from cadenza.functions.numbers import truncate_seconds
from cadenza.operators.match import match_plays
from cadenza.operators.rows import distinct_records
from cadenza.plans.star import plays


def listener() -> Column:
    """Rows of a signed-in listener."""
    return F.col("userId").isNotNull() & (F.col("userId") != "")


def most_frequent(df: DataFrame, group: list[str], value: list[str], names: list[str]) -> DataFrame:
    """Per group the values that occur most often together, the smallest of equally frequent ones; nulls don't count."""
    counts = df.dropna(subset=value).groupBy(*group, *value).agg(F.count("*").alias("n"))
    top = F.min(F.struct((-F.col("n")).alias("n"), *value)).alias("top")
    return counts.groupBy(*group).agg(top).select(*group, *[F.col(f"top.{c}").alias(n) for c, n in zip(value, names)])


def longest_streak(df: DataFrame, group: list[str], day: str) -> DataFrame:
    """Per group the largest number of consecutive days with a row, as ``longest_streak_days``.

    Within a streak, a day minus its place among the group's days is always the same date.
    """
    place = F.row_number().over(Window.partitionBy(*group).orderBy(day))
    runs = df.select(*group, day).distinct().withColumn("run", F.date_sub(F.col(day), place)).groupBy(*group, "run").agg(F.count("*").alias("days"))
    return runs.groupBy(*group).agg(F.max("days").cast("int").alias("longest_streak_days"))


def year_review(log: DataFrame) -> DataFrame:
    """Per listener and calendar year: plays, seconds, favourite artist and song, and the longest run of days with a play."""
    own = plays(distinct_records(log)).where(listener()).select(
        F.col("userId").alias("user_id"),
        event_day(epoch_ms_to_start_time("ts")).alias("day"),
        truncate_seconds("length").alias("length"),
        "artist",
        "song",
    ).withColumn("year", F.year("day"))
    key = ["user_id", "year"]
    totals = own.groupBy(*key).agg(F.count("*").alias("plays"), F.coalesce(F.sum("length"), F.lit(0)).cast("long").alias("seconds"))
    return (
        totals.join(most_frequent(own, key, ["artist"], ["top_artist"]), key, "left")
        .join(most_frequent(own, key, ["song", "artist"], ["top_song", "top_song_artist"]), key, "left")
        .join(longest_streak(own, key, "day"), key)
        .select(*key, "plays", "seconds", "top_artist", "top_song", "top_song_artist", "longest_streak_days")
    )


def payout_shares(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per month and artist: counted plays, listeners, and the share of a payout that weighs every listener alike.

    ``catalog`` is typed as staging_songs. A play counts once for each artist it matches. Plays are
    counted per listener, month and match key before they meet the catalog.
    """
    keys = ["user_id", "month", "song", "artist", "length"]
    own = plays(distinct_records(log)).where(listener()).select(
        F.col("userId").alias("user_id"),
        F.trunc(event_day(epoch_ms_to_start_time("ts")), "month").alias("month"),
        "song",
        "artist",
        truncate_seconds("length").alias("length"),
    ).groupBy(*keys).agg(F.count("*").alias("n"))
    matched = match_plays(own, catalog, keep=("artist_id",), how="inner").where(F.col("artist_id").isNotNull()).select(*keys, "n", "artist_id").distinct()
    parts = matched.groupBy("month", "user_id", "artist_id").agg(F.sum("n").alias("n"))
    whole = parts.groupBy("month", "user_id").agg(F.sum("n").alias("all"))
    listeners = whole.groupBy("month").agg(F.count("*").alias("everyone"))
    shares = parts.join(whole, ["month", "user_id"]).groupBy("month", "artist_id").agg(
        F.sum("n").alias("plays"), F.count("*").alias("listeners"), F.sum(F.col("n") / F.col("all")).alias("parts")
    )
    return shares.join(F.broadcast(listeners), "month").select("month", "artist_id", "plays", "listeners", (F.col("parts") / F.col("everyone")).alias("payout_share"))
