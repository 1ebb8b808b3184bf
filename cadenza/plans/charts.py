"""The weekly song chart, with each song's past on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions.calendar import epoch_ms_to_start_time, week_start
from cadenza.operators.rows import distinct_records
from cadenza.plans.star import plays

SONG = ["song", "artist"]


def weekly_chart(log: DataFrame, places: int = 100) -> DataFrame:
    """Per week (from Monday) the ``places`` most played songs, each with its rank the week before and its best so far.

    A song is its exact title and artist text; ties go to the smaller text. Only the charts themselves are compared over
    time: a week's other songs are dropped inside the tasks that counted them.
    """
    own = plays(distinct_records(log)).where(F.col("song").isNotNull() & F.col("artist").isNotNull())
    counts = own.groupBy(week_start(epoch_ms_to_start_time("ts")).alias("week_start"), *SONG).agg(F.count("*").alias("plays"))
    place = F.row_number().over(Window.partitionBy("week_start").orderBy(F.desc("plays"), *SONG))
    chart = counts.withColumn("rank", place).where(F.col("rank") <= places)
    past = Window.partitionBy(*SONG).orderBy("week_start")
    so_far = past.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    week_before = F.lag("week_start").over(past) == F.date_sub("week_start", 7)
    return chart.select(
        "week_start", "rank", *SONG, "plays",
        F.when(week_before, F.lag("rank").over(past)).alias("previous_rank"),
        F.min("rank").over(so_far).alias("peak_rank"),
        F.count("*").over(so_far).cast("int").alias("weeks_on_chart"),
    )
