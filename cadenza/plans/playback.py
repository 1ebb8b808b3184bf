"""What happens while songs play: how many stream at once, for how many people, and which ones are cut short.

Both rest on the next play of the same session, which ends the one before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions.calendar import floor_seconds
from cadenza.functions.numbers import truncate_seconds
from cadenza.operators.later import with_next_later
from cadenza.operators.rows import distinct_records
from cadenza.plans.activity import real_user
from cadenza.plans.star import plays

SESSION = ["userId", "sessionId"]
DAY = 86_400
LAST_SECOND = 253_402_300_800  # the end of the year 9999


def played_spans(log: DataFrame) -> DataFrame:
    """``SESSION``, ``begin`` and ``end`` of each distinct play, in epoch seconds; the end is not part of it.

    A play ends after its length or when the session's next one starts. Plays without a whole second are left out.
    """
    own = plays(distinct_records(log)).select(*SESSION, floor_seconds("ts").alias("begin"), truncate_seconds("length").alias("seconds"))
    end = F.least(F.col("begin") + F.least("seconds", F.lit(LAST_SECOND)).cast("long"), "next", F.lit(LAST_SECOND))
    own = with_next_later(own, SESSION, "begin", "next", block=3600)
    return own.where("seconds >= 1").select(*SESSION, "begin", end.alias("end"))


def running_total(changes: DataFrame, block: int, by: tuple[str, ...] = ()) -> DataFrame:
    """``changes`` (``second, change``, one row per second) with the sum of all changes up to each as ``now``.

    Sums inside a block of ``block`` seconds start from the total of the blocks before, of which there is one row each.
    With ``by``, each of its values has sums of its own.
    """
    changes = changes.withColumn("block", F.floor(F.col("second") / block))
    before = Window.partitionBy(*by).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    totals = changes.groupBy(*by, "block").agg(F.sum("change").alias("total"))
    totals = totals.select(*by, "block", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("carried"))
    inside = F.sum("change").over(Window.partitionBy(*by, "block").orderBy("second"))
    return changes.withColumn("inside", inside).join(totals, [*by, "block"]).select(*by, "second", (F.col("carried") + F.col("inside")).alias("now"))


def peak_concurrent(spans: DataFrame) -> DataFrame:
    """Per UTC day the most spans that hold one second, and the first second with so many.

    Starts and ends are counted per second inside each task before anything moves, so a busy day is no more than
    86,400 rows. Days on which nothing runs have no row.
    """
    edge = lambda at, change: F.struct(F.col(at).alias("second"), F.lit(change).alias("change"))
    edges = spans.select(F.inline(F.array(edge("begin", 1), edge("end", -1))))
    changes = edges.groupBy("second").agg(F.sum("change").alias("change"))
    # What streams at midnight goes on from the day before, so each day in between gets a row there.
    days = changes.groupBy(F.floor(F.col("second") / DAY).alias("day")).agg(F.sum("change"))
    days = days.withColumn("last", F.coalesce(F.lead("day").over(Window.orderBy("day")), F.col("day")))
    midnights = days.select(F.explode(F.sequence("day", "last")).alias("day")).distinct().select((F.col("day") * DAY).alias("second"), F.lit(0).alias("change"))
    changes = changes.unionByName(midnights).groupBy("second").agg(F.sum("change").alias("change"))
    top = F.min(F.struct((-F.col("now")).alias("fewer"), F.col("second"))).alias("top")
    peaks = running_total(changes, 3600).where("now > 0").groupBy(F.floor(F.col("second") / DAY).alias("day")).agg(top)
    at = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'") + F.col("top.second") * F.expr("INTERVAL '1' SECOND")
    return peaks.select(at.cast("date").alias("day"), (-F.col("top.fewer")).alias("peak_plays"), at.alias("peak_at"))


def shared_accounts(spans: DataFrame) -> DataFrame:
    """Users whose songs stream in several sessions at one moment: for how long, in how many sessions, and since when.

    Spans of one session never count as sharing. Guests and spans without a user are left out. A user's time line is
    cut into hours, so that a busy account is spread over tasks.
    """
    # Within a session only spans with the same start overlap.
    own = spans.where(real_user()).groupBy(*SESSION, "begin").agg(F.max("end").alias("end")).where(F.col("end") > F.col("begin"))
    edge = lambda at, change: F.struct(F.col(at).alias("second"), F.lit(change).alias("change"))
    edges = own.select("userId", F.inline(F.array(edge("begin", 1), edge("end", -1))))
    changes = edges.groupBy("userId", "second").agg(F.sum("change").alias("change"))
    steps = with_next_later(running_total(changes, 3600, ("userId",)), ["userId"], "second", "next", block=3600)
    lasts, shared = F.col("next") - F.col("second"), F.col("now") > 1
    users = steps.where("now > 0").groupBy("userId").agg(
        F.sum(lasts).alias("streamed_seconds"),
        F.sum(F.when(shared, lasts)).alias("shared_seconds"),
        F.max("now").cast("int").alias("most_sessions"),
        F.min(F.when(shared, F.col("second"))).alias("first"),
    )
    at = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'") + F.col("first") * F.expr("INTERVAL '1' SECOND")
    found = users.where("most_sessions > 1").withColumn("first_shared_at", at)
    return found.withColumnRenamed("userId", "user_id").drop("first")


def skip_rates(log: DataFrame) -> DataFrame:
    """Per exact song and artist text: plays, those followed by another in their session, and those it cut short.

    A play's successor is the session's next play with a strictly later time, so plays at one moment share theirs.
    """
    own = plays(distinct_records(log)).select(*SESSION, "ts", "song", "artist", truncate_seconds("length").alias("seconds"))
    known = with_next_later(own, SESSION, "ts", "next").where(F.col("song").isNotNull() & F.col("artist").isNotNull() & F.col("seconds").isNotNull())
    counts = known.groupBy("song", "artist").agg(
        F.count("*").alias("plays"),
        F.count("next").alias("followed"),
        F.count_if(F.col("next") - F.col("ts") < F.col("seconds") * 1000).alias("skipped"),
    )
    return counts.withColumn("skip_rate", F.when(F.col("followed") > 0, F.col("skipped") / F.col("followed")))
