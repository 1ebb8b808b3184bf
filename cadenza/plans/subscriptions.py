"""Who pays, month by month, and who came and went between."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions.calendar import epoch_ms_to_start_time
from cadenza.plans.activity import real_user

CANCELLED_PAGE = "Cancellation Confirmation"


def paid_movements(log: DataFrame) -> DataFrame:
    """Per month with any event: paying users before and after it, and the moves that lead from one to the other.

    A user's status is that of their latest event: cancelled, paid or free, in this order when several share the time.
    Users are first reduced to one row per month of activity, so a busy one costs no more than their months.
    """
    is_page = lambda c, value: F.coalesce(F.col(c) == value, F.lit(False))
    last = F.max(F.struct("ts", is_page("page", CANCELLED_PAGE).alias("cancelled"), is_page("level", "paid").alias("paid"))).alias("last")
    month = F.trunc(epoch_ms_to_start_time("ts").cast("date"), "month").alias("month")
    monthly = log.where(real_user()).groupBy("userId", month).agg(last)
    status = F.when(F.col("last.cancelled"), "cancelled").when(F.col("last.paid"), "paid").otherwise("free")
    monthly = monthly.select("userId", "month", status.alias("after"))
    before = F.lag("after", 1, "none").over(Window.partitionBy("userId").orderBy("month"))
    moves = monthly.withColumn("before", before)
    to_paid = {"joined": "none", "upgraded": "free", "returned": "cancelled"}
    from_paid = {"downgraded": "free", "cancelled": "cancelled"}
    counts = moves.groupBy("month").agg(
        *[F.count_if((F.col("before") == was) & (F.col("after") == "paid")).alias(name) for name, was in to_paid.items()],
        *[F.count_if((F.col("before") == "paid") & (F.col("after") == now)).alias(name) for name, now in from_paid.items()],
    )
    # One row per month is left here.
    change = F.col("joined") + F.col("upgraded") + F.col("returned") - F.col("downgraded") - F.col("cancelled")
    closing = F.sum(change).over(Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    done = counts.withColumn("closing_paid", closing).withColumn("opening_paid", F.col("closing_paid") - change)
    return done.select("month", "opening_paid", *to_paid, *from_paid, "closing_paid")
