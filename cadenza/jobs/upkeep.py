"""Jobs that keep a loaded warehouse right: monthly loads with repair, and erasure of users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.jobs.warehouse import staging_events, staging_songs
from cadenza.plans import repair, star
from cadenza.schemas import WAREHOUSE
from cadenza.session import new_folder
from cadenza.sources import raw
from cadenza.sources.tables import Warehouse


def monthly_loads_with_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads the landed files month by month of arrival into one warehouse, mending earlier plays each time.

    One row per month: the files that landed, and what staging and songplays hold after its load.
    """
    wh = Warehouse(spark, new_folder(spark, "warehouse"))
    landing = raw.landing_files(spark, data_dir).withColumn("month", F.trunc("arrived_at", "month"))
    months = landing.groupBy("month").agg(F.countDistinct("path").alias("files")).orderBy("month").collect()
    rows = []
    for month, files in months:
        repair.load_landings(wh, landing.where(F.col("month") == month).drop("month"), raw.json_paths(spark, data_dir))
        wh.remove_replaced([s.name for s in WAREHOUSE] + ["quarantine"])
        plays = wh.read("songplays").agg(F.count("*"), F.count_if(F.col("song_id").isNull())).first()
        rows.append((month, files, wh.read("staging_events").count(), wh.read("staging_songs").count(), *plays))
    return spark.createDataFrame(
        rows, "load_month date, files long, staging_events long, staging_songs long, songplays long, unmatched long"
    )


def erase_cancelled_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Builds the seven tables from the log and catalog, deletes all users who cancelled, and counts what went."""
    wh = Warehouse(spark, new_folder(spark, "warehouse")).create()
    # Raw rows are typed, not validated, so declared constraints are left to the checks.
    wh.write("staging_events", staging_events(spark, data_dir), check=False)
    wh.write("staging_songs", staging_songs(spark, data_dir), check=False)
    for table, rows in star.build_star(wh.read("staging_events"), wh.read("staging_songs")).items():
        wh.write(table, rows, check=False)
    # The counts are fetched (seven rows), because the tables they describe are about to change.
    before = {r.table_name: r.row_count for r in wh.counts().collect()}
    log = wh.read("staging_events")
    repair.erase_users(wh, log.where((F.col("page") == "Cancellation Confirmation") & (F.col("userId") != "")))
    rows = [(r.table_name, before[r.table_name], r.row_count) for r in wh.counts().collect()]
    return spark.createDataFrame(rows, "table_name string, rows_before long, rows_after long")
