"""Load jobs over the landed files: full load, end to end, append rerun, restart, arrival
windows, published layout, and the typed and de-duplicated copies of the raw log.

Every job writes into a fresh warehouse folder under the session's ``spark.checkpoint.dir``
and returns what it wrote, read back from the written tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.jobs.warehouse import staging_events, staging_songs
from cadenza.operators.rows import distinct_records
from cadenza.plans import etl
from cadenza.plans import reports as R
from cadenza.plans import star
from cadenza.plans.layout import publish_star
from cadenza.session import new_folder
from cadenza.sources import raw
from cadenza.sources.tables import Warehouse


def fresh_warehouse(spark: SparkSession, name: str = "warehouse") -> Warehouse:
    return Warehouse(spark, new_folder(spark, name))


def _inputs(spark: SparkSession, data_dir: str):
    return raw.landing_files(spark, data_dir), raw.json_paths(spark, data_dir)


def run_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset, load every landed file and build the star tables; row counts of all eight tables."""
    wh = fresh_warehouse(spark)
    wh.reset()
    landing, paths = _inputs(spark, data_dir)
    return etl.run_etl(wh, landing, paths)


def warehouse_reports(wh: Warehouse) -> DataFrame:
    return R.run_reports(wh.read("songplays"), wh.read("songs"), wh.read("artists"), wh.read("users"), wh.read("time"))


def warehouse_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset, load, build, validate and answer the four questions over the written tables."""
    wh = fresh_warehouse(spark)
    wh.reset()
    landing, paths = _inputs(spark, data_dir)
    etl.run_etl(wh, landing, paths)
    return warehouse_reports(wh)


def rerun_etl_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two loads in append mode without a reset between; counts after the second."""
    wh = fresh_warehouse(spark)
    wh.reset()
    landing, paths = _inputs(spark, data_dir)
    etl.run_etl(wh, landing, paths, mode="append")
    etl.run_etl(wh, landing, paths, mode="append")
    return wh.counts()


def resume_etl_after_stop(spark: SparkSession, data_dir: str, stop_after: str = "songplays") -> DataFrame:
    """A load stopped after one of its writes, then restarted with the same run id."""
    wh = fresh_warehouse(spark)
    wh.reset()
    landing, paths = _inputs(spark, data_dir)
    try:
        etl.run_etl(wh, landing, paths, run_id="restartable", stop_after=stop_after)
    except etl.StopRequested:
        pass
    return etl.run_etl(wh, landing, paths, run_id="restartable", resume=True)


def incremental_load_by_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads the landed files in two arrival windows split at the median arrival time, and
    returns the songplays rows the second window appended."""
    wh = fresh_warehouse(spark)
    wh.reset()
    landing, paths = _inputs(spark, data_dir)
    bounds = landing.agg(
        F.percentile_approx("arrived_at", 0.5, 10_000).alias("mid"), F.max("arrived_at").alias("top")
    ).collect()[0]
    etl.load_window(wh, landing, paths, None, bounds.mid)
    return etl.load_window(wh, landing, paths, bounds.mid, bounds.top)


def publish_star_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star tables from the log and catalog and publish them with their layout."""
    tables = star.build_star(staging_events(spark, data_dir), staging_songs(spark, data_dir))
    root = new_folder(spark, "published")
    return publish_star(spark, tables, root, "star_" + root.rsplit("-", 1)[-1])


def load_coerce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Types the log and catalog as staging: writes staging_songs, returns staging_events rows."""
    wh = fresh_warehouse(spark)
    wh.create()
    # The catalog holds titles wider than the declared width; typing does not reject rows, so
    # the width check is reported by check_constraints rather than applied here.
    wh.write("staging_songs", staging_songs(spark, data_dir), check=False)
    return staging_events(spark, data_dir)


def dedup_listen_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct log row once, written as a table and read back."""
    out = new_folder(spark, "listen_log_dedup")
    distinct_records(raw.listen_log(spark, data_dir)).write.mode("overwrite").parquet(out)
    return spark.read.schema(raw.RAW["listen_log"]).parquet(out)


def _split_at_median(df: DataFrame, col: str):
    mid = df.agg(F.percentile_approx(col, 0.5, 10_000)).collect()[0][0]
    return df.where(F.col(col) <= F.lit(mid)), df.where(F.col(col) > F.lit(mid))


def users_latest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merges the log into the user table in two batches (events up to and after the median
    time), writing a new state version each time; returns the current users."""
    from cadenza.plans import upserts as U

    log = raw.listen_log(spark, data_dir)
    root = new_folder(spark, "users_state")
    state = spark.createDataFrame([], U.USER_STATE)
    for i, batch in enumerate(_split_at_median(log, "ts")):
        merged = U.merge_user_state(state, U.user_state(batch))
        merged.write.mode("overwrite").parquet(f"{root}/v{i}")
        state = spark.read.parquet(f"{root}/v{i}")
    return U.users_view(state)


def songs_latest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merges landed song documents into the song table in two arrival windows (up to and after
    the median arrival); every landing counts and the latest record of each song wins."""
    from cadenza.plans import upserts as U
    from cadenza.sources import landing as L

    landing = raw.landing_files(spark, data_dir)
    root = new_folder(spark, "songs_state")
    state = None
    for i, window in enumerate(_split_at_median(landing, "arrived_at")):
        lines = L.skip_blank(window.where(L.under(L.SONG_PREFIX)), blank_only=False)
        parsed = L.parse_song_lines(lines, keep=("arrived_at",))
        batch = U.song_records(parsed.where(F.col("reason").isNull()))
        state = batch if state is None else U.merge_songs(state, batch)
        state[0].write.mode("overwrite").parquet(f"{root}/v{i}/latest")
        state[1].write.mode("overwrite").parquet(f"{root}/v{i}/versions")
        state = (spark.read.parquet(f"{root}/v{i}/latest"), spark.read.parquet(f"{root}/v{i}/versions"))
    return U.songs_view(state)
