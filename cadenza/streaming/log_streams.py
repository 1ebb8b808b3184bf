"""Streaming jobs over the listening log and the landed files.

Every job reads its input as a file stream, handles each micro-batch with ordinary DataFrame
plans inside ``foreachBatch`` and lands the results in ``BatchTable`` sinks under ``root``,
with its progress in ``root/_checkpoint``. Restarting a job with the same ``root`` resumes
after the last committed batch. No job drops late rows: windows, sessions and daily counts are
kept as per-batch partial counts on storage and combined when read; de-duplication, the star
dimensions and the running counts use Spark's streaming state (on disk, in RocksDB) without a
watermark, since copies and late rows may arrive at any time.

The ``*_result`` functions compute the current answer from the sinks; after the stream is
drained it equals the batch job over the whole input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.functions.calendar import epoch_ms_to_start_time, floor_seconds
from cadenza.operators.sequence import scan_groups
from cadenza.plans import star
from cadenza.plans.activity import is_play, real_user
from cadenza.schemas import LANDING_FILES, LISTEN_LOG, QUARANTINE, SONGPLAYS, STAGING_EVENTS, TIME, USERS
from cadenza.sources import landing as L
from cadenza.sources.coerce import coerce_events
from cadenza.streaming.tables import BatchTable, drain

# Bits that monotonically_increasing_id gives to the rows of one partition.
ROW_BITS = 33
SESSION_GAP_SECONDS = 30 * 60
# Bytes of new files that one micro-batch takes (at least one file).
BATCH_BYTES = 64 << 30


def log_stream(spark: SparkSession, path: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """The log as a stream of Parquet files under ``path`` (a folder or a glob)."""
    return spark.readStream.schema(LISTEN_LOG).option("maxBytesPerTrigger", batch_bytes).parquet(path)


def landing_stream(spark: SparkSession, path: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    return spark.readStream.schema(LANDING_FILES).option("maxBytesPerTrigger", batch_bytes).parquet(path)


def use_disk_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB on executor disk (checkpointed with the query), so a
    de-duplication state larger than memory stays exact."""
    spark.conf.set(
        "spark.sql.streaming.stateStore.providerClass",
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    )


def first_free_id(facts: BatchTable, batch_id: int) -> int:
    """Where the ids of batch ``batch_id`` begin: past the last partition of the batches before it.

    Only earlier batches count, so a replayed batch gets the same ids again. The batch just before
    tells, unless it wrote nothing. All batches together may write 2**30 partitions.
    """
    for earlier in (facts.read_batch(batch_id - 1), facts.read_before(batch_id)):
        top = earlier.agg(F.max("songplay_id")).collect()[0][0]
        if top is not None:
            return ((top >> ROW_BITS) + 1) << ROW_BITS
    return 0


def write_songplays(facts: BatchTable, batch: DataFrame, staging_songs: DataFrame, batch_id: int) -> None:
    """Land the play facts of one micro-batch, with ids that continue from the earlier ones."""
    plays = star.songplays_without_id(coerce_events(batch), staging_songs)
    ids = F.monotonically_increasing_id() + F.lit(first_free_id(facts, batch_id))
    facts.write(plays.withColumn("songplay_id", ids), batch_id)


# -- play facts ----------------------------------------------------------------------------


def songplays_stream(spark: SparkSession, log_path: str, staging_songs: DataFrame, root: str, batch_bytes: int = BATCH_BYTES) -> BatchTable:
    """Append each batch's play facts, matched against the static song staging table."""
    facts = BatchTable(spark, f"{root}/songplays", SONGPLAYS.schema)
    songs = staging_songs.cache()

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_songplays(facts, batch, songs, batch_id)

    drain(log_stream(spark, log_path, batch_bytes), handle, f"{root}/_checkpoint", "songplays")
    songs.unpersist()
    return facts


def star_tables_stream(
    spark: SparkSession, log_path: str, staging_songs: DataFrame, root: str, batch_bytes: int = BATCH_BYTES
) -> dict[str, BatchTable]:
    """Keep all five star tables current from the log stream.

    Three streaming queries read the same files: play facts are appended per batch; users and
    time rows pass Spark's streaming ``dropDuplicates`` (state in RocksDB), so a row already
    written is never written again; songs and artists are written from the catalog at each start,
    which also replaces what a stop left half-written.
    """
    use_disk_state(spark)
    t = {
        "songplays": BatchTable(spark, f"{root}/songplays", SONGPLAYS.schema),
        "users": BatchTable(spark, f"{root}/users", USERS.schema),
        "time": BatchTable(spark, f"{root}/time", TIME.schema),
        "songs": BatchTable(spark, f"{root}/songs", star.build_songs(staging_songs).schema),
        "artists": BatchTable(spark, f"{root}/artists", star.build_artists(staging_songs).schema),
    }
    for name, build in (("songs", star.build_songs), ("artists", star.build_artists)):
        t[name].write(build(staging_songs), 0)
    songs = staging_songs.cache()

    def facts(batch: DataFrame, batch_id: int) -> None:
        write_songplays(t["songplays"], batch, songs, batch_id)

    drain(log_stream(spark, log_path, batch_bytes), facts, f"{root}/_checkpoint/songplays", "star_songplays")
    songs.unpersist()

    users = star.build_users(coerce_events(log_stream(spark, log_path, batch_bytes))).dropDuplicates()
    drain(users, lambda b, i: t["users"].write(b, i), f"{root}/_checkpoint/users", "star_users")

    seconds = log_stream(spark, log_path, batch_bytes).select(epoch_ms_to_start_time("ts").alias("start_time")).dropDuplicates()
    drain(seconds, lambda b, i: t["time"].write(star.build_time_from_seconds(b), i), f"{root}/_checkpoint/time", "star_time")
    return t


# -- windows, sessions and counts ----------------------------------------------------------


_PAIRS = T.StructType(
    [
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("userId", T.StringType()),
        T.StructField("plays", T.LongType()),
    ]
)


def hourly_plays_stream(spark: SparkSession, log_path: str, root: str, batch_bytes: int = BATCH_BYTES) -> BatchTable:
    """Per batch, plays per (UTC hour, user); the hourly answer is summed from these pairs."""
    pairs = BatchTable(spark, f"{root}/hour_user", _PAIRS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        p = batch.where(is_play()).select(
            F.date_trunc("hour", epoch_ms_to_start_time("ts")).alias("window_start"), "userId"
        )
        pairs.write(p.groupBy("window_start", "userId").agg(F.count(F.lit(1)).alias("plays")), batch_id)

    drain(log_stream(spark, log_path, batch_bytes), handle, f"{root}/_checkpoint", "hourly_plays")
    return pairs


def hourly_plays_result(pairs: BatchTable) -> DataFrame:
    per_user = pairs.rows().groupBy("window_start", "userId").agg(F.sum("plays").alias("plays"))
    g = per_user.groupBy("window_start").agg(
        F.sum("plays").cast("bigint").alias("plays"), F.count_if(real_user()).alias("listeners")
    )
    return g.select(
        "window_start", (F.col("window_start") + F.expr("INTERVAL '1' HOUR")).alias("window_end"), "plays", "listeners"
    )


_ACTIVITY = T.StructType(
    [
        T.StructField("userId", T.StringType()),
        T.StructField("secs", T.LongType()),
        T.StructField("events", T.LongType()),
        T.StructField("plays", T.LongType()),
    ]
)


def activity_stream(spark: SparkSession, log_path: str, root: str, batch_bytes: int = BATCH_BYTES) -> BatchTable:
    """Per batch, events and plays per (real user, event second)."""
    act = BatchTable(spark, f"{root}/user_second", _ACTIVITY)

    def handle(batch: DataFrame, batch_id: int) -> None:
        a = batch.where(real_user()).select("userId", floor_seconds("ts").alias("secs"), is_play().alias("p"))
        act.write(a.groupBy("userId", "secs").agg(F.count(F.lit(1)).alias("events"), F.count_if("p").alias("plays")), batch_id)

    drain(log_stream(spark, log_path, batch_bytes), handle, f"{root}/_checkpoint", "activity")
    return act


def session_windows_result(act: BatchTable, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessions cut where a user's consecutive event seconds are more than ``gap_seconds`` apart."""
    per_sec = act.rows().groupBy("userId", "secs").agg(F.sum("events").alias("events"), F.sum("plays").alias("plays"))
    s = scan_groups(per_sec, ["userId"], ["secs"], carry=["secs"])
    flagged = s.withColumn(
        "new", F.when(F.col("prev_secs").isNull() | ((F.col("secs") - F.col("prev_secs")) > gap_seconds), 1).otherwise(0)
    ).drop("pos", "prev_secs")
    numbered = scan_groups(flagged, ["userId"], ["secs"], sums=["new"])
    g = numbered.groupBy("userId", F.col("cum_new").alias("n")).agg(
        F.min("secs").alias("first"), F.max("secs").alias("last"),
        F.sum("events").cast("bigint").alias("events"), F.sum("plays").cast("bigint").alias("plays"),
    )
    epoch = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    sec = F.expr("INTERVAL '1' SECOND")
    return g.select(
        F.col("userId").alias("user_id"),
        (epoch + F.col("first") * sec).alias("session_start"),
        (epoch + (F.col("last") + gap_seconds) * sec).alias("session_end"),
        "events",
        "plays",
    )


_DAY_USER = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("userId", T.StringType()),
        T.StructField("events", T.LongType()),
        T.StructField("plays", T.LongType()),
    ]
)


def daily_users_stream(spark: SparkSession, log_path: str, root: str, batch_bytes: int = BATCH_BYTES) -> BatchTable:
    pairs = BatchTable(spark, f"{root}/day_user", _DAY_USER)

    def handle(batch: DataFrame, batch_id: int) -> None:
        d = batch.select(epoch_ms_to_start_time("ts").cast("date").alias("day"), "userId", is_play().alias("p"))
        pairs.write(d.groupBy("day", "userId").agg(F.count(F.lit(1)).alias("events"), F.count_if("p").alias("plays")), batch_id)

    drain(log_stream(spark, log_path, batch_bytes), handle, f"{root}/_checkpoint", "daily_users")
    return pairs


def daily_users_result(pairs: BatchTable) -> DataFrame:
    per_user = pairs.rows().groupBy("day", "userId").agg(F.sum("events").alias("events"), F.sum("plays").alias("plays"))
    return per_user.groupBy("day").agg(
        F.sum("events").cast("bigint").alias("events"),
        F.sum("plays").cast("bigint").alias("plays"),
        F.count_if(real_user()).alias("active_users"),
        F.count_if(real_user() & (F.col("plays") > 0)).alias("listeners"),
    )


_PLAY_COUNTS = T.StructType(
    [T.StructField("song", T.StringType()), T.StructField("artist", T.StringType()), T.StructField("plays", T.LongType())]
)


def play_counts_stream(spark: SparkSession, log_path: str, root: str, batch_bytes: int = BATCH_BYTES) -> BatchTable:
    """Running plays per (song, artist) with Spark's streaming aggregation in update mode: each
    batch lands the groups it changed, with their new totals. The state holds one counter per
    group."""
    use_disk_state(spark)
    updates = BatchTable(spark, f"{root}/updates", _PLAY_COUNTS)
    counts = log_stream(spark, log_path, batch_bytes).where(is_play()).groupBy("song", "artist").agg(
        F.count(F.lit(1)).alias("plays")
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        updates.write(batch, batch_id)

    drain(counts, handle, f"{root}/_checkpoint", "play_counts", output_mode="update")
    return updates


def play_counts_result(updates: BatchTable) -> DataFrame:
    """Latest total per group: totals only grow, so the latest is the largest."""
    return updates.rows().groupBy("song", "artist").agg(F.max("plays").alias("plays"))


# -- de-duplication and landed files ---------------------------------------------------------


def dedup_stream(spark: SparkSession, log_path: str, root: str, batch_bytes: int = BATCH_BYTES) -> BatchTable:
    """Pass each distinct log row once, however late its copy arrives.

    Spark's streaming ``dropDuplicates`` remembers a 256-bit digest of every row it has passed in
    the state store, so a copy is dropped whatever its delay; no watermark is set because
    copies may come at any time.
    """
    use_disk_state(spark)
    out = BatchTable(spark, f"{root}/distinct", LISTEN_LOG)
    digest = F.unhex(F.sha2(F.to_json(F.struct(*LISTEN_LOG.fieldNames())), 256))
    distinct = log_stream(spark, log_path, batch_bytes).withColumn("digest", digest).dropDuplicates(["digest"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        out.write(batch, batch_id)

    drain(distinct, handle, f"{root}/_checkpoint", "dedup")
    return out


def landing_ingest_stream(
    spark: SparkSession, landing_path: str, paths: list[tuple[int, str]], root: str, batch_bytes: int = BATCH_BYTES
) -> dict[str, BatchTable]:
    """Ingest landed log lines into staging and quarantine, skipping any (path, line, body)
    already taken in, so a file that lands again unchanged adds nothing.

    The skip is Spark's streaming ``dropDuplicates`` on (path, line_no, body hash); each batch
    then parses its new lines exactly as the batch load does.
    """
    use_disk_state(spark)
    t = {
        "staging_events": BatchTable(spark, f"{root}/staging_events", STAGING_EVENTS.schema),
        "quarantine": BatchTable(spark, f"{root}/quarantine", QUARANTINE.schema),
    }
    lines = L.skip_blank(landing_stream(spark, landing_path, batch_bytes).where(L.under(L.LOG_PREFIX)), blank_only=True)
    fresh = lines.withColumn("body_hash", F.sha2(F.col("body"), 256)).dropDuplicates(["path", "line_no", "body_hash"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = L.parse_log_lines(batch, paths).persist()
        t["staging_events"].write(L.accepted(parsed, STAGING_EVENTS), batch_id)
        t["quarantine"].write(L.rejected(parsed), batch_id)
        parsed.unpersist()

    drain(fresh, handle, f"{root}/_checkpoint", "landing_ingest")
    return t
