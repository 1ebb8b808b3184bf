"""Bounded-memory estimates: distinct listeners, heavy-hitter titles and quantiles.

* Distinct counts use HyperLogLog sketches (``hll_sketch_agg``, lgConfigK 12: about 1.6%
  standard error, exact in its small-cardinality modes). Sketches merge, so they are built as
  early as possible and unioned later: listeners per artist are sketched per play key before
  the catalog join, and the join carries one sketch per key instead of the plays.
* Heavy hitters use the mergeable Misra-Gries summary: each task keeps at most ``k`` weighted
  counters, summaries are added per title and cut back to ``k`` counters, so a count is under
  its true value by at most N / (k + 1).
* Quantiles use ``percentile_approx`` with accuracy 10,000 (rank error at most n / 10,000).
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions.calendar import epoch_ms_to_start_time, event_day
from cadenza.operators.match import match_plays
from cadenza.plans.activity import real_user, session_summary
from cadenza.plans.star import plays
from cadenza.shipping import ship

ship(__name__)

LG_K = 12
QUANTILES = (0.5, 0.9, 0.99)
ACCURACY = 10_000


def approx_artist_listeners(events: DataFrame, staging_songs: DataFrame) -> DataFrame:
    keyed = (
        plays(events)
        .groupBy("song", "artist", "length")
        .agg(F.hll_sketch_agg(F.when(real_user(), F.col("userId")), LG_K).alias("sk"))
    )
    m = match_plays(keyed, staging_songs, keep=("artist_id",), how="inner")
    g = m.groupBy("artist_id").agg(F.hll_union_agg("sk").alias("sk"))
    return g.select("artist_id", F.hll_sketch_estimate("sk").cast("double").alias("est_listeners"))


def approx_daily_active_users(log: DataFrame) -> DataFrame:
    d = log.select(event_day(epoch_ms_to_start_time("ts")).alias("day"), F.when(real_user(), F.col("userId")).alias("u"))
    g = d.groupBy("day").agg(F.hll_sketch_agg("u", LG_K).alias("sk"))
    return g.select("day", F.hll_sketch_estimate("sk").cast("double").alias("est_active_users"))


def _misra_gries(k: int, key: str, weight: str):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters: dict = {}
        total = 0
        for pdf in batches:
            if pdf.empty:
                continue
            total += int(pdf[weight].sum())
            for t, w in pdf.groupby(key, dropna=False)[weight].sum().items():
                t = None if (isinstance(t, float) and pd.isna(t)) else t
                counters[t] = counters.get(t, 0) + int(w)
            if len(counters) > k:
                cut = sorted(counters.values(), reverse=True)[k]
                counters = {t: c - cut for t, c in counters.items() if c > cut}
        rows = [(t, float(c), False) for t, c in counters.items()]
        rows.append((None, float(total), True))
        yield pd.DataFrame(rows, columns=[key, "est", "is_total"])

    return summarise


def approx_top_titles(weighted: DataFrame, k: int = 999, share: float = 0.0075) -> DataFrame:
    """Titles whose estimated weight reaches ``share`` of the total.

    ``weighted`` holds (title, n). With ``k`` = 999 the undercount is at most N / 1000, so every
    title with at least 1% of N is reported and none below 0.5%.
    """
    summaries = weighted.mapInPandas(_misra_gries(k, "title", "n"), "title string, est double, is_total boolean")
    # The merged summary holds at most k rows per task; it is checkpointed so the data is read
    # once for both the total and the report.
    merged = summaries.groupBy("title", "is_total").agg(F.sum("est").alias("est")).checkpoint(eager=True)
    total = merged.where("is_total").agg(F.sum("est").alias("n")).collect()[0].n or 0.0
    cutoff = share * total
    out = merged.where(~F.col("is_total") & (F.col("est") >= F.lit(cutoff))).select("title", F.col("est").alias("est_count"))
    return out


def approx_top_songs(events: DataFrame, staging_songs: DataFrame, songs: DataFrame, k: int = 999) -> DataFrame:
    keyed = plays(events).groupBy("song", "artist", "length").agg(F.count(F.lit(1)).alias("n"))
    m = match_plays(keyed, staging_songs, keep=("song_id",), how="inner")
    weighted = m.join(songs.select("song_id", "title"), "song_id").select("title", "n")
    return approx_top_titles(weighted, k)


def _quantile_rows(df: DataFrame, col: str, by: list[str], out: str) -> DataFrame:
    g = df.groupBy(*by).agg(F.percentile_approx(col, list(QUANTILES), ACCURACY).alias("qs"))
    z = g.select(*by, F.posexplode("qs").alias("i", "v"))
    q = F.element_at(F.array(*[F.lit(x) for x in QUANTILES]), F.col("i") + 1)
    return z.select(*by, q.alias("quantile"), F.col("v").cast("double").alias(out))


def approx_session_length_quantiles(log: DataFrame) -> DataFrame:
    return _quantile_rows(session_summary(log), "seconds", [], "seconds")


def approx_play_gap_quantiles(gaps: DataFrame) -> DataFrame:
    """gaps: (level, gap_seconds)."""
    return _quantile_rows(gaps, "gap_seconds", ["level"], "gap_seconds")
