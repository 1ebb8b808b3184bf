"""Matching plays to catalog records.

A record matches a play when title and artist name are equal, compared exactly, and the
whole-second length and duration are less than ``tolerance`` apart. Every match is kept (one
event can yield several rows) and a play without a match is kept once with null record columns.

On whole seconds the band |length - duration| < t holds exactly when duration - length is one
of the integers k with |k| < t. Each catalog record is therefore repeated once per k with the
key duration - k, and the match becomes a plain equi-join on (title, artist, seconds). That
gives Catalyst a hash or sort-merge join on three keys, with no post-join filter, and spreads a
popular title over as many partitions as it has distinct played lengths. Keys that are still
hot are spread over several tasks by salting (``split_hot_keys``). The catalog side grows with
the catalog, never with the log, and is broadcast only when adaptive execution measures it
below the broadcast threshold.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Banded catalog rows (about 100 bytes each) that may be copied to every task of the match.
CATALOG_BROADCAST_MAX_ROWS = 500_000


def band_offsets(tolerance: float) -> list[int]:
    """Integers k with |k| < tolerance."""
    top = math.ceil(tolerance) - 1
    return [k for k in range(-top, top + 1) if abs(k) < tolerance]


def banded_catalog(catalog: DataFrame, tolerance: float = 2, keep: tuple[str, ...] = ()) -> DataFrame:
    """Catalog records keyed by (title, artist_name, band_seconds), one row per band offset."""
    offsets = F.array(*[F.lit(k) for k in band_offsets(tolerance)])
    cols = [F.col("title").alias("_m_title"), F.col("artist_name").alias("_m_artist")]
    rows = catalog.where(
        F.col("title").isNotNull() & F.col("artist_name").isNotNull() & F.col("duration").isNotNull()
    ).select(*cols, "duration", F.explode(offsets).alias("_m_k"), *[F.col(c) for c in keep])
    return rows.select(
        "_m_title",
        "_m_artist",
        (F.col("duration") - F.col("_m_k")).cast("decimal(19,0)").alias("_m_secs"),
        *[F.col(c) for c in keep],
    )


def match_plays(
    plays: DataFrame,
    catalog: DataFrame,
    keep: tuple[str, ...] = ("song_id", "artist_id"),
    tolerance: float = 2,
    how: str = "left",
    split_hot_keys: bool = False,
) -> DataFrame:
    """Join plays to every matching catalog record.

    ``plays`` needs columns song, artist and length (whole seconds); ``catalog`` needs title,
    artist_name and duration (whole seconds) plus the ``keep`` columns, which are added to the
    result. ``how='left'`` keeps unmatched plays once; ``how='inner'`` keeps matches only.

    ``split_hot_keys`` protects a join of one row per play against hot keys: the banded catalog
    is counted against ``CATALOG_BROADCAST_MAX_ROWS`` and broadcast when within it, so the plays
    never move; beyond it, play keys holding more than one task's share of the plays are spread
    over several tasks (see ``cadenza.operators.skew``). Callers that count plays per key first
    have no hot keys left and leave it off.
    """
    cat = banded_catalog(catalog, tolerance, keep)
    secs = F.col("length").cast("decimal(19,0)")
    cond = (
        (F.col("song") == F.col("_m_title"))
        & (F.col("artist") == F.col("_m_artist"))
        & (secs == F.col("_m_secs"))
    )
    if split_hot_keys:
        from cadenza.operators.skew import skew_safe_join

        joined = skew_safe_join(
            plays,
            cat,
            [F.col("song"), F.col("artist"), secs],
            [F.col("_m_title"), F.col("_m_artist"), F.col("_m_secs")],
            cond,
            how,
            CATALOG_BROADCAST_MAX_ROWS,
        )
    else:
        joined = plays.join(cat, cond, how)
    return joined.drop("_m_title", "_m_artist", "_m_secs")
