"""Typing parsed records into the declared staging columns.

The log and the catalog arrive with JSON value types (fractional lengths and durations, a
float registration time). Staging declares whole seconds and integers, so lengths and
durations are truncated toward zero and the registration time is truncated to a bigint.
Strings pass through untouched: no trimming, case folding or Unicode normalisation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions.numbers import truncate_seconds
from cadenza.schemas import STAGING_EVENTS, STAGING_SONGS


def coerce_events(log: DataFrame, rounding: str = "truncate") -> DataFrame:
    """staging_events rows from log rows, one for one, repeats kept."""
    casts = {
        "length": truncate_seconds("length", rounding),
        "registration": F.col("registration").cast("decimal(38,18)").cast("bigint"),
    }
    return log.select(
        *[
            casts.get(f.name, F.col(f.name).cast(f.dataType)).alias(f.name)
            for f in STAGING_EVENTS.schema.fields
        ]
    )


def coerce_songs(catalog: DataFrame, rounding: str = "truncate") -> DataFrame:
    """staging_songs rows from catalog records, durations in whole seconds."""
    return catalog.select(
        *[
            (truncate_seconds("duration", rounding) if f.name == "duration" else F.col(f.name).cast(f.dataType)).alias(f.name)
            for f in STAGING_SONGS.schema.fields
        ]
    )
