"""Numeric coercions used at load time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cadenza.schemas import SECONDS


def truncate_seconds(c: str | Column, rounding: str = "truncate") -> Column:
    """A number of seconds as whole seconds, decimal(18,0).

    ``rounding='truncate'`` (the default) drops the fraction toward zero: 239.9 gives 239 and
    -1.5 gives -1. ``rounding='half_up'`` rounds halves away from zero: 239.5 gives 240. Going
    through decimal(38,18) keeps the digits exact before the fraction goes, so the choice, not
    an implicit cast, decides which plays fall inside the matching band.
    """
    x = F.col(c) if isinstance(c, str) else c
    d = x.cast("decimal(38,18)")
    if rounding == "half_up":
        return F.round(d, 0).cast(SECONDS)
    if rounding != "truncate":
        raise ValueError(f"rounding must be 'truncate' or 'half_up', not {rounding!r}")
    # floor for non-negative values and ceil for negative ones is truncation toward zero.
    return F.when(d >= 0, F.floor(d)).otherwise(F.ceil(d)).cast(SECONDS)


def whole_number(d: Column, to: str) -> Column:
    """A decimal with zero fraction as an integer type, else null."""
    return F.when(d == F.floor(d), d.cast(to))
