"""Column expressions shared by the loads, the star builds and the reports."""

from cadenza.functions.calendar import (
    calendar_parts,
    epoch_ms_to_start_time,
    event_day,
    floor_seconds,
    week_start,
)
from cadenza.functions.numbers import truncate_seconds
from cadenza.functions.text import normalize_text, utf8_bytes

__all__ = [
    "calendar_parts",
    "epoch_ms_to_start_time",
    "event_day",
    "floor_seconds",
    "normalize_text",
    "truncate_seconds",
    "utf8_bytes",
    "week_start",
]
