"""Column expressions shared by the jobs: event time, window ends, calendar days, tokens, JSON."""

from eventlens.functions.time import (
    event_time_from_millis,
    event_time_from_seconds,
    utc_day_from_millis,
    utc_day_from_seconds,
    utc_day_from_timestamp,
    window_end_ms,
)
from eventlens.functions.text import line_tokens

__all__ = [
    "event_time_from_millis",
    "event_time_from_seconds",
    "utc_day_from_millis",
    "utc_day_from_seconds",
    "utc_day_from_timestamp",
    "window_end_ms",
    "line_tokens",
]
