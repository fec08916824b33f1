"""Streaming monitors that maintain tables despite late, duplicate or out-of-order trials, captures and requests."""

from fleetwright.streaming.monitors import (
    stream_cache_status_hourly,
    stream_cdn_settings_state,
    stream_diagnosis_outcomes,
    stream_fatal_lines,
    stream_probe_pairs,
)

__all__ = [
    "stream_cache_status_hourly",
    "stream_cdn_settings_state",
    "stream_diagnosis_outcomes",
    "stream_fatal_lines",
    "stream_probe_pairs",
]
