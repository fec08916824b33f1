"""Identify the plugins and faults that cause fatal errors."""

from fleetwright.plans.diagnostics.cure_model import (
    culprit_model,
    next_diagnosis_trials,
)
from fleetwright.plans.diagnostics.log_reports import (
    fatal_error_clusters,
    first_fatal_lines,
    read_debug_logs,
)
from fleetwright.plans.diagnostics.trials import (
    culprit_plugin_ranking,
    diagnosis_candidates,
    plugin_diagnosis,
)

__all__ = [
    "culprit_model",
    "culprit_plugin_ranking",
    "diagnosis_candidates",
    "fatal_error_clusters",
    "first_fatal_lines",
    "next_diagnosis_trials",
    "plugin_diagnosis",
    "read_debug_logs",
]
