"""Find and remove obsolete rows and disposable tables."""

from fleetwright.plans.cleanup.findings import (
    action_queue_status,
    cleanup_cascade,
    expired_transients,
    heavy_meta_keys,
    orphaned_postmeta,
    plugin_meta_bloat,
    stale_auto_drafts,
    stale_edit_markers,
)
from fleetwright.plans.cleanup.optimise import (
    cleanup_rule_counts,
    db_optimise,
    db_optimise_preview,
)
from fleetwright.plans.cleanup.table_drops import (
    drop_safe_tables,
    drop_tables_preview,
    largest_tables,
    table_safety_listing,
    truncate_plugin_tables,
)

__all__ = [
    "action_queue_status",
    "cleanup_cascade",
    "cleanup_rule_counts",
    "db_optimise",
    "db_optimise_preview",
    "drop_safe_tables",
    "drop_tables_preview",
    "expired_transients",
    "heavy_meta_keys",
    "largest_tables",
    "orphaned_postmeta",
    "plugin_meta_bloat",
    "stale_auto_drafts",
    "stale_edit_markers",
    "table_safety_listing",
    "truncate_plugin_tables",
]
