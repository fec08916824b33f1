"""Copy, export, import and compare site databases."""

from fleetwright.plans.databases.admins import reset_admin_password
from fleetwright.plans.databases.backups import audit_sql_dumps, restore_backup
from fleetwright.plans.databases.comparisons import (
    compare_install_metrics,
    environment_post_drift,
    environment_summary,
    table_row_counts,
)
from fleetwright.plans.databases.deployments import (
    first_deploy_production,
    first_deploy_staging,
)
from fleetwright.plans.databases.exports import export_production_db, export_sql_dumps
from fleetwright.plans.databases.history import run_history
from fleetwright.plans.databases.imports import import_mysql_database, import_sql_dumps
from fleetwright.plans.databases.pulls import (
    pull_database,
    pull_production_db,
    pull_staging_db,
)
from fleetwright.plans.databases.pushes import push_staging_db, push_staging_preview
from fleetwright.plans.databases.urls import (
    damaged_serialized_values,
    foreign_url_leftovers,
    search_replace,
    search_replace_report,
    search_replace_serialized,
)

__all__ = [
    "audit_sql_dumps",
    "compare_install_metrics",
    "damaged_serialized_values",
    "environment_post_drift",
    "environment_summary",
    "export_production_db",
    "export_sql_dumps",
    "first_deploy_production",
    "first_deploy_staging",
    "foreign_url_leftovers",
    "import_mysql_database",
    "import_sql_dumps",
    "pull_database",
    "pull_production_db",
    "pull_staging_db",
    "push_staging_db",
    "push_staging_preview",
    "reset_admin_password",
    "restore_backup",
    "run_history",
    "search_replace",
    "search_replace_report",
    "search_replace_serialized",
    "table_row_counts",
]
