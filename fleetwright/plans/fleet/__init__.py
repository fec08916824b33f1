"""Jobs for operator registries, fleet-wide operations and install status."""

from fleetwright.plans.fleet.agent_plugins import (
    install_agent_plugins,
    remote_plugin_install_plan,
)
from fleetwright.plans.fleet.custom import fleet_custom_operation
from fleetwright.plans.fleet.installs import (
    config_drift,
    fleet_health_scorecard,
    plugin_plan,
    plugin_version_spread,
    shop_update_plan,
    ssh_hosts,
)
from fleetwright.plans.fleet.listings import (
    fleet_site_selection,
    list_sites_by_transport,
    registry_entries,
    site_from_project_path,
)
from fleetwright.plans.fleet.registration import (
    register_local_sites,
    register_remote_sites,
    unregister_dead_sites,
    unregister_site,
)
from fleetwright.plans.fleet.safe_cleanup import (
    fleet_db_optimise,
    fleet_db_optimise_dry_run,
)
from fleetwright.plans.fleet.updates import (
    fleet_failure_summary,
    fleet_report_document,
    fleet_update,
)

__all__ = [
    "config_drift",
    "fleet_custom_operation",
    "fleet_db_optimise",
    "fleet_db_optimise_dry_run",
    "fleet_failure_summary",
    "fleet_health_scorecard",
    "fleet_report_document",
    "fleet_site_selection",
    "fleet_update",
    "install_agent_plugins",
    "list_sites_by_transport",
    "plugin_plan",
    "plugin_version_spread",
    "register_local_sites",
    "register_remote_sites",
    "registry_entries",
    "remote_plugin_install_plan",
    "shop_update_plan",
    "site_from_project_path",
    "ssh_hosts",
    "unregister_dead_sites",
    "unregister_site",
]
