"""Filter and summarise installs, and plan changes to their constants and plugins."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwright.functions import extensions
from fleetwright.functions.lists import deduplicate_by_field, evaluate_once
from fleetwright.functions.numbers import sum_or_zero
from fleetwright.functions.text import concat_strings, string_array_literal
from fleetwright.functions.urls import ssh_host
from fleetwright.settings import LOCAL, PROD, STAGE, Settings

# Suffix appended to the site name to form each target's default host name.
_HOST_SUFFIXES = {PROD: "-l", STAGE: "-s"}
# Default values for constants that an install does not define.
_CONSTANT_DEFAULTS = {
    "DISABLE_WP_CRON": "false",
    "WP_DEBUG": "false",
    "WP_POST_REVISIONS": "unlimited",
}
_UNSET = "not set"


def development_constants(settings: Settings) -> dict[str, str]:
    """Return the constants that every local install should have."""
    return {
        "DISABLE_WP_CRON": "true",
        "WP_MEMORY_LIMIT": settings.memory_limit,
        "WP_MAX_MEMORY_LIMIT": settings.max_memory_limit,
        "AUTOSAVE_INTERVAL": "300",
        "WP_POST_REVISIONS": "3",
        "WP_DEBUG": "true",
        "WP_DEBUG_LOG": "true",
        "WP_DEBUG_DISPLAY": "false",
        "SAVEQUERIES": "false",
    }


def filter_by_env(df: DataFrame, env: str) -> DataFrame:
    """Return the rows for the given environment."""
    return df.filter(F.col("env") == env)


def with_connection(installs: DataFrame, remote_env: str) -> DataFrame:
    """Return local installs with ``has_remote`` and ``connected`` flags for the site's ``remote_env`` install."""
    remote_status = filter_by_env(installs, remote_env).select(
        "site", F.col("reachable").eqNullSafe(True).alias("connected")
    )
    joined = filter_by_env(installs, LOCAL).join(remote_status, "site", "left")
    return joined.withColumn("has_remote", F.col("connected").isNotNull()).fillna(
        {"connected": False}
    )


def transfer_host(target: str) -> Column:
    """Resolve ``host`` from a local install's alias for ``target``, falling back to the default host name."""
    alias_host = ssh_host(extensions.alias_target(F.col("aliases"), target)["ssh"])
    default_host = concat_strings(F.col("site"), _HOST_SUFFIXES[target])
    return evaluate_once(
        alias_host,
        lambda host: F.struct(
            F.coalesce(host, default_host).alias("host"),
            host.isNotNull().alias("from_alias"),
        ),
    )


def detect_constant_drift(installs: DataFrame, targets: Mapping[str, str]) -> DataFrame:
    """Return each target constant's current value per install, and whether it differs from the target."""
    name = F.col("name")
    defined_value = F.col("defined")
    default_value = extensions.constant_value(
        extensions.constant_list(_CONSTANT_DEFAULTS), name
    )
    current_value = F.coalesce(defined_value, default_value, F.lit(_UNSET))
    return (
        installs.select("site", "config", F.inline(extensions.constant_list(targets)))
        .withColumn("defined", extensions.constant_value(F.col("config"), name))
        .select(
            "site",
            name.alias("constant_name"),
            current_value.alias("current_value"),
            F.col("value").alias("target_value"),
            defined_value.isNotNull().alias("is_set"),
            (current_value != F.col("value")).alias("changed"),
        )
    )


def plan_plugin_changes(
    installs: DataFrame, to_deactivate: Iterable[str], to_activate: Iterable[str]
) -> DataFrame:
    """Return one row for each active plugin in ``to_deactivate`` and each inactive plugin in ``to_activate``."""
    installed = F.col("listed")
    active = F.col("running")
    plugin = F.col("plugin")
    to_change = F.concat(
        F.array_intersect(string_array_literal(to_deactivate), active),
        F.array_except(string_array_literal(to_activate), active),
    )
    action = F.when(F.array_contains(active, plugin), "deactivate").otherwise(
        "activate"
    )
    site_plugins = installs.select(
        "site",
        extensions.plugin_names(F.col("extensions")).alias("listed"),
        extensions.plugin_names(F.col("extensions"), *extensions.ACTIVE_STATUSES).alias(
            "running"
        ),
    )
    return site_plugins.withColumn("plugin", F.explode(to_change)).select(
        "site",
        plugin,
        action.alias("action"),
        F.array_contains(installed, plugin).alias("installed"),
    )


def summarise_plugin_versions(installs: DataFrame) -> DataFrame:
    """Return each plugin's installed, active and pending-update counts, along with its version range."""
    plugins = deduplicate_by_field(extensions.plugins(F.col("extensions")), "name")
    version_counts = (
        installs.select(F.inline(plugins))
        .groupBy(F.col("name").alias("plugin"), "version")
        .agg(
            F.count("*").alias("installs"),
            F.count_if(F.col("status") == "active").alias("active"),
            F.count_if(F.col("update_state") == "available").alias("pending"),
        )
        .withColumn("numbers", extensions.version_numbers(F.col("version")))
    )
    is_numeric = F.col("numbers").isNotNull()
    sort_key = F.when(is_numeric, F.struct("numbers", "version"))
    return version_counts.groupBy("plugin").agg(
        F.sum("installs").alias("install_count"),
        F.sum("active").alias("active_count"),
        F.sum("pending").alias("pending_count"),
        F.min(sort_key)["version"].alias("oldest_version"),
        F.max(sort_key)["version"].alias("newest_version"),
        sum_or_zero(F.when(~is_numeric, F.col("installs"))).alias("odd_versions"),
    )
