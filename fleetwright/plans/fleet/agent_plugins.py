"""Install the two plugins that an agent uses to query a registered site."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwright.functions import extensions
from fleetwright.functions.documents import is_json_object
from fleetwright.functions.text import blank_to_null, or_false, string_array_literal
from fleetwright.operators.skew import build_site_lookup
from fleetwright.settings import LOCAL, PROD, resolve_remote_env
from fleetwright.sources.workspace import Fleet, Source

# Listed in installation order.
_AGENT_PLUGINS = ("wp-system-report", "mcp-adapter")


def _is_multisite() -> Column:
    return or_false(F.size("subsite_urls") > 0)


def remote_plugin_install_plan(
    spark: SparkSession, source: Source, *, site: str | None = None, alias: str = PROD
) -> DataFrame:
    """Resolve each site's alias and determine which agent plugins are missing from the remote install."""
    fleet = Fleet(spark, source, site)
    reachable_installs = fleet.table(
        "installs", resolve_remote_env(alias.removeprefix("@"))
    ).filter("reachable")
    remote = reachable_installs.select(
        "site",
        F.array_except(
            string_array_literal(_AGENT_PLUGINS),
            extensions.plugin_names(F.col("extensions")),
        ).alias("to_install"),
        _is_multisite().alias("network_wide"),
    )
    aliases = F.col("aliases")
    ssh = blank_to_null(F.col("target.ssh"))
    path = blank_to_null(F.col("target.path"))
    status = (
        F.when(aliases.isNull(), "no_file")
        .when(~is_json_object(aliases), "unreadable")
        .when(ssh.isNull(), "no_ssh")
        .when(path.isNull(), "no_path")
        .when(F.col("to_install").isNull(), "unreachable")
        .otherwise("ready")
    )
    is_ready = F.col("status") == "ready"
    return (
        fleet.table("installs", LOCAL)
        .withColumn("target", extensions.alias_target(aliases, alias))
        .join(remote, "site", "left")
        .select(
            "site",
            ssh.alias("ssh"),
            path.alias("remote_path"),
            status.alias("status"),
            *remote.columns[1:]
        )
        .withColumns(
            {name: F.when(is_ready, F.col(name)) for name in remote.columns[1:]}
        )
    )


def install_agent_plugins(
    spark: SparkSession,
    source: Source,
    *,
    site: str | None = None,
    alias: str | None = None,
    dry_run: bool = False
) -> DataFrame:
    """Mark both agent plugins as installed and active (network-wide on multisite) and return the steps.

    Targets reachable local installs or, if ``alias`` is given, the remote installs that
    :func:`remote_plugin_install_plan` reports as ready. Each plugin's action is ``install``, ``activate`` or ``none``.
    """
    fleet = Fleet(spark, source, site)
    env = LOCAL if alias is None else resolve_remote_env(alias.removeprefix("@"))
    targets = fleet.table("installs", env).filter("reachable")
    if alias is not None:
        ready = remote_plugin_install_plan(
            spark, source, site=site, alias=alias
        ).filter(F.col("status") == "ready")
        targets = targets.join(ready.select("site"), "site", "left_semi")

    extensions_col = F.col("extensions")
    plugin_col = F.col("plugin")
    new_status = F.when(_is_multisite(), "active-network").otherwise("active")
    if not dry_run:
        updated = targets.withColumn(
            "extensions",
            extensions.with_plugins_installed(
                extensions_col, _AGENT_PLUGINS, new_status
            ),
        )
        with fleet.run("install_agent_plugins", alias=alias) as run:
            run.stage({"installs": updated}, env, build_site_lookup(targets))

    statuses = F.filter(
        extensions.plugins(extensions_col), lambda plugin: plugin["name"] == plugin_col
    )["status"]
    action = F.when(F.array_contains(statuses, new_status), "none").when(
        F.size(statuses) > 0, "activate"
    )
    steps = targets.withColumn(
        "plugin", F.explode(string_array_literal(_AGENT_PLUGINS))
    )
    return steps.select(
        "site",
        "plugin",
        action.otherwise("install").alias("action"),
        new_status.alias("new_status"),
    )
