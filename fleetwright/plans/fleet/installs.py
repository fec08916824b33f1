"""Install status jobs: hosts, config constants, plugins and overall health."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwright.functions import extensions
from fleetwright.functions.numbers import sum_or_zero
from fleetwright.operators import cleanup, installs
from fleetwright.operators.catalog import database_bytes
from fleetwright.operators.files import filter_uploads
from fleetwright.operators.tables import with_totals
from fleetwright.settings import LOCAL, PROD, STAGE
from fleetwright.sources.schemas import INSTALL_KEYS
from fleetwright.sources.workspace import Fleet, Source

_SHOP_PLUGIN = "woocommerce"


def ssh_hosts(
    spark: SparkSession, source: Source, *, site: str | None = None
) -> DataFrame:
    """Resolve the file transfer host for each site and target from its alias, or else by naming convention."""
    hosts = F.array(
        *(
            installs.transfer_host(env).withField("target", F.lit(env))
            for env in (PROD, STAGE)
        )
    )
    local_installs = Fleet(spark, source, site).table("installs", LOCAL)
    return local_installs.select("site", F.inline(hosts)).select(
        "site", "target", "host", "from_alias"
    )


def shop_update_plan(
    spark: SparkSession, source: Source, *, site: str | None = None
) -> DataFrame:
    """List the production hosts to run the WooCommerce database update on, with their reachability.

    A host that does not respond is marked ``unreachable`` and does not block the others.
    """
    fleet = Fleet(spark, source, site)
    active_plugins = extensions.plugin_names(
        F.col("extensions"), *extensions.ACTIVE_STATUSES
    )
    shops = (
        fleet.table("installs", PROD)
        .filter(F.array_contains(active_plugins, _SHOP_PLUGIN))
        .select("site", "reachable")
    )
    return shops.join(
        fleet.table("installs", LOCAL).select("site", "aliases"), "site", "left"
    ).select(
        "site",
        installs.transfer_host(PROD)["host"].alias("host"),
        F.when(F.col("reachable"), "ready").otherwise("unreachable").alias("status"),
    )


def config_drift(
    spark: SparkSession,
    source: Source,
    *,
    site: str | None = None,
    dry_run: bool = False
) -> DataFrame:
    """Set the development constants in every local install and return their previous and target values."""
    fleet = Fleet(spark, source, site)
    local_installs = fleet.table("installs", LOCAL)
    target_values = installs.development_constants(fleet.settings)
    if not dry_run:
        updated = local_installs.withColumn(
            "config", extensions.with_constants(F.col("config"), target_values)
        )
        with fleet.run("config_drift") as run:
            run.stage({"installs": updated}, LOCAL)
    return installs.detect_constant_drift(local_installs, target_values)


def plugin_plan(
    spark: SparkSession, source: Source, *, site: str | None = None
) -> DataFrame:
    """Plan which heavy plugins to deactivate and which development plugin to activate in each local install."""
    fleet = Fleet(spark, source, site)
    local_installs = fleet.table("installs", LOCAL)
    return installs.plan_plugin_changes(
        local_installs, fleet.settings.heavy_plugins, fleet.settings.profiling_plugins
    )


def plugin_version_spread(spark: SparkSession, source: Source) -> DataFrame:
    """Return each plugin's install count, pending update count and version range."""
    return installs.summarise_plugin_versions(Fleet(spark, source).table("installs"))


def fleet_health_scorecard(
    spark: SparkSession, source: Source, *, site: str | None = None
) -> DataFrame:
    """Return one dashboard row per install: pending updates, orphaned metadata, failed jobs, sizes and visibility.

    ``source_present`` is false for installs with no ``wp_options`` rows, so missing data does not appear healthy.
    """
    fleet = Fleet(spark, source, site)
    rules = cleanup.cleanup_rules(fleet.settings)
    count_rules = {
        name: rules[name] for name in ("orphaned_postmeta", "failed_actions")
    }
    count_rules["meta_rows"] = cleanup.Rule("wp_postmeta", F.lit(True))
    pending = extensions.count_all_pending(F.col("extensions")).alias("pending_updates")
    uploads = (
        filter_uploads(fleet.table("file_listings"))
        .select(*INSTALL_KEYS, "path", "size")
        .distinct()
    )
    hidden_count = F.count_if(
        (F.col("option_name") == "blog_public") & (F.col("option_value") == "0")
    ).alias("hidden")
    metrics = with_totals(
        cleanup.Cleanup(fleet.databases(), count_rules).counts(
            fleet.table("installs").select(*INSTALL_KEYS, pending)
        ),
        INSTALL_KEYS,
        database_bytes(fleet.table("table_stats")),
        uploads.groupBy(*INSTALL_KEYS).agg(sum_or_zero("size").alias("upload_bytes")),
        fleet.table("wp_options")
        .groupBy(*INSTALL_KEYS)
        .agg(F.count("*").alias("options"), hidden_count),
    )
    has_options = F.col("options") > 0
    return metrics.select(
        *INSTALL_KEYS,
        "pending_updates",
        "meta_rows",
        F.try_divide("orphaned_postmeta", "meta_rows").alias("orphan_share"),
        "failed_actions",
        "db_bytes",
        "upload_bytes",
        has_options.alias("source_present"),
        ((F.col("env") == STAGE) & has_options & (F.col("hidden") == 0)).alias(
            "staging_public"
        ),
    )
