"""Run the full cleanup that shrinks a copied database and configures it for development."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwright.functions.extensions import with_constants, with_plugin_plan_applied
from fleetwright.operators import catalog
from fleetwright.operators.cleanup import FULL_RULES, Cleanup, choose_rules
from fleetwright.operators.installs import (
    detect_constant_drift,
    development_constants,
    plan_plugin_changes,
)
from fleetwright.operators.skew import Lookup, build_site_lookup
from fleetwright.operators.tables import (
    Tables,
    explode_table_names,
    count_rows_by_table,
    with_totals,
)
from fleetwright.settings import LOCAL
from fleetwright.sources.runs import Run
from fleetwright.sources.schemas import INSTALL_KEYS
from fleetwright.sources.workspace import Fleet, Source

_CLEANED_TABLES = ("wp_actions", "wp_posts", "wp_options", "wp_postmeta")
_PREVIEWED_RULES = (
    "expired_transients",
    "orphaned_postmeta",
    "auto_drafts",
    "edit_locks",
    "failed_actions",
    "seo_meta",
    "related_cache",
)
_PREVIEWED_TABLES = {
    "mail_events": catalog.MAIL_EVENTS,
    "image_entries": catalog.IMAGE_ENTRIES,
}
# Assumed bytes saved per deleted row.
_BYTES_SAVED = {"orphaned_postmeta": 100, "auto_drafts": 50, "expired_transients": 20}
_TABLES_REPORTED = 5


def db_optimise_preview(
    spark: SparkSession, source: Source, *, site: str | None = None
) -> DataFrame:
    """Count the main categories of obsolete rows in each local database and estimate the space cleanup would save.

    This preview counts edit locks of any age. See :func:`cleanup_rule_counts` for the exact cleanup rules.
    """
    fleet = Fleet(spark, source, site)
    installs = fleet.table("installs", LOCAL)
    rules = choose_rules(fleet.settings, _PREVIEWED_RULES)
    counts = Cleanup(fleet.databases(LOCAL), rules).counts(
        installs.select(*INSTALL_KEYS)
    )
    log_tables = catalog.named_tables(
        fleet.table("table_stats", LOCAL), installs, _PREVIEWED_TABLES.values()
    )
    log_counts = log_tables.groupBy("site").agg(
        *(
            F.max(F.when(F.col("own_name") == table, F.col("table_rows"))).alias(name)
            for name, table in _PREVIEWED_TABLES.items()
        )
    )
    estimated_bytes = sum(F.col(rule) * size for rule, size in _BYTES_SAVED.items())
    return with_totals(counts.drop("env"), ["site"], log_counts).withColumn(
        "estimated_bytes", estimated_bytes
    )


def cleanup_rule_counts(
    spark: SparkSession, source: Source, *, site: str | None = None
) -> DataFrame:
    """Count the rows per install that match each rule applied by the full cleanup."""
    fleet = Fleet(spark, source, site)
    installs = fleet.table("installs").select(*INSTALL_KEYS)
    return Cleanup(fleet.databases(), choose_rules(fleet.settings, FULL_RULES)).counts(
        installs
    )


def _compare_row_counts(
    installs: DataFrame, cleanup: Cleanup, cleaned_tables: Tables
) -> DataFrame:
    row_counts = with_totals(
        explode_table_names(installs.select("site"), _CLEANED_TABLES),
        ["site", "table_name"],
        cleanup.rows_before(),
        count_rows_by_table(
            {name: cleaned_tables[name] for name in _CLEANED_TABLES},
            ["site"],
            "rows_after",
        ),
    )
    rows_saved = F.col("rows_before") - F.col("rows_after")
    return row_counts.withColumn("rows_saved", F.when(rows_saved > 0, rows_saved))


def _set_up_for_development(
    run: Run, sites: Lookup, skip_plugins: bool
) -> tuple[Tables, Tables]:
    """Return the updated ``table_stats`` and ``installs`` tables, along with reports of the changes."""
    settings = run.fleet.settings
    stats = run.fleet.table("table_stats", LOCAL)
    installs = run.fleet.table("installs", LOCAL)
    truncated = run.save("truncated_tables", catalog.truncation_plan(stats, installs))
    constants = development_constants(settings)
    column_updates = {"config": with_constants(F.col("config"), constants)}
    reports = {"constants": detect_constant_drift(installs, constants)}
    if not skip_plugins:
        plugin_lists = settings.heavy_plugins, settings.profiling_plugins
        column_updates["extensions"] = with_plugin_plan_applied(
            F.col("extensions"), *plugin_lists
        )
        reports["plugin_changes"] = plan_plugin_changes(installs, *plugin_lists)
    tables = {
        "table_stats": catalog.apply_truncation(
            sites.keep(stats, identity=["table_name"]), truncated
        ),
        "installs": installs.withColumns(column_updates),
    }
    return tables, reports


def db_optimise(
    spark: SparkSession,
    source: Source,
    *,
    site: str | None = None,
    dry_run: bool = False,
    skip_plugins: bool = False
) -> DataFrame:
    """Run the full cleanup on every local database and compare row counts before and after.

    Besides deleting obsolete rows, the job truncates large plugin tables, sets the development constants and,
    unless ``skip_plugins`` is set, deactivates heavy plugins. The run directory lists these changes and each
    install's five largest tables. A ``dry_run`` returns the same counts and writes nothing.
    """
    fleet = Fleet(spark, source, site)
    installs = fleet.table("installs", LOCAL)
    source_tables = fleet.tables(_CLEANED_TABLES, LOCAL)
    sites = build_site_lookup(installs)
    cleanup = Cleanup(
        source_tables, choose_rules(fleet.settings, FULL_RULES), sites, shared=True
    )
    cleaned_tables = cleanup.cleaned()
    if dry_run:
        return _compare_row_counts(installs, cleanup, cleaned_tables)

    with fleet.run("db_optimise", skip_plugins=skip_plugins) as run:
        dev_tables, reports = _set_up_for_development(run, sites, skip_plugins)
        staged_tables = run.stage(cleaned_tables | dev_tables, LOCAL, sites)
        reports["largest_tables"] = catalog.largest(
            staged_tables["table_stats"], _TABLES_REPORTED
        )
        reports["report"] = _compare_row_counts(installs, cleanup, staged_tables)
        return run.save_all(reports)["report"]
