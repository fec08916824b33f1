"""Jobs that update plugins, themes and WordPress core on every registered site."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwright.functions import extensions
from fleetwright.functions.text import string_array_literal
from fleetwright.operators import registry, reports
from fleetwright.operators.skew import Lookup, build_site_lookup
from fleetwright.plans.fleet.runner import (
    Operation,
    select_entries,
    build_entry_results,
    run_operation,
    write_reports,
)
from fleetwright.settings import LOCAL
from fleetwright.sources.runs import Run
from fleetwright.sources.workspace import Fleet, Source

# Errors reported for an unreachable install. No core update is attempted because none is known to be pending.
_ERRORS = ("plugin update failed", "theme update failed")


def _find_pending_updates(fleet: Fleet, installs: DataFrame) -> DataFrame:
    reachable_extensions = F.when(F.col("reachable"), F.col("extensions"))
    details = F.struct(
        extensions.count_pending(reachable_extensions, "plugin").alias(
            "plugin_updates"
        ),
        extensions.count_pending(reachable_extensions, "theme").alias("theme_updates"),
        extensions.core_is_pending(reachable_extensions).alias("core_update"),
    )
    errors = F.when(F.col("reachable"), string_array_literal()).otherwise(
        string_array_literal(_ERRORS)
    )
    return installs.select("site", details.alias("details"), errors.alias("errors"))


def _apply_updates(run: Run, installs: DataFrame) -> None:
    updated_extensions = extensions.with_updates_applied(F.col("extensions"))
    run.stage(
        {"installs": installs.withColumn("extensions", updated_extensions)},
        LOCAL,
        build_site_lookup(installs),
    )


UPDATE = Operation("wp_fleet_update", _find_pending_updates, _apply_updates)


def fleet_update(
    spark: SparkSession,
    source: Source,
    *,
    dry_run: bool = False,
    only: str = "",
    exclude: str = "",
    json: bool = False
) -> DataFrame:
    """Apply pending plugin, theme and core updates on every registered site and report the result per entry.

    ``only`` and ``exclude`` are patterns that filter registry entries by name. If ``json`` is set, returns one
    report document per operator instead of one row per entry.
    """
    results, documents = run_operation(
        Fleet(spark, source), UPDATE, dry_run, only, exclude
    )
    return (
        documents
        if json
        else results.select(*registry.ENTRY_KEYS, "status", "details.*", "errors")
    )


def fleet_report_document(
    spark: SparkSession, source: Source, *, only: str = "", exclude: str = ""
) -> DataFrame:
    """Write and validate the JSON dashboard report for an update dry run, one document per operator."""
    fleet = Fleet(spark, source)
    _, documents = run_operation(
        fleet, UPDATE, dry_run=True, only=only, exclude=exclude
    )
    with fleet.run("fleet_report_document", only=only, exclude=exclude) as run:
        return write_reports(run, documents)


def fleet_failure_summary(
    spark: SparkSession, source: Source, *, only: str = "", exclude: str = ""
) -> DataFrame:
    """Summarise the expected outcome of a real update per operator: totals by status and one line per failed site."""
    fleet = Fleet(spark, source)
    site_errors = _find_pending_updates(fleet, fleet.table("installs", LOCAL)).drop(
        "details"
    )
    results = build_entry_results(
        select_entries(fleet, only, exclude),
        Lookup(site_errors, ["site"]),
        dry_run=False,
    )
    return reports.summarise(results, fleet.table("registries"))
