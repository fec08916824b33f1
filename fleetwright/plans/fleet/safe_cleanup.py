"""Cleanup that is safe to run on any registered site: it does not modify constants, plugins or plugin tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwright.functions.text import or_false, string_array_literal
from fleetwright.operators import registry
from fleetwright.operators.cleanup import SAFE_RULES, Cleanup, choose_rules
from fleetwright.operators.skew import Lookup, build_site_lookup
from fleetwright.operators.tables import with_totals
from fleetwright.plans.fleet.runner import Operation, select_entries, run_operation
from fleetwright.settings import LOCAL
from fleetwright.sources.runs import Run
from fleetwright.sources.schemas import INSTALL_KEYS
from fleetwright.sources.workspace import Fleet, Source

_TABLES = ("wp_options", "wp_postmeta", "wp_posts")
# Maps each safe rule to the report field that holds its row count.
_DETAIL_FIELDS_BY_RULE = dict(
    zip(
        SAFE_RULES,
        ("transients_expired", "orphaned_postmeta", "auto_drafts", "edit_locks"),
    )
)


def _build_safe_cleanup(
    fleet: Fleet, sites: Lookup | None = None, shared: bool = False
) -> Cleanup:
    return Cleanup(
        fleet.tables(_TABLES, LOCAL),
        choose_rules(fleet.settings, SAFE_RULES),
        sites,
        shared,
    )


def _count_removable_rows(cleanup: Cleanup, installs: DataFrame) -> DataFrame:
    """Count removable rows per install, aliased to the report field names. Unreachable installs get zeros."""
    counts = (
        F.when(F.col("reachable"), F.col(rule)).otherwise(0).alias(name)
        for rule, name in _DETAIL_FIELDS_BY_RULE.items()
    )
    return cleanup.counts(installs.select(*INSTALL_KEYS, "reachable")).select(
        "site", "reachable", *counts
    )


def _build_operation(dry_run: bool) -> Operation:
    """Build the operation. Its inspect and apply steps share one ``Cleanup`` of the selected, reachable installs."""
    cleanup: Cleanup

    def inspect(fleet: Fleet, installs: DataFrame) -> DataFrame:
        nonlocal cleanup
        cleanup = _build_safe_cleanup(
            fleet, build_site_lookup(installs.filter("reachable")), shared=not dry_run
        )
        reachable = or_false(F.col("reachable"))
        details = F.struct(
            *_DETAIL_FIELDS_BY_RULE.values(),
            (reachable & F.lit(not dry_run)).alias("db_optimised"),
        )
        errors = F.when(reachable, string_array_literal()).otherwise(
            string_array_literal(["database not reachable"])
        )
        return _count_removable_rows(cleanup, installs).select(
            "site", details.alias("details"), errors.alias("errors")
        )

    def apply(run: Run, _succeeded: DataFrame) -> None:
        run.stage(cleanup.cleaned(), LOCAL, cleanup.sites)

    return Operation("wp_fleet_db_optimise", inspect, apply)


def fleet_db_optimise(
    spark: SparkSession,
    source: Source,
    *,
    dry_run: bool = False,
    only: str = "",
    exclude: str = "",
    json: bool = False
) -> DataFrame:
    """Remove expired transients, orphaned metadata, stale drafts and stale edit locks on every registered site.

    ``only`` and ``exclude`` are patterns that filter registry entries by name. Returns each entry's status and
    counts or, if ``json`` is set, one report document per operator.
    """
    results, documents = run_operation(
        Fleet(spark, source), _build_operation(dry_run), dry_run, only, exclude
    )
    return (
        documents
        if json
        else results.select(*registry.ENTRY_KEYS, "status", "details.*")
    )


def fleet_db_optimise_dry_run(
    spark: SparkSession, source: Source, *, only: str = "", exclude: str = ""
) -> DataFrame:
    """Preview the safe cleanup, returning the run summary and removable row counts per operator.

    An install is counted once per operator, even if several of their registry entries resolve to it.
    """
    fleet = Fleet(spark, source)
    entry_counts = (
        select_entries(fleet, only, exclude)
        .groupBy("operator_id", "site")
        .agg(F.count("*").alias("entries"))
    )
    removable_counts = Lookup(
        _count_removable_rows(
            _build_safe_cleanup(fleet), fleet.table("installs", LOCAL)
        ),
        ["site"],
    )
    has_site = F.col("site").isNotNull()
    totals = (
        removable_counts.join(entry_counts, "left")
        .groupBy("operator_id")
        .agg(
            F.sum("entries").alias("total"),
            F.sum(F.when(has_site, F.col("entries"))).alias("succeeded"),
            F.sum(F.when(~has_site, F.col("entries"))).alias("skipped"),
            *(F.sum(name).alias(name) for name in _DETAIL_FIELDS_BY_RULE.values()),
        )
    )
    return with_totals(
        fleet.table("registries").select("operator_id"), ["operator_id"], totals
    )
