"""Run an operation on all registered sites in a single query plan instead of looping over them."""

import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from fleetwright.functions.text import concat_strings, string_array_literal
from fleetwright.operators import registry, reports
from fleetwright.operators.skew import Lookup
from fleetwright.settings import LOCAL
from fleetwright.sources.runs import Run, VerificationError
from fleetwright.sources.storage import materialize
from fleetwright.sources.workspace import Fleet


@dataclass(frozen=True)
class Operation:
    """An operation to run on local installs.

    ``inspect`` takes one row per selected install and returns ``site``, ``details`` (a struct or a JSON
    object string) and ``errors`` (an array). A site with any errors is considered failed. The optional
    ``apply`` stages the changes for the installs that did not fail.
    """

    name: str
    inspect: Callable[[Fleet, DataFrame], DataFrame]
    apply: Callable[[Run, DataFrame], object] | None = None


def select_entries(fleet: Fleet, only: str = "", exclude: str = "") -> DataFrame:
    """Return the entries selected by the patterns, with their resolved ``site`` and any ``skip_reason``."""
    selected = registry.parse_entries(fleet.table("registries")).filter(
        registry.is_selected(F.col("name"), only, exclude)
    )
    resolved = registry.with_local_installs(
        selected.select(*registry.ENTRY_KEYS, "transport", "path", "url"),
        fleet.table("installs", LOCAL),
        fleet.settings.sites_root,
    )
    return resolved.withColumn("skip_reason", reports.skip_reason())


def _get_local_installs(fleet: Fleet, sites: DataFrame) -> DataFrame:
    return fleet.table("installs", LOCAL).join(
        sites.select("site").distinct(), "site", "left_semi"
    )


def build_entry_results(
    entries: DataFrame, findings: Lookup, dry_run: bool
) -> DataFrame:
    """Join each entry to its site's findings, adding ``status``, ``details`` and ``errors``.

    The skipped status takes precedence, even in a dry run. A dry run applies nothing, so it reports no failures.
    """
    if dry_run:
        errors = string_array_literal()
        status = F.lit(reports.DRY_RUN)
    else:
        errors = F.coalesce(
            "errors", string_array_literal(["the operation gave no result"])
        )
        status = F.when(F.size(errors) > 0, reports.FAILED).otherwise(reports.SUCCESS)
    is_skipped = F.col("skip_reason").isNotNull()
    result_columns = {
        "status": F.when(is_skipped, reports.SKIPPED).otherwise(status),
        "errors": F.when(is_skipped, F.array("skip_reason")).otherwise(errors),
    }
    return findings.join(entries, "left", identity=registry.ENTRY_KEYS).withColumns(
        result_columns
    )


def _build_report_documents(
    fleet: Fleet, results: DataFrame, name: str, dry_run: bool, end_time: datetime
) -> DataFrame:
    details = F.col("details")
    if not isinstance(results.schema["details"].dataType, StringType):
        details = F.to_json(details, reports.KEEP_NULLS)
    serialised = results.withColumn("details", F.coalesce(details, F.lit("{}")))
    return reports.build_reports(
        serialised,
        fleet.table("registries"),
        name,
        dry_run,
        fleet.settings.as_of,
        end_time,
    )


def write_reports(run: Run, documents: DataFrame) -> DataFrame:
    """Write one JSON line per operator, then read the reports back and validate them against the report schema."""
    line = concat_strings(
        '{"operator_id":',
        F.col("operator_id").cast("string"),
        ',"report":',
        F.col("report"),
        "}",
    )
    output_dir = run.save_text("reports", documents.select(line))
    saved_reports = run.fleet.spark.read.schema(
        "operator_id BIGINT, report STRING"
    ).json(output_dir)
    if not saved_reports.filter(~reports.is_valid_report(F.col("report"))).isEmpty():
        raise VerificationError(
            f"a report of {run.name} does not have the declared shape"
        )
    return reports.with_overview(saved_reports)


def run_operation(
    fleet: Fleet,
    operation: Operation,
    dry_run: bool = False,
    only: str = "",
    exclude: str = "",
) -> tuple[DataFrame, DataFrame]:
    """Run ``operation`` on the selected entries and return per-entry results and per-operator reports.

    An install referenced by multiple entries is processed once. Site failures are recorded and never block other
    sites. A normal run quarantines malformed registries and writes the reports; a dry run changes nothing.
    """
    start_time = time.monotonic()
    entries = select_entries(fleet, only, exclude)
    if dry_run:
        entries = materialize(entries)
        findings = operation.inspect(fleet, _get_local_installs(fleet, entries))
        results = build_entry_results(entries, Lookup(findings, ["site"]), dry_run)
        documents = _build_report_documents(
            fleet, results, operation.name, dry_run, fleet.settings.as_of
        )
        return results, reports.with_overview(documents)

    with fleet.run(
        "fleet_operation", operation=operation.name, only=only, exclude=exclude
    ) as run:
        quarantine = registry.filter_malformed(fleet.table("registries"))
        entries = run.save_all({"entries": entries, "quarantine": quarantine})[
            "entries"
        ]
        findings = run.save(
            "findings", operation.inspect(fleet, _get_local_installs(fleet, entries))
        )
        if operation.apply:
            operation.apply(
                run, _get_local_installs(fleet, findings.filter(F.size("errors") == 0))
            )
        results = build_entry_results(
            entries, Lookup.of_stored(findings, ["site"]), dry_run
        )
        end_time = fleet.settings.as_of + timedelta(
            seconds=time.monotonic() - start_time
        )
        return results, write_reports(
            run,
            _build_report_documents(fleet, results, operation.name, dry_run, end_time),
        )


def any_site_failed(result: DataFrame) -> bool:
    """Return whether a fleet job's output (entries, reports or summaries) contains a failed site."""
    has_failed = (
        F.col("failed") > 0
        if "failed" in result.columns
        else F.col("status") == reports.FAILED
    )
    return not result.filter(has_failed).isEmpty()
