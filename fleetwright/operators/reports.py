"""Build the statuses, summaries and JSON reports for an operation run across the fleet."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwright.functions.documents import is_json_object
from fleetwright.functions.lists import or_empty
from fleetwright.functions.numbers import or_zero
from fleetwright.functions.text import blank_to_null, or_false, concat_strings
from fleetwright.functions.times import iso_utc
from fleetwright.operators.registry import LOCAL_TRANSPORT, PROXY_TRANSPORT

SUCCESS = "success"
FAILED = "failed"
SKIPPED = "skipped"
DRY_RUN = "dry-run"
COUNT_COLUMNS = ("total", "succeeded", "failed", "skipped")

# Dashboards depend on this schema. Only ``details`` differs between operations.
_SUMMARY_SCHEMA = (
    "summary STRUCT<total: BIGINT, succeeded: BIGINT, failed: BIGINT, skipped: BIGINT>"
)
REPORT_SCHEMA = f"""
    operation STRING, started_at STRING, finished_at STRING, dry_run BOOLEAN,
    sites ARRAY<STRUCT<
        name: STRING, transport: STRING, path: STRING, url: STRING,
        status: STRING, details: VARIANT, errors: ARRAY<STRING>
    >>,
    {_SUMMARY_SCHEMA}
"""
KEEP_NULLS = {"ignoreNullFields": "false"}


def skip_reason() -> Column:
    """Return the reason to skip an entry based on its transport and matched ``site``, or null if there is none."""
    transport = F.col("transport")
    return (
        F.when(transport == PROXY_TRANSPORT, "remote site — not implemented in v1")
        .when(
            transport != LOCAL_TRANSPORT,
            concat_strings("unknown transport: ", transport),
        )
        .when(F.col("site").isNull(), concat_strings("path not found: ", F.col("path")))
    )


def _aggregate_by_operator(
    results: DataFrame, operators: DataFrame, **collect_exprs: Column
) -> DataFrame:
    status = F.col("status")
    aggregated = results.groupBy("operator_id").agg(
        F.count("*").alias("total"),
        F.count_if(status.isin(SUCCESS, DRY_RUN)).alias("succeeded"),
        F.count_if(status == FAILED).alias("failed"),
        F.count_if(status == SKIPPED).alias("skipped"),
        *(
            F.sort_array(F.collect_list(expr)).alias(name)
            for name, expr in collect_exprs.items()
        ),
    )
    return (
        operators.select("operator_id")
        .join(aggregated, "operator_id", "left")
        .select(
            "operator_id",
            *(or_zero(name).alias(name) for name in COUNT_COLUMNS),
            *(or_empty(F.col(name)).alias(name) for name in collect_exprs),
        )
    )


def summarise(results: DataFrame, operators: DataFrame) -> DataFrame:
    """Return each operator's counts by status, an ``ok`` flag and a ``failures`` array of error messages."""
    failure_message = F.when(
        F.col("status") == FAILED,
        concat_strings(F.col("name"), ": ", F.array_join("errors", "; ")),
    )
    summary = _aggregate_by_operator(results, operators, failures=failure_message)
    return summary.select(
        "operator_id", *COUNT_COLUMNS, (F.col("failed") == 0).alias("ok"), "failures"
    )


def build_reports(
    results: DataFrame,
    operators: DataFrame,
    operation: str,
    dry_run: bool,
    started_at: datetime,
    finished_at: datetime,
) -> DataFrame:
    """Build one JSON ``report`` per operator, including operators with no entries."""

    def format_site(site: Column) -> Column:
        return (
            site.dropFields("scope")
            .withField("path", blank_to_null(site["path"]))
            .withField("url", blank_to_null(site["url"]))
            .withField("details", F.parse_json(site["details"]))
        )

    site = F.struct(
        "name", "transport", "path", "url", "scope", "status", "details", "errors"
    )
    report = F.struct(
        F.lit(operation).alias("operation"),
        F.lit(iso_utc(started_at)).alias("started_at"),
        F.lit(iso_utc(finished_at)).alias("finished_at"),
        F.lit(dry_run).alias("dry_run"),
        F.transform("sites", format_site).alias("sites"),
        F.struct(*COUNT_COLUMNS).alias("summary"),
    )
    aggregated = _aggregate_by_operator(results, operators, sites=site)
    return aggregated.select(
        "operator_id", F.to_json(report, KEEP_NULLS).alias("report")
    )


def with_overview(documents: DataFrame) -> DataFrame:
    """Add the ``site_names`` and summary counts of each ``report`` as columns."""
    parsed = documents.withColumn(
        "parsed",
        F.from_json("report", f"sites ARRAY<STRUCT<name: STRING>>, {_SUMMARY_SCHEMA}"),
    )
    return parsed.select(
        *documents.columns,
        F.col("parsed.sites.name").alias("site_names"),
        "parsed.summary.*",
    )


def is_valid_report(report_json: Column) -> Column:
    """Return whether ``report_json`` matches the report schema and its summary is consistent with its sites."""

    def is_complete(site: Column) -> Column:
        return (
            site["name"].isNotNull()
            & site["transport"].isNotNull()
            & site["status"].isin(SUCCESS, FAILED, SKIPPED, DRY_RUN)
            & F.schema_of_variant(site["details"]).startswith("OBJECT")
            & site["errors"].isNotNull()
        )

    def is_valid(report: Column) -> Column:
        sites = report["sites"]
        summary = report["summary"]

        def count_with_status(*statuses: str) -> Column:
            return F.size(F.filter(sites, lambda site: site["status"].isin(*statuses)))

        return (
            report["operation"].isNotNull()
            & report["dry_run"].isNotNull()
            & (
                report["started_at"].try_cast("timestamp")
                <= report["finished_at"].try_cast("timestamp")
            )
            & F.forall(sites, is_complete)
            & (summary["total"] == F.size(sites))
            & (summary["succeeded"] == count_with_status(SUCCESS, DRY_RUN))
            & (summary["failed"] == count_with_status(FAILED))
            & (summary["skipped"] == count_with_status(SKIPPED))
        )

    return is_json_object(report_json) & or_false(
        F.forall(F.array(F.from_json(report_json, REPORT_SCHEMA)), is_valid)
    )
