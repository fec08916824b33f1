"""Running an operation of one's own across the fleet."""

from collections.abc import Callable, Iterator
from json import dumps, loads
from pkgutil import resolve_name
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fleetwright.operators import registry
from fleetwright.plans.fleet.runner import Operation, run_operation
from fleetwright.sources.workspace import Fleet, Source

SiteFunction = Callable[[dict[str, Any]], dict[str, Any]]

_FINDINGS_SCHEMA = pa.schema(
    {"site": pa.string(), "details": pa.string(), "errors": pa.list_(pa.string())}
)


def make_site_operation(function: SiteFunction, name: str | None = None) -> Operation:
    """Make an operation of a Python function from an install's row, as a dict, to a dict of details.

    The details may have a different shape for every site. The function runs on the executors, possibly more
    than once for a site. An exception, or details that are not a JSON object, fail only that site.
    """

    def attempt(install: dict[str, Any]) -> dict[str, Any]:
        site = install["site"]
        try:
            return {
                "site": site,
                "details": dumps(dict(function(install)), allow_nan=False),
                "errors": [],
            }
        except Exception as error:
            return {
                "site": site,
                "details": "{}",
                "errors": [f"{type(error).__name__}: {error}"],
            }

    def attempt_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [attempt(install) for install in batch.to_pylist()], _FINDINGS_SCHEMA
            )

    def inspect(fleet: Fleet, installs: DataFrame) -> DataFrame:
        # The function may cost far more than reading an install's row does.
        spread = installs.repartition("site")
        return spread.mapInArrow(
            attempt_all, "site STRING, details STRING, errors ARRAY<STRING>"
        )

    return Operation(name or function.__name__, inspect)


def describe_install(install: dict[str, Any]) -> dict[str, Any]:
    """The default operation: an install's active themes and, where it has them, its subsites and aliases."""
    if not install["reachable"]:
        raise ConnectionError("the install does not answer")
    themes = (
        item for item in install["extensions"] or [] if item and item["kind"] == "theme"
    )
    details = {
        "active_themes": sorted(
            {item["name"] for item in themes if item["status"] == "active"} - {None}
        )
    }
    if install["subsite_urls"]:
        details["network"] = {"subsites": len(install["subsite_urls"])}
    if install["aliases"] is not None:
        details["aliases"] = sorted(loads(install["aliases"]))
    return details


def fleet_custom_operation(
    spark: SparkSession,
    source: Source,
    *,
    operation: Operation | SiteFunction | str = describe_install,
    dry_run: bool = False,
    only: str = "",
    exclude: str = "",
    json: bool = False,
) -> DataFrame:
    """Run any operation on the chosen sites, isolating failures and gathering the standard report.

    ``operation`` is an :class:`Operation` written with DataFrames, a function for :func:`per_site`, or the
    name of either as ``module:attribute``. The result has each entry's status, details and errors or, with
    ``json``, one report document per operator.
    """
    if isinstance(operation, str):
        operation = resolve_name(operation)
    if not isinstance(operation, Operation):
        operation = make_site_operation(operation)
    results, documents = run_operation(
        Fleet(spark, source), operation, dry_run, only, exclude
    )
    return (
        documents
        if json
        else results.select(*registry.ENTRY_KEYS, "site", "status", "details", "errors")
    )
