"""Replace entire site databases: the shared final step of pulls, pushes, imports and first deployments."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwright.operators.rewrite import (
    REWRITE_STATS,
    URL_CELLS,
    warn_objects_rewritten_as_text,
)
from fleetwright.operators.skew import Lookup, build_site_lookup
from fleetwright.operators.tables import Tables, filter_by_sites, union_all, with_totals
from fleetwright.sources.runs import Run

_log = logging.getLogger(__name__)

VERIFICATION_FAILED = "verification_failed"


def count_rows_per_site(tables: Tables) -> DataFrame:
    """Return each site's total row count across one environment's ``tables`` as ``rows_expected``."""
    rows = union_all(table.select("site") for table in tables.values())
    return rows.groupBy("site").agg(F.count("*").alias("rows_expected"))


def replace_databases(
    run: Run,
    env: str,
    sites: Lookup,
    incoming: Tables,
    expected: DataFrame,
    **extra_tables: DataFrame,
) -> tuple[Tables, DataFrame]:
    """Stage ``incoming`` as the databases of ``sites`` in ``env``, and verify the written row counts per site.

    Each copied row in ``incoming`` has a ``REWRITE_STATS`` column. It is written alongside the table's declared
    schema, so metrics come from a column-pruned read without rescanning all text. A site in ``expected`` whose
    copied row count differs from ``rows_expected`` keeps all its existing rows; the others are replaced.

    ``extra_tables`` holds additional tables for the same installs. Returns the written tables and the run's
    ``report``, which is ``expected`` plus each site's ``rows_copied``, ``url_cells`` and ``verified`` flag.
    """
    target_tables = {
        name: df.withColumn("env", F.lit(env)) for name, df in incoming.items()
    }
    written = run.stage(target_tables | extra_tables, env, sites)

    row_stats = union_all(
        written[name].select("site", f"{REWRITE_STATS}.*") for name in incoming
    )
    aggregations = (
        F.sum(name).alias(name) for name in ("rows_copied", URL_CELLS, "plain_objects")
    )
    site_metrics = with_totals(
        expected, ["site"], row_stats.groupBy("site").agg(*aggregations)
    )
    is_verified = F.col("rows_copied") == F.col("rows_expected")
    report = run.save("report", site_metrics.withColumn("verified", is_verified))
    failed_count, plain_object_count = report.agg(
        F.count_if(~is_verified), F.sum("plain_objects")
    ).first()
    warn_objects_rewritten_as_text(plain_object_count)
    if failed_count:
        _log.warning(
            "%d sites failed verification and keep their old rows; see %s/report",
            failed_count,
            run.folder,
        )
        verified_sites = build_site_lookup(
            sites.table.join(report.filter(~is_verified), "site", "left_anti")
        )
        written = run.stage(
            filter_by_sites(written, verified_sites),
            env,
            verified_sites,
            below="verified/",
        )
    return {name: df.drop(REWRITE_STATS) for name, df in written.items()}, report
